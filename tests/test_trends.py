import datetime as dt

import pytest

from quarry.plans import trends
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("table", ["odd", "sf001"])
def test_trends_match_sql(spark, table, request):
    folder = request.getfixturevalue(table)
    assert_same_rows(trends.alarm_storms(spark, folder), trends.ALARM_STORMS_SQL, folder)
    assert_same_rows(trends.modem_error_trend(spark, folder), trends.MODEM_ERROR_TREND_SQL, folder)


def test_alarms_a_quarter_of_an_hour_apart_are_one_storm(spark):
    start = dt.datetime(2024, 1, 1)
    seconds = [0, 0, 900, 1800, 2700, 2700 + 901, 3700, 3800, 3900, 4000]
    rows = [("site", k, start + dt.timedelta(seconds=s)) for k, s in enumerate(seconds)] + [("other", k, start) for k in (1, 1, 2, 3, 4)]
    got = trends.find_storms(spark.createDataFrame(rows, "cod_local string, id_alarm long, at timestamp")).collect()
    assert sorted((r.started_at, r.alarms) for r in got) == [(start, 5), (start + dt.timedelta(seconds=3601), 5)]


def test_long_storm_of_a_busy_site_is_not_gathered_in_one_window(spark):
    from pyspark.sql import functions as F
    # One alarm each second for a day; ids come back after 50,000.
    alarms = spark.range(86_400).select(F.lit("busy").alias("cod_local"), (F.col("id") % 50_000).alias("id_alarm"),
                                        F.timestamp_seconds(F.col("id") + 1_704_067_200).alias("at"))
    storms = trends.find_storms(alarms)
    plan = storms._jdf.queryExecution().executedPlan().toString()
    assert "Session" not in plan and "collect_set" not in plan
    assert [(r.alarms, (r.ended_at - r.started_at).total_seconds()) for r in storms.collect()] == [(50_000, 86_399)]
