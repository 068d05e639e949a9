import pytest
from pyspark.sql import functions as F

from quarry.operators.profile import exact_quantiles
from quarry.plans import reports as r
from quarry.sources.raw import read_raw
from tests.conftest import assert_same_rows

CASES = [
    (r.gravity_shares, r.GRAVITY_SHARES_SQL),
    (r.snr_histogram, r.SNR_HISTOGRAM_SQL),
    (r.alarm_crosstab, r.ALARM_CROSSTAB_SQL),
    (r.device_metric_correlation, r.DEVICE_METRIC_CORRELATION_SQL),
    (r.latest_modem_reading, r.LATEST_MODEM_READING_SQL),
    (r.top_alarm_sites, r.TOP_ALARM_SITES_SQL),
    (r.alarms_per_device, r.ALARMS_PER_DEVICE_SQL),
    (r.latest_job_run, r.LATEST_JOB_RUN_SQL),
    (r.encode_technology, r.ENCODE_TECHNOLOGY_SQL),
    (r.minmax_scale_modems, r.MINMAX_SCALE_MODEMS_SQL),
    (r.inverse_scale_modems, r.INVERSE_SCALE_MODEMS_SQL),
    (r.standard_scale_devices, r.STANDARD_SCALE_DEVICES_SQL),
    (r.profile_alarm_columns, r.PROFILE_ALARM_COLUMNS_SQL),
    (r.describe_modem_readings, r.DESCRIBE_MODEM_READINGS_SQL),
    (r.compact_alarm_raw, r.COMPACT_ALARM_RAW_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 10]] + [(None,)], "x double")
    got = {row.prob: row.value for row in exact_quantiles(df.repartition(3), "x", [0.0, 0.25, 0.5, 0.9, 1.0]).collect()}
    assert got == {0.0: 1.0, 0.25: 2.0, 0.5: 3.0, 0.9: pytest.approx(7.6), 1.0: 10.0}


def test_file_manifest_laws(spark, sf001):
    m = r.file_manifest(spark, sf001)
    rows = m.collect()
    assert sum(x.rows for x in rows) == spark.read.parquet(f"{sf001}/alarm_raw.parquet").count()
    assert len({x.file_path for x in rows}) == len(rows) and all(x.bytes > 0 for x in rows)


def test_scaler_example(spark):
    from quarry.operators.scaling import fit_minmax
    train = spark.createDataFrame([(10.0,), (30.0,)], "x double")
    p = fit_minmax(train, ["x"])
    got = [row[0] for row in spark.createDataFrame([(20.0,), (40.0,)], "x double").select(p.scale("x")).collect()]
    assert got == [0.5, 1.5]
    assert [row[0] for row in spark.createDataFrame([(0.5,)], "s double").select(
        p.inverse("x", F.col("s"))).collect()] == [20.0]


def test_compaction_keeps_rows_and_types(spark, odd):
    raw, got = read_raw(spark, odd, "alarm_raw"), r.compact_alarm_raw(spark, odd)
    assert got.dtypes == raw.dtypes and got.exceptAll(raw).isEmpty() and raw.exceptAll(got).isEmpty()


def test_profile_counts_each_column_by_itself(spark):
    from quarry.operators.profile import column_profile
    rows = [(1, "a", 0.0), (1, "A", -0.0), (None, None, float("nan")), (2, "a ", float("nan"))]
    found = column_profile(spark.createDataFrame(rows, "id long, `odd.name` string, x double"))
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()  # which repeats all rows for each column
    assert sorted(map(tuple, found.collect())) == [("id", "bigint", 4, 3, 1, 2), ("odd.name", "string", 4, 3, 1, 3), ("x", "double", 4, 4, 0, 2)]
    empty = column_profile(spark.createDataFrame([], "id long"))
    assert [tuple(r) for r in empty.collect()] == [("id", "bigint", 0, 0, 0, 0)]
