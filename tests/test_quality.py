import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import Rule, flag_by_tags, null_safe_sql, rules_from_json, tag_rules
from quarry.plans import quality_jobs as q
from quarry.session import new_area
from tests.conftest import assert_same_rows


def test_null_safe_sql_rewrites_cast_outside_literals():
    assert null_safe_sql("CAST(a AS TIMESTAMP) IS NOT NULL") == "TRY_CAST(a AS TIMESTAMP) IS NOT NULL"
    assert null_safe_sql("a = 'CAST(x'") == "a = 'CAST(x'"
    assert null_safe_sql("try_cast(a AS INT) > 0") == "try_cast(a AS INT) > 0"


def test_rules_from_csv_active_rules(spark, sf001):
    rows = q.rules_from_csv(spark, sf001).orderBy("dataset_name", "seq").collect()
    by_ds = {}
    for r in rows:
        by_ds.setdefault(r.dataset_name, []).append(r)
    assert [r.column_name for r in by_ds["alarm"]] == ["TIPO_NOTIF", "DATE_TIME_NOTIF"]
    assert by_ds["alarm"][0].condition == "LEN(TIPO_NOTIF) = 1"
    assert len(by_ds["inhome"]) == 3 and "topology" in by_ds


def test_quality_by_supplier_matches_sql(spark, sf001):
    assert_same_rows(q.quality_by_supplier(spark, sf001), q.QUALITY_BY_SUPPLIER_SQL, sf001)


def test_quality_by_supplier_on_odd_rows(spark, odd):
    assert_same_rows(q.quality_by_supplier(spark, odd), q.QUALITY_BY_SUPPLIER_SQL, odd)


def test_flag_alarm_rows_matches_sql(spark, sf001):
    assert_same_rows(q.flag_alarm_rows(spark, sf001), q.FLAG_ALARM_ROWS_SQL, sf001)


def test_scorecard_and_trend_match_sql(spark, sf001):
    assert_same_rows(q.quality_scorecard(spark, sf001), q.QUALITY_SCORECARD_SQL, sf001)
    assert_same_rows(q.daily_reject_trend(spark, sf001), q.DAILY_REJECT_TREND_SQL, sf001)


def test_reports_match_sql(spark, odd):
    assert_same_rows(q.route_devices_by_pair(spark, odd), q.ROUTE_DEVICES_BY_PAIR_SQL, odd)
    assert_same_rows(q.check_alarm_key(spark, odd), q.CHECK_ALARM_KEY_SQL, odd)
    assert_same_rows(q.offending_modem_dates(spark, odd), q.OFFENDING_MODEM_DATES_SQL, odd)
    assert_same_rows(q.alarm_load_history(spark, odd), q.ALARM_LOAD_HISTORY_SQL, odd)


def test_typed_json_rules_agree_with_text_rules(spark):
    doc = """{"rules": [
        {"dataset": "alarm", "column": "TIPO_NOTIF", "kind": "length_equals", "args": {"value": 1}},
        {"dataset": "alarm", "column": "DATE_TIME_NOTIF", "kind": "matches_datetime", "args": {"format": "%Y-%m-%d %H:%M:%S"}},
        {"dataset": "inhome", "column": "MAC", "kind": "length_equals", "args": {"value": 17}}]}"""
    rules = rules_from_json(doc, "alarm")
    df = spark.createDataFrame([("H", "2024-03-01 10:00:00"), ("HH", "2024-03-01 10:00:00"),
                                ("H", "n/a"), (None, None)], "tipo_notif string, date_time_notif string")
    from quarry.operators.quality import combined_predicate
    got = [r[0] for r in df.select(combined_predicate(rules)).collect()]
    assert got == [True, False, False, False]


def test_json_rules_mean_the_same_as_rule_table(spark, odd):
    rows = q.rules_from_json_report(spark, odd).collect()
    assert len(rows) == 8
    # The text rule takes whatever casts to a timestamp, the typed one only its own format.
    other_formats = spark.read.parquet(f"{odd}/alarm_raw.parquet").where(
        "try_cast(date_time_notif AS timestamp) IS NOT NULL "
        "AND date_time_notif NOT RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'").count()
    for r in rows:
        assert r.typed_failures - r.sql_failures == (other_formats if r.column_name == "DATE_TIME_NOTIF" else 0)


def test_rules_live_in_the_columns_of_a_stored_table(spark):
    rows = spark.createDataFrame([("a", 1, None), ("b", 20, "x"), (None, None, "y"), ("a", 2, "z")], "Name string, size int, other string")
    rules = [Rule("NAME", F.lit(True), condition="name = 'a'"), Rule("size", F.lit(True), condition="size < 10"), Rule("size", F.lit(True), condition="size <> 2")]
    path = new_area(spark, "t-tags")
    tag_rules(rows, rules).write.parquet(path)
    got = sorted(flag_by_tags(spark.read.parquet(path)).select("other", "good_flag", "failed_columns").collect(), key=lambda r: r.other or "")
    assert [(r.good_flag, r.failed_columns) for r in got] == [(1, []), (0, ["name", "size"]), (0, ["name", "size"]), (0, ["size"])]
    assert {(r.good_flag, len(r.failed_columns)) for r in flag_by_tags(rows).collect()} == {(1, 0)}
    with pytest.raises(ValueError, match="missing"):
        tag_rules(rows, [Rule("missing", F.lit(True), condition="true")])
