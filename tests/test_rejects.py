import datetime as dt

from pyspark.sql import functions as F

from quarry.plans import curation, rejects
from quarry.plans.feeds import ALARM
from quarry.session import new_area
from quarry.sources.lake import Lake, update_partitions
from tests.test_curation import _alarm_raw, _rules


def _status(lake):
    return {r.id_alarm: r.dq_status for r in lake.read(ALARM.rejects).collect()}


def _curated(lake):
    return sorted((r.id_alarm, r.tipo_notif) for r in lake.read(ALARM.curated).collect())


def test_rejects_are_resolved_repaired_and_reopened(spark):
    good = "2024-03-01 10:00:00"
    raw = _alarm_raw(spark, [("N", 1, good, "H", 1), ("N", 2, good, "HH", 1), ("N", 3, good, "HH", 1),
                             ("N", 4, good, "", 2), ("N", 2, good, "A", 2)])
    lake = Lake(spark, new_area(spark, "t-rejects"))
    curation.curate(spark, raw, _rules(spark, "alarm"), ALARM, lake)

    rejects.resolve_resent(lake, ALARM, "id_alarm", dt.datetime(2024, 5, 1))
    assert _status(lake) == {2: "R", 3: "O", 4: "O"}

    # Another repair has marked alarm 4.
    marked = F.when(F.col("id_alarm") == 4, "RT").otherwise(F.col("dq_status"))
    update_partitions(lake, lake.read(ALARM.rejects).withColumn("dq_status", marked), ALARM.rejects, ["batch_id"])
    fixes = {"tipo_notif": F.lit("H")}
    assert [r.id_alarm for r in rejects.repair_rejects(lake, ALARM, fixes).collect()] == [3]
    assert _status(lake) == {2: "R", 3: "R", 4: "RT"}
    assert _curated(lake) == [(1, "H"), (2, "A"), (3, "H")]
    assert rejects.repair_rejects(lake, ALARM, fixes).count() == 0

    rejects.reopen_rejects(lake, ALARM)
    assert _status(lake) == {2: "O", 3: "O", 4: "RT"}
    assert rejects.repair_rejects(lake, ALARM, {"tipo_notif": F.lit("B")}).count() == 2
    assert _curated(lake) == [(1, "H"), (2, "A"), (2, "B"), (3, "B")]


def test_repair_without_curated_rows(spark):
    lake = Lake(spark, new_area(spark, "t-rejects"))
    curation.curate(spark, _alarm_raw(spark, [("N", 1, "2024-03-01 10:00:00", "HH", 1)]), _rules(spark, "alarm"), ALARM, lake)
    assert rejects.repair_rejects(lake, ALARM, {"tipo_notif": F.lit("H")}).count() == 1
    assert _curated(lake) == [(1, "H")]


def test_late_rows_leave_repairs_alone(spark):
    good, lake, rules = "2024-03-01 10:00:00", Lake(spark, new_area(spark, "t-rejects")), _rules(spark, "alarm")
    rows = [("N", 1, good, "H", 1), ("N", 2, good, "HH", 1), ("N", 2, good, "HH", 1), ("N", 3, good, "HH", 1)]
    curation.curate(spark, _alarm_raw(spark, rows), rules, ALARM, lake)
    rejects.repair_rejects(lake, ALARM, {"tipo_notif": F.lit("H")})
    late = [*rows, ("N", 4, good, "H", 1), ("N", 2, good, "HH", 1), ("N", 5, good, "", 1)]
    for _ in range(2):  # the second run claims nothing
        curation.curate(spark, _alarm_raw(spark, late), rules, ALARM, lake)
        assert _curated(lake) == [(1, "H"), (2, "H"), (2, "H"), (3, "H"), (4, "H")]
        assert sorted((r.id_alarm, r.dq_status) for r in lake.read(ALARM.rejects).collect()) == [(2, "O"), (2, "R"), (2, "R"), (3, "R"), (5, "O")]
    keys = [r.alarm_sk for r in curation.curated_and_rejected(lake, ALARM).where("dq_status IS NULL OR dq_status = 'O'").collect()]
    assert len(set(keys)) == len(keys) == 4


def test_a_row_is_in_one_table_after_a_rule_change(spark):
    good, lake = "2024-03-01 10:00:00", Lake(spark, new_area(spark, "t-rejects"))
    rows = [("N", 1, good, "H", 1), ("N", 2, good, "HH", 1), ("N", 3, good, "HH", 2)]
    curation.curate(spark, _alarm_raw(spark, rows), _rules(spark, "alarm"), ALARM, lake)
    assert _status(lake) == {2: "O", 3: "O"}
    curation.curate(spark, _alarm_raw(spark, [*rows, ("N", 4, good, "H", 1)]), [], ALARM, lake)
    assert _curated(lake) == [(1, "H"), (2, "HH"), (4, "H")] and _status(lake) == {3: "O"}
    log = lake.read("curation_runs").collect()
    assert len({r.run_id for r in log}) == 2
    assert all((r.job, r.path) == (ALARM.job_name, lake.path(ALARM.curated)) and r.run_by for r in log)


def test_each_changed_batch_is_written_by_one_task(spark, tmp_path):
    from pathlib import Path
    lake = Lake(spark, str(tmp_path))
    rows = spark.range(4_000).selectExpr("id", "id % 20 AS batch_id")
    lake.overwrite(rows, "t", ["batch_id"])
    update_partitions(lake, lake.read("t").repartition(16, "id"), "t", ["batch_id"])
    assert [len([*p.glob("*.parquet")]) for p in Path(lake.path("t")).glob("batch_id=*")] == [1] * 20
    assert lake.read("t").count() == 4_000
