import pytest
from pyspark.sql import functions as F

from quarry.functions.udfs import fill_timestamps, register_function
from quarry.operators import expectations as ex
from quarry.operators import tables as tb


def test_update_where_ignores_null_condition(spark):
    df = spark.createDataFrame([(1, "O"), (2, "R"), (None, "O")], "id int, s string")
    got = tb.update_where(df, F.col("id") > 1, {"s": F.lit("X")}).collect()
    assert [tuple(r) for r in got] == [(1, "O"), (2, "X"), (None, "O")]


def test_merge_insert_null_safe_twice(spark):
    target = spark.createDataFrame([], "k int, v string")
    source = spark.createDataFrame([(None, "a")], "k int, v string")
    first = tb.merge_insert(target, source, ["k"])
    target = target.unionByName(first)
    second = tb.merge_insert(target, source, ["k"])
    assert first.count() == 1 and second.count() == 0
    loose = tb.merge_insert(target, source, ["k"], null_safe=False)
    assert loose.count() == 1


def test_merge_update_only_matched(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, "z"), (3, "c")], "k int, nv string")
    got = sorted(tuple(r) for r in tb.merge_update(target, source, ["k"], {"v": "nv"}).collect())
    assert got == [(1, "a"), (2, "z")]


def test_expectations(spark):
    df = spark.createDataFrame([(1, "a@b.com"), (2, None), (3, "bad")], "id int, email string")
    kept, counts = ex.expect_drop(df, "email", F.col("email").rlike("@"))
    assert kept.count() == 1 and counts.first().violations == 2
    with pytest.raises(ex.ExpectationFailed):
        ex.expect_fail(df, "id", F.col("id") < 3)
    waived = ex.expect_unless(F.col("email").rlike("@"), F.col("id") == 3)
    assert df.where(waived).count() == 2


def test_sql_function_and_timestamps(spark):
    register_function(spark, "twice", "x INT", "INT", "x * 2")
    assert spark.sql("SELECT twice(21)").first()[0] == 42
    df = spark.range(100).select(fill_timestamps("id", "2024-01-01 00:00:00", "2024-02-01 00:00:00").alias("t"))
    vals = [r.t for r in df.collect()]
    assert all("2024-01-01T00:00:00" <= v < "2024-02-01T00:00:00" for v in vals)
    assert vals == [r.t for r in df.collect()]
