import pytest

from quarry.operators.history import upsert
from quarry.plans import lines
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (lines.lines_as_of, lines.LINES_AS_OF_SQL),
    (lines.upsert_lines, lines.UPSERT_LINES_SQL),
    (lines.rollback_lines, lines.ROLLBACK_LINES_SQL),
    (lines.expire_line_history, lines.EXPIRE_LINE_HISTORY_SQL),
])
def test_line_history_matches_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_upsert_keeps_null_updates(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, ver int")
    source = spark.createDataFrame([(2, None, 2, "UPDATE"), (3, "c", 2, "INSERT")],
                                   "k int, v string, ver int, operation string")
    got = sorted(tuple(r) for r in upsert(target, source, "k", "ver").collect())
    assert got == [(1, "a", 1), (2, None, 2), (3, "c", 2)]


def test_upsert_rejects_duplicate_source_keys(spark):
    target = spark.createDataFrame([(1, "a", 1)], "k int, v string, ver int")
    source = spark.createDataFrame([(1, "x", 2, "UPDATE"), (1, "y", 3, "UPDATE")],
                                   "k int, v string, ver int, operation string")
    with pytest.raises(ValueError):
        upsert(target, source, "k", "ver").collect()
