import pytest

from quarry.operators.scaling import scale_pixels
from quarry.plans import incidents, ordered, tickets
from quarry.streaming import jobs
from tests.conftest import assert_same_rows

CASES = [
    (incidents.alarm_incidents, incidents.ALARM_INCIDENTS_SQL),
    (incidents.outage_impact, incidents.OUTAGE_IMPACT_SQL),
    (ordered.largest_documents, ordered.LARGEST_DOCUMENTS_SQL),
    (ordered.ordered_holdout, ordered.ORDERED_HOLDOUT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_job_matches_sql(spark, data_root, folder, query, sql):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def test_forwarded_readings_match_sql(spark, odd):
    assert_same_rows(jobs.stream_modem_readings(spark, odd).drop("crtd_dttm"), jobs.STREAM_MODEM_READINGS_SQL, odd)


def test_pixels_are_scaled(spark):
    rows = spark.createDataFrame([(bytearray([0, 51, 255]),), (None,)], "image binary").select(scale_pixels("image")).collect()
    assert rows[0][0] == pytest.approx([-1, -0.6, 1]) and rows[1][0] is None


def test_models_lose_less_than_a_constant_guess(spark, data_root):
    rows = {(r.model, r.split): r for r in tickets.holdout_losses(spark, f"{data_root}/sf0.1").collect()}
    assert len(rows) == 6
    for model, most in (("ticket", 0.8), ("station", 0.55), ("throughput", 0.5)):
        assert rows[model, "test"].loss <= most * rows[model, "test"].baseline
