"""Subscriber lines by their risk of opening a support ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.models import positive_probability
from quarry.operators.position import with_position
from quarry.plans.tickets import fit_logistic_model, metric_rows


def rank_lines_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose latest reports make a ticket likeliest come first, so that they can be helped before they call.

    The model learns from every report whose ticket label is known and scores those that are too
    recent to have one. A line counts by its latest scored report; line ids differ in letter case
    and surrounding white space between reports.
    """
    reports = metric_rows(spark, data_dir, "lineid")
    model = fit_logistic_model(reports.where("label IS NOT NULL"))
    line = F.upper(F.regexp_replace("lineid", r"(?U)^\s+|\s+$", ""))
    recent = model.transform(reports.where("label IS NULL AND lineid IS NOT NULL")).select(
        line.alias("lineid"), F.struct("loaded_at", positive_probability().alias("probability")).alias("report"))
    lines = recent.groupBy("lineid").agg(F.max("report").alias("latest"), F.count("*").alias("reports")).select(
        "lineid", "latest.loaded_at", "reports", "latest.probability", (-F.col("latest.probability")).alias("order"))
    return with_position(lines, "risk_rank", order=["order", "lineid"]).select(
        "lineid", "loaded_at", "reports", "probability", F.col("risk_rank").cast("long"))
