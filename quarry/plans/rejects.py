"""Follow-up jobs on the reject tables: repair, resolve, reopen.

Reject status moves ``O`` (open) -> ``RT`` (in repair) -> ``R`` (resolved).
Each job rewrites only the batches in which a row changes, and is safe to rerun.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.plans.feeds import FeedSpec
from quarry.session import checkpoint
from quarry.sources.lake import Lake, update_partitions

PARTITION = ["batch_id"]


def _batches_with(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of all batches that ``keys`` names."""
    return rows.join(keys.select(*PARTITION).distinct(), PARTITION, "left_semi")


def _update_rejects(lake: Lake, spec: FeedSpec, keys: DataFrame, values: dict[str, Column]) -> None:
    """Give the rejects that ``keys`` (surrogate key and batch) names new values."""
    rejects = lake.read(spec.rejects)
    marked = _batches_with(rejects, keys).join(keys.select(spec.sk, F.lit(True).alias("__hit")), spec.sk, "left")
    changed = marked.withColumns({c: F.when(F.col("__hit"), v).otherwise(F.col(c)) for c, v in values.items()})
    update_partitions(lake, changed.select(*rejects.columns), spec.rejects, PARTITION)


def repair_rejects(lake: Lake, spec: FeedSpec, fixes: dict[str, Column]) -> DataFrame:
    """Give open rejects the replacement values and put them into the curated table.

    Blanket repair: every listed column of every open reject is overwritten
    and the row is not rechecked. Original stamps are kept. A reject that was
    repaired before and reopened replaces its earlier curated row. The rows in
    repair are recorded first, so that a run after a crash finishes them and
    leaves alone those that another repair has marked. Returns the repaired rows.
    """
    claims = f"{spec.dataset}_repairs"
    keys = lake.read(spec.rejects).select(spec.sk, *PARTITION, "dq_status")
    unfinished = lake.read(claims, keys.schema).select(spec.sk)
    taken = checkpoint(keys.where("dq_status = 'O'").unionByName(
        keys.where("dq_status = 'RT'").join(unfinished, spec.sk, "left_semi")))
    lake.overwrite(taken, claims)
    _update_rejects(lake, spec, taken, fixes | {"dq_status": F.lit("RT")})

    body = [spec.sk, *spec.columns, "dq_status", "crtd_dttm", "crtd_by", *PARTITION]
    repaired = checkpoint(lake.read(spec.rejects).join(taken.select(spec.sk), spec.sk, "left_semi")
                          .withColumn("dq_status", F.lit("R")).select(*body))
    others = _batches_with(lake.read(spec.curated, repaired.schema), taken).join(taken.select(spec.sk), spec.sk, "left_anti")
    update_partitions(lake, others.select(*body).unionByName(repaired), spec.curated, PARTITION)

    _update_rejects(lake, spec, taken, {"dq_status": F.lit("R")})
    lake.truncate(claims, taken.schema)
    return repaired


def resolve_resent(lake: Lake, spec: FeedSpec, key: str, run_at: dt.datetime) -> DataFrame:
    """Close open rejects whose key later arrived in a valid (curated) row.

    The curated table gains nothing; resolved rejects are restamped with the
    run time.
    """
    rejects = lake.read(spec.rejects)
    curated = lake.read(spec.curated, rejects.schema)
    resent = checkpoint(rejects.where("dq_status = 'O'").join(curated.select(key), key, "left_semi").select(spec.sk, *PARTITION))
    _update_rejects(lake, spec, resent, {"dq_status": F.lit("R"), "crtd_dttm": F.lit(run_at).cast("timestamp")})
    return lake.read(spec.rejects)


def reopen_rejects(lake: Lake, spec: FeedSpec) -> DataFrame:
    """Set resolved rejects back to open, in place; nothing is copied."""
    rejects = lake.read(spec.rejects)
    status = F.when(F.col("dq_status") == "R", "O").otherwise(F.col("dq_status"))
    reopened = _batches_with(rejects, rejects.where("dq_status = 'R'")).withColumn("dq_status", status)
    update_partitions(lake, reopened.select(*rejects.columns), spec.rejects, PARTITION)
    return lake.read(spec.rejects)
