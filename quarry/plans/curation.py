"""Raw-to-curated job: claim, flag, route, audit, mark done.

For one feed and one run:

1. **Claim** the landed batches with rows that are new (``N``) or were claimed by
   a run that did not finish (``NT``), if more of them have landed than were
   processed before, and record them.
2. With nothing claimed, log the run as ``no data`` and stop.
3. **Flag** the claimed rows under the feed's active rules, type the columns,
   number them with a surrogate key that continues across runs.
4. **Route**: passing rows replace the claimed ``batch_id`` partitions of the
   curated table, failing rows (status ``O``, failed rule names and the raw
   text of every converted column) those of the reject table.
5. **Mark** the claimed batches done and **log** the run with its counts.

The raw table is never rewritten: progress lives in a small table of processed
batch ids and their row counts. Rows that land later in a finished batch make the
whole batch run again, but rejects that have been repaired or resolved since stay as they
are. Every write replaces exactly the partitions of the claimed batches, so a rerun after a
crash between any two writes leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.position import with_position
from quarry.operators.quality import Rule, flag_rows
from quarry.plans.feeds import ACTOR, FeedSpec
from quarry.session import checkpoint
from quarry.sources.lake import Lake

NEW_FLAGS = ("N", "NT")

#: Batches with the number of their rows that a run took.
BATCHES = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("rows", T.LongType())])
RUN_LOG = ("dataset string, job string, run_id string, run_by string, path string, started_at timestamp, finished_at timestamp, status string, "
           "batches long, first_batch long, last_batch long, curated_rows long, rejected_rows long")


@dataclass
class CurationRun:
    dataset: str
    status: str            # "done" or "no data"
    claimed_batches: int
    good: int
    bad: int


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def claim(raw: DataFrame, lake: Lake, spec: FeedSpec, claim_all: bool = False) -> DataFrame:
    """Record and return the batches this run takes."""
    candidates = raw if claim_all else raw.where(F.col("wm_flag").isin(*NEW_FLAGS))
    landed = candidates.groupBy("batch_id").agg(F.count("*").alias("rows"))
    done = lake.read(f"{spec.dataset}_processed", BATCHES).groupBy("batch_id").agg(F.max("rows").alias("done"))
    batches = landed.join(done, "batch_id", "left").where(F.col("rows") > F.coalesce("done", F.lit(0)))
    lake.overwrite(batches.select("batch_id", "rows"), f"{spec.dataset}_claims")
    return lake.read(f"{spec.dataset}_claims")


def claimed_rows(raw: DataFrame, claims: DataFrame, claim_all: bool = False) -> DataFrame:
    rows = raw if claim_all else raw.where(F.col("wm_flag").isin(*NEW_FLAGS))
    return rows.join(claims, "batch_id", "left_semi")


def conform(flagged: DataFrame, spec: FeedSpec, run_at: dt.datetime, actor: str = ACTOR) -> DataFrame:
    """Typed business columns, stamps, status; raw text of converted columns kept."""
    raw_text = [F.col(c).alias(f"raw_{c}") for c in spec.conversions]
    return flagged.select(
        *spec.typed(),
        F.when(F.col("good_flag") == 1, F.lit(None).cast("string")).otherwise(F.lit("O")).alias("dq_status"),
        F.lit(run_at).cast("timestamp").alias("crtd_dttm"),
        F.lit(actor).alias("crtd_by"),
        "good_flag", "failed_rules", *raw_text, F.xxhash64(*spec.columns).alias("row_hash"), "batch_id")


def next_key(lake: Lake, spec: FeedSpec, claims: DataFrame) -> int:
    """The surrogate key after all that stay, which are those outside the claimed batches and of settled rejects. So reruns reuse keys."""
    best = 0
    for name in (spec.curated, spec.rejects):
        if lake.exists(name):
            kept = lake.read(name).join(claims, "batch_id", "left_anti")
            m = kept.agg(F.max(spec.sk)).first()[0]
            best = max(best, int(m or 0))
    if lake.exists(spec.rejects):
        best = max(best, settled_rejects(lake, spec, claims).agg(F.max(spec.sk)).first()[0] or 0)
    return best + 1


def settled_rejects(lake: Lake, spec: FeedSpec, claims: DataFrame) -> DataFrame:
    """Rejects of the claimed batches that are no longer open: repaired, in repair, or resolved by a resent row."""
    return lake.read(spec.rejects).where("dq_status <> 'O'").join(claims, "batch_id", "left_semi")


def without_settled(rows: DataFrame, settled: DataFrame) -> DataFrame:
    """``rows`` less one for each settled reject that came from a row of the same batch with the same values."""
    same = ["batch_id", "row_hash"]
    gone = settled.groupBy(*same).agg(F.count("*").alias("gone"))
    repeats = rows.join(gone, same).withColumn("repeat", F.row_number().over(Window.partitionBy(*same).orderBy("gone")))
    return rows.join(gone, same, "left_anti").unionByName(repeats.where("repeat > gone").drop("gone", "repeat"))


def curate(spark: SparkSession, raw: DataFrame, rules: list[Rule], spec: FeedSpec, lake: Lake,
           run_at: dt.datetime | None = None, claim_all: bool = False) -> CurationRun:
    run_at = run_at or now_utc()
    claims = claim(raw, lake, spec, claim_all)
    taken = claims.agg(F.count("*").alias("n"), F.min("batch_id").alias("first"), F.max("batch_id").alias("last")).first()
    typed = conform(flag_rows(claimed_rows(raw, claims, claim_all), rules), spec, run_at)
    body = [spec.sk, *spec.columns, "dq_status", "crtd_dttm", "crtd_by"]
    extra = ["failed_rules", *(f"raw_{c}" for c in spec.conversions), "row_hash"]
    if taken["n"] == 0:
        for name, columns in ((spec.curated, [*body, "batch_id"]), (spec.rejects, [*body, *extra, "batch_id"])):
            if not lake.exists(name):
                lake.truncate(name, typed.withColumn(spec.sk, F.lit(0).cast("long")).select(*columns).schema)
        log_run(lake, spec, run_at, "no data", taken, 0, 0)
        return CurationRun(spec.dataset, "no data", 0, 0, 0)

    start = next_key(lake, spec, claims)
    settled = checkpoint(settled_rejects(lake, spec, claims)) if lake.exists(spec.rejects) else None
    if settled is None or settled.isEmpty():
        keyed = with_position(typed, spec.sk, start=start)
        curated, rejected = keyed.where("good_flag = 1").select(*body, "batch_id"), keyed.where("good_flag = 0").select(*body, *extra, "batch_id")
    else:
        keyed = with_position(without_settled(typed, settled), spec.sk, start=start)
        repaired = checkpoint(lake.read(spec.curated).join(settled.select(spec.sk), spec.sk, "left_semi"))
        curated = keyed.where("good_flag = 1").select(*body, "batch_id").unionByName(repaired)
        rejected = keyed.where("good_flag = 0").select(*body, *extra, "batch_id").unionByName(settled)
    lake.replace_partitions(curated, spec.curated, ["batch_id"], claims)
    lake.replace_partitions(rejected, spec.rejects, ["batch_id"], claims)
    good, bad = keyed.agg(F.count_if(F.col("good_flag") == 1), F.count_if(F.col("good_flag") == 0)).first()
    lake.append(claims, f"{spec.dataset}_processed")
    log_run(lake, spec, run_at, "done", taken, good, bad)
    return CurationRun(spec.dataset, "done", taken["n"], good, bad)


def log_run(lake: Lake, spec: FeedSpec, started: dt.datetime, status: str, taken: Row, good: int, bad: int) -> None:
    """Append one row for this run, also when it repeats an earlier one."""
    who = lake.spark.sparkContext.sparkUser()
    row = (spec.dataset, spec.job_name, uuid.uuid4().hex, who, lake.path(spec.curated), started, now_utc(), status, taken["n"], taken["first"], taken["last"], good, bad)
    lake.append(lake.spark.createDataFrame([row], RUN_LOG), "curation_runs")


def replay(spark: SparkSession, raw: DataFrame, rules: list[Rule], spec: FeedSpec, lake: Lake,
           run_at: dt.datetime | None = None) -> CurationRun:
    """Empty the feed's outputs and progress, then curate every raw row again."""
    for name in (spec.curated, spec.rejects, f"{spec.dataset}_processed", f"{spec.dataset}_claims"):
        if lake.exists(name):
            lake.truncate(name, lake.read(name).schema)
    return curate(spark, raw, rules, spec, lake, run_at, claim_all=True)


def curated_and_rejected(lake: Lake, spec: FeedSpec, with_batch: bool = False) -> DataFrame:
    """Both output tables as one frame with the contract columns."""
    cols = spec.output_columns() + (["batch_id"] if with_batch else [])
    parts = [lake.read(n).select(*cols) for n in (spec.curated, spec.rejects) if lake.exists(n)]
    if not parts:
        raise FileNotFoundError(f"no output tables for {spec.dataset}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
