"""Topology loading: copy each CSV drop once, then insert-only merges.

Drops are loaded into a raw topology table exactly once each (tracked by
``source_file``), merging in columns that later drops add. Each row then goes
to the curated side when its element code has at most 12 characters, else to
the rejected side, and is inserted unless that side already holds its key from
an earlier drop. Keys compare NULL-safely, so NULL-key rows are not re-inserted
on every run.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.plans.feeds import ACTOR
from quarry.session import checkpoint
from quarry.sources.lake import Lake

KEY = ("num_hsi", "cod_gr_elem", "designation", "cod_pt")
RAW = "topology_raw"
TARGET = "topology_silver"
OUT_COLUMNS = ("side", "num_hsi", "cod_ac", "cod_gr_elem", "designation", "cod_pt", "source_file",
               "crtd_dttm", "crtd_by")


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def copy_into(lake: Lake, drops: DataFrame, name: str = RAW) -> DataFrame:
    """Append the drop files not loaded before; returns the rows appended."""
    if lake.exists(name):
        loaded = read_loaded(lake, name).select("source_file").distinct()
        fresh = drops.join(loaded, "source_file", "left_anti")
    else:
        fresh = drops
    lake.append(fresh, name)
    return fresh


def file_name() -> Column:
    """The name of the file that a row comes from; Spark has it encoded as in a URL."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def load_files(lake: Lake, folder: str, name: str = RAW) -> int:
    """Append the CSV files of ``folder`` that the table doesn't hold yet, all at once; returns how many.

    Columns are matched by the names in each file's header, and new ones are added to the table.
    All fields stay text as written; empty ones are NULL. ``source_file`` is the file's name.
    Files with the same header are read together. A quoted field may hold line breaks, so each
    file is read by one task.
    """
    lines = lake.spark.read.text(folder).select(
        file_name().alias("source_file"), F.col("_metadata.file_path").alias("path"), "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    files = lines.groupBy("source_file", "path").agg(F.min_by("value", "place").alias("header"))
    if lake.exists(name):
        files = files.join(read_loaded(lake, name).select("source_file").distinct(), "source_file", "left_anti")
    by_header: dict[str, list[str]] = {}
    for file in files.collect():  # one short row for each new file
        # The reader takes patterns, and the listing gives encoded paths.
        path = re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(file.path))
        by_header.setdefault(file.header, []).append(path)
    if not by_header:
        return 0
    parts = []
    for header, paths in by_header.items():
        columns = next(csv.reader([header]))
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        rows = lake.spark.read.csv(paths, schema=schema, header=True, multiLine=True, escape='"')
        parts.append(rows.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in columns if c != "source_file"],
                                 file_name().alias("source_file")))
    lake.append(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts), name)
    return sum(map(len, by_header.values()))


def read_loaded(lake: Lake, name: str = RAW) -> DataFrame:
    """All rows of the raw table, with the columns of all loads."""
    return lake.spark.read.option("mergeSchema", True).parquet(lake.path(name))


def merge_insert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: str = "source_file", cond: Column | None = None) -> DataFrame:
    """Source rows to insert: first arrival of each key, absent from the target.

    A key's rows are inserted only from the earliest ``order`` value holding
    it (so rows of one drop sharing a key all go in). The earliest value per
    key is an aggregate with map-side combining; joining it back matches one
    row per key, so a hot key cannot multiply rows.
    """
    if cond is not None:
        source = source.where(cond)
    first = source.groupBy(*keys).agg(F.min(order).alias("__first"))
    s = source.alias("s")
    f = first.alias("f")
    on = null_safe_on(s, f, keys) & (F.col(f"s.{order}") == F.col("f.__first"))
    picked = s.join(f, on, "left_semi")
    if target is not None:
        t = target.select(*keys).distinct().alias("t")
        picked = picked.alias("p").join(t, null_safe_on(picked.alias("p"), t, keys), "left_anti")
    return picked


def load_topology(lake: Lake, drops: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Load new drops and merge them into both sides; returns the rows inserted."""
    copy_into(lake, drops)
    raw = read_loaded(lake)
    num = F.regexp_replace(F.col("num_hsi"), r"^\s+|\s+$", "").try_cast("bigint")
    side = F.when(F.coalesce(F.length("cod_gr_elem") <= 12, F.lit(False)), "curated").otherwise("rejected")
    rows = raw.select(side.alias("side"), num.alias("num_hsi"), "cod_ac", "cod_gr_elem", "designation",
                      "cod_pt", "source_file")
    target = lake.read(TARGET) if lake.exists(TARGET) else None
    keys = ("side", *KEY)
    new = merge_insert(target, rows, keys).select(
        *rows.columns, F.lit(run_at).cast("timestamp").alias("crtd_dttm"), F.lit(ACTOR).alias("crtd_by"))
    frozen = checkpoint(new)
    lake.append(frozen, TARGET, ["side"])
    return frozen.select(*OUT_COLUMNS)


SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in OUT_COLUMNS])
