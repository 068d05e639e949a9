"""Profiling: column profiles, summary statistics, exact quantiles, histograms,
cross tables and correlation matrices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import union_all


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, rows, non-null, nulls, exact distinct non-null values.

    Each column has tasks of its own, which hold the values of that column alone.
    """
    def profile(name: str, kind: str) -> DataFrame:
        values = df.select(F.col(f"`{name}`").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0))
        return values.agg(total("n").alias("rows"), total(F.when(F.col("value").isNotNull(), F.col("n"))).alias("non_null"),
                          F.count("value").alias("distinct_values")).select(
            F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"), "rows", "non_null",
            (F.col("rows") - F.col("non_null")).alias("nulls"), "distinct_values")

    return union_all(*[profile(f.name, f.dataType.simpleString()) for f in df.schema.fields])


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation (position q * (n - 1), 0-based).

    Distributed: values are collapsed to (value, count), range-partitioned and
    given running counts (per-partition windows plus broadcast partition
    offsets); the order statistics needed are then picked by a range match
    against a handful of target positions. No task ever holds all values.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange("v").withColumn("__pid", F.spark_partition_id())
    within = Window.partitionBy("__pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("__cum", F.sum("c").over(within))
    totals = local.groupBy("__pid").agg(F.max("__cum").alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    cum = local.join(F.broadcast(offsets), "__pid").select(
        "v", (F.col("__cum") + F.col("__off") - F.col("c")).alias("start"),
        (F.col("__cum") + F.col("__off")).alias("end"))
    n = vals.count()
    if n == 0:
        return df.sparkSession.createDataFrame([(float(p), None) for p in probs], "prob double, value double")
    targets = []
    for p in probs:
        pos = p * (n - 1)
        lo = int(pos)
        hi = min(lo + 1, n - 1)
        targets.append((float(p), lo, hi, pos - lo))
    t = df.sparkSession.createDataFrame(targets, "prob double, lo long, hi long, frac double")
    lo_v = cum.join(F.broadcast(t), (F.col("lo") >= F.col("start")) & (F.col("lo") < F.col("end"))) \
        .select("prob", "frac", F.col("v").alias("v_lo"))
    hi_v = cum.join(F.broadcast(t), (F.col("hi") >= F.col("start")) & (F.col("hi") < F.col("end"))) \
        .select("prob", F.col("v").alias("v_hi"))
    return lo_v.join(hi_v, "prob").select(
        "prob", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value"))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact p25/p50/p75, max per column."""
    out = None
    for c in cols:
        x = F.col(c).cast("double")
        stats = df.agg(F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                       F.stddev_samp(x).alias("std"), F.min(x).alias("min"), F.max(x).alias("max"))
        q = (exact_quantiles(df, c, (0.25, 0.5, 0.75)).withColumn("column_name", F.lit(c))
             .groupBy("column_name").pivot("prob", [0.25, 0.5, 0.75]).agg(F.first("value"))
             .toDF("column_name", "p25", "p50", "p75"))
        row = stats.join(q, "column_name", "left").select(
            "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")
        out = row if out is None else out.unionByName(row)
    return out


def histogram(df: DataFrame, col: str, bins: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin also holds the maximum."""
    v = F.col(col).cast("double")
    vals = df.where(F.col(col).isNotNull())
    bounds = vals.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return vals.select(*by, F.lit(None).cast("int").alias("bin"))
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    else:
        b = F.lit(1)
    return (vals.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
            .select(*by, "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"), "rows"))


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Counts per ``row`` and each listed ``col`` value, zero-filled."""
    counted = df.where(F.col(col).isin(list(values)))
    return (counted.groupBy(row).pivot(col, list(values)).agg(F.count(F.lit(1)))
            .fillna(0, subset=list(values)))


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL if either is constant there."""
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a).cast("double"), F.when(both, b).cast("double")
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each over rows where both are non-NULL."""
    x = {c: F.col(c).cast("double") for c in cols}
    aggs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            aggs.append(correlation(x[a], x[b]).alias(f"c{i}_{j}"))
    one = df.agg(*aggs)
    pairs = F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"c{i}_{j}").alias("corr"))
        for i, a in enumerate(cols) for j, b in enumerate(cols)]))
    res = one.select(pairs)
    return res.withColumn("corr", F.when(~F.isnan("corr"), F.col("corr")))
