"""Classification and regression metrics as distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def f_beta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = beta * beta
    return _safe_div(F.lit(1 + b2) * precision * recall, F.lit(b2) * precision + recall)


def binary_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    return df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def binary_metrics(df: DataFrame, label: str, prediction: str, betas: Sequence[float] = (1.0, 5.0)) -> DataFrame:
    """tp, fp, fn, tn, precision, recall and F-beta of class 1 (0 when undefined)."""
    c = binary_counts(df, label, prediction)
    precision = _safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    out = c.withColumn("precision", precision).withColumn("recall", recall)
    for b in betas:
        out = out.withColumn(f"f{int(b) if float(b).is_integer() else b}", f_beta(F.col("precision"), F.col("recall"), b))
    return out


def prefix_sums(df: DataFrame, order: str, cols: Sequence[str]) -> DataFrame:
    """Running totals of ``cols`` in ``order`` (exclusive: rows strictly before).

    Range partitioning plus per-partition windows and broadcast partition
    offsets; no single task sees all rows.
    """
    # Checkpointed: range bounds are sampled anew each time, and both passes need the same.
    ranged = checkpoint(df.repartitionByRange(order).withColumn("__pid", F.spark_partition_id()))
    within = Window.partitionBy("__pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"__b_{c}") for c in cols])
    totals = ranged.groupBy("__pid").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                       for c in cols])
    joined = local.join(F.broadcast(offsets), "__pid")
    return joined.select(*df.columns, *[(F.col(f"__b_{c}") + F.col(f"__o_{c}")).alias(f"{c}_before") for c in cols])


def roc_auc(df: DataFrame, label: str, score: str) -> Column | float | None:
    """Area under the ROC curve: P(score of a positive > score of a negative), ties counting half.

    Scores are collapsed to (score, positives, negatives) first, so the rank
    sum runs over distinct scores only.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    grouped = rows.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    cum = prefix_sums(grouped, "s", ["neg"])
    agg = cum.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * F.lit(0.5))).alias("num"),
                  F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    if not agg["p"] or not agg["n"]:
        return None
    return float(agg["num"]) / (float(agg["p"]) * float(agg["n"]))


def log_loss(probability: Column) -> Column:
    """Mean cross-entropy, from the probability given to each row's true class; 1e-15 stands for less."""
    return F.avg(-F.ln(F.greatest(probability, F.lit(1e-15))))


def squared_loss(actual: Column, predicted: Column) -> Column:
    return F.avg((actual - predicted) * (actual - predicted))


def confusion(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    return df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))


def class_report(df: DataFrame, actual: str, predicted: str, classes: Sequence[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support; macro and weighted means; accuracy."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(F.col(actual) == F.col(predicted)).alias("right")]
    for i, c in enumerate(classes):
        aggs += [F.count_if((F.col(actual) == c) & (F.col(predicted) == c)).alias(f"tp{i}"),
                 F.count_if(F.col(predicted) == c).alias(f"pp{i}"),
                 F.count_if(F.col(actual) == c).alias(f"sup{i}")]
    r = df.agg(*aggs).first()
    rows = []
    for i, c in enumerate(classes):
        tp, pp, sup = r[f"tp{i}"], r[f"pp{i}"], r[f"sup{i}"]
        p = tp / pp if pp else 0.0
        rc = tp / sup if sup else 0.0
        f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
        rows.append((c, p, rc, f1, sup))
    total = r["total"]
    n = len(rows)
    macro = tuple(sum(x[j] for x in rows) / n for j in (1, 2, 3))
    weighted = tuple(sum(x[j] * x[4] for x in rows) / total if total else 0.0 for j in (1, 2, 3))
    rows.append(("macro avg", *macro, total))
    rows.append(("weighted avg", *weighted, total))
    rows.append(("accuracy", None, None, r["right"] / total if total else 0.0, total))
    return spark.createDataFrame(rows, "name string, precision double, recall double, f1 double, support bigint")


def grouped_roc_auc(df: DataFrame, group: str, label: str, score: str, count: str | None = None) -> DataFrame:
    """ROC AUC per group (ties counting half), from per-(group, score) class counts.

    With ``count``, a row stands for as many equal ones as that column says.
    """
    n = F.col(count) if count else F.lit(1)
    grouped = df.groupBy(group, F.col(score).cast("double").alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, n).otherwise(0)).alias("pos"), F.sum(F.when(F.col(label) == 0, n).otherwise(0)).alias("neg"))
    # Running totals go on from one group to the next; a group's smallest one is what came before it.
    cum = prefix_sums(grouped.withColumn("place", F.struct(group, "s")), "place", ["neg"])
    wins = F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)) - F.sum("pos") * F.min("neg_before")
    return cum.groupBy(group).agg(F.try_divide(wins, F.sum("pos") * F.sum("neg")).alias("auc"))
