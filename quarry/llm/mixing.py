"""Mix sources to target weights along a curriculum.

A schedule gives each source a weight in each phase of training. Its shares, summed over
the phases, are the source's demand for words. The demand curve is then inverted: a
document at some word offset of its source's stream gets the moment of training at
which the source has consumed that many words. Sorted by it, the documents follow the
schedule. All steps are DataFrame operations on sizes; texts move only in the last sort.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import read_documents, stored

#: Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def measure(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc`` (a struct of the named columns, or of all), ``source``, ``size`` in words, and ``ticket``.

    Documents of a source are taken in the order of their tickets, a hash of id and text.
    """
    return docs.select(F.struct(*(columns or ["*"])).alias("doc"), "source", count_words().alias("size"),
                       F.xxhash64("doc_id", "text").alias("ticket"))


def demand(sizes: DataFrame, schedule: DataFrame, max_epochs: int) -> DataFrame:
    """What the mix takes of each source: ``source``, ``source_size``, ``target`` and ``curve``.

    ``sizes`` has ``source`` and ``source_size``; ``schedule`` has ``source``, ``phase``
    (0, 1, ...), ``length`` (the phase's part of training) and ``weight``. The mix is as long
    as all sources together. A target stops at ``max_epochs`` times the source's size, and
    the others share the excess by weight until none is above. A source without a weight
    gets 0. The list of sources is configuration: its windows run in one task.
    """
    share = (F.col("length") / F.sum("length").over(Window.partitionBy("source"))
             * F.col("weight") / F.sum("weight").over(Window.partitionBy("phase")))
    so_far = Window.partitionBy("source").orderBy("phase").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    phases = (schedule.withColumn("part", share)
              .withColumn("until", F.sum("part").over(so_far)).withColumn("end", F.sum("length").over(so_far))
              .groupBy("source").agg(F.sum("part").alias("share"), F.sort_array(F.collect_list(
                  F.struct("phase", "until", "part", "end", "length"))).alias("curve")))
    named = phases.withColumnRenamed("source", "planned")
    sources = (sizes.join(named, F.col("source").eqNullSafe(F.col("planned")), "left").drop("planned")
               .withColumn("share", F.coalesce("share", F.lit(0.0)))
               .withColumn("most", F.col("source_size") * F.lit(max_epochs)))
    # A source is full once the level (words for each unit of share) at which all get what they may reaches its limit.
    level = F.when(F.col("share") > 0, F.col("most") / F.col("share")).otherwise(F.lit(math.inf))
    everything = Window.partitionBy()
    by_level = Window.orderBy("level", F.col("source").asc_nulls_first())
    taken_if_full = (F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                     + F.col("level") * F.coalesce(F.sum("share").over(by_level.rowsBetween(1, Window.unboundedFollowing)), F.lit(0.0)))
    total = F.sum("source_size").over(everything)
    rest = total - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_share = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("share"))).over(everything)
    target = (F.when(F.col("share") == 0, 0.0).when(F.col("full"), F.col("most").cast("double"))
              .otherwise(rest * F.col("share") / open_share))
    return (sources.withColumn("level", level)
            .withColumn("full", (F.col("share") > 0) & (taken_if_full <= total))
            .withColumn("target", target).select("source", "source_size", "target", "share", "curve"))


def place(rows: DataFrame, measured: DataFrame, sources: DataFrame) -> DataFrame:
    """Add to measured ``rows`` what the mix takes of each: ``source_size``, ``target``, ``taken``, ``copies``.

    ``copies`` lists the document's appearances as (``position`` from 0 to 1, ``words``). Every
    appearance is whole, but for the one at which its source reaches its target: that is cut
    there. ``measured`` are the measures of all documents, of which ``rows`` may carry more.

    A document's offset in its source is the sum over earlier bins of tickets plus the sum
    within its bin. There are as many bins as the square root of the number of documents,
    so that neither sum needs more than about that many rows of a source in one task.
    """
    bins = max(1, math.isqrt(measured.count()))
    bin_of = F.pmod("ticket", F.lit(bins)).alias("bin")
    before = Window.partitionBy("of").orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (measured.groupBy(F.col("source").alias("of"), bin_of).agg(F.sum("size").alias("bin_size"))
              .withColumn("start", F.sum("bin_size").over(before) - F.col("bin_size"))
              .join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("source", "bin_size")
              .withColumnRenamed("bin", "of_bin"))
    within = Window.partitionBy("source", "bin").orderBy("ticket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("bin", bin_of).withColumn("sum", F.sum("size").over(within))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("of_bin")))
              .withColumn("offset", F.col("start") + F.col("sum") - F.col("size"))
              .withColumn("words", F.round(F.round("target", 6)).cast("long"))  # a sum of phases may miss a half by a rounding error
              .withColumn("epochs", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0)))
    last = F.greatest(F.lit(0), F.least("size", F.col("words") - F.col("epochs") * F.col("source_size") - F.col("offset")))

    def position(epoch: Column) -> Column:
        """The moment at which the source's demand reaches the copy's first word."""
        reached = (epoch * F.col("source_size") + F.col("offset")) / F.col("words") * F.col("share")
        step = F.element_at(F.filter("curve", lambda p: (p["part"] > 0) & (reached <= p["until"] + 1e-12)), 1)
        return step["end"] - step["length"] * (step["until"] - reached) / step["part"]

    whole = F.when(F.col("epochs") > 0, F.transform(F.sequence(F.lit(0), F.col("epochs") - 1), lambda e: F.struct(
        position(e).alias("position"), F.col("size").alias("words")))).otherwise(F.array())
    cut = F.when(F.col("last") > 0, F.array(F.struct(
        position(F.col("epochs")).alias("position"), F.col("last").alias("words")))).otherwise(F.array())
    return (placed.withColumn("last", last).withColumn("taken", F.col("epochs") * F.col("size") + F.col("last"))
            .withColumn("copies", F.filter(F.concat(whole, cut), lambda c: c["words"] > 0))
            .select("doc", rows["source"], "size", "source_size", "target", "taken", "copies"))


def source_sizes(measured: DataFrame) -> DataFrame:
    return measured.groupBy("source").agg(F.sum("size").alias("source_size"))


def rotating_weights(sizes: DataFrame) -> DataFrame:
    """A schedule of three phases: sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, 3, ... on the whole.

    Earlier sources weigh more in the first phase, and later ones in the last. The weights of
    each phase have the same sum, so that the shares over all phases are those of the whole.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    middle = F.sum(F.col("whole") * F.col("rank")).over(everything) / F.sum("whole").over(everything)
    return (sizes.select("source", rank.alias("rank")).withColumn("whole", ((F.col("rank") - 1) % 3 + 1).cast("double"))
            .withColumn("lean", (F.col("rank") - middle) / F.count("*").over(everything))
            .select("source", "whole", "lean", F.explode(F.array(*map(F.lit, range(3)))).alias("phase"))
            .select("source", "phase", F.when(F.col("phase") == 1, 0.5).otherwise(0.25).alias("length"),
                    (F.col("whole") * (1 + (F.col("phase") - 1) * F.col("lean"))).alias("weight")))


def mix_documents(docs: DataFrame, schedule: DataFrame | None = None, max_epochs: int = 3, position: str | None = None) -> DataFrame:
    """The training stream: documents in the order of their positions, with the columns of ``docs``.

    A document appears as often as the mix takes it, whole each time. ``schedule`` is as in
    demand(), by default rotating_weights(). Documents without words belong to no position and
    are left out. An empty table gives an empty stream. ``position`` names a column for the
    positions, from 0 to 1, which keep the order when the stream is stored.
    """
    measured = stored(measure(docs, "doc_id"), "mix-sizes")
    sizes = source_sizes(measured)
    sources = demand(sizes, rotating_weights(sizes) if schedule is None else schedule, max_epochs)
    copies = place(measure(docs), measured, sources).select("doc", F.explode("copies").alias("copy"))
    stream = copies.orderBy("copy.position", "doc.doc_id")
    if position is None:
        return stream.select("doc.*")
    return stream.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c != position), F.col("copy.position").alias(position))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mix by rotating weights takes, in the order of first appearance.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``first_position`` (NULL if not taken).
    """
    measured = stored(measure(read_documents(spark, data_dir), "doc_id"), "mix-sizes")
    sizes = source_sizes(measured)
    placed = place(measured, measured, demand(sizes, rotating_weights(sizes), 3))
    return placed.select("doc.doc_id", "size", "source_size", "target", "taken",
                         F.try_element_at("copies", F.lit(1))["position"].alias("first_position")
                         ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
