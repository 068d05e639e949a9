"""Names keyed by sound and labelled through a list of names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.phonetic import first_word, lookup_first, with_sound_key
from quarry.sources.raw import read_raw


def name_labels(shares: DataFrame) -> DataFrame:
    """Each listed name's sound key and ``label``: the sex with the larger share of its bearers, or "both" for equal shares."""
    label = (F.when(F.col("perc_female") > F.col("perc_male"), "female").when(F.col("perc_female") < F.col("perc_male"), "male")
             .when(F.col("perc_female") == F.col("perc_male"), "both"))
    return with_sound_key(shares.select("name_id", "name", label.alias("label")), "name").where("sound_key <> '' AND label IS NOT NULL")


def count_labels(titles: DataFrame, shares: DataFrame) -> DataFrame:
    """Per ``year`` and label, the number of ``titles`` whose author's first name has it: ``year``, ``label``, ``names``.

    Names that sound alike match. Of several matches the first in list order (``name_id``) gives
    the label, and names that sound like none are "unknown". Titles without an author are left out.
    """
    authors = titles.select("year", first_word(F.col("author")).alias("first_name")).where("first_name <> ''")
    labelled = lookup_first(with_sound_key(authors, "first_name"), name_labels(shares), "sound_key", "label", [F.col("name_id")], "unknown")
    return labelled.groupBy("year", "label").agg(F.count("*").alias("names"))


def name_label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many best-selling titles of each year are by women and by men, judged by the sound of their authors' first names."""
    return count_labels(read_raw(spark, data_dir, "yearly_title"), read_raw(spark, data_dir, "name_share"))
