"""Groups of spelling variants: words that one edit turns into a much more frequent word.

Two words that differ by one edit share their first or their last half. So each word is
filed under both, and only words filed together are compared. They are sorted, and one pass
over the sorted list fills the edit matrices of all of them at once: rows for the letters
that a word shares with the one before it are kept, and a matrix row has three cells, as
others are above one edit. As soon as no word is within one edit of the letters read so far,
the pass skips all words that begin with them.
"""

from __future__ import annotations

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import meeting_units, read_documents, stored

#: Runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words filed together that are compared at once; more are dealt into such parts.
PART = 20_000


def misspell(word: Column, seed: Column, one_in: int = 199) -> Column:
    """``word`` without one of its letters, for one in so many seeds. Such typing errors are what the grouping has to find."""
    at = (seed % F.length(word)).cast("int")
    return F.when(seed % one_in == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def near_words(words: list[str], shared: int) -> list[tuple[int, int]]:
    """Pairs of different words with one edit between them. ``words`` are sorted, and begin with the same ``shared`` letters."""
    longest = max(map(len, words)) - shared
    letters = np.full((longest + 3, len(words)), -1, np.int32)
    letters[1:-2] = np.array([w[shared:].ljust(longest, "\0") for w in words], f"<U{longest}").view(np.int32).reshape(len(words), -1).T
    sizes, found = np.array([len(w) for w in words]), []
    # For each number of letters read: the words still within one edit, and for each of them the edits after one letter less, as many, one more.
    rows = [(np.arange(len(words)), np.tile(np.array([[1], [0], [1]], np.int8), len(words)))]
    shares = [0, *(len(commonprefix(pair)) - shared for pair in pairwise(words))]
    for k, word in enumerate(words):
        if shares[k] >= len(rows):
            continue
        del rows[shares[k] + 1:]
        for depth in range(len(rows) - 1, len(word) - shared):
            others, before = rows[-1]
            later = others.searchsorted(k, "right")  # each pair is found at its first word
            if later == len(others):
                break
            others, before = others[later:], before[:, later:]
            less, same, more = before + (letters[depth:depth + 3, others] != letters[depth + 1, k])
            less = np.minimum(less, before[1] + 1)
            same = np.minimum(np.minimum(same, before[2] + 1), less + 1)
            row = np.array((less, same, np.minimum(more, same + 1)))
            near = (row.min(axis=0) <= 1).nonzero()[0]
            if not len(near):
                break
            rows.append((others[near], row[:, near]))
        else:
            others, row = rows[-1]
            side = sizes[others] - len(word) + 1
            fits = ((others > k) & (side >= 0) & (side <= 2)).nonzero()[0]
            found += [(k, o) for o in others[fits][row[side[fits], fits] == 1].tolist()]
    return found


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for words of at least ``shortest`` letters that occur ``least`` times.

    A-Z count as a-z. misspell() is applied to each document's words, with the doc_id and the
    word as seed (a NULL id counts as empty).
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{shortest},}})"))).alias("run")).select(
        "doc_id", F.translate("run", UPPER, UPPER.lower()).alias("run"))
    seed = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "run"))
    return (runs.withColumn("seed", seed).select(misspell(F.col("run"), F.col("seed")).alias("word")).groupBy("word")
            .agg(F.count("*").alias("n")).filter((F.length("word") >= shortest) & (F.col("n") >= least)))


def near_pairs(words: DataFrame, count: int) -> DataFrame:
    """``a`` and ``b``: every two of the ``count`` different ``word``s that one inserted, deleted or replaced letter tells apart."""
    # Of two such words, the longer with L letters, one edit leaves the first or the last L // 2 letters as they are.
    halves = F.explode(F.expr("""flatten(transform(array(length(word), length(word) + 1), size -> array(
        named_struct('shared', size div 2, 'size', size, 'text', word), named_struct('shared', size div 2, 'size', -size, 'text', reverse(word)))))"""))
    filed = words.select(halves.alias("half")).select(
        "half.shared", F.col("half.size").alias("side"), "half.text",
        F.concat_ws(":", "half.size", F.substring("half.text", F.lit(1), F.col("half.shared"))).alias("key"))

    def compare(unit: pa.Table) -> pa.Table:
        found: list[tuple[str, str]] = []
        unit = unit.group_by(["key", "side", "shared"]).aggregate([("text", "distinct")])
        for texts, side, shared in zip(*(unit.column(c) for c in ("text_distinct", "side", "shared"))):
            if len(texts) > 1:
                texts = sorted(texts.as_py())
                pairs = [(texts[a], texts[b]) for a, b in near_words(texts, shared.as_py())]
                found += [tuple(sorted(pair)) for pair in (pairs if side.as_py() > 0 else [(a[::-1], b[::-1]) for a, b in pairs])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.string()), "b": pa.array([b for _, b in found], pa.string())})

    return meeting_units(filed, "key", "text", PART, 4 * count).groupBy("unit").applyInArrow(compare, "a string, b string").distinct()


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that lead on from it; ``forms`` has ``word`` and ``form``, without circles.

    Each round doubles the number of forms that are followed.
    """
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = stored(now.join(onward, "root", "left"), "forms")
        if now.filter("next IS NOT NULL").isEmpty():
            return now.select("word", "root")
        now = now.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Lead each word to the spelling that it is a variant of.

    ``words`` has different ``word``s and how often each occurs, ``n``. A word's ``form`` is
    the most frequent of the words that are one edit away, the first in code-point order
    among equals, if it is at least ``times`` as frequent (more than once); else NULL.
    Returns ``word``, ``form``, ``root`` (the last form that forms lead to, or the word
    itself), ``n``, ``n_near`` (words one edit away) and ``form_n``. No words give no rows.
    """
    words = stored(words, "vocabulary")
    pairs = stored(near_pairs(words, words.count()), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = (both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b").groupBy(F.col("a").alias("word"))
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best")))
    enough = -F.col("best.less") >= times * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.less")).alias("form_n")), "word-forms")
    return known.join(follow(known.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which are misspelt on purpose."""
    return group_variants(count_words(read_documents(spark, data_dir)))
