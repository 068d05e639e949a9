"""A quality classifier learnt from trusted positives and unlabelled texts.

The model is a small network over surface features. It minimises the non-negative unbiased
risk: the risk of calling unlabelled texts negative, less what the positives among them
contribute by the class prior, but never less than zero. Labels of bad texts are not used.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import read_documents
from quarry.llm.words import blocks, find_words

#: Texts of each kind, trusted and unlabelled, that the model is fitted on at most.
SAMPLE_ROWS = 20_000
#: Bytes of text measured at once, which bounds a task's memory.
BLOCK_BYTES = 4 << 20
HIDDEN = 32
STEPS = 1500
BATCH = 1024
LETTER, DIGIT, MARK, UPPER = range(4)
BYTE_KINDS = np.full(256, MARK, np.uint8)
for _first, _last, _kind in ((0x80, 0xFF, LETTER), (0x61, 0x7A, LETTER), (0x41, 0x5A, UPPER), (0x30, 0x39, DIGIT)):
    BYTE_KINDS[_first:_last + 1] = _kind


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: its length, its words' lengths and endings, its marks, digits and capitals, and how it repeats itself."""
    words, n = find_words(texts), len(texts)
    owner, counts = words.owner(), np.diff(words.first)
    some, sizes = np.maximum(counts, 1), words.ends - words.starts
    kinds = BYTE_KINDS[words.data]

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, n)

    def inside(kind: int) -> np.ndarray:
        sums = np.append(0, np.cumsum(kinds == kind))
        return sums[words.ends] - sums[words.starts]

    marks, digits, capitals = inside(MARK), inside(DIGIT), inside(UPPER)
    last = words.data[words.ends - 1]
    letters = np.maximum(total(sizes), 1)
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.first[:-1], words.first[1:])])
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    by_word = [total(x) / some for x in (
        sizes / 10, marks == sizes, (marks > 1) & (marks < sizes), digits > 0, capitals > 0,
        last == ord("."), last == ord(","), again, sizes == 1, sizes > 12)]
    by_letter = [total(x) / letters for x in (marks, digits, capitals)]
    return np.column_stack([np.log1p(counts), np.log1p(distinct), distinct / some, *by_letter, *by_word])


class Model(NamedTuple):
    """``parameters`` is None if there was nothing to learn from."""

    centre: np.ndarray
    scale: np.ndarray
    parameters: list[np.ndarray] | None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each row of features to be of good quality."""
        if self.parameters is None:
            return np.full(len(rows), 0.5)
        inner, shift, outer, bias = self.parameters
        return 1 / (1 + np.exp(-(np.tanh(self.standard(rows) @ inner + shift) @ outer + bias)))

    def standard(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.centre) / self.scale, -6, 6)


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> list[np.ndarray]:
    """Parameters of the network with the least non-negative unbiased risk under the sigmoid loss."""
    random = np.random.default_rng(7)
    width = positive.shape[1]
    parameters = [random.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, STEPS + 1):
        rows = np.vstack([x[random.integers(len(x), size=BATCH)] for x in (positive, unlabelled)])
        hidden = np.tanh(rows @ parameters[0] + parameters[1])
        score = 1 / (1 + np.exp(-(hidden @ parameters[2] + parameters[3])))
        negative_risk = score[BATCH:].mean() - prior * score[:BATCH].mean()
        if negative_risk >= 0:
            pull = np.repeat([-2 * prior, 1.0], BATCH)
        else:  # the network has begun to learn the unlabelled texts by heart: undo that
            pull = np.repeat([prior, -1.0], BATCH)
        pull *= score * (1 - score) / BATCH
        back = pull[:, None] * parameters[2] * (1 - hidden ** 2)
        slopes = [rows.T @ back + 1e-4 * parameters[0], back.sum(axis=0), hidden.T @ pull + 1e-4 * parameters[2], pull.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            square[k] = 0.999 * square[k] + 0.001 * slope ** 2
            parameters[k] = parameters[k] - 3e-3 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return parameters


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None) -> Model:
    """Fit the network on two sets of feature rows.

    Without a ``prior`` a first network separates the two sets. Nearly all positives score
    above some value; the part of the unlabelled texts that does so too is the prior.
    """
    if not len(positive) or not len(unlabelled):
        return Model(np.zeros(0), np.ones(0), None)
    everything = Model(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-9, None)
    p, u = everything.standard(positive), everything.standard(unlabelled)
    if prior is None:
        first = everything._replace(parameters=minimise_risk(p, u, 0.5))
        prior = min(0.99, float((first.score(unlabelled) >= np.quantile(first.score(positive), 0.05)).mean()) / 0.95)
    return everything._replace(parameters=minimise_risk(p, u, prior))


def fold(parts: int) -> Column:
    """A fold from 0 to ``parts`` - 1 by the checksum of the document's id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def fit_documents(docs: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on the documents whose ids are in ``trusted`` and on ``docs`` as unlabelled ones.

    Of either at most ``sample_rows`` are used, those with the smallest hashes of their ids.
    """
    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in blocks(texts, BLOCK_BYTES) for row in features(texts[part]).tolist()], pa.list_(pa.float64()))

    def sample(ids: DataFrame) -> np.ndarray:
        few = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
        rows = docs.join(F.broadcast(few), "doc_id", "left_semi").select("doc_id", measured("text").alias("row"))
        return np.array([r.row for r in sorted(rows.collect(), key=lambda r: (r.doc_id, r.row))])

    return fit(sample(trusted), sample(docs))


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``quality_score``, from 0 to 1. NULL, empty and blank texts score 0."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for part in blocks(texts, BLOCK_BYTES):
            rows = features(texts[part])
            found.append(np.where(rows[:, 0] > 0, model.score(rows), 0.0))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return docs.withColumn("quality_score", score("text"))


def learnt_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Model:
    """The model of those rows of ``docs`` and of the labels that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return fit_documents(docs.filter(fold(3) != 1), labels.filter((fold(3) != 1) & (F.col("quality") == 1)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document. A third of the labels is held out, for measuring the model."""
    docs = read_documents(spark, data_dir)
    return score_documents(docs, learnt_model(spark, docs, data_dir)).select(
        "doc_id", (fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
