"""Document fingerprints by consistent weighted sampling.

A document is a bag of words, each weighted by how often it occurs. Each sample draws,
for a word and its weight, a value from gamma and uniform variates that depend on the word
alone; the word with the smallest value is the sample. Two documents agree in a sample with
a probability equal to their generalised Jaccard similarity: the sum over all words of the
smaller weight, divided by the sum of the larger.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quarry.llm.words import blocks, find_words, mix

#: Samples in a fingerprint. The likeness of two fingerprints has a standard error of 0.5 / sqrt(SAMPLES) at most.
SAMPLES = 64
#: Bytes of text whose words are found at once, and whose samples are drawn at once. They bound a task's memory.
WORD_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
#: For each sample six odd multipliers, each of which makes another hash of a word.
SEEDS = mix(np.arange(1, 6 * SAMPLES + 1, dtype=np.uint64)).reshape(SAMPLES, 6) | np.uint64(1)


def _uniform(words: np.ndarray, seed: np.uint64) -> np.ndarray:
    """A number between 0 and 1 for each word, from the upper half of its product with the seed."""
    return (words * seed).view("<u4")[1::2].astype(np.float32) * np.float32(2.0 ** -32) + np.float32(2.0 ** -33)


def draw(words: np.ndarray, log_weights: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each weighted word its value in one sample, as bits that sort like it, and below them 16 bits that name it."""
    r = -np.log(_uniform(words, seeds[0]) * _uniform(words, seeds[1]))
    r = np.maximum(r, np.float32(1e-7))
    c = np.maximum(-np.log(_uniform(words, seeds[2]) * _uniform(words, seeds[3])), np.float32(1e-7))
    b = _uniform(words, seeds[4])
    level = np.floor(log_weights / r + b)
    value = (np.log(c) - r * (level - b + np.float32(1))).view(np.int32)
    order = (value ^ ((value >> 31) & 0x7FFFFFFF)).astype(np.int64)
    name = (words + level.astype(np.int64).view(np.uint64)) * seeds[5] >> np.uint64(48)
    return (order << 16) | name.view(np.int64)


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of SAMPLES 16-bit values for each text; zeros for a text without words."""
    bags = []
    for part in blocks(texts, WORD_BYTES):
        found = find_words(texts[part])
        bags += [np.unique(found.hashes[a:b], return_counts=True) for a, b in zip(found.first[:-1], found.first[1:])]
    sizes = np.array([len(words) for words, _ in bags])
    prints = np.zeros((len(texts), SAMPLES), "<u2")
    full = np.flatnonzero(sizes)
    if not len(full):
        return prints
    pairs = np.empty(sizes.sum(), [("word", "u8"), ("weight", "i8")])
    pairs["word"] = np.concatenate([words for words, _ in bags])
    pairs["weight"] = np.concatenate([counts for _, counts in bags])
    key = mix(pairs["word"]) + pairs["weight"].view(np.uint64)
    _, first, which = np.unique(key, return_index=True, return_inverse=True)
    words, log_weights = pairs["word"][first], np.log(pairs["weight"][first]).astype(np.float32)
    starts = (np.cumsum(sizes) - sizes)[full]
    for k in range(SAMPLES):
        smallest = np.minimum.reduceat(draw(words, log_weights, SEEDS[k])[which], starts)
        prints[full, k] = (smallest & 0xFFFF).astype("<u2")
    return prints


def fingerprint(text: str):
    """A column of fingerprints of the texts in column ``text``: SAMPLES 16-bit values as binary.

    Equal texts have equal fingerprints. NULL counts as the empty text, whose fingerprint is all zeros.
    """

    @F.arrow_udf("binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array([bytes(x) for part in blocks(texts, BLOCK_BYTES) for x in fingerprints(texts[part])], pa.binary())

    return fingerprint_texts(F.col(text))


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """The part of the samples in which two fingerprints agree; NULL if one is NULL."""
    return pa.array([None if x is None or y is None else float((np.frombuffer(x, "<u2") == np.frombuffer(y, "<u2")).mean())
                     for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))
