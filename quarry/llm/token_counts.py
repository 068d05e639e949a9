"""Token counts of the parts of documents, from encoding each document once.

Encoding parts by themselves gives other tokens at their borders than training sees. So the
whole document is encoded, and each token's place in the text decides to which part it counts.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import read_documents

#: How the rank files split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space are too much for the library's pattern matching.
LONG_SPACE = re.compile(r"\s{10000,}")

_loaded: dict[int, tuple] = {}


def _encoding(source) -> tuple:
    """The encoding of a rank file, and the length in bytes of each of its tokens; one for each worker and broadcast."""
    import tiktoken

    key = hash(source.value)
    if key not in _loaded:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, source.value.splitlines())}
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        _loaded.clear()
        _loaded[key] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
    return _loaded[key]


def encode(encoding, text: str) -> list[int]:
    """Token ids of a text. A long run of white space is one piece, but for the last character if a word follows."""
    ids, start = [], 0
    for run in LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[start:run.start()]) + encoding._encode_single_piece(text[run.start():stop])
        start = stop
    return ids + encoding.encode_ordinary(text[start:])


def attribute(ends: np.ndarray, sizes: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens, which end at the bytes ``ends``, count to each of consecutive parts with ``sizes`` bytes.

    A token that crosses a border counts to the part with its first byte (``rule`` "first"),
    or to the one with its last ("last").
    """
    byte = ends - 1 if rule == "last" else np.append(0, ends)[:len(ends)]
    return np.bincount(np.searchsorted(np.cumsum(sizes), byte, "right"), minlength=len(sizes))[:len(sizes)]


def count_tokens(spark: SparkSession, parts: Column, rule: str = "first", path: str | None = None) -> Column:
    """Token counts for an array of strings that follow each other in one document.

    The array is NULL if ``parts`` is; a NULL or empty part has 0 tokens. The counts add up to
    those of the whole document. ``path`` is a rank file, by default byte_bpe_50k.tiktoken in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    if rule not in ("first", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        source = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<long>")
    def count(documents: pa.Array) -> pa.Array:
        encoding, token_sizes = _encoding(source)
        found = []
        for document in documents:
            texts = document.as_py()
            if texts is not None:
                sizes = np.array([len((t or "").encode()) for t in texts], np.int64)
                ids = encode(encoding, "".join(t or "" for t in texts))
                texts = attribute(np.cumsum(token_sizes[ids]) if ids else np.empty(0, np.int64), sizes, rule).tolist()
            found.append(texts)
        return pa.array(found, pa.list_(pa.int64()))

    return count(parts)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each line of each document: ``doc_id``, ``line`` from 0, and ``n_tokens``.

    A line's break belongs to it. NULL and empty texts have one line without tokens.
    """
    lines = F.split(F.coalesce("text", F.lit("")), r"(?<=\n)")
    return read_documents(spark, data_dir).select(
        "doc_id", F.posexplode(count_tokens(spark, lines)).alias("line", "n_tokens"))
