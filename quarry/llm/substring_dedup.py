"""Remove passages that an earlier document has already, by difference-cover anchors.

A window of 13 words that two documents share holds, at the same place in both, a shorter
window whose position in either document is 0, 1 or 3 modulo 7: these three numbers differ
by every number modulo 7. So only such anchors are compared first, 3 of 7 positions. Only
around anchors that several documents have are they extended to whole windows, and of
these the ones that start in a document with a smaller id are removed.

Both comparisons run alike. A task sorts the hashes of a block of documents and settles
what the block shows by itself. It sends each hash once, with the first document that has
it, to the task for that part of all hashes. A passage that is in a third of all documents
thus arrives there once for each block, and never as pairs of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.storage import read_documents
from quarry.llm.words import Words, find_words, hash_windows, small_batches

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
#: Any two positions meet in the cover after fewer than PERIOD steps; the rest of the window is the anchor.
ANCHOR = WINDOW - PERIOD + 1
#: Stands for a NULL id, which comes before all others.
NO_ID = -(1 << 63)
SENT = "part int, settled boolean, ids binary, hashes binary"


def anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors of texts that are long enough for a window."""
    hashes, at = hash_windows(words, ANCHOR)
    text = words.owner()[at]
    chosen = np.isin((at - words.first[text]) % PERIOD, COVER) & (np.diff(words.first)[text] >= WINDOW)
    return hashes[chosen], at[chosen]


def _groups(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of hash and id once, by hash and then id; which are the first of their hash, and which have company."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
    hashes, ids = hashes[new], ids[new]
    first = np.ones(len(hashes), bool)
    first[1:] = hashes[1:] != hashes[:-1]
    last = np.append(first[1:], True)[:len(hashes)]
    return hashes, ids, first, ~(first & last)


def send(hashes: np.ndarray, ids: np.ndarray, parts: int, spare_first: bool) -> pa.RecordBatch:
    """What a block tells each part: its hashes with their first ids, and ids for which the block settles the matter."""
    hashes, ids, first, company = _groups(hashes, ids)
    rows: list[tuple] = []
    for settled, chosen in ((False, first), (True, company & ~first if spare_first else company)):
        h, d = hashes[chosen], ids[chosen]
        part = (h % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((d, part))
        h, d, part = h[order], d[order], part[order]
        cuts = np.flatnonzero(np.diff(part)) + 1
        rows += [(int(part[a]), settled, d[a:b].tobytes(), h[a:b].tobytes())
                 for a, b in zip([0, *cuts], [*cuts, len(h)]) if b > a]
    columns = list(zip(*rows)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                                      ["part", "settled", "ids", "hashes"])


def compare(sent: DataFrame, spare_first: bool) -> DataFrame:
    """``id`` and ``found``: the hashes that each document has in common with others.

    With ``spare_first`` the document with the smallest id is not told of a hash.
    """
    def settle(group: pa.Table) -> pa.Table:
        known = group.column("settled").to_numpy()
        hashes, ids = ([np.frombuffer(x, t) for x in group.column(c).to_pylist()] for c, t in (("hashes", "u8"), ("ids", "i8")))
        told = [(h, d) for h, d, k in zip(hashes, ids, known) if k]
        asked = [(h, d) for h, d, k in zip(hashes, ids, known) if not k]
        if asked:
            h, d, first, company = _groups(*map(np.concatenate, zip(*asked)))
            chosen = company & ~first if spare_first else company
            told.append((h[chosen], d[chosen]))
        h, d = map(np.concatenate, zip(*told))
        return pa.table({"id": d, "hash": h.view("i8")})

    found = sent.groupBy("part").applyInArrow(settle, "id long, hash long")
    return found.groupBy("id").agg(F.collect_set("hash").alias("found"))


def _in_blocks(work: Callable, schema: str, df: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            yield work(batch)

    return df.mapInArrow(run, schema)


def _found(batch: pa.RecordBatch, hashes: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Which of the hashes are among those found for their text."""
    lists = batch.column("found")
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    wanted = lists.flatten().to_numpy(zero_copy_only=False).view("u8")
    salt = np.arange(size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.isin(hashes ^ salt[text], wanted ^ np.repeat(salt, counts))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words covered by a window that also starts in a document with a smaller id.

    Returns for each of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the
    other words joined by single spaces. Words are runs of characters other than ASCII white
    space, and are compared as they are. Windows are judged on the input. Rows with the same
    id don't count as earlier than each other; a NULL id is smaller than all others. NULL and
    empty texts have no words.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")

    def send_anchors(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        hashes, at = anchors(words)
        return send(hashes, batch.column("id").to_numpy()[words.owner()[at]], parts, False)

    def send_windows(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Windows that hold an anchor found elsewhere, at one of its first PERIOD positions."""
        words = find_words(batch.column("text"))
        owner = words.owner()
        hashes, at = anchors(words)
        common = at[_found(batch, hashes, owner[at], batch.num_rows)]
        near = np.zeros(len(owner) + 1, np.int64)
        np.add.at(near, np.maximum(common - PERIOD + 1, 0), 1)
        np.add.at(near, common + 1, -1)
        hashes, at = hash_windows(words, WINDOW)
        chosen = np.cumsum(near)[at] > 0
        return send(hashes[chosen], batch.column("id").to_numpy()[owner[at[chosen]]], parts, True)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(batch.column("text"))
        hashes, at = hash_windows(words, WINDOW)
        repeated = at[_found(batch, hashes, words.owner()[at], batch.num_rows)]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        cover[repeated] += 1
        cover[repeated + WINDOW] -= 1
        keep = np.cumsum(cover)[:-1] == 0
        counts = np.diff(words.first)
        sums = np.append(0, np.cumsum(~keep))
        removed = sums[words.first[1:]] - sums[words.first[:-1]]
        data, starts, ends = words.data.tobytes(), words.starts, words.ends
        kept = [b" ".join([data[s:e] for s, e in zip(starts[a:b][keep[a:b]].tolist(), ends[a:b][keep[a:b]].tolist())])
                for a, b in zip(words.first[:-1], words.first[1:])]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                           pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    # What is found grows with the documents, so it is never broadcast.
    common = compare(_in_blocks(send_anchors, SENT, texts.select("id", "text")), False)
    repeated = compare(_in_blocks(send_windows, SENT, texts.join(common.hint("merge"), "id", "left")), True)
    return _in_blocks(cut, "doc_id long, n_words long, n_removed long, kept_text string", texts.join(repeated.hint("merge"), "id", "left"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each document and a digest of what remains of it."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
