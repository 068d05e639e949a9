"""Near-duplicate documents by SimHash fingerprints, compared around anchor points.

A fingerprint has 64 bits. Two that differ in at most 3 of them differ in at most one
bit of the first 31 or of the next 31. The anchors of each such half are the codewords of
the Hamming code of length 31: every point of the half is at most one bit (the covering
radius) from exactly one of them, its home. A fingerprint is copied to all anchors within
two bits, the radius plus the one bit by which partners may differ there. So two partners
meet at the home of either, and only fingerprints that share an anchor are compared.

Equal fingerprints are one row from the start, and an anchor reports a spanning forest of
its links, so that large groups of copies never turn into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import components
from quarry.llm.storage import join_groups, meeting_units, read_documents, stored
from quarry.llm.words import small_batches

SEED = 42
#: Differing bits that still link two fingerprints.
THRESHOLD = 3
LENGTH = 31
#: Shingles whose hashes are held at once.
SHINGLES = 1 << 18
#: Fingerprints of one anchor that are compared at once; more are dealt into such parts.
PART = 20_000
#: Stands for a NULL id, which comes before all others.
NO_ID = -(1 << 63)


def _flips() -> np.ndarray:
    """For each syndrome of the code, the 16 changes that lead to the anchors within two bits, home first.

    The syndrome of a point is the sum (XOR) of the numbers, from 1, of its set bits. A
    codeword's syndrome is 0, and no other codeword is within two bits of it.
    """
    bit = [0, *(1 << k for k in range(LENGTH))]
    rows = [sorted((bit[p] ^ bit[p ^ s] for p in range(LENGTH + 1) if p > p ^ s), key=int.bit_count) for s in range(1, LENGTH + 1)]
    return np.array([[0] * 16, *rows], np.int64)


FLIPS = _flips()


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """The SimHash of a text's runs of ``width`` words, each as often as it occurs, as a signed 64-bit number.

    A bit is set if it is in more than half of the runs' hashes. A shorter text is one run,
    and a text without words has the fingerprint 0. A-Z count as a-z.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total, counts = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES):
        part = words[start:start + SHINGLES + width - 1]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in zip(*(part[k:] for k in range(width)))])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of fingerprints: for each copy, the row it is of, its anchor, and whether that is a home."""
    found = []
    for half in range(2):
        point = prints >> (half * LENGTH) & ((1 << LENGTH) - 1)
        syndrome = np.zeros(len(prints), np.int64)
        for k in range(LENGTH):
            syndrome ^= (point >> k & 1) * (k + 1)
        near = (point[:, None] ^ FLIPS[syndrome]) | half << LENGTH
        row, place = np.nonzero((syndrome[:, None] > 0) | (np.arange(16) == 0))
        found.append((row, near[row, place], place == 0))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def link(prints: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the fingerprints of one anchor which are linked with one at ``home`` there."""
    group, found, bits = np.arange(len(prints)), [], prints.view(np.uint64)
    for k in np.flatnonzero(home).tolist():
        near = (np.bitwise_count(bits ^ bits[k]) <= THRESHOLD) & (group != group[k])
        for other in np.flatnonzero(near).tolist():
            if group[other] != group[k]:
                found.append((int(prints[k]), int(prints[other])))
                group[group == group[other]] = group[k]
    return found


def _links(prints: DataFrame, rows: int) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints (``print``), enough to connect what is connected.

    ``rows`` is the number of fingerprints.
    """
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            row, anchor, home = anchors(values)
            yield pa.RecordBatch.from_pydict({"print": values[row], "anchor": anchor, "home": home})

    copies = prints.select("print").mapInArrow(spread, "print long, anchor long, home boolean")

    def compare(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by("anchor")
        anchor, values, home = (unit.column(c).to_numpy() for c in ("anchor", "print", "home"))
        starts = np.flatnonzero(np.diff(anchor, prepend=anchor[0] - 1))
        ends = np.append(starts[1:], len(anchor))
        met = (ends - starts > 1) & np.logical_or.reduceat(home, starts)
        found = [pair for a, b in zip(starts[met].tolist(), ends[met].tolist()) for pair in link(values[a:b], home[a:b])]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return meeting_units(copies, "anchor", "print", PART, 32 * rows).groupBy("unit").applyInArrow(compare, "a long, b long")


def fingerprint_groups(docs: DataFrame, width: int = 3) -> DataFrame:
    """Group documents that are linked by fingerprints differing in at most THRESHOLD bits.

    Returns for each row of ``docs``: ``doc_id``, ``print`` (see fingerprint(); NULL texts
    count as empty, and texts without words are linked with each other) and
    ``component_id``, the smallest doc_id that links reach. A NULL id is smaller than all
    others. Rows are told apart by their fingerprints, so repeated ids do no harm.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            prints = [fingerprint(t, width) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints, pa.int64())], ["id", "print"])

    signed = stored(docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text").mapInArrow(sign, "id long, print long"), "prints")
    classes = stored(signed.groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "print-classes")
    count = classes.count()
    roots = components(_links(classes, count)).withColumnRenamed("id", "print")
    linked = stored(classes.join(roots, "print"), "linked-prints")
    least = linked.groupBy("root").agg(F.min("first").alias("component"), F.count("*").alias("size"))
    members = join_groups(linked, least, "root", "size", count).select("print", "component")
    grouped = classes.join(members, "print", "left").select("print", "copies", F.coalesce("component", "first").alias("component"))
    real = lambda column: F.nullif(F.col(column), F.lit(NO_ID))
    return join_groups(signed, grouped, "print", "copies", signed.count()).select(
        real("id").alias("doc_id"), "print", real("component").alias("component_id"))


def fingerprint_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document in hexadecimal digits, and its group of near-duplicates."""
    return fingerprint_groups(read_documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
