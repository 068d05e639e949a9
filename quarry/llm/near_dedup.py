"""Near-duplicate documents by HyperMinHash.

A document is the set of its runs of words (shingles). Its signature keeps, for each of
REGISTERS buckets, the smallest shingle hash in 16 bits: the number of leading zeros and
the bits after them. Documents with the same four registers somewhere are candidates, and
candidates of candidates form a cluster. Within a cluster the signatures give an estimate
of each pair's Jaccard similarity; where one may reach the threshold, the full sets decide.

Equal sets are one node from the start, and a cluster reports a spanning forest of its
links, so that thousands of copies never turn into pairs of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import components
from quarry.llm.storage import join_groups, read_documents, stored
from quarry.llm.words import find_words, hash_windows, mix, small_batches

#: With 32 bands of 4, a pair at a similarity of 0.8 shares no band in 1 of 20 million cases.
REGISTERS = 128
BAND = 4
MANTISSA = 10
EMPTY = np.uint64((1 << 64) - 1)
#: Stands for a NULL id, which comes before all others.
NO_ID = -(1 << 63)
#: Text of a cluster that is compared at once; more is dealt into such parts.
PART_BYTES = 3 << 20
#: Rows of a few numbers that are broadcast; more than these are joined by a shuffle.
FEW_ROWS = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles. A shorter text is one shingle; without words there is none."""
    words = find_words(texts, caseless=True)
    hashes, at = hash_windows(words, width)
    cuts = np.searchsorted(at, words.first)
    short = {k: mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64)))[None])
             for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])) if 0 < b - a < width}
    return [short[k] if k in short else np.unique(hashes[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of REGISTERS 16-bit registers for each set; 0 where no shingle falls into the bucket."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate([*sets, np.empty(0, np.uint64)])
    least = np.full(len(sets) * REGISTERS, EMPTY)
    shift = np.uint64(REGISTERS.bit_length() - 1)
    np.minimum.at(least, row * REGISTERS + (hashes % np.uint64(REGISTERS)).astype(np.int64), hashes >> shift)
    width = 64 - int(shift)
    filled = least != EMPTY
    value = np.where(filled, least, 1) | np.uint64(1 << MANTISSA)
    exponent = np.frexp(value.astype(np.float64))[1] - 1
    exponent -= (value >> np.minimum(exponent, 63).astype(np.uint64)) == 0  # the float was rounded up
    mantissa = (value >> (exponent - MANTISSA).astype(np.uint64)) & np.uint64((1 << MANTISSA) - 1)
    registers = ((width - exponent).astype(np.uint64) << np.uint64(MANTISSA)) | mantissa
    return np.where(filled, registers, 0).astype(np.uint16).reshape(len(sets), REGISTERS)


def fill(registers: np.ndarray) -> np.ndarray:
    """Signatures in which each empty register repeats another one, chosen by its position alone.

    Without this, texts that are too short to fill the registers would look alike for a single
    common shingle. Registers still agree as often as the sets do.
    """
    filled, given = registers.copy(), registers > 0
    rows, places = np.nonzero(~given & given.any(axis=1)[:, None])
    tries = 0
    while len(rows):
        tries += 1
        other = (mix(places.astype(np.uint64) + np.uint64(tries * REGISTERS)) % np.uint64(REGISTERS)).astype(np.int64)
        hit = given[rows, other]
        filled[rows[hit], places[hit]] = registers[rows[hit], other[hit]]
        rows, places = rows[~hit], places[~hit]
    return filled


def bands(registers: np.ndarray) -> list[np.ndarray]:
    """One key for each band of a signature that isn't empty."""
    packed = np.ascontiguousarray(registers).view(np.uint64)
    keys = mix(packed ^ mix(np.arange(1, packed.shape[1] + 1, dtype=np.uint64)))
    return [k[p != 0].view(np.int64) for k, p in zip(keys, packed)]


def estimate(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Jaccard similarity of a signature with others, and the number of buckets that it rests on.

    Registers of different shingles agree by chance where their leading zeros do and the
    mantissas happen to be equal; that share is taken off.
    """
    used = np.maximum(((one > 0) | (others > 0)).sum(axis=1), 1)
    equal = ((one == others) & (one > 0)).sum(axis=1) / used
    chance = ((one >> MANTISSA == others >> MANTISSA) & (one > 0)).sum(axis=1) / used * 2.0 ** -MANTISSA
    return (equal - chance) / (1 - chance), used


def link(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Pairs that link all sets that are connected by similarities of at least ``percent``, and each set's group then.

    Sets that are in the same ``group`` already are not compared.
    """
    registers, sizes = signatures(sets), np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked, group = np.zeros(codes.max() + 1, bool), np.arange(len(sets)) if group is None else group.copy()
    least, found = percent / 100, []
    for k in range(len(sets) - 1):
        if (group == group[k]).all():
            break
        similarity, used = estimate(registers[k], registers)
        likely = (similarity >= least - 5 * np.sqrt(least * (1 - least) / used) - 1 / used) & (group != group[k])
        if not likely.any():
            continue
        own = codes[starts[k]:starts[k] + sizes[k]]
        marked[own] = True
        both = np.add.reduceat(marked[codes], starts, dtype=np.int64)
        marked[own] = False
        for other in np.flatnonzero((100 * both >= percent * (sizes + sizes[k] - both)) & (group != group[k])).tolist():
            if group[other] != group[k]:
                found.append((k, other))
                group[group == group[other]] = group[k]
    return found, group


def _groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """near_groups() with ``id`` and ``hash``, which tell apart rows with the same doc_id but another text."""
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("hash"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            digests = [np.array([s.sum(), mix(s).sum(), len(s)], np.uint64).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hash"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands(fill(signatures(sets))), pa.list_(pa.int64()))], ["id", "hash", "n_shingles", "same", "bands"])

    signed = stored(texts.mapInArrow(sign, "id long, hash long, n_shingles long, same binary, bands array<long>"), "signatures")
    full = signed.filter("n_shingles > 0")
    # Equal sets are one node of the graph, and their first row stands for them.
    classes = stored(full.groupBy("same").agg(F.min(F.struct("id", "hash")).alias("first"), F.count("*").alias("copies"))
                     .withColumn("node", F.monotonically_increasing_id()), "shingle-sets")
    firsts = classes.select("same", "first.id", "first.hash", "node")
    keys = full.join(firsts, ["same", "id", "hash"]).select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).filter("n > 1")
    clusters = components(keys.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b")))

    wanted = stored(firsts.join(clusters.withColumnRenamed("id", "node"), "node").drop("same"), "clusters")
    found = texts.join(F.broadcast(wanted) if wanted.count() <= FEW_ROWS else wanted.hint("merge"), ["id", "hash"])
    members = stored(found.select(F.col("node").alias("id"), "root", "text", F.octet_length("text").alias("bytes")), "cluster-texts")
    roots = stored(components(_links(members, width, percent)).withColumnRenamed("id", "node"), "near-roots")
    linked = classes.select("node", "first").join(roots, "node")
    least = linked.groupBy("root").agg(F.min("first").alias("component"))
    near = roots.join(least, "root").select("node", "component")
    grouped = classes.join(near, "node", "left").select("same", "copies", F.coalesce("component", "first").alias("component"))
    columns = ["id", "hash", "n_shingles", "component"]
    alone = signed.filter("n_shingles = 0").withColumn("component", F.struct("id", "hash")).select(columns)
    return join_groups(full.drop("bands"), grouped, "same", "copies", signed.count()).select(columns).unionByName(alone).withColumn(
        "kept", F.struct("id", "hash") == F.col("component"))


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-duplicates.

    Two documents are linked if the sets of their ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100. A-Z count as a-z; words are runs of characters
    other than ASCII white space. Returns for each of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id that links reach) and ``kept`` (whether the document
    is the first of its group). Texts without words, NULL ones too, are linked with nothing.
    A NULL id is smaller than all others. Rows with the same doc_id but different texts are
    different documents; rows that repeat both are kept or dropped together.
    """
    real = lambda column: F.nullif(F.col(column), F.lit(NO_ID))
    return _groups(docs, width, percent).select(real("id").alias("doc_id"), "n_shingles", real("component.id").alias("component_id"), "kept")


def _compare(rows: DataFrame, width: int, work: Callable) -> DataFrame:
    """Apply ``work`` (ids, sets, flags) to the members of each cluster (``root``) that meet in a ``unit``. It gives pairs of ids."""
    def compare(group: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        group = group.sort_by([("root", "ascending"), ("id", "ascending")])
        root, ids = group.column("root").to_numpy(), group.column("id").to_numpy()
        fresh = np.append(True, (root[1:] != root[:-1]) | (ids[1:] != ids[:-1]))  # rows may repeat
        group, root = group.filter(pa.array(fresh)), root[fresh]
        starts = np.flatnonzero(np.append(True, root[1:] != root[:-1]))
        for start, end in zip(starts, np.append(starts[1:], len(root))):
            members = group.slice(start, end - start)
            sets = shingle_sets(members.column("text").combine_chunks(), width)
            found += work(members.column("id").to_numpy(), sets, members.column("flag").to_numpy())
        pa.default_memory_pool().release_unused()  # workers outlive their tasks
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return rows.select("id", "root", "text", "flag", F.explode("units").alias("unit")).groupBy("unit").applyInArrow(compare, "a long, b long")


def _links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between the ``members`` (``id``) of each cluster (``root``), enough to connect what is connected.

    Small clusters share a task. A large one is dealt into parts, and each part meets the first
    one. Most members of a large cluster are copies of one text, and are connected with the
    largest group of the first part by then. Only the others, the strays, still have to meet all.
    """
    sizes = stored(members.groupBy("root").agg(F.sum("bytes").alias("bytes"), F.ceil(F.sum("bytes") / PART_BYTES).cast("int").alias("parts")), "cluster-sizes")
    dealt = members.join(sizes.select("root", "parts"), "root").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    tasks = max(4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES)
    unit = lambda *place: F.xxhash64("root", *place)
    small, first_part = F.col("parts") == 1, F.col("part") == 0
    units = (F.when(small, F.array(F.pmod(F.xxhash64("root"), F.lit(tasks))))
             .when(first_part, F.transform(F.sequence(F.lit(1), F.greatest(F.col("parts") - 1, F.lit(1))), lambda k: unit(k)))
             .otherwise(F.array(unit("part"))))

    def meet_first(ids: np.ndarray, sets: list[np.ndarray], first: np.ndarray) -> list[tuple[int, int]]:
        """Links, and each stray with itself. ``first`` is -1 in a small cluster, which has no strays."""
        pairs, group = link(sets, percent)
        found = [(ids[a], ids[b]) for a, b in pairs]
        if first[0] < 0:
            return found
        core = np.flatnonzero(first == 1)
        connected = np.zeros(len(ids), bool)
        if len(core):
            _, alone = link([sets[k] for k in core], percent)
            labels, counts = np.unique(alone, return_counts=True)
            largest = core[alone == labels[counts.argmax()]]
            connected = group == group[largest[0]]
            connected[core] = False  # whatever else is in a unit, all units tell the same of the first part
            connected[largest] = True
        return found + [(k, k) for k in ids[~connected]]

    flag = F.when(small, -1).otherwise(first_part.cast("int"))
    met = stored(_compare(dealt.withColumn("flag", flag).withColumn("units", units), width, meet_first), "met")
    strays = met.filter("a = b").select(F.col("a").alias("id"), F.lit(1).alias("stray")).distinct()
    links = met.filter("a <> b")
    if strays.isEmpty():
        return links

    large = stored(members.select("id", "root", "bytes").join(sizes.filter("parts > 1").select("root"), "root").join(strays, "id", "left").select(
        "id", "root", "bytes", F.coalesce("stray", F.lit(0)).alias("stray")), "large-clusters")
    count = lambda stray: F.ceil(F.sum(F.when(F.col("stray") == stray, F.col("bytes"))) / PART_BYTES).cast("int")
    parts = large.groupBy("root").agg(
        count(1).alias("strays"), F.coalesce(count(0), F.lit(0)).alias("others")).filter("strays > 0")
    own = F.pmod(F.xxhash64("id"), F.when(F.col("stray") == 1, F.col("strays")).otherwise(F.col("others"))).cast("int")
    upto = lambda n: F.filter(F.sequence(F.lit(0), F.col(n)), lambda k: k < F.col(n))
    among = F.when(F.col("strays") == 1, F.array(unit(F.lit(0), F.lit(0), F.lit(1)))).otherwise(F.transform(
        F.filter(upto("strays"), lambda k: k != F.col("own")),
        lambda k: unit(F.least(k, "own"), F.greatest(k, "own"), F.lit(1))))
    units = F.when(F.col("stray") == 1, F.concat(among, F.transform(upto("others"), lambda k: unit("own", k, F.lit(0))))).otherwise(
        F.transform(upto("strays"), lambda k: unit(k, "own", F.lit(0))))

    def meet_strays(ids: np.ndarray, sets: list[np.ndarray], stray: np.ndarray) -> list[tuple[int, int]]:
        return [(ids[a], ids[b]) for a, b in link(sets, percent, np.where(stray == 1, np.arange(len(ids)), -1))[0]]

    rest = (members.select("id", "text").join(large.select("id", "root", "stray").distinct(), "id").join(parts, "root")
            .withColumn("own", own).withColumn("units", units).withColumnRenamed("stray", "flag"))
    return links.unionByName(_compare(rest, width, meet_strays))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are near-duplicates of an earlier one. See near_groups()."""
    gone = _groups(docs, width, percent).filter("NOT kept").select(
        F.nullif("id", F.lit(NO_ID)).alias("gone"), F.col("hash").alias("gone_hash")).distinct()
    row = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("hash"))
    gone = F.broadcast(gone) if gone.count() <= FEW_ROWS else gone.hint("merge")
    return row.join(gone, F.col("doc_id").eqNullSafe(F.col("gone")) & (F.col("hash") == F.col("gone_hash")), "left_anti").select("doc.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a similarity of at least 0.85."""
    return near_groups(read_documents(spark, data_dir), 3, 85)
