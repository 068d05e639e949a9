"""A trie of conversations: every opening that conversations share, with what sharing it saves.

Turns are replaced by their ids in a dictionary, and the sequences of ids are sorted into
range shards. A shard holds its part of the trie as a ternary search tree: the turns that may
follow an opening form a binary tree of their own. Sequences are inserted from the median
outwards, which keeps those trees balanced. Only the openings of a shard's first and last
sequence can go on in another shard; these boundary nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.mixing import count_words
from quarry.llm.storage import join_groups, stored
from quarry.operators.position import with_position

#: Turns of different conversations that one shard holds, about.
SHARD_TURNS = 500_000
NO_ENDS = hashlib.sha256().hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, words long, prefix binary, parent binary")


class Group(NamedTuple):
    """Conversations with the same turns."""

    ids: list[int]
    words: list[int]
    conv_id: int
    size: int
    ends: str


def equal_conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[Group]:
    """Groups of equal neighbours among rows sorted by turns and conv_id. Holds one batch at a time."""
    ids = None
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("ids", "words", "conv_id"))):
            if row[0] != ids:
                if ids is not None:
                    yield Group(ids, words, first, size, ends.hexdigest())
                (ids, words, first), size, ends = row, 0, hashlib.sha256()
            ends.update((b",%d" if size else b"%d") % row[2])
            size += 1
    if ids is not None:
        yield Group(ids, words, first, size, ends.hexdigest())


class Trie:
    """Nodes of one shard in lists. Node 0 is the opening without turns, and parents come before children."""

    def __init__(self):
        self.turn, self.words, self.parent, self.depth = [-1], [0], [-1], [0]
        self.first, self.low, self.high = [-1], [-1], [-1]

    def path(self, ids: list[int], words: list[int]) -> list[int]:
        """The nodes of all openings of a conversation, which are made where they are missing."""
        node, found = 0, [0]
        for turn, count in zip(ids, words):
            link, at = self.first, node
            while (k := link[at]) >= 0 and self.turn[k] != turn:
                link, at = self.low if turn < self.turn[k] else self.high, k
            if k < 0:
                k = link[at] = len(self.turn)
                for values, value in ((self.turn, turn), (self.words, count), (self.parent, node), (self.depth, self.depth[node] + 1),
                                      (self.first, -1), (self.low, -1), (self.high, -1)):
                    values.append(value)
            node = k
            found.append(node)
        return found


def from_median(count: int) -> Iterator[int]:
    """0 to count - 1, the median first, then that of each half, and so on."""
    ranges = [(0, count)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def add_up(parent: list[int], words: list[int], members: np.ndarray, below: np.ndarray, final: np.ndarray) -> None:
    """Complete ``below`` (children, leaves, saved tokens) of the ``final`` nodes, from the last node to the first."""
    for k in range(len(parent) - 1, -1, -1):
        if final[k]:
            below[k, 1] = max(below[k, 1], 1)
            below[k, 2] += (members[k] - 1) * words[k]
            if parent[k] >= 0:
                below[parent[k]] += (1, below[k, 1], below[k, 2])


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a shard. Those with a ``prefix`` are boundary nodes, and a ``parent`` is one too."""
    groups = list(equal_conversations(batches))
    if not groups:
        return
    trie, ends = Trie(), {}
    for k in from_median(len(groups)):
        ends[trie.path(groups[k].ids, groups[k].words)[-1]] = groups[k]
    size = len(trie.turn)
    members, least = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    for node, group in ends.items():
        members[node], least[node] = group.size, group.conv_id
    for k in range(size - 1, 0, -1):
        members[trie.parent[k]] += members[k]
        least[trie.parent[k]] = min(least[trie.parent[k]], least[k])
    prefix: list[bytes | None] = [None] * size
    for group in (groups[0], groups[-1]):
        digest = hashlib.blake2b(digest_size=16)
        for node in trie.path(group.ids, group.words):
            digest.update(trie.turn[node].to_bytes(8, "little", signed=True))
            prefix[node] = digest.digest()
    below = np.zeros((size, 3), np.int64)
    add_up(trie.parent, trie.words, members, below, np.array([p is None for p in prefix]))
    above = [prefix[p] if p >= 0 else None for p in trie.parent]
    known = [None if p < 0 or prefix[p] else int(least[p]) for p in trie.parent]
    yield _nodes(trie.depth, trie.words, members, least, known, below, [ends[k].ends if k in ends else NO_ENDS for k in range(size)], prefix, above)


def _nodes(depth, words, members, least, parents, below, ends, prefix, above) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(least, pa.int64()), pa.array(depth, pa.int64()), pa.array(parents, pa.int64()), pa.array(members, pa.int64()),
         *(pa.array(below[:, k], pa.int64()) for k in range(3)), pa.array(ends, pa.string()), pa.array(words, pa.int64()),
         pa.array(prefix, pa.binary()), pa.array(above, pa.binary())], [part.split()[0] for part in NODE.split(", ")])


def _merge(nodes: pa.Table) -> pa.Table:
    """The boundary nodes, one row for each prefix, completed."""
    nodes = nodes.sort_by("depth")
    column = {name: nodes.column(name).to_pylist() for name in ("depth", "words", "ends_sha256", "prefix", "parent", "conv_id")}
    at = {prefix: k for k, prefix in enumerate(column["prefix"])}
    parent = [at.get(p, -1) for p in column["parent"]]
    below = np.stack([nodes.column(c).to_numpy() for c in ("n_children", "n_leaves", "saved_tokens")], axis=1).copy()
    members = nodes.column("n_convs").to_numpy()
    add_up(parent, column["words"], members, below, np.ones(len(parent), bool))
    parents = [column["conv_id"][p] if p >= 0 else None for p in parent]
    return pa.Table.from_batches([_nodes(column["depth"], column["words"], members, column["conv_id"], parents, below,
                                         column["ends_sha256"], column["prefix"], column["parent"])])


def shared_openings(conversations: DataFrame) -> DataFrame:
    """All openings of conversations, from the one without turns to whole conversations.

    ``conversations`` has ``conv_id``, ``ids`` (ids of its turns in order) and ``words`` (each
    turn's word count). Returns a row for each different opening: its smallest member
    ``conv_id``, ``depth`` in turns, ``parent_conv_id`` (NULL at depth 0), ``n_convs`` that
    begin with it, ``n_children``, ``n_leaves`` and ``saved_tokens`` of the openings from it on
    (words of a last turn, for every member but one), and ``ends_sha256``, the digest of the
    conv_ids that end there. A conversation is one row, so its ids have to fit into a task.
    No conversations give no rows.
    """
    session = conversations.sparkSession
    turns = conversations.agg(F.sum(F.size("ids"))).first()[0] or 0
    shards = max(int(session.conf.get("spark.sql.shuffle.partitions")), turns // SHARD_TURNS)
    nodes = stored(conversations.select("ids", "words", "conv_id").repartitionByRange(shards, "ids")
                   .sortWithinPartitions("ids", "conv_id").mapInArrow(_shard, NODE), "conversation-nodes")
    # There are as many boundary nodes as turns in two conversations for each shard.
    total = {c: F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")}
    boundary = nodes.filter("prefix IS NOT NULL").groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), *total.values(),
        F.coalesce(F.max(F.nullif("ends_sha256", F.lit(NO_ENDS))), F.lit(NO_ENDS)).alias("ends_sha256"),
        F.first("words").alias("words"), F.first("parent").alias("parent"))
    merged = stored(boundary.groupBy().applyInArrow(_merge, NODE), "boundary-nodes")
    inner = nodes.filter("prefix IS NULL").join(
        F.broadcast(merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("merged_id"))), "parent", "left")
    return inner.withColumn("parent_conv_id", F.coalesce("merged_id", "parent_conv_id")).unionByName(merged, True).drop(
        "merged_id", "words", "prefix", "parent")


def encode_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``turns``, its turns in order as (``turn``, ``id``, ``words``).

    Turns are sorted by ``turn``, NULL first, and those with the same number by role and text.
    NULL roles and texts count as empty. Rows without conv_id are left out.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", text("role"), text("text"))
    dictionary = with_position(rows.groupBy("role", "text").agg(F.count("*").alias("uses")), "id", ["role", "text"])
    known = stored(dictionary.withColumn("words", count_words()), "turn-dictionary")
    return join_groups(rows, known, ["role", "text"], "uses", rows.count()).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "id", "words"))).alias("turns"))


def share_openings(conversations: DataFrame, family: int = 20, longest: int = 3) -> DataFrame:
    """Give related conversations the same first turns, as when users continue from one prompt.

    Conversation c takes its first h turns, h = crc32(c) % (``longest`` + 1), from the first
    conversation of its ``family`` consecutive ids; its own turns after the first h follow.
    Returns ``conv_id``, ``ids`` and ``words``, for shared_openings().
    """
    heads = conversations.filter(F.col("conv_id") % family == 0).select(F.col("conv_id").alias("base"), F.slice("turns", 1, longest).alias("head"))
    own = conversations.withColumn("base", F.col("conv_id") - F.col("conv_id") % family).withColumn(
        "h", (F.crc32(F.col("conv_id").cast("string")) % (longest + 1)).cast("int"))
    rest = F.filter("turns", lambda _, k: k >= F.col("h"))
    head = F.coalesce(F.filter("head", lambda _, k: k < F.col("h")), F.slice("turns", 1, 0))
    return own.join(heads, "base", "left").withColumn("rebuilt", F.concat(head, rest)).select(
        "conv_id", F.col("rebuilt.id").alias("ids"), F.col("rebuilt.words").alias("words"))


def conversation_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of all conversations after share_openings()."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return shared_openings(stored(share_openings(encode_turns(turns)), "conversations"))
