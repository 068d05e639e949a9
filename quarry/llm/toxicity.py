"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors of all their words, and an exact search finds the examples with the
largest cosine. Document frequencies are counted over all documents. Insults are few among
a text's words, so words that the examples show to speak for toxicity weigh more. The nearest
examples vote, and a logistic curve, fitted to the votes on the examples themselves, turns the
votes into probabilities.

The words of the examples, of which there is a bounded number, go to all tasks. A text's
other words only add to the length of its vector, and meet their frequencies in a join.
Examples lie in blocks, and the largest weights in a block tell whether it can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality import fold
from quarry.llm.storage import read_documents, stored
from quarry.llm.words import find_words, small_batches

#: Labelled texts that serve as examples at most.
EXAMPLES = 20_000
#: A word weighs up to so many times more for its evidence (log-likelihood ratio) of toxicity.
MOST_EVIDENCE = 50.0
#: Words in more than one of so many documents go to all tasks, so that no key of the join is heavy.
COMMON = 1000
NEAREST = 15
#: Words in most examples, whose products are one matrix product for so many texts at once.
DENSE = 512
TOGETHER = 256
#: Examples whose largest weights are kept together, so that a search can skip them all.
BLOCK = 64
#: Examples that are sorted into lists at once.
AT_ONCE = 1000
#: Assumed examples for each of five votes, which steady the calibration.
PRIOR = 10.0


def count_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct words, how often each is there, and where each text begins among them."""
    words = find_words(texts, caseless=True, plain=True)
    hashes, owner = words.hashes, words.owner()
    for a, b in zip(words.first[:-1], words.first[1:]):
        hashes[a:b].sort()
    first = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[:len(hashes)])
    return hashes[first], np.diff(np.append(first, len(hashes))), np.searchsorted(owner[first], np.arange(len(texts) + 1))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``sizes`` of them."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def leaders(products: np.ndarray, tops: np.ndarray) -> np.ndarray:
    """Places of the NEAREST largest products; all if there are fewer.

    ``tops`` has the largest product of each block. So many blocks each have a product that reaches the
    least of their tops, so that smaller ones need no sorting.
    """
    if len(products) <= NEAREST:
        return np.arange(len(products))
    places = np.flatnonzero(products >= np.partition(tops, -NEAREST)[-NEAREST]) if len(tops) >= NEAREST else np.arange(len(products))
    return places[np.argpartition(products[places], -NEAREST)[-NEAREST:]]


class Vocabulary(NamedTuple):
    """Sorted hashes of the words that all tasks know, and their weights. ``documents`` were counted."""

    terms: np.ndarray
    weights: np.ndarray
    documents: int

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each word here, and whether it has one."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return at, self.terms[at] == terms


class Index(NamedTuple):
    """Vectors in blocks of alike ones. The most frequent terms have a matrix, and the others have lists."""

    order: np.ndarray  # number of the example at each place
    row: np.ndarray  # column of each term in the matrix, or -1
    matrix: np.ndarray
    tops: np.ndarray  # the largest weight of each frequent term in each block
    starts: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    weights: np.ndarray


class Examples:
    """Labelled vectors of length 1, and the exact search of them for the nearest."""

    def __init__(self, ids: list, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]], size: int):
        self.ids, self.labels, self.size = np.array(ids), labels, size
        self.sizes = np.array([len(t) for t, _ in vectors])
        self.terms = np.concatenate([t for t, _ in vectors]).astype(np.int32)
        self.weights = np.concatenate([w for _, w in vectors]).astype(np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "index"}

    @cached_property
    def index(self) -> Index:
        """Blocks hold examples with the same label and the same most frequent terms, which are mostly of one language.

        Some examples at a time are sorted into the lists, as each task's process does this.
        """
        counts = np.zeros(self.size, np.int64)
        for _, terms, _ in self.parts():
            counts += np.bincount(terms, minlength=self.size)
        often = np.argsort(-counts, kind="stable")[:DENSE]
        row = np.full(self.size, -1, np.int32)
        row[often] = np.arange(len(often))
        heads = np.zeros((len(self.sizes), 16), bool)
        for owner, terms, _ in self.parts():
            first = (row[terms] >= 0) & (row[terms] < 16)
            heads[owner[first], row[terms[first]]] = True
        order = np.lexsort((*heads.T[::-1], self.labels))
        place = np.argsort(order).astype(np.int32)
        counts[often] = 0
        starts = np.cumsum(counts) - counts
        matrix = np.zeros((len(order), len(often)), np.float32)
        places, listed, free = np.empty(counts.sum(), np.int32), np.empty(counts.sum(), np.float32), starts.copy()
        for owner, terms, weights in self.parts():
            dense = row[terms] >= 0
            matrix[place[owner[dense]], row[terms[dense]]] = weights[dense]
            rest = np.flatnonzero(~dense)
            rest = rest[np.argsort(terms[rest], kind="stable")]
            found, sizes = np.unique(terms[rest], return_counts=True)
            at = ranges(free[found], sizes)
            places[at], listed[at] = place[owner[rest]], weights[rest]
            free[found] += sizes
        return Index(order, row, matrix, np.maximum.reduceat(matrix, np.arange(0, len(order), BLOCK)), starts, counts, places, listed)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The number of the example, the term and the weight of all entries, those of AT_ONCE examples at a time."""
        ends = np.append(0, np.cumsum(self.sizes))
        for a in range(0, len(self.sizes), AT_ONCE):
            b = min(a + AT_ONCE, len(self.sizes))
            yield np.repeat(np.arange(a, b), self.sizes[a:b]), self.terms[ends[a]:ends[b]], self.weights[ends[a]:ends[b]]

    def open_blocks(self, frequent: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Which blocks may hold one of the nearest examples of each vector, and the products without the ``frequent`` terms.

        In a block no product exceeds the largest one of the other terms and that of the frequent
        terms' largest weights. The examples that lead by the other terms show what must be reached.
        """
        ix = self.index
        bounds = frequent @ ix.tops.T
        products = np.zeros((len(vectors), len(ix.order)), np.float32)
        cuts = np.arange(0, len(ix.order), BLOCK)
        wanted = np.ones(bounds.shape, bool)
        for k, (terms, weights) in enumerate(vectors):
            sizes, found = ix.counts[terms], products[k]
            at = ranges(ix.starts[terms], sizes)
            np.add.at(found, ix.places[at], np.repeat(weights.astype(np.float32), sizes) * ix.weights[at])
            if len(found) > NEAREST:
                tops = np.maximum.reduceat(found, cuts)
                lead = leaders(found, tops)
                least = (found[lead] + ix.matrix[lead] @ frequent[k]).min()
                wanted[k] = (tops + bounds[k]) * np.float32(1 + 1e-4) >= least
        return wanted, products

    def columns(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The weights of the most frequent terms in each vector."""
        ix = self.index
        frequent = np.zeros((len(vectors), ix.matrix.shape[1]), np.float32)
        for k, (terms, weights) in enumerate(vectors):
            dense = ix.row[terms] >= 0
            frequent[k, ix.row[terms[dense]]] = weights[dense]
        return frequent

    def search(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the NEAREST examples that share a term with it, nearest first, and their products.

        Products are in single precision. Vectors with the same most frequent terms go together,
        as they open the same blocks.
        """
        ix, frequent = self.index, self.columns(vectors)
        order = np.lexsort((frequent[:, :16] > 0).T[::-1])
        cuts = np.arange(0, len(ix.order), BLOCK)
        found = [None] * len(vectors)
        for part in (order[k:k + TOGETHER] for k in range(0, len(order), TOGETHER)):
            wanted, together = self.open_blocks(frequent[part], [vectors[k] for k in part])
            for block in np.flatnonzero(wanted.any(axis=0)).tolist():
                rows, there = np.flatnonzero(wanted[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                together[rows, there] += frequent[part[rows]] @ ix.matrix[there].T
            for k, products in zip(part.tolist(), together):
                weights = vectors[k][1]
                least = products[leaders(products, np.maximum.reduceat(products, cuts))].min() * np.float32(1 - 1e-5)
                best = np.flatnonzero(products >= least if least > 0 else products > 0)
                numbers = ix.order[best]
                chosen = np.lexsort((numbers, -(products[best] / np.sqrt(weights @ weights)).round(6)))[:NEAREST]
                found[k] = numbers[chosen], products[best[chosen]].astype(float)
        return found

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of one vector, and their products."""
        return self.search([(terms, weights)])[0]


def rarity(n: Column | np.ndarray, documents: int) -> Column | np.ndarray:
    """The inverse document frequency of words that are in ``n`` of the documents."""
    return (F.log if isinstance(n, Column) else np.log)((documents + 1) / (n + 1)) + 1


def evidence(toxic: np.ndarray, n: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratios of words in ``n`` examples, ``toxic`` of them toxic; 0 if they don't speak for toxicity."""
    part = lambda seen, expected: seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return np.where(toxic > n * share, 2 * (part(toxic, n * share) + part(n - toxic, n * (1 - share))), 0)


def count_documents(docs: DataFrame) -> DataFrame:
    """``term`` and ``n``, the number of documents with it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            terms, n = np.unique(count_terms(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> tuple[DataFrame, Vocabulary, Examples | None]:
    """Document frequencies of all words, and the documents that ``labels`` (``doc_id``, ``toxic``) names as examples.

    Of more than ``most`` labels, those with the smallest hashes of their ids are used.
    """
    few = (labels.filter("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    @F.arrow_udf("struct<terms: binary, counts: binary>")
    def counted(texts: pa.Array) -> pa.Array:
        terms, counts, cuts = count_terms(texts)
        return pa.array([{"terms": terms[a:b].tobytes(), "counts": counts[a:b].astype(np.int32).tobytes()} for a, b in zip(cuts[:-1], cuts[1:])],
                        pa.struct([("terms", pa.binary()), ("counts", pa.binary())]))

    frequencies = stored(count_documents(docs), "document-frequencies")
    rows = docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("doc_id", "toxic", counted("text").alias("v")).collect()
    rows = sorted((r for r in rows if r.v.terms), key=lambda r: (r.doc_id, r.v))
    documents = docs.count()
    if not rows:
        return frequencies, Vocabulary(np.empty(0, np.uint64), np.empty(0), documents), None
    sizes = [len(r.v.terms) // 8 for r in rows]
    hashes = np.frombuffer(b"".join(r.v.terms for r in rows), np.uint64)
    counts = np.frombuffer(b"".join(r.v.counts for r in rows), np.int32)
    ids, labels_there = [r.doc_id for r in rows], np.array([r.toxic for r in rows], float)
    del rows  # as large as all that is made of them

    own = docs.sparkSession.createDataFrame(pa.table({"term": np.unique(hashes).view(np.int64)}))
    known = frequencies.join(own.withColumn("own", F.lit(True)), "term", "left").filter(
        F.col("own") | (F.col("n") * COMMON > documents)).select("term", "n").toArrow()
    terms = known.column("term").to_numpy().view(np.uint64)
    order = np.argsort(terms)
    terms, n = terms[order], known.column("n").to_numpy()[order]
    at = np.searchsorted(terms, hashes).astype(np.int32)
    del hashes
    toxic = np.bincount(at, np.repeat(labels_there, sizes), len(terms))
    more = np.minimum(evidence(toxic, np.bincount(at, minlength=len(terms)), labels_there.mean()), MOST_EVIDENCE)
    vocabulary = Vocabulary(terms, rarity(n, documents) * (1 + more), documents)
    weights, cuts = counts.astype(np.float32) * vocabulary.weights.astype(np.float32)[at], np.cumsum(sizes)
    weights /= np.repeat(np.array([np.linalg.norm(weights[b - k:b]) for b, k in zip(cuts, sizes)], np.float32), sizes)
    vectors = [(at[b - k:b], weights[b - k:b]) for b, k in zip(cuts, sizes)]
    return frequencies, vocabulary, Examples(ids, labels_there, vectors, len(terms))


def vote(cosines: Column, labels: Column) -> Column:
    """The toxic part of the examples' votes, which weigh more the nearer they are. 0 without examples."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    weight = lambda cosine: 1 / (1.02 - cosine)
    toxic = total(F.zip_with(cosines, labels, lambda cosine, label: weight(cosine) * label))
    return F.when(F.size(cosines) > 0, toxic / total(F.transform(cosines, weight))).otherwise(0.0)


def calibrate(votes: DataFrame) -> Column:
    """The probability of toxicity for a ``vote``, from rows with ``vote`` and ``label``.

    Few examples would make too steep a curve, so that PRIOR more for each of five votes have as many toxic ones as they say.
    """
    prior = votes.sparkSession.createDataFrame(
        [(label, k / 4, PRIOR * (k / 4 if label else 1 - k / 4)) for k in range(5) for label in (0.0, 1.0)], "label double, vote double, weight double")
    rows = votes.select("label", "vote", F.lit(1.0).alias("weight")).union(prior)
    model = LogisticRegression(labelCol="label", weightCol="weight").fit(rows.withColumn("features", array_to_vector(F.array("vote"))))
    return 1 / (1 + F.exp(-(F.col("vote") * float(model.coefficients[0]) + model.intercept)))


def score_documents(docs: DataFrame, frequencies: DataFrame, vocabulary: Vocabulary, examples: Examples | None) -> DataFrame:
    """``doc_id``, ``toxicity`` from 0 to 1, and as evidence the nearest examples' ids and cosines.

    The toxicity is the share of toxic texts among examples with such a vote of their nearest
    other examples. Texts that share no word with an example have no evidence and a vote of 0,
    NULL and empty ones too. Without examples all score 0.
    """
    if examples is None:
        return docs.select("doc_id", F.lit(0.0).alias("toxicity"), F.array().cast("array<long>").alias("examples"),
                           F.array().cast("array<double>").alias("cosines"))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, examples))
    lists = lambda values, cuts: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(values))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, examples = shared.value
        row = TaskContext.get().partitionId() << 40
        for batch in small_batches(batches, "text"):
            terms, counts, cuts = count_terms(batch.column("text"))
            at, known = vocabulary.find(terms)
            weights = np.where(known, counts * vocabulary.weights[at], 0)
            vectors = [(at[a:b][known[a:b]], weights[a:b][known[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
            found = examples.search(vectors)
            best, ends = np.concatenate([b for b, _ in found]), np.cumsum([0, *(len(b) for b, _ in found)])
            rare = np.append(0, np.cumsum(~known))[cuts]
            label = pa.array(examples.labels).take(pc.index_in(batch.column("doc_id"), pa.array(examples.ids, batch.column("doc_id").type)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(batch))), batch.column("doc_id"), label, pa.array([float(w @ w) for _, w in vectors], pa.float64()),
                 lists(examples.ids[best], ends), lists(examples.labels[best], ends), lists(np.concatenate([p for _, p in found]), ends),
                 lists(terms[~known].view(np.int64), rare), lists(counts[~known], rare)],
                ["row", "doc_id", "label", "square", "examples", "labels", "products", "rare", "times"])
            row += len(batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = stored(docs.select("doc_id", "text").mapInArrow(
        search, f"row long, doc_id {kind}, label double, square double, examples array<long>, labels array<double>, products array<double>, "
                "rare array<long>, times array<long>"), "nearest-examples")
    rare = found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("word")).select("row", F.col("word.rare").alias("term"), "word.times")
    weight = F.col("times") * rarity(F.coalesce("n", F.lit(0)), vocabulary.documents)
    squares = rare.join(frequencies.hint("merge"), "term", "left").groupBy("row").agg(F.sum(weight * weight).alias("more"))
    length = F.sqrt(F.col("square") + F.coalesce("more", F.lit(0.0)))
    scored = (found.drop("rare", "times").join(squares.hint("merge"), "row", "left")
              .withColumn("cosines", F.transform("products", lambda p: F.least(p / length, F.lit(1.0))))
              .select("doc_id", vote(F.col("cosines"), F.col("labels")).alias("vote"), "examples", "cosines"))
    # All words of an example are known, so its length needs no join.
    others = F.filter(F.arrays_zip("examples", "labels", "products"), lambda e: e["examples"] != F.col("doc_id"))
    votes = (found.filter("label IS NOT NULL").select("label", "square", others.alias("others")).select(
        "label", vote(F.transform("others", lambda e: F.least(e["products"] / F.sqrt("square"), F.lit(1.0))), F.col("others.labels")).alias("vote")))
    return scored.select("doc_id", calibrate(votes).alias("toxicity"), "examples", "cosines")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document. A fifth of the labels is held out, for measuring the scores."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(fold(5) != 0)
    return score_documents(docs, *learn(docs, labels)).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "examples", "cosines")
