"""Corpus operators against brute force, on small documents that are made up here."""

import hashlib
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import bpe, exact_dedup, fingerprints, license_scan, mixing, near_dedup, quality, substring_dedup, token_counts, toxicity
from quarry.session import new_area

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, id string, row int"


def texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: rng.choice(["sun", "Moon", "star", "sky,", "über", "x", "tide", "rock", "leaf", "rain"]) + str(rng.randrange(30))
    found = [" ".join(word() for _ in range(rng.choice([0, 1, 2, 13, 40, 90]))) for _ in range(60)]
    long = found[10:14] + [" ".join(word() for _ in range(60)) for _ in range(4)]
    for text in long:
        words = text.split(" ")
        for k in range(3):  # near copies, and shared passages
            found.append(" ".join(words[:-1] + [f"new{k}"]))
            found.append(" ".join([word() for _ in range(20)] + words[5:30]))
    return [*found, None, "", " \t\n", found[3], found[3], "word " * 3000, "a\x1cb\x85c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", ["a", "b", None, "c"][k % 4], 0, "extra", "extra", k) for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Repeated rows, repeated ids and a NULL id."""
    rows = [(1, "one two three", "en", "a", 0, None, None, 0)] * 3 + [(1, "other words here", None, None, None, None, None, 0), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_exact_dedup(spark, docs, odd_rows):
    index = exact_dedup.DigestIndex(spark, new_area(spark, "t-index"), 4)
    first = {r.doc_id: r for r in exact_dedup.match_documents(docs, index).collect()}
    groups = {}
    for k, t in enumerate(texts()):
        groups.setdefault(t or "", []).append(k)
    for text, ids in groups.items():
        assert all((first[k].keep_id, first[k].group_size, first[k].kept) == (max(ids), len(ids), k == max(ids)) for k in ids)
        assert bytes(first[ids[0]].digest) == hashlib.sha256(text.encode()).digest()
    assert exact_dedup.drop_copies(docs, index).count() == len(groups) == index.read().count()
    later = docs.filter("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 1000)
    assert not any(r.kept for r in exact_dedup.match_documents(later, index).collect())
    fresh = exact_dedup.DigestIndex(spark, new_area(spark, "t-index"), 4)
    assert exact_dedup.drop_copies(odd_rows, fresh).count() == 3


def test_exact_dedup_matches_sql(spark, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf0001}/documents.parquet'")
    got = exact_dedup.exact_copies(spark, sf0001).collect()
    assert sorted(map(tuple, got)) == sorted(con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())


def test_mix_meets_its_targets(spark, docs, odd_rows):
    measured = mixing.measure(docs, "doc_id").cache()
    sizes = mixing.source_sizes(measured)
    rows = mixing.place(measured, measured, mixing.demand(sizes, mixing.rotating_weights(sizes), 3)).collect()
    assert len(rows) == len(texts()) and all(r.taken <= 3 * r["size"] for r in rows)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5 and sum(r["size"] for r in own) == own[0].source_size
    assert all(0 <= c.position <= 1 for r in rows for c in r.copies)
    assert mixing.mix_documents(docs).columns == docs.columns
    assert mixing.mix_documents(odd_rows).count() > 0 and mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_follows_a_changing_schedule(spark):
    docs = spark.createDataFrame([(k, "w " * 10, None, "ab"[k % 2], 0, None, None, k) for k in range(200)], SCHEMA)
    schedule = spark.createDataFrame([("a", 0, 0.5, 1.0), ("b", 0, 0.5, 0.0), ("a", 1, 0.5, 0.0), ("b", 1, 0.5, 1.0)],
                                     "source string, phase int, length double, weight double")
    order = [r.source for r in mixing.mix_documents(docs, schedule).collect()]
    assert order == ["a"] * 100 + ["b"] * 100


def test_rotating_weights_change_but_keep_their_shares(spark):
    rows = mixing.rotating_weights(spark.createDataFrame([("a",), ("b",), ("c",), ("d",), (None,)], "source string")).collect()
    weights = {source: [r.weight for r in sorted(rows, key=lambda r: r.phase) if r.source == source] for source in ("a", "b", "c", "d", None)}
    assert np.allclose([np.mean(w) for w in weights.values()], [1, 2, 3, 1, 2]) and np.allclose(np.sum(list(weights.values()), axis=0), 9)
    assert weights["a"][0] > weights["a"][1] > weights["a"][2] > 0 and 0 < weights[None][0] < weights[None][1] < weights[None][2]


def test_repeated_passages(docs, odd_rows):
    first = {}
    for k, t in enumerate(texts()):
        for i in range(len(words(t)) - 12):
            first.setdefault(tuple(words(t)[i:i + 13]), k)
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for k, t in enumerate(texts()):
        w = words(t)
        gone = {i + j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < k for j in range(13)}
        assert (got[k].n_words, got[k].n_removed) == (len(w), len(gone))
        assert got[k].kept_text.encode() == b" ".join(x for i, x in enumerate(w) if i not in gone)
    assert substring_dedup.remove_repeats(odd_rows).count() == 5


def test_near_duplicates(docs, odd_rows):
    sets = []
    for t in texts():
        w = words((t or "").lower().replace("Ü", "ü"))
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r for r in near_dedup.near_groups(docs).collect()}
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(sets))] == [(len(s), r) for s, r in zip(sets, root)]
    assert near_dedup.near_groups(odd_rows).count() == 5 and near_dedup.drop_near_copies(docs).columns == docs.columns
    assert near_dedup.near_groups(docs.limit(0)).count() == 0


def test_near_duplicates_with_repeated_ids(spark):
    """Only the near copy goes, not the other text that has its id."""
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(1, text), (2, text + " x"), (2, "something else"), (None, "third"), (None, text + " y"), (3, None), (3, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string")
    stay = sorted(map(tuple, near_dedup.drop_near_copies(odd).collect()), key=str)
    assert stay == sorted([(2, "something else"), (None, "third"), (None, text + " y"), (3, None), (3, None)], key=str)


def test_tokens_round_trip(docs):
    from tokenizers import Tokenizer
    theirs = Tokenizer.from_file(bpe.tokenizer_file())
    special = ["x<|endoftext|>y it's WE'LL ab'cd", "ΑΣ İstanbul ﬁ é ½Ⅷ² 漢字", "\x1c a\x1db", "abc" * 2000]
    ours = bpe.WordBpe(open(bpe.tokenizer_file(), encoding="utf-8").read())
    for text, ids in zip(special, ours.encode(special)):
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids
    for r in bpe.decode_documents(bpe.encode_documents(docs)).collect():
        expected = theirs.encode(texts()[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == expected
        assert r.decoded == theirs.decode(expected, skip_special_tokens=False)


def test_encoded_stream_is_decoded(spark, docs):
    ours = bpe.WordBpe(open(bpe.tokenizer_file(), encoding="utf-8").read())
    for r in corpus_pipeline.encoded(spark, docs.withColumn("position", F.lit(0.5)), "").collect():
        assert r.position == 0.5 and r.decoded_sha256 == hashlib.sha256(bpe.decode(r.ids, ours.names).encode()).hexdigest()


def test_long_words_and_texts_are_encoded_in_bounded_parts(monkeypatch):
    from tokenizers import Tokenizer
    theirs = Tokenizer.from_file(bpe.tokenizer_file())
    ours = bpe.WordBpe(open(bpe.tokenizer_file(), encoding="utf-8").read())
    long = " ".join(t for t in texts() if t) + "z" * 100_000
    whole = ours.encode([long, "x"])
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 50)
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 5000)
    assert ours.encode([long, "x"]) == whole == [np.array(theirs.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in (long, "x")]
    assert ours.chunks.size < 50_000 + bpe.KNOWN_BYTES + len(long)


def test_the_pipeline_keeps_the_training_order(spark, sf0001):
    """The stages are stored in many files; what comes out still follows the curriculum."""
    stream = corpus_pipeline.run(spark, sf0001).collect()
    assert len(stream) > 50 and [r.position for r in stream] == sorted(r.position for r in stream)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").filter("text IS NOT NULL")
    mixed = mixing.mix_documents(docs, position="position")
    assert mixed.columns == [*docs.columns, "position"]
    order = [(r.position, r.doc_id) for r in mixed.collect()]
    stored = new_area(spark, "t-mix")
    mixed.repartition(7).write.parquet(stored)
    again = corpus_pipeline.encoded(spark, spark.read.parquet(stored), sf0001).orderBy("position", "doc_id").collect()
    assert [(r.position, r.doc_id) for r in again] == order == sorted(order)


def test_tokens_of_long_white_space():
    import base64
    import tiktoken
    source = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb").read()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, source.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=token_counts.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ("a" + " " * 11_000 + "b", "\n" * 12_000, " " * 10_001 + "x " + "\n " * 9000):
        assert token_counts.encode(encoding, text) == encoding.encode_ordinary(text)
    assert encoding.decode(token_counts.encode(encoding, "a" + " " * 1_000_000 + "b")) == "a" + " " * 1_000_000 + "b"


def test_likeness_estimates_weighted_jaccard():
    rng = random.Random(1)
    errors = []
    for _ in range(60):
        a = [f"w{rng.randrange(80)}" for _ in range(200)]
        b = a[:rng.randrange(200)] + [f"v{rng.randrange(80)}" for _ in range(60)]
        one, two = fingerprints.fingerprints(pa.array([" ".join(a), " ".join(b)]))
        x, y = Counter(a), Counter(b)
        errors.append((one == two).mean() - sum((x & y).values()) / sum((x | y).values()))
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_quality_and_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    for scores, label, least in ((quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.93)):
        rows = scores(spark, folder).join(labels, "doc_id").filter("held_out").select("predicted", label).collect()
        assert np.mean([r[0] == r[1] for r in rows]) >= least


def test_scores_without_anything_to_learn(spark, docs, odd_rows):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.toxicity for r in toxicity.score_documents(odd_rows, *toxicity.learn(docs, none)).collect()} == {0.0}
    model = quality.fit_documents(docs, none)
    assert {r.quality_score for r in quality.score_documents(odd_rows, model).collect()} == {0.0, 0.5}


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(2)
    vectors = []
    for _ in range(400):
        terms = np.sort(rng.choice(30, rng.integers(1, 6), replace=False))
        weights = rng.random(len(terms)) + 0.1
        vectors.append((terms, weights / np.linalg.norm(weights)))
    examples = toxicity.Examples(list(range(400)), np.zeros(400), vectors, 30)
    dense = np.zeros((400, 30))
    for row, (terms, weights) in zip(dense, vectors):
        row[terms] = weights
    for terms, weights in vectors[:50]:
        assert np.allclose(examples.nearest(terms, weights)[1], np.sort(dense[:, terms] @ weights)[::-1][:toxicity.NEAREST])


def test_search_skips_blocks_without_near_examples(monkeypatch):
    """Made-up texts in four languages that share no words. All texts of a language have its first three words."""
    monkeypatch.setattr(toxicity, "DENSE", 80)
    rng = np.random.default_rng(3)
    vectors = []
    for k in range(2000):
        terms = np.append(np.arange(3), np.sort(rng.choice(np.arange(3, 50), 9, replace=False))) + 50 * (k % 4)
        vectors.append((terms, np.full(12, 12 ** -0.5)))
    examples = toxicity.Examples(list(range(2000)), np.zeros(2000), vectors, 200)
    full = np.zeros((2000, 200))
    for row, (terms, weights) in zip(full, vectors):
        row[terms] = weights
    opened, _ = examples.open_blocks(examples.columns(vectors[:100]), vectors[:100])
    assert opened.mean() < 0.5
    for (_, products), row in zip(examples.search(vectors[:100]), full):
        assert np.allclose(products, np.sort(full @ row)[::-1][:toxicity.NEAREST], atol=1e-6)


def test_calibrated_votes_match_observed_shares(spark):
    """Of made-up texts with vote v, a share of v squared is toxic."""
    rows = [(float(k < 500 * vote ** 2), vote) for vote in (0.0, 0.2, 0.4, 0.6, 0.8, 1.0) for k in range(500)]
    votes = spark.createDataFrame(rows, "label double, vote double")
    got = votes.withColumn("p", toxicity.calibrate(votes)).groupBy("vote").agg({"p": "avg", "label": "avg"}).collect()
    assert all(abs(r["avg(p)"] - r["avg(label)"]) < 0.1 for r in got) and len(got) == 6
    one_kind = votes.filter("label = 0")
    assert one_kind.withColumn("p", toxicity.calibrate(one_kind)).filter("vote = 0 AND p >= 0.1").isEmpty()


def test_all_words_find_the_nearest_examples(spark):
    """Made-up texts: each of them has words that only one example shares."""
    rows = [(k, f"the sun and word{k} thing{k}, of the moon", int(k == 7)) for k in range(40)]
    copies = [(100 + k, text.upper(), None) for k, text, _ in rows]
    docs = spark.createDataFrame([*rows, *copies, (200, "THE unseen1 unseen2", None), (201, None, None)], "doc_id long, text string, toxic int")
    learnt = toxicity.learn(docs, docs.select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score_documents(docs, *learnt).collect()}
    assert all(got[100 + k].examples[0] == k and abs(got[100 + k].cosines[0] - 1) < 1e-6 for k in range(40))
    assert got[107].toxicity > 0.5 > got[108].toxicity and got[201].examples == []
    idf = {word: np.log(83 / (n + 1)) + 1 for word, n in {"the": 81, "sun": 80, "word": 2, "unseen": 1}.items()}
    example = np.sqrt(4 * idf["sun"] ** 2 + (2 * idf["the"]) ** 2 + 2 * idf["word"] ** 2)
    assert np.isclose(got[200].cosines[0], 2 * idf["the"] ** 2 / example / np.sqrt(idf["the"] ** 2 + 2 * idf["unseen"] ** 2), rtol=1e-5)


def test_licenses(spark):
    rows = [(1, "Some text.\nReleased under the MIT License."), (2, "licensed under CC BY-NC 4.0"), (3, "under the licence"), (4, None), (5, ""),
            (6, "x " * 500 + "This work is licensed under the GNU General Public License, version 2.")]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in got) == [(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "GPL-2.0")]
    assert {r.doc_id: rows[0][1][r.start:r.end] for r in got}[1] == "Released under the MIT License"


def test_words_between_and_versions_of_licenses(spark):
    """Made-up notices: other words in between count against a notice, repeated words near it don't."""
    texts = {"All of our land rights are now reserved.": [], "All texts by the team. All rights reserved. All of it.": ["All rights reserved"],
             "Licensed under CC BY 3.0": ["CC-BY-3.0"], "licensed under the GNU Lesser General Public License, version 2": ["LGPL-2.0"],
             "licensed under a Creative Commons Attribution-ShareAlike 2.5 Unported License": ["CC-BY-SA-2.5"]}
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(k, name) for k, names in enumerate(texts.values()) for name in names]


def test_kindred_licenses_are_told_apart(spark):
    gnu = "This is free software under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License."
    texts = {"GPL-3.0": gnu.format("", 3), "GPL-2.0": gnu.format("", 2), "LGPL-3.0": gnu.format("Lesser ", 3), "LGPL-2.1": gnu.format("Lesser ", "2.1"),
             "AGPL-3.0": "It is licensed under the GNU Affero General Public License, version 3.", "All rights reserved": "Some text.\nAll rights reserved.",
             "CC-BY-4.0": "Licensed under CC BY 4.0", "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0"}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(rows).collect()) == list(enumerate(texts))


def test_token_counts_add_up(spark):
    rows = spark.createDataFrame([(["ab", "c de", "", None, "f\n"],), ([],), (None,)], "parts array<string>")
    for rule in ("first", "last"):
        counts = [r[0] for r in rows.select(token_counts.count_tokens(spark, F.col("parts"), rule)).collect()]
        whole = rows.select(token_counts.count_tokens(spark, F.array(F.concat_ws("", "parts")))).first()[0][0]
        assert sum(counts[0]) == whole and counts[0][2:4] == [0, 0] and counts[1:] == [[], None]


@pytest.mark.parametrize("part_bytes", [1 << 30, 3000, 400])
def test_large_clusters_lose_no_link(spark, monkeypatch, part_bytes):
    """Chains of edits, whose ends have little in common, and copies of one text; all share passages, and so one cluster."""
    monkeypatch.setattr(near_dedup, "PART_BYTES", part_bytes)
    rng = random.Random(3)
    shared = [f"s{k}" for k in range(40)]
    found = []
    for start in range(6):
        now = shared + [f"w{start}_{k}" for k in range(25)]
        for step in range(12 if start else 40):
            now = list(now)
            now[rng.randrange(40 if start % 2 else 0, 65)] = f"e{start}_{step}"
            found.append(" ".join(now))
            if not start:
                now = shared + [f"w0_{k}" for k in range(25)]
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in (t.split() for t in found)]
    root = list(range(len(found)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    df = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_dedup.near_groups(df, 3, 85).collect()} == dict(enumerate(root))
    assert len(set(root)) > 3
