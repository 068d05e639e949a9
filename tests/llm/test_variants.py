"""Spelling variants, fingerprint groups and conversation openings against brute force. All texts are made up here."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from quarry.llm import conversation_trie, simhash, spelling

SCHEMA = "doc_id long, text string, word string, n long, id long, print string"


def rows_of(texts, ids=None):
    return [(k, t, "extra", 1, 2, None) for k, t in zip(ids or range(len(texts)), texts)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["harbour", "Harbor", "harbours", "lantern", "lanternes", "élanterne", "winter", "wintre", "ab"])
                      for _ in range(rng.choice([1, 2, 3, 50, 200]))) for _ in range(60)]
    for text in texts[:10]:  # near copies and copies
        texts += [text + " lantern", text, text.upper()]
    texts += [None, "", " \t\n", "x" * 300_000, "a\x1cb É", "winter " * 100_000]
    return texts, spark.createDataFrame(rows_of(texts), SCHEMA)


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def test_sorted_scan_finds_all_near_words():
    rng = random.Random(1)
    for _ in range(200):
        words = sorted({"ab" + "".join(rng.choice("abé") for _ in range(rng.randrange(6))) for _ in range(rng.randrange(1, 40))})
        want = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if one_edit(words[i], words[j])]
        assert sorted(spelling.near_words(words, 2)) == want


def test_word_counts_and_misspellings(docs):
    texts, df = docs
    counts = Counter()
    for k, text in enumerate(texts):
        for word in re.findall("[A-Za-zÀ-ÿ]{6,}", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            seed = zlib.crc32(f"{k}:{word}".encode())
            if seed % 199 == 0:
                word = word[:seed % len(word)] + word[seed % len(word) + 1:]
            counts[word] += 1
    assert dict(spelling.count_words(df).collect()) == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}


@pytest.mark.parametrize("part", [spelling.PART, 4])
def test_variants_lead_to_frequent_words(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)  # 4 makes most halves heavy
    rng = random.Random(2)
    counts = {"".join(rng.choice("ab") for _ in range(rng.choice([6, 7, 8]))): 10 ** rng.randrange(1, 5) for _ in range(200)}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and any(form[form[w]] for w in counts if form[w])
    for r in got:
        root = r.word
        while form[root]:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form[r.word], root, counts[r.word], len(near[r.word]), counts.get(form[r.word]))
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def simhash_of(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    runs = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = Counter(xxhash.xxh64_intdigest(run, 42) for run in runs)
    return sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes.items() if h >> b & 1) > len(runs))


def test_anchors_are_shared_by_points_one_bit_apart():
    points = np.array([random.Random(k).getrandbits(63) for k in range(200)])
    for bit in [*range(62)]:
        found = [{(r, a) for r, a in zip(row.tolist(), anchor.tolist())} for row, anchor, _ in (simhash.anchors(points), simhash.anchors(points ^ (1 << bit)))]
        row, anchor, home = simhash.anchors(points ^ (1 << bit))
        homes = set(zip(row[home].tolist(), anchor[home].tolist()))
        assert len(homes) == 400 and homes <= found[0]


@pytest.mark.parametrize("part", [simhash.PART, 3])
def test_fingerprint_groups(spark, docs, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)  # 3 makes the anchors of copies heavy
    texts, df = docs
    prints = [simhash_of(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in simhash.fingerprint_groups(df).collect()}
    assert len(got) == len(texts) and len(set(group)) <= len(texts) - 20  # the copies at least
    assert all((got[k].print % 2 ** 64, got[k].component_id) == (prints[k], group[k]) for k in range(len(texts)))


def test_fingerprint_groups_of_odd_rows(spark):
    rows = spark.createDataFrame(rows_of(["one two three", "other words here", "one two three", None], [1, 1, None, None]), SCHEMA)
    got = sorted(((r.doc_id, r.component_id) for r in simhash.fingerprint_groups(rows).collect()), key=str)
    assert got == [(1, 1), (1, None), (None, None), (None, None)]
    assert simhash.fingerprint_groups(rows.limit(0)).count() == 0


def openings(conversations):
    """The trie by brute force from {conv_id: ((turn, words), ...)}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = conversations[conv]
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    rows = []
    for start, convs in members.items():
        below = [s for s in members if s[:len(start)] == start]
        rows.append((convs[0], len(start), members[start[:-1]][0] if start else None, len(convs),
                     sum(len(s) == len(start) + 1 for s in below), sum(not any(len(o) > len(s) and o[:len(s)] == s for o in below) for s in below),
                     sum((len(members[s]) - 1) * s[-1][1] for s in below if s), hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_shared_openings(spark):
    rng = random.Random(4)
    conversations = {k: tuple((t, t % 5) for t in (rng.choice([1, 1, 2, 9, -3]) for _ in range(rng.choice([0, 1, 2, 5, 9])))) for k in range(150)}
    conversations |= {k: conversations[7] for k in range(200, 260)} | {300: tuple((k, 1) for k in range(3000))}
    small = {k: v for k, v in conversations.items() if k < 300}
    frame = lambda some: spark.createDataFrame([(k, [t for t, _ in v], [w for _, w in v]) for k, v in some.items()], "conv_id long, ids array<long>, words array<long>")
    assert sorted(map(tuple, conversation_trie.shared_openings(frame(small)).collect()), key=str) == openings(small)
    assert conversation_trie.shared_openings(frame(conversations)).agg({"depth": "max"}).first()[0] == 3000
    assert conversation_trie.shared_openings(frame(small).limit(0)).count() == 0


def test_turns_are_ordered_and_families_share_them(spark):
    # Invented turns: two without a number, and two with the same.
    rows = [(0, 2, "user", "b b"), (0, None, None, "z"), (0, None, "user", None), (0, 2, "user", "a"), (3, 1, "user", "own"), (3, 2, "user", "a"),
            (3, 3, "user", "a"), (3, 4, "user", "b b"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, id int")
    encoded = conversation_trie.encode_turns(turns)
    got = {r.conv_id: [(t.id, t.words) for t in r.turns] for r in encoded.collect()}
    assert got == {0: [(1, 1), (2, 0), (3, 1), (4, 2)], 3: [(5, 1), (3, 1), (3, 1), (4, 2)]}
    assert [zlib.crc32(str(c).encode()) % 4 for c in (0, 3)] == [1, 3]
    shared = {r.conv_id: r.ids for r in conversation_trie.share_openings(encoded, longest=3).collect()}
    assert shared == {0: [1, 2, 3, 4], 3: [1, 2, 3, 4]}
    five = spark.createDataFrame([(k, [(1, 10 * k, 1)] * 2) for k in (20, 21, 22, 23, 24, 41)], "conv_id long, turns array<struct<turn: long, id: long, words: long>>")
    for r in conversation_trie.share_openings(five).collect():
        h = zlib.crc32(str(r.conv_id).encode()) % 4
        base = [200] * 2 if r.conv_id < 40 else []
        assert r.ids == base[:h] + ([10 * r.conv_id] * 2)[h:]
