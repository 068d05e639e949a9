import tracemalloc

import pyarrow as pa

from quarry.llm.words import HASH_BYTES, find_words, small_batches


def test_hashing_takes_little_memory_and_does_not_depend_on_the_part():
    text = " ".join(f"word{k % 977}" for k in range(8 * HASH_BYTES // 8))
    texts = pa.array([text, "word1 word2", text])
    tracemalloc.start()
    words = find_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(words.data)
    first, second, third = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
    assert (first == third).all() and (second == first[1:3]).all() and len(set(first.tolist())) == 977


def test_freed_memory_is_given_back_after_each_batch(monkeypatch):
    events = []
    pool = type("Pool", (), {"release_unused": lambda self: events.append("released")})()
    batches = [pa.RecordBatch.from_pydict({"text": ["a" * 60, "b" * 60, None]}) for _ in range(2)]
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for part in small_batches(batches, "text", 100):
        events.append(part.num_rows)
    assert events == [1, 2, "released"] * 2
