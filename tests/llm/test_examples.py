import tracemalloc

import numpy as np
import pyarrow as pa

from quarry.llm import toxicity
from quarry.llm.toxicity import Examples, count_terms


def test_lists_of_examples_take_little_more_memory_than_they_hold():
    rng = np.random.default_rng(4)
    vectors = [(np.sort(rng.choice(20_000, 400, replace=False)), rng.random(400).astype(np.float32)) for _ in range(5_000)]
    examples = Examples(list(range(5_000)), rng.integers(0, 2, 5_000).astype(float), vectors, 20_000)
    tracemalloc.start()
    index = examples.index
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * held
    place = np.argsort(index.order)
    for k in (0, 999, 1_000, 4_999):
        for term, weight in list(zip(*vectors[k]))[::50]:
            if index.row[term] >= 0:
                assert index.matrix[place[k], index.row[term]] == weight
            else:
                own = slice(index.starts[term], index.starts[term] + index.counts[term])
                assert index.weights[own][index.places[own] == place[k]].tolist() == [weight]


def test_only_products_that_can_lead_are_sorted(monkeypatch):
    rng, sizes = np.random.default_rng(4), []
    partition = np.argpartition
    monkeypatch.setattr(np, "argpartition", lambda values, k: sizes.append(len(values)) or partition(values, k))
    for n, distinct in ((5000, 10**9), (5000, 40), (5000, 1), (700, 10**9), (15, 9), (1, 1)):  # with ties, and with few blocks
        products = rng.integers(0, distinct, n).astype(np.float32)
        found = toxicity.leaders(products, np.maximum.reduceat(products, np.arange(0, n, toxicity.BLOCK)))
        assert len(set(found.tolist())) == len(found) == min(n, toxicity.NEAREST)
        assert sorted(products[found]) == sorted(products)[-toxicity.NEAREST:]
    assert sizes[0] < 100


def test_words_of_each_text_are_counted():
    texts = ["b a, B c", None, "", "a", "c b a b"]
    terms, counts, cuts = count_terms(pa.array(texts))
    assert cuts.tolist() == [0, 3, 3, 3, 4, 7]
    assert all((np.diff(terms[a:b].astype(object)) > 0).all() for a, b in zip(cuts[:-1], cuts[1:]))
    assert dict(zip(terms[:3].tolist(), counts[:3].tolist())) == dict(zip(terms[4:].tolist(), counts[4:].tolist()))
    assert sorted(counts[:3].tolist()) == [1, 1, 2] and terms[3] in terms[:3]
    assert [len(x) for x in count_terms(pa.array([None, ""]))] == [0, 0, 3]
