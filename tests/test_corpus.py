import pytest

from quarry.functions.porter import stem


def test_porter_examples():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "hopping": "hop", "filing": "file",
             "relational": "relat", "generalizations": "gener", "oscillators": "oscil", "controll": "control"}
    assert {w: stem(w) for w in pairs} == pairs


def _brute_continue(model, seeds, steps=5):
    from collections import defaultdict
    n = defaultdict(dict)
    for ctx, w, cnt in model:
        n[ctx][w] = cnt
    tot = {ctx: sum(v.values()) for ctx, v in n.items()}
    vocab = set(n.get("", {}))
    out = {}
    for item, words in seeds:
        words = list(words)
        for step in range(1, steps + 1):
            c2 = " ".join(words[-2:]) if len(words) >= 2 else None
            c1 = words[-1] if words else None
            best = None
            for w in vocab:
                if c2 in n and n[c2].get(w, 0) > 0:
                    s = n[c2][w] / tot[c2]
                elif c1 in n and n[c1].get(w, 0) > 0:
                    s = 0.4 * n[c1][w] / tot[c1]
                else:
                    s = 0.16 * n[""][w] / tot[""]
                if best is None or (s, -0) > (best[0], 0) or (s == best[0] and w < best[1]):
                    if best is None or s > best[0] or (s == best[0] and w < best[1]):
                        best = (s, w)
            words.append(best[1])
            out[(item, step)] = best[1]
    return out


def test_social_tokens(spark, odd):
    import regex
    from pyspark.sql import functions as F

    from quarry.functions.text import social_tokens
    # Made up for this test.
    texts = ["Don't @Ann_1 #ok!!", "see HTTPS://a.b/c?d#e, now", "http:// x--y a-b-c 'tis rock'n'roll' @ #",
             "\u00a0e\u0301t\u00e9\u2003\U0001f600\U0001f600 \u0663\u0664_", "", " \n\t", None, "a-" * 50_000 + "b", "x" * 200_000]
    rows = [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("text").collect()]
    letter = r"[\p{L}\p{M}\p{Nd}_]"
    pattern = regex.compile(rf"(?i:https?://)[^\p{{White_Space}}]+|[@#]{letter}+|{letter}+(?:['-]{letter}+)*|[^\p{{White_Space}}]")
    df = spark.createDataFrame(list(enumerate(texts + rows)), "id long, text string").select("id", "text", social_tokens(F.col("text")).alias("t"))
    found = df.orderBy("id").collect()
    assert found[0].t == ["Don't", "@Ann_1", "#ok", "!", "!"]
    for row in found:
        assert row.t == (None if row.text is None else pattern.findall(row.text))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
