"""N-gram counts on small made-up corpora, against a direct count."""

import random
from collections import Counter

from corpusmill.functions import text as tx
from corpusmill.operators import profile as prof

DOCS = "URL string, item_index int, header string, text string"


def test_tokens_split_like_python_at_every_character(spark):
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["a" + "b".join(characters[i:i + 5000]) + "c" for i in range(0, len(characters), 5000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", tx.tokens("text").alias("tokens")).collect()
    assert all(r.tokens == r.text.split() for r in rows)


def test_frequent_ngrams_are_found_in_small_buckets_too(spark, monkeypatch):
    monkeypatch.setattr(prof, "BUCKETS", 64)
    draw = random.Random(5)
    texts = [" ".join(draw.choice("abcdefghijklmnopqrstuvwxyz") * draw.randint(1, 3) for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame([("u", i, "", t) for i, t in enumerate(texts)], DOCS)
    for n in (2, 3):
        words = [t.split() for t in texts]
        counts = Counter(" ".join(w[i:i + n]) for w in words for i in range(len(w) - n + 1))
        want = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
        for k in (1, 3, len(want) + 1):
            assert [(r.ngram, r["count"]) for r in prof.top_ngrams(docs, (n,), k).orderBy("rank").collect()] == want[:k]
        some = prof.frequent_ngrams(docs, n, 1)
        assert {r.ngram: r["count"] for r in some.collect()}.items() <= counts.items()


def test_no_text_gives_no_frequent_ngrams(spark):
    docs = spark.createDataFrame([("u", 1, "", ""), ("u", 2, "one", "")], DOCS)
    assert prof.top_ngrams(docs).isEmpty() and prof.top_ngrams(docs.limit(0)).isEmpty()


def test_only_texts_of_shared_keys_are_shuffled_to_order_documents(spark):
    rows = [("a", 1, "", "x y"), ("b", 1, "", "q r"), ("b", 1, "", "m n"), ("b", None, "", "k"), ("b", None, "", "j"),
            (None, 1, "", "h"), ("b", 2, "", " "), ("c", 1, "", "s t")]
    found = prof.boundary_bigrams(spark.createDataFrame(rows, DOCS), 3)
    assert sorted(r.ngram for r in found.collect()) == ["h x", "j k", "k m", "n q", "r s", "y j"]
    moved = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "RepartitionByExpression" in line]
    assert moved and not any("text#" in line for line in moved)
