import random
import re

from pyspark.sql import types as T

from corpusmill.llm import decontamination
from corpusmill.llm.decontamination import contaminated_documents
from tests.llm.rows import documents

ITEMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType()),
                      T.StructField("window", T.StringType())])
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size):
    """(words, hit words, item ids) by comparing every place with every window."""
    doc, hit, held = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        windows = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
        for at in range(len(doc)):
            for window in windows:
                if tuple(doc[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    held |= {str(item)} - {"None"}
    return len(doc), len(hit), ",".join(sorted(held))


def check(spark, texts, items, size):
    found = contaminated_documents(documents(spark, texts), spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS), size)
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        want = expected(texts[r.doc_id], items, size)
        assert (r.n_words, r.n_hit, r["items"]) == want
        assert r.n_items == len(want[2].split(",")) * bool(want[2])
    return rows


def test_passages_match_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 40)  # several blocks of windows
    rng = random.Random(2)
    # Made-up texts of few words, so that windows overlap, repeat and nearly match.
    pool = ["the", "of", "Straße", "ÉTÉ", "a1", "x", "data", "0"]
    items = [(i, " ".join(rng.choices(pool, k=rng.randint(6, 30)))) for i in range(25)]
    items += [(3, items[0][1]), (90, items[1][1]), (None, items[2][1]), (91, None), (92, " ,. "), (93, "data Data x"), (94, "only"), (10, "the of x")]
    texts = []
    for _ in range(150):
        w = words(rng.choice(items)[1]) or ["x"]
        a = rng.randrange(len(w))
        texts.append("-".join(rng.choices(pool, k=rng.randint(0, 12)) + w[a:a + rng.randint(3, 30)] + rng.choices(pool, k=3)).upper())
    texts += [None, "", "...", "only", "é" * 5, items[4][1] * 3]
    rows = check(spark, texts, items, 7)
    assert 0 < sum(r.n_hit > 0 for r in rows) < len(rows)


def test_empty_tables(spark):
    assert [r.n_hit for r in check(spark, ["a b c"], [], 2)] == [0]
    assert [r.n_hit for r in check(spark, ["a b c"], [(1, None)], 2)] == [0]
    items = spark.createDataFrame([(1, "a b", "x")], ITEMS)
    assert contaminated_documents(documents(spark, ["a"]).where("false"), items).count() == 0
    twice = contaminated_documents(documents(spark, ["a b", "a b", "c"], ids=[None, None, 1]), items).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in twice) == [(0, 2), (0, 2), (1, 0)]
