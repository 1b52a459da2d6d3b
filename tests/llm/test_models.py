"""The learned operators, on made-up texts and on labelled tables that they have not seen."""

import os
import random

import pytest
from pyspark.sql import functions as F

from corpusmill.llm import jobs, language_id, quality, toxicity
from tests.llm.rows import documents

ODD = [None, "", "  ", "12 %", "\U0001f600", "a", "word " * 50_000]


def invented(letters, n, seed, extra=()):
    """Texts of words made from the given letters."""
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(200)]
    return [" ".join(rng.choices(words, k=40) + list(extra)) for _ in range(n)]


@pytest.fixture(scope="session")
def held(data_root):
    return os.path.join(data_root, "sf0.1")


def test_quality_on_held_out_documents(spark, held):
    labels = spark.read.parquet(os.path.join(held, "labels.parquet")).where("quality is not null")
    rows = jobs.score_quality(spark, held).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert sum(r.predicted for r in good) >= 0.95 * len(good)
    assert sum(1 - r.predicted for r in bad) >= 0.5 * len(bad)


def test_quality_of_odd_texts(spark):
    texts = invented("abcde", 60, 1) + invented("vwxyz!", 60, 2)
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = quality.train(docs, labels)
    got = quality.score(documents(spark, texts + ODD), model)
    rows = {r.doc_id: r.score for r in got.collect()}
    assert got.columns == docs.columns + ["score"] and all(0 <= s <= 1 for s in rows.values())
    assert min(rows[i] for i in range(60)) > max(rows[i] for i in range(60, 120))
    assert rows[120] == rows[121]
    assert quality.score(docs.where("false"), model).count() == 0
    with pytest.raises(ValueError, match="both good and bad"):
        quality.train(docs, labels.where("quality = 1"))
    nothing = docs.where("false")
    assert quality.score(nothing, quality.train(nothing, labels)).count() == 0


def test_quality_of_very_long_texts_depends_on_all_parts(spark):
    good, bad = (invented(letters, 120, seed) for seed, letters in enumerate(("abcdefgh", "stuvwxyz")))
    docs = documents(spark, good[:60] + bad[:60])
    model = quality.train(docs, docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality")))
    long_good, long_bad = (" ".join(texts[60:] * 300) for texts in (good, bad))
    texts = [good[60], bad[60], long_good, long_bad, good[60] + long_bad, bad[60] + long_good]
    scores = [r.score for r in quality.score(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert [s >= 0.5 for s in scores] == [True, False, True, False, False, True]


def test_languages_of_held_out_documents(spark, held):
    docs = spark.read.parquet(os.path.join(held, "documents.parquet")).select("doc_id", "lang")
    rows = jobs.identify_languages(spark, held).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)


def test_more_than_eight_languages_and_odd_texts(spark):
    letters = ["abc", "def", "ghi", "jkl", "mno", "pqr", "stu", "vwx", "yzä", "öüß"]
    texts = [t for i, a in enumerate(letters) for t in invented(a, 6, i)]
    docs = documents(spark, texts + ODD).withColumn(
        "lang", F.when(F.col("doc_id") < 60, F.concat(F.lit("l"), F.floor(F.col("doc_id") / 6))))
    got = language_id.identify(docs, language_id.train(docs))
    rows = {r.doc_id: (r.lang_pred, r.score) for r in got.collect()}
    assert all(rows[i][0] == f"l{i // 6}" for i in range(60)) and all(0 <= s <= 1 for _, s in rows.values())
    assert [rows[60 + i][0] for i in range(5)] == ["und"] * 5 and rows[65][0] != "und"
    nothing = language_id.train(docs.where("false"))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}
    assert language_id.identify(docs.where("false"), nothing).count() == 0


def test_toxicity_of_held_out_documents(spark, held):
    labels = spark.read.parquet(os.path.join(held, "labels.parquet")).where("toxic is not null")
    docs = spark.read.parquet(os.path.join(held, "documents.parquet"))
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    model = toxicity.train(docs, labels.where(even).select("doc_id", (F.col("toxic") == 1).alias("toxic")), ["toxic"])
    rows = toxicity.predict(docs, model).join(labels.where(~even), "doc_id").collect()
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(r.toxicity[0] >= 0.5 for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.toxicity[0] >= 0.5 for r in clean) <= 0.02 * len(clean)


def test_every_language_with_toxic_labels_has_a_category(spark, tables_mid):
    labels = spark.read.parquet(os.path.join(tables_mid, "labels.parquet")).where("toxic = 1")
    docs = spark.read.parquet(os.path.join(tables_mid, "documents.parquet"))
    languages = {r.lang for r in docs.join(labels, "doc_id").select("lang").distinct().collect()}
    got = jobs.predict_toxicity(spark, tables_mid).first().categories
    assert len(languages) > 1 and set(got) == {"toxic", *(f"toxic_{lang}" for lang in languages)}


def test_later_categories_use_earlier_ones(spark):
    # Made-up insults: either of two words is rude, and rude texts are toxic.
    texts = [t + w for w in ("", " zorgle", " blimph") for t in invented("abcde", 40, len(w))]
    docs = documents(spark, texts + ODD)
    labels = docs.where("doc_id < 120").select("doc_id", *[F.col("text").contains(w).alias(w) for w in ("zorgle", "blimph")],
                                               (F.col("doc_id") >= 40).alias("toxic"))
    model = toxicity.train(docs, labels, ["zorgle", "blimph", "toxic"])
    assert [len(w) - len(model.features) for w in model.weights] == [1, 2, 3]
    assert model.weights[2][-3] > 0 and model.weights[2][-2] > 0
    got = {r.doc_id: r.toxicity for r in toxicity.predict(docs, model).collect()}
    assert all((got[i][2] >= 0.5) == (i >= 40) for i in range(120)) and got[120] == got[121]
    assert toxicity.predict(docs.where("false"), model).count() == 0
