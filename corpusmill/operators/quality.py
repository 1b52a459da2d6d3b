"""Learned translation quality: predict a pair's quality score from its texts.

Features come only from the two texts and the language codes, computed in the
JVM: trimmed lengths and their ratio, word counts and their ratio (with their
squares), the share of Georgian and Latin letters on each side, and empty /
equal-sides flags. A linear regression solved through the normal equations
(Spark ML; one distributed pass that sums a small feature-by-feature matrix)
maps them to a score, clipped to [0, 1]. A fifth of the labelled pairs, chosen
by a hash of the row key, is held out to measure the error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions import text as tx

FEATURES = ["len_s", "len_t", "len_ratio", "words_s", "words_t", "words_ratio", "geo_s", "geo_t",
            "latin_s", "latin_t", "empty_side", "same_sides", "src_en", "tgt_ka", "len_ratio_sq", "words_ratio_sq"]


def _share(c, letters: str):
    kept = F.char_length(F.regexp_replace(c, F.lit(f"[^{letters}]"), F.lit("")))
    return kept / F.greatest(F.char_length(c), F.lit(1))


def pair_features(pairs: DataFrame) -> DataFrame:
    s, t = tx.strip_ws("source_text"), tx.strip_ws("target_text")
    ls, lt = F.char_length(s).cast("double"), F.char_length(t).cast("double")
    ws = F.size(tx.tokens(s)).cast("double")
    wt = F.size(tx.tokens(t)).cast("double")
    return (pairs
            .withColumn("len_s", F.log1p(ls)).withColumn("len_t", F.log1p(lt))
            .withColumn("len_ratio", F.least(ls, lt) / F.greatest(ls, lt, F.lit(1.0)))
            .withColumn("words_s", ws).withColumn("words_t", wt)
            .withColumn("words_ratio", F.least(ws, wt) / F.greatest(ws, wt, F.lit(1.0)))
            .withColumn("len_ratio_sq", F.col("len_ratio") * F.col("len_ratio"))
            .withColumn("words_ratio_sq", F.col("words_ratio") * F.col("words_ratio"))
            .withColumn("geo_s", _share(s, "ა-ჰ")).withColumn("geo_t", _share(t, "ა-ჰ"))
            .withColumn("latin_s", _share(s, "a-zA-Z")).withColumn("latin_t", _share(t, "a-zA-Z"))
            .withColumn("empty_side", ((ls == 0) | (lt == 0)).cast("double"))
            .withColumn("same_sides", (s == t).cast("double"))
            .withColumn("src_en", (F.lower(tx.strip_ws("source_lang")) == "en").cast("double"))
            .withColumn("tgt_ka", (F.lower(tx.strip_ws("target_lang")) == "ka").cast("double")))


def held_out(key_cols=("URL", "item_index"), fraction_buckets: int = 5):
    """True for the fifth of rows whose key hashes into bucket 0."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(fraction_buckets)) == 0


def train_and_predict(pairs: DataFrame, reg: float = 0.001) -> DataFrame:
    """``URL, item_index, predicted, held_out`` for unlabelled and held-out rows."""
    rows = (pairs.select("URL", "item_index", "source_lang", "target_lang", "source_text", "target_text",
                         "quality_score").dropDuplicates(["URL", "item_index", "source_lang", "target_lang",
                                                          "source_text", "target_text", "quality_score"]))
    feats = pair_features(rows).withColumn("held_out", held_out() & F.col("quality_score").isNotNull())
    train = feats.filter(F.col("quality_score").isNotNull() & ~F.col("held_out"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="quality_score", solver="normal", regParam=reg),
    ]).fit(train)
    scored = model.transform(feats.filter(F.col("quality_score").isNull() | F.col("held_out")))
    pred = F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(1.0))
    out = scored.select("URL", "item_index", pred.alias("predicted"), "held_out")
    return out.groupBy("URL", "item_index").agg(F.avg("predicted").alias("predicted"), F.max("held_out").alias("held_out"))
