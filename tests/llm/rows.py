"""Small document tables that the tests build, odd rows included. All text is made up."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("source", T.StringType()), T.StructField("digest", T.StringType()),
                       T.StructField("row", T.LongType()), T.StructField("size", T.StringType())])


def documents(spark, texts, sources=None, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = ids or range(len(texts))
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, "x", 7, None) for i, t, s in zip(ids, texts, sources)], SCHEMA)


def odd_texts():
    rng = random.Random(5)
    words = ["ein", "été", "the", "of", "x", "😀", "Straße"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(120)]
    return texts + texts[:30] + [None, "", None, " \t\n", " ", "solo"] + ["same again"] * 60 + ["long " * 40_000]
