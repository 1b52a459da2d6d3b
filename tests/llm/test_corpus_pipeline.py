import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage_takes_effect(spark, tables_mid):
    docs = spark.read.parquet(os.path.join(tables_mid, "documents.parquet"))
    good = spark.read.parquet(os.path.join(tables_mid, "labels.parquet")).where("quality = 1")
    # Made-up near copies: the longest text, and the longest one labelled good, which outlasts the first stage, with one more word.
    for new_id, texts in ((-1, docs), (-2, docs.join(good, "doc_id", "left_semi"))):
        longest = texts.orderBy(F.length("text").desc(), "doc_id").limit(1)
        docs = docs.unionByName(longest.withColumns({"doc_id": F.lit(new_id).cast("bigint"), "text": F.concat("text", F.lit(" more"))}))
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables_mid), "test")
        assert docs.columns == columns
        counts.append(docs.count())
        if name == "exact copies":
            assert docs.select("text").distinct().count() == counts[-1]
    assert counts[0] > counts[1] > counts[2] > counts[3] and counts[4] > 0
    final = corpus_pipeline.run(spark, tables_mid)
    assert final.columns == [*columns, "ids", "decodes"]
    assert 0 < final.count() <= counts[-1] and final.where(F.octet_length("ids") == 0).count() == 0
    assert final.where("decodes").count() == final.count()


def test_stages_accept_odd_and_empty_tables(spark, tables_mid):
    docs = spark.read.parquet(os.path.join(tables_mid, "documents.parquet"))
    empty = docs.limit(3).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    for table, rows in ((docs.where("false"), 0), (empty, 3)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, tables_mid).count() <= 2 * rows
