import os
from corpusmill.sources.tables import  latest_batch_per_url


def _rows(df):
    return sorted((r.URL, r.item_index, r.header, r.text, r.time) for r in df.collect())


def test_latest_batch_replaces_all_rows_of_a_url(spark):
    old = [("A", "a1", 1), ("A", "a2", 1), ("A", "a3", 1), ("B", None, 1)]
    new = [("B", "b", 2)]
    df = spark.createDataFrame(old + new + [("A", "a1", 1)], "URL string, content string, batch_id bigint")
    got = sorted(tuple(r) for r in latest_batch_per_url(df).collect())
    assert got == [("A", "a1", 1), ("A", "a2", 1), ("A", "a3", 1), ("B", "b", 2)]


def test_write_table_skips_an_existing_stage(spark, tmp_path):
    from corpusmill.sources.tables import write_table
    path = str(tmp_path / "urls")
    first = spark.createDataFrame([("a",)], "URL string")
    assert write_table(first, path, skip_if_exists=True)
    assert not write_table(spark.createDataFrame([("b",)], "URL string"), path, skip_if_exists=True)
    assert [r.URL for r in spark.read.parquet(path).collect()] == ["a"]
