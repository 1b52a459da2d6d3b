"""Callers' extractors as SQL table functions, against the same extractors on DataFrames."""

import pytest
from pyspark.sql import types as T

from corpusmill.operators.hooks import custom_extract, register_extractor

SCHEMA = T.StructType([T.StructField("URL", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("words", T.ArrayType(T.StringType()))])
#: Made-up payloads: good text, nothing to find, bytes that aren't UTF-8, a value that doesn't fit, no content.
PAYLOADS = [("u/1", b"a b\nc"), ("u/2", b""), ("u/3", b"\xff\xfe"), ("u/4", b"wrong"), ("u/5", None), (None, b"one"), ("u/1", b"a b\nc")]


def lines(row):
    text = row["content"].decode()
    if text == "wrong":
        return {"URL": row["URL"], "n": "not a number"}
    found = [{"URL": row["URL"], "n": i, "words": line.split()} for i, line in enumerate(text.split("\n")) if line]
    return found[0] if len(found) == 1 else found


@pytest.mark.parametrize("keep_errors", [False, True])
def test_sql_gives_the_rows_of_the_dataframe_form(spark, keep_errors):
    payloads = spark.createDataFrame(PAYLOADS, "URL string, content binary")
    payloads.createOrReplaceTempView("stored_payloads")
    register_extractor(spark, "text_lines", lines, SCHEMA, keep_errors)
    got = spark.sql("SELECT found.* FROM stored_payloads p, LATERAL text_lines(URL => p.URL, content => p.content) found")
    want = custom_extract(payloads, lines, SCHEMA, keep_errors)
    assert got.schema == want.schema
    rows = sorted(map(repr, got.collect()))
    assert rows == sorted(map(repr, want.collect())) and len(rows) == (8 if keep_errors else 5)
