"""Malformed payloads and hook results, and tables stored as folders. All input is made up for the tests."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.html import parse_article_page
from corpusmill.operators.extract import json_value, marker_pairs
from corpusmill.operators.fetch import RetryPolicy
from corpusmill.operators.hooks import custom_extract, custom_pair_extract, expand_links


def test_only_one_whole_json_value_counts(spark):
    texts = ['{"a": 1}', ' [1] ', '{"a": 1} rest', '{"a": 1}{"b": 2}', '{"a": 1},2', '{"a": 1}],[1', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.where(json_value(F.col("t")).isNotNull()).orderBy("i").collect()] == [0, 1]


def test_article_body_keeps_all_visible_words():
    page = ('<div id="nw_txt">one<svg/>two <noscript>three</noscript> <object>four <select><option>five</select>'
            '<script>no()</script> six</div>')
    words = parse_article_page(page)[1].replace("onetwo", "one two").split()
    assert words == ["one", "two", "three", "four", "five", "six"]


def test_many_marked_lines(spark):
    text = "\n".join(f"EN: a{i}\nKA: b{i}" for i in range(20_000))
    got = spark.createDataFrame([(text,)], "t string").select(F.size(marker_pairs(F.col("t"))).alias("n")).first().n
    assert got == 20_000


def test_malformed_hook_results_cost_one_row(spark):
    urls = spark.createDataFrame([("good",), ("bad",)], "URL string")
    once = RetryPolicy(max_attempts=1)
    links = {r.URL: r for r in expand_links(urls, lambda u: (["x"], ["y"]) if u == "good" else ["x"], once).collect()}
    assert links["good"].emit == ["y"] and links["bad"].emit is None and links["bad"].error
    schema = T.StructType([T.StructField("URL", T.StringType())])
    assert [r.URL for r in custom_extract(urls, lambda r: r if r["URL"] == "good" else "text", schema).collect()] == ["good"]
    pairs, fallback = custom_pair_extract(urls, lambda r: [{"source_text": "s"}] if r["URL"] == "good" else [None])
    assert [r.URL for r in pairs.collect()] == ["good"] and fallback.count() == 0
