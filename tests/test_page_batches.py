"""Pages may be large, so Python must get them in small groups, not in Arrow batches of 10,000 rows."""

from datetime import datetime

from corpusmill.functions import html_udfs as hu
from corpusmill.operators.extract import extract_articles


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_article_pages_come_in_small_groups(spark, capsys):
    pages = spark.createDataFrame([(1, '<div id="nw_txt"><p>one</p></div>'), (2, "<p>two</p>"), (3, None)], "id int, page string")
    found = pages.select("id", hu.article_page("page").alias("found")).select("id", "found.has_body", "found.body")
    assert "ArrowEvalPython" not in _plan(found, capsys)
    assert sorted(map(tuple, found.collect())) == [(1, True, "one"), (2, False, None), (3, False, None)]


def test_fetched_bytes_come_in_small_groups(spark, capsys):
    pages = spark.createDataFrame([(1, b"<p>one</p>"), (2, b"\xff"), (3, None)], "id int, page binary")
    found = pages.select("id", hu.markdown_or_error("page").alias("found")).select("id", "found.markdown", "found.error")
    assert "ArrowEvalPython" not in _plan(found, capsys)
    rows = sorted(map(tuple, found.collect()))
    assert rows[0] == (1, "one", None) and rows[2] == (3, None, "no content")
    assert rows[1][1] is None and rows[1][2].startswith("conversion failed: UnicodeDecodeError")


def test_article_bodies_come_in_small_groups(spark, capsys):
    bodies = spark.createDataFrame([(1, "<b>one</b>"), (2, None)], "id int, body string")
    found = bodies.select("id", hu.markdown("body").alias("text"))
    assert "ArrowEvalPython" not in _plan(found, capsys)
    assert sorted(map(tuple, found.collect())) == [(1, "**one**"), (2, None)]


def test_rejected_pages_come_in_small_groups(spark, capsys):
    stamp = datetime(2024, 1, 1)
    payloads = spark.createDataFrame(
        [("https://a.example/1", b'<div id="nw_txt">one</div>', "html", None, 1, stamp),
         ("https://a.example/2", b"<p>two</p>", "html", None, 1, stamp),
         ("https://a.example/3", b"\xff", "html", None, 1, stamp)],
        "URL string, content binary, format string, error string, batch_id long, fetched_at timestamp_ntz")
    sites = spark.createDataFrame([("a.example", "a", "article_html", "%d-%m-%Y %H:%M")],
                                  "host string, site string, extractor string, time_pattern string")
    _, rejects = extract_articles(payloads, sites)
    assert "ArrowEvalPython" not in _plan(rejects, capsys)
    assert sorted(map(tuple, rejects.collect())) == [("https://a.example/2", 1, "no_body"), ("https://a.example/3", 1, "bad_encoding")]
