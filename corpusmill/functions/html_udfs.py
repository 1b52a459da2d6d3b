"""Spark wrappers around :mod:`corpusmill.functions.html`.

These are the only Python steps of extraction; JSON parsing, time parsing and
everything else stay in the JVM. Inputs are strings already checked as UTF-8
by the caller (``is_valid_utf8``), or bytes decoded strictly here.

The functions are plain ones, not Arrow ones: Spark hands these a hundred pages at a
time, where an Arrow batch would hold 10,000 pages and their results in memory.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.html import has_table, html_to_markdown, parse_article_page, table_pairs

MARKDOWN_RESULT = T.StructType([
    T.StructField("markdown", T.StringType()),
    T.StructField("error", T.StringType()),
])

ARTICLE_PAGE = T.StructType([
    T.StructField("has_body", T.BooleanType()),
    T.StructField("body", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("date_text", T.StringType()),
])

TABLE_PAIRS = T.ArrayType(T.StructType([
    T.StructField("source_text", T.StringType()),
    T.StructField("target_text", T.StringType()),
]))


def _as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).decode("utf-8", errors="strict")
    return v


@F.udf(T.StringType(), useArrow=False)
def _markdown(html: str | None) -> str | None:
    return None if html is None else html_to_markdown(html)


def markdown(html: Column | str) -> Column:
    """Markdown of an HTML string column (null stays null)."""
    return _markdown(F.col(html) if isinstance(html, str) else html)


@F.udf(MARKDOWN_RESULT, useArrow=False)
def _markdown_or_error(v: str | bytearray | None) -> tuple[str | None, str | None]:
    if v is None:
        return None, "no content"
    try:
        return html_to_markdown(_as_text(v)), None
    except Exception as exc:  # a failure fails this row only
        return None, f"conversion failed: {type(exc).__name__}: {exc}"


def markdown_or_error(html: Column | str) -> Column:
    """``struct<markdown, error>`` of an HTML column given as text or strict
    UTF-8 bytes; a row that cannot be decoded or converted gets an error."""
    return _markdown_or_error(F.col(html) if isinstance(html, str) else html)


def article_page(html: Column | str, body_id: str = "nw_txt", title_class: str = "title",
                 date_box_class: str = "l", date_prop: str = "datePublished") -> Column:
    """``struct<has_body, body, title, date_text>`` found by fixed page elements."""
    selectors = dict(body_id=body_id, title_class=title_class, date_box_class=date_box_class, date_prop=date_prop)

    @F.udf(ARTICLE_PAGE, useArrow=False)
    def parse(page: str | None) -> tuple[bool, str | None, str | None, str | None]:
        return (False, None, None, None) if page is None else parse_article_page(page, **selectors)

    return parse(F.col(html) if isinstance(html, str) else html)


def translation_table(html: Column | str, table_class: str = "translation-table") -> Column:
    """``array<struct<source_text, target_text>>`` from the first translation table."""

    @F.udf(TABLE_PAIRS, useArrow=False)
    def parse(page: str | None) -> list[tuple[str, str]] | None:
        return None if page is None else table_pairs(page, table_class)

    return parse(F.col(html) if isinstance(html, str) else html)


def has_translation_table(html: Column | str, table_class: str = "translation-table") -> Column:
    """Whether a page has a table of the given class, with pairs or without."""

    @F.udf("boolean", useArrow=False)
    def look(page: str | None) -> bool:
        return page is not None and table_class in page and has_table(page, table_class)

    return look(F.col(html) if isinstance(html, str) else html)
