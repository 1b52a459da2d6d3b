"""Extraction jobs against a per-row Python version of the same rules."""

import html as htmllib
import json
import os
import re
from datetime import datetime
from urllib.parse import urlsplit

import duckdb
import pytest

from corpusmill.plans import extract as E


def _load(tables_dir):
    con = duckdb.connect()
    sites = {r[0]: r for r in con.execute(
        f"SELECT host, site, extractor, time_pattern FROM '{tables_dir}/site_profiles.parquet'").fetchall()}
    rows = con.execute(f"SELECT URL, content, format, error, batch_id, fetched_at FROM '{tables_dir}/payloads.parquet'").fetchall()
    best = {}
    for url, content, fmt, err, b, f in rows:
        if err not in (None, ""):
            continue
        key = (b, f, bytes(content) if content is not None else b"")
        if url not in best or key > best[url][0]:
            best[url] = (key, content, b)
    out = {}
    for url, (_, content, b) in best.items():
        try:
            host = urlsplit(url).hostname if url == url.strip() else None
            host = urlsplit(url).netloc if host else None
        except ValueError:
            host = None
        if host in sites:
            out[url] = (sites[host], content, b)
    return out


def _strptime(s, pattern):
    if not isinstance(s, str):
        return None
    try:
        return datetime.strptime(s, pattern)
    except ValueError:
        return None


def _words(s):
    s = re.sub(r"<[^>]+>", " ", s or "")
    s = htmllib.unescape(s)
    return [w for w in re.split(r"[^\w]+", s) if w]


def expected_articles(tables_dir):
    arts, rejects = {}, {}
    for url, (site, content, b) in _load(tables_dir).items():
        _, _, extractor, pattern = site
        if extractor not in ("article_json", "listing_json", "article_html"):
            continue
        try:
            text = bytes(content).decode("utf-8")
        except (UnicodeDecodeError, TypeError):
            rejects[url] = "bad_encoding"
            continue
        if extractor == "article_html":
            if 'id="nw_txt"' not in text:
                rejects[url] = "no_body"
                continue
            t = re.search(r'<div class="title">(.*?)</div>', text, re.S)
            d = re.search(r'<div class="l"><div itemprop="datePublished">(.*?)</div>', text, re.S)
            body = re.search(r'<div id="nw_txt">(.*?)</div><div class="footer">', text, re.S)
            arts[(url, 0)] = (htmllib.unescape(t.group(1)) if t else "Unknown Title",
                              _words(body.group(1) if body else ""), None,
                              _strptime(htmllib.unescape(d.group(1)).strip(), pattern) if d else None)
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            rejects[url] = "bad_json"
            continue
        if extractor == "article_json":
            if len(obj) < 1:
                rejects[url] = "empty_payload"
                continue
            if ("fulltext" in obj and obj["fulltext"] is None) or ("categories" in obj and obj["categories"] is None):
                rejects[url] = "null_field"
                continue
            cats = [c.get("title") if isinstance(c, dict) else None for c in obj["categories"]] if "categories" in obj else []
            arts[(url, 0)] = (obj.get("title"), _words(obj.get("fulltext", "")), cats,
                              _strptime(obj.get("pub_dt"), pattern))
        else:
            data = obj.get("data")
            if not isinstance(data, list):
                rejects[url] = "bad_json"
                continue
            if len(obj) < 2:
                rejects[url] = "empty_payload"
                continue
            if any(isinstance(e, dict) and "text" in e and e["text"] is None for e in data):
                rejects[url] = "null_field"
                continue
            if not data:
                rejects[url] = "no_elements"
                continue
            for i, e in enumerate(data):
                arts[(url, i)] = (e.get("title"), _words(e.get("text", "")), None,
                                  _strptime(e.get("publish_date"), pattern))
    return arts, rejects


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_articles_match_row_by_row_python(spark, tables_dir):
    want, want_rejects = expected_articles(tables_dir)
    got = {}
    for job in (E.extract_json_articles, E.extract_json_listing, E.extract_html_articles):
        for r in job(spark, tables_dir).collect():
            got[(r.URL, r.item_index)] = (r.header, _words(re.sub(r"[*`#>\[\]!|]", " ", r.text)), r.category, r.time)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k
    rejects = {r.URL: r.reason for r in E.extraction_rejects(spark, tables_dir).collect()}
    assert rejects == want_rejects


def expected_pairs(tables_dir):
    out = {}
    for url, (site, content, b) in _load(tables_dir).items():
        extractor = site[2]
        if extractor not in ("pairs_json", "pairs_html", "pairs_text"):
            continue
        try:
            text = bytes(content).decode("utf-8")
        except (UnicodeDecodeError, TypeError):
            continue
        if extractor == "pairs_json":
            try:
                obj = json.loads(text)
            except ValueError:
                continue
            if not isinstance(obj, dict) or not isinstance(obj.get("translations"), list):
                continue
            for i, e in enumerate(obj["translations"]):
                out[(url, i)] = (e.get("en"), e.get("ka"), e.get("quality"), e.get("domain"))
        elif extractor == "pairs_text":
            lines = text.split("\n")
            i = 0
            for a, c in zip(lines, lines[1:]):
                if a.startswith("EN:") and c.startswith("KA:"):
                    out[(url, i)] = (a[3:].strip(), c[3:].strip(), None, None)
                    i += 1
        else:
            m = re.search(r'<table class="translation-table">(.*?)</table>', text, re.S)
            i = 0
            for row in re.findall(r"<tr>(.*?)</tr>", m.group(1) if m else "", re.S):
                if "<th" in row:
                    continue
                cells = re.findall(r"<td>(.*?)</td>", row, re.S)
                if len(cells) == 2:
                    out[(url, i)] = tuple(" ".join(htmllib.unescape(c).split()) for c in cells) + (None, None)
                    i += 1
    return out


def test_pairs_match_row_by_row_python(spark, tables_dir):
    want = expected_pairs(tables_dir)
    got = {}
    for job in (E.pairs_from_json, E.pairs_from_html_table, E.pairs_from_text_markers):
        for r in job(spark, tables_dir).collect():
            got[(r.URL, r.item_index)] = (r.source_text, r.target_text, r.quality_score, r.category)
    assert got == want


def test_run_table_has_stage_columns_and_typed_nulls(spark, tables):
    df = E.extract_articles_run(spark, tables)
    assert df.columns == ["URL", "item_index", "raw", "format", "header", "text", "category", "time", "error",
                          "source_text", "target_text", "source_lang", "target_lang", "alignment_info",
                          "quality_score", "translation_id"]
    assert df.filter("error IS NOT NULL OR source_text IS NOT NULL OR translation_id IS NOT NULL").count() == 0
    want, _ = expected_articles(tables)
    assert df.count() == len(want)
