"""Reports built on extraction, checked against plain Python over the same payload rows."""

import json
import os
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import duckdb
import pytest

from corpusmill.plans import extract as E
from tests.test_extract_bruteforce import _load, expected_articles, expected_pairs


@pytest.fixture(params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _site_of(tables_dir):
    return {url: site for url, (site, _, _) in _load(tables_dir).items()}


def _payload_rows(tables_dir):
    con = duckdb.connect()
    return con.execute(
        f"SELECT URL, content, format, error, batch_id, fetched_at FROM '{tables_dir}/payloads.parquet'").fetchall()


def _utf8(content):
    try:
        return bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return None


def test_categories_and_their_counts(spark, tables_dir):
    site = _site_of(tables_dir)
    arts, _ = expected_articles(tables_dir)
    want = {url: cats for (url, _), (_, _, cats, _) in arts.items() if site[url][2] == "article_json"}
    got = {r.URL: r.category for r in E.extract_categories(spark, tables_dir).collect()}
    assert got == want
    urls = defaultdict(set)
    for url, cats in want.items():
        for c in cats:
            urls[c].add(url)
    counts = {r.category: r.articles for r in E.category_counts(spark, tables_dir).collect()}
    assert counts == {c: len(u) for c, u in urls.items()}


def test_publish_times_and_their_coverage(spark, tables_dir):
    site = _site_of(tables_dir)
    arts, _ = expected_articles(tables_dir)
    got = {(r.URL, r.item_index): r.time for r in E.parse_publish_time(spark, tables_dir).collect()}
    assert got == {k: v[3] for k, v in arts.items()}
    per_site = defaultdict(list)
    for (url, _), v in arts.items():
        per_site[site[url][1]].append(v[3])
    want = {}
    for s, times in per_site.items():
        timed = [t for t in times if t is not None]
        want[s] = (len(times), len(timed), len(times) - len(timed),
                   min(timed) if timed else None, max(timed) if timed else None)
    got = {r.site: (r.articles, r.timed, r.untimed, r.min_time, r.max_time)
           for r in E.publish_time_coverage(spark, tables_dir).collect()}
    assert got == want


def test_explode_pairs_is_every_pair_of_every_pair_site(spark, tables_dir):
    want = expected_pairs(tables_dir)
    got = {(r.URL, r.item_index): (r.source_text, r.target_text, r.quality_score, r.category)
           for r in E.explode_pairs(spark, tables_dir).collect()}
    assert got == want


def test_invalid_utf8_payloads(spark, tables_dir):
    want = {(url, b, f, fmt) for url, content, fmt, _, b, f in _payload_rows(tables_dir)
            if content is not None and fmt != "pdf" and _utf8(content) is None}
    rows = E.validate_encoding(spark, tables_dir).collect()
    assert len(rows) == len({(r.URL, r.batch_id, r.fetched_at) for r in rows})
    assert {(r.URL, r.batch_id, r.fetched_at, r.format) for r in rows} == want


def test_json_payloads_with_enough_keys(spark, tables_dir):
    con = duckdb.connect()
    extractor_of = dict(con.execute(f"SELECT host, extractor FROM '{tables_dir}/site_profiles.parquet'").fetchall())
    min_keys = {"article_json": 1, "listing_json": 2}
    want = Counter()
    for url, content, _, err, b, f in _payload_rows(tables_dir):
        if err not in (None, "") or content is None or url != url.strip():
            continue
        extractor = extractor_of.get(urlsplit(url).netloc)
        if extractor not in min_keys:
            continue
        text = _utf8(content)
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict) and len(obj) >= min_keys[extractor]:
            want[(url, b, f, len(obj))] += 1
    got = Counter((r.URL, r.batch_id, r.fetched_at, r.n_keys) for r in E.drop_empty_payloads(spark, tables_dir).collect())
    assert got == want
