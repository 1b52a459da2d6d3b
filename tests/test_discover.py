import os
import uuid

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import discover as dv
from corpusmill.operators.fetch import RetryPolicy
from corpusmill.plans import discover as D
from tests.compare import assert_same

CASES = [
    ("url_range_path", D.url_range_path, D.URL_RANGE_PATH_SQL),
    ("url_range_query", D.url_range_query, D.URL_RANGE_QUERY_SQL),
    ("crawl_frontier", D.crawl_frontier, D.CRAWL_FRONTIER_SQL),
    ("crawl_node_levels", D.crawl_node_levels, D.CRAWL_NODE_LEVELS_SQL),
    ("discover_urls", D.discover_urls, D.DISCOVER_URLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql):
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, sql)


def test_range_edges(spark):
    seeds = spark.createDataFrame(
        [(1, "https://h.example/a/302888", 302908), (2, "https://h.example/a/5", 5),
         (3, "https://h.example/a/7", 3), (4, "https://h.example/a/0009", 12),
         (5, "https://h.example/a/1 ", 9), (6, "https://h.example/a/x", 9)],
        "seed_id bigint, seed_url string, id_limit bigint")
    rows = dv.expand_id_ranges(seeds, "/", block=7).collect()
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r.seed_id, []).append(r.id)
    assert sorted(by_seed[1]) == list(range(302889, 302909))
    assert 2 not in by_seed and 3 not in by_seed and 5 not in by_seed and 6 not in by_seed
    assert sorted(by_seed[4]) == [10, 11, 12]
    assert {r.URL for r in rows if r.seed_id == 4} == {f"https://h.example/a/{i}" for i in (10, 11, 12)}


def test_crawl_cycle_and_resume(spark, tmp_path):
    # A made-up link graph: a cycle back to the seed, two paths to one node.
    follow = spark.createDataFrame(
        [("s", "a"), ("s", "b"), ("a", "c"), ("b", "c"), ("c", "s"), ("c", "d")], "src string, dst string")
    seeds = spark.createDataFrame([("", "s")], "label string, URL string")
    state = str(tmp_path / "crawl")
    nodes = dv.crawl(spark, seeds, follow, state, max_depth=1)
    assert sorted((r.URL, r.level) for r in nodes.collect()) == [("a", 1), ("b", 1), ("s", 0)]
    nodes = dv.crawl(spark, seeds, follow, state)
    assert sorted((r.URL, r.level) for r in nodes.collect()) == [("a", 1), ("b", 1), ("c", 2), ("d", 3), ("s", 0)]


def test_discover_skips_existing_output(spark, tables, tmp_path):
    out = str(tmp_path / "run")
    assert D.discover_to(spark, tables, out) is True
    assert D.discover_to(spark, tables, out) is False


def test_each_seed_has_its_own_separator(spark):
    seeds = spark.createDataFrame([(i, f"https://h.example/a.{i}x{i}.3", f".{i}x{i}.", 5) for i in range(101)],
                                  "seed_id bigint, seed_url string, sep string, id_limit bigint")
    got = {r.URL for r in dv.expand_id_ranges(seeds, F.col("sep"), keep=("sep",)).collect()}
    assert got == {f"https://h.example/a.{i}x{i}.{n}" for i in range(101) for n in (4, 5)}


class CountedLinks:
    """A made-up link graph with a cycle; leaves a file for each call."""

    graph = {"s": (["a", "b"], []), "t": (["b"], ["t1"]), "a": (["s", "c"], ["a1"]), "b": (["c"], ["b1", "a1"]), "c": ([], ["c1"])}

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url):
        open(f"{self.folder}/{url}-{uuid.uuid4().hex}", "w").close()
        return self.graph[url]


def test_live_crawl_asks_for_each_page_once(spark, tmp_path):
    calls = tmp_path / "calls"
    calls.mkdir()
    seeds = spark.createDataFrame([("one", "s"), ("two", "t"), ("two", "gone")], "label string, URL string")
    once = RetryPolicy(max_attempts=1)
    dv.crawl_live(spark, seeds, CountedLinks(str(calls)), str(tmp_path / "state"), once, max_depth=1)
    nodes, emitted = dv.crawl_live(spark, seeds, CountedLinks(str(calls)), str(tmp_path / "state"), once)
    assert sorted((r.label, r.URL, r.level, r.ok) for r in nodes.collect()) == [
        ("one", "a", 1, True), ("one", "b", 1, True), ("one", "c", 2, True), ("one", "s", 0, True),
        ("two", "b", 1, True), ("two", "c", 2, True), ("two", "gone", 0, False), ("two", "t", 0, True)]
    assert sorted((r.label, r.URL, r.depth) for r in emitted.collect()) == [
        ("one", "a1", 1), ("one", "b1", 1), ("one", "c1", 2), ("two", "a1", 1), ("two", "b1", 1), ("two", "c1", 2), ("two", "t1", 0)]
    assert sorted(f.name.split("-")[0] for f in calls.iterdir()) == ["a", "b", "c", "gone", "s", "t"]
