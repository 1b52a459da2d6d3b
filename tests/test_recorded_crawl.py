"""Levels over recorded links against a plain breadth-first search."""

import os
import random
from collections import deque

import pytest

from corpusmill.operators.discover import recorded_levels


def plain_levels(seeds, links, most=None):
    after = {}
    for a, b in links:
        after.setdefault(a, []).append(b)
    levels = {}
    queue = deque((label, url, 0) for label, url in seeds)
    while queue:
        label, url, level = queue.popleft()
        if (label, url) not in levels and (most is None or level <= most):
            levels[label, url] = level
            queue.extend((label, b, level + 1) for b in after.get(url, ()))
    return levels


def run(spark, seeds, links, state, most=None):
    found = recorded_levels(spark, spark.createDataFrame(seeds, "label string, URL string"),
                            spark.createDataFrame(links, "src string, dst string"), str(state), most).collect()
    assert len(found) == len({(r.label, r.URL) for r in found})
    return {(r.label, r.URL): r.level for r in found}


def test_a_long_chain_takes_few_rounds_and_a_rerun_none(spark, tmp_path):
    links = [(f"p{i}", f"p{i + 1}") for i in range(1000)] + [("p1000", "p0"), ("p400", "p400")]
    assert run(spark, [("a", "p0")], links, tmp_path) == {("a", f"p{i}"): i for i in range(1001)}
    rounds = {d: sorted(os.listdir(tmp_path / d)) for d in ("chains", "search")}
    assert sum(map(len, rounds.values())) <= 15
    written = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    assert run(spark, [("a", "p0")], links, tmp_path)["a", "p1000"] == 1000
    assert written == {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}


@pytest.mark.parametrize("seed,most", [(1, None), (2, 4)])
def test_random_links_with_rings_and_several_labels(spark, tmp_path, seed, most):
    rng = random.Random(seed)
    links = {(f"n{rng.randrange(i)}", f"n{i}") for i in range(1, 150)}  # a tree
    links |= {(f"n{rng.randrange(150)}", f"n{rng.randrange(150)}") for _ in range(25)}
    links |= {("r0", "r1"), ("r1", "r2"), ("r2", "r0"), ("r1", "tail"), ("r2", "n7")}  # a ring that nothing leads into
    seeds = [("a", "n0"), ("b", "n3"), ("b", "n40"), ("c", "unknown"), ("a", "n0")]
    assert run(spark, seeds, sorted(links), tmp_path, most) == plain_levels(seeds, links, most)
