"""Fetch properties with in-process transports and a clock that never sleeps."""

import random
import zlib
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import fetch as fe
from corpusmill.operators import hooks
from corpusmill.operators.discover import crawl, crawl_results
from corpusmill.plans import fetch as pf


class FakeClock:
    """Virtual time: sleeping only moves the clock (made up for tests)."""

    def __init__(self):
        self.t = 0.0
        self.slept = []

    def now(self):
        return self.t

    def sleep(self, s):
        self.slept.append(s)
        self.t += s

    def wall(self):
        return datetime(2025, 1, 1) + timedelta(seconds=self.t)


def body_of(url):
    """A made-up response that only fits its own URL."""
    return b"%08x" % zlib.crc32(url.encode())


class FailFirst:
    """Made-up transport: URL .../i fails its first i % 5 attempts."""

    def __init__(self):
        self.seen = {}

    def __call__(self, url, timeout):
        k = self.seen.get(url, 0)
        self.seen[url] = k + 1
        if k < int(url.rsplit("/", 1)[1]) % 5:
            raise TimeoutError("made-up timeout")
        return "html", body_of(url)


def _urls(spark, n, host="test.example"):
    return spark.createDataFrame([(f"https://{host}/{i}",) for i in range(n)] * 2, "URL string")


@pytest.mark.parametrize("tasks", [1, 2, 4, 8])
def test_same_result_for_any_partitioning(spark, tasks):
    out = fe.fetch_pages(_urls(spark, 100), FailFirst(), policy=fe.RetryPolicy(max_attempts=5),
                         clock_factory=FakeClock, tasks=tasks)
    rows = {r.URL: (r.content, r.error) for r in out.collect()}
    assert len(rows) == 100
    assert all(e is None and c == body_of(u) for u, (c, e) in rows.items())


def test_exhausted_urls_get_error_rows(spark):
    out = fe.fetch_pages(_urls(spark, 20), FailFirst(), policy=fe.RetryPolicy(max_attempts=3),
                         clock_factory=FakeClock).collect()
    for r in out:
        i = int(r.URL.rsplit("/", 1)[1])
        if i % 5 >= 3:
            assert r.content is None and r.format is None and r.error == fe.FAILED and r.attempts == 3
        else:
            assert r.error is None and r.attempts == i % 5 + 1


def test_backoff_waits_and_no_wait_after_last_attempt():
    clock = FakeClock()
    calls = []

    def always_fail():
        calls.append(clock.t)
        raise ConnectionError("made-up")

    res, err, n = fe.call_with_retries(always_fail, fe.RetryPolicy(3, 1.0, 5.0, 2.0, 0.1), fe.url_rng("u"), clock)
    assert res is None and n == 3 and "ConnectionError" in err
    assert len(clock.slept) == 2
    base = clock.slept[0] / 1.0
    assert 0.9 <= base <= 5.5 and 0.9 * 2 * base / 1.1 <= clock.slept[1] <= 1.1 * 2 * base / 0.9


def test_pacing_spaces_request_starts_per_host_lane(spark):
    sites = spark.createDataFrame(
        [("slow.example", "html", 3.0, 3.0, 1, 3, 10.0), ("fast.example", "json", 0.5, 0.5, 2, 3, 10.0)],
        "host string, payload_format string, delay_min_s double, delay_max_s double, lanes int, "
        "max_attempts int, timeout_s double")
    urls = _urls(spark, 30, "slow.example").unionByName(_urls(spark, 30, "fast.example"))
    out = fe.fetch_pages(urls, lambda u, t: (None, b"x"), sites, clock_factory=FakeClock, tasks=3).collect()
    assert {r.format for r in out if "slow" in r.URL} == {"html"}
    assert {r.format for r in out if "fast" in r.URL} == {"json"}
    by_lane = {}
    for r in out:
        by_lane.setdefault((r.host, r.lane), []).append(r.fetched_at)
    for (host, lane), starts in by_lane.items():
        starts.sort()
        gaps = [(b - a).total_seconds() for a, b in zip(starts, starts[1:])]
        assert min(gaps) >= (3.0 if host == "slow.example" else 0.5) - 1e-6
    assert {lane for host, lane in by_lane if host == "fast.example"} == {0, 1}


@pytest.mark.parametrize("least,most,lanes", [(0.5, 0.5, 2), (3.0, 3.0, 4), (1.0, 2.5, 3), (0.0, 2.0, 2)])
def test_lanes_of_one_host_never_start_close_together(least, most, lanes):
    rng, starts = random.Random(lanes), []
    for lane in range(lanes):  # each in a task of its own, with made-up request times and late wake-ups
        clock = FakeClock()
        clock.sleep(rng.uniform(0, 5))
        pacer, own = fe._Pacer(clock), []
        for _ in range(200):
            pacer.wait_turn("h", lane, lanes, least, rng.uniform(least, most))
            own.append(clock.wall())
            clock.sleep(rng.choice([0, 0.01, 0.3, 7]))
        assert min((b - a).total_seconds() for a, b in zip(own, own[1:])) >= least - 1e-6
        starts += own
    starts.sort()
    assert min((b - a).total_seconds() for a, b in zip(starts, starts[1:])) >= least / lanes - 1e-6


def test_a_late_start_waits_for_the_next_slot():
    class Sleepy(FakeClock):
        def sleep(self, seconds):
            super().sleep(seconds + (0.4 if len(self.slept) == 2 else 0))

    clock = Sleepy()
    pacer, starts = fe._Pacer(clock), []
    for _ in range(5):
        pacer.wait_turn("h", 1, 2, 1.0, 1.0)
        starts.append((clock.wall() - datetime(2000, 1, 1)).total_seconds())
    places = [(s - 0.525) % 1.05 for s in starts]
    assert all(min(p, 1.05 - p) < 0.03 for p in places)


def test_fetch_run_commits_batches_and_resumes(spark, tmp_path):
    queue = _urls(spark, 40)
    empty = spark.createDataFrame([], "URL string, content binary, format string, error string, "
                                      "batch_id bigint, fetched_at timestamp_ntz")
    stage, work = str(tmp_path / "payloads"), str(tmp_path / "work")
    kw = dict(policy=fe.RetryPolicy(max_attempts=3), clock_factory=FakeClock, batch_urls=10)
    first = pf.fetch_payloads_run(spark, queue, empty, None, FailFirst(), stage, work, max_batches=2, **kw)
    assert first == [1, 2]
    rest = pf.fetch_payloads_run(spark, queue, empty, None, FailFirst(), stage, str(tmp_path / "w2"), **kw)
    merged = pf.merged_payloads(spark, empty, stage)
    done = merged.filter(F.col("error").isNull()).select("URL").distinct().count()
    assert rest and rest[0] == 3
    assert done == 40 - sum(1 for i in range(40) if i % 5 >= 3)
    # Failures stay pending; a later run with a patient transport finishes them.
    pf.fetch_payloads_run(spark, queue, empty, None, lambda u, t: ("html", b"late"), stage, str(tmp_path / "w3"), **kw)
    merged = pf.merged_payloads(spark, empty, stage)
    assert merged.filter(F.col("error").isNull()).select("URL").distinct().count() == 40
    assert merged.groupBy("URL").count().filter("count > 1").count() == 0


def test_crawl_through_a_link_function(spark, tmp_path):
    def links(url):  # made-up graph: node n links to 2n+1 and 2n+2 below 30; 7 always fails
        n = int(url)
        if n == 7:
            raise ConnectionError("made-up")
        return [str(m) for m in (2 * n + 1, 2 * n + 2) if m < 30], [f"doc{n}"]

    nodes = spark.createDataFrame([(str(i),) for i in range(30)], "URL string")
    expanded = hooks.expand_links(nodes, links, fe.RetryPolicy(max_attempts=2), clock_factory=FakeClock)
    good = expanded.filter("error IS NULL")
    follow = good.select(F.col("URL").alias("src"), F.explode("follow").alias("dst"))
    emit = good.select(F.col("URL").alias("src"), F.explode("emit").alias("emitted"))
    seeds = spark.createDataFrame([("", "0")], "label string, URL string")
    reached = crawl(spark, seeds, follow, str(tmp_path / "c"))
    flagged, emitted = crawl_results(reached, good.select("URL"), emit)
    levels = {r.URL: r.level for r in flagged.collect()}
    assert levels["0"] == 0 and levels["7"] == 3 and "15" not in levels and levels["29"] == 4
    assert {r.URL for r in emitted.collect()} == {f"doc{n}" for n in levels if n != "7"}
