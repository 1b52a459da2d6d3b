"""Retry-backoff audit, payload storage per site and articles per day on small hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from corpusmill.operators import attempts as at
from corpusmill.operators import profile as prof
from corpusmill.operators import stages as st

ATTEMPTS = "attempt_id bigint, batch_id bigint, URL string, attempt int, started_at timestamp, elapsed_ms bigint"
T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def test_backoff_audit_accepts_one_base_and_flags_bad_waits(spark):
    rows = [
        # Base 2 s: waits 2.0 (k=0) and 4.2 (k=1, within 1 +- 0.1 of 4), each after 500 ms of work.
        (1, 1, "u/ok", 1, _at(0), 500), (2, 1, "u/ok", 2, _at(2.5), 500), (3, 1, "u/ok", 3, _at(7.2), 500),
        # Wait 0.5 s after the first attempt is below the 0.9 s floor.
        (4, 1, "u/short", 1, _at(0), 0), (5, 1, "u/short", 2, _at(0.5), 0),
        # Waits 1.0 and 9.5: each inside its own window, but no single base explains both.
        (6, 1, "u/mixed", 1, _at(0), 0), (7, 1, "u/mixed", 2, _at(1.0), 0), (8, 1, "u/mixed", 3, _at(10.5), 0),
        # Attempt 2 logged a day before attempt 1: a negative wait.
        (9, 2, "u/late", 1, _at(86400), 0), (10, 2, "u/late", 2, _at(3), 0),
        # One attempt, no wait; a timeout without a duration.
        (11, 1, "u/once", 1, _at(0), None),
    ]
    got = {(r.URL, r.batch_id): r for r in at.backoff_audit(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    ok = got[("u/ok", 1)]
    assert (ok.attempts, ok.waits, ok.waits_outside, ok.within_backoff, ok.base_consistent) == (3, 2, 0, True, True)
    assert abs(ok.min_wait_s - 2.0) < 1e-9 and abs(ok.max_wait_s - 4.2) < 1e-9
    short = got[("u/short", 1)]
    assert (short.waits_outside, short.within_backoff, short.base_consistent) == (1, False, False)
    mixed = got[("u/mixed", 1)]
    assert (mixed.waits_outside, mixed.within_backoff, mixed.base_consistent) == (0, True, False)
    late = got[("u/late", 2)]
    assert late.min_wait_s < 0 and not late.within_backoff
    once = got[("u/once", 1)]
    assert (once.attempts, once.waits, once.min_wait_s, once.within_backoff, once.base_consistent) == (
        1, 0, None, True, True)


def test_backoff_audit_of_a_hot_url_matches_a_direct_computation(spark):
    # One URL with 400 attempts in one run, spread over several hours, waits
    # doubling from 1 s and reset every 4 attempts; repeated attempt numbers
    # make one (URL, run) group far larger than any retry budget.
    rows, t, aid = [], 0.0, 0
    for i in range(400):
        attempt = i % 4 + 1
        if i:
            t += 1.0 * 2 ** ((i - 1) % 4) if attempt > 1 else 97.0
        aid += 1
        rows.append((aid, 7, "u/hot", attempt, _at(t * 30), 0))
    df = spark.createDataFrame(rows, ATTEMPTS)
    r = at.backoff_audit(df).collect()
    assert len(r) == 1 and r[0].attempts == 400
    ordered = sorted(rows, key=lambda x: (x[3], x[4], x[0]))
    waits = [(b[4] - a[4]).total_seconds() for a, b in zip(ordered, ordered[1:])]
    assert r[0].waits == 399
    assert abs(r[0].min_wait_s - min(waits)) < 1e-6 and abs(r[0].max_wait_s - max(waits)) < 1e-6
    outside = sum(1 for (a, _), w in zip(zip(ordered, ordered[1:]), waits)
                  if not (0.9 * 2 ** (a[3] - 1) <= w <= 5.5 * 2 ** (a[3] - 1)))
    assert r[0].waits_outside == outside


def test_payload_bytes_groups_by_profiled_site_and_format(spark):
    sites = spark.createDataFrame([("a.example", "alpha"), ("b.example", "beta")], "host string, site string")
    payloads = spark.createDataFrame([
        ("https://a.example/1", "html", bytearray(b"abc")),
        ("https://a.example/1", "html", bytearray("ა".encode())),
        ("https://a.example/2", None, None),
        ("https://b.example/x", "json", bytearray(b"{}")),
        ("https://elsewhere.example/y", "pdf", bytearray(b"12345")),
        (" https://a.example/3", "html", bytearray(b"z")),
    ], "URL string, format string, content binary")
    got = {(r.site, r.format): (r.payloads, r.urls, r.bytes) for r in st.payload_bytes(payloads, sites).collect()}
    assert got[("alpha", "html")] == (2, 1, 6)
    assert got[("alpha", None)] == (1, 1, 0)
    assert got[("beta", "json")] == (1, 1, 2)
    assert got[(None, "pdf")] == (1, 1, 5)
    assert got[(None, "html")] == (1, 1, 1)
    assert sum(v[0] for v in got.values()) == 6


def test_articles_per_day_fills_gap_days_and_keeps_undated(spark):
    day = lambda d, h=12: dt.datetime(2024, 5, d, h, 0)
    articles = spark.createDataFrame([
        ("https://a/1", 0, "alpha", day(1)),
        ("https://a/1", 0, "alpha", day(1)),
        ("https://a/2", 0, "alpha", day(1, 23)),
        ("https://a/3", 0, "alpha", day(4)),
        ("https://a/3", 1, "alpha", None),
        ("https://b/1", 0, "beta", day(2)),
        ("https://n/1", 0, None, day(3)),
        ("https://n/2", 0, None, day(5)),
    ], "URL string, item_index int, site string, time timestamp")
    got = {(r.site, r.day): r.articles for r in prof.articles_per_day(articles).collect()}
    d = lambda n: dt.date(2024, 5, n)
    assert got == {
        ("alpha", d(1)): 2, ("alpha", d(2)): 0, ("alpha", d(3)): 0, ("alpha", d(4)): 1, ("alpha", None): 1,
        ("beta", d(2)): 1,
        (None, d(3)): 1, (None, d(4)): 0, (None, d(5)): 1,
    }
    assert prof.articles_per_day(articles.filter(F.lit(False))).count() == 0
