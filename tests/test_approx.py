"""Approximate jobs against their exact versions, within their stated bounds."""

import duckdb
from pyspark.sql import functions as F

from corpusmill.plans import fetch_log, profile, stages


def test_approx_top_ngrams_error_and_coverage(spark, tables_mid):
    exact = {r.ngram: r["count"] for r in profile.ngram_counts(spark, tables_mid).collect()}
    n = sum(exact.values())
    approx = {r.ngram: r.approx_count for r in profile.approx_top_ngrams(spark, tables_mid).collect()}
    assert len(approx) <= 200
    assert all(abs(c - exact[g]) <= 0.001 * n for g, c in approx.items())
    c200 = sorted(exact.values(), reverse=True)[199]
    must = {g for g, c in exact.items() if c > c200 + 0.002 * n}
    assert must <= set(approx)


def _rank_ok(values, q, p, tol):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for v in values if v < q)
    hi = sum(1 for v in values if v <= q)
    return q in values and lo - tol * n <= p * n <= hi + tol * n


def test_approx_fences_ranks(spark, tables_mid):
    lengths = profile.document_lengths(spark, tables_mid).collect()
    got = {r.metric: r for r in profile.approx_iqr_fences(spark, tables_mid).collect()}
    for metric, col in (("words", "words_count"), ("chars", "chars_count")):
        vals = [float(r[col]) for r in lengths]
        g = got[metric]
        assert _rank_ok(vals, g.q1, 0.25, 0.01) and _rank_ok(vals, g.q3, 0.75, 0.01)
        assert abs(g.lower - (g.q1 - 1.5 * (g.q3 - g.q1))) < 1e-9


def test_approx_distinct_within_five_percent(spark, tables_mid):
    exact = spark.read.parquet(f"{tables_mid}/url_queue.parquet").groupBy("site").agg(F.count_distinct("URL").alias("n"))
    got = stages.approx_distinct_urls(spark, tables_mid).join(exact, "site").collect()
    assert got and all(abs(r.approx_urls - r.n) <= 0.05 * r.n for r in got)
    docs = profile.dedup_counts(spark, tables_mid).collect()[0].rows_after
    est = profile.approx_distinct_texts(spark, tables_mid).collect()[0].approx_documents
    assert abs(est - docs) <= 0.05 * docs


def test_latency_percentile_ranks(spark, tables_mid):
    con = duckdb.connect()
    rows = con.execute(f"SELECT host, elapsed_ms FROM '{tables_mid}/fetch_attempts.parquet' "
                       "WHERE http_status IS NOT NULL").fetchall()
    by_host = {}
    for h, v in rows:
        by_host.setdefault(h, []).append(float(v))
    got = fetch_log.fetch_latency_percentiles(spark, tables_mid).collect()
    assert {r.host for r in got} == set(by_host)
    for r in got:
        vals = by_host[r.host]
        assert r.attempts == len(vals)
        for q, p in ((r.p50_ms, 0.5), (r.p95_ms, 0.95), (r.p99_ms, 0.99)):
            assert _rank_ok(vals, q, p, 0.01)
