"""Jobs over the fetch stage's attempt log (``fetch_attempts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusmill.operators import attempts as at
from corpusmill.operators.fetch import RetryPolicy
from corpusmill.sources.tables import read_table


def _attempts(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_attempts", cols)


def fetch_attempt_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _attempts(spark, tables_dir, ["URL", "batch_id", "attempt", "started_at", "attempt_id", "http_status", "error"])
    return at.attempt_outcomes(a)


def fetch_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.error_rates(_attempts(spark, tables_dir, ["host", "batch_id", "URL", "http_status"]))


def fetch_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at.latency_percentiles(_attempts(spark, tables_dir, ["host", "http_status", "elapsed_ms"]))


def fetch_backoff_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL and fetch run: retry waits against the default backoff rule."""
    a = _attempts(spark, tables_dir, ["URL", "batch_id", "attempt", "started_at", "attempt_id", "elapsed_ms"])
    p = RetryPolicy()
    return at.backoff_audit(a, p.backoff_min, p.backoff_max, p.factor, p.jitter)


def host_politeness_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _attempts(spark, tables_dir, ["host", "started_at", "attempt_id"])
    sites = read_table(spark, tables_dir, "site_profiles", ["host", "delay_min_s", "lanes"])
    return at.politeness_audit(a, sites)


# Reference SQL (DuckDB) ----------------------------------------------------

FETCH_ATTEMPT_OUTCOMES_SQL = """
SELECT URL, batch_id, CAST(count(*) AS BIGINT) AS attempts,
       coalesce(bool_or(http_status BETWEEN 200 AND 299), false) AS ok,
       CAST(min(attempt) FILTER (WHERE http_status BETWEEN 200 AND 299) AS INTEGER) AS first_ok_attempt,
       CASE WHEN NOT coalesce(bool_or(http_status BETWEEN 200 AND 299), false)
            THEN arg_max_null(error, (attempt, started_at, attempt_id)) END AS last_error
FROM fetch_attempts GROUP BY URL, batch_id"""

FETCH_ERROR_RATES_SQL = """
SELECT host, batch_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE http_status IS NULL) AS BIGINT) AS timeouts,
       CAST(count(*) FILTER (WHERE http_status >= 400) AS BIGINT) AS http_errors,
       CAST(count(DISTINCT URL) AS BIGINT) AS urls,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) / count(*) AS success_rate
FROM fetch_attempts GROUP BY host, batch_id"""

HOST_POLITENESS_AUDIT_SQL = """
WITH a AS (
  SELECT f.host, f.started_at, f.attempt_id, s.delay_min_s / s.lanes AS allowed
  FROM fetch_attempts f JOIN site_profiles s ON f.host = s.host),
g AS (
  SELECT host, allowed,
         (epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY host ORDER BY started_at, attempt_id)))
           / 1e6 AS gap_s
  FROM a)
SELECT host, CAST(count(*) AS BIGINT) AS attempts, any_value(allowed) AS allowed_gap_s, min(gap_s) AS min_gap_s,
       CAST(count(*) FILTER (WHERE gap_s < allowed) AS BIGINT) AS violations,
       CASE WHEN count(*) > 1 THEN count(*) FILTER (WHERE gap_s < allowed) / (count(*) - 1) END AS violation_rate
FROM g GROUP BY host"""

_P = RetryPolicy()

FETCH_BACKOFF_AUDIT_SQL = f"""
WITH a AS (
  SELECT URL, batch_id,
         lag(started_at) OVER w AS ps, lag(elapsed_ms) OVER w AS pe, lag(attempt) OVER w AS pk, started_at
  FROM fetch_attempts
  WINDOW w AS (PARTITION BY URL, batch_id ORDER BY attempt, started_at, attempt_id)),
b AS (
  SELECT URL, batch_id,
         (epoch_us(started_at) - epoch_us(ps)) / 1e6 - coalesce(pe, 0) / 1e3 AS wait_s,
         pow({_P.factor!r}::DOUBLE, pk - 1) AS sc
  FROM a),
c AS (
  SELECT URL, batch_id, CAST(count(*) AS BIGINT) AS attempts, CAST(count(wait_s) AS BIGINT) AS waits,
         min(wait_s) AS min_wait_s, max(wait_s) AS max_wait_s,
         CAST(count(*) FILTER (WHERE NOT (wait_s BETWEEN {_P.backoff_min * (1 - _P.jitter)!r}::DOUBLE * sc
                                                  AND {_P.backoff_max * (1 + _P.jitter)!r}::DOUBLE * sc)) AS BIGINT)
           AS waits_outside,
         max(wait_s / (sc * {1 + _P.jitter!r}::DOUBLE)) AS lo, min(wait_s / (sc * {1 - _P.jitter!r}::DOUBLE)) AS hi
  FROM b GROUP BY URL, batch_id)
SELECT URL, batch_id, attempts, waits, min_wait_s, max_wait_s, waits_outside, waits_outside = 0 AS within_backoff,
       CASE WHEN waits = 0 THEN true
            ELSE greatest({_P.backoff_min!r}::DOUBLE, lo) <= least({_P.backoff_max!r}::DOUBLE, hi) END AS base_consistent
FROM c"""
