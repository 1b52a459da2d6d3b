"""Analytics over the fetch stage's HTTP attempt log.

All of these are grouped aggregations that Spark combines map-side; the polled
feed URL that holds a large share of attempts is therefore never gathered in
one task. The politeness audit needs consecutive gaps per host, which uses the
bucketed previous-row lookup of :mod:`corpusmill.operators.sequence`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.sequence import with_previous


def _ok(status: str = "http_status") -> F.Column:
    return F.col(status).between(200, 299)


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Per (URL, fetch run): attempts, success, first successful attempt, last error."""
    order = F.struct("attempt", "started_at", "attempt_id")
    g = attempts.groupBy("URL", "batch_id").agg(
        F.count("*").alias("attempts"),
        F.coalesce(F.max(_ok()), F.lit(False)).alias("ok"),
        F.min(F.when(_ok(), F.col("attempt"))).cast("int").alias("first_ok_attempt"),
        F.max_by("error", order).alias("_last_error"),
    )
    return g.select("URL", "batch_id", "attempts", "ok", "first_ok_attempt",
                    F.when(~F.col("ok"), F.col("_last_error")).alias("last_error"))


def error_rates(attempts: DataFrame) -> DataFrame:
    """Per (host, fetch run): attempts, successes, timeouts, HTTP errors, URLs, success rate."""
    g = attempts.groupBy("host", "batch_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(_ok()).alias("ok"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_if(F.col("http_status") >= 400).alias("http_errors"),
        F.count_distinct("URL").alias("urls"),
    )
    return g.withColumn("success_rate", F.col("ok") / F.col("attempts"))


def latency_percentiles(attempts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of ``elapsed_ms`` per host, timeouts left out."""
    answered = attempts.filter(F.col("http_status").isNotNull())
    g = answered.groupBy("host").agg(
        F.count("*").alias("attempts"),
        F.percentile_approx(F.col("elapsed_ms").cast("double"), [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select("host", "attempts", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"))


def politeness_audit(attempts: DataFrame, sites: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per profiled host: start-to-start gaps against ``delay_min_s / lanes``.

    Attempts of all runs are ordered by (started_at, attempt_id); late rows
    count where their start time puts them.
    """
    a = (attempts.select("host", "started_at", "attempt_id")
         .join(sites.select("host", (F.col("delay_min_s") / F.col("lanes")).alias("allowed_gap_s")), on="host"))
    a = a.withColumn("_bucket", F.date_trunc(_trunc_unit(bucket), "started_at"))
    a = with_previous(a, ["host"], "_bucket", ["started_at", "attempt_id"], ["started_at"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_started_at"), F.col("started_at")) / F.lit(1e6)
    a = a.withColumn("gap_s", gap)
    g = a.groupBy("host").agg(
        F.count("*").alias("attempts"),
        F.first("allowed_gap_s").alias("allowed_gap_s"),
        F.min("gap_s").alias("min_gap_s"),
        F.count_if(F.col("gap_s") < F.col("allowed_gap_s")).alias("violations"),
    )
    rate = F.when(F.col("attempts") > 1, F.col("violations") / (F.col("attempts") - 1))
    return g.select("host", "attempts", "allowed_gap_s", "min_gap_s", "violations", rate.alias("violation_rate"))


def _trunc_unit(bucket: str) -> str:
    unit = bucket.split()[-1].rstrip("s").upper()
    return {"MINUTE": "MINUTE", "HOUR": "HOUR", "DAY": "DAY", "WEEK": "WEEK"}[unit]


def backoff_audit(attempts: DataFrame, backoff_min: float = 1.0, backoff_max: float = 5.0,
                  factor: float = 2.0, jitter: float = 0.1) -> DataFrame:
    """Per (URL, fetch run): whether the waits between retries kept to the backoff rule.

    The wait after attempt ``k`` (0-based) is the gap from that attempt's start
    to the next attempt's start, less its ``elapsed_ms`` (a timeout without a
    duration counts as 0 ms). The retry rule allows ``b * factor**k`` within
    ``1 +- jitter``, with one base ``b`` drawn per URL from ``[backoff_min,
    backoff_max]``. ``waits_outside`` counts waits outside the widest window of
    their ``k``; ``base_consistent`` says whether one base in range explains all
    waits of the run. Attempts are ordered by (attempt, started_at,
    attempt_id), so a late-logged row shows up as a negative or huge wait.
    """
    a = attempts.select("URL", "batch_id", "attempt", "started_at", "attempt_id", "elapsed_ms")
    # Bucketing by (attempt, hour) keeps a URL with very many rows of one
    # attempt number from being ordered in a single task.
    a = a.withColumn("_bucket", F.struct("attempt", F.date_trunc("HOUR", "started_at").alias("h")))
    a = with_previous(a, ["URL", "batch_id"], "_bucket", ["attempt", "started_at", "attempt_id"],
                      ["started_at", "elapsed_ms", "attempt"])
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_started_at"), F.col("started_at")) / F.lit(1e6)
    wait = gap - F.coalesce(F.col("prev_elapsed_ms"), F.lit(0)) / F.lit(1e3)
    scale = F.pow(F.lit(factor), F.col("prev_attempt") - 1)
    lo_j, hi_j = 1 - jitter, 1 + jitter
    a = a.select(
        "URL", "batch_id", wait.alias("wait_s"), scale.alias("_scale"),
    ).withColumns({
        "_outside": ~F.col("wait_s").between(F.lit(backoff_min * lo_j) * F.col("_scale"),
                                             F.lit(backoff_max * hi_j) * F.col("_scale")),
        "_base_lo": F.col("wait_s") / (F.col("_scale") * F.lit(hi_j)),
        "_base_hi": F.col("wait_s") / (F.col("_scale") * F.lit(lo_j)),
    })
    g = a.groupBy("URL", "batch_id").agg(
        F.count("*").alias("attempts"),
        F.count("wait_s").alias("waits"),
        F.min("wait_s").alias("min_wait_s"),
        F.max("wait_s").alias("max_wait_s"),
        F.count_if(F.col("_outside")).alias("waits_outside"),
        F.max("_base_lo").alias("_lo"),
        F.min("_base_hi").alias("_hi"),
    )
    consistent = F.when(F.col("waits") == 0, F.lit(True)).otherwise(
        F.greatest(F.lit(backoff_min), F.col("_lo")) <= F.least(F.lit(backoff_max), F.col("_hi")))
    return g.select("URL", "batch_id", "attempts", "waits", "min_wait_s", "max_wait_s", "waits_outside",
                    (F.col("waits_outside") == 0).alias("within_backoff"), consistent.alias("base_consistent"))
