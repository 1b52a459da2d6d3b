"""Resume bookkeeping over stage tables: what is done, what is pending.

A URL is finished when it has a row whose ``error`` is null; an empty-string
error may still be extracted from but does not count as done. Set differences
are anti-joins on the exact URL string, planned by Catalyst (broadcast when the
finished set is small at runtime, a shuffled join otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.text import WS, url_host


def drop_failed_rows(payloads: DataFrame) -> DataFrame:
    """Rows extraction may use: ``error`` null or exactly ''."""
    return payloads.filter(F.col("error").isNull() | (F.col("error") == ""))


def completed_urls(stage: DataFrame) -> DataFrame:
    """Distinct URLs with at least one row whose error is null."""
    return stage.filter(F.col("error").isNull()).select("URL").distinct()


def pending_urls(queue: DataFrame, stage: DataFrame) -> DataFrame:
    """Distinct queued URLs without a finished row in ``stage`` (failures are retried)."""
    done = stage.filter(F.col("error").isNull()).select("URL")
    return queue.select("URL").join(done, on="URL", how="left_anti").distinct()


def pending_rows(rows: DataFrame, finished: DataFrame) -> DataFrame:
    """Every row of ``rows`` whose URL has no error-free row in ``finished``,
    with its multiplicity."""
    done = finished.filter(F.col("error").isNull()).select("URL")
    return rows.join(done, on="URL", how="left_anti")


def stage_progress(queue: DataFrame, stage: DataFrame) -> DataFrame:
    """Per site: discovered URLs and how many are completed, failed or pending."""
    discovered = queue.select("URL", "site").distinct()
    status = stage.groupBy("URL").agg(F.max(F.col("error").isNull()).alias("done"))
    j = discovered.join(status, on="URL", how="left")
    return j.groupBy("site").agg(
        F.count("*").alias("discovered"),
        F.count_if(F.col("done")).alias("completed"),
        F.count_if(~F.col("done")).alias("failed"),
        F.count_if(F.col("done").isNull()).alias("pending"),
    )


def normalized_url(c) -> F.Column:
    """Light URL normal form: trimmed, scheme and host lower-cased, fragment
    dropped, and one trailing '/' dropped after a non-empty path."""
    s = F.regexp_replace(c, F.lit(f"^[{WS}]+|[{WS}]+$"), F.lit(""))
    s = F.regexp_replace(s, F.lit("#.*$"), F.lit(""))
    rx = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$"
    head = F.lower(F.regexp_extract(s, rx, 1))
    host = F.lower(F.regexp_extract(s, rx, 2))
    rest = F.regexp_extract(s, rx, 3)
    rest = F.regexp_replace(rest, F.lit(r"^(/.*[^/].*)/$"), F.lit("$1"))
    return F.when(s.rlike(rx), F.concat(head, host, rest)).otherwise(s)


def url_variant_groups(queue: DataFrame) -> DataFrame:
    """Normal forms that gather two or more distinct exact URL strings.

    Counted in two plain aggregations (per exact URL, then per normal form)
    rather than a distinct count next to a row count, which Spark would plan
    by doubling every row; both steps combine map-side, so a normal form with
    very many rows never reaches one task unreduced.
    """
    per_url = queue.groupBy("URL").agg(F.count("*").alias("_rows"))
    q = per_url.withColumn("norm_url", normalized_url(F.col("URL")))
    return (q.groupBy("norm_url")
            .agg(F.count("*").alias("variants"), F.sum("_rows").alias("rows"))
            .filter(F.col("variants") >= 2))


def payload_bytes(payloads: DataFrame, sites: DataFrame) -> DataFrame:
    """Payload rows, distinct URLs and stored content bytes per (site, format).

    The site is the profile whose host is the URL's exact host (the least site
    name if two profiles share a host); payloads of unprofiled hosts keep a null
    site, and failed fetches (null format and content) form their own group.
    Everything is a map-side combining aggregation, so a hot site or URL adds
    no single-task work; the site table has one row per host.
    """
    by_host = sites.groupBy("host").agg(F.min("site").alias("site"))
    p = payloads.select(url_host("URL").alias("host"), "URL", "format", F.octet_length("content").alias("_bytes"))
    g = p.join(by_host, on="host", how="left").groupBy("site", "format").agg(
        F.count("*").alias("payloads"),
        F.count_distinct("URL").alias("urls"),
        F.coalesce(F.sum("_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return g.select("site", "format", "payloads", "urls", "bytes")
