"""Fetch jobs: queued URLs -> committed payload batches.

Fetching is a side effect, so each job writes what it fetched exactly once and
returns the written table; nothing downstream re-runs the requests.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import fetch as fe
from corpusmill.operators import stages as st
from corpusmill.operators.sequence import with_number
from corpusmill.plans import stages
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import committed_batches, latest_batch_per_url, read_table

PAYLOAD_COLUMNS = ["URL", "content", "format", "error", "batch_id", "fetched_at"]


def fetch_to(spark: SparkSession, urls: DataFrame, sites: DataFrame | None, transport, out_path: str,
             policy: fe.RetryPolicy = fe.RetryPolicy(), clock_factory=fe.SystemClock,
             tasks: int | None = None) -> DataFrame:
    """Fetch the distinct URLs once, write the payload rows to ``out_path`` and
    return the written table."""
    fetched = fe.fetch_pages(urls, transport, sites, policy, clock_factory, tasks)
    fetched.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def fetch_payloads_run(spark: SparkSession, queue: DataFrame, payloads: DataFrame, sites: DataFrame | None,
                       transport, stage_dir: str, work_dir: str, batch_urls: int = 50_000,
                       max_batches: int | None = None, policy: fe.RetryPolicy = fe.RetryPolicy(),
                       clock_factory=fe.SystemClock, tasks: int | None = None) -> list[int]:
    """Fetch every queued URL not completed in ``payloads`` or in the batches
    already committed to ``stage_dir``, committing numbered batches.

    Batch ids continue after the greatest one in either place. Failed URLs stay
    pending, so the next run retries them; a stop loses only the batch in flight.
    Returns the batch ids written.
    """
    committed = committed_batches(spark, stage_dir)
    earlier = payloads.select("URL", "error", "batch_id")
    if committed:
        paths = [f"{stage_dir}/batch_id={i}" for i in committed]
        mine = spark.read.option("basePath", stage_dir).parquet(*paths).select("URL", "error", "batch_id")
        earlier = earlier.unionByName(mine)
    pending = st.pending_urls(queue, earlier)
    n = pending.count()
    if n == 0:
        return []
    nb = max(1, math.ceil(n / batch_urls))
    snap = f"{work_dir}/pending"
    pending.withColumn("_bucket", F.pmod(F.xxhash64("URL"), F.lit(nb))).repartition("_bucket") \
        .write.mode("overwrite").partitionBy("_bucket").parquet(snap)
    top = earlier.agg(F.max("batch_id")).collect()[0][0] or 0
    next_id = int(max(top, max(committed) if committed else 0)) + 1
    written = []
    for b in range(nb):
        if max_batches is not None and len(written) >= max_batches:
            break
        part = spark.read.parquet(snap).filter(F.col("_bucket") == b).select("URL")
        fetched = fe.fetch_pages(part, transport, sites, policy, clock_factory, tasks)
        (fetched.select("URL", "content", "format", "error", "fetched_at")
            .write.mode("overwrite").parquet(f"{stage_dir}/batch_id={next_id}"))
        written.append(next_id)
        next_id += 1
    return written


def merged_payloads(spark: SparkSession, payloads: DataFrame, stage_dir: str) -> DataFrame:
    """Earlier payloads plus the committed new batches, latest batch per URL."""
    ids = committed_batches(spark, stage_dir)
    rows = payloads.select(*PAYLOAD_COLUMNS)
    if ids:
        new = spark.read.option("basePath", stage_dir).parquet(*[f"{stage_dir}/batch_id={i}" for i in ids])
        rows = rows.unionByName(new.select(*[F.col(c).cast(rows.schema[c].dataType) for c in PAYLOAD_COLUMNS]))
    return latest_batch_per_url(rows)


def fetch_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the next fetch run: a lane and a start time, in seconds, for every pending URL.

    A site's URLs take its lanes in turn and start delay / lanes apart, so that no lane
    asks more often than the site's greatest delay allows and no two start together.
    Sites don't wait for each other; URLs of unknown hosts are left out. The plan is
    written as a table, which is returned.
    """
    out = fresh_dir(spark, "fetch-schedule")
    sites = read_table(spark, tables_dir, "site_profiles", ["site", "host", "lanes", "delay_max_s"])
    host = F.lower(F.regexp_extract("URL", "://([^/?#]*)", 1))
    planned = (stages.pending_urls(spark, tables_dir).withColumn("host", host)
               .join(sites.withColumn("host", F.lower("host")), "host").drop("host"))
    (with_number(planned, "site", "URL", f"{out}/sorted")
     .select("URL", "site", (F.col("number") % F.col("lanes")).cast("int").alias("lane"),
             (F.col("number") * F.col("delay_max_s") / F.col("lanes")).alias("start_s"))
     .write.parquet(f"{out}/plan"))
    return spark.read.parquet(f"{out}/plan")


# Reference SQL (DuckDB) ----------------------------------------------------

FETCH_SCHEDULE_SQL = f"""
WITH pending AS ({stages.PENDING_URLS_SQL}),
turns AS (
  SELECT p.URL, s.site, s.lanes, s.delay_max_s, row_number() OVER (PARTITION BY s.site ORDER BY p.URL) - 1 AS k
  FROM pending p JOIN site_profiles s ON lower(regexp_extract(p.URL, '://([^/?#]*)', 1)) = lower(s.host))
SELECT URL, site, CAST(k % lanes AS INTEGER) AS lane, k * delay_max_s / lanes AS start_s FROM turns"""
