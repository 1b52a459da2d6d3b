"""Resume bookkeeping jobs over the url_queue, payloads and parsed_articles tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.functions.text import WS
from corpusmill.operators import approx as apx
from corpusmill.operators import history
from corpusmill.operators import stages as st
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import latest_batch_per_url, read_batches, read_table, write_batch, write_table
from corpusmill.sources.tables import union_batches as union_by_name

URL_STAGE = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("site", T.StringType()),
])

PAYLOAD_COLUMNS = ["URL", "content", "format", "error", "batch_id", "fetched_at"]


def completed_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.completed_urls(read_table(spark, tables_dir, "payloads", ["URL", "error"]))


def pending_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.pending_urls(read_table(spark, tables_dir, "url_queue", ["URL"]),
                           read_table(spark, tables_dir, "payloads", ["URL", "error"]))


def pending_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload rows whose URL has no finished article: the next extraction's input."""
    return st.pending_rows(read_table(spark, tables_dir, "payloads", PAYLOAD_COLUMNS),
                           read_table(spark, tables_dir, "parsed_articles", ["URL", "error"]))


def drop_failed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.drop_failed_rows(read_table(spark, tables_dir, "payloads", PAYLOAD_COLUMNS))


def upsert_by_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all committed fetch batches, the latest batch of a URL replacing
    its earlier rows; written to a new path and read back."""
    merged = latest_batch_per_url(read_table(spark, tables_dir, "payloads", PAYLOAD_COLUMNS))
    out = fresh_dir(spark, "payloads-merged")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*PAYLOAD_COLUMNS)


def stage_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.stage_progress(read_table(spark, tables_dir, "url_queue", ["URL", "site"]),
                             read_table(spark, tables_dir, "payloads", ["URL", "error"]))


def url_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.url_variant_groups(read_table(spark, tables_dir, "url_queue", ["URL"]))


def payload_bytes_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload rows, URLs and stored bytes per site and format of the payload stage."""
    payloads = read_table(spark, tables_dir, "payloads", ["URL", "format", "content"])
    return st.payload_bytes(payloads, read_table(spark, tables_dir, "site_profiles", ["host", "site"]))


def payload_content_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per URL, the fetch runs whose stored content differs from that of its run before."""
    return history.content_changes(read_table(spark, tables_dir, "payloads", ["URL", "content", "error", "batch_id", "fetched_at"]))


def approx_distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = read_table(spark, tables_dir, "url_queue", ["site", "URL"])
    return apx.approx_distinct(q, "URL", by="site", name="approx_urls")


# Reference SQL (DuckDB) ----------------------------------------------------

COMPLETED_URLS_SQL = "SELECT DISTINCT URL FROM payloads WHERE error IS NULL"

PENDING_URLS_SQL = "SELECT URL FROM url_queue EXCEPT SELECT URL FROM payloads WHERE error IS NULL"

PENDING_PAYLOADS_SQL = """
SELECT URL, content, format, error, batch_id, fetched_at FROM payloads p
WHERE NOT EXISTS (SELECT 1 FROM parsed_articles a WHERE a.error IS NULL AND a.URL = p.URL)"""

DROP_FAILED_ROWS_SQL = """
SELECT URL, content, format, error, batch_id, fetched_at FROM payloads WHERE error IS NULL OR error = ''"""

UPSERT_BY_URL_SQL = """
SELECT DISTINCT p.URL, p.content, p.format, p.error, p.batch_id, p.fetched_at
FROM payloads p JOIN (SELECT URL, max(batch_id) AS b FROM payloads GROUP BY URL) m
  ON p.URL = m.URL AND p.batch_id = m.b"""

STAGE_PROGRESS_SQL = """
WITH d AS (SELECT DISTINCT URL, site FROM url_queue),
s AS (SELECT URL, bool_or(error IS NULL) AS done FROM payloads GROUP BY URL)
SELECT site, CAST(count(*) AS BIGINT) AS discovered,
       CAST(count(*) FILTER (WHERE done) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE NOT done) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE done IS NULL) AS BIGINT) AS pending
FROM d LEFT JOIN s USING (URL) GROUP BY site"""

_URL_RX = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$"

URL_VARIANT_GROUPS_SQL = f"""
WITH t AS (
  SELECT URL, regexp_replace(regexp_replace(URL, '^[{WS}]+|[{WS}]+$', '', 'g'), '#.*$', '') AS s FROM url_queue),
n AS (
  SELECT URL, CASE WHEN regexp_matches(s, '{_URL_RX}')
    THEN lower(regexp_extract(s, '{_URL_RX}', 1)) || lower(regexp_extract(s, '{_URL_RX}', 2))
         || regexp_replace(regexp_extract(s, '{_URL_RX}', 3), '^(/.*[^/].*)/$', '\\1')
    ELSE s END AS norm_url
  FROM t)
SELECT norm_url, CAST(count(DISTINCT URL) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY norm_url HAVING count(DISTINCT URL) >= 2"""


# Stage-table plumbing as jobs -----------------------------------------------

def stage_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stage table read with only the named columns (the rest never leave the file)."""
    return read_table(spark, tables_dir, "payloads", ["URL", "format", "error", "batch_id"])


def stage_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the discovered URLs as the ``urls`` stage; writing over an existing
    stage is skipped, so rerunning discovery changes nothing."""
    path = f"{fresh_dir(spark, 'urls-stage')}/urls"
    urls = read_table(spark, tables_dir, "url_queue", ["URL", "error", "site"])
    write_table(urls, path, skip_if_exists=True)
    return spark.read.parquet(path)


def stage_append(spark: SparkSession, tables_dir: str, batches: int = 4) -> DataFrame:
    """Commit the URL stage as numbered batches (one Spark write each) and read
    back what was committed; a batch folder without its commit marker is never read."""
    stage = f"{fresh_dir(spark, 'urls-batches')}/urls"
    urls = read_table(spark, tables_dir, "url_queue", ["URL", "error", "site"])
    part = F.pmod(F.xxhash64("URL"), F.lit(batches))
    for b in range(batches):
        write_batch(urls.filter(part == b), stage, b + 1)
    return read_batches(spark, stage, URL_STAGE).select("URL", "error", "site")


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UNION ALL by column name of the URL rows of two stages, with nulls for
    the columns one of them lacks."""
    queue = read_table(spark, tables_dir, "url_queue", ["URL", "error", "site"])
    fetched = read_table(spark, tables_dir, "payloads", ["URL", "error", "batch_id"])
    return union_by_name([queue, fetched])


STAGE_SCAN_SQL = "SELECT URL, format, error, batch_id FROM payloads"

STAGE_WRITE_SQL = "SELECT URL, error, site FROM url_queue"

STAGE_APPEND_SQL = STAGE_WRITE_SQL

UNION_BATCHES_SQL = """
SELECT URL, error, site, CAST(NULL AS BIGINT) AS batch_id FROM url_queue
UNION ALL
SELECT URL, error, CAST(NULL AS VARCHAR) AS site, batch_id FROM payloads"""

PAYLOAD_BYTES_BY_SITE_SQL = """
WITH h AS (SELECT host, min(site) AS site FROM site_profiles GROUP BY host)
SELECT h.site, p.format, CAST(count(*) AS BIGINT) AS payloads, CAST(count(DISTINCT p.URL) AS BIGINT) AS urls,
       CAST(coalesce(sum(octet_length(p.content)), 0) AS BIGINT) AS bytes
FROM payloads p LEFT JOIN h ON regexp_extract(p.URL, '^https?://([^/:?#]*)', 1) = h.host
GROUP BY h.site, p.format"""

PAYLOAD_CONTENT_CHANGES_SQL = """
WITH runs AS (
  SELECT URL, batch_id, content FROM payloads WHERE content IS NOT NULL AND (error IS NULL OR error = '')
  QUALIFY row_number() OVER (PARTITION BY URL, batch_id ORDER BY fetched_at DESC, content DESC) = 1),
steps AS (
  SELECT URL, batch_id, coalesce(content <> lag(content) OVER (PARTITION BY URL ORDER BY batch_id), false) AS changed FROM runs)
SELECT URL, count(*) AS runs, CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS changes,
       coalesce(list(batch_id ORDER BY batch_id) FILTER (WHERE changed), []) AS changed_runs
FROM steps GROUP BY URL"""
