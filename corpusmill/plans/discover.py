"""Discovery jobs over ``crawl_seeds``, ``site_profiles`` and ``link_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.operators import discover as dv
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import URLS, conform, is_committed, read_table


def _range_seeds(spark: SparkSession, tables_dir: str, sep: str) -> DataFrame:
    seeds = read_table(spark, tables_dir, "crawl_seeds", ["seed_id", "site", "seed_url", "id_limit"])
    sites = read_table(spark, tables_dir, "site_profiles", ["site", "id_separator"]).filter(F.col("id_separator") == sep)
    return seeds.join(sites.select("site"), on="site", how="left_semi")


def url_range_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content URLs of the path-id seeds: ``prefix/n`` -> ``prefix/n+1 .. prefix/limit``."""
    return dv.expand_id_ranges(_range_seeds(spark, tables_dir, "/"), "/")


def url_range_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing URLs of the query-id seeds: ``...=n`` -> ``...=n+1 .. ...=limit``."""
    return dv.expand_id_ranges(_range_seeds(spark, tables_dir, "="), "=")


def _link_seeds(spark: SparkSession, tables_dir: str, label: str | None, only_sites: list[str] | None = None) -> DataFrame:
    seeds = read_table(spark, tables_dir, "crawl_seeds", ["site", "seed_url", "id_limit"]).filter(F.col("id_limit").isNull())
    if only_sites is not None:
        seeds = seeds.filter(F.col("site").isin(*only_sites))
    lab = F.col("site") if label else F.lit("")
    return seeds.select(lab.alias("label"), F.col("seed_url").alias("URL")).distinct()


def _crawl(spark: SparkSession, tables_dir: str, state_dir: str, label: str | None = None,
           only_sites: list[str] | None = None):
    pages = read_table(spark, tables_dir, "link_pages", ["URL", "http_status", "follow", "emit"])
    good, follow, emit = dv.link_graph(pages)
    edges_dir = f"{state_dir}/edges"
    if not is_committed(spark, f"{edges_dir}/follow"):
        follow.write.mode("overwrite").parquet(f"{edges_dir}/follow")
    follow = spark.read.parquet(f"{edges_dir}/follow")
    nodes = dv.recorded_levels(spark, _link_seeds(spark, tables_dir, label, only_sites), follow, state_dir)
    return dv.crawl_results(nodes, good, emit)


def crawl_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct content URL emitted by a page the link crawl reaches, with its depth."""
    _, emitted = _crawl(spark, tables_dir, fresh_dir(spark, "crawl"))
    return emitted.groupBy("URL").agg(F.min("depth").alias("depth"))


def crawl_node_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing page the link crawl reaches, its level and whether it expanded."""
    nodes, _ = _crawl(spark, tables_dir, fresh_dir(spark, "crawl"))
    return nodes.groupBy("URL").agg(F.min("level").alias("level"), F.max("ok").alias("ok"))


def discover_to(spark: SparkSession, tables_dir: str, out_dir: str, only_sites: list[str] | None = None) -> bool:
    """Write the urls stage table (``URL, site, error``) to ``out_dir/urls``.

    Skipped when that output already exists. Id-range seeds are expanded; link
    seeds are crawled with each round committed under ``out_dir/crawl``, so a
    rerun after a stop resumes from the last finished round.
    """
    urls_path = f"{out_dir}/urls"
    if is_committed(spark, urls_path):
        return False
    seeds = read_table(spark, tables_dir, "crawl_seeds", ["seed_id", "site", "seed_url", "id_limit"])
    if only_sites is not None:
        seeds = seeds.filter(F.col("site").isin(*only_sites))
    sites = read_table(spark, tables_dir, "site_profiles", ["site", "id_separator"]).filter(F.col("id_separator").isNotNull())
    ranged = dv.expand_id_ranges(seeds.join(sites, on="site"), F.col("id_separator"), keep=("site",)).select("URL", "site")
    _, emitted = _crawl(spark, tables_dir, f"{out_dir}/crawl", label="site", only_sites=only_sites)
    linked = emitted.select("URL", F.col("label").alias("site"))
    urls = ranged.unionByName(linked).groupBy("URL").agg(F.min("site").alias("site"))
    conform(urls, URLS, {"site": "site"}).select("URL", "site", "error").write.mode("overwrite").parquet(urls_path)
    return True


def discover_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discover every content URL from the seeds and return the urls stage table."""
    out = fresh_dir(spark, "discover")
    discover_to(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/urls")


# Reference SQL (DuckDB) ----------------------------------------------------

def _range_sql(sep: str) -> str:
    rx = f"^(.*){sep}([0-9]+)\\z"
    return f"""
SELECT s.seed_id, CAST(t.i AS BIGINT) AS id, regexp_extract(s.seed_url, '{rx}', 1) || '{sep}' || CAST(t.i AS VARCHAR) AS URL
FROM crawl_seeds s JOIN site_profiles p ON p.site = s.site,
     generate_series(TRY_CAST(regexp_extract(s.seed_url, '{rx}', 2) AS BIGINT) + 1, s.id_limit) AS t(i)
WHERE p.id_separator = '{sep}' AND s.id_limit IS NOT NULL AND regexp_matches(s.seed_url, '{rx}')"""


URL_RANGE_PATH_SQL = _range_sql("/")

URL_RANGE_QUERY_SQL = _range_sql("=")

# Breadth-first levels as shortest walk lengths; walks are bounded at 200 levels.
_WALK = """
WITH RECURSIVE
good AS (SELECT DISTINCT URL FROM link_pages WHERE http_status = 200),
follow AS (SELECT DISTINCT URL AS src, unnest(follow) AS dst FROM link_pages WHERE http_status = 200),
emit AS (SELECT DISTINCT URL AS src, unnest(emit) AS emitted FROM link_pages WHERE http_status = 200),
walk(label, URL, level) AS (
  SELECT DISTINCT {label}, seed_url, 0 FROM crawl_seeds WHERE id_limit IS NULL
  UNION
  SELECT w.label, f.dst, w.level + 1 FROM walk w JOIN follow f ON f.src = w.URL WHERE w.level < 200),
lv AS (SELECT label, URL, min(level) AS level FROM walk GROUP BY label, URL)"""

CRAWL_NODE_LEVELS_SQL = _WALK.format(label="''") + """
SELECT URL, CAST(min(level) AS INTEGER) AS level, bool_or(URL IN (SELECT URL FROM good)) AS ok FROM lv GROUP BY URL"""

CRAWL_FRONTIER_SQL = _WALK.format(label="''") + """
SELECT e.emitted AS URL, CAST(min(lv.level) AS INTEGER) AS depth FROM lv JOIN emit e ON e.src = lv.URL GROUP BY e.emitted"""

DISCOVER_URLS_SQL = _WALK.format(label="site") + """,
ranged AS (""" + _range_sql("/").replace("SELECT s.seed_id,", "SELECT s.site,") + """
  UNION ALL""" + _range_sql("=").replace("SELECT s.seed_id,", "SELECT s.site,") + """),
linked AS (SELECT lv.label AS site, e.emitted AS URL FROM lv JOIN emit e ON e.src = lv.URL)
SELECT URL, min(site) AS site, CAST(NULL AS VARCHAR) AS error
FROM (SELECT URL, site FROM ranged UNION ALL SELECT URL, site FROM linked) GROUP BY URL"""
