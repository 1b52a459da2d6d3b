"""One corpus build: seeds -> urls -> payloads -> articles or pairs.

Every stage writes its table under the run folder and is skipped when that
table already exists, so a build can be stopped and started again, or begun
from any stored stage: pass a stored ``urls`` or ``payloads`` table and the
stages before it are not run. Only payloads of the build's URLs are extracted.
Fetching needs a transport; without one the payload stage must be given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import text as tx
from corpusmill.operators import fetch as fe
from corpusmill.operators.hooks import TO_ARTICLES
from corpusmill.plans import discover as dsc
from corpusmill.plans import fetch as pf
from corpusmill.plans import runs
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import is_committed, read_table


def build_corpus(spark: SparkSession, tables_dir: str, out_dir: str, sites: list[str] | None = None,
                 urls: DataFrame | None = None, payloads: DataFrame | None = None, transport=None,
                 clock_factory=fe.SystemClock, articles: dict | None = None, pairs: dict | None = None,
                 selectors: dict | None = None) -> dict[str, str]:
    """Run the stages for the given site profiles (all when None); return the
    path of each stage's output.

    A stored ``payloads`` table without ``urls`` is extracted whole. ``articles``
    and ``pairs`` map extractor names of the profiles to the caller's functions
    (see :mod:`corpusmill.operators.hooks`). For a name in both, the article
    function gets the payloads for which the pair function returned None.
    """
    profiles = read_table(spark, tables_dir, "site_profiles")
    if sites is not None:
        profiles = profiles.filter(F.col("site").isin(*sites))
    paths = {"urls": f"{out_dir}/urls", "payloads": f"{out_dir}/payloads",
             "articles": f"{out_dir}/articles", "pairs": f"{out_dir}/pairs"}

    if payloads is None:
        if urls is None:
            dsc.discover_to(spark, tables_dir, out_dir, only_sites=sites)
            urls = spark.read.parquet(paths["urls"])
        if transport is None:
            raise ValueError("fetching needs a transport, or pass a stored payloads table")
        empty = spark.createDataFrame([], "URL string, content binary, format string, error string, "
                                          "batch_id bigint, fetched_at timestamp_ntz")
        pf.fetch_payloads_run(spark, urls, empty, profiles, transport, paths["payloads"], f"{out_dir}/work-fetch",
                              clock_factory=clock_factory)
        payloads = pf.merged_payloads(spark, empty, paths["payloads"])
    elif urls is not None:
        payloads = payloads.join(urls.select("URL").distinct(), on="URL", how="left_semi")

    articles, pairs = articles or {}, pairs or {}
    runs.run_extraction(spark, payloads, profiles, paths["pairs"], f"{out_dir}/work-pairs", runs.PAIR_RUN, custom=pairs)
    first = {name: how for name, how in articles.items() if name not in pairs}
    runs.run_extraction(spark, payloads, profiles, paths["articles"], f"{out_dir}/work-articles", runs.ARTICLE_RUN,
                        custom=first, selectors=selectors)
    if len(first) < len(articles):
        left = runs.stage_rejects(spark, paths["pairs"], runs.PAIR_RUN).filter(F.col("reason") == TO_ARTICLES)
        runs.run_extraction(spark, payloads.join(left.select("URL"), on="URL", how="left_semi"),
                            profiles.filter(F.col("extractor").isin(*pairs)), paths["articles"], f"{out_dir}/work-articles",
                            runs.ARTICLE_RUN, custom={n: how for n, how in articles.items() if n in pairs}, selectors=selectors)
    return paths


def stage_report(spark: SparkSession, paths: dict[str, str], profiles: DataFrame) -> DataFrame:
    """Rows per site in each stage that exists: ``site, stage, rows``."""
    parts = []
    hosts = profiles.select("host", "site")

    def by_site(df: DataFrame, stage: str) -> DataFrame:
        return (df.withColumn("host", tx.url_host("URL")).join(hosts, on="host")
                .groupBy("site").agg(F.count("*").alias("rows")).withColumn("stage", F.lit(stage)))

    if is_committed(spark, paths["urls"]):
        parts.append(spark.read.parquet(paths["urls"]).groupBy("site").agg(F.count("*").alias("rows"))
                     .withColumn("stage", F.lit("urls")))
    parts.append(by_site(runs.merged_stage(spark, paths["articles"], runs.ARTICLE_RUN), "articles"))
    parts.append(by_site(runs.merged_stage(spark, paths["pairs"], runs.PAIR_RUN), "pairs"))
    parts.append(by_site(runs.stage_rejects(spark, paths["articles"], runs.ARTICLE_RUN), "article_rejects"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("site", "stage", "rows")


def corpus_build_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the corpus for every site profile: URLs are discovered from the
    seeds or were queued, their payloads come from the stored payload stage, and
    each site's extractor writes its articles or pairs. Returns rows per site and
    stage."""
    out = fresh_dir(spark, "corpus-build")
    dsc.discover_to(spark, tables_dir, out)
    stored = read_table(spark, tables_dir, "payloads", ["URL", "content", "format", "error", "batch_id", "fetched_at"])
    urls = spark.read.parquet(f"{out}/urls").select("URL").unionByName(read_table(spark, tables_dir, "url_queue", ["URL"]))
    paths = build_corpus(spark, tables_dir, out, urls=urls, payloads=stored)
    return stage_report(spark, paths, read_table(spark, tables_dir, "site_profiles"))
