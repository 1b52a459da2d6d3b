"""Extraction jobs over the ``payloads`` and ``site_profiles`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions import html_udfs as hu
from corpusmill.functions.timeparse import parse_time
from corpusmill.operators import extract as ex
from corpusmill.plans import runs
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import ARTICLES, conform, read_table

ARTICLE_OUT = ["URL", "item_index", "header", "text", "category", "time"]
PAIR_OUT = ["URL", "item_index", "source_text", "target_text", "quality_score", "category"]


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads", ["URL", "content", "format", "error", "batch_id", "fetched_at"])


def _sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_profiles")


def _articles(spark: SparkSession, tables_dir: str, extractors) -> DataFrame:
    articles, _ = ex.extract_articles(_payloads(spark, tables_dir), _sites(spark, tables_dir), extractors)
    return articles


def extract_json_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _articles(spark, tables_dir, ("article_json",)).select(*ARTICLE_OUT)


def extract_json_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _articles(spark, tables_dir, ("listing_json",)).select(*ARTICLE_OUT)


def extract_html_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _articles(spark, tables_dir, ("article_html",)).select(*ARTICLE_OUT)


def extraction_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current article payload that yields no article, with the reason."""
    _, rejects = ex.extract_articles(_payloads(spark, tables_dir), _sites(spark, tables_dir))
    return rejects


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct articles (URLs) per category title over the JSON article sites."""
    a = _articles(spark, tables_dir, ("article_json",))
    return (a.select("URL", F.explode("category").alias("category"))
            .groupBy("category").agg(F.count_distinct("URL").alias("articles")))


def publish_time_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _articles(spark, tables_dir, ex.ARTICLE_EXTRACTORS)
    return a.groupBy("site").agg(
        F.count("*").alias("articles"),
        F.count("time").alias("timed"),
        F.count_if(F.col("time").isNull()).alias("untimed"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )


def conform_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored articles projected onto the article stage schema, with typed
    nulls for the columns they do not carry (payload bytes, pair fields)."""
    return conform(read_table(spark, tables_dir, "parsed_articles"), ARTICLES)


def extract_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category titles of each JSON article, in order; a missing list is empty
    and a category without a title is a null element."""
    return _articles(spark, tables_dir, ("article_json",)).select("URL", "category")


def parse_publish_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extracted article item's publish-time text and its parsed value
    under its site's pattern (null when the text is missing or impossible)."""
    payloads, sites = _payloads(spark, tables_dir), _sites(spark, tables_dir)
    parsed = ex.parse_articles(ex.with_site(ex.current_payloads(ex.of_sites(payloads, sites, ex.ARTICLE_EXTRACTORS)), sites))
    rows = (parsed.filter(F.col("_reason").isNull())
            .select("URL", "site", "time_pattern", F.explode("_items").alias("it")))
    return rows.select("URL", F.col("it.item_index").alias("item_index"), "site",
                       F.col("it.time_str").alias("time_text"),
                       parse_time(F.col("it.time_str"), F.col("time_pattern")).alias("time"))


def explode_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per translation pair of every pair site's current payload,
    stamped with the payload's URL and numbered within it."""
    pairs, _ = ex.extract_pairs(_payloads(spark, tables_dir), _sites(spark, tables_dir))
    return pairs.select("URL", "item_index", "source_lang", "target_lang", "source_text", "target_text",
                        "quality_score", "category")


def pages_to_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown of every fetched HTML payload; a row that is not strict UTF-8 or
    fails to convert keeps a null ``markdown`` and an ``error``."""
    p = _payloads(spark, tables_dir).filter((F.col("format") == "html") & F.col("content").isNotNull())
    p = p.select("URL", "batch_id", "fetched_at", "content").dropDuplicates(["URL", "batch_id", "fetched_at", "content"])
    m = hu.markdown_or_error(F.col("content"))
    return p.select("URL", "batch_id", "fetched_at", m.alias("m")).select(
        "URL", "batch_id", "fetched_at", "m.markdown", "m.error")


def validate_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched payloads outside PDF whose bytes are not valid UTF-8."""
    p = _payloads(spark, tables_dir).filter(F.col("content").isNotNull() & ~F.col("format").eqNullSafe("pdf"))
    bad = p.filter(~F.is_valid_utf8(F.col("content").cast("string")))
    return bad.select("URL", "batch_id", "fetched_at", "format").dropDuplicates(["URL", "batch_id", "fetched_at"])


def drop_empty_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON payload rows of article and listing sites with enough top-level keys."""
    sites = _sites(spark, tables_dir).filter(F.col("extractor").isin(list(ex.MIN_KEYS)))
    mins = F.create_map(*[x for k, v in ex.MIN_KEYS.items() for x in (F.lit(k), F.lit(v))])
    p = ex.with_site(_payloads(spark, tables_dir).filter(F.col("error").isNull() | (F.col("error") == "")), sites)
    n = ex.json_payloads(p).filter(F.col("_obj").isNotNull()).withColumnRenamed("_nkeys", "n_keys")
    return (n.filter(F.col("n_keys") >= F.element_at(mins, F.col("extractor")))
            .select("URL", "batch_id", "fetched_at", "n_keys"))


def _pairs(spark: SparkSession, tables_dir: str, extractors) -> DataFrame:
    pairs, _ = ex.extract_pairs(_payloads(spark, tables_dir), _sites(spark, tables_dir), extractors)
    return pairs


def pairs_from_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, ("pairs_json",)).select(*PAIR_OUT)


def pairs_from_html_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, ("pairs_html",)).select(*PAIR_OUT)


def pairs_from_text_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pairs(spark, tables_dir, ("pairs_text",)).select(*PAIR_OUT)


# Stage-writing runs ----------------------------------------------------------

def extract_articles_to(spark: SparkSession, tables_dir: str, out_dir: str, **options) -> runs.RunReport:
    """Resumable article extraction into ``out_dir/articles`` (see :mod:`corpusmill.plans.runs`)."""
    return runs.run_extraction(spark, _payloads(spark, tables_dir), _sites(spark, tables_dir),
                               f"{out_dir}/articles", f"{out_dir}/work", runs.ARTICLE_RUN, **options)


def extract_pairs_to(spark: SparkSession, tables_dir: str, out_dir: str, **options) -> runs.RunReport:
    return runs.run_extraction(spark, _payloads(spark, tables_dir), _sites(spark, tables_dir),
                               f"{out_dir}/pairs", f"{out_dir}/work", runs.PAIR_RUN, **options)


def extract_articles_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the articles stage table from the current payloads of the article sites."""
    out = fresh_dir(spark, "articles-run")
    extract_articles_to(spark, tables_dir, out)
    return runs.merged_stage(spark, f"{out}/articles", runs.ARTICLE_RUN)


def extract_pairs_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the pairs stage table from the current payloads of the pair sites."""
    out = fresh_dir(spark, "pairs-run")
    extract_pairs_to(spark, tables_dir, out)
    return runs.merged_stage(spark, f"{out}/pairs", runs.PAIR_RUN)


def extract_translations_to(spark: SparkSession, tables_dir: str, out_dir: str, **options) -> runs.RunReport:
    return runs.run_extraction(spark, _payloads(spark, tables_dir), _sites(spark, tables_dir),
                               f"{out_dir}/translations", f"{out_dir}/work", runs.TRANSLATION_RUN, **options)


def translation_mode_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Translation pairs of every payload that has a pair form, and the articles of all others."""
    out = fresh_dir(spark, "translation-run")
    extract_translations_to(spark, tables_dir, out)
    return runs.merged_stage(spark, f"{out}/translations", runs.TRANSLATION_RUN).select(
        "URL", "item_index", "kind", "header", "text", "category", "time",
        "source_text", "target_text", "source_lang", "target_lang", "quality_score", "domain")


def incremental_extract_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article extraction as an incremental job: the work is cut into four
    committed batches, a first run is bounded to two of them, the next run
    resumes from what was committed, and a final rerun finds nothing pending."""
    out = fresh_dir(spark, "articles-incremental")
    first = extract_articles_to(spark, tables_dir, out, n_batches=4, max_batches=2)
    if first.stopped_early:
        extract_articles_to(spark, tables_dir, out, n_batches=2)
    extract_articles_to(spark, tables_dir, out)
    return runs.merged_stage(spark, f"{out}/articles", runs.ARTICLE_RUN)


CONFORM_ARTICLES_SQL = """
SELECT URL, item_index, CAST(NULL AS BLOB) AS raw, format, header, text, category, time, error,
       CAST(NULL AS VARCHAR) AS source_text, CAST(NULL AS VARCHAR) AS target_text,
       CAST(NULL AS VARCHAR) AS source_lang, CAST(NULL AS VARCHAR) AS target_lang,
       CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS alignment_info, CAST(NULL AS DOUBLE) AS quality_score,
       CAST(NULL AS VARCHAR) AS translation_id
FROM parsed_articles"""
