"""Profiling jobs over the ``parsed_articles`` stage table.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame. Where a
job's result can be stated in SQL, a DuckDB query over the same tables (each
registered as a view named after its table) sits beside it as a constant; the
test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import WS, WORD_LETTERS
from corpusmill.operators import approx as apx
from corpusmill.operators import profile as prof
from corpusmill.functions import text as tx
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import read_table

ARTICLE_COLUMNS = ["URL", "item_index", "site", "header", "text"]


def _articles(spark: SparkSession, tables_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "parsed_articles", cols or ARTICLE_COLUMNS)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.dedup_corpus(_articles(spark, tables_dir))


def _lengths(spark: SparkSession, tables_dir: str, keep_site: bool = False) -> DataFrame:
    docs = prof.with_lengths(_docs(spark, tables_dir))
    cols = [*prof.KEY, "words_count", "chars_count"] + (["site"] if keep_site else [])
    return docs.select(*cols)


def _lengths_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document lengths written once to the checkpoint folder and read back.

    Jobs that need the lengths twice (quartiles first, then a filter) would
    otherwise run the dedup and the word-count regex over the corpus twice; the
    written table is a few dozen bytes per document.
    """
    path = fresh_dir(spark, "document-lengths")
    _lengths(spark, tables_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def words_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every article row (repeats included) after cleaning: letters-only
    runs in ``header + newline + text``."""
    a = prof.clean_corpus(_articles(spark, tables_dir, ["URL", "item_index", "header", "text"]), ())
    return a.select("URL", "item_index", tx.words_count(tx.profile_string("header", "text", "\n")).alias("words_count"))


def chars_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code points of ``header + newline + text`` for every article row after cleaning."""
    a = prof.clean_corpus(_articles(spark, tables_dir, ["URL", "item_index", "header", "text"]), ())
    return a.select("URL", "item_index", tx.chars_count(tx.profile_string("header", "text", "\n")).alias("chars_count"))


def normalize_nbsp(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = _articles(spark, tables_dir, ["URL", "item_index", "header", "text"])
    return a.select("URL", "item_index", tx.normalize_nbsp("header").alias("header"), tx.normalize_nbsp("text").alias("text"))


def dedup_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _docs(spark, tables_dir).select(*ARTICLE_COLUMNS)


def dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.dedup_counts(_articles(spark, tables_dir, ["text"]))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.corpus_summary(_articles(spark, tables_dir, ["text"]))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lengths(spark, tables_dir)


def corpus_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.corpus_totals(_lengths(spark, tables_dir))


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, words and characters per site after dedup, plus a total row."""
    return prof.source_totals(_lengths(spark, tables_dir, keep_site=True))


def word_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.word_count_histogram(_lengths(spark, tables_dir))


def char_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.char_count_histogram(_lengths_once(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.word_length_histogram(_docs(spark, tables_dir))


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.iqr_fences(_lengths(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lengths = _lengths_once(spark, tables_dir)
    return prof.iqr_outliers(lengths, prof.iqr_fences(lengths))


def outlier_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    lengths = _lengths_once(spark, tables_dir)
    return prof.outlier_union(lengths, prof.iqr_fences(lengths))


def extreme_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four top-5 lists over the outlier documents, ranked from one written copy
    of the outlier set."""
    path = fresh_dir(spark, "outliers")
    outlier_union(spark, tables_dir).write.mode("overwrite").parquet(path)
    return prof.extreme_documents(spark.read.parquet(path))


def corpus_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.corpus_preview(_articles(spark, tables_dir, ["URL", "item_index", "header", "text"]))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.tokenize_words(_docs(spark, tables_dir)).select("URL", "item_index", "pos", "token", "length")


def longest_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.longest_words(_docs(spark, tables_dir))


def token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each whitespace token in the deduplicated corpus: the
    frequencies behind a word cloud of the corpus."""
    return prof.ngram_counts(_docs(spark, tables_dir), 1).withColumnRenamed("ngram", "token")


def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.ngram_counts(_docs(spark, tables_dir), 2)


def ngram_counts_cross_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.ngram_counts_cross_documents(_docs(spark, tables_dir))


def top_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_ngrams(_docs(spark, tables_dir), (2, 3), 200)


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.iqr_fences(_lengths(spark, tables_dir), approx_accuracy=10000)


def approx_top_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apx.approx_top_ngrams(_docs(spark, tables_dir), 2, 200, capacity=2000)


def approx_distinct_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _articles(spark, tables_dir, ["text"]).select(tx.clean_text("text").alias("t"))
    return apx.approx_distinct(texts, "t", name="approx_documents")


def articles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per site and publish day, with zero rows for the gap days of each site's span."""
    return prof.articles_per_day(_articles(spark, tables_dir, ["URL", "item_index", "site", "time"]))


# Reference SQL (DuckDB) ----------------------------------------------------

_CLEAN = """
clean AS (
  SELECT URL, item_index, site,
         replace(coalesce(header, ''), chr(160), ' ') AS header,
         replace(coalesce(text, ''), chr(160), ' ') AS text
  FROM parsed_articles),
docs AS (
  SELECT URL, item_index, site, header, text FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY URL, item_index) AS rn FROM clean)
  WHERE rn = 1)"""

_LENGTHS = _CLEAN + f""",
lengths AS (
  SELECT URL, item_index, site,
         CAST(len(regexp_extract_all(
              regexp_replace(header || chr(10) || text, '[^{WORD_LETTERS}{WS}]', '', 'g'),
              '[^{WS}]+')) AS BIGINT) AS words_count,
         CAST(length(header || chr(10) || text) AS BIGINT) AS chars_count
  FROM docs)"""

_TOKENS = _CLEAN + f""",
toks AS (
  SELECT URL, item_index, regexp_extract_all(header || ' ' || text, '[^{WS}]+') AS t FROM docs),
tokens AS (
  SELECT URL, item_index, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS token FROM toks)"""

_FENCES = _LENGTHS + """,
q AS (
  SELECT quantile_cont(words_count, [0.25, 0.75]) AS w, quantile_cont(chars_count, [0.25, 0.75]) AS c FROM lengths),
fences AS (
  SELECT 'words' AS metric, w[1] AS q1, w[2] AS q3 FROM q
  UNION ALL SELECT 'chars', c[1], c[2] FROM q),
f AS (
  SELECT metric, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM fences),
flagged AS (
  SELECT l.*,
         (l.words_count < fw.lower OR l.words_count > fw.upper) AS word_outlier,
         (l.chars_count < fc.lower OR l.chars_count > fc.upper) AS char_outlier
  FROM lengths l, (SELECT * FROM f WHERE metric = 'words') fw, (SELECT * FROM f WHERE metric = 'chars') fc),
outliers AS (
  SELECT URL, item_index, words_count, chars_count, word_outlier, char_outlier FROM flagged
  WHERE word_outlier OR char_outlier)"""

NORMALIZE_NBSP_SQL = """
SELECT URL, item_index, replace(header, chr(160), ' ') AS header, replace(text, chr(160), ' ') AS text
FROM parsed_articles"""

DEDUP_TEXT_SQL = "WITH" + _CLEAN + "\nSELECT URL, item_index, site, header, text FROM docs"

DEDUP_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(DISTINCT replace(coalesce(text, ''), chr(160), ' ')) AS BIGINT) AS rows_after
FROM parsed_articles"""

CORPUS_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS articles, avg(length(text)) AS mean_text_chars FROM parsed_articles"""

DOCUMENT_LENGTHS_SQL = "WITH" + _LENGTHS + "\nSELECT URL, item_index, words_count, chars_count FROM lengths"

CORPUS_TOTALS_SQL = "WITH" + _LENGTHS + """
SELECT CAST(count(*) AS BIGINT) AS documents, CAST(coalesce(sum(words_count), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(chars_count), 0) AS BIGINT) AS chars FROM lengths"""

SOURCE_TOTALS_SQL = "WITH" + _LENGTHS + """
SELECT site, CAST(count(*) AS BIGINT) AS documents, CAST(sum(words_count) AS BIGINT) AS words,
       CAST(sum(chars_count) AS BIGINT) AS chars
FROM lengths GROUP BY ROLLUP (site)"""

WORD_COUNT_HISTOGRAM_SQL = "WITH" + _LENGTHS + """
SELECT words_count, CAST(count(*) AS BIGINT) AS documents FROM lengths GROUP BY words_count"""

CHAR_COUNT_HISTOGRAM_SQL = "WITH" + _LENGTHS + """,
lo AS (SELECT min(chars_count) AS lo FROM lengths)
SELECT CAST(lo + 5 * floor((chars_count - lo) / 5) AS BIGINT) AS bin_start, CAST(count(*) AS BIGINT) AS documents
FROM lengths, lo GROUP BY 1"""

WORD_LENGTH_HISTOGRAM_SQL = "WITH" + _TOKENS + """
SELECT CAST(length(token) AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS occurrences FROM tokens GROUP BY 1"""

IQR_FENCES_SQL = "WITH" + _FENCES + "\nSELECT metric, q1, q3, lower, upper FROM f"

IQR_OUTLIERS_SQL = "WITH" + _FENCES + """
SELECT 'words' AS metric, URL, item_index, words_count AS value FROM outliers WHERE word_outlier
UNION ALL
SELECT 'chars', URL, item_index, chars_count FROM outliers WHERE char_outlier"""

OUTLIER_UNION_SQL = "WITH" + _FENCES + "\nSELECT * FROM outliers"

EXTREME_DOCUMENTS_SQL = "WITH" + _FENCES + """,
ranked AS (
  SELECT 'chars_max' AS list, row_number() OVER (ORDER BY chars_count DESC, URL, item_index) AS rank, * FROM outliers
  UNION ALL SELECT 'chars_min', row_number() OVER (ORDER BY chars_count, URL, item_index), * FROM outliers
  UNION ALL SELECT 'words_max', row_number() OVER (ORDER BY words_count DESC, URL, item_index), * FROM outliers
  UNION ALL SELECT 'words_min', row_number() OVER (ORDER BY words_count, URL, item_index), * FROM outliers)
SELECT list, CAST(rank AS INTEGER) AS rank, URL, item_index, words_count, chars_count FROM ranked WHERE rank <= 5"""

CORPUS_PREVIEW_SQL = """
SELECT DISTINCT URL, item_index, header, text FROM parsed_articles ORDER BY URL, item_index LIMIT 5"""

TOKENIZE_WORDS_SQL = "WITH" + _TOKENS + """
SELECT URL, item_index, pos, token, CAST(length(token) AS INTEGER) AS length FROM tokens"""

LONGEST_WORDS_SQL = "WITH" + _TOKENS + """
SELECT CAST(row_number() OVER (ORDER BY length(token) DESC, URL, item_index, pos) AS INTEGER) AS rank,
       URL, item_index, pos, token, CAST(length(token) AS INTEGER) AS length
FROM tokens ORDER BY length(token) DESC, URL, item_index, pos LIMIT 10"""

_NGRAMS = _CLEAN + f""",
toks AS (SELECT regexp_extract_all(header || ' ' || text, '[^{WS}]+') AS t FROM docs),
bi AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ngram FROM toks),
tri AS (SELECT unnest(list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2])) AS ngram
        FROM toks)"""

NGRAM_COUNTS_SQL = "WITH" + _NGRAMS + "\nSELECT ngram, CAST(count(*) AS BIGINT) AS count FROM bi GROUP BY ngram"

TOP_NGRAMS_SQL = "WITH" + _NGRAMS + """,
c AS (SELECT 2 AS n, ngram, count(*) AS count FROM bi GROUP BY ngram
      UNION ALL SELECT 3, ngram, count(*) FROM tri GROUP BY ngram),
r AS (SELECT *, row_number() OVER (PARTITION BY n ORDER BY count DESC, ngram) AS rank FROM c)
SELECT CAST(n AS INTEGER) AS n, CAST(rank AS INTEGER) AS rank, ngram, CAST(count AS BIGINT) AS count
FROM r WHERE rank <= 200"""

NGRAM_COUNTS_CROSS_DOCUMENTS_SQL = "WITH" + _CLEAN + f""",
toks AS (SELECT URL, item_index, text, regexp_extract_all(header || ' ' || text, '[^{WS}]+') AS t FROM docs),
tokens AS (SELECT URL, item_index, text, unnest(range(len(t))) AS pos, unnest(t) AS token FROM toks),
seq AS (SELECT token, lead(token) OVER (ORDER BY URL, item_index, text, pos) AS nxt FROM tokens)
SELECT token || ' ' || nxt AS ngram, CAST(count(*) AS BIGINT) AS count FROM seq WHERE nxt IS NOT NULL GROUP BY 1"""

TOKEN_FREQUENCIES_SQL = "WITH" + _TOKENS + """
SELECT token, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY token"""

WORDS_COUNT_SQL = f"""
SELECT URL, item_index,
       CAST(len(regexp_extract_all(regexp_replace(
            replace(coalesce(header, ''), chr(160), ' ') || chr(10) || replace(coalesce(text, ''), chr(160), ' '),
            '[^{WORD_LETTERS}{WS}]', '', 'g'), '[^{WS}]+')) AS BIGINT) AS words_count
FROM parsed_articles"""

CHARS_COUNT_SQL = """
SELECT URL, item_index,
       CAST(length(replace(coalesce(header, ''), chr(160), ' ') || chr(10)
                   || replace(coalesce(text, ''), chr(160), ' ')) AS BIGINT) AS chars_count
FROM parsed_articles"""

ARTICLES_PER_DAY_SQL = """
WITH k AS (SELECT DISTINCT site, URL, item_index, CAST(time AS DATE) AS day FROM parsed_articles),
c AS (SELECT site, day, CAST(count(*) AS BIGINT) AS articles FROM k GROUP BY site, day),
s AS (SELECT site, min(day) AS lo, max(day) AS hi FROM c WHERE day IS NOT NULL GROUP BY site),
d AS (SELECT site, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM s)
SELECT d.site, d.day, CAST(coalesce(c.articles, 0) AS BIGINT) AS articles
FROM d LEFT JOIN c ON d.site IS NOT DISTINCT FROM c.site AND d.day = c.day
UNION ALL
SELECT site, day, articles FROM c WHERE day IS NULL"""
