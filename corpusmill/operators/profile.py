"""Corpus profiling: dedup, lengths, totals, histograms, outliers, tokens, n-grams.

Every step is a lazy plan over one cleaned DataFrame. Aggregations are
partial + final hash aggregates, so a text or n-gram that holds a large share of
the corpus is combined map-side before any shuffle. Only results of a proven
size (one row of fences, one row holding the least count, k rows of a top-k, a
fixed number of hash buckets) are ever broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions import text as tx

KEY = ["URL", "item_index"]


def clean_corpus(articles: DataFrame, extra: tuple[str, ...] = ("site",)) -> DataFrame:
    """Profiling input: key columns, ``extra`` columns, and header/text with
    null read as '' and U+00A0 replaced by a space."""
    cols = [c for c in extra if c in articles.columns]
    return articles.select(
        *KEY, *cols,
        tx.clean_text("header").alias("header"),
        tx.clean_text("text").alias("text"),
    )


def dedup_text(corpus: DataFrame) -> DataFrame:
    """One row per distinct text: the row with the least (URL, item_index).

    ``min`` over a struct that starts with the key picks that row; it is a
    partial aggregate, so copies of a text are collapsed before the shuffle.
    The group key leads with a 64-bit hash of the text: grouping stays exact
    (the text itself is part of the key) but the sort-based aggregation then
    orders rows by the hash prefix instead of comparing long texts.
    """
    others = [c for c in corpus.columns if c not in ("text", *KEY)]
    best = F.min(F.struct(*KEY, *others)).alias("_best")
    return (corpus.groupBy(F.xxhash64("text").alias("_h"), "text").agg(best)
            .select(*[F.col(f"_best.{c}").alias(c) for c in (*KEY, *others)], "text"))


def dedup_corpus(articles: DataFrame, extra: tuple[str, ...] = ("site",)) -> DataFrame:
    return dedup_text(clean_corpus(articles, extra))


def with_lengths(docs: DataFrame) -> DataFrame:
    """Add ``words_count`` and ``chars_count`` of ``header + newline + text``."""
    s = tx.profile_string("header", "text", "\n")
    return docs.withColumn("words_count", tx.words_count(s)).withColumn("chars_count", tx.chars_count(s))


def document_lengths(articles: DataFrame) -> DataFrame:
    return with_lengths(dedup_corpus(articles)).select(*KEY, "words_count", "chars_count")


def corpus_totals(lengths: DataFrame) -> DataFrame:
    return lengths.agg(
        F.count("*").alias("documents"),
        F.coalesce(F.sum("words_count"), F.lit(0)).cast("bigint").alias("words"),
        F.coalesce(F.sum("chars_count"), F.lit(0)).cast("bigint").alias("chars"),
    )


def source_totals(lengths_with_site: DataFrame, by: str = "site") -> DataFrame:
    """Documents, words and characters per source plus a grand-total row (null source)."""
    return (lengths_with_site.rollup(by).agg(
        F.count("*").alias("documents"),
        F.sum("words_count").cast("bigint").alias("words"),
        F.sum("chars_count").cast("bigint").alias("chars"),
    ).select(by, "documents", "words", "chars"))


def dedup_counts(articles: DataFrame) -> DataFrame:
    """Rows before and after text dedup, in one aggregation."""
    return articles.select(tx.clean_text("text").alias("t")).agg(
        F.count("*").alias("rows_before"),
        F.count_distinct("t").alias("rows_after"),
    )


def corpus_summary(articles: DataFrame) -> DataFrame:
    """Article count and mean code-point length of the raw ``text`` (nulls ignored)."""
    return articles.agg(
        F.count("*").alias("articles"),
        F.avg(F.char_length("text")).cast("double").alias("mean_text_chars"),
    )


def word_count_histogram(lengths: DataFrame) -> DataFrame:
    return lengths.groupBy("words_count").agg(F.count("*").alias("documents"))


def char_count_histogram(lengths: DataFrame, width: int = 5) -> DataFrame:
    """Documents per half-open bin of ``width`` characters starting at the least count."""
    lo = lengths.agg(F.min("chars_count")).scalar()
    return (lengths.withColumn("_lo", lo)
            .select((F.col("_lo") + F.lit(width) * F.floor((F.col("chars_count") - F.col("_lo")) / width))
                    .cast("bigint").alias("bin_start"))
            .groupBy("bin_start").agg(F.count("*").alias("documents")))


def with_tokens(docs: DataFrame) -> DataFrame:
    """Add the whitespace tokens of ``header + ' ' + text``."""
    return docs.withColumn("tokens", tx.tokens(tx.profile_string("header", "text", " ")))


def tokenize_words(docs: DataFrame) -> DataFrame:
    """One row per token occurrence with its position and length."""
    return (with_tokens(docs)
            .select(*KEY, F.posexplode("tokens").alias("pos", "token"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("length", F.char_length("token").cast("int")))


def word_length_histogram(docs: DataFrame) -> DataFrame:
    lengths = F.transform("tokens", lambda t: F.char_length(t))
    return (with_tokens(docs).select(F.explode(lengths).alias("length"))
            .groupBy("length").agg(F.count("*").alias("occurrences"))
            .withColumn("length", F.col("length").cast("int")))


def longest_words(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k longest token occurrences; ties in (URL, item_index, pos) order.

    Plans as a per-partition top-k followed by a k-row merge, so no shuffle of
    the token stream happens.
    """
    order = [F.desc("length"), F.asc("URL"), F.asc("item_index"), F.asc("pos")]
    top = tokenize_words(docs).orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "URL", "item_index", "pos", "token", "length"))


def ngrams(tokens_col: str, n: int):
    """Column of the n-grams (joined by one space) of a token array column."""
    t = F.col(tokens_col)
    m = F.size(t) - F.lit(n - 1)
    if n == 1:
        return t
    idx = F.sequence(F.lit(1), m)
    joined = F.transform(idx, lambda i: F.concat_ws(" ", *[F.element_at(t, i + F.lit(j)) for j in range(n)]))
    return F.when(m >= 1, joined).otherwise(F.array().cast("array<string>"))


def bigrams(tokens_col: str):
    """Bigram column built with ``zip_with`` over two shifted slices (cheaper than n-way)."""
    t = F.col(tokens_col)
    m = F.size(t) - 1
    pairs = F.zip_with(F.slice(t, 1, m), F.slice(t, 2, m), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.when(m >= 1, pairs).otherwise(F.array().cast("array<string>"))


def ngram_occurrences(docs: DataFrame, n: int = 2) -> DataFrame:
    col = bigrams("tokens") if n == 2 else ngrams("tokens", n)
    return with_tokens(docs).select(F.explode(col).alias("ngram"))


def ngram_counts(docs: DataFrame, n: int = 2, within: DataFrame | None = None) -> DataFrame:
    """Frequency of each run of n tokens within documents; with ``within``, only of
    those in its buckets (see :func:`bucket_sizes`)."""
    found = ngram_occurrences(docs, n)
    if within is not None:
        found = found.withColumn("bucket", _bucket("ngram")).join(F.broadcast(within), on="bucket", how="left_semi")
    return found.groupBy("ngram").agg(F.count("*").alias("count"))


#: Buckets that n-grams and keys are hashed to, so that a broadcast table of buckets stays small. The 200th most frequent n-gram of ordinary text is
#: more frequent than the average bucket of so many, whatever the size of the corpus.
BUCKETS = 1 << 17


def _bucket(*columns: str):
    return F.xxhash64(*columns).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def bucket_sizes(docs: DataFrame, n: int = 2) -> DataFrame:
    """Occurrences of n-grams per hash bucket: no n-gram is more frequent than its bucket."""
    return (ngram_occurrences(docs, n).select(_bucket("ngram").alias("bucket"))
            .groupBy("bucket").agg(F.count("*").alias("size")))


def top_k(counts: DataFrame, k: int, label: dict | None = None) -> DataFrame:
    """Top k rows by count descending then n-gram ascending, ranked 1..k."""
    order = [F.desc("count"), F.asc("ngram")]
    top = counts.orderBy(*order).limit(k)
    out = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    for name, value in (label or {}).items():
        out = out.withColumn(name, value)
    return out


def frequent_ngrams(docs: DataFrame, n: int, k: int) -> DataFrame:
    """Counts of some n-grams, the k most frequent ones among them.

    Most n-grams of a corpus are rare, and counting each would shuffle more than the
    texts. So the n-grams of the largest hash buckets are counted first. The k-th
    count found is a lower limit for the result, and of the other buckets only those that
    reach it are counted too: in ordinary text none, in the worst case all.
    """
    sizes = bucket_sizes(docs, n)
    large = sizes.orderBy(F.desc("size")).limit(10 * k).agg(F.min("size").alias("large"))
    sizes = sizes.join(F.broadcast(large))
    first = ngram_counts(docs, n, sizes.filter(F.col("size") >= F.col("large")).select("bucket"))
    limit = (first.orderBy(F.desc("count")).limit(k)
             .agg(F.when(F.count("*") == k, F.min("count")).otherwise(0).alias("limit")))
    others = (sizes.join(F.broadcast(limit))
              .filter((F.col("size") < F.col("large")) & (F.col("size") >= F.col("limit"))).select("bucket"))
    return first.unionByName(ngram_counts(docs, n, others))


def top_ngrams(docs: DataFrame, ns: tuple[int, ...] = (2, 3), k: int = 200) -> DataFrame:
    parts = [top_k(frequent_ngrams(docs, n, k), k, {"n": F.lit(n).cast("int")}) for n in ns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("n", "rank", "ngram", "count")


def boundary_bigrams(docs: DataFrame, buckets: int = 0) -> DataFrame:
    """Bigrams that join the last token of a document to the first token of the
    next non-empty document in (URL, item_index) order; documents sharing a key
    (only possible with inconsistent input) are ordered by their text. Only texts
    in the hash buckets of such keys are shuffled.

    Skew-safe without a global window: documents are range-partitioned on the
    key; inside a range bucket ``lead`` finds the next document, and the first
    document of each bucket is linked to the last document of the nearest
    earlier non-empty bucket through a table with one row per bucket.
    """
    spark = docs.sparkSession
    shared = (docs.groupBy(*KEY).agg(F.count("*").alias("docs")).filter("docs > 1")
              .select(_bucket(*KEY).alias("bucket"), F.lit(True).alias("shared")).distinct())
    order = [*KEY, "tie"]
    ends = (with_tokens(docs).filter(F.size("tokens") > 0)
            .withColumn("bucket", _bucket(*KEY)).join(F.broadcast(shared), on="bucket", how="left")
            .withColumn("tie", F.when(F.col("shared"), F.col("text")))
            .select(*order, F.element_at("tokens", 1).alias("first_tok"), F.element_at("tokens", -1).alias("last_tok")))
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = ends.repartitionByRange(n, *order).withColumn("_b", F.spark_partition_id())
    w = Window.partitionBy("_b").orderBy(*order)
    inner = (ranged.withColumn("_next", F.lead("first_tok").over(w))
             .filter(F.col("_next").isNotNull())
             .select(F.concat("last_tok", F.lit(" "), "_next").alias("ngram")))
    edges = ranged.groupBy("_b").agg(
        F.min_by("first_tok", F.struct(*order)).alias("head"),
        F.max_by("last_tok", F.struct(*order)).alias("tail"),
    )
    link = (edges.withColumn("_prev_tail", F.lag("tail").over(Window.orderBy("_b")))
            .filter(F.col("_prev_tail").isNotNull())
            .select(F.concat("_prev_tail", F.lit(" "), "head").alias("ngram")))
    return inner.unionByName(link)


def ngram_counts_cross_documents(docs: DataFrame) -> DataFrame:
    """Bigram counts over the corpus read as one token stream in key order."""
    occ = ngram_occurrences(docs, 2).unionByName(boundary_bigrams(docs))
    return occ.groupBy("ngram").agg(F.count("*").alias("count"))


# Outliers -----------------------------------------------------------------

def iqr_fences(lengths: DataFrame, metrics: dict[str, str] | None = None, approx_accuracy: int | None = None) -> DataFrame:
    """Q1, Q3 and Tukey fences per metric.

    Exact quartiles use ``percentile`` (linear interpolation at p*(n-1)), whose
    buffer is a value->count map, bounded by the number of distinct counts; with
    ``approx_accuracy`` the bounded-memory ``percentile_approx`` sketch is used.
    """
    metrics = metrics or {"words": "words_count", "chars": "chars_count"}
    aggs = []
    for name, c in metrics.items():
        if approx_accuracy:
            q = F.percentile_approx(F.col(c).cast("double"), [0.25, 0.75], approx_accuracy)
        else:
            q = F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.75)))
        aggs.append(q.alias(name))
    wide = lengths.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name)[0].cast("double").alias("q1"), F.col(name)[1].cast("double").alias("q3"))
        for name in metrics
    ])).alias("r")
    long = wide.select(rows).select("r.*")
    iqr = F.col("q3") - F.col("q1")
    return long.select("metric", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"))


def _flagged(lengths: DataFrame, fences: DataFrame) -> DataFrame:
    wide = fences.groupBy().agg(F.struct(*[
        F.max(F.when(F.col("metric") == m, F.col(b))).alias(f"{m}_{b}")
        for m in ("words", "chars") for b in ("lower", "upper")
    ]).alias("_f"))
    j = lengths.withColumn("_f", wide.scalar()).select("*", "_f.*").drop("_f")
    w, c = F.col("words_count"), F.col("chars_count")
    return (j.withColumn("word_outlier", (w < F.col("words_lower")) | (w > F.col("words_upper")))
             .withColumn("char_outlier", (c < F.col("chars_lower")) | (c > F.col("chars_upper"))))


def iqr_outliers(lengths: DataFrame, fences: DataFrame) -> DataFrame:
    """One row per (metric, document) strictly outside that metric's fences."""
    f = _flagged(lengths, fences)
    rows = F.explode(F.array(
        F.struct(F.lit("words").alias("metric"), F.col("words_count").alias("value"), F.col("word_outlier").alias("hit")),
        F.struct(F.lit("chars").alias("metric"), F.col("chars_count").alias("value"), F.col("char_outlier").alias("hit")),
    )).alias("r")
    return (f.filter(F.col("word_outlier") | F.col("char_outlier"))
            .select(*KEY, rows).filter("r.hit")
            .select("r.metric", *KEY, F.col("r.value").cast("bigint").alias("value")))


def outlier_union(lengths: DataFrame, fences: DataFrame) -> DataFrame:
    f = _flagged(lengths, fences)
    return (f.filter(F.col("word_outlier") | F.col("char_outlier"))
            .select(*KEY, "words_count", "chars_count", "word_outlier", "char_outlier"))


def extreme_documents(outliers: DataFrame, k: int = 5) -> DataFrame:
    """Four ranked top-k lists over the outlier documents."""
    lists = {
        "chars_max": F.desc("chars_count"), "chars_min": F.asc("chars_count"),
        "words_max": F.desc("words_count"), "words_min": F.asc("words_count"),
    }
    out = None
    for name, o in lists.items():
        order = [o, F.asc("URL"), F.asc("item_index")]
        part = (outliers.orderBy(*order).limit(k)
                .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
                .withColumn("list", F.lit(name)))
        out = part if out is None else out.unionByName(part)
    return out.select("list", "rank", *KEY, "words_count", "chars_count")


def corpus_preview(articles: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the least (URL, item_index), exact repeats once.

    The k least keys are found on the key columns alone; only those k rows are
    then read in full.
    """
    keys = articles.select(*KEY).distinct().orderBy(*KEY).limit(k)
    rows = articles.select(*KEY, "header", "text").join(F.broadcast(keys), on=KEY, how="left_semi")
    return rows.dropDuplicates(KEY).orderBy(*KEY)


def articles_per_day(articles: DataFrame) -> DataFrame:
    """Distinct articles (``URL, item_index``) per site and publish day.

    Every day between a site's first and last publish day gets a row, with 0
    articles on a day without any, so coverage gaps show up as rows; articles
    without a publish time form one row per site with a null day. The calendar
    has one row per (site, day) of the span, never per article.
    """
    keyed = articles.select("site", "URL", "item_index", F.to_date("time").alias("day")).distinct()
    counts = keyed.groupBy("site", "day").agg(F.count("*").alias("articles"))
    span = (counts.filter(F.col("day").isNotNull())
            .groupBy("site").agg(F.min("day").alias("_lo"), F.max("day").alias("_hi")))
    calendar = span.select("site", F.explode(F.sequence("_lo", "_hi")).alias("day"),
                           F.lit(0).cast("bigint").alias("articles"))
    return (counts.unionByName(calendar).groupBy("site", "day")
            .agg(F.sum("articles").cast("bigint").alias("articles")))
