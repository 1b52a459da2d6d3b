"""Discovery: seeds -> content URLs.

Two kinds of seed exist. An *id-range* seed ``prefix<sep>n`` with a limit
expands to ``prefix<sep>i`` for ``i`` in ``n+1..limit``; ranges are cut into
fixed-size blocks that are spread over tasks before the ids are generated, so
one seed with a billion ids never lands in one task. A *link* seed is crawled
over recorded listing pages, whose chains and trees are folded first, or level by
level through a caller's link function. Every round is written to the shared
checkpoint folder, so that lineage stays short and an interrupted crawl resumes
from its last finished round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.operators.fetch import RetryPolicy, SystemClock
from corpusmill.operators.hooks import EXPANDED, expand_links
from corpusmill.sources.tables import is_committed

NODE_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("URL", T.StringType()),
    T.StructField("level", T.IntegerType()),
])


def expand_id_ranges(seeds: DataFrame, sep: Column | str, block: int = 10_000, tasks: int | None = None,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """``seed_id, id, URL`` for every id-range seed (``seed_id, seed_url, id_limit``).

    ``sep`` is one text for all seeds or a column with each seed's own, and
    ``keep`` names further columns to carry along. The seed URL must end in ``sep`` followed by digits (no trimming); leading
    zeros are dropped from the generated ids and the seed itself is not emitted.
    """
    spark = seeds.sparkSession
    sep = F.lit(sep) if isinstance(sep, str) else sep
    rx = F.concat(F.lit("^(.*\\Q"), sep, F.lit("\\E)([0-9]+)\\z"))
    s = (seeds.filter(F.col("id_limit").isNotNull() & F.rlike("seed_url", rx))
         .select("seed_id", *keep, F.call_function("regexp_extract", F.col("seed_url"), rx, F.lit(1)).alias("prefix"),
                 F.call_function("regexp_extract", F.col("seed_url"), rx, F.lit(2)).try_cast("bigint").alias("n"),
                 F.col("id_limit").cast("bigint").alias("last")))
    s = s.filter(F.col("n").isNotNull() & (F.col("n") < F.col("last")))
    s = s.withColumn("first", F.col("n") + 1)
    nblocks = F.floor((F.col("last") - F.col("first")) / block).cast("bigint")
    blocks = s.select("seed_id", *keep, "prefix", "first", "last",
                      F.explode(F.sequence(F.lit(0).cast("bigint"), nblocks)).alias("b"))
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = blocks.repartition(tasks, "seed_id", "b")
    lo = F.col("first") + F.col("b") * block
    hi = F.least(lo + (block - 1), F.col("last"))
    ids = blocks.select("seed_id", *keep, "prefix", F.explode(F.sequence(lo, hi)).alias("id"))
    return ids.select("seed_id", *keep, "id", F.concat("prefix", F.col("id").cast("string")).alias("URL"))


def link_graph(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(good nodes, follow edges, emit edges) of recorded listing pages.

    A node is good if it has a row with status 200; its lists are the union of
    those rows' lists. Failed rows contribute nothing.
    """
    good = pages.filter(F.col("http_status") == 200)
    nodes = good.select("URL").distinct()
    follow = good.select(F.col("URL").alias("src"), F.explode("follow").alias("dst")).distinct()
    emit = good.select(F.col("URL").alias("src"), F.explode("emit").alias("emitted")).distinct()
    return nodes, follow, emit


def _level_path(state_dir: str, k: int) -> str:
    return f"{state_dir.rstrip('/')}/levels/level={k}"


def _committed_levels(spark: SparkSession, state_dir: str) -> list[int]:
    out, k = [], 0
    while is_committed(spark, _level_path(state_dir, k)):
        out.append(k)
        k += 1
    return out


def crawl(spark: SparkSession, seeds: DataFrame, follow: DataFrame | Callable[[DataFrame, int], DataFrame],
          state_dir: str, max_depth: int | None = None) -> DataFrame:
    """Breadth-first crawl from ``seeds`` (``label, URL``) over ``follow`` edges
    (``src, dst``). Returns every reached node as ``label, URL, level``.

    ``follow`` may also be a function that finds the edges of one level's nodes.

    Each node is expanded once per label: level k+1 holds follow targets of
    level k never seen before. Levels are committed under ``state_dir``; a rerun
    continues after the last committed level and stops when a level is empty.
    """
    done = _committed_levels(spark, state_dir)
    if not done:
        level0 = seeds.select(F.col("label").cast("string"), "URL").distinct().withColumn("level", F.lit(0))
        level0.write.mode("overwrite").parquet(_level_path(state_dir, 0))
        done = [0]
    k = done[-1]

    def read_levels(upto: int) -> DataFrame:
        paths = [_level_path(state_dir, i) for i in range(upto + 1)]
        return spark.read.schema(NODE_SCHEMA).parquet(*paths)

    frontier_empty = spark.read.schema(NODE_SCHEMA).parquet(_level_path(state_dir, k)).isEmpty()
    while not frontier_empty and (max_depth is None or k < max_depth):
        frontier = spark.read.schema(NODE_SCHEMA).parquet(_level_path(state_dir, k))
        visited = read_levels(k).select("label", "URL")
        edges = follow(frontier, k) if callable(follow) else follow
        nxt = (frontier.join(edges, frontier["URL"] == edges["src"])
               .select("label", F.col("dst").alias("URL")).distinct()
               .join(visited, on=["label", "URL"], how="left_anti")
               .withColumn("level", F.lit(k + 1)))
        nxt.write.mode("overwrite").parquet(_level_path(state_dir, k + 1))
        k += 1
        frontier_empty = spark.read.schema(NODE_SCHEMA).parquet(_level_path(state_dir, k)).isEmpty()
    return read_levels(k)


def _kept(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, made and written first unless an earlier run has finished it."""
    if not is_committed(spark, path):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _chain_heads(spark: SparkSession, single: DataFrame, state_dir: str) -> DataFrame:
    """Follow each page's only predecessor back to a page that isn't in ``single``: ``URL, head, hops``.

    Every round doubles how far all pages look back, so a chain of a thousand pages
    takes ten rounds. Pages that still find no head when they look back over more pages
    than there are lie on or behind a ring that nothing leads into, and are left out.
    """
    most, k = single.count(), 0
    pointers = _kept(spark, f"{state_dir}/chains/round=0", lambda: single.select(
        "URL", F.col("parent").alias("head"), F.lit(1).cast("bigint").alias("hops"), F.lit(True).alias("open")))
    while 2 ** k <= 2 * most and not pointers.where("open").isEmpty():
        k, now = k + 1, pointers
        further = now.select(F.col("URL").alias("head"), F.col("head").alias("next"), F.col("hops").alias("more"))
        pointers = _kept(spark, f"{state_dir}/chains/round={k}", lambda: (
            now.where("open").join(further, "head", "left")
            .select("URL", F.coalesce("next", "head").alias("head"), (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
                    F.col("next").isNotNull().alias("open"))
            .unionByName(now.where("not open"))))
    return pointers.where("not open").select("URL", "head", "hops")


def recorded_levels(spark: SparkSession, seeds: DataFrame, follow: DataFrame, state_dir: str,
                    max_depth: int | None = None) -> DataFrame:
    """How many steps each page is from the nearest seed: ``label, URL, level``, as :func:`crawl` gives it.

    For links that are all known (``follow``: ``src, dst``, distinct). A page that only one
    page links to is exactly one step behind it. Chains and trees of such pages are
    folded into the page where they start, for all labels at once, and only the pages
    left over are searched round by round. Each round is kept under ``state_dir``, and
    a rerun continues after the last one.
    """
    start = seeds.select(F.col("label").cast("string"), "URL", F.lit(0).cast("bigint").alias("level")).distinct()
    single = _kept(spark, f"{state_dir}/single", lambda: (
        follow.where("src != dst").groupBy(F.col("dst").alias("URL")).agg(F.count("*").alias("links"), F.min("src").alias("parent"))
        .where("links = 1").join(start.select("URL"), "URL", "left_anti").select("URL", "parent")))
    heads = _chain_heads(spark, single, state_dir)
    steps = _kept(spark, f"{state_dir}/steps", lambda: (
        follow.join(single.select(F.col("URL").alias("dst")), "dst", "left_anti")
        .join(heads.withColumnRenamed("URL", "src"), "src", "left")
        .groupBy(F.coalesce("head", "src").alias("src"), "dst").agg(F.min(F.coalesce("hops", F.lit(0)) + 1).alias("steps"))))
    within = F.lit(True) if max_depth is None else F.col("level") <= max_depth
    k, best = 0, _kept(spark, f"{state_dir}/search/round=0", lambda: start.withColumn("new", F.lit(True)))
    while not best.where("new").isEmpty():
        k, now = k + 1, best
        best = _kept(spark, f"{state_dir}/search/round={k}", lambda: (
            now.where("new").join(steps, F.col("URL") == F.col("src"))
            .select("label", F.col("dst").alias("URL"), (F.col("level") + F.col("steps")).alias("level"), F.lit(True).alias("new")).where(within)
            .unionByName(now.withColumn("new", F.lit(False)))
            .groupBy("label", "URL").agg(F.min(F.struct("level", "new")).alias("least")).select("label", "URL", "least.*")))
    folded = (heads.join(best.select("label", F.col("URL").alias("head"), "level"), "head")
              .select("label", "URL", (F.col("level") + F.col("hops")).alias("level")).where(within))
    return best.select("label", "URL", "level").unionByName(folded)


def crawl_live(spark: SparkSession, seeds: DataFrame, link_fn: Callable[[str], tuple[list, list]], state_dir: str,
               policy: RetryPolicy = RetryPolicy(), clock_factory=SystemClock,
               max_depth: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Crawl from ``seeds`` (``label, URL``) with a function that reads a page's links.

    ``link_fn(url) -> (follow, emit)`` is called only for pages not seen before,
    and the links of each level are stored, so a resumed crawl asks for none again.
    Pages at ``max_depth`` are listed but not read. Returns the same two tables as
    :func:`crawl_results`; a page whose attempts all failed is not ``ok``.
    """
    asked = f"{state_dir.rstrip('/')}/pages"

    def links(frontier: DataFrame, level: int) -> DataFrame:
        path = f"{asked}/level={level}"
        if not is_committed(spark, path):
            urls, before = frontier.select("URL").distinct(), [f"{asked}/level={i}" for i in range(level)]
            if before:  # another label may have reached a page earlier
                urls = urls.join(spark.read.schema(EXPANDED).parquet(*before), on="URL", how="left_anti")
            expand_links(urls, link_fn, policy, clock_factory).write.mode("overwrite").parquet(path)
        known = spark.read.schema(EXPANDED).parquet(*[f"{asked}/level={i}" for i in range(level + 1)])
        return known.select(F.col("URL").alias("src"), F.explode("follow").alias("dst")).distinct()

    nodes = crawl(spark, seeds, links, state_dir, max_depth)
    levels = [p for p in (f"{asked}/level={i}" for i in _committed_levels(spark, state_dir)) if is_committed(spark, p)]
    pages = spark.read.schema(EXPANDED).parquet(*levels) if levels else spark.createDataFrame([], EXPANDED)
    good = pages.filter(F.col("error").isNull())
    emit = good.select(F.col("URL").alias("src"), F.explode("emit").alias("emitted")).distinct()
    return crawl_results(nodes, good.select("URL"), emit)


def crawl_results(nodes: DataFrame, good: DataFrame, emit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node levels with ``ok``, emitted URLs with their least depth) per label."""
    flagged = (nodes.join(good.withColumn("ok", F.lit(True)), on="URL", how="left")
               .withColumn("ok", F.coalesce("ok", F.lit(False))))
    emitted = (flagged.filter("ok").join(emit, F.col("URL") == F.col("src"))
               .groupBy("label", "emitted")
               .agg(F.min("level").cast("int").alias("depth"))
               .select("label", F.col("emitted").alias("URL"), "depth"))
    return flagged.select("label", "URL", F.col("level").cast("int"), "ok"), emitted
