"""Exact deduplication with a separate path for very frequent texts.

A text that fills a large share of the table would send all its copies to one
task. A Misra-Gries style sketch (Spark's ``approx_top_k``) finds the digests
that may be that frequent; their true counts and winners are then computed by a
combining aggregate and broadcast, so their rows are settled where they are. All
other digests are rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import stored, whole_text


def _digest(text_col: str):
    return F.unhex(F.sha2(whole_text(text_col), 256))


def _frequent_digests(digests: DataFrame, most: int) -> DataFrame:
    """At most ``most`` digests, among them each one that holds over 1/``most`` of the rows.

    The sketches of many tasks are merged in two steps, so that no task has to
    take in one sketch for every input split.
    """
    tracked = 4 * most
    return (digests.groupBy(F.expr("spark_partition_id() % 64").alias("part"))
            .agg(F.expr(f"approx_top_k_accumulate(hex(digest), {tracked})").alias("sketch"))
            .groupBy(F.lit("all").alias("all"))  # no sketch at all for an empty table
            .agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {most})").alias("top"))
            .select(F.explode("top.item").alias("item"))
            .select(F.unhex("item").alias("digest")))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 most_frequent: int = 4000) -> DataFrame:
    """Group identical texts and mark the one row of each group that stays.

    Returns one row per input row: the id, ``keep_id`` (the largest id of the
    group), ``group_size``, ``kept`` and ``text_sha256``. A null text counts as
    empty, and empty texts are copies of each other. A null id is smaller than
    any other. Of rows that repeat both id and text one stays. An empty table
    gives an empty result; other columns are not read.

    ``most_frequent`` bounds how many texts take the broadcast path. Every text
    with over 1/``most_frequent`` of the rows is among them.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                              _digest(text_col).alias("digest")), "exact-dedup")
    best = F.max(F.struct("id", "row"))
    candidates = F.broadcast(_frequent_digests(rows, most_frequent))
    winners = F.broadcast(stored(
        rows.join(candidates, "digest", "left_semi").groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size")).where("group_size > 1"), "exact-dedup-winners"))
    frequent = rows.join(winners, "digest")
    same = Window.partitionBy("digest")
    others = (rows.join(winners, "digest", "left_anti")
              .withColumns({"best": best.over(same), "group_size": F.count("*").over(same)}))
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_copies`` keeps, with all their columns."""
    key = "_id_and_digest"
    kept = (exact_copies(docs, id_col, text_col).where("kept")
            .select(F.concat_ws(":", F.col(id_col).cast("string"), "text_sha256").alias(key)))
    keyed = docs.withColumn(key, F.concat_ws(":", F.col(id_col).cast("string"), F.sha2(whole_text(text_col), 256)))
    first = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (keyed.join(kept, key, "left_semi").withColumn("_copy", first)
            .where("_copy = 1").select(*[F.col(f"`{c}`") for c in docs.columns]))
