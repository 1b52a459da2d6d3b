"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, walked up to
``passes`` times. A document's virtual finish time is the number of words its
source has handed out by then, divided by the source's weight. Serving documents
by finish time until the budget is spent gives every source its weighted share,
and what an exhausted source leaves over goes to the others by weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import WORD, fraction, numbered, stored, whole_text

#: Rows of one source that one task puts in order.
BUCKET_ROWS = 50_000


def source_targets(sizes: DataFrame, weights: list[int], budget_share: float, passes: int) -> DataFrame:
    """One row per source: its size, weight and target in words.

    Sources in code point order (null last) take ``weights`` in turn. They share
    ``budget_share`` of all words by weight, but none gets more than ``passes``
    times its own words: that excess is shared out again among the others.
    """
    totals = (sizes.groupBy("source")
              .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")))
    # These windows see one row per source, not documents.
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    turn = (F.row_number().over(ordered) - 1) % len(weights) + 1
    by_need = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    place = F.struct("full_at", F.col("source").isNull().alias("last"), "source", "level")  # sorts like by_need
    level = ((F.sum("source_size").over(every) * F.lit(budget_share)
              - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(rest))
    return (totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
            .withColumn("most", F.col("source_size") * passes)
            .withColumn("full_at", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            # The first source that is not used up sets the level that all later ones reach.
            .withColumn("reached", F.min(F.when(F.col("level") <= F.col("full_at"), place))
                        .over(every)["level"])
            .withColumn("target", F.least(F.col("most").cast("double"), F.coalesce("reached", "full_at") * F.col("weight")))
            .select("source", "source_size", "source_rows", "weight", "target"))


def _with_words_before(sizes: DataFrame) -> DataFrame:
    """Add ``words``: those of a row and all before it in its source's shuffled order.

    The order is cut into buckets, so that a source with a third of all rows is
    spread over many tasks; a table with one row per bucket joins the sums up.
    """
    cut = sizes.withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("source_rows") / BUCKET_ROWS)))
    order = Window.partitionBy("queue", "bucket").orderBy("place", "id", "row")
    earlier = (Window.partitionBy("queue").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (cut.groupBy("queue", "bucket").agg(F.sum("size").alias("sum"))
               .select("queue", "bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("offset")))
    return (cut.withColumn("words", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .join(offsets, ["queue", "bucket"]).withColumn("words", F.col("words") + F.col("offset")))


def mix_sources(docs: DataFrame, weights: list[int], budget_share: float = 1.5, passes: int = 2, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how often the mix takes each document.

    Returns one row per input row: the id, ``size`` in words, ``source_size``,
    ``target`` (words wanted from its source), ``copies`` (0 to ``passes``) and
    ``taken`` (``size`` times ``copies``). A null text has no words; such
    documents, like empty ones, cost nothing and may be taken. A null source is
    a source of its own. Repeated rows queue one by one. An empty table gives an
    empty result. Equal input and ``seed`` give equal results.
    """
    return (_copies(docs.withColumn("_row", F.monotonically_increasing_id()), "_row", weights, budget_share, passes, seed,
                    id_col, text_col, source_col)
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def _copies(docs: DataFrame, row_col: str, weights: list[int], budget_share: float, passes: int, seed: int,
            id_col: str, text_col: str, source_col: str) -> DataFrame:
    """For each ``row`` of ``docs``: its id, size, source's size and target, and how many ``copies`` the mix takes."""
    sizes = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(row_col).alias("row"),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("bigint").alias("size"),
        fraction(F.col(id_col), F.lit(seed)).alias("place")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, budget_share, passes), "mix-targets")
    queued = _with_words_before(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"]))
        .withColumn("queue", F.coalesce(F.concat(F.lit("="), sizes["source"]), F.lit("")))
        .drop("source"))
    served = (queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
              .withColumn("finish", (F.col("words") + F.col("pass") * F.col("source_size")) / F.col("weight")))
    order = ["finish", "place", "row", "pass"]
    served = stored(served.select("id", "size", "source_size", "target", *order)
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("part", F.spark_partition_id()), "mix-order")
    in_mix = _served_within(served, order, _budget(targets, budget_share))
    return (served.groupBy("row").agg(*[F.first(c).alias(c) for c in ("id", "size", "source_size", "target")],
                                      F.count_if(in_mix).cast("int").alias("copies")))


def _budget(targets: DataFrame, budget_share: float) -> int:
    return int((targets.agg(F.sum("source_size")).first()[0] or 0) * budget_share)


def _served_within(served: DataFrame, order: list[str], budget: int):
    """The condition that a row of the range-sorted queue comes before the budget is spent.

    Only sums per sorted part reach the driver. The part in which the budget runs
    out is then read alone to find the last row that fits.
    """
    spent = 0
    for part, words in sorted(served.groupBy("part").agg(F.sum("size")).collect()):
        if spent + words > budget:
            break
        spent += words
    else:
        return F.lit(True)
    so_far = F.sum("size").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    last = (served.where(F.col("part") == part).withColumn("so_far", so_far)
            .where(F.col("so_far") + spent <= budget).agg(F.max(F.struct(*order))).first()[0])
    if last is None:
        return F.col("part") < part
    return F.struct(*order) <= F.struct(*[F.lit(last[c]).cast(served.schema[c].dataType).alias(c) for c in order])


def take_mix(docs: DataFrame, weights: list[int], id_col: str = "doc_id", budget_share: float = 1.5, passes: int = 2,
             seed: int = 17, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, also where rows share an id or have none."""
    rows = numbered(docs, "mix-rows")
    columns = [F.col(f"doc.`{c}`").alias(a) for c, a in ((id_col, "id"), (text_col, "text"), (source_col, "source"))]
    copies = (_copies(rows.select("row", *columns), "row", weights, budget_share, passes, seed, "id", "text", "source")
              .where("copies > 0").select("row", "copies"))
    return (rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
