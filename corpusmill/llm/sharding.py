"""Deal documents into shards of near equal bytes by sampled splitters.

Documents are ordered by a hash of their text, so that equal texts lie together.
Quantiles of a sample weighted by size cut this order into ranges, and ranges
with too many rows are divided further. A text with too many copies for one task
gets a range of its own, divided by id. Exact byte sums per piece then place
every document, so the shards' balance does not depend on the sample.
"""

from __future__ import annotations

from itertools import accumulate
from math import inf, nextafter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import fraction, stored, whole_text

#: Bytes counted for each document besides its text.
OVERHEAD = 16
#: Ranges per shard, sampled keys per range, and rows that one task puts in order.
RANGES, SAMPLES, PIECE_ROWS = 8, 50, 100_000
#: Equal texts share a shard unless together they fill over this part of one.
WHOLE_GROUP = 0.02


def _array(values: list, kind: str):
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[float]:
    """Key quantiles of a sample in which each byte has the same chance, at most one per range."""
    rate = ranges * SAMPLES / total
    drawn = F.floor(F.col("size") * rate + fraction(F.col("id"), F.col("key"), F.lit("sample"))).cast("int")
    steps = ", ".join(str(i / ranges) for i in range(1, ranges))
    return (rows.withColumn("drawn", drawn).where("drawn > 0")
            .agg(F.expr(f"percentile(key, array({steps}), drawn)")).first()[0]) or []


def _in_ranges(rows: DataFrame, cuts: list[float]) -> tuple[DataFrame, list[int], list[int]]:
    """Add each row's ``range`` between the sorted cuts; also gives the bytes and the rows of every range."""
    rows = rows.withColumn("range", F.size(F.filter(_array(cuts, "double"), lambda c: c < F.col("key"))))
    held = {r["range"]: r for r in rows.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    sizes, counts = ([held[i][c] if i in held else 0 for i in range(len(cuts) + 1)] for c in ("size", "rows"))
    return rows, sizes, counts


def _in_pieces(rows: DataFrame, cuts: list[float]) -> tuple[DataFrame, list[int], list[int], list[int]]:
    """Add each row's ``range`` and ``piece``, the rows that one task puts in order.

    Also gives the bytes and the rows of every range, and the ranges that hold
    nothing but one very frequent text.
    """
    ranged, sizes, counts = _in_ranges(rows, cuts)
    crowded, frequent = [i for i, n in enumerate(counts) if n > PIECE_ROWS], []
    if crowded:
        frequent = [r["key"] for r in ranged.where(F.col("range").isin(crowded)).groupBy("key").agg(F.count("*").alias("rows"))
                    .where(F.col("rows") > PIECE_ROWS).collect()]
    if frequent:
        cuts = sorted({*cuts, *frequent, *(nextafter(k, -inf) for k in frequent)})
        ranged, sizes, counts = _in_ranges(rows, cuts)
    alone = [cuts.index(k) for k in frequent]
    pieces = F.element_at(_array([-(-n // PIECE_ROWS) or 1 for n in counts], "bigint"), F.col("range") + 1)
    spread = F.when(F.col("range").isin(alone), F.xxhash64("id")).otherwise(F.xxhash64("key"))
    return ranged.withColumn("piece", F.pmod(spread, pieces)), sizes, counts, alone


def balanced_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document a shard and a slot in it.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes plus 16),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each
    shard). Shards differ by little more than one document or one group of equal
    texts. A null text has no bytes. Null ids and repeated rows are placed like
    any other. A table with fewer documents than shards leaves some shards empty,
    an empty table gives an empty result, and other columns are not read.
    """
    text = whole_text(text_col)
    rows = stored(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), fraction(text).alias("key")), "shard-rows")
    total = rows.agg(F.sum("size")).first()[0] or 1
    rows, sizes, counts, alone = _in_pieces(rows, sorted(set(_splitters(rows, total, shards * RANGES))))

    def offset(values: list[int]):
        return F.element_at(_array([0, *accumulate(values)], "bigint"), F.col("range") + 1)

    earlier = Window.partitionBy("range").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("range", "piece",
                      (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) + offset(sizes)).alias("bytes_before"),
                      (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) + offset(counts)).alias("rows_before")))
    order = Window.partitionBy("range", "piece").orderBy("key", "id")
    equal = Window.partitionBy("range", "piece", "key")
    placed = (rows.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("position", F.row_number().over(order))
              .withColumn("group_bytes", F.sum("size").over(equal))
              .withColumn("group_end", F.max("end").over(equal))
              .join(before, ["range", "piece"]))
    # A document belongs where its middle lies, or that of its group of equal texts.
    # A text that has its range alone is one group over all pieces.
    whole, range_bytes = F.col("range").isin(alone), F.element_at(_array(sizes, "bigint"), F.col("range") + 1)
    group_bytes = F.when(whole, range_bytes).otherwise(F.col("group_bytes"))
    group_end = F.when(whole, offset(sizes) + range_bytes).otherwise(F.col("group_end") + F.col("bytes_before"))
    middle = F.when(group_bytes <= F.lit(WHOLE_GROUP * total / shards), 2 * group_end - group_bytes) \
        .otherwise(2 * (F.col("end") + F.col("bytes_before")) - F.col("size"))
    shard = F.least(F.floor(middle / F.lit(2 * total) * shards), F.lit(shards - 1)).cast("int")
    placed = stored(placed.select("id", "size", "text_crc32", shard.alias("shard"),
                                  (F.col("position") + F.col("rows_before")).alias("position")), "shard-places")
    starts = dict(placed.groupBy("shard").agg(F.min("position")).collect())
    first = F.element_at(_array([starts.get(i, 0) for i in range(shards)], "bigint"), F.col("shard") + 1)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("position") - first).alias("slot"))
