"""Previous rows and row numbers in ordered sequences, without a hot-key window.

A plain ``lag`` over ``Window.partitionBy(group)`` sends a whole group to one
task, which breaks when one host or source holds a third of all rows. Here the
order is first cut into buckets (a column that never decreases along the order,
such as the hour of a timestamp): ``lag`` runs per (group, bucket), and the
first row of each bucket is linked to the last row of the group's previous
non-empty bucket through a table with one row per (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, group: list[str], bucket: str, order: list[str], values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: the value on the previous row of
    the same group in ``order`` (null on a group's first row)."""
    w = Window.partitionBy(*group, bucket).orderBy(*order)
    out = df
    for v in values:
        out = out.withColumn(f"prev_{v}", F.lag(v).over(w))
    out = out.withColumn("_bucket_first", F.row_number().over(w) == 1)
    last = df.groupBy(*group, bucket).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_last"))
    carry = (last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*group).orderBy(bucket)))
             .select(*group, bucket, "_carry"))
    out = out.join(carry, on=[*group, bucket], how="left")
    for v in values:
        out = out.withColumn(
            f"prev_{v}", F.when(F.col("_bucket_first"), F.col(f"_carry.{v}")).otherwise(F.col(f"prev_{v}")))
    return out.drop("_bucket_first", "_carry")


def with_number(df: DataFrame, group: str, order: str, path: str) -> DataFrame:
    """Add ``number``: how many rows of the same ``group`` come before a row in ``order``.

    The rows are range-sorted and written to ``path`` with the number of their sorted
    part. Each part counts for itself, and a table with one row per (group, part) adds
    what earlier parts hold.
    """
    (df.repartitionByRange(group, order).sortWithinPartitions(group, order)
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "part").agg(F.count("*").alias("rows"))
              .select(group, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy(group, "part").orderBy(order)) - 1
    return (rows.withColumn("number", within).join(before, [group, "part"])
            .withColumn("number", F.col("number") + F.col("before")).drop("part", "before"))
