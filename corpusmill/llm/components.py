"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import stored


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """One star step over edges (u, v) with v < u.

    The large step links each node's greater neighbours to the least of itself
    and its neighbours, the small step links its lesser neighbours and itself to
    the least of them. Components stay as they are and their paths get shorter.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    if large:
        least = least.select("u", F.least("u", "least").alias("least"))
        linked = edges.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        linked = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                  .unionByName(least.select("u", F.col("least").alias("v"))))
    return linked.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges between the numbers ``a`` and ``b``: each ``node`` that isn't the least of
    its component, with that least node as ``root``. Loops and repeated edges do no harm."""
    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where("u > v").distinct(), "components")
    state = None
    while True:
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("root"))
        now = stored(_stars(_stars(now, large=True), large=False), "components")
