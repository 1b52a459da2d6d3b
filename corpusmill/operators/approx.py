"""Bounded-memory estimates for corpora too large for exact answers.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's ``percentile_approx`` sketch.
* Frequent n-grams use mergeable Misra-Gries summaries: each task keeps at most
  ``capacity`` counters, so the shuffle carries ``capacity`` rows per task
  instead of every distinct n-gram. Every reported count is an underestimate by
  at most N / (capacity + 1), N being the number of n-gram occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators import profile as prof


def approx_distinct(df: DataFrame, col: str, by: str | None = None, rsd: float = 0.01, name: str = "approx") -> DataFrame:
    est = F.approx_count_distinct(col, rsd).cast("double").alias(name)
    return df.groupBy(by).agg(est) if by else df.agg(est)


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over Arrow batches of one string column."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            vc = pc.value_counts(batch.column(0))
            for item, c in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                if item is None:
                    continue
                counts[item] = counts.get(item, 0) + c
            if len(counts) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter and
                # drop those at or below zero: the mergeable summary step.
                cut = sorted(counts.values(), reverse=True)[capacity]
                counts = {k: v - cut for k, v in counts.items() if v > cut}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts.keys()), pa.string()), pa.array(list(counts.values()), pa.int64())],
            names=["ngram", "approx_count"],
        )

    return summarize


def heavy_hitters(items: DataFrame, col: str, k: int, capacity: int) -> DataFrame:
    """Approximate top-k values of ``col`` with counts within N/(capacity+1)."""
    summaries = items.select(F.col(col).alias("ngram")).mapInArrow(
        _misra_gries(capacity), "ngram string, approx_count bigint")
    merged = summaries.groupBy("ngram").agg(F.sum("approx_count").cast("bigint").alias("approx_count"))
    return merged.orderBy(F.desc("approx_count"), F.asc("ngram")).limit(k)


def approx_top_ngrams(docs: DataFrame, n: int = 2, k: int = 200, capacity: int = 2000) -> DataFrame:
    return heavy_hitters(prof.ngram_occurrences(docs, n), "ngram", k, capacity)


def approx_percentiles(df: DataFrame, col: str, ps: list[float], by: str | None = None, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx(F.col(col).cast("double"), ps, accuracy).alias("_q")
    grouped = df.groupBy(by) if by else df
    return grouped.agg(q, F.count("*").alias("n"))
