"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import fraction


def sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, most_bytes: int = 65_536,
           id_col: str = "doc_id", text_col: str = "text") -> list[tuple[str, object]]:
    """(text, label) of at most ``per_label`` labelled documents for each value of ``label``.

    The choice follows a hash of the id, so it is repeatable and even. The ids with
    the least hashes, about twice as many as wanted, are put in order, so a very
    common label gives its task no more work than a rare one. Only the
    labels are shuffled: the chosen ids, bounded in number, are sent to the
    documents. Of rows that repeat an id one is read. Null labels, null or empty texts and texts over ``most_bytes``
    teach nothing and are left out.
    """
    place = fraction(F.col(id_col))
    marked = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    # One row per value of the label, which is a category.
    counts = marked.groupBy(label).agg(F.count("*").alias("_rows"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy(place, id_col))
    chosen = (marked.join(F.broadcast(counts), label).where(place * F.col("_rows") <= 2 * per_label + 100)
              .withColumn("_rank", rank).where(F.col("_rank") <= per_label)
              .select(F.col(id_col).alias("_id"), F.col(label).alias("_label")))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .where(F.octet_length("_text").between(1, most_bytes))
            .join(F.broadcast(chosen), "_id").groupBy("_id", "_label").agg(F.min("_text").alias("_text")).collect())
    return [(r["_text"], r["_label"]) for r in sorted(rows, key=lambda r: (r["_id"], str(r["_label"])))]
