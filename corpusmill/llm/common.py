"""Steps shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import fresh_dir

#: One word: a run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then start from the written table instead of repeating the work
    before it, also when an executor is lost.
    """
    path = f"{fresh_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """Store ``docs`` with a number for each row: columns ``doc``, the whole row, and ``row``.

    The stored number tells rows apart that share an id or have none.
    """
    return stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row")), name)


def fraction(*cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given values."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2**53))


def whole_text(column: str) -> Column:
    """The text, with null counted as empty."""
    return F.coalesce(F.col(column), F.lit(""))
