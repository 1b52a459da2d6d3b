"""Turn a table of documents into a training corpus, in stored stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame. ``run``
writes it as Parquet and gives the stored table to the next stage, so a lost
executor never repeats earlier stages. All stages but the last keep the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import byte_bpe, exact_dedup, jobs, quality, simhash, source_mix
from corpusmill.llm.common import stored, whole_text
from corpusmill.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that read like the bad examples in ``labels``."""
    scored = quality.score(docs, jobs.train_quality(spark, tables_dir), score_col="_score")
    return scored.where(scored["_score"] >= jobs.LEAST_QUALITY).drop("_score")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of identical texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of nearly identical texts."""
    return simhash.drop_near_duplicates(docs, shingle=3, most=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source up to its target; a document taken twice comes twice."""
    return source_mix.take_mix(docs, jobs.MIX_WEIGHTS)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text, and whether they decode to exactly this text."""
    encoded = byte_bpe.encode_documents(docs, jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encoded.withColumn("decodes", F.col("decoded") == whole_text("text").cast("binary")).drop("decoded")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents after all stages, with their token ids."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
