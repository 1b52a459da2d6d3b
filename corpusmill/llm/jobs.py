"""The training-data operators as jobs over a folder of tables.

Each job takes (spark, tables folder), applies one operator to its whole table
with production settings and returns the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.llm import (
    byte_bpe, clustering, decontamination, exact_dedup, fill_middle, language_id, quality, sharding, simhash, source_mix,
    token_files, toxicity, vector_search,
)
from corpusmill.sources.tables import read_table

#: Weights that the sources take in turn.
MIX_WEIGHTS = [5, 2, 1]
#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder(divisor: int) -> Column:
    """The CRC-32 of the document id, written as text, modulo ``divisor``: splits off held-out documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the identical document that stays in its place."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"), MIX_WEIGHTS)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in 40 shards of near equal bytes."""
    return (sharding.balanced_shards(read_table(spark, tables_dir, "documents"), shards=40)
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}))


def write_and_read_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files and list what the files hold."""
    files = token_files.write_token_files(read_table(spark, tables_dir, "documents"),
                                          tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE ids of all documents and their way back, as digests."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def train_quality(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality model, learned from labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "quality"]).where(remainder(5) != 0)
    return quality.train(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score and whether it passes."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return (quality.score(docs, train_quality(spark, tables_dir))
            .select("doc_id", (remainder(5) == 0).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, most=2)


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding among all others."""
    return vector_search.top_partners(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def predict_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity: first by language, then overall.

    Toxic words differ by language, so toxicity is a category of its own in each
    language that has a toxic label, however few. The last category, toxicity in
    any language, builds on them.
    """
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where("toxic is not null")
    marked = docs.select("doc_id", "lang").join(labels, "doc_id")
    found = (marked.where("toxic = 1 and lang is not null").groupBy("lang").count()
             .orderBy(F.desc("count"), "lang").collect())
    names = {f"toxic_{r.lang}": (F.col("toxic") == 1) & F.col("lang").eqNullSafe(r.lang) for r in found}
    names["toxic"] = F.col("toxic") == 1
    model = toxicity.train(docs, marked.select("doc_id", *[c.alias(n) for n, c in names.items()]), list(names))
    scores = toxicity.predict(docs.select("doc_id", "text"), model)
    return scores.select("doc_id", F.element_at("toxicity", -1).alias("score"),
                         (F.element_at("toxicity", -1) >= 0.5).alias("toxic"),
                         F.map_from_arrays(F.array(*map(F.lit, names)), "toxicity").alias("categories"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    model = language_id.train(docs.where(remainder(4) != 2))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def rearrange_for_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's cut into prefix, middle and suffix, with digests of the rearranged and the restored text."""
    cut = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return (cut.withColumn("restored_sha256", F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256))
            .withColumn("output", F.sha2("output", 256)).withColumnRenamed("output", "output_sha256"))


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster of 40, its distance to the centroid, and how tight its cluster and all clusters are."""
    vectors, centroids = clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    total = F.sum("inertia").over(Window.partitionBy())  # one row per cluster
    tightness = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"),
                                 F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return vectors.join(F.broadcast(tightness), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of a benchmark item, and which items."""
    found = decontamination.contaminated_documents(
        read_table(spark, tables_dir, "documents", ["doc_id", "text"]),
        read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2("items", 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
