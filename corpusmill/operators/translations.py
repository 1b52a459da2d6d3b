"""A word list learned from sentence pairs by expectation-maximisation.

No pair says which word translates which. But a word's translation keeps turning up
across from it, so each round splits every target word among the source words of its
pair by what earlier rounds made likely, and counts again. The table of word pairs is
sparse: it holds only words that meet in some sentence pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.functions.text import WS


#: Word pairs that one task weighs at a time. The places of a more frequent target word are dealt to several tasks.
PER_TASK = 500_000


def _words(side: str) -> Column:
    return F.array_remove(F.split(side, f"[{WS}]+"), "")


def word_translations(texts: DataFrame, work_dir: str, rounds: int = 5, per_task: int = PER_TASK) -> DataFrame:
    """How likely each target word translates each source word it meets.

    ``texts`` holds sentence pairs as ``source`` and ``target``. Repeated pairs count once;
    pairs with equal texts, a null text or a side without words are left out. Returns
    ``source_word, target_word, probability``; for each source word the probabilities add
    up to 1. Each round is written under ``work_dir``, so a lost executor repeats one at most.

    A round moves each target word once, with the list of source words across from it, to the
    task that also gets its probabilities. The far more numerous word pairs are only made there.
    """
    spark = texts.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.parquet(f"{work_dir}/{name}")

    pairs = kept(texts.where("source != target").select("source", "target").distinct()
                 .select(F.monotonically_increasing_id().alias("pair"), _words("source").alias("sources"),
                         _words("target").alias("targets")), "pairs")
    places = pairs.select("pair", "sources", F.posexplode("targets").alias("place", "target"))
    sizes = kept(places.groupBy("target").agg(F.sum(F.size("sources")).alias("size")), "sizes")
    tasks = (sizes.agg(F.sum("size")).first()[0] or 0) // per_task + 1
    # There are fewer of these words than tasks.
    frequent = F.broadcast(sizes.where(F.col("size") > per_task)
                           .select("target", F.ceil(F.col("size") / per_task).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    met = places.join(frequent, "target", "left").withColumn("part", F.pmod(F.xxhash64("pair"), parts)).drop("parts")
    likely = None
    for i in range(rounds):
        rows = met.withColumn("probability", F.lit(1.0 if likely is None else None).cast("double"))
        if likely is not None:
            rows = rows.unionByName(likely.join(frequent, "target", "left").select(
                "target", F.array("source").alias("sources"), "probability",
                F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")), allowMissingColumns=True)
        words = (rows.repartition(tasks, "target", "part")
                 .select("target", "part", "pair", "place", "probability", F.explode("sources").alias("source")))
        if likely is not None:
            known = F.max("probability").over(Window.partitionBy("target", "part", "source"))
            words = words.withColumn("probability", known).where(F.col("pair").isNotNull())
        share = F.col("probability") / F.sum("probability").over(Window.partitionBy("target", "part", "pair", "place"))
        counts = kept(words.withColumn("share", share).groupBy("source", "target").agg(F.sum("share").alias("count")), f"round-{i}")
        totals = counts.groupBy("source").agg(F.sum("count").alias("total"))
        likely = counts.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("probability"))
    return likely.select(F.col("source").alias("source_word"), F.col("target").alias("target_word"), "probability")
