"""Fetch monitoring as a stream: attempts, failures and bytes per host and hour.

The attempt log is read as a file stream; state (one row per host and hour)
lives in the query's checkpoint, so a restart neither loses nor double counts
rows. No watermark is set by default because late rows, days behind their run,
must still count in their own hour; the state stays small (hosts x hours).
Each micro-batch's updated rows go to their own ``epoch=N`` folder (a replayed
epoch overwrites itself); readers take the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("URL", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("elapsed_ms", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("n_bytes", T.LongType()),
])


def hourly_counts(attempts: DataFrame, window: str = "1 hour") -> DataFrame:
    """Per (window start, host): attempts, failures (no 2xx status) and bytes."""
    ok = F.col("http_status").between(200, 299)
    return (attempts.groupBy(F.window("started_at", window).alias("w"), "host").agg(
        F.count("*").alias("attempts"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failures"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    ).select(F.col("w.start").alias("window_start"), "host", "attempts", "failures", "bytes"))


def run_hourly_monitor(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       watermark: str | None = None) -> None:
    """Consume every file currently in ``source_dir`` and stop (``availableNow``)."""
    reader = spark.readStream.schema(ATTEMPTS).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir)
    if watermark:
        src = src.withWatermark("started_at", watermark)
    counts = hourly_counts(src)

    def commit(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")

    q = (counts.writeStream.outputMode("update").foreachBatch(commit)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    q.awaitTermination()


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """The monitor's current result: the newest row per (window_start, host)."""
    rows = spark.read.parquet(out_dir)
    newest = rows.groupBy("window_start", "host").agg(F.max("epoch").alias("epoch"))
    return (rows.join(newest, on=["window_start", "host", "epoch"])
            .select("window_start", "host", "attempts", "failures", "bytes"))
