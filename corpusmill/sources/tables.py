"""Stage tables: schemas, scans, writes, committed batches and upserts.

A stage table is a Parquet directory. Incremental jobs never rewrite a path the
plan reads; they append numbered batch directories ``batch_id=N`` (each one a
single Spark write job, committed when its ``_SUCCESS`` marker exists) and
resolve the latest batch per URL when reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

URLS = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("error", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("format", T.StringType()),
    T.StructField("error", T.StringType()),
])

ARTICLES = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("format", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("category", T.ArrayType(T.StringType())),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("error", T.StringType()),
    T.StructField("source_text", T.StringType()),
    T.StructField("target_text", T.StringType()),
    T.StructField("source_lang", T.StringType()),
    T.StructField("target_lang", T.StringType()),
    T.StructField("alignment_info", T.MapType(T.StringType(), T.StringType())),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("translation_id", T.StringType()),
])

PAIRS = T.StructType([
    T.StructField("URL", T.StringType()),
    T.StructField("item_index", T.IntegerType()),
    T.StructField("source_text", T.StringType()),
    T.StructField("target_text", T.StringType()),
    T.StructField("source_lang", T.StringType()),
    T.StructField("target_lang", T.StringType()),
    T.StructField("quality_score", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("alignment_info", T.MapType(T.StringType(), T.StringType())),
    T.StructField("translation_id", T.StringType()),
    T.StructField("error", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one stage table; with ``columns`` only those are read from Parquet."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def conform(df: DataFrame, schema: T.StructType, extra: dict[str, str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema``: cast present columns, typed nulls for the
    rest; ``extra`` maps further columns to keep onto their output names."""
    have = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ]
    cols += [F.col(src).alias(dst) for src, dst in (extra or {}).items()]
    return df.select(*cols)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and bytes of each data file in a written table, in order of their names."""
    fs, p = _fs(spark, path)
    found = [(st.getPath().toString(), st.getLen()) for st in fs.listStatus(p)]
    return sorted((f, n) for f, n in found if not f.rsplit("/", 1)[-1].startswith(("_", ".")))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_batches(spark: SparkSession, stage_dir: str) -> list[int]:
    """Batch numbers of the committed ``batch_id=N`` directories of a stage table."""
    fs, p = _fs(spark, stage_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch_id="):
            try:
                n = int(name.split("=", 1)[1])
            except ValueError:
                continue
            if fs.exists(jvm_path(spark, f"{st.getPath().toString()}/_SUCCESS")):
                out.append(n)
    return sorted(out)


def jvm_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def write_batch(df: DataFrame, stage_dir: str, batch_id: int) -> str:
    """Commit ``df`` as batch ``batch_id``. Rewriting the same batch id replaces
    it, so replaying a batch after a failure is harmless."""
    path = f"{stage_dir.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, stage_dir: str, schema: T.StructType) -> DataFrame:
    """All committed batches of a stage table, with their ``batch_id`` column.

    Uncommitted directories (a write that died half way) are never read.
    """
    ids = committed_batches(spark, stage_dir)
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    if not ids:
        return spark.createDataFrame([], full)
    paths = [f"{stage_dir.rstrip('/')}/batch_id={i}" for i in ids]
    df = spark.read.schema(schema).option("basePath", stage_dir).parquet(*paths)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint")).select(*[f.name for f in full.fields])


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of batches matched by column name; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def latest_batch_per_url(df: DataFrame, key: str = "URL", batch_col: str = "batch_id") -> DataFrame:
    """Keep, per URL, the rows of its greatest batch (all of them), exact repeats once.

    The newest batch id per URL comes from a partially aggregated group-by and
    is applied as a semi-join on (URL, batch id): a URL that holds a large share
    of the rows spreads over its many batches instead of landing in one task.
    Exact repeats are then removed on the already co-partitioned survivors.
    """
    newest = df.groupBy(key).agg(F.max(batch_col).alias(batch_col))
    return df.join(newest, on=[key, batch_col], how="left_semi").dropDuplicates().select(*df.columns)


def write_table(df: DataFrame, path: str, skip_if_exists: bool = False) -> bool:
    """Write a whole stage table; with ``skip_if_exists`` an existing output is
    left alone and False is returned (the job is skipped)."""
    spark = df.sparkSession
    if skip_if_exists and is_committed(spark, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True
