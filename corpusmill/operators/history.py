"""How stored pages change from one fetch run to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.operators.sequence import with_previous

#: Runs of one URL that one task compares.
RUNS = 1000


def run_contents(payloads: DataFrame) -> DataFrame:
    """What each fetch run stored of each URL: ``URL, batch_id, digest`` (SHA-256 of the content).

    If a run stored several contents, the one with the greatest (fetched_at, content)
    stands for it. Contents stay where they are and only their digests travel. Only
    different contents of one moment are compared byte by byte.
    """
    good = payloads.where("content is not null and (error is null or error = '')")
    narrow = good.select("URL", "batch_id", "fetched_at", F.sha2("content", 256).alias("digest"))
    hex_digits = "0123456789abcdef"
    backwards = F.translate("digest", hex_digits, hex_digits[::-1])
    last = (narrow.groupBy("URL", "batch_id")
            .agg(F.max(F.struct("fetched_at", "digest")).alias("last"),
                 F.max(F.struct("fetched_at", backwards.alias("digest"))).alias("other"))
            .select("URL", "batch_id", "last.*", F.translate("other.digest", hex_digits[::-1], hex_digits).alias("other")))
    tied = last.where("digest != other").select("URL", "batch_id", "fetched_at")
    greatest = (good.join(tied, ["URL", "batch_id", "fetched_at"], "left_semi").groupBy("URL", "batch_id")
                .agg(F.sha2(F.max("content"), 256).alias("digest")))
    return last.where("digest = other").select("URL", "batch_id", "digest").unionByName(greatest)


def content_changes(payloads: DataFrame) -> DataFrame:
    """Per URL: its ``runs``, how many ``changes`` they show, and ``changed_runs``, the runs that differ from the one before.

    Runs that stored nothing good don't count. The first run is no change; a return to
    older content is one. A URL that is polled all the time is compared in ranges of
    runs, which are joined at their edges.
    """
    runs = run_contents(payloads).withColumn("range", F.floor(F.col("batch_id") / RUNS))
    changed = F.col("digest") != F.col("prev_digest")
    return (with_previous(runs, ["URL"], "range", ["batch_id"], ["digest"])
            .groupBy("URL").agg(F.count("*").alias("runs"), F.count_if(changed).alias("changes"),
                                F.sort_array(F.collect_list(F.when(changed, F.col("batch_id")))).alias("changed_runs")))
