"""Where jobs put the tables they write between steps.

Jobs that commit batches, checkpoint crawl levels or keep stream state write
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never a
machine-local one. Only a local-mode session without that setting gets a fresh
private folder, so that tests and laptops work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder set through
    ``SparkContext.setCheckpointDir``). When neither is set and the session runs
    in local mode, a new private folder is made and registered; on a cluster an
    unset folder is an error, since executors need storage they all share.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="corpusmill-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
