"""Fresh output folders under the cluster's shared checkpoint directory.

Jobs that write intermediate or exported tables put them under the folder
named by ``spark.checkpoint.dir``, which a cluster points at shared storage
that survives the loss of any executor. Each call returns a new sub-folder,
so runs never overwrite each other and nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory configured for this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: point it at a shared folder")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder path under the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
