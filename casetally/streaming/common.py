"""Stream sources and the per-batch output folders shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH = "batch_id"


def read_deliveries(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 100) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch under ``root``."""
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing what an earlier attempt of the same batch wrote."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All micro-batch outputs under ``root``."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(root)


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write a whole table as of a micro-batch; two folders take turns, so that readers always find a finished one."""
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{root.rstrip('/')}/version_{batch_id % 2}")


def read_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest table written by ``write_version``, with its ``schema`` as DDL text; empty before the first."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(f"{schema}, {BATCH} bigint").option("recursiveFileLookup", "true").parquet(root)
    return versions.filter(F.col(BATCH) == versions.select(F.max(BATCH)).scalar()).drop(BATCH)
