"""Loading the case tables and the CSV files the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Source column names of a case-count export, as the district offices send them.
REGION = "nama_kabupaten_kota"
AGE = "kelompok_umur"
SEX = "jenis_kelamin"
COUNT = "jumlah_kasus"
YEAR = "tahun"
UPLOADED = "diunggah_pada"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def read_case_counts(spark: SparkSession, root: str) -> DataFrame:
    """The case-count table under ``root``."""
    return read_table(spark, root, "case_counts")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a UTF-8, comma-separated file with a header.

    Without ``schema`` the column types are inferred from the values, which
    costs one extra pass over the file; pass a schema for large inputs. A
    missing path raises ``AnalysisException`` (PATH_NOT_FOUND) at once.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def over_case_counts(transform):
    """Turn ``transform(cases) -> DataFrame`` into a job ``(spark, root) -> DataFrame`` over ``root``'s case table."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return transform(read_case_counts(spark, root))
    job.__name__ = transform.__name__.removesuffix("_of")
    job.__doc__ = transform.__doc__
    job.__module__ = transform.__module__
    return job
