"""Distributed CSV and JSON Lines exports of case slices, and reading them back.

Every export is a folder of part files written in parallel by the executors;
nothing is collected to the driver. CSV parts are UTF-8 with a byte-order
mark and a header, so each part opens correctly in a spreadsheet on its own.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BOM = "\ufeff"
# ISO-8601 with microseconds and the zone offset ('Z' in UTC), so timestamps survive a round trip.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',             # a quote inside a quoted value is doubled
    "nullValue": "",           # NULL is an empty field
    "emptyValue": '""',        # empty text is an empty quoted field
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def _with_bom(df: DataFrame) -> DataFrame:
    """Prefix the first column name with U+FEFF, so every part's header starts with a byte-order mark."""
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def export_csv(df: DataFrame, path: str, bom: bool = True, partition_by: list[str] | None = None, compression: str = "none") -> None:
    """Write ``df`` as a folder of CSV files with a header (and a BOM); fails if ``path`` exists."""
    out = _with_bom(df) if bom and not partition_by else df
    if bom and partition_by:
        first = next(c for c in df.columns if c not in partition_by)
        out = df.withColumnRenamed(first, BOM + first)
    writer = out.write.mode("errorifexists").options(**_CSV_OPTIONS).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def export_json(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "none") -> None:
    """Write ``df`` as JSON Lines: every column a key, NULL as null, non-ASCII text unescaped."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false").option(
        "timestampFormat", TIMESTAMP_FORMAT).option("encoding", "UTF-8").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType, recursive: bool = False) -> DataFrame:
    """Read CSV parts written by ``export_csv`` with the table's types (empty text comes back NULL).

    ``recursive`` reads every part below ``path`` without turning folder names into columns.
    """
    opts = {k: v for k, v in _CSV_OPTIONS.items() if k not in ("emptyValue",)}
    reader = spark.read.schema(schema).options(**opts).option("multiLine", "true")
    return reader.option("recursiveFileLookup", str(recursive).lower()).csv(path)


def read_json_export(spark: SparkSession, path: str, schema: StructType, recursive: bool = False) -> DataFrame:
    """Read JSON Lines parts written by ``export_json`` with the table's types."""
    reader = spark.read.schema(schema).option("timestampFormat", TIMESTAMP_FORMAT)
    return reader.option("recursiveFileLookup", str(recursive).lower()).json(path)


def name_partition_folders(spark: SparkSession, path: str, column: str) -> list[str]:
    """Rename the ``column=value`` folders a partitioned write made under ``path`` to ``value``.

    Only folders of that write are touched; the rename is a metadata operation
    on the file system. Returns the new folder names.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    base = hadoop_path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    named = []
    prefix = column + "="
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            value = unquote(name[len(prefix):])
            if not fs.rename(status.getPath(), hadoop_path(base, value)):
                raise OSError(f"could not rename {name} to {value} under {path}")
            named.append(value)
    return named


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of the ``column=value`` folders directly under ``path``."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = column + "="
    return [unquote(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(base)
            if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def folder_of_file() -> "F.Column":
    """Name of the folder holding the file a row was read from."""
    return F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1)
