"""Ingest uploaded case files: typed rows to the case table, malformed lines to a quarantine table.

Both tables come from one pass: every line is classified once and written in
a single job, partitioned into a ``cases`` and a ``quarantine`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.sinks.exports import name_partition_folders
from casetally.sources import case_files
from casetally.sources.tables import COUNT, REGION, UPLOADED, YEAR, read_case_counts, read_table
from casetally.sources.workspace import fresh_folder


def write_ingest(lines: DataFrame, path: str, rename_folders: bool = True) -> tuple[str, str]:
    """Classify the raw lines and write both outputs under ``path``; return (cases, quarantine) paths.

    The partitioned write makes ``table=cases`` and ``table=quarantine``;
    they are renamed to ``cases`` and ``quarantine`` unless ``rename_folders``
    is false (on object stores, where a rename copies the files).
    """
    classified = case_files.classify_lines(lines)
    table = F.when(F.col("reason").isNull(), F.lit("cases")).otherwise(F.lit("quarantine"))
    classified.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(path)
    if not rename_folders:
        return f"{path}/table=cases", f"{path}/table=quarantine"
    name_partition_folders(lines.sparkSession, path, "table")
    return f"{path}/cases", f"{path}/quarantine"


def _read_output(spark: SparkSession, folder: str, schema) -> DataFrame:
    """A written output folder; an output that received no rows reads as empty."""
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(folder)
    if not where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def ingest(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Run the ingest into ``path`` and return the (case rows, quarantined lines) tables as written."""
    cases_path, quarantine_path = write_ingest(lines, path)
    stored = case_files.classify_lines(lines.limit(0)).schema
    cases = case_files.accepted_rows(_read_output(spark, cases_path, stored))
    quarantine = case_files.rejected_lines(_read_output(spark, quarantine_path, stored))
    return cases, quarantine


def ingest_case_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the uploaded files under ``root``; return the accepted case rows as written."""
    return ingest(spark, read_table(spark, root, "case_files"), out or fresh_folder(spark, "ingest"))[0]


def case_file_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the uploaded files under ``root``; return the quarantined lines as written."""
    return ingest(spark, read_table(spark, root, "case_files"), out or fresh_folder(spark, "ingest"))[1]


def merge_uploads(cases: DataFrame, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Bring uploaded files into the case table; return (merged cases, uploaded rows without an id) as written.

    Each id keeps one row, whole: the one uploaded last, where a file's rows count as uploaded when the file first
    arrived and a row without an upload time as the oldest. Between equals the case table's row stays, then the first
    file name and line win. Rows of the case table without an id are dropped; uploaded ones can't be matched and are
    set aside under ``path/quarantine``.
    """
    spark = cases.sparkSession
    # Written before it is filtered: a filter on the reason would make Spark parse each line several times over.
    classified = case_files.classify_lines(lines)
    classified.write.mode("errorifexists").parquet(f"{path}/lines")
    accepted = spark.read.schema(classified.schema).parquet(f"{path}/lines").filter(F.col("reason").isNull()).drop("reason", "line")
    unmatched = accepted.filter(F.col("id").isNull())
    unmatched.write.mode("errorifexists").parquet(f"{path}/quarantine")

    uploads = accepted.withColumnRenamed("received_at", UPLOADED)
    shared = [(F.col(f.name) if f.name in uploads.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in cases.schema]
    candidates = cases.withColumns({"_file": F.lit(None).cast("string"), "_line": F.lit(None).cast("int")}).unionByName(
        uploads.select(*shared, F.col("file_name").alias("_file"), F.col("line_no").cast("int").alias("_line")))
    candidates = candidates.filter(F.col("id").isNotNull())
    # Most ids have one candidate, which passes as it is. Only the others are compared; the hash join needs no sorted rows.
    contested = candidates.groupBy("id").agg(F.count(F.lit(1)).alias("_candidates")).filter("_candidates > 1")
    candidates = candidates.join(contested.hint("shuffle_hash"), "id", "left")
    age = F.coalesce(-F.unix_micros(UPLOADED), F.lit((1 << 63) - 1))
    # NULL sorts first, so a row of the case table goes before those of files. An id repeated many times is one row
    # per task before the shuffle.
    winner = F.min_by(F.struct(*cases.columns), F.struct(age, "_file", "_line"))
    several = candidates.filter(F.col("_candidates").isNotNull()).groupBy(F.col("id").alias("_id")).agg(winner.alias("row"))
    merged = candidates.filter(F.col("_candidates").isNull()).select(*cases.columns).unionByName(several.select("row.*"))
    merged.write.mode("errorifexists").parquet(f"{path}/cases")
    return (spark.read.schema(cases.schema).parquet(f"{path}/cases"),
            spark.read.schema(unmatched.schema).parquet(f"{path}/quarantine"))


def merge_uploads_into_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the uploaded files into the case table, one row per id; return the merged table as written."""
    return merge_uploads(read_case_counts(spark, root), read_table(spark, root, "case_files"),
                         out or fresh_folder(spark, "merge-uploads"))[0]


def merge_effect(cases: DataFrame, merged: DataFrame) -> DataFrame:
    """Per district name and year as stored (NULL is one of them): why the total changed from ``cases`` to ``merged``.

    ``repeats`` is what repeated rows had added, ``added`` comes from ids that ``cases`` lacks, and ``revised`` is the net
    effect of newer versions, so that a case moved elsewhere lowers one total and raises another. Rows of ``cases``
    with the same id must be copies.
    """
    keys = [F.col(REGION).alias("region"), F.col(YEAR).alias("year")]
    count = F.coalesce(F.col(COUNT), F.lit(0)).cast("long")
    once = cases.groupBy("id", *keys, count.alias("cases")).agg(F.count(F.lit(1)).alias("copies"))
    known = cases.select("id").distinct().withColumn("_known", F.lit(True))
    new = merged.select("id", *keys, count.alias("cases")).join(known, "id", "left")
    none = F.lit(0).cast("long")
    parts = once.select("region", "year", (F.col("cases") * F.col("copies")).alias("old"), F.col("cases").alias("old_once"),
                        none.alias("kept"), none.alias("added")).unionByName(
        new.select("region", "year", none.alias("old"), none.alias("old_once"),
                   F.when(F.col("_known"), F.col("cases")).otherwise(none).alias("kept"),
                   F.when(F.col("_known").isNull(), F.col("cases")).otherwise(none).alias("added")))
    sums = parts.groupBy("region", "year").agg(*[F.sum(c).alias(c) for c in ("old", "old_once", "kept", "added")])
    return sums.select("region", "year", F.col("old").alias("old_total"), (F.col("old") - F.col("old_once")).alias("repeats"), "added",
                       (F.col("kept") - F.col("old_once")).alias("revised"), (F.col("kept") + F.col("added")).alias("new_total"))


def merge_effect_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    """Merge the uploads and explain each district's changed totals: repeats removed, cases added, cases revised."""
    return merge_effect(read_case_counts(spark, root), merge_uploads_into_cases(spark, root))
