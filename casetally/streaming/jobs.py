"""The streaming jobs: cleaned rows, district-by-year totals, yearly figures, uploaded files.

Each ``start_*`` function takes a streaming DataFrame (see
``common.read_deliveries``), an output folder and a checkpoint folder, and
returns the running ``StreamingQuery``; each ``current_*`` function reads the
output as it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casetally.functions import text
from casetally.operators import aggregate
from casetally.operators.clean import clean_cases
from casetally.sources import case_files
from casetally.sources.tables import COUNT, REGION, YEAR
from casetally.streaming.common import read_batches, read_version, write_batch, write_version


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# --- cleaned table ---------------------------------------------------------------------------

def start_clean_stream(rows: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Repair and rename case rows as they arrive, appending them to a Parquet table.

    The file sink commits each micro-batch's files in its own log, so after a
    restart every input row is in the table exactly once. Late rows are
    appended like any other.
    """
    writer = clean_cases(rows).writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def current_clean_table(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned table as committed by the file sink (files of unfinished batches are not listed)."""
    return spark.read.parquet(out)


# --- district-by-year totals -----------------------------------------------------------------

TOTALS = "region string, year int, n_rows bigint, total bigint"
FIGURES = "year int, n_rows bigint, total bigint, total_text string, n_regions bigint"


def _region_year_state(rows: DataFrame) -> DataFrame:
    """Running rows and totals per (district, year) in the state store; no watermark, so nothing is late."""
    return aggregate.summarize(rows, [REGION, YEAR], COUNT).select(
        F.col(REGION).alias("region"), F.col(YEAR).alias("year"), "n_rows", F.col("total").cast("bigint").alias("total"))


def start_region_year_totals(rows: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep per-district, per-year totals current while rows arrive, earlier years included.

    Spark's state holds the totals, one row per district and year; each
    micro-batch writes them all. A replayed batch writes the same again.
    """
    def publish(totals: DataFrame, batch_id: int) -> None:
        write_version(totals, f"{out}/totals", batch_id)

    writer = _region_year_state(rows.filter(F.col(REGION).isNotNull())).writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def current_region_year_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals of every (district, year) as of the newest micro-batch."""
    return read_version(spark, f"{out}/totals", TOTALS)


def start_year_kpis(rows: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep per-year rows, totals and exact district counts current while rows arrive.

    The state is kept per (year, district), which makes the distinct count
    exact; each micro-batch derives the figures of all years from it.
    """
    def publish(totals: DataFrame, batch_id: int) -> None:
        # The group without a district name only keeps its year in the table.
        named = totals.withColumn("total", F.when(F.col("region").isNotNull(), F.col("total")))
        n_rows = F.coalesce(F.sum(F.when(F.col("region").isNotNull(), F.col("n_rows"))), F.lit(0))
        write_version(aggregate.headline(named, ["year"], "total", "region", rows=n_rows), f"{out}/figures", batch_id)

    dated = rows.filter(F.col(YEAR).isNotNull())
    writer = _region_year_state(dated).writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def current_year_kpis(spark: SparkSession, out: str) -> DataFrame:
    """The figures of every year as of the newest micro-batch."""
    return read_version(spark, f"{out}/figures", FIGURES)


# --- uploaded files --------------------------------------------------------------------------

def _lines_of_new_files(lines: DataFrame) -> DataFrame:
    """The lines of files whose name no earlier micro-batch had; the state holds the names."""
    def take(name: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if not state.exists:
            state.update((True,))
            yield from parts

    return lines.groupBy("file_name").applyInPandasWithState(take, lines.schema, "taken boolean", "append", GroupStateTimeout.NoTimeout)


def start_case_files_stream(lines: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Ingest uploaded files as deliveries arrive; a file name already taken is ignored.

    Spark's state remembers the names across restarts. Each micro-batch keeps
    a new name's earliest delivery, classifies its lines as the batch ingest
    does, and appends accepted rows to the case table and rejected lines to
    the quarantine table.
    """
    def ingest(fresh: DataFrame, batch_id: int) -> None:
        classified = case_files.classify_lines(fresh.persist()).persist()
        write_batch(case_files.accepted_rows(classified), f"{out}/cases", batch_id)
        write_batch(case_files.rejected_lines(classified), f"{out}/quarantine", batch_id)
        classified.unpersist()
        fresh.unpersist()

    return _start(_lines_of_new_files(lines).writeStream.outputMode("append").foreachBatch(ingest), checkpoint, available_now)


def _table_of(spark: SparkSession, out: str, name: str, part) -> DataFrame:
    empty = spark.createDataFrame([], "file_name string, line_no int, line string, received_at timestamp")
    schema = part(case_files.classify_lines(empty)).schema
    return read_batches(spark, f"{out}/{name}", schema)


def current_case_rows(spark: SparkSession, out: str) -> DataFrame:
    """The case table: accepted rows of every file taken so far."""
    return _table_of(spark, out, "cases", case_files.accepted_rows)


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The quarantine table: rejected lines of every file taken so far."""
    return _table_of(spark, out, "quarantine", case_files.rejected_lines)
