"""Cleaning: repair age labels and rename the source columns to display names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions.labels import AGE_RULES, repair_label
from casetally.sources.tables import AGE, COUNT, REGION, SEX, YEAR

# Source column -> display name, as the dashboard renames them.
DISPLAY_NAMES: dict[str, str] = {
    REGION: "Kabupaten_Kota",
    COUNT: "Jumlah_Kasus",
    AGE: "Kelompok_Umur",
    SEX: "Jenis_Kelamin",
    YEAR: "Tahun",
}


def normalize_labels(df: DataFrame, column: str = AGE,
                     rules: Sequence[tuple[str, str]] = AGE_RULES) -> DataFrame:
    """Replace ``column`` by its repaired label, keeping its position among the columns."""
    return df.withColumn(column, repair_label(F.col(column), rules))


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = DISPLAY_NAMES) -> DataFrame:
    """Rename columns by ``mapping``; names the frame lacks are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def clean_cases(df: DataFrame) -> DataFrame:
    """The cleaned case table: repaired age bands, display names, every row and column kept."""
    return rename_columns(normalize_labels(df, AGE), DISPLAY_NAMES)
