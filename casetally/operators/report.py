"""Insight rows: headline figures joined to the winners and the peak, with captions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetally.functions import text


def insight_rows(figures: DataFrame, age_winner: DataFrame, sex_winner: DataFrame,
                 peak: DataFrame, keys: Sequence[str], peak_keys: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``figures`` with the dominant band, dominant sex and peak captions.

    ``age_winner`` has ``*keys, band, total, pct``; ``sex_winner`` has
    ``*keys, sex, total, pct``; ``peak`` has ``*peak_keys, year, total,
    prev_total, change_pct`` with at most one row per ``peak_keys``. With no
    ``peak_keys`` the single peak row is attached as a scalar subquery, so no
    join is needed. Captions are NULL where there is no winner or peak.
    """
    age = age_winner.select(*keys, F.col("band").alias("dominant_age"),
                            text.winner_caption(F.col("total"), F.col("pct")).alias("age_caption"))
    sex = sex_winner.select(*keys, F.col("sex").alias("dominant_sex"),
                            text.winner_caption(F.col("total"), F.col("pct")).alias("sex_caption"))
    caption = text.peak_caption(F.col("total"), F.col("change_pct"), F.col("prev_total"))
    out = figures.join(age, list(keys), "left").join(sex, list(keys), "left")
    if peak_keys:
        peaks = peak.select(*peak_keys, F.col("year").alias("peak_year"), caption.alias("peak_caption"))
        out = out.join(peaks, list(peak_keys), "left")
    else:
        single = peak.select(F.struct(F.col("year").alias("peak_year"),
                                      caption.alias("peak_caption")).alias("peak")).scalar()
        out = out.withColumn("peak_year", single.getField("peak_year")).withColumn(
            "peak_caption", single.getField("peak_caption"))
    return out
