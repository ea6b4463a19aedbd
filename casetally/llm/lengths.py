"""How many tokens a corpus holds under every context limit, from one exact histogram.

Documents are counted by encoded length. Sums from the longest length down then answer, for each
limit, how many documents exceed it and how many tokens truncation keeps, without another pass over
the texts; running counts give the quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casetally.llm.batches import settled

#: Lengths summed in one window partition; the sums of whole blocks are few and are added afterwards.
BLOCK = 4096


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length: ``n_tokens``, ``n_docs``. Null lengths are left out."""
    return (lengths.where(F.col(length).isNotNull()).groupBy(F.col(length).cast("long").alias("n_tokens"))
            .agg(F.count(F.lit(1)).alias("n_docs")))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """Totals for every context limit that is some document's length.

    Per row of the histogram, taken as a limit: ``docs_within`` and ``share_within`` (documents that fit; the
    limit is that quantile of the lengths), ``docs_longer``, ``total_tokens`` (all), ``tokens_truncated_to``
    (what is left when every document is cut at the limit) and ``tokens_lost``. For a limit between two
    lengths, ``docs_within`` is that of the next lower row. An empty histogram gives no row.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = settled(histogram.withColumn("_block", block).withColumn("_tokens", F.col("n_tokens") * F.col("n_docs")))
    down = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    above = rows.groupBy("_block").agg(F.sum("n_docs").alias("_docs"), F.sum("_tokens").alias("_sum"))
    above = above.select("_block", F.coalesce(F.sum("_docs").over(down), F.lit(0)).alias("_docs_above"),
                         F.coalesce(F.sum("_sum").over(down), F.lit(0)).alias("_tokens_above"))
    all_docs, all_tokens = (F.lit(total) for total in rows.agg(F.sum("n_docs"), F.sum("_tokens")).first())
    inside = Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("n_docs").over(inside), F.lit(0)) + F.col("_docs_above")
    longer_tokens = F.coalesce(F.sum("_tokens").over(inside), F.lit(0)) + F.col("_tokens_above")
    return (rows.join(above, "_block").withColumn("docs_longer", longer).withColumn("_longer_tokens", longer_tokens)
            .select("n_tokens", "n_docs", (all_docs - F.col("docs_longer")).alias("docs_within"),
                    (1 - F.col("docs_longer") / all_docs).alias("share_within"), "docs_longer", all_tokens.cast("long").alias("total_tokens"),
                    (all_tokens - F.col("_longer_tokens") + F.col("n_tokens") * F.col("docs_longer"))
                    .alias("tokens_truncated_to"),
                    (F.col("_longer_tokens") - F.col("n_tokens") * F.col("docs_longer")).alias("tokens_lost")))
