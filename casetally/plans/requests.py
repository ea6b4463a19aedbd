"""Answer every submitted dashboard selection in one job.

A request names a year (NULL means the latest year of the whole table) and a
list of district names. Two reductions keep the work independent of how many
rows and how many requests there are:

* The facts are first reduced to totals per (year, district[, label or sex])
  in one grouping-sets pass; that table is bounded by the number of years,
  districts and labels, not by the number of rows.
* Requests asking for the same year and the same set of districts (about half
  of them ask for every district) share one *selection*. Each distinct
  selection is exploded into its districts, joined to those totals and summed
  once; the answers are then attached to every request holding it.

Spark's adaptive execution turns the joins into broadcasts when the measured
sides are small and keeps sort-merge joins (splitting skewed partitions, such
as the one selection most requests share) otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions import text
from casetally.functions.labels import repair_label
from casetally.operators import aggregate, rank, slicing
from casetally.plans.yearly import named
from casetally.sources.tables import AGE, COUNT, REGION, SEX, YEAR, read_case_counts, read_table


def selections(requests: DataFrame, latest: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per request: its year or else ``latest``, and the distinct non-NULL names in selection order (plus ``keep`` columns)."""
    listed = F.coalesce(F.col("kota_pilih"), F.array().cast("array<string>"))
    names = F.array_distinct(F.filter(listed, lambda name: name.isNotNull()))
    return requests.select("request_id", F.coalesce(F.col("tahun"), latest).alias("year"),
                           names.alias("names"), "format_pilih", *keep)


def selection_id(year: Column, names: Column) -> Column:
    """Identifier of a selection: a SHA-256 of its year and its sorted distinct names."""
    return F.sha2(F.to_json(F.struct(year.alias("y"), F.array_sort(names).alias("n"))), 256)


@dataclass
class RequestFacts:
    """Requests prepared once, their distinct selections, and the totals every answer is built from."""

    selected: DataFrame     # request_id, year, names, format_pilih, selection
    picks: DataFrame        # selection, year, region: one row per district of each distinct selection
    by_region: DataFrame    # year, region, n_rows, total   (every year, NULL year included)
    by_band: DataFrame | None   # year, region, band, total (repaired bands); None without breakdowns
    by_sex: DataFrame | None    # year, region, sex, total; None without breakdowns

    @classmethod
    def build(cls, requests: DataFrame, cases: DataFrame, breakdowns: bool = True) -> "RequestFacts":
        """Prepare the requests and the totals; both are checkpointed, so the cases are read once per job.

        Without ``breakdowns`` only the per-(year, district) totals are computed
        (enough for headline figures and trends) and the band and sex frames are None.
        """
        # Rows without a district count towards the latest year, so they are left out only afterwards.
        parts = aggregate.facet_totals(cases, [YEAR, REGION], [AGE, SEX] if breakdowns else [], COUNT)
        prepared = selections(requests, parts[None].select(F.max(YEAR)).scalar())
        parts = {facet: named(totals) for facet, totals in parts.items()}
        selected = prepared.withColumn("selection", selection_id(F.col("year"), F.col("names"))).checkpoint(
            eager=True)
        distinct = selected.select("selection", "year", "names").dropDuplicates(["selection"])
        picks = distinct.select("selection", "year", F.explode("names").alias("region"))
        keys = [F.col(YEAR).alias("year"), F.col(REGION).alias("region")]
        by_region = parts[None].select(*keys, "n_rows", "total")
        if breakdowns:
            bands = parts[AGE].withColumn("band", repair_label(F.col(AGE)))
            by_band = bands.groupBy(*keys, "band").agg(F.sum("total").alias("total"))
            by_sex = parts[SEX].select(*keys, F.col(SEX).alias("sex"), "total")
        else:
            by_band = by_sex = None
        return cls(selected, picks, by_region, by_band, by_sex)

    @property
    def sums(self) -> DataFrame:
        """Per selection whose slice has rows: ``n_rows``, ``total``, ``n_regions``."""
        return self.picks.join(self.by_region, ["year", "region"]).groupBy("selection").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"), F.count(F.lit(1)).alias("n_regions"))

    def universe_size(self) -> Column:
        """Number of distinct non-NULL district names of the whole table, as a scalar subquery."""
        return self.by_region.select(F.count_distinct("region")).scalar()

    def per_request(self, per_selection: DataFrame) -> DataFrame:
        """Attach per-selection rows to every request holding that selection."""
        return self.selected.select("request_id", "selection").join(per_selection, "selection").drop("selection")


def region_labels_of(selected: DataFrame, universe_size) -> DataFrame:
    """Per request: the number of distinct names selected and the label describing them."""
    names = F.col("names")
    return selected.select("request_id", F.size(names).cast("int").alias("n_selected"),
                           aggregate.members_label(names, universe_size).alias("label"))


def kpis_of(facts: RequestFacts) -> DataFrame:
    """Per request: year used, rows, total cases, districts with rows, and the district label."""
    return _kpis_with_selection(facts).drop("selection")


def _kpis_with_selection(facts: RequestFacts) -> DataFrame:
    label = aggregate.members_label(F.col("names"), facts.universe_size()).alias("region_label")
    out = facts.selected.select("request_id", "year", "selection", label).join(facts.sums, "selection", "left")
    return out.select("selection", "request_id", "year",
                      F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                      F.coalesce("n_regions", F.lit(0)).cast("bigint").alias("n_regions"),
                      "region_label")


def _selection_age_breakdowns(facts: RequestFacts) -> DataFrame:
    hits = facts.picks.join(facts.by_band, ["year", "region"])
    totals = hits.groupBy("selection", "band").agg(F.sum("total").alias("total"))
    shared = rank.share_of_total(totals, ["selection"])
    return rank.with_display_position(shared, ["selection"]).select("selection", "band", "position", "total", "pct")


def _selection_sex_breakdowns(facts: RequestFacts) -> DataFrame:
    hits = facts.picks.join(facts.by_sex, ["year", "region"])
    totals = hits.groupBy("selection", "sex").agg(F.sum("total").alias("total"))
    return rank.share_of_total(totals, ["selection"]).select("selection", "sex", "total", "pct")


def _selection_trends(facts: RequestFacts) -> DataFrame:
    names = facts.picks.select("selection", "region")
    series = facts.by_region.select(F.col("year").alias("any_year"), "region", "total")
    totals = names.join(series, "region").groupBy("selection", F.col("any_year").alias("year")).agg(
        F.sum("total").alias("total"))
    return totals.join(facts.sums.select("selection"), "selection", "left_semi")


def age_breakdowns_of(facts: RequestFacts) -> DataFrame:
    """Per request with rows: total per band in display order, with its share of the slice."""
    return facts.per_request(_selection_age_breakdowns(facts))


def sex_breakdowns_of(facts: RequestFacts) -> DataFrame:
    """Per request with rows: total per sex value exactly as stored, with its share of the slice."""
    return facts.per_request(_selection_sex_breakdowns(facts))


def trends_of(facts: RequestFacts) -> DataFrame:
    """Per request with rows: total per year over its districts; the selected year does not filter."""
    return facts.per_request(_selection_trends(facts))


def _selection_insights(facts: RequestFacts) -> DataFrame:
    age = rank.dominant_band(_selection_age_breakdowns(facts), ["selection"]).select(
        "selection", F.col("band").alias("dominant_age"), F.col("total").alias("age_total"),
        F.col("pct").alias("age_pct"))
    sex = rank.dominant_value(_selection_sex_breakdowns(facts), ["selection"], "sex").select(
        "selection", F.col("sex").alias("dominant_sex"), F.col("total").alias("sex_total"),
        F.col("pct").alias("sex_pct"))
    peak = rank.peak_period(_selection_trends(facts), "year", ["selection"]).select(
        "selection", F.col("year").alias("peak_year"), F.col("total").alias("peak_total"),
        "prev_year", "prev_total", "change_pct")
    return facts.sums.select("selection").join(age, "selection", "left").join(sex, "selection", "left").join(
        peak, "selection", "left")


def insights_of(facts: RequestFacts) -> DataFrame:
    """Per request with rows: dominant band and sex with totals and shares, and the peak year."""
    return facts.per_request(_selection_insights(facts)).select(
        "request_id", "dominant_age", "age_total", "age_pct", "dominant_sex", "sex_total", "sex_pct",
        "peak_year", "peak_total", "prev_year", "prev_total", "change_pct")


def answers_of(facts: RequestFacts) -> DataFrame:
    """Per request: headline figures, district label and the three captions the dashboard shows."""
    insight = _selection_insights(facts)
    captions = insight.select(
        "selection", "dominant_age",
        text.winner_caption(F.col("age_total"), F.col("age_pct")).alias("age_caption"),
        "dominant_sex",
        text.winner_caption(F.col("sex_total"), F.col("sex_pct")).alias("sex_caption"),
        "peak_year",
        text.peak_caption(F.col("peak_total"), F.col("change_pct"), F.col("prev_total")).alias("peak_caption"))
    out = _kpis_with_selection(facts).join(captions, "selection", "left")
    return out.select("request_id", "year", "n_rows", "total", "n_regions", "region_label", "dominant_age",
                      "age_caption", "dominant_sex", "sex_caption", "peak_year", "peak_caption")


def _facts(spark: SparkSession, root: str, breakdowns: bool = True) -> RequestFacts:
    return RequestFacts.build(read_table(spark, root, "dashboard_requests"), read_case_counts(spark, root), breakdowns)


def request_region_labels(spark: SparkSession, root: str) -> DataFrame:
    """Describe each request's district selection: all, up to three names, or three and a count."""
    cases = read_case_counts(spark, root)
    selected = selections(read_table(spark, root, "dashboard_requests"), slicing.latest_value(cases, YEAR))
    return region_labels_of(selected, cases.select(F.count_distinct(REGION)).scalar())


def request_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures of every request's slice."""
    return kpis_of(_facts(spark, root, breakdowns=False))


def request_age_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Band totals and shares of every non-empty request slice, in display order."""
    return age_breakdowns_of(_facts(spark, root))


def request_sex_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Sex totals and shares of every non-empty request slice."""
    return sex_breakdowns_of(_facts(spark, root))


def request_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals over each non-empty request's districts."""
    return trends_of(_facts(spark, root, breakdowns=False))


def request_insights(spark: SparkSession, root: str) -> DataFrame:
    """Dominant band, dominant sex and peak year of every non-empty request."""
    return insights_of(_facts(spark, root))


def answer_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request answered in one job: figures, label and captions."""
    return answers_of(_facts(spark, root))


def session_summary_of(requests: DataFrame, cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Per browser session: requests, first and last request time, requests for every district of the reference list,
    distinct years used (a NULL year counts as the latest), and the most used download format
    (ties to the alphabetically first)."""
    selected = selections(requests, slicing.latest_value(cases, YEAR), keep=("session_id", "requested_at"))
    universe = districts.select(F.collect_set(REGION)).scalar()
    every = F.when(F.size(F.array_except(universe, "names")) == 0, F.lit(1)).otherwise(F.lit(0))
    sessions = selected.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("requested_at").alias("first_request"),
        F.max("requested_at").alias("last_request"),
        F.sum(every).cast("bigint").alias("n_all_districts"),
        F.count_distinct("year").alias("n_years"))
    formats = selected.groupBy("session_id", "format_pilih").agg(F.count(F.lit(1)).alias("uses"))
    top = rank.dominant(formats.withColumnRenamed("uses", "total"), ["session_id"], [F.col("format_pilih").asc()])
    return sessions.join(top.select("session_id", F.col("format_pilih").alias("top_format")), "session_id", "left")


def request_session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per browser session: how many selections it submitted, when, how broad, and in which format."""
    return session_summary_of(read_table(spark, root, "dashboard_requests"), read_case_counts(spark, root),
                              read_table(spark, root, "districts"))
