"""A case table fit for totals, and what is published from it.

The stored table repeats rows and spells districts, age bands and sex values
in many ways. Here each case counts once, under the district it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casetally.functions.labels import AGE_ORDER, repair_label
from casetally.functions.names import name_key
from casetally.operators.clean import DISPLAY_NAMES, rename_columns
from casetally.sources.tables import AGE, COUNT, REGION, SEX, YEAR, read_case_counts, read_table
from casetally.sources.workspace import fresh_folder

CODE = "kode_kabupaten_kota"
DISTRICT_COLUMNS = (CODE, REGION, "kode_provinsi", "nama_provinsi")
# Further ways of writing the open-ended band, which the dashboard's repair rules leave as they are.
OPEN_BAND_ALIASES = ("≥ 50", "50+")
SEXES = {"L": "LAKI-LAKI", "LAKI-LAKI": "LAKI-LAKI", "P": "PEREMPUAN", "PEREMPUAN": "PEREMPUAN"}
WHITE_SPACE = " \t\n\r\f\u000b\u00a0"
ALL, UNKNOWN = "ALL", "UNKNOWN"


def known_band(label: Column) -> Column:
    """The age band that a stored label means, NULL if it is none of the six."""
    band = repair_label(label)
    return F.when(band.isin(*AGE_ORDER), band).when(band.isin(*OPEN_BAND_ALIASES), F.lit(AGE_ORDER[-1]))


def known_sex(value: Column) -> Column:
    """The sex that a stored value means, whatever its case and outer white space; else NULL."""
    meanings = F.create_map(*[F.lit(x) for pair in SEXES.items() for x in pair])
    return meanings[F.upper(F.btrim(value, F.lit(WHITE_SPACE)))]


def with_district(rows: DataFrame, districts: DataFrame) -> DataFrame:
    """Add ``_district``, the entry of the district list that a row belongs to: by its name, else by its code, else NULL."""
    entry = F.min(F.struct(*DISTRICT_COLUMNS))
    by_name = districts.groupBy(name_key(F.col(REGION)).alias("_key")).agg(entry.alias("_by_name"))
    by_code = districts.groupBy(F.col(CODE).alias("_code")).agg(entry.alias("_by_code"))
    joined = rows.join(by_name, name_key(rows[REGION]) == F.col("_key"), "left").join(by_code, rows[CODE] == F.col("_code"), "left")
    return joined.select(*rows.columns, F.coalesce("_by_name", "_by_code").alias("_district"))


def corrected_cases(cases: DataFrame, districts: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write and return the corrected cases and those set aside with a ``reason``.

    Rows with the same id must be copies of each other; they give one case. A case without a district, a year or a
    count, or with a negative count, keeps its stored columns under ``table=quarantine``; the others are written under
    ``table=cases`` with the district's names and codes, one of the six age bands and one of the two sex values (NULL if
    the stored one means none of them). One pass writes both.
    """
    spark = cases.sparkSession
    reason = (F.when(F.col("_district").isNull(), "no_district").when(F.col(YEAR).isNull(), "no_year")
              .when(F.col(COUNT).isNull(), "no_count").when(F.col(COUNT) < 0, "negative_count"))
    judged = with_district(cases.distinct(), districts).withColumn("reason", reason)
    canonical = {c: F.col("_district")[c] for c in DISTRICT_COLUMNS} | {AGE: known_band(F.col(AGE)), SEX: known_sex(F.col(SEX))}
    usable = F.col("reason").isNull()
    columns = [F.when(usable, canonical[c]).otherwise(F.col(c)).alias(c) if c in canonical else F.col(c) for c in cases.columns]
    written = judged.select(*columns, "reason", F.when(usable, "cases").otherwise("quarantine").alias("table"))
    written.write.mode("errorifexists").partitionBy("table").parquet(path)
    stored = spark.read.schema(written.schema).parquet(path)
    return (rename_columns(stored.where("table = 'cases'").select(*cases.columns), DISPLAY_NAMES),
            stored.where("table = 'quarantine'").drop("table"))


def corrected_case_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the corrected case table and its quarantine; return the corrected cases as written."""
    return corrected_cases(read_case_counts(spark, root), read_table(spark, root, "districts"),
                           out or fresh_folder(spark, "corrected-cases"))[0]


def corrected_totals(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Total of the corrected cases per ``year``, ``region`` and ``band`` (NULL if unknown), where there are any.

    Stored spellings are added up first, so that each is looked up once and not in every row.
    """
    once = cases.where(F.col(YEAR).isNotNull() & (F.col(COUNT) >= 0)).select("id", YEAR, REGION, CODE, AGE, COUNT).distinct()
    stored = once.groupBy(YEAR, REGION, CODE, AGE).agg(F.sum(COUNT).alias("total"))
    return with_district(stored, districts).where(F.col("_district").isNotNull()).groupBy(
        F.col(YEAR).alias("year"), F.col("_district")[REGION].alias("region"), known_band(F.col(AGE)).alias("band")).agg(
        F.sum("total").alias("total"))


def hide_small_totals(cells: DataFrame, limit: int) -> DataFrame:
    """Replace totals from 1 to ``limit`` by NULL, and as many others as keep them from being worked out.

    ``cells`` hold, for each year, every region and band with their ``ALL`` rows. A hidden total follows from the shown
    ones exactly if it is the only link between two parts of the graph that joins each hidden cell's region to its band.
    So a region with one hidden total hides its next larger one too, and two regions hide every band that has hidden
    totals anywhere: then each band and region hangs together in at least two ways. That hides at most one further
    total for each small one, and 16.
    """
    region, band = Window.partitionBy("year", "region"), Window.partitionBy("year", "band")
    small = F.col("total").between(1, limit)
    larger = F.when(F.col("total") > limit, F.col("total"))
    # A region's only small total is never its ALL row, so another band of it is above the limit.
    first = cells.withColumns({
        "_small": F.sum(small.cast("int")).over(region),
        "_place": F.row_number().over(region.orderBy(larger.asc_nulls_last(), "band"))})
    hidden = first.withColumn("_hidden", small | (F.col("_small") == 1) & (F.col("_place") == 1))
    used = hidden.withColumn("_used", F.max("_hidden").over(band))
    # The two regions: those that lose least, and never a region whose zeros would have to stand in if others will do.
    costs = used.withColumns({
        "_zeros": F.sum((F.col("_used") & (F.col("total") == 0)).cast("int")).over(region),
        "_shown": F.sum((F.col("_used") & ~F.col("_hidden")).cast("int")).over(region)})
    order = Window.partitionBy("year").orderBy((F.col("region") == ALL).cast("int"), "_zeros", "_shown", "region")
    joining = costs.withColumn("_joins", F.dense_rank().over(order) <= 2)
    hide = F.col("_hidden") | F.col("_joins") & F.col("_used")
    return joining.select("year", "region", "band", F.when(~hide, F.col("total")).alias("total"))


def publishable_totals(cases: DataFrame, districts: DataFrame, limit: int = 4) -> DataFrame:
    """Totals per year, region and age band, with ``ALL`` rows, in which no total from 1 to ``limit`` can be found out."""
    totals = corrected_totals(cases, districts).withColumn("band", F.coalesce("band", F.lit(UNKNOWN))).checkpoint()
    sets = [["year"], ["year", "region"], ["year", "band"], ["year", "region", "band"]]
    summed = totals.groupingSets(sets, "year", "region", "band").agg(F.sum("total").alias("total")).select(
        "year", F.coalesce("region", F.lit(ALL)).alias("region"), F.coalesce("band", F.lit(ALL)).alias("band"), "total")
    regions = districts.select(F.col(REGION).alias("region")).distinct().unionByName(
        cases.sparkSession.range(1).select(F.lit(ALL).alias("region")))
    years = totals.select(F.collect_set("year")).scalar()
    bands = F.array(*map(F.lit, (*AGE_ORDER, UNKNOWN, ALL)))
    cells = regions.select("region", F.explode(years).alias("year")).select("year", "region", F.explode(bands).alias("band"))
    filled = cells.join(summed, ["year", "region", "band"], "left").withColumn("total", F.coalesce("total", F.lit(0)))
    return hide_small_totals(filled, limit)


def publishable_case_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per district, year and age band for open publication, small ones hidden."""
    return publishable_totals(read_case_counts(spark, root), read_table(spark, root, "districts"))
