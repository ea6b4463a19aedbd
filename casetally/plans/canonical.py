"""Figures with spelling variants folded into canonical values.

The dashboard counts every spelling of a district name and every way of
writing a sex value as a category of its own, so ' kota muno' and
'KOTA MUNO' report separately and 'L' never adds up with 'LAKI-LAKI'. These
jobs fold the variants first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casetally.functions.names import name_key
from casetally.operators import aggregate
from casetally.plans.yearly import named, named_dated
from casetally.sources.tables import COUNT, REGION, SEX, YEAR, read_case_counts, read_table

CODE = "kode_kabupaten_kota"

# Ways of writing a sex value, after upper-casing and trimming, and the canonical value each means.
SEX_ALIASES: dict[str, str] = {
    "L": "LAKI-LAKI",
    "LAKI-LAKI": "LAKI-LAKI",
    "LAKI LAKI": "LAKI-LAKI",
    "P": "PEREMPUAN",
    "PEREMPUAN": "PEREMPUAN",
}


def canonical_sex(value: Column) -> Column:
    """The canonical sex value of a stored one; other values upper-cased and trimmed; NULL stays NULL."""
    key = name_key(value)
    aliases = F.create_map(*[F.lit(x) for pair in SEX_ALIASES.items() for x in pair])
    return F.coalesce(aliases[key], key)


def canonical_region_year_totals_of(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows and total cases per canonical district and year, spelling variants folded in.

    A stored name belongs to the canonical district whose name has the same
    key (upper case, white-space runs as one space, trimmed); a name with no
    such district stays as stored, with ``matched`` false. The stored names
    are aggregated first, so the join sees one row per name and year.
    """
    stored = aggregate.summarize(named(cases), [REGION, YEAR], COUNT)
    keyed = districts.groupBy(name_key(F.col(REGION)).alias("_key")).agg(F.min(REGION).alias("_canonical"))
    mapped = stored.withColumn("_key", name_key(F.col(REGION))).join(keyed, "_key", "left")
    region = F.coalesce(F.col("_canonical"), F.col(REGION))
    folded = mapped.groupBy(region.alias("region"), F.col(YEAR).alias("year"),
                            F.col("_canonical").isNotNull().alias("matched")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"),
        F.count(F.lit(1)).alias("n_spellings"))
    return folded.select("region", "year", "matched", "n_spellings", "n_rows", "total")


def sex_totals_normalized_by_year_of(cases: DataFrame) -> DataFrame:
    """Rows and total cases per year and canonical sex value over named districts."""
    raw = aggregate.summarize(named_dated(cases), [YEAR, SEX], COUNT)
    folded = raw.groupBy(F.col(YEAR).alias("year"), canonical_sex(F.col(SEX)).alias("sex")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
    return folded


def canonical_region_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per canonical district and year, rows and totals with spelling variants folded in."""
    return canonical_region_year_totals_of(read_case_counts(spark, root), read_table(spark, root, "districts"))


def sex_totals_normalized_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, rows and totals of the two canonical sex values (and any other value, cleaned)."""
    return sex_totals_normalized_by_year_of(read_case_counts(spark, root))


def province_year_totals_of(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Rows, total cases (0 when none) and reporting districts per province and year, over named rows.

    Provinces are identified by their code; the name comes from the canonical
    district list (NULL for a code it lacks, and for rows without a code).
    Spellings of a district name that have one name key count as one district.
    """
    # One row per stored name first, so that names are cleaned once each.
    stored = aggregate.summarize(named_dated(cases), ["kode_provinsi", YEAR, REGION], COUNT)
    figures = aggregate.headline(stored.withColumn("_key", name_key(F.col(REGION))), ["kode_provinsi", YEAR], "total", "_key",
                                 rows=F.sum("n_rows"))
    names = districts.groupBy("kode_provinsi").agg(F.min("nama_provinsi").alias("province"))
    joined = figures.join(names, "kode_provinsi", "left")
    return joined.select(F.col("kode_provinsi").alias("province_code"), "province", F.col(YEAR).alias("year"),
                         "n_rows", "total", "n_regions")


def province_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per province and year: rows, total cases and reporting districts."""
    return province_year_totals_of(read_case_counts(spark, root), read_table(spark, root, "districts"))


def missing_district_reports_of(cases: DataFrame, districts: DataFrame) -> DataFrame:
    """Per year of the case table, the canonical districts that sent no rows that year.

    A row reports for the district that its name means (by name key, as in
    ``canonical_region_year_totals``) and for the one whose code it carries. Each district's reported years are
    gathered into an array (at most one entry per year), the table's years
    come from a scalar subquery, and the missing years are their difference,
    exploded: no district-by-year product is ever formed.
    """
    all_years = cases.filter(F.col(YEAR).isNotNull()).select(F.array_sort(F.collect_set(YEAR))).scalar()
    reported = cases.filter(F.col(YEAR).isNotNull()).select(REGION, CODE, F.col(YEAR).alias("year")).distinct()
    by_name = reported.filter(F.col(REGION).isNotNull()).groupBy(name_key(F.col(REGION)).alias("_key")).agg(
        F.collect_set("year").alias("_name_years"))
    by_code = reported.filter(F.col(CODE).isNotNull()).groupBy(CODE).agg(F.collect_set("year").alias("_code_years"))
    canonical = districts.select(F.col(REGION).alias("region"), CODE,
                                 name_key(F.col(REGION)).alias("_key"))
    joined = canonical.join(by_name, "_key", "left").join(by_code, CODE, "left")
    none = F.array().cast("array<int>")
    missing = F.array_except(all_years, F.concat(F.coalesce("_name_years", none), F.coalesce("_code_years", none)))
    return joined.select(F.explode(missing).alias("year"), "region", CODE)


def missing_district_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the canonical districts with no case rows that year (spelling variants folded in)."""
    return missing_district_reports_of(read_case_counts(spark, root), read_table(spark, root, "districts"))
