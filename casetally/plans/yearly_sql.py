"""Reference SQL (DuckDB dialect) for the year-level jobs, used by the tests as an oracle.

Each constant states in plain SQL what the job of the same name returns, over
views named after the tables. DuckDB's ``trim(x, ' ')`` strips U+0020 only, as
Spark's ``trim`` does; sums are cast to BIGINT and shares divide in doubles.
"""

# The repaired age band of a row, the same rules as casetally.functions.labels.AGE_RULES.
BAND_SQL = """CASE
    WHEN regexp_matches(trim(kelompok_umur, ' '), '>=50|≥50|â‰¥50') THEN '≥50'
    WHEN regexp_matches(trim(kelompok_umur, ' '), '0.?4') THEN '0-4'
    WHEN regexp_matches(trim(kelompok_umur, ' '), '5.?14|14-May') THEN '5-14'
    WHEN regexp_matches(trim(kelompok_umur, ' '), '15.?19') THEN '15-19'
    WHEN regexp_matches(trim(kelompok_umur, ' '), '20.?24') THEN '20-24'
    WHEN regexp_matches(trim(kelompok_umur, ' '), '25.?49') THEN '25-49'
    ELSE trim(kelompok_umur, ' ')
  END"""

# Display rank of a band: the six known bands first, NULL for other labels.
BAND_RANK_SQL = """CASE band WHEN '0-4' THEN 1 WHEN '5-14' THEN 2 WHEN '15-19' THEN 3
    WHEN '20-24' THEN 4 WHEN '25-49' THEN 5 WHEN '≥50' THEN 6 END"""

# Named, dated rows with their band.
_CASES = f"""cases AS (
  SELECT *, {BAND_SQL} AS band FROM case_counts
  WHERE nama_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL)"""

# One decimal as C printf renders a double, and integers grouped by commas.
_PCT1 = "printf('%.1f', {x})"
_DIGITS = "format('{{:,}}', CAST({x} AS BIGINT))"

NORMALIZE_AGE_LABELS_SQL = f"""
SELECT kelompok_umur AS raw_label, {BAND_SQL} AS band, count(*) AS n_rows
FROM case_counts GROUP BY kelompok_umur"""

DISTINCT_YEARS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY tahun DESC NULLS LAST) AS INTEGER) AS position, tahun AS year
FROM (SELECT DISTINCT tahun FROM case_counts)"""

DISTINCT_REGIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY nama_kabupaten_kota ASC NULLS FIRST) AS INTEGER) AS position,
       nama_kabupaten_kota AS region
FROM (SELECT DISTINCT nama_kabupaten_kota FROM case_counts)"""

# Only rows with a district name count, but every year of the table has a row.
_NAMED_SUM = "coalesce(sum(jumlah_kasus) FILTER (nama_kabupaten_kota IS NOT NULL), 0)"

YEAR_KPIS_SQL = f"""
SELECT tahun AS year, count(nama_kabupaten_kota) AS n_rows, CAST({_NAMED_SUM} AS BIGINT) AS total,
       {_DIGITS.format(x=_NAMED_SUM)} AS total_text, count(DISTINCT nama_kabupaten_kota) AS n_regions
FROM case_counts WHERE tahun IS NOT NULL GROUP BY tahun"""

AGE_TOTALS_BY_YEAR_SQL = f"""
WITH {_CASES}
SELECT tahun AS year, band, count(*) AS n_rows, CAST(sum(jumlah_kasus) AS BIGINT) AS total
FROM cases GROUP BY tahun, band"""

SEX_TOTALS_BY_YEAR_SQL = f"""
WITH {_CASES}
SELECT tahun AS year, jenis_kelamin AS sex, count(*) AS n_rows, CAST(sum(jumlah_kasus) AS BIGINT) AS total
FROM cases GROUP BY tahun, jenis_kelamin"""

AGE_SEX_TOTALS_BY_YEAR_SQL = f"""
WITH {_CASES}
SELECT tahun AS year, band, jenis_kelamin AS sex, count(*) AS n_rows,
       CAST(sum(jumlah_kasus) AS BIGINT) AS total
FROM cases GROUP BY tahun, band, jenis_kelamin"""

YEARLY_TREND_SQL = """
SELECT tahun AS year, CAST(sum(jumlah_kasus) AS BIGINT) AS total
FROM case_counts WHERE nama_kabupaten_kota IS NOT NULL GROUP BY tahun"""

YEAR_KPIS_AS_OF_SQL = f"""
SELECT tahun AS year, count(nama_kabupaten_kota) AS n_rows, CAST({_NAMED_SUM} AS BIGINT) AS total,
       count(DISTINCT nama_kabupaten_kota) AS n_regions
FROM case_counts WHERE tahun IS NOT NULL AND diunggah_pada <= TIMESTAMPTZ '2023-01-01 00:00:00+00' GROUP BY tahun"""

_PCT = """CASE WHEN total IS NULL THEN NULL WHEN t = 0 THEN 0.0
    ELSE CAST(total AS DOUBLE) / CAST(t AS DOUBLE) * 100.0 END"""

AGE_SHARES_BY_YEAR_SQL = f"""
WITH {_CASES},
a AS (SELECT tahun AS year, band, CAST(sum(jumlah_kasus) AS BIGINT) AS total FROM cases GROUP BY tahun, band),
s AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY year), 0) AS t FROM a)
SELECT year, band, total, {_PCT} AS pct FROM s"""

SEX_SHARES_BY_YEAR_SQL = f"""
WITH {_CASES},
a AS (SELECT tahun AS year, jenis_kelamin AS sex, CAST(sum(jumlah_kasus) AS BIGINT) AS total
      FROM cases GROUP BY tahun, jenis_kelamin),
s AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY year), 0) AS t FROM a)
SELECT year, sex, total, {_PCT} AS pct FROM s"""

ORDERED_AGE_TOTALS_SQL = f"""
WITH {_CASES},
a AS (SELECT tahun AS year, band, CAST(sum(jumlah_kasus) AS BIGINT) AS total FROM cases GROUP BY tahun, band)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY {BAND_RANK_SQL} ASC NULLS LAST,
                                     band ASC NULLS LAST) AS INTEGER) AS position, band, total
FROM a"""

DOMINANT_AGE_BY_YEAR_SQL = f"""
WITH s AS ({AGE_SHARES_BY_YEAR_SQL})
SELECT year, band, total, pct FROM s WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, {BAND_RANK_SQL} ASC NULLS LAST,
                            band ASC NULLS LAST) = 1"""

DOMINANT_SEX_BY_YEAR_SQL = f"""
WITH s AS ({SEX_SHARES_BY_YEAR_SQL})
SELECT year, sex, total, pct FROM s WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year ORDER BY total DESC, sex ASC NULLS LAST) = 1"""

# Previous year present and the change, for a series (key..., year, total).
def _changes(series: str, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    return f"""(SELECT *,
    CASE WHEN year IS NOT NULL THEN lag(year) OVER (w) END AS prev_year,
    CASE WHEN year IS NOT NULL THEN lag(total) OVER (w) END AS prev_total
  FROM {series} WINDOW w AS ({part}ORDER BY year ASC NULLS LAST))"""


_CHANGE = """CASE WHEN prev_total IS NULL OR prev_total = 0 OR total IS NULL THEN NULL
    ELSE (CAST(total AS DOUBLE) - CAST(prev_total AS DOUBLE)) / CAST(prev_total AS DOUBLE) * 100.0 END"""

PEAK_YEAR_OVERALL_SQL = f"""
WITH t AS ({YEARLY_TREND_SQL}),
c AS {_changes("t")}
SELECT year, total, prev_year, prev_total, {_CHANGE} AS change_pct FROM c WHERE total IS NOT NULL
QUALIFY row_number() OVER (ORDER BY total DESC, year ASC NULLS FIRST) = 1"""

_WINNER_CAPTION = "{d} || ' kasus (' || {p} || '% dari total)'"
_PEAK_CAPTION = f"""CASE WHEN p.total IS NULL THEN NULL
    WHEN p.change_pct IS NULL THEN {_DIGITS.format(x="p.total")} || ' kasus — Tidak ada data sebelumnya'
    ELSE {_DIGITS.format(x="p.total")} || ' kasus — ' || {_PCT1.format(x="p.change_pct")} || '% naik dari '
         || {_DIGITS.format(x="p.prev_total")} END"""

INSIGHT_REPORT_BY_YEAR_SQL = f"""
WITH k AS ({YEAR_KPIS_SQL}),
a AS ({DOMINANT_AGE_BY_YEAR_SQL}),
s AS ({DOMINANT_SEX_BY_YEAR_SQL}),
p AS ({PEAK_YEAR_OVERALL_SQL})
SELECT k.year, k.n_rows, k.total, k.n_regions,
       a.band AS dominant_age,
       {_WINNER_CAPTION.format(d=_DIGITS.format(x="a.total"), p=_PCT1.format(x="a.pct"))} AS age_caption,
       s.sex AS dominant_sex,
       {_WINNER_CAPTION.format(d=_DIGITS.format(x="s.total"), p=_PCT1.format(x="s.pct"))} AS sex_caption,
       p.year AS peak_year, {_PEAK_CAPTION} AS peak_caption
FROM k LEFT JOIN a ON a.year = k.year LEFT JOIN s ON s.year = k.year LEFT JOIN p ON TRUE"""

DEFAULT_VIEW_REPORT_SQL = f"""
WITH r AS ({INSIGHT_REPORT_BY_YEAR_SQL})
SELECT year, n_rows, total, n_regions, 'Semua Kota/Kabupaten' AS region_label, dominant_age, age_caption,
       dominant_sex, sex_caption, peak_year, peak_caption
FROM r WHERE year = (SELECT max(tahun) FROM case_counts)"""

LATEST_AGE_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT *, {BAND_SQL} AS band FROM case_counts
           WHERE tahun = (SELECT max(tahun) FROM case_counts) AND nama_kabupaten_kota IS NOT NULL),
a AS (SELECT band, CAST(sum(jumlah_kasus) AS BIGINT) AS total FROM l GROUP BY band),
s AS (SELECT *, coalesce(sum(total) OVER (), 0) AS t FROM a)
SELECT CAST(row_number() OVER (ORDER BY {BAND_RANK_SQL} ASC NULLS LAST, band ASC NULLS LAST) AS INTEGER)
         AS position, band, total, {_PCT} AS pct
FROM s"""

# The cleaned table: repaired bands and display names, every column in table order.
CLEAN_CASE_TABLE_SQL = f"""
SELECT id, kode_provinsi, nama_provinsi, kode_kabupaten_kota, nama_kabupaten_kota AS Kabupaten_Kota,
       kode_fasyankes, {BAND_SQL} AS Kelompok_Umur, jenis_kelamin AS Jenis_Kelamin,
       jumlah_kasus AS Jumlah_Kasus, satuan, tahun AS Tahun, diunggah_pada, keterangan
FROM case_counts"""

LATEST_SLICE_SQL = f"""
SELECT * FROM ({CLEAN_CASE_TABLE_SQL})
WHERE Tahun = (SELECT max(tahun) FROM case_counts) AND Kabupaten_Kota IS NOT NULL"""

