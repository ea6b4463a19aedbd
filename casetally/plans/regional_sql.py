"""Reference SQL (DuckDB dialect) for the district-level jobs, used by the tests as an oracle."""

from casetally.plans.yearly_sql import BAND_RANK_SQL, BAND_SQL, _CHANGE, _DIGITS, _PCT, _PCT1, _changes

REGION_YEAR_TOTALS_SQL = """
SELECT nama_kabupaten_kota AS region, tahun AS year, count(*) AS n_rows, CAST(sum(jumlah_kasus) AS BIGINT) AS total
FROM case_counts WHERE nama_kabupaten_kota IS NOT NULL GROUP BY nama_kabupaten_kota, tahun"""

REGION_YEAR_CHANGE_SQL = f"""
WITH t AS (SELECT region, year, total FROM ({REGION_YEAR_TOTALS_SQL}) WHERE year IS NOT NULL),
c AS {_changes("t", "region")}
SELECT region, year, total, prev_year, prev_total, {_CHANGE} AS change_pct FROM c"""

REGION_RANKING_BY_YEAR_SQL = f"""
WITH t AS (SELECT region, year, total, coalesce(sum(total) OVER (PARTITION BY year), 0) AS t
           FROM ({REGION_YEAR_TOTALS_SQL}) WHERE year IS NOT NULL)
SELECT year, region, total, CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank,
       {_PCT} AS share_pct
FROM t WHERE total IS NOT NULL"""

_SLICES = f"""c AS (SELECT *, {BAND_SQL} AS band FROM case_counts
  WHERE nama_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL)"""

DOMINANT_AGE_BY_REGION_YEAR_SQL = f"""
WITH {_SLICES},
a AS (SELECT nama_kabupaten_kota AS region, tahun AS year, band, CAST(sum(jumlah_kasus) AS BIGINT) AS total
      FROM c GROUP BY 1, 2, 3),
s AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY region, year), 0) AS t FROM a)
SELECT region, year, band, total, {_PCT} AS pct FROM s WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY total DESC, {BAND_RANK_SQL} ASC NULLS LAST,
                            band ASC NULLS LAST) = 1"""

DOMINANT_SEX_BY_REGION_YEAR_SQL = f"""
WITH {_SLICES},
a AS (SELECT nama_kabupaten_kota AS region, tahun AS year, jenis_kelamin AS sex,
             CAST(sum(jumlah_kasus) AS BIGINT) AS total FROM c GROUP BY 1, 2, 3),
s AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY region, year), 0) AS t FROM a)
SELECT region, year, sex, total, {_PCT} AS pct FROM s WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY total DESC, sex ASC NULLS LAST) = 1"""

PEAK_YEAR_BY_REGION_SQL = f"""
WITH t AS (SELECT region, year, total FROM ({REGION_YEAR_TOTALS_SQL})),
c AS {_changes("t", "region")}
SELECT region, year, total, prev_year, prev_total, {_CHANGE} AS change_pct FROM c WHERE total IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region ORDER BY total DESC, year ASC NULLS FIRST) = 1"""

INSIGHT_REPORT_BY_REGION_YEAR_SQL = f"""
WITH k AS (SELECT region, year, n_rows, CAST(coalesce(total, 0) AS BIGINT) AS total
           FROM ({REGION_YEAR_TOTALS_SQL}) WHERE year IS NOT NULL),
a AS ({DOMINANT_AGE_BY_REGION_YEAR_SQL}),
s AS ({DOMINANT_SEX_BY_REGION_YEAR_SQL}),
p AS ({PEAK_YEAR_BY_REGION_SQL})
SELECT k.region, k.year, k.n_rows, k.total,
       a.band AS dominant_age,
       {_DIGITS.format(x="a.total")} || ' kasus (' || {_PCT1.format(x="a.pct")} || '% dari total)' AS age_caption,
       s.sex AS dominant_sex,
       {_DIGITS.format(x="s.total")} || ' kasus (' || {_PCT1.format(x="s.pct")} || '% dari total)' AS sex_caption,
       p.year AS peak_year,
       CASE WHEN p.total IS NULL THEN NULL
            WHEN p.change_pct IS NULL THEN {_DIGITS.format(x="p.total")} || ' kasus — Tidak ada data sebelumnya'
            ELSE {_DIGITS.format(x="p.total")} || ' kasus — ' || {_PCT1.format(x="p.change_pct")}
                 || '% naik dari ' || {_DIGITS.format(x="p.prev_total")} END AS peak_caption
FROM k LEFT JOIN a ON a.region = k.region AND a.year = k.year
       LEFT JOIN s ON s.region = k.region AND s.year = k.year
       LEFT JOIN p ON p.region = k.region"""

# Matching key of a name: upper case, runs of space, tab or no-break space as one space, trimmed.
_KEY = "trim(regexp_replace(upper({x}), '[ \\t\\xa0]+', ' ', 'g'), ' ')"

UNKNOWN_REGION_NAMES_SQL = f"""
WITH u AS (SELECT nama_kabupaten_kota AS region, count(*) AS n_rows, CAST(sum(jumlah_kasus) AS BIGINT) AS total
           FROM case_counts WHERE nama_kabupaten_kota IS NOT NULL
             AND nama_kabupaten_kota NOT IN (SELECT nama_kabupaten_kota FROM districts)
           GROUP BY 1),
d AS (SELECT {_KEY.format(x="nama_kabupaten_kota")} AS k, min(nama_kabupaten_kota) AS match FROM districts GROUP BY 1)
SELECT u.region, u.n_rows, u.total, d.match FROM u LEFT JOIN d ON d.k = {_KEY.format(x="u.region")}"""
