"""Reference SQL (DuckDB dialect) for the data-quality jobs, used by the tests as an oracle."""

from casetally.plans.yearly_sql import BAND_SQL

CASE_QUALITY_REPORT_SQL = f"""
WITH c AS (SELECT *, {BAND_SQL} AS band FROM case_counts),
d AS (SELECT tahun, count(*) AS n FROM (SELECT DISTINCT * FROM case_counts) GROUP BY tahun)
SELECT c.tahun AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE nama_kabupaten_kota IS NULL) AS null_region,
       count(*) FILTER (WHERE jumlah_kasus IS NULL) AS null_count,
       count(*) FILTER (WHERE jumlah_kasus < 0) AS negative_count,
       count(*) FILTER (WHERE band IS NULL OR band NOT IN ('0-4', '5-14', '15-19', '20-24', '25-49', '≥50'))
         AS unknown_band,
       count(*) FILTER (WHERE jenis_kelamin IS NULL OR jenis_kelamin NOT IN ('LAKI-LAKI', 'PEREMPUAN')) AS other_sex,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows
FROM c JOIN d ON c.tahun IS NOT DISTINCT FROM d.tahun
GROUP BY c.tahun"""

REPORTING_DELAY_TRIANGLE_SQL = """
WITH g AS (SELECT tahun AS year, CAST(year(diunggah_pada AT TIME ZONE 'UTC') AS INTEGER) AS upload_year,
                  count(*) AS n_rows, CAST(sum(jumlah_kasus) AS BIGINT) AS total
           FROM case_counts GROUP BY 1, 2)
SELECT year, upload_year, n_rows, total,
       CAST(sum(coalesce(total, 0)) OVER (PARTITION BY year ORDER BY upload_year ASC NULLS LAST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_total
FROM g"""

LATE_UPLOAD_SHARE_BY_YEAR_SQL = """
WITH c AS (SELECT tahun, jumlah_kasus, diunggah_pada,
                  year(diunggah_pada AT TIME ZONE 'UTC') >= tahun + 2 AS late
           FROM case_counts WHERE tahun IS NOT NULL),
g AS (SELECT tahun AS year, count(*) AS n_rows, CAST(coalesce(sum(jumlah_kasus), 0) AS BIGINT) AS total,
             CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
             CAST(coalesce(sum(jumlah_kasus) FILTER (WHERE late), 0) AS BIGINT) AS late_total,
             CAST(count(*) FILTER (WHERE diunggah_pada IS NULL) AS BIGINT) AS unknown_upload_rows
      FROM c GROUP BY tahun)
SELECT year, n_rows, total, late_rows, late_total, unknown_upload_rows,
       CASE WHEN n_rows = 0 THEN 0.0 ELSE CAST(late_rows AS DOUBLE) / CAST(n_rows AS DOUBLE) * 100.0 END
         AS late_row_pct,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(late_total AS DOUBLE) / CAST(total AS DOUBLE) * 100.0 END
         AS late_case_pct
FROM g"""
