"""Reference SQL (DuckDB dialect) for the variant-folding jobs, used by the tests as an oracle."""

_KEY = "trim(regexp_replace(upper({x}), '[ \\t\\xa0]+', ' ', 'g'), ' ')"

CANONICAL_REGION_YEAR_TOTALS_SQL = f"""
WITH d AS (SELECT {_KEY.format(x="nama_kabupaten_kota")} AS k, min(nama_kabupaten_kota) AS canonical
           FROM districts GROUP BY 1),
s AS (SELECT nama_kabupaten_kota AS name, tahun AS year, count(*) AS n_rows, sum(jumlah_kasus) AS total
      FROM case_counts WHERE nama_kabupaten_kota IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(d.canonical, s.name) AS region, s.year, d.canonical IS NOT NULL AS matched,
       count(*) AS n_spellings, CAST(sum(s.n_rows) AS BIGINT) AS n_rows, CAST(sum(s.total) AS BIGINT) AS total
FROM s LEFT JOIN d ON d.k = {_KEY.format(x="s.name")}
GROUP BY 1, 2, 3"""

SEX_TOTALS_NORMALIZED_BY_YEAR_SQL = f"""
WITH c AS (SELECT tahun, {_KEY.format(x="jenis_kelamin")} AS k, jumlah_kasus FROM case_counts
           WHERE nama_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL)
SELECT tahun AS year,
       CASE k WHEN 'L' THEN 'LAKI-LAKI' WHEN 'LAKI-LAKI' THEN 'LAKI-LAKI' WHEN 'LAKI LAKI' THEN 'LAKI-LAKI'
              WHEN 'P' THEN 'PEREMPUAN' WHEN 'PEREMPUAN' THEN 'PEREMPUAN' ELSE k END AS sex,
       count(*) AS n_rows, CAST(sum(jumlah_kasus) AS BIGINT) AS total
FROM c GROUP BY 1, 2"""

PROVINCE_YEAR_TOTALS_SQL = f"""
WITH p AS (SELECT kode_provinsi, min(nama_provinsi) AS province FROM districts GROUP BY 1),
f AS (SELECT kode_provinsi, tahun, count(*) AS n_rows, CAST(coalesce(sum(jumlah_kasus), 0) AS BIGINT) AS total,
             count(DISTINCT {_KEY.format(x="nama_kabupaten_kota")}) AS n_regions
      FROM case_counts WHERE nama_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL GROUP BY 1, 2)
SELECT f.kode_provinsi AS province_code, p.province, f.tahun AS year, f.n_rows, f.total, f.n_regions
FROM f LEFT JOIN p ON p.kode_provinsi = f.kode_provinsi"""

MISSING_DISTRICT_REPORTS_SQL = f"""
WITH d AS (SELECT nama_kabupaten_kota AS region, kode_kabupaten_kota, {_KEY.format(x="nama_kabupaten_kota")} AS k
           FROM districts),
y AS (SELECT DISTINCT tahun AS year FROM case_counts WHERE tahun IS NOT NULL),
p AS (SELECT DISTINCT {_KEY.format(x="nama_kabupaten_kota")} AS k, tahun AS year FROM case_counts
      WHERE nama_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL)
SELECT y.year, d.region, d.kode_kabupaten_kota
FROM d CROSS JOIN y
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.k = d.k AND p.year = y.year)
  AND NOT EXISTS (SELECT 1 FROM case_counts c WHERE c.kode_kabupaten_kota = d.kode_kabupaten_kota AND c.tahun = y.year)"""
