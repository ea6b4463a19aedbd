"""Reference SQL (DuckDB dialect) for the sources of yearly change, used by the tests as an oracle."""

CHANGE_SOURCES_BY_YEAR_SQL = """
WITH r AS (SELECT coalesce(kode_fasyankes, -1) AS f, tahun AS y, coalesce(sum(jumlah_kasus), 0) AS n
           FROM case_counts WHERE nama_kabupaten_kota IS NOT NULL AND tahun IS NOT NULL GROUP BY 1, 2),
t AS (SELECT y, sum(n) AS total FROM r GROUP BY 1),
p AS (SELECT a.y, max(b.y) AS prev FROM t a JOIN t b ON b.y < a.y GROUP BY 1),
now AS (SELECT p.y, r.n, old.n AS before,
               EXISTS (SELECT 1 FROM r o WHERE o.f = r.f AND o.y < p.prev) AS earlier
        FROM p JOIN r ON r.y = p.y LEFT JOIN r old ON old.f = r.f AND old.y = p.prev),
gone AS (SELECT p.y, sum(r.n) AS n FROM p JOIN r ON r.y = p.prev
         WHERE NOT EXISTS (SELECT 1 FROM r o WHERE o.f = r.f AND o.y = p.y) GROUP BY 1),
s AS (SELECT y, coalesce(sum(n - before), 0) AS kept_change, coalesce(sum(before), 0) AS kept_before,
             coalesce(sum(n) FILTER (before IS NULL AND earlier), 0) AS resumed,
             coalesce(sum(n) FILTER (before IS NULL AND NOT earlier), 0) AS started FROM now GROUP BY 1)
SELECT p.y AS year, p.prev AS prev_year, CAST(a.total AS BIGINT) AS total, CAST(b.total AS BIGINT) AS prev_total,
       CAST(kept_change AS BIGINT) AS kept_change, CAST(kept_change AS DOUBLE) / nullif(CAST(kept_before AS DOUBLE), 0) * 100 AS kept_pct,
       CAST(resumed AS BIGINT) AS resumed, CAST(started AS BIGINT) AS started, CAST(coalesce(gone.n, 0) AS BIGINT) AS stopped
FROM p JOIN t a ON a.y = p.y JOIN t b ON b.y = p.prev JOIN s ON s.y = p.y LEFT JOIN gone ON gone.y = p.y"""
