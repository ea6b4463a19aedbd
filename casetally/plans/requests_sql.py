"""Reference SQL (DuckDB dialect) for the request jobs, used by the tests as an oracle."""

from casetally.plans.yearly_sql import BAND_RANK_SQL, BAND_SQL, _CHANGE, _DIGITS, _PCT, _PCT1, _changes

# Requests with the year used, and their distinct non-NULL names at their first position.
_PICKS = """sel AS (SELECT request_id, coalesce(tahun, (SELECT max(tahun) FROM case_counts)) AS year
             FROM dashboard_requests),
picks AS (SELECT request_id, name, min(pos) AS pos
          FROM (SELECT request_id, unnest(kota_pilih) AS name, generate_subscripts(kota_pilih, 1) AS pos
                FROM dashboard_requests)
          WHERE name IS NOT NULL GROUP BY request_id, name),
hits AS (SELECT p.request_id, c.*, {band} AS band
         FROM picks p JOIN sel s USING (request_id)
         JOIN case_counts c ON c.nama_kabupaten_kota = p.name AND c.tahun = s.year)""".format(band=BAND_SQL)

REQUEST_REGION_LABELS_SQL = f"""
WITH {_PICKS},
lists AS (SELECT request_id, count(*) AS n, list(name ORDER BY pos) AS names FROM picks GROUP BY request_id),
u AS (SELECT count(DISTINCT nama_kabupaten_kota) AS n FROM case_counts)
SELECT r.request_id, CAST(coalesce(l.n, 0) AS INTEGER) AS n_selected,
       CASE WHEN coalesce(l.n, 0) = (SELECT n FROM u) THEN 'Semua Kota/Kabupaten'
            WHEN coalesce(l.n, 0) = 0 THEN ''
            WHEN l.n <= 3 THEN array_to_string(l.names, ', ')
            ELSE array_to_string(l.names[1:3], ', ') || ' dan ' || CAST(l.n - 3 AS VARCHAR) || ' lainnya' END
         AS label
FROM dashboard_requests r LEFT JOIN lists l USING (request_id)"""

REQUEST_KPIS_SQL = f"""
WITH {_PICKS},
k AS (SELECT request_id, count(*) AS n_rows, sum(jumlah_kasus) AS total,
             count(DISTINCT nama_kabupaten_kota) AS n_regions FROM hits GROUP BY request_id),
lab AS ({REQUEST_REGION_LABELS_SQL})
SELECT s.request_id, s.year, CAST(coalesce(k.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(k.total, 0) AS BIGINT) AS total, CAST(coalesce(k.n_regions, 0) AS BIGINT) AS n_regions,
       lab.label AS region_label
FROM sel s LEFT JOIN k USING (request_id) LEFT JOIN lab USING (request_id)"""

REQUEST_AGE_BREAKDOWNS_SQL = f"""
WITH {_PICKS},
a AS (SELECT request_id, band, CAST(sum(jumlah_kasus) AS BIGINT) AS total FROM hits GROUP BY 1, 2),
s AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY request_id), 0) AS t FROM a)
SELECT request_id, band,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY {BAND_RANK_SQL} ASC NULLS LAST,
                               band ASC NULLS LAST) AS INTEGER) AS position,
       total, {_PCT} AS pct
FROM s"""

REQUEST_SEX_BREAKDOWNS_SQL = f"""
WITH {_PICKS},
a AS (SELECT request_id, jenis_kelamin AS sex, CAST(sum(jumlah_kasus) AS BIGINT) AS total FROM hits GROUP BY 1, 2),
s AS (SELECT *, coalesce(sum(total) OVER (PARTITION BY request_id), 0) AS t FROM a)
SELECT request_id, sex, total, {_PCT} AS pct FROM s"""

REQUEST_TRENDS_SQL = f"""
WITH {_PICKS}
SELECT p.request_id, c.tahun AS year, CAST(sum(c.jumlah_kasus) AS BIGINT) AS total
FROM picks p JOIN case_counts c ON c.nama_kabupaten_kota = p.name
WHERE p.request_id IN (SELECT request_id FROM hits)
GROUP BY 1, 2"""

REQUEST_INSIGHTS_SQL = f"""
WITH a AS ({REQUEST_AGE_BREAKDOWNS_SQL}),
s AS ({REQUEST_SEX_BREAKDOWNS_SQL}),
t AS ({REQUEST_TRENDS_SQL}),
ids AS (SELECT DISTINCT request_id FROM a),
aw AS (SELECT * FROM a WHERE total IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total DESC, position) = 1),
sw AS (SELECT * FROM s WHERE total IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total DESC, sex ASC NULLS LAST) = 1),
c AS {_changes("t", "request_id")},
pw AS (SELECT request_id, year, total, prev_year, prev_total, {_CHANGE} AS change_pct FROM c
       WHERE total IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total DESC, year ASC NULLS FIRST) = 1)
SELECT ids.request_id, aw.band AS dominant_age, aw.total AS age_total, aw.pct AS age_pct,
       sw.sex AS dominant_sex, sw.total AS sex_total, sw.pct AS sex_pct,
       pw.year AS peak_year, pw.total AS peak_total, pw.prev_year, pw.prev_total, pw.change_pct
FROM ids LEFT JOIN aw USING (request_id) LEFT JOIN sw USING (request_id) LEFT JOIN pw USING (request_id)"""

ANSWER_REQUESTS_SQL = f"""
WITH k AS ({REQUEST_KPIS_SQL}),
i AS ({REQUEST_INSIGHTS_SQL})
SELECT k.request_id, k.year, k.n_rows, k.total, k.n_regions, k.region_label,
       i.dominant_age,
       {_DIGITS.format(x="i.age_total")} || ' kasus (' || {_PCT1.format(x="i.age_pct")} || '% dari total)'
         AS age_caption,
       i.dominant_sex,
       {_DIGITS.format(x="i.sex_total")} || ' kasus (' || {_PCT1.format(x="i.sex_pct")} || '% dari total)'
         AS sex_caption,
       i.peak_year,
       CASE WHEN i.peak_total IS NULL THEN NULL
            WHEN i.change_pct IS NULL THEN {_DIGITS.format(x="i.peak_total")} || ' kasus — Tidak ada data sebelumnya'
            ELSE {_DIGITS.format(x="i.peak_total")} || ' kasus — ' || {_PCT1.format(x="i.change_pct")}
                 || '% naik dari ' || {_DIGITS.format(x="i.prev_total")} END AS peak_caption
FROM k LEFT JOIN i USING (request_id)"""

REQUEST_SESSION_SUMMARY_SQL = f"""
WITH {_PICKS},
n AS (SELECT request_id, count(DISTINCT k.nama_kabupaten_kota) AS n FROM dashboard_requests q, districts k
      WHERE list_contains(q.kota_pilih, k.nama_kabupaten_kota) GROUP BY request_id),
r AS (SELECT d.request_id, d.session_id, d.requested_at, d.format_pilih, s.year, coalesce(n.n, 0) AS n_selected
      FROM dashboard_requests d JOIN sel s USING (request_id) LEFT JOIN n USING (request_id)),
u AS (SELECT count(DISTINCT nama_kabupaten_kota) AS n FROM districts),
f AS (SELECT session_id, format_pilih, count(*) AS uses FROM r GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY uses DESC, format_pilih) = 1)
SELECT r.session_id, count(*) AS n_requests, min(r.requested_at) AS first_request, max(r.requested_at) AS last_request,
       CAST(sum(CASE WHEN r.n_selected = (SELECT n FROM u) THEN 1 ELSE 0 END) AS BIGINT) AS n_all_districts,
       count(DISTINCT r.year) AS n_years, any_value(f.format_pilih) AS top_format
FROM r LEFT JOIN f USING (session_id)
GROUP BY r.session_id"""
