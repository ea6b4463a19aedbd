"""Reference SQL (DuckDB dialect) for the corrected case table, used by the tests as an oracle."""

_KEY = "trim(regexp_replace(upper({x}), '[ \\t\\xa0]+', ' ', 'g'), ' ')"
_LABEL = "trim(kelompok_umur, ' ')"

CORRECTED_CASE_TABLE_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM case_counts),
n AS (SELECT {_KEY.format(x="nama_kabupaten_kota")} AS k, min(kode_kabupaten_kota) AS code FROM districts GROUP BY 1),
placed AS (SELECT c.*, coalesce(n.code, c.kode_kabupaten_kota) AS code
           FROM c LEFT JOIN n ON n.k = {_KEY.format(x="c.nama_kabupaten_kota")})
SELECT p.id, d.kode_provinsi, d.nama_provinsi, d.kode_kabupaten_kota, d.nama_kabupaten_kota AS Kabupaten_Kota, p.kode_fasyankes,
       CASE WHEN regexp_matches({_LABEL}, '>=50|≥50|â‰¥50') THEN '≥50'
            WHEN regexp_matches({_LABEL}, '0.?4') THEN '0-4'
            WHEN regexp_matches({_LABEL}, '5.?14|14-May') THEN '5-14'
            WHEN regexp_matches({_LABEL}, '15.?19') THEN '15-19'
            WHEN regexp_matches({_LABEL}, '20.?24') THEN '20-24'
            WHEN regexp_matches({_LABEL}, '25.?49') THEN '25-49'
            WHEN {_LABEL} IN ('≥ 50', '50+') THEN '≥50' END AS Kelompok_Umur,
       CASE upper(regexp_replace(p.jenis_kelamin, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'))
            WHEN 'L' THEN 'LAKI-LAKI' WHEN 'LAKI-LAKI' THEN 'LAKI-LAKI'
            WHEN 'P' THEN 'PEREMPUAN' WHEN 'PEREMPUAN' THEN 'PEREMPUAN' END AS Jenis_Kelamin,
       p.jumlah_kasus AS Jumlah_Kasus, p.satuan, p.tahun AS Tahun, p.diunggah_pada, p.keterangan
FROM placed p JOIN districts d ON d.kode_kabupaten_kota = p.code
WHERE p.tahun IS NOT NULL AND p.jumlah_kasus >= 0"""
