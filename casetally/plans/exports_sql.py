"""Reference SQL (DuckDB dialect) for the export jobs: what the written files read back as."""

from casetally.plans.yearly_sql import CLEAN_CASE_TABLE_SQL, LATEST_SLICE_SQL

# Read back from CSV, empty text becomes NULL; everything else round-trips unchanged.
_CSV_COLUMNS = """id, kode_provinsi, nullif(nama_provinsi, '') AS nama_provinsi, kode_kabupaten_kota,
       nullif(Kabupaten_Kota, '') AS Kabupaten_Kota, kode_fasyankes, nullif(Kelompok_Umur, '') AS Kelompok_Umur,
       nullif(Jenis_Kelamin, '') AS Jenis_Kelamin, Jumlah_Kasus, nullif(satuan, '') AS satuan, Tahun,
       diunggah_pada, nullif(keterangan, '') AS keterangan"""

CLEAN_CASE_TABLE_SQL = CLEAN_CASE_TABLE_SQL

EXPORT_LATEST_CSV_SQL = f"SELECT {_CSV_COLUMNS} FROM ({LATEST_SLICE_SQL})"

EXPORT_LATEST_JSON_SQL = LATEST_SLICE_SQL

# Every named, dated row in the folder of its year, dated today (UTC) as the registered job runs.
EXPORT_SLICES_BY_YEAR_SQL = f"""
SELECT 'kasus_' || CAST(Tahun AS VARCHAR) || '_filtered_' || strftime(current_date, '%Y%m%d') AS slice,
       {_CSV_COLUMNS}
FROM ({CLEAN_CASE_TABLE_SQL}) WHERE Tahun IS NOT NULL AND Kabupaten_Kota IS NOT NULL"""
