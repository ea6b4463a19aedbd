"""A small hand-made case table with ties, a missing year, NULLs, zeros and a pass-through column.

Every row is made up for the tests.
"""

from pyspark.sql import DataFrame, SparkSession

CASES_SMALL_SCHEMA = ("id int, nama_kabupaten_kota string, kelompok_umur string, jenis_kelamin string, "
                      "jumlah_kasus int, tahun int")

CASES_SMALL = [
    (1, "KOTA A", "25-49", "LAKI-LAKI", 30, 2019),
    (2, "KOTA A", "14-May", "PEREMPUAN", 10, 2019),
    (3, "KOTA A", "25-49", "LAKI-LAKI", 20, 2020),
    (4, "KOTA B", ">=50", "PEREMPUAN", 20, 2020),
    (5, "KOTA A", " 5-14 ", "LAKI-LAKI", 35, 2022),
    (6, "KOTA B", "15-19", "PEREMPUAN", 35, 2022),
    (7, "KOTA B", "â‰¥50", "LAKI-LAKI", 5, 2022),
    (8, "KOTA C", "UNKNOWN", "PEREMPUAN", 4, 2022),
    (9, "KOTA C", None, "PEREMPUAN", 1, 2022),
    (10, None, "0-4", "LAKI-LAKI", 99, 2022),
    (11, "KOTA A", "20-24", "LAKI-LAKI", 73, 2023),
    (12, "KOTA C", "0-4", "PEREMPUAN", None, 2023),
    (13, "KOTA D", "0-4", "PEREMPUAN", 0, 2020),
    (14, "KOTA D", "0-4", "PEREMPUAN", 7, 2023),
    (15, "KOTA E", "0-4", "LAKI-LAKI", None, 2019),
    (16, "KOTA E", "0-4", "LAKI-LAKI", 0, 2020),
]


def cases_small(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CASES_SMALL, CASES_SMALL_SCHEMA)
