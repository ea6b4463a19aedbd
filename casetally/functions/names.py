"""District-name keys for matching spelling variants to canonical names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column) -> Column:
    """Upper-case the name, turn each run of space, tab or no-break space into one space, trim."""
    return F.trim(F.regexp_replace(F.upper(name), r"[ \t\u00A0]+", " "))
