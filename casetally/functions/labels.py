"""Age-band label repair and the dashboard's display order of bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six age bands, in the order the dashboard displays them.
AGE_ORDER: tuple[str, ...] = ("0-4", "5-14", "15-19", "20-24", "25-49", "≥50")

# Repair rules for damaged age labels: (regular expression, band), tried in this
# order on the label with U+0020 spaces trimmed from both ends. A rule matches
# anywhere in the text, case-sensitively; the first match wins and text that no
# rule matches is kept as trimmed. 'â‰¥50' is '≥50' decoded as Windows-1252 and
# '14-May' is how a spreadsheet rewrites '5-14'. The second rule is broad on
# purpose: '40-44' and '2024' become '0-4', as in the published dashboard.
AGE_RULES: tuple[tuple[str, str], ...] = (
    (">=50|≥50|â‰¥50", "≥50"),
    ("0.?4", "0-4"),
    ("5.?14|14-May", "5-14"),
    ("15.?19", "15-19"),
    ("20.?24", "20-24"),
    ("25.?49", "25-49"),
)


def repair_label(label: Column, rules: Sequence[tuple[str, str]] = AGE_RULES) -> Column:
    """Band of a raw label: the first rule found in the trimmed text, else the trimmed text.

    NULL stays NULL. The expression is plain Catalyst (``trim``, ``rlike``,
    ``CASE WHEN``), so it runs inside whole-stage code generation.
    """
    trimmed = F.trim(label)
    repaired = None
    for pattern, band in rules:
        matched = trimmed.rlike(pattern)
        repaired = F.when(matched, F.lit(band)) if repaired is None else repaired.when(matched, F.lit(band))
    return trimmed if repaired is None else repaired.otherwise(trimmed)


def display_rank(band: Column, order: Sequence[str] = AGE_ORDER) -> Column:
    """Sort key of a band: its place in ``order``, NULL for other labels and for NULL.

    Sort by this key ascending with NULLs last, then by the band itself
    ascending with NULLs last: known bands first, other labels in code-point
    order, the NULL band at the end.
    """
    place = F.array_position(F.array(*[F.lit(b) for b in order]), band)
    return F.when(place > 0, place.cast("int"))


def display_order(band: Column, order: Sequence[str] = AGE_ORDER) -> list[Column]:
    """Ordering columns that put bands in display order (see ``display_rank``)."""
    return [display_rank(band, order).asc_nulls_last(), band.asc_nulls_last()]
