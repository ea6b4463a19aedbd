"""Number formatting and caption text, as the dashboard prints them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Caption wording of the dashboard (Indonesian): a winner's total and share,
# and the peak year's total with its growth or the note that no earlier year exists.
WINNER_CAPTION = "{total} kasus ({pct}% dari total)"
PEAK_CAPTION = "{total} kasus — {change}% naik dari {prev}"
PEAK_CAPTION_NO_PREVIOUS = "{total} kasus — Tidak ada data sebelumnya"
# Label of a selection that holds every district.
ALL_REGIONS_LABEL = "Semua Kota/Kabupaten"
# Joins the first three names of a longer selection to the count of the rest.
MORE_REGIONS_LABEL = "{names} dan {rest} lainnya"


def grouped_digits(n: Column) -> Column:
    """An integer in decimal digits grouped in threes by commas: '18,851', '-1,204'."""
    return F.format_number(n.cast("bigint"), 0)


def one_decimal(x: Column) -> Column:
    """A double to one decimal, rounding the exact binary value half to even.

    This prints like C's ``printf('%.1f')`` and Python's ``f'{x:.1f}'``:
    6.25 gives '6.2' and 0.15 gives '0.1'. No thousands separators.
    """
    return F.call_function("format_number", x.cast("double"), F.lit("0.0"))


def fill(template: str, **parts: Column) -> Column:
    """Fill a ``{name}`` template with string columns; NULL when any part is NULL."""
    pieces: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            pieces.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            pieces.append(F.lit(rest[:start]))
        pieces.append(parts[rest[start + 1:end]].cast("string"))
        rest = rest[end + 1:]
    return F.concat(*pieces)


def winner_caption(total: Column, pct: Column, template: str = WINNER_CAPTION) -> Column:
    """'{t} kasus ({p}% dari total)'; NULL when there is no winner."""
    return fill(template, total=grouped_digits(total), pct=one_decimal(pct))


def peak_caption(total: Column, change_pct: Column, prev_total: Column,
                 template: str = PEAK_CAPTION,
                 no_previous: str = PEAK_CAPTION_NO_PREVIOUS) -> Column:
    """The peak year's caption, or the no-previous-data form when the change is NULL."""
    with_change = fill(template, total=grouped_digits(total), change=one_decimal(change_pct),
                       prev=grouped_digits(prev_total))
    without = fill(no_previous, total=grouped_digits(total))
    return F.when(total.isNull(), F.lit(None).cast("string")).when(
        change_pct.isNull(), without).otherwise(with_change)
