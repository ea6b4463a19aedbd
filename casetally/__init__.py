"""casetally: Spark-native analytics for annual case-count tables.

The package turns a table of reported case counts (district, age band, sex,
year) into the figures a public-health dashboard shows: cleaned labels,
slices, totals, breakdowns, shares, trends, dominant categories, peak years,
captions and downloads. Every step is a DataFrame transformation, so one job
answers one selection or thousands of them.
"""

__version__ = "0.1.0"
