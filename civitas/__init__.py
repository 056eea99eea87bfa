"""civitas: Spark analyses of civic open data.

Public-finance, migration and housing exports arrive as text-heavy tables.
This package loads them with declared schemas, cleans them with native Spark
column expressions, and runs the analyses (spending concentration, revenue
growth and deflation, origin-destination roll-ups, permit counts, chart and
map tables) as lazy DataFrame plans that scale with the input.

Layout:
    functions  column expressions (text, numbers, dates, ratios, geography)
    operators  DataFrame to DataFrame building blocks (ranking, reshaping,
               de-duplication, chart bounds, joins)
    sources    readers with declared schemas, the workbook scanner, sinks
    plans      the analyses themselves and the whole jobs that write tables
    streaming  incremental versions of the jobs over append-only streams
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
