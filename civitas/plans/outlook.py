"""How sound a jurisdiction's revenue is: checks of its reports, downturns, forecasts and its fiscal profile.

All start from the long revenue table of :mod:`civitas.plans.revenue`, in which a
series (one source of one jurisdiction) has one row a year.  Windows and groups
here are a series, a jurisdiction's year or a jurisdiction, so the calendar and
the number of sources bound them, however many jurisdictions there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import format_thousands, humanize_name, strict_sum
from civitas.operators import pivot_wide, sequence
from civitas.plans import revenue
from civitas.plans.revenue import FINANCIAL_CORPORATION, SERIES, labelled, reports_once
from civitas.sources import read_table
from civitas.sources.schemas import REVENUE_SOURCES

SHEET_YEARS = (1980, 1990, 2000, 2010, 2020)
# The stated total and the 13 sources are each rounded by at most a half.
ALLOWANCE = 7
LAST_FIT_YEAR = 2010
LAST_YEAR = 2020
HORIZON = 2030
TOTAL = "Total"
LABELS = sorted(humanize_name(c) for c in REVENUE_SOURCES)


def summary_sheet(long: DataFrame, years: Sequence[int] = SHEET_YEARS) -> DataFrame:
    """Each jurisdiction's sources and their total side by side for some years, as text, largest in the last year first."""
    names = [f"y{year}" for year in years]
    rows = labelled(long).where(F.col("year").isin(*years))
    wide = pivot_wide(rows, SERIES, "year", "total_value", list(years), names)
    totals = wide.groupBy("jurisdiction_id").agg(*[strict_sum(c).alias(c) for c in names])
    both = wide.select("jurisdiction_id", "tax_source", F.lit(0).alias("last"), *names).union(totals.select("jurisdiction_id", F.lit(TOTAL), F.lit(1), *names))
    order = Window.partitionBy("jurisdiction_id").orderBy("last", F.desc_nulls_last(names[-1]), "tax_source")
    return both.withColumn("line", F.row_number().over(order)).select("jurisdiction_id", "tax_source", "line", *[format_thousands(c).alias(c) for c in names])


def totals_check(wide: DataFrame, allowance: float = ALLOWANCE) -> DataFrame:
    """Each report's stated total against the sum of its sources."""
    reports = reports_once(wide, [*REVENUE_SOURCES, "total_taxes"])
    source_total = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in REVENUE_SOURCES])
    missing = reduce(add, [F.col(c).isNull().cast("long") for c in REVENUE_SOURCES])
    summed = reports.select("jurisdiction_id", "year", F.col("total_taxes").alias("stated_total"), source_total.alias("source_total"), missing.alias("missing_sources"))
    difference = F.col("stated_total") - F.col("source_total")
    return summed.withColumn("difference", difference).withColumn("agrees", F.abs("difference") <= allowance)


def downturns(real: DataFrame) -> DataFrame:
    """Each series' deepest fall from an earlier peak in real terms, and the years of peak, trough and recovery."""
    rows = real.where("adjusted_dollars IS NOT NULL").select(*SERIES, "year", F.col("adjusted_dollars").alias("dollars"))
    whole = Window.partitionBy(*SERIES)
    peak = F.max("dollars").over(whole.orderBy("year").rowsBetween(Window.unboundedPreceding, 0))
    fallen = rows.withColumn("peak", peak).withColumn("fall", F.when(F.col("peak") > 0, F.col("dollars") / F.col("peak") - 1))
    # The lowest fall, in its earliest year.
    worst = F.min(F.when(F.col("fall").isNotNull(), F.struct("fall", "year", "peak"))).over(whole)
    marked = fallen.withColumn("worst", worst)
    fell = F.col("worst.fall") < 0
    return marked.groupBy(*SERIES).agg(
        F.first("worst.fall").alias("decline"),
        F.min(F.when(fell & (F.col("dollars") == F.col("worst.peak")), F.col("year"))).alias("peak_year"),
        F.min(F.when(fell, F.col("worst.year"))).alias("trough_year"),
        F.min(F.when(fell & (F.col("year") > F.col("worst.year")) & (F.col("dollars") >= F.col("worst.peak")), F.col("year"))).alias("recovery_year"),
    )


def trend_backtest(rows: DataFrame, last_fit_year: int = LAST_FIT_YEAR) -> DataFrame:
    """Errors of the log-linear trend and of the last fitted value as forecasts for the years after ``last_fit_year``.

    ``rows`` are labelled series; those without a year are left out.
    """
    series = Window.partitionBy(*SERIES)
    t = F.row_number().over(series.orderBy("year")).cast("double")
    numbered = rows.where("year IS NOT NULL").withColumn("t", t)
    positive = F.col("total_value") > 0
    fits = positive & (F.col("year") <= last_fit_year)
    log = F.when(fits, F.log("total_value"))
    fitted = numbered.withColumns({
        "n_fit": F.count(log).over(series), "slope": F.regr_slope(log, "t").over(series), "intercept": F.regr_intercept(log, "t").over(series),
        "last": F.max_by("total_value", F.when(fits, F.col("year"))).over(series),
    })
    tested = positive & (F.col("year") > last_fit_year)
    trend = F.when(tested & (F.col("n_fit") >= 2), F.abs(F.exp(F.col("intercept") + F.col("slope") * F.col("t")) / F.col("total_value") - 1))
    naive = F.when(tested & (F.col("n_fit") >= 1), F.abs(F.col("last") / F.col("total_value") - 1))
    return fitted.groupBy(*SERIES).agg(
        F.first("n_fit").alias("n_fit"), F.count_if(tested).alias("n_test"), F.avg(trend).alias("trend_error"), F.avg(naive).alias("naive_error")
    )


def source_correlation(real: DataFrame) -> DataFrame:
    """How the yearly real growth of every two sources moves together, over all jurisdictions and years."""
    series = Window.partitionBy(*SERIES).orderBy("year")
    dollars, before = F.col("adjusted_dollars"), F.lag("adjusted_dollars").over(series)
    growth = F.when((F.lag("year").over(series) == F.col("year") - 1) & (before > 0) & (dollars > 0), F.log(dollars / before))
    grown = real.select("jurisdiction_id", "year", F.struct(F.col("tax_source").alias("source"), growth.alias("growth")).alias("g")).where("g.growth IS NOT NULL")
    # At most 13 growths a year, so at most 78 pairs.
    years = grown.groupBy("jurisdiction_id", "year").agg(F.collect_list("g").alias("all"))
    pairs = F.transform("all", lambda a: F.transform(F.filter("all", lambda b: b["source"] > a["source"]), lambda b: F.struct(
        a["source"].alias("source_a"), b["source"].alias("source_b"), a["growth"].alias("a"), b["growth"].alias("b"))))
    found = years.select(F.inline(F.flatten(pairs)))
    every = F.array(*[F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b")) for a in LABELS for b in LABELS if a < b])
    grid = real.sparkSession.range(1).select(F.inline(every)).select("*", F.lit(None).cast("double").alias("a"), F.lit(None).cast("double").alias("b"))
    either = F.count_if((F.col("a") < 0) | (F.col("b") < 0))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return found.union(grid).groupBy("source_a", "source_b").agg(
        F.count("a").alias("n"), F.when(varies, F.corr("a", "b")).alias("correlation"), F.try_divide(F.count_if((F.col("a") < 0) & (F.col("b") < 0)), either).alias("fell_together")
    )


def fiscal_profile(share_rows: DataFrame, real: DataFrame, population: DataFrame, year: int = LAST_YEAR) -> DataFrame:
    """One line per jurisdiction: main source, dependence on few sources, real revenue per resident and its growth."""
    finite = F.when(F.abs("pct_of_total") < float("inf"), F.col("pct_of_total"))
    whole = F.count(finite) == len(REVENUE_SOURCES)
    main = F.min(F.struct((-finite).alias("less"), F.col("tax_source").alias("source")))
    mixes = share_rows.where(F.col("year") == year).groupBy("jurisdiction_id").agg(
        F.when(whole, main["source"]).alias("largest_source"), F.when(whole, -main["less"]).alias("largest_share"), F.when(whole, F.sum(finite * finite)).alias("concentration")
    )
    yearly = real.groupBy("jurisdiction_id", "year").agg(strict_sum("adjusted_dollars").alias("total")).where("total IS NOT NULL")
    growth = yearly.groupBy("jurisdiction_id").agg(
        F.max(F.when(F.col("year") == year, F.col("total"))).alias("real_revenue"), F.min("year").alias("first_year"), F.min_by("total", "year").alias("first")
    )
    residents = population.where(F.col("year") == year).select("jurisdiction_id", "population")
    joined = mixes.join(growth, "jurisdiction_id", "left").join(residents, "jurisdiction_id", "left")
    profile = joined.select(
        *mixes.columns, "real_revenue", "first_year", (F.try_divide("real_revenue", "first") - 1).alias("real_growth"), F.try_divide("real_revenue", "population").alias("per_resident")
    )
    return sequence(profile, [F.desc_nulls_last("real_growth"), F.col("jurisdiction_id")], position_col="growth_rank")


def revenue_outlook(long: DataFrame, population: DataFrame, last_year: int = LAST_YEAR, horizon: int = HORIZON) -> DataFrame:
    """Each jurisdiction's forecast revenue for the years after ``last_year``, next to its projected population.

    A source follows its log-linear trend if that has predicted better than its
    last value would have, and otherwise keeps its latest positive value.
    """
    rows = long.where(F.col("year") <= last_year)
    tests = trend_backtest(labelled(rows)).select(*SERIES, F.coalesce(F.col("trend_error") < F.col("naive_error"), F.lit(False)).alias("trends"))
    series = labelled(rows).groupBy(*SERIES).agg(
        F.max("year").alias("until"), F.count(F.lit(1)).alias("t"), F.max_by("total_value", F.when(F.col("total_value") > 0, F.col("year"))).alias("latest")
    ).where(F.col("until") == last_year)
    fitted = series.join(tests, SERIES).join(revenue.log_trend(rows, LABELS).drop("n"), SERIES)
    ahead = fitted.withColumn("year", F.explode(F.sequence(F.lit(last_year + 1), F.lit(horizon))))
    trend = F.exp(F.col("intercept") + F.col("slope") * (F.col("t") + F.col("year") - last_year))
    forecasts = ahead.groupBy("jurisdiction_id", "year").agg(
        F.sum(F.when(F.col("trends"), trend).otherwise(F.coalesce("latest", F.lit(0.0)))).alias("revenue"), F.count_if("trends").alias("trend_sources")
    )
    residents = revenue.filled_population(population, last_year + 1, horizon, whole=False).select("jurisdiction_id", "year", F.col("population").alias("residents"))
    return forecasts.join(residents, ["jurisdiction_id", "year"], "left").withColumn("per_resident", F.try_divide("revenue", "residents"))


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def _long(spark: SparkSession, root: str) -> DataFrame:
    return revenue.long_values(read_table(spark, root, "revenue_wide"))


def revenue_summary_sheet(spark: SparkSession, root: str, years: Sequence[int] = SHEET_YEARS) -> DataFrame:
    """Printable sheet of each jurisdiction's sources for selected years."""
    return summary_sheet(_long(spark, root), years)


def revenue_totals_check(spark: SparkSession, root: str, allowance: float = ALLOWANCE) -> DataFrame:
    """Reports whose stated total doesn't fit their sources."""
    return totals_check(read_table(spark, root, "revenue_wide"), allowance)


def revenue_downturns(spark: SparkSession, root: str) -> DataFrame:
    """How far each source fell in real terms, and when it recovered."""
    return downturns(revenue.revenue_real_growth(spark, root))


def revenue_trend_backtest(spark: SparkSession, root: str, last_fit_year: int = LAST_FIT_YEAR) -> DataFrame:
    """Whether the log-linear trend has predicted later revenue."""
    return trend_backtest(labelled(_long(spark, root)).where(F.col("tax_source") != FINANCIAL_CORPORATION), last_fit_year)


def revenue_source_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Which sources rise and fall together in real terms."""
    return source_correlation(revenue.revenue_real_growth(spark, root, together=True))


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

_TEXT = "CASE WHEN round_even({0}, 0) = 0 THEN '0' ELSE format('{{:,}}', round_even({0}, 0)::HUGEINT) END"
_YEARS = ", ".join(f"max(total_value) FILTER (year = {y}) AS y{y}" for y in SHEET_YEARS)
_SUMS = ", ".join(f"CASE WHEN count(y{y}) = count(*) THEN sum(y{y}) END" for y in SHEET_YEARS)
_TEXTS = ", ".join(f"CASE WHEN y{y} IS NOT NULL THEN {_TEXT.format(f'y{y}')} END AS y{y}" for y in SHEET_YEARS)

SUMMARY_SHEET_SQL = f"""WITH {revenue.LABELLED_LONG_SQL},
wide AS (SELECT jurisdiction_id, tax_source, 0 AS last, {_YEARS} FROM lab WHERE year IN {SHEET_YEARS} GROUP BY 1, 2),
both_kinds AS (SELECT * FROM wide UNION ALL SELECT jurisdiction_id, '{TOTAL}', 1, {_SUMS} FROM wide GROUP BY 1)
SELECT jurisdiction_id, tax_source, row_number() OVER (PARTITION BY jurisdiction_id ORDER BY last, y{SHEET_YEARS[-1]} DESC NULLS LAST, tax_source) AS line, {_TEXTS}
FROM both_kinds"""

DOWNTURNS_SQL = f"""WITH {revenue.REAL_ROWS_SQL},
r AS (SELECT jurisdiction_id, tax_source, year, adjusted_dollars AS d, max(adjusted_dollars) OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year) AS peak
      FROM real WHERE adjusted_dollars IS NOT NULL),
low AS (SELECT jurisdiction_id, tax_source, min(d / peak - 1) FILTER (peak > 0) AS decline FROM r GROUP BY 1, 2),
trough AS (SELECT l.*, min(r.year) AS trough_year, arg_min(r.peak, r.year) AS top FROM low l LEFT JOIN r ON r.jurisdiction_id = l.jurisdiction_id
           AND r.tax_source = l.tax_source AND peak > 0 AND d / peak - 1 = decline AND decline < 0 GROUP BY ALL)
SELECT t.jurisdiction_id, t.tax_source, decline, trough_year, min(r.year) FILTER (r.d = top) AS peak_year,
       min(r.year) FILTER (r.year > trough_year AND r.d >= top) AS recovery_year
FROM trough t JOIN r USING (jurisdiction_id, tax_source) GROUP BY ALL"""

TREND_BACKTEST_SQL = f"""WITH {revenue.LABELLED_LONG_SQL},
n AS (SELECT jurisdiction_id, tax_source, year, total_value AS v, row_number() OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year) AS t
      FROM lab WHERE year IS NOT NULL AND tax_source <> '{FINANCIAL_CORPORATION}'),
p AS (SELECT *, year <= {LAST_FIT_YEAR} AS early FROM n WHERE v > 0),
fit AS (SELECT jurisdiction_id, tax_source, count(*) AS n_fit, regr_slope(ln(v), t) AS b, regr_intercept(ln(v), t) AS a, arg_max(v, year) AS last
        FROM p WHERE early GROUP BY 1, 2)
SELECT s.jurisdiction_id, s.tax_source, coalesce(any_value(n_fit), 0) AS n_fit, count(v) AS n_test,
       avg(CASE WHEN n_fit >= 2 THEN abs(exp(a + b * t) / v - 1) END) AS trend_error, avg(abs(last / v - 1)) AS naive_error
FROM (SELECT DISTINCT jurisdiction_id, tax_source FROM n) s LEFT JOIN fit USING (jurisdiction_id, tax_source)
LEFT JOIN (SELECT * FROM p WHERE NOT early) l USING (jurisdiction_id, tax_source) GROUP BY 1, 2"""

SOURCE_CORRELATION_SQL = f"""WITH {revenue.REAL_ROWS_SQL},
g AS (SELECT x.jurisdiction_id, x.year, x.tax_source AS s, ln(x.adjusted_dollars / y.adjusted_dollars) AS g
      FROM real x JOIN real y ON y.jurisdiction_id = x.jurisdiction_id AND y.tax_source = x.tax_source AND y.year = x.year - 1
      WHERE x.adjusted_dollars > 0 AND y.adjusted_dollars > 0)
SELECT a.s AS source_a, b.s AS source_b, count(*) AS n, corr(a.g, b.g) AS correlation,
       count(*) FILTER (a.g < 0 AND b.g < 0) / count(*) FILTER (a.g < 0 OR b.g < 0) AS fell_together
FROM g a JOIN g b ON a.jurisdiction_id = b.jurisdiction_id AND a.year = b.year AND a.s < b.s GROUP BY 1, 2"""
