"""Tax revenue over time: growth, shares, indices, trends and real growth.

The input is a yearly report per jurisdiction, wide by tax source, with every
amount in accounting-style text.  The analyses answer: which sources grow
fastest, how the mix of sources shifted, how much each source grew in
constant (1980) dollars, and how that compares with population growth.

Plan shape: the 13 source columns are unpivoted into one long table
``(jurisdiction_id, year, tax_source, total_value)`` and cleaned with native
expressions (one cleaning expression over one column keeps the stage inside
generated code).  Re-sent report years are folded by a partial aggregate
before the shuffle, so copies never pile up in one task.  Every later step is
a window or aggregate within one series or one jurisdiction-year; after the
fold a series holds at most one row per year, so its group is bounded by the
calendar however large the input grows.  The one global ranking
(:func:`source_growth_ranking`) uses the bucketed
:func:`civitas.operators.sequence`.  Lookups (the price deflator, one row per
year) are joined by Spark's size-checked broadcast; the population comparison
is an equi-join on jurisdiction and year.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import (
    accounting_unreadable,
    change_ratio,
    format_percent,
    humanize_name,
    parse_accounting,
    parse_number,
    ratio,
    strict_sum,
    strip_blanks,
)
from civitas.operators import attach_single_row, index_to_first_overall, nearest_peers, pivot_wide, sequence, series_panels, stacked_bands
from civitas.plans import sql as q
from civitas.sources import checkpoint_table, read_table
from civitas.sources.schemas import REVENUE_NON_SOURCES, REVENUE_SOURCES

START_YEAR = 1980
END_YEAR = 2020
BASE_YEAR = 1980
FIRST_SHEET_YEAR = 1913
SNAPSHOT_YEAR = 2020
FINANCIAL_CORPORATION = "Financial Corporation"
PROPERTY = "Property"
PERSONAL_INCOME = "Personal Income General Fund Revenue"
TREND_SOURCES = (PROPERTY, PERSONAL_INCOME)
QUANTILE_ACCURACY = 10000
PEERS = 10

SERIES = ["jurisdiction_id", "tax_source"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def year_of(text) -> F.Column:
    """Year text (blanks around allowed) to an integer; anything else NULL."""
    t = strip_blanks(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


# --------------------------------------------------------------------------
# DataFrame-level steps
# --------------------------------------------------------------------------

def reports_once(wide: DataFrame, columns: Sequence[str] = REVENUE_SOURCES) -> DataFrame:
    """``(jurisdiction_id, year, ...)`` with the given columns as numbers, one row for each jurisdiction and year.

    A year text that is not an integer gives NULL, which counts as one more
    year, after all others.  Where reports of one year differ, the one with the
    greatest sum of its sources counts as a whole.
    """
    typed = wide.select("jurisdiction_id", year_of("year").alias("year"), *[parse_accounting(c).alias(c) for c in columns])
    # An order by one number lets Spark fold copies in a hash table; one by all values would sort the reports first.
    order = reduce(add, [F.coalesce(c, F.lit(0.0)) for c in columns if c in REVENUE_SOURCES])
    return typed.groupBy("jurisdiction_id", "year").agg(*[F.max_by(c, order).alias(c) for c in columns])


def long_values(wide: DataFrame, sources: Sequence[str] = REVENUE_SOURCES, together: bool = False) -> DataFrame:
    """Wide report text to ``(jurisdiction_id, year, tax_source, label, total_value)``.

    ``tax_source`` is the column name as written and ``label`` its humanized
    form (``Personal Income General Fund Revenue``).  Reports are folded by
    :func:`reports_once` while they are wide, then unpivoted.

    ``together`` keeps each jurisdiction's rows in one partition.  Steps within a
    series and steps within a year then need no further shuffle; the reports are
    moved while they are wide, one row a year instead of one for each source.
    """
    cells = F.array(*[
        F.struct(F.lit(c).alias("tax_source"), F.lit(humanize_name(c)).alias("label"), F.col(c).alias("total_value")) for c in sources
    ])
    reports = reports_once(wide, sources)
    if together:
        # With a given number Spark doesn't merge partitions by their size here, before each report becomes many rows.
        reports = reports.repartition(int(wide.sparkSession.conf.get("spark.sql.shuffle.partitions")), "jurisdiction_id")
    return reports.select("jurisdiction_id", "year", F.inline(cells))


def labelled(long: DataFrame) -> DataFrame:
    """The long table with ``tax_source`` replaced by its humanized label."""
    return long.select("jurisdiction_id", "year", F.col("label").alias("tax_source"), "total_value")


def yearly_change(long: DataFrame, by: Sequence[str] = SERIES, drop_source: str | None = FINANCIAL_CORPORATION) -> DataFrame:
    """Change from the previous reported year within each series.

    ``by=[]`` reproduces an ungrouped lag over the whole table, where a
    series' first year is divided by the previous series' last year.
    """
    last = F.col("year").asc_nulls_last()
    order = [last] if by else [F.col("tax_source"), last]
    w = Window.partitionBy(*by).orderBy(*order)
    out = labelled(long).withColumn(
        "change_from_previous_year", change_ratio(F.col("total_value"), F.lag("total_value").over(w))
    )
    if drop_source:
        out = out.where(F.col("tax_source") != F.lit(drop_source))
    return out


def growth_summary(changes: DataFrame) -> DataFrame:
    """Mean and exact median of the yearly change per series, ranked by mean."""
    x = F.col("change_from_previous_year")
    summary = changes.groupBy(*SERIES).agg(
        F.avg(x).alias("average_change"),
        F.median(x).alias("median_change"),
    )
    # ±Infinity of both signs averages to NaN: report it as missing.
    summary = summary.withColumn("average_change", F.nanvl("average_change", F.lit(None).cast("double")))
    summary = summary.withColumn("median_change", F.nanvl("median_change", F.lit(None).cast("double")))
    w = Window.partitionBy("jurisdiction_id").orderBy(
        F.col("average_change").desc_nulls_last(), F.col("tax_source").asc()
    )
    return summary.withColumn("position", F.row_number().over(w).cast("long"))


def shares(long: DataFrame) -> DataFrame:
    """Each source's share of its year's total over all sources (strict sum)."""
    year_total = strict_sum("total_value", Window.partitionBy("jurisdiction_id", "year"))
    return labelled(long).withColumn("pct_of_total", ratio(F.col("total_value"), year_total))


def mix_peers(share_rows: DataFrame, year: int = SNAPSHOT_YEAR, n: int = PEERS) -> DataFrame:
    """The ``n`` jurisdictions whose mix of tax sources in ``year`` is most like each one's own.

    Jurisdictions without a finite share for every source take no part.  Peers
    are found by :func:`civitas.operators.nearest_peers`, which can miss some.
    """
    one = share_rows.where((F.col("year") == year) & (F.abs("pct_of_total") < float("inf")))
    mixes = one.groupBy("jurisdiction_id").agg(F.sort_array(F.collect_list(F.struct("tax_source", "pct_of_total"))).alias("mix"))
    mixes = mixes.where(F.size("mix") == len(REVENUE_SOURCES)).select(F.col("jurisdiction_id").alias("id"), F.col("mix.pct_of_total").alias("vector"))
    peers = nearest_peers(checkpoint_table(mixes), n)
    return peers.select(F.col("id").alias("jurisdiction_id"), F.col("rank").cast("long"), F.col("peer").alias("peer_id"), "distance")


def share_shift(share_rows: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    """Shares in two years side by side, their difference and its percent text."""
    wide = pivot_wide(
        share_rows, SERIES, "year", "pct_of_total", [start_year, end_year], ["share_start", "share_end"]
    )
    wide = wide.withColumn("total_change", F.col("share_end") - F.col("share_start"))
    wide = wide.withColumn("total_change_label", format_percent("total_change"))
    w = Window.partitionBy("jurisdiction_id").orderBy(F.col("total_change").desc_nulls_last(), F.col("tax_source"))
    return wide.withColumn("position", F.row_number().over(w).cast("long"))


def index_to_first(df: DataFrame, value: str, out: str, by: Sequence[str] = SERIES, order: str = "year") -> DataFrame:
    """``value`` over the value of the series' earliest row; a NULL first value blanks the series."""
    first = F.first(F.col(value), ignorenulls=False).over(Window.partitionBy(*by).orderBy(F.asc_nulls_last(order)))
    return df.withColumn(out, ratio(F.col(value), first))


def revenue_index_rows(long: DataFrame) -> DataFrame:
    return index_to_first(labelled(long), "total_value", "index_on_first")


def index_endpoints(index_rows: DataFrame, start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    return pivot_wide(
        index_rows, SERIES, "year", "index_on_first", [start_year, end_year], ["index_start", "index_end"]
    )


def log_trend(long: DataFrame, sources: Sequence[str] | None = TREND_SOURCES) -> DataFrame:
    """Least-squares fit of ``ln(value) = intercept + slope * t`` per series.

    ``t`` numbers every row of the series by year (gaps ignored); rows whose
    value is not positive are skipped after numbering.  Fewer than two used
    rows give NULL coefficients.
    """
    rows = labelled(long)
    if sources:
        rows = rows.where(F.col("tax_source").isin(list(sources)))
    else:
        rows = rows.where(F.col("tax_source") != F.lit(FINANCIAL_CORPORATION))
    t = F.row_number().over(Window.partitionBy(*SERIES).orderBy(F.asc_nulls_last("year"))).cast("double")
    numbered = rows.withColumn("t", t).withColumn(
        "log_value", F.when(F.col("total_value") > 0, F.log(F.col("total_value")))
    )
    fit = numbered.groupBy(*SERIES).agg(
        F.regr_intercept("log_value", "t").alias("intercept"),
        F.regr_slope("log_value", "t").alias("slope"),
        F.regr_count("log_value", "t").alias("n"),
    )
    enough = F.col("n") >= 2
    return fit.select(
        *SERIES,
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.when(enough, F.col("slope")).alias("slope"),
        F.col("n").cast("long").alias("n"),
    )


def trend_panels(long: DataFrame) -> DataFrame:
    """Points of the faceted line chart: one panel per source and jurisdiction."""
    rows = labelled(long).where(F.col("total_value").isNotNull()).select(
        "jurisdiction_id", F.col("tax_source").alias("panel"), F.col("year").alias("x"), F.col("total_value").alias("y")
    )
    return series_panels(rows, ["jurisdiction_id", "panel"], "x").select(
        "jurisdiction_id", "panel", "x", "y", "point", "x_min", "x_max"
    )


def share_bands(share_rows: DataFrame) -> DataFrame:
    """Stacked area bounds per jurisdiction and year, sources in descending text order."""
    rows = share_rows.where(F.col("pct_of_total").isNotNull())
    return stacked_bands(rows, ["jurisdiction_id", "year"], "tax_source", "pct_of_total").select(
        "jurisdiction_id", "year", "tax_source", "pct_of_total", "lower", "upper"
    )


def deflator(price: DataFrame, base_year: int = BASE_YEAR, first_year: int = FIRST_SHEET_YEAR) -> DataFrame:
    """Yearly CPI relative to the base year; years assigned by sheet position.

    The base row is looked up by its year text before the years are
    reassigned; the job fails unless exactly one row matches.
    """
    base = price.where(strip_blanks("year") == F.lit(str(base_year))).select(
        F.col("average_cpi_u").alias("_base_cpi")
    )
    with_base = attach_single_row(price, base, f"price index row for {base_year}")
    return with_base.select(
        (F.lit(first_year) - 1 + F.col("sheet_row")).cast("int").alias("year"),
        "average_cpi_u",
        ratio(F.col("average_cpi_u"), F.col("_base_cpi")).alias("adjustment"),
    )


def real_growth(index_rows: DataFrame, deflators: DataFrame) -> DataFrame:
    """Revenue in base-year dollars, indexed to the first year with a deflator.

    The deflator table has one row per year, so Spark broadcasts it by its size;
    should it ever be too large for that, adaptive execution splits the years
    with many revenue rows.
    """
    joined = index_rows.join(deflators.select("year", "adjustment"), "year", "inner")
    joined = joined.withColumn("adjusted_dollars", ratio(F.col("total_value"), F.col("adjustment")))
    return index_to_first(joined, "adjusted_dollars", "index_first").select(
        "jurisdiction_id", "year", "tax_source", "total_value", "adjustment", "adjusted_dollars", "index_first"
    )


def population_rows(population: DataFrame, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Population in ``[start, end]`` per jurisdiction, indexed to the range's first year."""
    typed = population.select(
        "jurisdiction_id", year_of("year").alias("year"), parse_number("population").alias("population")
    ).where(F.col("year").between(start, end))
    once = typed.groupBy("jurisdiction_id", "year").agg(F.max("population").alias("population"))
    return index_to_first(once, "population", "pop_index", by=["jurisdiction_id"])


def filled_population(population: DataFrame, start: int = START_YEAR, end: int = END_YEAR, whole: bool = True) -> DataFrame:
    """Population for every year in ``[start, end]`` of the jurisdictions that have or can be given one.

    A year without a readable count lies on the straight line between the
    nearest years that have one, years outside the range included.  Each known
    year brings the years up to the next one, so gaps are filled without a join.
    With ``whole``, a jurisdiction that still lacks a year is left out.  Returns
    ``jurisdiction_id``, ``year``, ``population`` and ``filled``.
    """
    typed = population.select("jurisdiction_id", year_of("year").alias("known"), parse_number("population").alias("population"))
    known = typed.where("known IS NOT NULL AND population IS NOT NULL").groupBy("jurisdiction_id", "known").agg(F.max("population").alias("population"))
    order = Window.partitionBy("jurisdiction_id").orderBy("known")
    spans = known.withColumns({"next": F.lead("known").over(order), "next_population": F.lead("population").over(order)})
    first, last = F.greatest("known", F.lit(start)), F.least(F.coalesce(F.col("next") - 1, "known"), F.lit(end))
    years = spans.where(first <= last).select("*", F.explode(F.sequence(first, last)).alias("year"))
    part = (F.col("year") - F.col("known")) / (F.col("next") - F.col("known"))
    filled = F.col("year") != F.col("known")
    value = F.when(filled, F.col("population") + part * (F.col("next_population") - F.col("population"))).otherwise(F.col("population"))
    complete = F.count(F.lit(1)).over(Window.partitionBy("jurisdiction_id")) == end - start + 1
    rows = years.select("jurisdiction_id", "year", value.alias("population"), filled.alias("filled"))
    return rows.withColumn("complete", complete).where("complete").drop("complete") if whole else rows


def combined_population(filled: DataFrame) -> DataFrame:
    """Population of all jurisdictions per year, indexed on the first year."""
    totals = filled.groupBy("year").agg(
        F.sum("population").alias("population"), F.count(F.lit(1)).alias("jurisdictions"), F.count_if("filled").alias("filled")
    )
    indexed = index_to_first_overall(totals, "population", "year", "pop_index")
    return indexed.withColumn("pop_index", F.when(F.abs("pop_index") < float("inf"), F.col("pop_index")))


def combined_growth(real: DataFrame) -> DataFrame:
    """Real revenue of all jurisdictions per source and year, and its growth among those that report both years.

    ``chain_index`` multiplies the yearly growth up from 1 in the source's first
    year; it ends where growth is unknown.  Per source there is one row a year.
    """
    rows = real.where("adjusted_dollars IS NOT NULL").select("jurisdiction_id", "tax_source", "year", F.col("adjusted_dollars").alias("dollars"))
    series = Window.partitionBy("jurisdiction_id", "tax_source").orderBy("year")
    before = F.when(F.lag("year").over(series) == F.col("year") - 1, F.lag("dollars").over(series))
    totals = rows.withColumn("before", before).groupBy("tax_source", "year").agg(
        F.sum("dollars").alias("total_dollars"), F.count("before").alias("matched"),
        F.sum(F.when(F.col("before").isNotNull(), F.col("dollars"))).alias("now"), F.sum("before").alias("before"),
    )
    growth = F.when(F.col("before") > 0, F.col("now") / F.col("before") - 1)
    upto = Window.partitionBy("tax_source").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    grown = totals.withColumn("growth", growth).withColumn("first", F.row_number().over(Window.partitionBy("tax_source").orderBy("year")) == 1)
    factor = F.when(F.col("first"), 1.0).otherwise(1 + F.col("growth"))
    unbroken = F.count(factor).over(upto) == F.count(F.lit(1)).over(upto)
    return grown.select("tax_source", "year", "total_dollars", "matched", "growth", F.when(unbroken, F.product(factor).over(upto)).alias("chain_index"))


def versus_population(real: DataFrame, pop: DataFrame, tax_source: str = PERSONAL_INCOME) -> DataFrame:
    one = real.where(F.col("tax_source") == F.lit(tax_source)).select(
        "jurisdiction_id", "year", "tax_source", "index_first"
    )
    return one.join(pop.select("jurisdiction_id", "year", "pop_index"), ["jurisdiction_id", "year"], "inner")


def per_resident(real: DataFrame, pop: DataFrame) -> DataFrame:
    """Real revenue per resident, indexed to the series' first year with both values.

    ``pop`` is the population table of :func:`population_rows`, one row per
    jurisdiction and year; the join is on those keys, so every revenue series
    keeps one row per year and the index window stays within one series.
    """
    joined = real.join(pop.select("jurisdiction_id", "year", "population"), ["jurisdiction_id", "year"], "inner")
    joined = joined.withColumn("real_per_resident", ratio(F.col("adjusted_dollars"), F.col("population")))
    return index_to_first(joined, "real_per_resident", "per_resident_index").select(
        "jurisdiction_id", "year", "tax_source", "adjusted_dollars", "population", "real_per_resident",
        "per_resident_index",
    )


def growth_quantiles(changes: DataFrame) -> DataFrame:
    """Approximate quartiles of finite yearly changes per source, all jurisdictions pooled.

    A source's group spans every jurisdiction, so it grows with the input;
    the quantile sketch is merged from partial sketches and never holds the
    group's values.
    """
    x = F.col("change_from_previous_year")
    finite = changes.where(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return finite.groupBy("tax_source").agg(
        F.count(x).alias("n"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "tax_source",
        F.col("n").cast("long").alias("n"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


def quarantine(wide: DataFrame) -> DataFrame:
    """Cells that fail cleaning, and year texts that are not integers, once each."""
    columns = list(REVENUE_SOURCES) + list(REVENUE_NON_SOURCES)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text"), accounting_unreadable(c).alias("bad"))
        for c in columns
    ] + [
        F.struct(F.lit("year").alias("column_name"), F.col("year").alias("raw_text"), (F.col("year").isNotNull() & year_of("year").isNull()).alias("bad"))
    ])
    exploded = wide.select("jurisdiction_id", F.col("year").alias("year_text"), F.inline(cells))
    return exploded.where("bad").drop("bad").distinct()


def source_growth_ranking(real: DataFrame, tax_source: str = PROPERTY, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Jurisdictions ranked by one source's real index in one year.

    The ranking spans all jurisdictions, so it uses
    :func:`civitas.operators.sequence` rather than a single-task window.
    """
    x = F.col("index_first")
    rows = real.where(
        (F.col("tax_source") == F.lit(tax_source)) & (F.col("year") == F.lit(year))
        & x.isNotNull() & (F.abs(x) != F.lit(float("inf")))
    ).select("jurisdiction_id", "index_first")
    return sequence(
        rows,
        order_by=[x.desc(), F.col("jurisdiction_id").asc()],
        position_col="rank",
    ).select("jurisdiction_id", "index_first", "rank")


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def _long(spark: SparkSession, root: str, together: bool = False) -> DataFrame:
    return long_values(read_table(spark, root, "revenue_wide"), together=together)


def revenue_long(spark: SparkSession, root: str) -> DataFrame:
    """One numeric value per jurisdiction, year and tax source."""
    return _long(spark, root).select("jurisdiction_id", "year", "tax_source", "total_value")


def revenue_yearly_change(spark: SparkSession, root: str) -> DataFrame:
    return yearly_change(_long(spark, root))


def revenue_growth_summary(spark: SparkSession, root: str) -> DataFrame:
    return growth_summary(yearly_change(_long(spark, root)))


def revenue_shares(spark: SparkSession, root: str) -> DataFrame:
    return shares(_long(spark, root))


def revenue_mix_peers(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR, n: int = PEERS) -> DataFrame:
    """Jurisdictions with the most similar mix of tax sources, for comparing budgets among peers."""
    return mix_peers(revenue_shares(spark, root), year, n)


def revenue_share_shift(spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    return share_shift(shares(_long(spark, root)), start_year, end_year)


def revenue_index(spark: SparkSession, root: str) -> DataFrame:
    return revenue_index_rows(_long(spark, root))


def revenue_index_endpoints(spark: SparkSession, root: str, start_year: int = START_YEAR, end_year: int = END_YEAR) -> DataFrame:
    return index_endpoints(revenue_index_rows(_long(spark, root)), start_year, end_year)


def revenue_log_trend(spark: SparkSession, root: str, sources: Sequence[str] | None = TREND_SOURCES) -> DataFrame:
    return log_trend(_long(spark, root), sources)


def revenue_trend_panels(spark: SparkSession, root: str) -> DataFrame:
    return trend_panels(_long(spark, root))


def price_deflator(spark: SparkSession, root: str, base_year: int = BASE_YEAR, first_year: int = FIRST_SHEET_YEAR) -> DataFrame:
    return deflator(read_table(spark, root, "price_index"), base_year, first_year)


def revenue_real_growth(spark: SparkSession, root: str, together: bool = False) -> DataFrame:
    """Revenue in base-year dollars per source; for ``together`` see :func:`long_values`."""
    return real_growth(revenue_index_rows(_long(spark, root, together)), price_deflator(spark, root))


def revenue_real_snapshot(spark: SparkSession, root: str, year: int = SNAPSHOT_YEAR) -> DataFrame:
    real = revenue_real_growth(spark, root)
    return real.where(F.col("year") == F.lit(year)).select(
        "jurisdiction_id", "year", "tax_source", "total_value", "adjusted_dollars", "index_first"
    )


def population_index(spark: SparkSession, root: str, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    return population_rows(read_table(spark, root, "population_counts"), start, end)


def population_combined_index(spark: SparkSession, root: str, start: int = START_YEAR, end: int = END_YEAR) -> DataFrame:
    """Combined population of the same jurisdictions in every year, gaps filled in."""
    return combined_population(filled_population(read_table(spark, root, "population_counts"), start, end))


def revenue_combined_index(spark: SparkSession, root: str) -> DataFrame:
    """Real growth of all jurisdictions together per source, whoever enters, leaves or skips years."""
    return combined_growth(revenue_real_growth(spark, root))


def revenue_vs_population(spark: SparkSession, root: str, tax_source: str = PERSONAL_INCOME) -> DataFrame:
    return versus_population(revenue_real_growth(spark, root), population_index(spark, root), tax_source)


def revenue_per_capita_growth(spark: SparkSession, root: str) -> DataFrame:
    """Real revenue per resident per source, and its growth since the first year."""
    return per_resident(revenue_real_growth(spark, root), population_index(spark, root))


def revenue_share_bands(spark: SparkSession, root: str) -> DataFrame:
    return share_bands(shares(_long(spark, root)))


def revenue_growth_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return growth_quantiles(yearly_change(_long(spark, root)))


def revenue_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Cells and year texts of the export that fail cleaning."""
    return quarantine(read_table(spark, root, "revenue_wide"))


def revenue_source_growth_ranking(
    spark: SparkSession, root: str, tax_source: str = PROPERTY, year: int = SNAPSHOT_YEAR
) -> DataFrame:
    return source_growth_ranking(revenue_real_growth(spark, root), tax_source, year)


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

def _year_sql(x: str) -> str:
    t = q.trimmed(x)
    return f"(CASE WHEN regexp_matches({t}, '{INTEGER_TEXT}') THEN TRY_CAST({t} AS INTEGER) END)"


def _label_sql(name: str) -> str:
    return q.humanized(f"'{name}'")  # computed by the engine, independently of humanize_name


_LONG = (
    "long AS (SELECT jurisdiction_id, year, t.tax_source, t.label, t.total_value FROM ("
    "SELECT * FROM (SELECT jurisdiction_id, "
    + _year_sql("year")
    + " AS year, "
    + ", ".join(f"{q.accounting(c)} AS v_{c}" for c in REVENUE_SOURCES)
    + " FROM revenue_wide) QUALIFY row_number() OVER (PARTITION BY jurisdiction_id, year ORDER BY "
    + " + ".join(f"coalesce(v_{c}, 0)" for c in REVENUE_SOURCES)
    + " DESC) = 1) w CROSS JOIN LATERAL (VALUES "
    + ", ".join(f"('{c}', {_label_sql(c)}, w.v_{c})" for c in REVENUE_SOURCES)
    + ") AS t(tax_source, label, total_value))"
)

_LABELLED = "lab AS (SELECT jurisdiction_id, year, label AS tax_source, total_value FROM long)"

LABELLED_LONG_SQL = f"{_LONG}, {_LABELLED}"

REVENUE_LONG_SQL = f"WITH {_LONG} SELECT jurisdiction_id, year, tax_source, total_value FROM long"

_CHANGE = f"""chg AS (
  SELECT *, {q.ratio('total_value', 'prev')} - 1 AS change_from_previous_year
  FROM (SELECT *, lag(total_value) OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year) AS prev FROM lab)),
chg2 AS (SELECT jurisdiction_id, year, tax_source, total_value, change_from_previous_year
         FROM chg WHERE tax_source <> '{FINANCIAL_CORPORATION}')"""

YEARLY_CHANGE_SQL = f"WITH {_LONG}, {_LABELLED}, {_CHANGE} SELECT * FROM chg2"

GROWTH_SUMMARY_SQL = f"""WITH {_LONG}, {_LABELLED}, {_CHANGE},
s AS (
  SELECT jurisdiction_id, tax_source,
         CASE WHEN isnan(avg(change_from_previous_year)) THEN NULL ELSE avg(change_from_previous_year) END AS average_change,
         CASE WHEN isnan(median(change_from_previous_year)) THEN NULL ELSE median(change_from_previous_year) END AS median_change
  FROM chg2 GROUP BY jurisdiction_id, tax_source)
SELECT *, row_number() OVER (PARTITION BY jurisdiction_id ORDER BY average_change DESC NULLS LAST, tax_source) AS position
FROM s"""

_SHARES = f"""sh AS (
  SELECT *, {q.ratio('total_value', 'yt')} AS pct_of_total
  FROM (SELECT *, CASE WHEN count(total_value) OVER y = count(*) OVER y THEN sum(total_value) OVER y END AS yt
        FROM lab WINDOW y AS (PARTITION BY jurisdiction_id, year)))"""

SHARES_SQL = f"WITH {_LONG}, {_LABELLED}, {_SHARES} SELECT jurisdiction_id, year, tax_source, total_value, pct_of_total FROM sh"

SHARE_SHIFT_SQL = f"""WITH {_LONG}, {_LABELLED}, {_SHARES},
w AS (
  SELECT jurisdiction_id, tax_source,
         max(CASE WHEN year = {START_YEAR} THEN pct_of_total END) AS share_start,
         max(CASE WHEN year = {END_YEAR} THEN pct_of_total END) AS share_end
  FROM sh WHERE year IN ({START_YEAR}, {END_YEAR}) GROUP BY jurisdiction_id, tax_source),
c AS (SELECT *, share_end - share_start AS total_change FROM w)
SELECT *, CASE WHEN total_change IS NOT NULL
               THEN CAST(CAST(round_even(total_change * 100, 1) AS DECIMAL(38,1)) AS VARCHAR) || '%' END AS total_change_label,
       row_number() OVER (PARTITION BY jurisdiction_id ORDER BY total_change DESC NULLS LAST, tax_source) AS position
FROM c"""

_INDEX = f"""idx AS (
  SELECT *, {q.ratio('total_value', 'first_value(total_value) OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year)')} AS index_on_first
  FROM lab)"""

INDEX_SQL = f"WITH {_LONG}, {_LABELLED}, {_INDEX} SELECT * FROM idx"

INDEX_ENDPOINTS_SQL = f"""WITH {_LONG}, {_LABELLED}, {_INDEX}
SELECT jurisdiction_id, tax_source,
       max(CASE WHEN year = {START_YEAR} THEN index_on_first END) AS index_start,
       max(CASE WHEN year = {END_YEAR} THEN index_on_first END) AS index_end
FROM idx WHERE year IN ({START_YEAR}, {END_YEAR}) GROUP BY jurisdiction_id, tax_source"""

LOG_TREND_SQL = f"""WITH {_LONG}, {_LABELLED},
n AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year) AS DOUBLE) AS t,
         CASE WHEN total_value > 0 THEN ln(total_value) END AS lv
  FROM lab WHERE tax_source IN ('{PROPERTY}', '{PERSONAL_INCOME}'))
SELECT jurisdiction_id, tax_source,
       CASE WHEN regr_count(lv, t) >= 2 THEN regr_intercept(lv, t) END AS intercept,
       CASE WHEN regr_count(lv, t) >= 2 THEN regr_slope(lv, t) END AS slope,
       CAST(regr_count(lv, t) AS BIGINT) AS n
FROM n GROUP BY jurisdiction_id, tax_source"""

TREND_PANELS_SQL = f"""WITH {_LONG}, {_LABELLED}
SELECT jurisdiction_id, tax_source AS panel, year AS x, total_value AS y,
       row_number() OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year) AS point,
       min(year) OVER (PARTITION BY jurisdiction_id, tax_source) AS x_min,
       max(year) OVER (PARTITION BY jurisdiction_id, tax_source) AS x_max
FROM lab WHERE total_value IS NOT NULL"""

_DEFLATOR = f"""defl AS (
  SELECT CAST({FIRST_SHEET_YEAR} - 1 + sheet_row AS INTEGER) AS year, average_cpi_u,
         {q.ratio('average_cpi_u', f"(SELECT average_cpi_u FROM price_index WHERE {q.trimmed('year')} = '{BASE_YEAR}')")} AS adjustment
  FROM price_index)"""

DEFLATOR_SQL = f"WITH {_DEFLATOR} SELECT * FROM defl"

_REAL = f"""{_LONG}, {_LABELLED}, {_INDEX}, {_DEFLATOR},
rj AS (SELECT i.jurisdiction_id, i.year, i.tax_source, i.total_value, d.adjustment,
              {q.ratio('i.total_value', 'd.adjustment')} AS adjusted_dollars
       FROM idx i JOIN defl d ON d.year = i.year),
real AS (SELECT *, {q.ratio('adjusted_dollars', 'first_value(adjusted_dollars) OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year)')} AS index_first FROM rj)"""

REAL_ROWS_SQL = _REAL

REAL_GROWTH_SQL = f"WITH {_REAL} SELECT * FROM real"

REAL_SNAPSHOT_SQL = (
    f"WITH {_REAL} SELECT jurisdiction_id, year, tax_source, total_value, adjusted_dollars, index_first "
    f"FROM real WHERE year = {SNAPSHOT_YEAR}"
)

_POP = f"""pt AS (
  SELECT jurisdiction_id, {_year_sql('year')} AS year, {q.number('population')} AS population FROM population_counts),
po AS (SELECT jurisdiction_id, year, max(population) AS population FROM pt
       WHERE year BETWEEN {START_YEAR} AND {END_YEAR} GROUP BY jurisdiction_id, year),
pop AS (SELECT *, {q.ratio('population', 'first_value(population) OVER (PARTITION BY jurisdiction_id ORDER BY year)')} AS pop_index FROM po)"""

POPULATION_INDEX_SQL = f"WITH {_POP} SELECT * FROM pop"

VS_POPULATION_SQL = f"""WITH {_REAL}, {_POP}
SELECT r.jurisdiction_id, r.year, r.tax_source, r.index_first, p.pop_index
FROM real r JOIN pop p ON p.jurisdiction_id = r.jurisdiction_id AND p.year = r.year
WHERE r.tax_source = '{PERSONAL_INCOME}'"""

PER_CAPITA_GROWTH_SQL = f"""WITH {_REAL}, {_POP},
pc AS (
  SELECT r.jurisdiction_id, r.year, r.tax_source, r.adjusted_dollars, p.population,
         {q.ratio('r.adjusted_dollars', 'p.population')} AS real_per_resident
  FROM real r JOIN pop p ON p.jurisdiction_id = r.jurisdiction_id AND p.year = r.year)
SELECT *, {q.ratio('real_per_resident', 'first_value(real_per_resident) OVER (PARTITION BY jurisdiction_id, tax_source ORDER BY year)')} AS per_resident_index
FROM pc"""

SHARE_BANDS_SQL = f"""WITH {_LONG}, {_LABELLED}, {_SHARES},
b AS (
  SELECT jurisdiction_id, year, tax_source, pct_of_total,
         coalesce(sum(pct_of_total) OVER (PARTITION BY jurisdiction_id, year, pct_of_total < 0 ORDER BY tax_source DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower
  FROM sh WHERE pct_of_total IS NOT NULL)
SELECT *, lower + pct_of_total AS upper FROM b"""

SOURCE_GROWTH_RANKING_SQL = f"""WITH {_REAL}
SELECT jurisdiction_id, index_first,
       row_number() OVER (ORDER BY index_first DESC, jurisdiction_id) AS rank
FROM real WHERE tax_source = '{PROPERTY}' AND year = {SNAPSHOT_YEAR}
  AND index_first IS NOT NULL AND NOT isinf(index_first)"""

_QUARANTINE_COLUMNS = list(REVENUE_SOURCES) + list(REVENUE_NON_SOURCES)

QUARANTINE_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT jurisdiction_id, year AS year_text, '{c}' AS column_name, {c} AS raw_text FROM revenue_wide "
    f"WHERE {c} IS NOT NULL AND {q.trimmed(c)} <> '' AND {q.accounting(c)} IS NULL"
    for c in _QUARANTINE_COLUMNS
) + f" UNION ALL SELECT jurisdiction_id, year, 'year', year FROM revenue_wide WHERE year IS NOT NULL AND {_year_sql('year')} IS NULL)"

POPULATION_COMBINED_SQL = f"""WITH known AS (
  SELECT jurisdiction_id, {_year_sql('year')} AS year, max({q.number('population')}) AS population FROM population_counts
  WHERE {_year_sql('year')} IS NOT NULL AND {q.number('population')} IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT jurisdiction_id, y::INT AS year FROM (SELECT DISTINCT jurisdiction_id FROM known) CROSS JOIN generate_series({START_YEAR}, {END_YEAR}) t(y)),
filled AS (
  SELECT g.jurisdiction_id, g.year, g.year <> a.year AS filled,
         a.population + CASE WHEN g.year = a.year THEN 0 ELSE (b.population - a.population) * (g.year - a.year) / (b.year - a.year) END AS population
  FROM grid g ASOF LEFT JOIN known a ON a.jurisdiction_id = g.jurisdiction_id AND g.year >= a.year
  ASOF LEFT JOIN known b ON b.jurisdiction_id = g.jurisdiction_id AND g.year <= b.year),
whole AS (SELECT jurisdiction_id FROM filled GROUP BY 1 HAVING count(population) = count(*))
SELECT year, sum(population) AS population, count(*) AS jurisdictions, count(*) FILTER (filled) AS filled,
       sum(population) / nullif(first(sum(population)) OVER (ORDER BY year), 0) AS pop_index
FROM filled JOIN whole USING (jurisdiction_id) GROUP BY year"""

COMBINED_INDEX_SQL = f"""WITH RECURSIVE {_REAL},
r AS (SELECT jurisdiction_id, tax_source, year, adjusted_dollars AS dollars FROM real WHERE adjusted_dollars IS NOT NULL),
t AS (
  SELECT r.tax_source, r.year, sum(r.dollars) AS total_dollars, count(b.dollars) AS matched,
         CASE WHEN sum(b.dollars) > 0 THEN sum(r.dollars) FILTER (b.dollars IS NOT NULL) / sum(b.dollars) - 1 END AS growth,
         row_number() OVER (PARTITION BY r.tax_source ORDER BY r.year) AS n
  FROM r LEFT JOIN r b ON b.jurisdiction_id = r.jurisdiction_id AND b.tax_source = r.tax_source AND b.year = r.year - 1
  GROUP BY r.tax_source, r.year),
chain AS (
  SELECT tax_source, n, 1::DOUBLE AS chain_index FROM t WHERE n = 1
  UNION ALL SELECT t.tax_source, t.n, c.chain_index * (1 + t.growth) FROM chain c JOIN t ON t.tax_source = c.tax_source AND t.n = c.n + 1)
SELECT tax_source, year, total_dollars, matched, growth, chain_index FROM t JOIN chain USING (tax_source, n)"""
