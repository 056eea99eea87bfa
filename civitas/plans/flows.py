"""County-to-county migration: where movers from a focus area go, and who gains.

The worksheet is an edge list: A is the reporting county, B the other place
(a county, or a region abroad).  Outflow is ``a_to_b_counterflow``, inflow
``b_to_a_flow`` and net ``net_migration_b_to_a`` (negative: A loses people).
The analyses roll edges up to destination states, counties, media markets
and map vertices, and rank them.

Plan shape: the worksheet is read with positional names and a declared
schema; the focus-area filter is pushed into the Parquet scan before the one
de-duplicating shuffle (on the four place codes, which identify an edge).
Every roll-up is a ``groupBy`` with map-side partial aggregation, so a hot
destination is reduced per partition before it moves.  Results are one row
per state, county or market; rankings over them use
:func:`civitas.operators.sequence`, which numbers ranges of the order in
parallel.  The market crosswalk
and county outlines are fixed-size lookups joined after aggregation (the
crosswalk by size-checked broadcast), and shares use a one-row total attached
by broadcast cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import albers_xy, distance_km, name_columns, not_in_keep_null, parse_accounting, place_code, ratio, sign_class, strict_sum, sum_or_zero
from civitas.operators import chain_groups, distinct_rows, map_columns, rename_columns, rescale_fill, select_columns, sequence, top_n_with_ties
from civitas.plans import sql as q
from civitas.sources import checkpoint_table, read_table
from civitas.sources.schemas import COUNTY_FLOWS, FLOW_COLUMNS, MARKET_CROSSWALK

# The focus area: five counties of one state.
FOCUS_STATE = "Hudsonia"
FOCUS_COUNTIES = ("Bronwick County", "Kingsmere County", "Newhaven County", "Queensbury County", "Richter County")
# States bordering the focus area (the focus state included), left out of "distant" roll-ups.
NEIGHBOURS = ("Hudsonia", "Lakonia", "Ostwald", "Verdmont", "Keystoria", "Nutmeg Bay", "Pinecrest")
TARGET_STATE = "Palmetta"
TARGET_STATE_ABBV = "PM"
TOP_N = 10
EXCHANGE_FLOOR = 1000.0
# Moves beyond this distance count as long ones.
FAR_KM = 500.0

CODES = ["state_code_geo_a", "fips_county_code_geo_a", "state_code_geo_b", "fips_county_code_geo_b"]
EDGE_COLUMNS = CODES + [
    "state_name_geo_a", "county_name_geo_a", "state_name_geo_b", "county_name_geo_b",
    "b_to_a_flow", "a_to_b_counterflow", "net_migration_b_to_a", "gross_migration_a_and_b",
]
FOCUS_COLUMNS = CODES + [
    "county_name_geo_a", "state_name_geo_b", "county_name_geo_b",
    "b_to_a_flow", "a_to_b_counterflow", "net_migration_b_to_a",
]
# The focus edges with the margins of error of the outflow and the net, for roll-ups that carry them.
FOCUS_MOE_COLUMNS = FOCUS_COLUMNS + ["b_to_a_flow_moe", "a_to_b_counterflow_moe", "net_migration_b_to_a_moe"]

OUT = "a_to_b_counterflow"
IN = "b_to_a_flow"
NET = "net_migration_b_to_a"
IN_MOE = "b_to_a_flow_moe"
OUT_MOE = "a_to_b_counterflow_moe"
NET_MOE = "net_migration_b_to_a_moe"
# Margins of error are published at the 90% level: moe = 1.645 * standard error.
MOE_Z = 1.645
# Critical |z| for calling two estimates different at the 90% level.
Z_90 = 1.645
# Reliability classes by coefficient of variation: up to 12% high, up to 40% medium, above low.
CV_HIGH = 0.12
CV_MEDIUM = 0.40


# --------------------------------------------------------------------------
# DataFrame-level steps
# --------------------------------------------------------------------------

def name_worksheet(sheet: DataFrame) -> DataFrame:
    """Name a headerless 16-column worksheet by position and apply the declared types."""
    named = name_columns(sheet, FLOW_COLUMNS)
    return named.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in COUNTY_FLOWS.fields])


def edges_once(edges: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per edge, narrowed to ``columns`` (which must include the four place codes).

    A re-sent row repeats the edge's four place codes and every other value,
    so distinct rows are distinct edges; hashing whole rows avoids the sort
    of a keyed de-duplication.  Narrowing first means the shuffle moves only
    the columns later steps read.
    """
    if columns is not None:
        edges = edges.select(*columns)
    return edges.distinct()


def sheet_rows(sheet: DataFrame) -> DataFrame:
    """Flow rows of printed, headerless sheets, named by position and typed, each row once.

    Titles and footnotes fill only a row's first cell and are left out; numbers
    are printed with thousands separators.
    """
    cells = select_columns(sheet, (1, len(FLOW_COLUMNS)))
    printed = cells.where(F.coalesce(*cells.columns[1:]).isNotNull())
    typed = map_columns(printed, [(9, len(FLOW_COLUMNS))], parse_accounting)
    return distinct_rows(rename_columns(typed, {name: at for at, name in enumerate(FLOW_COLUMNS, 1)}))


def code_check(edges: DataFrame) -> DataFrame:
    """Flag rows whose place codes are malformed (they are kept)."""
    def three(c: str) -> F.Column:
        return F.coalesce(F.length(c) == 3, F.lit(False))

    county_b = F.col("fips_county_code_geo_b")
    ok = (
        three("state_code_geo_a") & three("fips_county_code_geo_a") & three("state_code_geo_b")
        & (county_b.isNull() | F.coalesce(county_b.rlike("^[0-9]{3}$"), F.lit(False)))
    )
    return edges.select(*EDGE_COLUMNS, ok.alias("code_ok"))


def focus_edges(
    edges: DataFrame,
    state: str = FOCUS_STATE,
    counties: Sequence[str] = FOCUS_COUNTIES,
    columns: Sequence[str] = FOCUS_COLUMNS,
) -> DataFrame:
    """Edges reported by the focus counties, each edge once."""
    focus = edges.where((F.col("state_name_geo_a") == F.lit(state)) & F.col("county_name_geo_a").isin(list(counties)))
    return edges_once(focus, columns)


def distant(edges: DataFrame, neighbours: Sequence[str] = NEIGHBOURS) -> DataFrame:
    """Edges whose B state is not a neighbour; a missing state name is kept."""
    return edges.where(not_in_keep_null("state_name_geo_b", neighbours))


def with_share(totals: DataFrame, value: str, out: str) -> DataFrame:
    """``value`` over the sum of ``value`` over all rows (one broadcast total row)."""
    grand = totals.agg(F.sum(value).alias("_grand"))
    return totals.crossJoin(F.broadcast(grand)).withColumn(out, ratio(F.col(value), F.col("_grand"))).drop("_grand")


def ranked(totals: DataFrame, order_by, position_col: str = "rank") -> DataFrame:
    """Number the rows of a roll-up 1.. in ``order_by`` order, without a one-task sort of unbounded input."""
    return sequence(totals, order_by, position_col=position_col)


def by_state(edges: DataFrame, measure: str, descending: bool = True) -> DataFrame:
    """Roll edges up to B states with share and rank (descending or ascending total)."""
    totals = edges.groupBy("state_name_geo_b").agg(sum_or_zero(measure).alias("total_state"))
    totals = with_share(totals, "total_state", "pct")
    total = F.col("total_state")
    order = [total.desc() if descending else total.asc(), F.col("state_name_geo_b").asc_nulls_last()]
    return ranked(totals, order).select("state_name_geo_b", "total_state", "pct", "rank")


def top_states_per_origin(edges: DataFrame, origin: Sequence[str], measure: str = OUT, n: int = TOP_N) -> DataFrame:
    """Each origin's top ``n`` B states by share of its own total, ties kept.

    A county's states are a bounded group (one row per state after the
    partial aggregate), so the share and the rank are windows per county.
    """
    origin = list(origin)
    totals = edges.groupBy(*origin, "state_name_geo_b").agg(sum_or_zero(measure).alias("total_state"))
    county_total = strict_sum("total_state", Window.partitionBy(*origin))
    shares = totals.withColumn("pct", ratio(F.col("total_state"), county_total))
    return top_n_with_ties(shares, origin, "pct", n).select(*origin, "state_name_geo_b", "total_state", "pct", "rank")


def target_counties(edges: DataFrame, target_state: str = TARGET_STATE) -> DataFrame:
    """Outflow to each county of the target state with state-wide share and rank."""
    rows = edges.where(F.col("state_name_geo_b") == F.lit(target_state)).withColumn(
        "county_fips_full", place_code("state_code_geo_b", "fips_county_code_geo_b")
    )
    totals = rows.groupBy("county_fips_full", "county_name_geo_b").agg(sum_or_zero(OUT).alias("total_flow"))
    totals = with_share(totals, "total_flow", "pct_of_total_flow")
    order = [F.col("total_flow").desc(), F.col("county_fips_full").asc(), F.col("county_name_geo_b").asc_nulls_last()]
    return ranked(totals, order).select(
        "county_fips_full", "county_name_geo_b", "total_flow", "pct_of_total_flow", "rank"
    )


def per_place(edges: DataFrame, aggs: dict) -> DataFrame:
    """Partial roll-up per B place code, before the crosswalk join."""
    keyed = edges.withColumn("county_fips_full", place_code("state_code_geo_b", "fips_county_code_geo_b"))
    return keyed.groupBy("county_fips_full").agg(*[e.alias(name) for name, e in aggs.items()])


def to_markets(per_county: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Attach media markets; places without a crosswalk row drop out."""
    return per_county.join(crosswalk, per_county["county_fips_full"] == crosswalk["county_fips"], "inner").drop(
        "county_fips"
    )


def target_markets(edges: DataFrame, crosswalk: DataFrame, target_state: str = TARGET_STATE) -> DataFrame:
    rows = edges.where(F.col("state_name_geo_b") == F.lit(target_state))
    per_county = per_place(rows, {"flow": sum_or_zero(OUT)})
    totals = to_markets(per_county, crosswalk).groupBy("media_market").agg(F.sum("flow").alias("total_flow"))
    totals = with_share(totals, "total_flow", "pct_of_total_flow")
    order = [F.col("total_flow").desc(), F.col("media_market").asc()]
    return ranked(totals, order).select("media_market", "total_flow", "pct_of_total_flow", "rank")


def target_map(shapes: DataFrame, counties: DataFrame, state_abbv: str = TARGET_STATE_ABBV) -> DataFrame:
    """Target-state outline vertices with each county's outflow and a 0..1 fill."""
    vertices = shapes.where(F.col("state_abbv") == F.lit(state_abbv))
    joined = vertices.join(
        counties.select("county_fips_full", "total_flow", "pct_of_total_flow"),
        vertices["county_fips"] == counties["county_fips_full"],
        "left",
    )
    return rescale_fill(joined, "total_flow").select(
        "order", "long", "lat", "group", "county_fips", "total_flow", "pct_of_total_flow", "fill"
    )


def net_by_county(edges: DataFrame) -> DataFrame:
    """Strict net total per B place code: any missing value blanks the total."""
    keyed = edges.withColumn("county_fips", place_code("state_code_geo_b", "fips_county_code_geo_b"))
    return keyed.groupBy("county_fips").agg(strict_sum(NET).alias("total_flow"))


def sign_map(shapes: DataFrame, net: DataFrame, parallels=(39.0, 45.0), origin=(23.0, -96.0)) -> DataFrame:
    """Every outline vertex with its county's net total, sign class and Albers x, y."""
    joined = shapes.join(net, "county_fips", "left")
    x, y = albers_xy("long", "lat", parallels, origin)
    return joined.select(
        "order", "long", "lat", "group", "county_fips", "total_flow",
        sign_class("total_flow").alias("pos_neg_indicator"),
        x.alias("x"), y.alias("y"),
    )


def net_by_market(edges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    per_county = per_place(edges, {"flow": sum_or_zero(NET)})
    totals = to_markets(per_county, crosswalk).groupBy("media_market").agg(F.sum("flow").alias("total_flow"))
    order = [F.col("total_flow").asc(), F.col("media_market").asc()]
    return ranked(totals, order).select("media_market", "total_flow", "rank")


def exchange_ratio(edges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per market: movers out of and into the focus area, and their ratio."""
    per_county = per_place(edges, {"out_flow": sum_or_zero(OUT), "in_flow": sum_or_zero(IN)})
    totals = to_markets(per_county, crosswalk).groupBy("media_market").agg(
        F.sum("out_flow").alias("total_flow_from_focus"), F.sum("in_flow").alias("total_flow_to_focus")
    )
    totals = totals.withColumn("index", ratio(F.col("total_flow_from_focus"), F.col("total_flow_to_focus")))
    order = [F.col("total_flow_from_focus").desc(), F.col("media_market").asc()]
    return ranked(totals, order, "position").select(
        "media_market", "total_flow_from_focus", "total_flow_to_focus", "index", "position"
    )


def exchange_leaders(ratios: DataFrame, floor: float = EXCHANGE_FLOOR) -> DataFrame:
    """Markets with a finite ratio and outflow strictly above ``floor``, highest ratio first."""
    index = F.col("index")
    rows = ratios.where(
        F.coalesce(F.abs(index) != F.lit(float("inf")), F.lit(True)) & (F.col("total_flow_from_focus") > F.lit(floor))
    ).drop("position")
    order = [index.desc_nulls_last(), F.col("media_market").asc()]
    return ranked(rows, order, "position").select(
        "media_market", "total_flow_from_focus", "total_flow_to_focus", "index", "position"
    )


def state_pairs(edges: DataFrame) -> DataFrame:
    """Net, inflow and outflow totals and edge count per (A state, B state)."""
    return edges.groupBy("state_name_geo_a", "state_name_geo_b").agg(
        sum_or_zero(NET).alias("net_total"),
        sum_or_zero(IN).alias("inflow_total"),
        sum_or_zero(OUT).alias("outflow_total"),
        F.count(F.lit(1)).alias("edges"),
    )


def _pair_keyed(edges: DataFrame, columns: Sequence[str]) -> DataFrame:
    """County-to-county edges keyed by their unordered pair.

    ``_low`` and ``_high`` are the lower and higher place code of the pair and
    ``_by_low`` tells whether the lower county reported the edge.  Places
    abroad have no county code and are left out.
    """
    a = place_code("state_code_geo_a", "fips_county_code_geo_a")
    b = place_code("state_code_geo_b", "fips_county_code_geo_b")
    rows = edges.where(F.col("fips_county_code_geo_b").isNotNull()).select(a.alias("_a"), b.alias("_b"), *columns)
    rows = rows.withColumns({"_low": F.least("_a", "_b"), "_high": F.greatest("_a", "_b")})
    return rows.withColumn("_by_low", F.col("_a") == F.col("_low")).drop("_a", "_b")


def _reported(by_low_side: bool, column: str) -> F.Column:
    """``column`` as reported by the lower (True) or the higher (False) county of a pair."""
    side = F.col("_by_low") if by_low_side else ~F.col("_by_low")
    return F.max(F.when(side, F.col(column)))


def county_pair_exchange(edges: DataFrame) -> DataFrame:
    """Movers each way between every two counties, with the net and the exchange ratio.

    County A reports an edge to B; B may report the same pair with the roles
    swapped.  Each unordered pair is keyed by its lower and higher place code
    (``county_fips_low`` < ``county_fips_high``).  The movers into a county
    are taken from that county's own report (its ``b_to_a_flow``) where it
    gives a value, and from the other county's counterflow otherwise.  Places
    abroad have no county code and take no part.

    This is one aggregate keyed by the pair.  A pair has at most two reports,
    so no group grows with the input, and ``max`` ignores re-sent copies, so
    the copies are folded map-side without a separate de-duplication shuffle.
    ``reports`` counts the distinct reporting counties (1 or 2).
    """
    rows = _pair_keyed(edges, ["state_name_geo_a", "county_name_geo_a", "state_name_geo_b", "county_name_geo_b", IN, OUT])
    by_low = F.col("_by_low")
    totals = rows.groupBy("_low", "_high").agg(
        F.coalesce(_reported(True, "state_name_geo_a"), _reported(False, "state_name_geo_b")).alias("state_name_low"),
        F.coalesce(_reported(True, "county_name_geo_a"), _reported(False, "county_name_geo_b")).alias("county_name_low"),
        F.coalesce(_reported(False, "state_name_geo_a"), _reported(True, "state_name_geo_b")).alias("state_name_high"),
        F.coalesce(_reported(False, "county_name_geo_a"), _reported(True, "county_name_geo_b")).alias("county_name_high"),
        F.coalesce(_reported(False, IN), _reported(True, OUT)).alias("low_to_high"),
        F.coalesce(_reported(True, IN), _reported(False, OUT)).alias("high_to_low"),
        # The reporter is the low or the high county, so the distinct
        # reporters are counted by side, without a distinct-count shuffle.
        (F.max(by_low.cast("long")) + F.max((~by_low).cast("long"))).alias("reports"),
    )
    return totals.select(
        F.col("_low").alias("county_fips_low"), "state_name_low", "county_name_low",
        F.col("_high").alias("county_fips_high"), "state_name_high", "county_name_high",
        "low_to_high", "high_to_low",
        (F.col("high_to_low") - F.col("low_to_high")).alias("net_to_low"),
        ratio(F.col("low_to_high"), F.col("high_to_low")).alias("exchange_ratio"),
        "reports",
    )


def county_pair_agreement(edges: DataFrame, z_critical: float = Z_90) -> DataFrame:
    """Whether the two reports of a county pair agree on the movers each way.

    For a pair that both counties report, the movers from one county to the
    other are estimated twice: by the destination (its ``b_to_a_flow``) and
    by the origin (its ``a_to_b_counterflow``), each with a 90% margin of
    error.  The two estimates differ significantly when
    ``|d| / sqrt(se_d^2 + se_o^2)`` exceeds ``z_critical``, with standard
    errors ``se = moe / 1.645`` (the standard z test for two sample
    estimates published with 90% margins).  One row per pair and direction; pairs with one report are
    left out.  Like :func:`county_pair_exchange`, one aggregate keyed by the
    pair, where ``max`` ignores re-sent copies.
    """
    rows = _pair_keyed(edges, [IN, IN_MOE, OUT, OUT_MOE])
    pairs = rows.groupBy("_low", "_high").agg(
        _reported(True, IN).alias("low_in"), _reported(True, IN_MOE).alias("low_in_moe"),
        _reported(True, OUT).alias("low_out"), _reported(True, OUT_MOE).alias("low_out_moe"),
        _reported(False, IN).alias("high_in"), _reported(False, IN_MOE).alias("high_in_moe"),
        _reported(False, OUT).alias("high_out"), _reported(False, OUT_MOE).alias("high_out_moe"),
        F.max(F.col("_by_low").cast("int")).alias("_low_reported"),
        F.max((~F.col("_by_low")).cast("int")).alias("_high_reported"),
    ).where((F.col("_low_reported") == 1) & (F.col("_high_reported") == 1))

    def direction(name: str, dest: str, origin: str) -> F.Column:
        return F.struct(
            F.lit(name).alias("direction"),
            F.col(f"{dest}_in").alias("destination_estimate"),
            F.col(f"{dest}_in_moe").alias("destination_moe"),
            F.col(f"{origin}_out").alias("origin_estimate"),
            F.col(f"{origin}_out_moe").alias("origin_moe"),
        )

    long = pairs.select(
        F.col("_low").alias("county_fips_low"),
        F.col("_high").alias("county_fips_high"),
        F.inline(F.array(direction("low_to_high", "high", "low"), direction("high_to_low", "low", "high"))),
    )
    difference = F.col("destination_estimate") - F.col("origin_estimate")
    standard_error = F.sqrt(
        F.pow(F.col("destination_moe") / F.lit(MOE_Z), 2) + F.pow(F.col("origin_moe") / F.lit(MOE_Z), 2)
    )
    long = long.withColumns({"difference": difference, "z_score": ratio(difference, standard_error)})
    return long.withColumn("differs", F.abs(F.col("z_score")) > F.lit(z_critical))


def by_state_with_moe(edges: DataFrame, measure: str = OUT, moe: str = OUT_MOE) -> DataFrame:
    """Roll edges up to B states with the approximate margin of error of each total.

    The margin of a sum of estimates is approximated by the root of the
    summed squared margins (missing margins are skipped); the coefficient of
    variation is the standard error (``moe / 1.645``) over the size of the
    total (a net total can be negative), and it sets the reliability class
    (``high``, ``medium``, ``low``; NULL when the total is 0 or missing).
    One aggregate with map-side partial sums.
    """
    totals = edges.groupBy("state_name_geo_b").agg(
        sum_or_zero(measure).alias("total_state"),
        _root_sum_squares(moe).alias("moe"),
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col(moe).isNull()).alias("edges_without_moe"),
    )
    totals = totals.withColumn("cv", _cv(F.col("total_state"), F.col("moe")))
    return totals.withColumn("reliability", _reliability(F.col("cv"))).select(
        "state_name_geo_b", "total_state", "moe", "cv", "reliability", "edges", "edges_without_moe"
    )


def by_origin_with_moe(edges: DataFrame, origin: Sequence[str] = ("county_name_geo_a",)) -> DataFrame:
    """Outflow and inflow per origin county with margins of error, CVs and reliability classes.

    The same approximation as :func:`by_state_with_moe`, for the two flows
    of each reporting county: it shows which county figures are precise
    enough to compare.
    """
    totals = edges.groupBy(*origin).agg(
        sum_or_zero(OUT).alias("outflow"), _root_sum_squares(OUT_MOE).alias("outflow_moe"),
        sum_or_zero(IN).alias("inflow"), _root_sum_squares(IN_MOE).alias("inflow_moe"),
    )
    totals = totals.withColumns({
        "outflow_cv": _cv(F.col("outflow"), F.col("outflow_moe")),
        "inflow_cv": _cv(F.col("inflow"), F.col("inflow_moe")),
    })
    return totals.withColumns({
        "outflow_reliability": _reliability(F.col("outflow_cv")),
        "inflow_reliability": _reliability(F.col("inflow_cv")),
    }).select(
        *origin, "outflow", "outflow_moe", "outflow_cv", "outflow_reliability",
        "inflow", "inflow_moe", "inflow_cv", "inflow_reliability",
    )


def net_by_market_with_moe(edges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Net migration per media market with its margin of error, CV and reliability class.

    Net flows and squared margins are summed per place before the crosswalk
    join and per market after it, so each market's margin is the root of
    the summed squared margins of its edges.
    """
    per_county = per_place(edges, {
        "flow": sum_or_zero(NET), "moe_sq": F.coalesce(F.sum(F.pow(F.col(NET_MOE), 2)), F.lit(0.0)),
    })
    totals = to_markets(per_county, crosswalk).groupBy("media_market").agg(
        F.sum("flow").alias("total_flow"), F.sqrt(F.sum("moe_sq")).alias("moe")
    )
    totals = totals.withColumn("cv", _cv(F.col("total_flow"), F.col("moe")))
    return totals.withColumn("reliability", _reliability(F.col("cv"))).select(
        "media_market", "total_flow", "moe", "cv", "reliability"
    )


def _root_sum_squares(moe: str) -> F.Column:
    """Margin of a sum of estimates: root of the summed squared margins (missing ones skipped)."""
    return F.sqrt(F.coalesce(F.sum(F.pow(F.col(moe), 2)), F.lit(0.0)))


def _cv(total: F.Column, moe: F.Column) -> F.Column:
    """Coefficient of variation: standard error over the size of the total; NULL for a 0 total."""
    size = F.abs(total)
    return F.when(size > 0, ratio(moe / F.lit(MOE_Z), size))


def _reliability(cv: F.Column) -> F.Column:
    """``high`` up to 12%, ``medium`` up to 40%, ``low`` above; NULL without a CV."""
    return (
        F.when(cv <= F.lit(CV_HIGH), F.lit("high"))
        .when(cv <= F.lit(CV_MEDIUM), F.lit("medium"))
        .when(cv.isNotNull(), F.lit("low"))
    )


def exchange_ratio_with_moe(edges: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per market: movers out of and into the focus area, their ratio, and margins of error.

    Totals are summed per place first and then per market through the
    crosswalk; the margin of each total is the root of its summed squared
    margins, and the ratio's margin is ``sqrt(moe_out^2 + index^2 * moe_in^2)
    / total_in`` (the usual approximation for a ratio of two estimates),
    NULL when no movers came in or the ratio is missing.
    """
    def sum_sq(c: str) -> F.Column:
        return F.coalesce(F.sum(F.pow(F.col(c), 2)), F.lit(0.0))

    per_county = per_place(edges, {
        "out_flow": sum_or_zero(OUT), "in_flow": sum_or_zero(IN), "out_sq": sum_sq(OUT_MOE), "in_sq": sum_sq(IN_MOE),
    })
    totals = to_markets(per_county, crosswalk).groupBy("media_market").agg(
        F.sum("out_flow").alias("total_flow_from_focus"),
        F.sqrt(F.sum("out_sq")).alias("moe_from_focus"),
        F.sum("in_flow").alias("total_flow_to_focus"),
        F.sqrt(F.sum("in_sq")).alias("moe_to_focus"),
    )
    index = ratio(F.col("total_flow_from_focus"), F.col("total_flow_to_focus"))
    totals = totals.withColumn("index", index)
    index_moe = F.sqrt(
        F.pow(F.col("moe_from_focus"), 2) + F.pow(F.col("index"), 2) * F.pow(F.col("moe_to_focus"), 2)
    ) / F.col("total_flow_to_focus")
    return totals.withColumn(
        "index_moe", F.when((F.col("total_flow_to_focus") > 0) & F.col("index").isNotNull(), index_moe)
    ).select(
        "media_market", "total_flow_from_focus", "moe_from_focus", "total_flow_to_focus", "moe_to_focus",
        "index", "index_moe",
    )


def county_centres(shapes: DataFrame) -> DataFrame:
    """``(county_fips, lon, lat)``: the middle of each county's outermost vertices."""
    middle = {name: ((F.min(c) + F.max(c)) / 2).alias(name) for name, c in (("lon", "long"), ("lat", "lat"))}
    return shapes.groupBy("county_fips").agg(*middle.values())


def distance_moved(edges: DataFrame, shapes: DataFrame, far_km: float = FAR_KM) -> DataFrame:
    """How far the movers out of each county go: mean, median and the share beyond ``far_km``.

    Distances run between county centres.  Movers for whom a centre is missing
    only count as ``unlocated``.  A county has one row for each destination, so
    the median's running sum stays within a few thousand rows.
    """
    origin = CODES[:2]
    centres = county_centres(shapes)
    moves = edges_once(edges, [*CODES, OUT]).where(F.col(OUT) > 0)
    placed = moves.withColumns({"from": place_code(*origin), "to": place_code(*CODES[2:])})
    for end in ("from", "to"):
        placed = placed.join(centres.select(F.col("county_fips").alias(end), F.struct("lon", "lat").alias(f"{end}_centre")), end, "left")
    km = distance_km(*(F.col(f"{end}_centre")[c] for end in ("from", "to") for c in ("lon", "lat")))
    placed = placed.select(*origin, F.col(OUT).alias("movers"), km.alias("km"))
    located = F.when(F.col("km").isNotNull(), F.col("movers"))
    # Equal distances are reached together, as the running sum spans values, not rows.
    upto = F.sum(located).over(Window.partitionBy(*origin).orderBy(F.asc_nulls_last("km")).rangeBetween(Window.unboundedPreceding, 0))
    half = F.sum(located).over(Window.partitionBy(*origin)) / 2
    marked = placed.withColumn("middle", F.when(upto >= half, F.col("km")))
    return marked.groupBy(*origin).agg(
        F.sum("movers").alias("movers_out"), F.sum(F.when(F.col("km").isNull(), F.col("movers")).otherwise(0.0)).alias("unlocated"),
        (F.sum(F.col("km") * located) / F.sum(located)).alias("mean_km"), F.min("middle").alias("median_km"),
        (F.sum(F.when(F.col("km") > far_km, located).otherwise(F.when(F.col("km").isNotNull(), 0.0))) / F.sum(located)).alias("pct_far"),
    )


def strongest_partners(edges: DataFrame) -> DataFrame:
    """Every county in the edges with the county it exchanges most movers with: ``(county_code, partner, exchange)``.

    Codes are state and county, six digits.  Each pair counts once, with the
    larger sum if both counties report it; ties go to the smaller code.  A county
    that exchanges nobody has no partner.
    """
    digits = [F.col(c).rlike("^[0-9]{3}$") for c in CODES]
    movers = F.coalesce(IN, F.lit(0.0)) + F.coalesce(OUT, F.lit(0.0))
    pairs = edges.where(digits[0] & digits[1] & digits[2] & digits[3]).select(
        F.concat(*CODES[:2]).alias("a"), F.concat(*CODES[2:]).alias("b"), movers.alias("exchange")
    ).where("a <> b")
    both = F.array(F.struct(F.col("a").alias("county_code"), F.col("b").alias("other")), F.struct(F.col("b").alias("county_code"), F.col("a").alias("other")))
    # The greatest exchange of a county is also the greatest over both reports, so pairs needn't be merged first.
    most = pairs.select("exchange", F.inline(both)).groupBy("county_code", "exchange").agg(F.min("other").alias("partner"))
    best = most.groupBy("county_code").agg(F.max(F.struct("exchange", "partner")).alias("best"))
    some = F.col("best.exchange") > 0
    return best.select("county_code", F.when(some, F.col("best.partner")).alias("partner"), F.when(some, F.col("best.exchange")).alias("exchange"))


def regions_of(partners: DataFrame) -> DataFrame:
    """Counties that chains of partners connect, with each region's smallest code and number of counties."""
    partners = checkpoint_table(partners)
    groups = chain_groups(partners, "county_code", "partner")
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("region_size"))
    return partners.join(groups, "county_code").join(sizes, "group").select("county_code", "partner", "exchange", F.col("group").alias("region"), "region_size")


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def worksheet(spark: SparkSession, root: str) -> DataFrame:
    """The flow worksheet, named by position with the declared types."""
    return name_worksheet(spark.read.parquet(f"{root.rstrip('/')}/county_flows.parquet"))


def _focus(spark: SparkSession, root: str) -> DataFrame:
    return focus_edges(worksheet(spark, root))


def _crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_crosswalk", MARKET_CROSSWALK)


def flows_load_worksheet(spark: SparkSession, root: str) -> DataFrame:
    return code_check(edges_once(worksheet(spark, root), EDGE_COLUMNS))


def flows_focus_area(spark: SparkSession, root: str) -> DataFrame:
    return _focus(spark, root)


def outflow_by_state(spark: SparkSession, root: str) -> DataFrame:
    return by_state(_focus(spark, root), OUT)


def outflow_by_state_moe(spark: SparkSession, root: str) -> DataFrame:
    """Outflow of the focus counties by destination state with margin of error and reliability."""
    return by_state_with_moe(focus_edges(worksheet(spark, root), columns=FOCUS_MOE_COLUMNS))


def net_flow_by_state_moe(spark: SparkSession, root: str) -> DataFrame:
    """Net migration into the focus counties by other state, with margin of error and reliability."""
    return by_state_with_moe(focus_edges(worksheet(spark, root), columns=FOCUS_MOE_COLUMNS), NET, NET_MOE)


def flows_moe_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Outflow and inflow of each focus county with margins of error and reliability."""
    return by_origin_with_moe(focus_edges(worksheet(spark, root), columns=FOCUS_MOE_COLUMNS))


def outflow_top_by_origin(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    return top_states_per_origin(_focus(spark, root), ["county_name_geo_a"], OUT, n)


def outflow_distant_states(spark: SparkSession, root: str) -> DataFrame:
    return by_state(distant(_focus(spark, root)), OUT)


def outflow_distant_top_by_origin(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    return top_states_per_origin(distant(_focus(spark, root)), ["county_name_geo_a"], OUT, n)


def net_flow_by_state(spark: SparkSession, root: str) -> DataFrame:
    return by_state(_focus(spark, root), NET, descending=False)


def net_flow_distant_states(spark: SparkSession, root: str) -> DataFrame:
    return by_state(distant(_focus(spark, root)), NET, descending=False)


def net_flow_distant_top_by_origin(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    return top_states_per_origin(distant(_focus(spark, root)), ["county_name_geo_a"], NET, n)


def outflow_state_counties(spark: SparkSession, root: str, target_state: str = TARGET_STATE) -> DataFrame:
    return target_counties(_focus(spark, root), target_state)


def outflow_state_markets(spark: SparkSession, root: str, target_state: str = TARGET_STATE) -> DataFrame:
    return target_markets(_focus(spark, root), _crosswalk(spark, root), target_state)


def outflow_state_map(spark: SparkSession, root: str, state_abbv: str = TARGET_STATE_ABBV) -> DataFrame:
    return target_map(read_table(spark, root, "county_shapes"), outflow_state_counties(spark, root), state_abbv)


def net_flow_by_county(spark: SparkSession, root: str) -> DataFrame:
    return net_by_county(_focus(spark, root))


def net_flow_sign_map(spark: SparkSession, root: str) -> DataFrame:
    return sign_map(read_table(spark, root, "county_shapes"), net_flow_by_county(spark, root))


def net_flow_by_market(spark: SparkSession, root: str) -> DataFrame:
    return net_by_market(_focus(spark, root), _crosswalk(spark, root))


def market_exchange_ratio(spark: SparkSession, root: str) -> DataFrame:
    return exchange_ratio(_focus(spark, root), _crosswalk(spark, root))


def market_exchange_ratio_moe(spark: SparkSession, root: str) -> DataFrame:
    """Market exchange ratios of the focus area with the margins of error of totals and ratio."""
    return exchange_ratio_with_moe(focus_edges(worksheet(spark, root), columns=FOCUS_MOE_COLUMNS), _crosswalk(spark, root))


def flows_moe_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Net migration into the focus counties by media market, with margin of error and reliability."""
    return net_by_market_with_moe(focus_edges(worksheet(spark, root), columns=FOCUS_MOE_COLUMNS), _crosswalk(spark, root))


def market_exchange_leaders(spark: SparkSession, root: str, floor: float = EXCHANGE_FLOOR) -> DataFrame:
    return exchange_leaders(market_exchange_ratio(spark, root), floor)


def flows_top_states_all_counties(spark: SparkSession, root: str, n: int = TOP_N) -> DataFrame:
    edges = edges_once(worksheet(spark, root), CODES + ["state_name_geo_b", OUT])
    return top_states_per_origin(edges, ["state_code_geo_a", "fips_county_code_geo_a"], OUT, n)


def net_flow_by_state_pair(spark: SparkSession, root: str) -> DataFrame:
    return state_pairs(edges_once(worksheet(spark, root), CODES + ["state_name_geo_a", "state_name_geo_b", NET, IN, OUT]))


def flows_county_pair_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Movers each way, net and exchange ratio for every pair of counties nationwide."""
    return county_pair_exchange(worksheet(spark, root))


def flows_county_pair_agreement(spark: SparkSession, root: str) -> DataFrame:
    """For pairs both counties report: do the two estimates of each direction differ significantly?"""
    return county_pair_agreement(worksheet(spark, root))


def flows_distance_moved(spark: SparkSession, root: str, far_km: float = FAR_KM) -> DataFrame:
    """How far people move when they leave each county."""
    return distance_moved(worksheet(spark, root), read_table(spark, root, "county_shapes"), far_km)


def migration_regions(spark: SparkSession, root: str) -> DataFrame:
    """The nation's counties grouped by their strongest exchange of movers."""
    return regions_of(strongest_partners(worksheet(spark, root)))


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

_IN_FOCUS = ", ".join(f"'{c}'" for c in FOCUS_COUNTIES)
_NEIGHBOURS = ", ".join(f"'{c}'" for c in NEIGHBOURS)
_KEYS = ", ".join(CODES)

_ONCE = f"once AS (SELECT DISTINCT * FROM county_flows)"
_FOCUS = f"""{_ONCE},
focus AS (SELECT {', '.join(FOCUS_COLUMNS)} FROM once
          WHERE state_name_geo_a = '{FOCUS_STATE}' AND county_name_geo_a IN ({_IN_FOCUS}))"""
_DISTANT = f"far AS (SELECT * FROM focus WHERE state_name_geo_b IS NULL OR state_name_geo_b NOT IN ({_NEIGHBOURS}))"

LOAD_WORKSHEET_SQL = f"""WITH {_ONCE}
SELECT {', '.join(EDGE_COLUMNS)},
       coalesce(length(state_code_geo_a) = 3 AND length(fips_county_code_geo_a) = 3 AND length(state_code_geo_b) = 3
                AND (fips_county_code_geo_b IS NULL OR regexp_matches(fips_county_code_geo_b, '^[0-9]{{3}}$')), false) AS code_ok
FROM once"""

FOCUS_AREA_SQL = f"WITH {_FOCUS} SELECT * FROM focus"


def _by_state_sql(source: str, measure: str, descending: bool) -> str:
    direction = "DESC" if descending else "ASC"
    return f"""t AS (SELECT state_name_geo_b, coalesce(sum({measure}), 0)::DOUBLE AS total_state FROM {source} GROUP BY 1)
SELECT state_name_geo_b, total_state, {q.ratio('total_state', '(SELECT sum(total_state) FROM t)')} AS pct,
       row_number() OVER (ORDER BY total_state {direction}, state_name_geo_b) AS rank
FROM t"""


def _top_sql(source: str, origin: str, measure: str) -> str:
    return f"""t AS (SELECT {origin}, state_name_geo_b, coalesce(sum({measure}), 0)::DOUBLE AS total_state
       FROM {source} GROUP BY ALL),
s AS (SELECT *, {q.ratio('total_state', f'sum(total_state) OVER (PARTITION BY {origin})')} AS pct FROM t),
r AS (SELECT *, rank() OVER (PARTITION BY {origin} ORDER BY pct DESC) AS rank FROM s WHERE pct IS NOT NULL)
SELECT * FROM r WHERE rank <= {TOP_N}"""


OUTFLOW_BY_STATE_SQL = f"WITH {_FOCUS}, {_by_state_sql('focus', OUT, True)}"
OUTFLOW_TOP_BY_ORIGIN_SQL = f"WITH {_FOCUS}, {_top_sql('focus', 'county_name_geo_a', OUT)}"
OUTFLOW_DISTANT_STATES_SQL = f"WITH {_FOCUS}, {_DISTANT}, {_by_state_sql('far', OUT, True)}"
OUTFLOW_DISTANT_TOP_SQL = f"WITH {_FOCUS}, {_DISTANT}, {_top_sql('far', 'county_name_geo_a', OUT)}"
NET_BY_STATE_SQL = f"WITH {_FOCUS}, {_by_state_sql('focus', NET, False)}"
NET_DISTANT_STATES_SQL = f"WITH {_FOCUS}, {_DISTANT}, {_by_state_sql('far', NET, False)}"
NET_DISTANT_TOP_SQL = f"WITH {_FOCUS}, {_DISTANT}, {_top_sql('far', 'county_name_geo_a', NET)}"
TOP_STATES_ALL_COUNTIES_SQL = f"WITH {_ONCE}, {_top_sql('once', 'state_code_geo_a, fips_county_code_geo_a', OUT)}"

_PLACE = q.place("state_code_geo_b", "fips_county_code_geo_b")

_TARGET = f"""tc AS (
  SELECT {_PLACE} AS county_fips_full, county_name_geo_b, coalesce(sum({OUT}), 0)::DOUBLE AS total_flow
  FROM focus WHERE state_name_geo_b = '{TARGET_STATE}' GROUP BY 1, 2),
target AS (
  SELECT county_fips_full, county_name_geo_b, total_flow,
         {q.ratio('total_flow', '(SELECT sum(total_flow) FROM tc)')} AS pct_of_total_flow,
         row_number() OVER (ORDER BY total_flow DESC, county_fips_full, county_name_geo_b) AS rank
  FROM tc)"""

STATE_COUNTIES_SQL = f"WITH {_FOCUS}, {_TARGET} SELECT * FROM target"

STATE_MARKETS_SQL = f"""WITH {_FOCUS},
m AS (SELECT c.media_market, coalesce(sum(f.{OUT}), 0)::DOUBLE AS total_flow
      FROM focus f JOIN market_crosswalk c ON c.county_fips = {q.place('f.state_code_geo_b', 'f.fips_county_code_geo_b')}
      WHERE f.state_name_geo_b = '{TARGET_STATE}' GROUP BY 1)
SELECT media_market, total_flow, {q.ratio('total_flow', '(SELECT sum(total_flow) FROM m)')} AS pct_of_total_flow,
       row_number() OVER (ORDER BY total_flow DESC, media_market) AS rank
FROM m"""

STATE_MAP_SQL = f"""WITH {_FOCUS}, {_TARGET},
v AS (SELECT s."order", s.long, s.lat, s."group", s.county_fips, t.total_flow, t.pct_of_total_flow
      FROM county_shapes s LEFT JOIN target t ON t.county_fips_full = s.county_fips
      WHERE s.state_abbv = '{TARGET_STATE_ABBV}'),
b AS (SELECT min(total_flow) AS lo, max(total_flow) AS hi FROM v)
SELECT v.*, CASE WHEN total_flow IS NULL THEN NULL WHEN hi = lo THEN 0.5
                 ELSE (total_flow - lo) / (hi - lo) END AS fill
FROM v, b"""

_NET_COUNTY = f"""nc AS (
  SELECT {_PLACE} AS county_fips,
         CASE WHEN count({NET}) = count(*) THEN sum({NET}) END::DOUBLE AS total_flow
  FROM focus GROUP BY 1)"""

NET_BY_COUNTY_SQL = f"WITH {_FOCUS}, {_NET_COUNTY} SELECT * FROM nc"

_N = (39.0, 45.0, 23.0, -96.0)


def _albers_sql() -> str:
    import math

    p1, p2, lat0, lon0 = (math.radians(v) for v in _N)
    n = (math.sin(p1) + math.sin(p2)) / 2
    c = math.cos(p1) ** 2 + 2 * n * math.sin(p1)
    rho = f"(sqrt({c!r} - 2 * {n!r} * sin(radians(lat))) / {n!r})"
    rho0 = f"(sqrt({c!r} - 2 * {n!r} * sin({lat0!r})) / {n!r})"
    theta = f"({n!r} * (radians(long) - {lon0!r}))"
    return f"{rho} * sin({theta}) AS x, {rho0} - {rho} * cos({theta}) AS y"


SIGN_MAP_SQL = f"""WITH {_FOCUS}, {_NET_COUNTY}
SELECT s."order", s.long, s.lat, s."group", s.county_fips, n.total_flow,
       CASE WHEN n.total_flow > 0 THEN 'Positive' WHEN n.total_flow < 0 THEN 'Negative' ELSE '' END AS pos_neg_indicator,
       {_albers_sql()}
FROM county_shapes s LEFT JOIN nc n ON n.county_fips = s.county_fips"""

_MARKET_JOIN = f"focus f JOIN market_crosswalk c ON c.county_fips = {q.place('f.state_code_geo_b', 'f.fips_county_code_geo_b')}"

NET_BY_MARKET_SQL = f"""WITH {_FOCUS},
m AS (SELECT c.media_market, coalesce(sum(f.{NET}), 0)::DOUBLE AS total_flow FROM {_MARKET_JOIN} GROUP BY 1)
SELECT *, row_number() OVER (ORDER BY total_flow, media_market) AS rank FROM m"""

_EXCHANGE = f"""m AS (SELECT c.media_market, coalesce(sum(f.{OUT}), 0)::DOUBLE AS total_flow_from_focus,
             coalesce(sum(f.{IN}), 0)::DOUBLE AS total_flow_to_focus FROM {_MARKET_JOIN} GROUP BY 1),
x AS (SELECT *, {q.ratio('total_flow_from_focus', 'total_flow_to_focus')} AS index FROM m)"""

EXCHANGE_RATIO_SQL = f"""WITH {_FOCUS}, {_EXCHANGE}
SELECT *, row_number() OVER (ORDER BY total_flow_from_focus DESC, media_market) AS position FROM x"""

EXCHANGE_LEADERS_SQL = f"""WITH {_FOCUS}, {_EXCHANGE}
SELECT *, row_number() OVER (ORDER BY index DESC NULLS LAST, media_market) AS position
FROM x WHERE (index IS NULL OR NOT isinf(index)) AND total_flow_from_focus > {EXCHANGE_FLOOR}"""

STATE_PAIRS_SQL = f"""WITH {_ONCE}
SELECT state_name_geo_a, state_name_geo_b,
       coalesce(sum({NET}), 0)::DOUBLE AS net_total, coalesce(sum({IN}), 0)::DOUBLE AS inflow_total,
       coalesce(sum({OUT}), 0)::DOUBLE AS outflow_total,
       count(DISTINCT ({_KEYS})) AS edges
FROM once GROUP BY 1, 2"""

_PAIR_KEYS = f"""pk AS (
  SELECT {q.place('state_code_geo_a', 'fips_county_code_geo_a')} AS a, {_PLACE} AS b, *
  FROM county_flows WHERE fips_county_code_geo_b IS NOT NULL),
pl AS (SELECT *, least(a, b) AS lo, greatest(a, b) AS hi FROM pk)"""

COUNTY_PAIR_EXCHANGE_SQL = f"""WITH {_PAIR_KEYS},
pair AS (
  SELECT lo AS county_fips_low,
         coalesce(max(CASE WHEN a = lo THEN state_name_geo_a END), max(CASE WHEN a <> lo THEN state_name_geo_b END)) AS state_name_low,
         coalesce(max(CASE WHEN a = lo THEN county_name_geo_a END), max(CASE WHEN a <> lo THEN county_name_geo_b END)) AS county_name_low,
         hi AS county_fips_high,
         coalesce(max(CASE WHEN a <> lo THEN state_name_geo_a END), max(CASE WHEN a = lo THEN state_name_geo_b END)) AS state_name_high,
         coalesce(max(CASE WHEN a <> lo THEN county_name_geo_a END), max(CASE WHEN a = lo THEN county_name_geo_b END)) AS county_name_high,
         coalesce(max(CASE WHEN a <> lo THEN {IN} END), max(CASE WHEN a = lo THEN {OUT} END)) AS low_to_high,
         coalesce(max(CASE WHEN a = lo THEN {IN} END), max(CASE WHEN a <> lo THEN {OUT} END)) AS high_to_low,
         count(DISTINCT a) AS reports
  FROM pl GROUP BY lo, hi)
SELECT county_fips_low, state_name_low, county_name_low, county_fips_high, state_name_high, county_name_high,
       low_to_high, high_to_low, high_to_low - low_to_high AS net_to_low,
       {q.ratio('low_to_high', 'high_to_low')} AS exchange_ratio, reports
FROM pair"""

COUNTY_PAIR_AGREEMENT_SQL = f"""WITH {_PAIR_KEYS},
pair AS (
  SELECT lo, hi,
         max(CASE WHEN a = lo THEN {IN} END) AS low_in, max(CASE WHEN a = lo THEN {IN_MOE} END) AS low_in_moe,
         max(CASE WHEN a = lo THEN {OUT} END) AS low_out, max(CASE WHEN a = lo THEN {OUT_MOE} END) AS low_out_moe,
         max(CASE WHEN a <> lo THEN {IN} END) AS high_in, max(CASE WHEN a <> lo THEN {IN_MOE} END) AS high_in_moe,
         max(CASE WHEN a <> lo THEN {OUT} END) AS high_out, max(CASE WHEN a <> lo THEN {OUT_MOE} END) AS high_out_moe
  FROM pl GROUP BY lo, hi
  HAVING count(CASE WHEN a = lo THEN 1 END) > 0 AND count(CASE WHEN a <> lo THEN 1 END) > 0),
d AS (
  SELECT lo AS county_fips_low, hi AS county_fips_high, 'low_to_high' AS direction,
         high_in AS destination_estimate, high_in_moe AS destination_moe,
         low_out AS origin_estimate, low_out_moe AS origin_moe FROM pair
  UNION ALL
  SELECT lo, hi, 'high_to_low', low_in, low_in_moe, high_out, high_out_moe FROM pair),
z AS (
  SELECT *, destination_estimate - origin_estimate AS difference,
         {q.ratio('destination_estimate - origin_estimate', f'sqrt(pow(destination_moe / {MOE_Z}, 2) + pow(origin_moe / {MOE_Z}, 2))')} AS z_score
  FROM d)
SELECT *, abs(z_score) > {Z_90} AS differs FROM z"""

def _state_moe_sql(measure: str, moe: str) -> str:
    return f"""WITH {_ONCE},
fm AS (SELECT * FROM once WHERE state_name_geo_a = '{FOCUS_STATE}' AND county_name_geo_a IN ({_IN_FOCUS})),
t AS (
  SELECT state_name_geo_b, coalesce(sum({measure}), 0)::DOUBLE AS total_state,
         sqrt(coalesce(sum(pow({moe}, 2)), 0)) AS moe, count(*) AS edges,
         count(*) FILTER (WHERE {moe} IS NULL) AS edges_without_moe
  FROM fm GROUP BY 1),
c AS (SELECT *, CASE WHEN abs(total_state) > 0 THEN (moe / {MOE_Z}) / abs(total_state) END AS cv FROM t)
SELECT state_name_geo_b, total_state, moe, cv,
       CASE WHEN cv <= {CV_HIGH} THEN 'high' WHEN cv <= {CV_MEDIUM} THEN 'medium' WHEN cv IS NOT NULL THEN 'low' END AS reliability,
       edges, edges_without_moe
FROM c"""


OUTFLOW_BY_STATE_MOE_SQL = _state_moe_sql(OUT, OUT_MOE)
NET_BY_STATE_MOE_SQL = _state_moe_sql(NET, NET_MOE)

EXCHANGE_RATIO_MOE_SQL = f"""WITH {_ONCE},
focus AS (SELECT * FROM once WHERE state_name_geo_a = '{FOCUS_STATE}' AND county_name_geo_a IN ({_IN_FOCUS})),
m AS (SELECT c.media_market,
             coalesce(sum(f.{OUT}), 0)::DOUBLE AS total_flow_from_focus,
             sqrt(coalesce(sum(pow(f.{OUT_MOE}, 2)), 0)) AS moe_from_focus,
             coalesce(sum(f.{IN}), 0)::DOUBLE AS total_flow_to_focus,
             sqrt(coalesce(sum(pow(f.{IN_MOE}, 2)), 0)) AS moe_to_focus
      FROM {_MARKET_JOIN} GROUP BY 1),
x AS (SELECT *, {q.ratio('total_flow_from_focus', 'total_flow_to_focus')} AS index FROM m)
SELECT *, CASE WHEN total_flow_to_focus > 0 AND index IS NOT NULL
               THEN sqrt(pow(moe_from_focus, 2) + pow(index, 2) * pow(moe_to_focus, 2)) / total_flow_to_focus END AS index_moe
FROM x"""

def _moe_cv_sql(total: str, moe: str) -> str:
    cv = f"CASE WHEN abs({total}) > 0 THEN ({moe} / {MOE_Z}) / abs({total}) END"
    return (
        f"{cv} AS {total}_cv, CASE WHEN {cv} <= {CV_HIGH} THEN 'high' WHEN {cv} <= {CV_MEDIUM} THEN 'medium' "
        f"WHEN {cv} IS NOT NULL THEN 'low' END AS {total}_reliability"
    )


MOE_BY_COUNTY_SQL = f"""WITH {_ONCE},
fm AS (SELECT * FROM once WHERE state_name_geo_a = '{FOCUS_STATE}' AND county_name_geo_a IN ({_IN_FOCUS})),
t AS (
  SELECT county_name_geo_a,
         coalesce(sum({OUT}), 0)::DOUBLE AS outflow, sqrt(coalesce(sum(pow({OUT_MOE}, 2)), 0)) AS outflow_moe,
         coalesce(sum({IN}), 0)::DOUBLE AS inflow, sqrt(coalesce(sum(pow({IN_MOE}, 2)), 0)) AS inflow_moe
  FROM fm GROUP BY 1)
SELECT county_name_geo_a, outflow, outflow_moe, {_moe_cv_sql('outflow', 'outflow_moe')},
       inflow, inflow_moe, {_moe_cv_sql('inflow', 'inflow_moe')}
FROM t"""

MOE_BY_MARKET_SQL = f"""WITH {_ONCE},
focus AS (SELECT * FROM once WHERE state_name_geo_a = '{FOCUS_STATE}' AND county_name_geo_a IN ({_IN_FOCUS})),
m AS (SELECT c.media_market, coalesce(sum(f.{NET}), 0)::DOUBLE AS total_flow,
             sqrt(coalesce(sum(pow(f.{NET_MOE}, 2)), 0)) AS moe
      FROM {_MARKET_JOIN} GROUP BY 1),
c AS (SELECT *, CASE WHEN abs(total_flow) > 0 THEN (moe / {MOE_Z}) / abs(total_flow) END AS cv FROM m)
SELECT media_market, total_flow, moe, cv,
       CASE WHEN cv <= {CV_HIGH} THEN 'high' WHEN cv <= {CV_MEDIUM} THEN 'medium' WHEN cv IS NOT NULL THEN 'low' END AS reliability
FROM c"""

_CENTRES = "centres AS (SELECT county_fips, (min(long) + max(long)) / 2 AS lon, (min(lat) + max(lat)) / 2 AS lat FROM county_shapes GROUP BY 1)"

DISTANCE_MOVED_SQL = f"""WITH {_CENTRES},
moves AS (
  SELECT DISTINCT state_code_geo_a AS s, fips_county_code_geo_a AS c, {OUT} AS movers,
         {q.place('state_code_geo_a', 'fips_county_code_geo_a')} AS a, {q.place('state_code_geo_b', 'fips_county_code_geo_b')} AS b
  FROM county_flows WHERE {OUT} > 0),
placed AS (
  SELECT s, c, movers, 2 * 6371 * asin(sqrt(pow(sin(radians(y.lat - x.lat) / 2), 2)
         + cos(radians(x.lat)) * cos(radians(y.lat)) * pow(sin(radians(y.lon - x.lon) / 2), 2))) AS km
  FROM moves LEFT JOIN centres x ON x.county_fips = a LEFT JOIN centres y ON y.county_fips = b)
SELECT s AS state_code_geo_a, c AS fips_county_code_geo_a, sum(movers) AS movers_out, coalesce(sum(movers) FILTER (km IS NULL), 0) AS unlocated,
       sum(km * movers) / sum(movers) FILTER (km IS NOT NULL) AS mean_km,
       (SELECT min(p.km) FROM placed p WHERE p.s = o.s AND p.c = o.c
        AND 2 * (SELECT sum(r.movers) FROM placed r WHERE r.s = p.s AND r.c = p.c AND r.km <= p.km) >= sum(o.movers) FILTER (o.km IS NOT NULL)) AS median_km,
       CASE WHEN count(km) > 0 THEN coalesce(sum(movers) FILTER (km > {FAR_KM}), 0) / sum(movers) FILTER (km IS NOT NULL) END AS pct_far
FROM placed o GROUP BY s, c"""

REGIONS_SQL = f"""WITH RECURSIVE pairs AS (
  SELECT state_code_geo_a || fips_county_code_geo_a AS a, state_code_geo_b || fips_county_code_geo_b AS b, coalesce({IN}, 0) + coalesce({OUT}, 0) AS exchange
  FROM county_flows WHERE regexp_full_match(state_code_geo_a || fips_county_code_geo_a || state_code_geo_b || fips_county_code_geo_b, '[0-9]{{12}}')
    AND length(state_code_geo_a) = 3 AND length(fips_county_code_geo_a) = 3 AND length(state_code_geo_b) = 3),
links AS (
  SELECT county_code, arg_min(CASE WHEN exchange > 0 THEN other END, (-exchange, other)) AS partner, nullif(max(exchange), 0) AS exchange
  FROM (SELECT a AS county_code, b AS other, exchange FROM pairs WHERE a <> b UNION ALL SELECT b, a, exchange FROM pairs WHERE a <> b) GROUP BY 1),
steps AS (SELECT county_code AS x, partner AS y FROM links WHERE partner IS NOT NULL UNION SELECT partner, county_code FROM links WHERE partner IS NOT NULL),
reached AS (SELECT county_code AS x, county_code AS y FROM links UNION SELECT r.x, s.y FROM reached r JOIN steps s ON s.x = r.y),
regions AS (SELECT x, min(y) AS region, count(*) AS region_size FROM reached GROUP BY 1)
SELECT county_code, partner, exchange, region, region_size FROM links JOIN regions ON x = county_code"""
