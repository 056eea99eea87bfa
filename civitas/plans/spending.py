"""Spending concentration and cost mix.

Which agencies make up the bulk of a year's spending, and how much of each
head agency's spending goes to personal services (PS) versus other than
personal services (OTPS)?

Plan shape: the export is scanned once with the fiscal-year filter pushed
into Parquet, copies are removed with one shuffle on ``line_id`` (map-side
combined), and lines are folded into one small row per agency and category.
Every later step (ranking, running shares, the head cut, the mix) works on
that small table, and the ranking uses :func:`civitas.operators.sequence`, so
no step funnels rows into a single task.  Money is summed as fixed-point
decimals, so totals and the 99% cut do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import (
    fixed_part,
    floating_part,
    joined_parts,
    money_sum,
    normalize_code,
    normalize_key,
    number_text_unreadable,
    parse_number,
    ratio,
    title_case,
)
from civitas.operators import distinct_rows, join_null_safe, sequence, stacked_bands
from civitas.plans import sql as q
from civitas.sources import checkpoint_table, read_table
from civitas.sources.schemas import SPEND_LINES

PS = "PS"
OTPS = "OTPS"
# Display names of the two cost categories, as the mix chart labels them.
PS_LABEL = "Personal Services"
OTPS_LABEL = "Other than Personal Services"

DEFAULT_FISCAL_YEAR = 2021
DEFAULT_THRESHOLD = 0.99

AMOUNT_TEXT = "expenditures_fy21_000_000"
# Equal payments posted no further apart than this are taken for one made again.
DUPLICATE_GAP_DAYS = 30


# --------------------------------------------------------------------------
# DataFrame-level steps
# --------------------------------------------------------------------------

LINE_COLUMNS = ("line_id", "fiscal_year", "agency_key", "category", "amount", "budget", "posted_at")
# The columns the agency totals read.
TOTALS_COLUMNS = ("line_id", "fiscal_year", "agency_key", "category", "amount")
# Those that tell payments apart.
PAYMENT_COLUMNS = ("line_id", "agency_key", "object_class", "amount", "posted_at")


def typed_lines(spend: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Export rows to typed lines, one row per ``line_id``.

    ``agency_key`` is the trimmed upper-case agency name, ``category`` is PS,
    OTPS or NULL, and amounts that are not numbers are NULL (kept as rows).
    ``columns`` (which must include ``line_id``) narrows the result before
    the de-duplication, so the shuffle moves only what later steps read.
    """
    typed = spend.select(
        "line_id",
        "fiscal_year",
        normalize_key("agency_name").alias("agency_key"),
        normalize_code("ps_or_otps", (PS, OTPS)).alias("category"),
        parse_number("expenditures_fy21_000_000").alias("amount"),
        parse_number("modified_budget_for_fy21").alias("budget"),
        "object_class",
        "posted_at",
    )
    # Re-sent copies repeat every value of the line, so distinct rows (of any
    # columns that include line_id) are distinct lines; hashing whole rows
    # avoids the sort of a keyed de-duplication.
    return typed.select(*columns).distinct()


def lines_from_text(records: DataFrame) -> DataFrame:
    """Export records whose values are all text to typed lines under the export's names, each line once.

    Numbers and times that don't read as their type are NULL; other text stays as it is.
    """
    columns = [parse_number(f.name).alias("amount") if f.name == AMOUNT_TEXT else F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SPEND_LINES.fields]
    return distinct_rows(records.select(*columns))


def duplicate_payments(lines: DataFrame, gap_days: int = DUPLICATE_GAP_DAYS) -> DataFrame:
    """Groups of lines that agree in agency, object class and amount and follow each other within ``gap_days``.

    ``lines`` has each line once with ``line_id``, ``agency_key``,
    ``object_class``, ``amount`` and ``posted_at``.  Lines in one stretch of
    ``gap_days`` always belong together, so each stretch is first reduced to one
    row; however often a payment repeats, only its stretches are put in order.
    """
    gap = gap_days * 86_400 * 1_000_000
    match = ["agency_key", "object_class", "amount"]
    at = F.unix_micros("posted_at")
    stretches = lines.where("agency_key IS NOT NULL AND amount > 0 AND posted_at IS NOT NULL").groupBy(*match, F.floor(at / gap).alias("stretch")).agg(
        F.min("line_id").alias("line_id"), F.min("posted_at").alias("first"), F.max("posted_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    order = Window.partitionBy(*match).orderBy("stretch")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) > gap
    grouped = stretches.withColumn("apart", apart.cast("int")).withColumn("group", F.sum(F.coalesce("apart", F.lit(0))).over(order))
    payments = grouped.groupBy(*match, "group").agg(
        F.min("line_id").alias("first_line_id"), F.min("first").alias("first_posted"), F.max("last").alias("last_posted"), F.sum("n").alias("lines")
    )
    return payments.where("lines > 1").select(
        "first_line_id", *match, "first_posted", "last_posted", "lines", (F.col("amount") * (F.col("lines") - 1)).alias("excess")
    )


def unreadable_amounts(spend: DataFrame) -> DataFrame:
    """One-row count of distinct lines whose amount text is present but not a number."""
    bad = spend.where(number_text_unreadable("expenditures_fy21_000_000")).select("line_id").distinct()
    return bad.agg(F.count(F.lit(1)).alias("unreadable_amounts"))


def agency_category_totals(lines: DataFrame, by_year: bool = False) -> DataFrame:
    """Totals per agency key and category (all categories, NULL included).

    ``fixed`` sums the amounts that a decimal holds and ``floating`` the others.

    This is the only step over all lines; its result has a few rows per
    agency, so it is checkpointed and every later step reads the saved rows.
    """
    keys = (["fiscal_year"] if by_year else []) + ["agency_key", "category"]
    totals = lines.groupBy(*keys).agg(
        F.sum(fixed_part("amount")).alias("fixed"),
        F.sum(floating_part("amount")).alias("floating"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return checkpoint_table(totals)


def rank_agencies(totals: DataFrame, by_year: bool = False) -> DataFrame:
    """Agency ranking from per-category totals: share, running share and rank."""
    parts = ["fiscal_year"] if by_year else []
    total = joined_parts(F.sum("fixed"), F.sum("floating"))
    per_agency = totals.groupBy(*parts, "agency_key").agg(total.alias("total"))
    # Running sums are of decimals, so that the order in which ranges are added can't move the 99% cut;
    # as parts of the largest total, amounts of any size fit one.
    largest = per_agency.agg(F.max(F.when(F.abs("total") < float("inf"), F.abs("total"))).alias("largest"))
    part = F.try_divide(F.col("total"), F.col("largest")).try_cast("decimal(38,24)")
    per_agency = per_agency.crossJoin(F.broadcast(largest)).select(*parts, "agency_key", "total", F.coalesce(part, F.lit(0)).alias("part"))
    ranked = sequence(
        per_agency,
        order_by=[F.col("total").desc(), F.col("agency_key").asc_nulls_last()],
        partition_by=parts,
        running=F.col("part"),
        position_col="rank",
        running_col="upto",
        total_col="whole",
    )
    return ranked.select(
        *parts,
        F.col("agency_key").alias("agency_name"),
        F.col("total").alias("total_expenditures"),
        ratio(F.col("part"), F.col("whole")).alias("pct_of_total"),
        ratio(F.col("upto"), F.col("whole")).alias("cumulative_pct"),
        "rank",
    )


def head_agencies(ranking: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Leading agencies whose running share is at most ``threshold``.

    The agency whose running share crosses the threshold is excluded.  Adds the
    title-case ``label`` and ``bar_position`` (1 for the smallest total).
    """
    head = ranking.where(F.col("cumulative_pct") <= F.lit(threshold))
    head = head.withColumn("label", title_case("agency_name"))
    head = sequence(
        head,
        order_by=[F.col("total_expenditures").asc(), F.col("agency_name").asc_nulls_last()],
        position_col="bar_position",
    )
    return head.select(
        "agency_name", "label", "total_expenditures", "pct_of_total", "cumulative_pct", "rank", "bar_position"
    )


def _mix(totals: DataFrame, keys: list[str]) -> DataFrame:
    """PS and OTPS sums (0 when absent) and line counts per ``keys``."""
    def part(cat: str) -> F.Column:
        return joined_parts(*[F.sum(F.when(F.col("category") == cat, F.col(c))) for c in ("fixed", "floating")])

    def lines_of(cat: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("category") == cat, F.col("line_count"))), F.lit(0))

    return totals.where(F.col("category").isin(PS, OTPS)).groupBy(*keys).agg(
        part(PS).alias("personal_services"),
        part(OTPS).alias("other_than_personal_services"),
        lines_of(PS).alias("_ps_lines"),
        lines_of(OTPS).alias("_otps_lines"),
    )


def category_mix(totals: DataFrame, head: DataFrame) -> DataFrame:
    """PS and OTPS totals and shares per head label; incomplete labels dropped."""
    labelled = join_null_safe(
        totals, head.select(F.col("agency_name").alias("agency_key"), "label"), ["agency_key"]
    )
    mix = _mix(labelled, ["label"])
    both = F.col("personal_services") + F.col("other_than_personal_services")
    mix = mix.select(
        F.col("label").alias("agency_name"),
        "other_than_personal_services",
        "personal_services",
        ratio(F.col("personal_services"), both).alias("pct_personal_services"),
        ratio(F.col("other_than_personal_services"), both).alias("pct_other_than_personal_services"),
        "_ps_lines",
        "_otps_lines",
    )
    return mix.where(
        (F.col("_ps_lines") > 0)
        & (F.col("_otps_lines") > 0)
        & F.col("pct_personal_services").isNotNull()
        & F.col("pct_other_than_personal_services").isNotNull()
    ).drop("_ps_lines", "_otps_lines")


def mix_ranked(mix: DataFrame, head: DataFrame) -> DataFrame:
    """Long form of the mix with each label's best spending rank."""
    best_rank = head.groupBy(F.col("label").alias("agency_name")).agg(F.min("rank").alias("rank"))
    long = mix.select(
        "agency_name",
        F.inline(
            F.array(
                F.struct(F.lit(PS_LABEL).alias("expenditure_type"), F.col("pct_personal_services").alias("pct")),
                F.struct(
                    F.lit(OTPS_LABEL).alias("expenditure_type"),
                    F.col("pct_other_than_personal_services").alias("pct"),
                ),
            )
        ),
    )
    return join_null_safe(long, best_rank, ["agency_name"]).select("agency_name", "expenditure_type", "pct", "rank")


def mix_bands(ranked: DataFrame) -> DataFrame:
    """Stacked bar bounds per label, and bar positions counted from rank."""
    banded = stacked_bands(ranked, ["agency_name"], "expenditure_type", "pct")
    bars = sequence(
        ranked.select("agency_name", "rank").distinct(),
        order_by=[F.col("rank").desc(), F.col("agency_name").asc_nulls_last()],
        position_col="position",
    )
    return join_null_safe(banded, bars.drop("rank"), ["agency_name"]).select(
        "agency_name", "expenditure_type", "pct", "lower", "upper", "position"
    )


def category_mix_all(totals_by_year: DataFrame) -> DataFrame:
    """PS and OTPS totals and PS share for every agency and fiscal year."""
    mix = _mix(totals_by_year, ["fiscal_year", "agency_key"])
    both = F.col("personal_services") + F.col("other_than_personal_services")
    return mix.select(
        "fiscal_year",
        F.col("agency_key").alias("agency_name"),
        "personal_services",
        "other_than_personal_services",
        ratio(F.col("personal_services"), both).alias("pct_personal_services"),
    )


def budget_execution(lines: DataFrame) -> DataFrame:
    """Spending against the modified budget per fiscal year and agency.

    Both totals skip missing amounts (an agency with none gets 0) and are
    summed as fixed-point decimals; ``execution_rate`` is spending over
    budget (±Infinity for spending without budget, NULL for 0/0) and
    ``unspent_budget`` is budget minus spending.  The lines that lack a
    readable amount or budget are counted, so a low rate caused by missing
    text can be told apart from one caused by unspent money.  One
    aggregate with map-side partial sums: a large agency is reduced per
    partition before the shuffle.
    """
    totals = lines.groupBy("fiscal_year", "agency_key").agg(
        money_sum("amount").alias("_spent"),
        money_sum("budget").alias("_budget"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("amount").isNull()).alias("lines_without_amount"),
        F.count_if(F.col("budget").isNull()).alias("lines_without_budget"),
    )
    return totals.select(
        "fiscal_year",
        F.col("agency_key").alias("agency_name"),
        F.col("_spent").alias("total_expenditures"),
        F.col("_budget").alias("modified_budget"),
        ratio(F.col("_spent"), F.col("_budget")).alias("execution_rate"),
        (F.col("_budget") - F.col("_spent")).alias("unspent_budget"),
        "line_count",
        "lines_without_amount",
        "lines_without_budget",
    )


def name_variants(spend: DataFrame) -> DataFrame:
    """Agency keys written more than one way, with every spelling and its line count.

    Lines are counted once (copies removed on the line, its year and its raw
    name); spellings per key come from a second aggregate over the
    (key, spelling) counts and are joined back, so no list of spellings is
    ever gathered into one row.
    """
    lines = spend.select("line_id", "fiscal_year", "agency_name").distinct()
    per_spelling = lines.groupBy(normalize_key("agency_name").alias("agency_key"), "agency_name").agg(
        F.count(F.lit(1)).alias("line_count")
    )
    per_key = per_spelling.groupBy("agency_key").agg(F.count(F.lit(1)).alias("spellings"))
    merged = join_null_safe(per_spelling, per_key.where(F.col("spellings") > 1), ["agency_key"])
    return merged.select("agency_key", "agency_name", "line_count", "spellings")


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def _year_lines(
    spark: SparkSession, root: str, fiscal_year: int | None, columns: Sequence[str] = TOTALS_COLUMNS
) -> DataFrame:
    spend = read_table(spark, root, "spend_lines")
    if fiscal_year is not None:
        # Copies share every value, so the year filter can run before the
        # de-duplication and is pushed into the Parquet scan.
        spend = spend.where(F.col("fiscal_year") == F.lit(fiscal_year))
    return typed_lines(spend, columns)


def spend_load_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed line table: one row per line, cleaned agency key, numeric amount."""
    return _year_lines(spark, root, None, LINE_COLUMNS)


def spend_pareto(spark: SparkSession, root: str, fiscal_year: int = DEFAULT_FISCAL_YEAR) -> DataFrame:
    """Agencies ranked by one fiscal year's spending, with share and running share."""
    return rank_agencies(agency_category_totals(_year_lines(spark, root, fiscal_year)))


def spend_pareto_by_year(spark: SparkSession, root: str) -> DataFrame:
    """The agency ranking computed separately within every fiscal year."""
    totals = agency_category_totals(_year_lines(spark, root, None), by_year=True)
    return rank_agencies(totals, by_year=True)


def _head(spark, root, fiscal_year, threshold):
    totals = agency_category_totals(_year_lines(spark, root, fiscal_year))
    ranking = checkpoint_table(rank_agencies(totals))
    return totals, checkpoint_table(head_agencies(ranking, threshold))


def spend_pareto_head(
    spark: SparkSession, root: str, fiscal_year: int = DEFAULT_FISCAL_YEAR, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Agencies making up the first ``threshold`` of the year's spending."""
    return _head(spark, root, fiscal_year, threshold)[1]


def spend_category_mix(
    spark: SparkSession, root: str, fiscal_year: int = DEFAULT_FISCAL_YEAR, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Personnel versus other cost totals and shares for the head agencies."""
    totals, head = _head(spark, root, fiscal_year, threshold)
    return category_mix(totals, head)


def spend_mix_ranked(
    spark: SparkSession, root: str, fiscal_year: int = DEFAULT_FISCAL_YEAR, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The cost mix in long form with each agency's spending rank."""
    totals, head = _head(spark, root, fiscal_year, threshold)
    return mix_ranked(category_mix(totals, head), head)


def spend_mix_bands(
    spark: SparkSession, root: str, fiscal_year: int = DEFAULT_FISCAL_YEAR, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Stacked bar bounds of the cost-mix chart."""
    totals, head = _head(spark, root, fiscal_year, threshold)
    return mix_bands(mix_ranked(category_mix(totals, head), head))


def spend_category_mix_all_agencies(spark: SparkSession, root: str) -> DataFrame:
    """Personnel versus other cost mix for every agency and fiscal year."""
    return category_mix_all(agency_category_totals(_year_lines(spark, root, None), by_year=True))


def spend_budget_execution(spark: SparkSession, root: str) -> DataFrame:
    """Spending, modified budget and their ratio for every agency and fiscal year."""
    return budget_execution(_year_lines(spark, root, None, TOTALS_COLUMNS + ("budget",)))


def spend_agency_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw agency spellings that the analyses merge into one agency key."""
    return name_variants(read_table(spark, root, "spend_lines"))


def spend_duplicate_payments(spark: SparkSession, root: str, gap_days: int = DUPLICATE_GAP_DAYS) -> DataFrame:
    """Separate lines that look like one payment made more than once."""
    return duplicate_payments(_year_lines(spark, root, None, PAYMENT_COLUMNS), gap_days)


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

_TYPED_LINES = f"""
SELECT line_id, any_value(fiscal_year) AS fiscal_year,
       any_value({q.key('agency_name')}) AS agency_key,
       any_value(CASE WHEN {q.key('ps_or_otps')} IN ('PS', 'OTPS') THEN {q.key('ps_or_otps')} END) AS category,
       any_value({q.number('expenditures_fy21_000_000')}) AS amount
FROM spend_lines GROUP BY line_id"""

_RANKING = """
totals AS (
  SELECT {parts} agency_key AS agency_name,
         COALESCE(SUM(CAST(amount AS DECIMAL(38,6))), 0) AS total_dec
  FROM lines {where} GROUP BY {parts} agency_key),
ranked AS (
  SELECT {parts} agency_name, total_dec,
         ROW_NUMBER() OVER (PARTITION BY {part_key} ORDER BY total_dec DESC, agency_name ASC NULLS LAST) AS rank,
         SUM(total_dec) OVER (PARTITION BY {part_key} ORDER BY total_dec DESC, agency_name ASC NULLS LAST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_dec,
         SUM(total_dec) OVER (PARTITION BY {part_key}) AS grand_dec
  FROM totals),
pareto AS (
  SELECT {parts} agency_name, CAST(total_dec AS DOUBLE) AS total_expenditures,
         {pct} AS pct_of_total, {cum} AS cumulative_pct, rank
  FROM ranked)"""


def _ranking_sql(by_year: bool) -> str:
    return _RANKING.format(
        parts="fiscal_year," if by_year else "",
        part_key="fiscal_year" if by_year else "1",
        where="" if by_year else "WHERE fiscal_year = 2021",
        pct=q.ratio("CAST(total_dec AS DOUBLE)", "CAST(grand_dec AS DOUBLE)"),
        cum=q.ratio("CAST(running_dec AS DOUBLE)", "CAST(grand_dec AS DOUBLE)"),
    )


AGENCY_RANKING_SQL = f"WITH lines AS ({_TYPED_LINES}),{_ranking_sql(False)} SELECT * FROM pareto"

AGENCY_RANKING_BY_YEAR_SQL = f"WITH lines AS ({_TYPED_LINES}),{_ranking_sql(True)} SELECT * FROM pareto"

_HEAD = f"""
head AS (
  SELECT agency_name, {q.title('agency_name')} AS label, total_expenditures, pct_of_total, cumulative_pct, rank,
         ROW_NUMBER() OVER (ORDER BY total_expenditures ASC, agency_name ASC NULLS LAST) AS bar_position
  FROM pareto WHERE cumulative_pct <= 0.99)"""

HEAD_AGENCIES_SQL = f"WITH lines AS ({_TYPED_LINES}),{_ranking_sql(False)},{_HEAD} SELECT * FROM head"

_MIX = f"""
mix_raw AS (
  SELECT h.label AS agency_name,
         CAST(COALESCE(SUM(CASE WHEN l.category = 'PS' THEN CAST(l.amount AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS ps,
         CAST(COALESCE(SUM(CASE WHEN l.category = 'OTPS' THEN CAST(l.amount AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS otps,
         COUNT(CASE WHEN l.category = 'PS' THEN 1 END) AS ps_lines,
         COUNT(CASE WHEN l.category = 'OTPS' THEN 1 END) AS otps_lines
  FROM lines l JOIN head h ON l.agency_key IS NOT DISTINCT FROM h.agency_name
  WHERE l.fiscal_year = 2021 AND l.category IN ('PS', 'OTPS')
  GROUP BY h.label),
mix AS (
  SELECT agency_name, otps AS other_than_personal_services, ps AS personal_services,
         {q.ratio('ps', 'ps + otps')} AS pct_personal_services,
         {q.ratio('otps', 'ps + otps')} AS pct_other_than_personal_services
  FROM mix_raw
  WHERE ps_lines > 0 AND otps_lines > 0
    AND {q.ratio('ps', 'ps + otps')} IS NOT NULL AND {q.ratio('otps', 'ps + otps')} IS NOT NULL)"""

CATEGORY_MIX_SQL = f"WITH lines AS ({_TYPED_LINES}),{_ranking_sql(False)},{_HEAD},{_MIX} SELECT * FROM mix"

_MIX_RANKED = f"""
best AS (SELECT label, MIN(rank) AS rank FROM head GROUP BY label),
ranked_mix AS (
  SELECT m.agency_name, t.expenditure_type, t.pct, b.rank
  FROM mix m
  CROSS JOIN LATERAL (VALUES ('{PS_LABEL}', m.pct_personal_services),
                             ('{OTPS_LABEL}', m.pct_other_than_personal_services)) AS t(expenditure_type, pct)
  JOIN best b ON b.label IS NOT DISTINCT FROM m.agency_name)"""

MIX_RANKED_SQL = (
    f"WITH lines AS ({_TYPED_LINES}),{_ranking_sql(False)},{_HEAD},{_MIX},{_MIX_RANKED} SELECT * FROM ranked_mix"
)

MIX_BANDS_SQL = f"""WITH lines AS ({_TYPED_LINES}),{_ranking_sql(False)},{_HEAD},{_MIX},{_MIX_RANKED},
bars AS (
  SELECT agency_name, ROW_NUMBER() OVER (ORDER BY rank DESC, agency_name ASC NULLS LAST) AS position
  FROM (SELECT DISTINCT agency_name, rank FROM ranked_mix)),
bands AS (
  SELECT agency_name, expenditure_type, pct,
         COALESCE(SUM(pct) OVER (PARTITION BY agency_name, pct < 0 ORDER BY expenditure_type DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lower
  FROM ranked_mix)
SELECT b.agency_name, b.expenditure_type, b.pct, b.lower, b.lower + b.pct AS upper, r.position
FROM bands b JOIN bars r ON r.agency_name IS NOT DISTINCT FROM b.agency_name"""

CATEGORY_MIX_ALL_SQL = f"""WITH lines AS ({_TYPED_LINES}),
mix AS (
  SELECT fiscal_year, agency_key AS agency_name,
         CAST(COALESCE(SUM(CASE WHEN category = 'PS' THEN CAST(amount AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS ps,
         CAST(COALESCE(SUM(CASE WHEN category = 'OTPS' THEN CAST(amount AS DECIMAL(38,6)) END), 0) AS DOUBLE) AS otps
  FROM lines WHERE category IN ('PS', 'OTPS') GROUP BY fiscal_year, agency_key)
SELECT fiscal_year, agency_name, ps AS personal_services, otps AS other_than_personal_services,
       {q.ratio('ps', 'ps + otps')} AS pct_personal_services
FROM mix"""

TYPED_LINES_SQL = f"""
SELECT line_id, any_value(fiscal_year) AS fiscal_year,
       any_value({q.key('agency_name')}) AS agency_key,
       any_value(CASE WHEN {q.key('ps_or_otps')} IN ('PS', 'OTPS') THEN {q.key('ps_or_otps')} END) AS category,
       any_value({q.number('expenditures_fy21_000_000')}) AS amount,
       any_value({q.number('modified_budget_for_fy21')}) AS budget,
       any_value(posted_at) AS posted_at
FROM spend_lines GROUP BY line_id"""

BUDGET_EXECUTION_SQL = f"""WITH lines AS ({TYPED_LINES_SQL}),
t AS (
  SELECT fiscal_year, agency_key AS agency_name,
         COALESCE(SUM(CAST(amount AS DECIMAL(38,6))), 0) AS spent,
         COALESCE(SUM(CAST(budget AS DECIMAL(38,6))), 0) AS budget,
         COUNT(*) AS line_count,
         COUNT(*) FILTER (WHERE amount IS NULL) AS lines_without_amount,
         COUNT(*) FILTER (WHERE budget IS NULL) AS lines_without_budget
  FROM lines GROUP BY fiscal_year, agency_key)
SELECT fiscal_year, agency_name, CAST(spent AS DOUBLE) AS total_expenditures, CAST(budget AS DOUBLE) AS modified_budget,
       {q.ratio('spent', 'budget')} AS execution_rate, CAST(budget - spent AS DOUBLE) AS unspent_budget,
       line_count, lines_without_amount, lines_without_budget
FROM t"""

NAME_VARIANTS_SQL = f"""WITH l AS (SELECT DISTINCT line_id, fiscal_year, agency_name FROM spend_lines),
s AS (SELECT {q.key('agency_name')} AS agency_key, agency_name, count(*) AS line_count FROM l GROUP BY 1, 2),
k AS (SELECT agency_key, count(*) AS spellings FROM s GROUP BY 1 HAVING count(*) > 1)
SELECT s.agency_key, s.agency_name, s.line_count, k.spellings
FROM s JOIN k ON k.agency_key IS NOT DISTINCT FROM s.agency_key"""

DUPLICATE_PAYMENTS_SQL = f"""WITH lines AS (
  SELECT DISTINCT line_id, {q.key('agency_name')} AS agency_key, object_class, {q.number('expenditures_fy21_000_000')} AS amount, posted_at FROM spend_lines),
marked AS (
  SELECT *, coalesce(posted_at > lag(posted_at) OVER w + INTERVAL {DUPLICATE_GAP_DAYS * 24} HOUR, false) AS apart
  FROM lines WHERE agency_key IS NOT NULL AND amount > 0
  WINDOW w AS (PARTITION BY agency_key, object_class, amount ORDER BY posted_at, line_id)),
grouped AS (
  SELECT *, sum(apart::INT) OVER (PARTITION BY agency_key, object_class, amount ORDER BY posted_at, line_id) AS part FROM marked)
SELECT min(line_id) AS first_line_id, agency_key, object_class, amount, min(posted_at) AS first_posted, max(posted_at) AS last_posted,
       count(*) AS lines, amount * (count(*) - 1) AS excess
FROM grouped GROUP BY agency_key, object_class, amount, part HAVING count(*) > 1"""
