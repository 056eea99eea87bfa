"""Checks of city spending: pace through the year, what drives changes, and lines worth an auditor's look.

All start from the typed lines of :mod:`civitas.plans.spending`, each line once
and narrowed to the columns a check reads.  Totals are aggregates with partial
sums before the shuffle.  Comparisons within a group of lines (medians, repeated
payments) never bring a whole group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import money_sum, normalize_key, parse_number
from civitas.operators import group_medians, join_null_safe
from civitas.plans import sql as q
from civitas.plans.spending import AMOUNT_TEXT, PAYMENT_COLUMNS, duplicate_payments, typed_lines
from civitas.sources import checkpoint_table, read_table
from civitas.sources.schemas import SPEND_LINES

LEAST_LINES = 30
SCORE_LIMIT = 3.5
# Makes the median deviation comparable with a standard deviation.
DEVIATION_SCALE = 0.6745
GROUP = ["agency_key", "object_class"]


def fiscal_period(posted: Column | str, fiscal_year: Column | str) -> Column:
    """Month of the fiscal year, 1 for July to 12 for June, in UTC; 0 before it and 13 after it."""
    posted, fiscal_year = (F.col(c) if isinstance(c, str) else c for c in (posted, fiscal_year))
    utc = F.to_utc_timestamp(posted, F.current_timezone())
    months = (F.year(utc) - fiscal_year + 1) * 12 + F.month(utc) - 6
    return F.when(months < 1, 0).when(months > 12, 13).otherwise(months).cast("int")


def monthly_burn(lines: DataFrame) -> DataFrame:
    """Spending per fiscal year, agency and month, its running total and that as a share of the year."""
    keys = ["fiscal_year", "agency_key"]
    posted = lines.groupBy(*keys, fiscal_period("posted_at", "fiscal_year").alias("period")).agg(money_sum("amount").alias("spent"))
    every = posted.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("period"), F.lit(0.0).alias("spent"))
    filled = posted.union(every).groupBy(*keys, "period").agg(F.sum("spent").alias("spent"))
    upto = F.sum("spent").over(Window.partitionBy(*keys).orderBy("period"))
    whole = F.sum("spent").over(Window.partitionBy(*keys))
    return filled.select(*keys, "period", "spent", upto.alias("running_total"), F.try_divide(upto, whole).alias("pct_of_year"))


def change_drivers(lines: DataFrame) -> DataFrame:
    """Change of spending per agency and object class from the year before, and its part in the city's growth.

    Only fiscal years whose preceding year is in the export have rows.
    """
    sums = checkpoint_table(lines.groupBy("fiscal_year", *GROUP).agg(money_sum("amount").alias("spent")))
    earlier = sums.select((F.col("fiscal_year") + 1).alias("fiscal_year"), *GROUP, F.lit(None).cast("double").alias("now"), F.col("spent").alias("before"))
    both = sums.select("fiscal_year", *GROUP, F.col("spent").alias("now"), F.lit(None).cast("double").alias("before")).union(earlier)
    sides = both.groupBy("fiscal_year", *GROUP).agg(F.max("now").alias("now"), F.max("before").alias("before"))
    # One row for each year in which the export has lines.
    city = sums.groupBy((F.col("fiscal_year") + 1).alias("fiscal_year")).agg(F.sum("spent").alias("city"))
    years = city.join(sums.select("fiscal_year").distinct(), "fiscal_year")
    spent, before = F.coalesce("now", F.lit(0.0)), F.coalesce("before", F.lit(0.0))
    status = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "ended").otherwise("continued")
    return sides.join(years, "fiscal_year").select(
        "fiscal_year", *GROUP, spent.alias("spent"), before.alias("spent_before"), (spent - before).alias("change"),
        F.try_divide(spent - before, "city").alias("contribution"), status.alias("status"),
    )


def unusual_lines(lines: DataFrame, least_lines: int = LEAST_LINES, limit: float = SCORE_LIMIT) -> DataFrame:
    """Lines far above what their agency usually posts for the same object class.

    The score is the distance of a line's log amount from the group's median, in
    median deviations.  Groups with fewer lines, or without any deviation, are
    left out.
    """
    paid = checkpoint_table(lines.where("agency_key IS NOT NULL AND amount > 0").select("line_id", *GROUP, "amount", F.log("amount").alias("log")))
    centred = join_null_safe(paid, group_medians(paid, GROUP, "log", "line_id", "centre").where(F.col("n") >= least_lines), GROUP)
    centred = checkpoint_table(centred.withColumn("off", F.abs(F.col("log") - F.col("centre"))))
    spreads = group_medians(centred, GROUP, "off", "line_id", "spread").where("spread > 0").drop("n")
    scored = join_null_safe(centred, spreads, GROUP).withColumn("score", DEVIATION_SCALE * (F.col("log") - F.col("centre")) / F.col("spread"))
    return scored.where(F.col("score") > limit).select(
        "line_id", *GROUP, "amount", F.exp("centre").alias("typical_amount"), F.col("n").alias("group_lines"), "score"
    )


def audit_findings(lines: DataFrame) -> DataFrame:
    """One row for each line and finding: missing fields, over budget, posted late, or a possible double payment."""
    groups = duplicate_payments(lines.select(*PAYMENT_COLUMNS)).select(*GROUP, "amount", "first_posted", "last_posted")
    # Groups of equal payments don't overlap in time, so a line meets one at most.
    within = F.col("posted_at").between(F.col("first_posted"), F.col("last_posted"))
    repeated = lines.join(groups, [*GROUP, "amount"]).where(within).select("line_id", "fiscal_year", "agency_key", "amount", F.lit("possible duplicate").alias("finding"))
    tests = {
        "no agency": F.coalesce("agency_key", F.lit("")) == "",
        "no category": F.col("category").isNull(),
        "no amount": F.col("amount").isNull(),
        "over budget": F.col("amount") > F.col("budget"),
        "posted late": fiscal_period("posted_at", "fiscal_year") == 13,
    }
    found = F.filter(F.array(*[F.when(test, name) for name, test in tests.items()]), lambda f: f.isNotNull())
    own = lines.select("line_id", "fiscal_year", "agency_key", "amount", F.explode(found).alias("finding"))
    return own.union(repeated).select("line_id", "finding", "fiscal_year", "agency_key", "amount")


def line_changes(stored: DataFrame, newer: DataFrame) -> DataFrame:
    """Lines that a newer export adds, removes or changes; both tables have the export's columns and each line once."""
    def side(lines: DataFrame, name: str) -> DataFrame:
        return lines.select("line_id", F.struct(*SPEND_LINES.fieldNames()).alias(name))

    both = side(stored, "old").join(side(newer, "new"), "line_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    kept = F.coalesce("new", "old")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(
        "line_id", change.alias("change"), kept["fiscal_year"].alias("fiscal_year"), normalize_key(kept["agency_name"]).alias("agency_key"),
        *[parse_number(F.col(name)[AMOUNT_TEXT]).alias(f"{name}_amount") for name in ("old", "new")],
    )


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def spend_monthly_burn(spark: SparkSession, root: str) -> DataFrame:
    """How fast each agency spends through the fiscal year."""
    return monthly_burn(typed_lines(read_table(spark, root, "spend_lines"), ["line_id", "fiscal_year", "agency_key", "amount", "posted_at"]))


def spend_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which agencies and kinds of cost drive the change in spending between fiscal years."""
    return change_drivers(typed_lines(read_table(spark, root, "spend_lines"), ["line_id", "fiscal_year", *GROUP, "amount"]))


def spend_unusual_lines(spark: SparkSession, root: str, least_lines: int = LEAST_LINES, limit: float = SCORE_LIMIT) -> DataFrame:
    """Lines whose amount is far above what the agency usually posts for the same kind of cost."""
    return unusual_lines(typed_lines(read_table(spark, root, "spend_lines"), ["line_id", *GROUP, "amount"]), least_lines, limit)


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

_LINES = f"""lines AS (
  SELECT DISTINCT line_id, fiscal_year, {q.key('agency_name')} AS agency_key, object_class, {q.number(AMOUNT_TEXT)} AS amount,
         {q.number('modified_budget_for_fy21')} AS budget, CASE WHEN {q.key('ps_or_otps')} IN ('PS', 'OTPS') THEN {q.key('ps_or_otps')} END AS category,
         posted_at::TIMESTAMP AS posted_at
  FROM spend_lines)"""

MONTHLY_BURN_SQL = f"""WITH {_LINES},
placed AS (
  SELECT *, CASE WHEN posted_at < make_timestamp(fiscal_year - 1, 7, 1, 0, 0, 0) THEN 0 WHEN posted_at >= make_timestamp(fiscal_year, 7, 1, 0, 0, 0) THEN 13
            ELSE (month(posted_at) + 5) % 12 + 1 END AS period FROM lines),
grid AS (SELECT DISTINCT fiscal_year, agency_key, unnest(range(1, 13)) AS period FROM lines UNION SELECT fiscal_year, agency_key, period FROM placed),
sums AS (
  SELECT g.fiscal_year, g.agency_key, g.period, coalesce(sum(amount), 0) AS spent
  FROM grid g LEFT JOIN placed p ON p.fiscal_year = g.fiscal_year AND p.agency_key IS NOT DISTINCT FROM g.agency_key AND p.period = g.period GROUP BY ALL)
SELECT *, sum(spent) OVER w AS running_total, sum(spent) OVER w / nullif(sum(spent) OVER (PARTITION BY fiscal_year, agency_key), 0) AS pct_of_year
FROM sums WINDOW w AS (PARTITION BY fiscal_year, agency_key ORDER BY period)"""

CHANGE_DRIVERS_SQL = f"""WITH {_LINES},
years AS (SELECT DISTINCT fiscal_year AS y FROM lines WHERE fiscal_year - 1 IN (SELECT fiscal_year FROM lines)),
sides AS (
  SELECT y AS fiscal_year, agency_key, object_class, coalesce(sum(amount) FILTER (fiscal_year = y), 0) AS spent,
         coalesce(sum(amount) FILTER (fiscal_year < y), 0) AS spent_before, count(*) FILTER (fiscal_year = y) AS n, count(*) FILTER (fiscal_year < y) AS n_before
  FROM years JOIN lines ON fiscal_year IN (y, y - 1) GROUP BY ALL)
SELECT fiscal_year, agency_key, object_class, spent, spent_before, spent - spent_before AS change,
       (spent - spent_before) / nullif(sum(spent_before) OVER (PARTITION BY fiscal_year), 0) AS contribution,
       CASE WHEN n_before = 0 THEN 'new' WHEN n = 0 THEN 'ended' ELSE 'continued' END AS status
FROM sides"""

UNUSUAL_LINES_SQL = f"""WITH {_LINES},
g AS (SELECT *, median(ln(amount)) OVER w AS centre, count(*) OVER w AS group_lines FROM lines WHERE agency_key IS NOT NULL AND amount > 0
      WINDOW w AS (PARTITION BY agency_key, object_class)),
s AS (SELECT *, median(abs(ln(amount) - centre)) OVER (PARTITION BY agency_key, object_class) AS spread FROM g)
SELECT line_id, agency_key, object_class, amount, exp(centre) AS typical_amount, group_lines, {DEVIATION_SCALE} * (ln(amount) - centre) / spread AS score
FROM s WHERE spread > 0 AND group_lines >= {LEAST_LINES} AND {DEVIATION_SCALE} * (ln(amount) - centre) / spread > {SCORE_LIMIT}"""

AUDIT_SQL = f"""WITH {_LINES},
gaps AS (
  SELECT *, coalesce(posted_at - lag(posted_at) OVER w <= INTERVAL 720 HOUR, false) OR coalesce(lead(posted_at) OVER w - posted_at <= INTERVAL 720 HOUR, false) AS again
  FROM lines WHERE agency_key IS NOT NULL AND amount > 0 WINDOW w AS (PARTITION BY agency_key, object_class, amount ORDER BY posted_at, line_id)),
found AS (
  SELECT *, 'no agency' AS finding FROM lines WHERE coalesce(agency_key, '') = '' UNION ALL SELECT *, 'no category' FROM lines WHERE category IS NULL
  UNION ALL SELECT *, 'no amount' FROM lines WHERE amount IS NULL UNION ALL SELECT *, 'over budget' FROM lines WHERE amount > budget
  UNION ALL SELECT *, 'posted late' FROM lines WHERE posted_at >= make_timestamp(fiscal_year, 7, 1, 0, 0, 0)
  UNION ALL SELECT * EXCLUDE again, 'possible duplicate' FROM gaps WHERE again)
SELECT line_id, finding, fiscal_year, agency_key, amount FROM found"""
