"""Building jobs: latest state per job, permit dates and monthly permit counts.

Each job filing is re-exported after every update, so the export holds many
rows per job.  The analyses keep each job's most recent row (an upsert by
``job_number``), parse its dates, and count new-building permits per month
and borough.

Plan shape: the latest state is one ``groupBy(job_number)`` taking the max of
a struct led by the export time.  That aggregate is computed partially before
the shuffle, so a job with many re-exports is reduced per partition and no
group is collected whole.  Dates are parsed with native ``try_to_date``
behind a pattern check (no Python per row).  The monthly counts are a second,
tiny aggregate.  Jobs are numbered in permit-date order with the bucketed
:func:`civitas.operators.sequence`, since the number of jobs grows with the
export.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import in_date_range, mdy_unreadable, month_start, parse_mdy, parse_update_time, recode
from civitas.operators import containing_outlines, latest_per_key, sequence, series_panels
from civitas.plans import sql as q
from civitas.sources import checkpoint_table, read_lookup, read_table, replace_partition

COMPLETED = "5. Completed Construction"
NEW_BUILDING = "New Building"
RANGE_START = "2009-07-01"
RANGE_END = "2022-07-01"
# Borough codes of the job export and their names.
BOROUGHS = {1: "Manhattan", 2: "Bronx", 3: "Brooklyn", 4: "Queens", 5: "Staten Island"}
AREA_STATE = "HU"
AREA_COUNTIES = ("Bronwick County", "Kingsmere County", "Newhaven County", "Queensbury County", "Richter County")

LATEST_COLUMNS = [
    "job_number", "job_type", "job_status", "date_permit", "date_complt", "date_lst_upd",
    "boro", "bin", "ownership", "latitude", "longitude",
]
DATE_FIELDS = ("date_permit", "date_complt")
WITHDRAWN = "9. Withdrawn"
FORECAST_DATE = "2022-07-01"
FORECAST_DAYS = 365


# --------------------------------------------------------------------------
# DataFrame-level steps
# --------------------------------------------------------------------------

def unreadable_dates(jobs: DataFrame) -> DataFrame:
    """Quarantine: one row per input row and date field whose text cannot be read."""
    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_text"), mdy_unreadable(f).alias("bad"))
        for f in DATE_FIELDS
    ])
    exploded = jobs.select("job_number", "date_lst_upd", F.inline(cells))
    return exploded.where("bad").drop("bad").distinct()


def latest_state(jobs: DataFrame, columns: Sequence[str] = LATEST_COLUMNS) -> DataFrame:
    """Each job's most recent exported row (ties broken by the row's other values)."""
    rows = jobs.select(*columns)
    return latest_per_key(rows, ["job_number"], [parse_update_time("date_lst_upd")])


def upsert_latest_state(spark: SparkSession, rows: DataFrame, table: str, load: str) -> DataFrame:
    """Merge export rows into the latest-state table at ``table``; newer rows win.

    The rows of one load are reduced to each job's newest row and written as
    the table's partition ``load=<load>``, replacing an earlier write of the
    same load, so re-applying the same rows changes nothing.  The current
    state is each job's newest row over all loads, by the same ordering as
    :func:`latest_state`, so a late older row never replaces a newer one.
    """
    replace_partition(latest_state(rows), table, "load", load)
    return read_latest_state_table(spark, table)


def read_latest_state_table(spark: SparkSession, table: str) -> DataFrame:
    """Current state of a table written by :func:`upsert_latest_state`."""
    return latest_state(spark.read.parquet(table))


def completed(latest: DataFrame, status: str = COMPLETED) -> DataFrame:
    return latest.where(F.col("job_status") == F.lit(status)).select(
        "job_number", "job_type", "job_status", "date_permit", "date_complt", "boro"
    )


def typed_dates(latest: DataFrame) -> DataFrame:
    """Permit and completion dates parsed; the export time stays text."""
    return latest.select(
        "job_number", "ownership", "job_type", "job_status",
        parse_mdy("date_permit").alias("date_permit"),
        parse_mdy("date_complt").alias("date_complt"),
        "date_lst_upd", "boro", "latitude", "longitude",
    )


def new_buildings(typed: DataFrame, job_type: str = NEW_BUILDING) -> DataFrame:
    """New-building jobs numbered by permit date (NULL last), ties by job number."""
    rows = typed.where(F.col("job_type") == F.lit(job_type)).select(
        "job_number", "job_status", "date_permit", "date_complt", "boro"
    )
    return sequence(
        rows,
        order_by=[F.col("date_permit").asc_nulls_last(), F.col("job_number").asc()],
        position_col="position",
    )


def monthly_counts(buildings: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Jobs per permit month and borough in ``[start, end)``; empty months are absent."""
    rows = buildings.where(in_date_range("date_permit", start, end))
    counts = rows.groupBy(month_start("date_permit").alias("permit_month"), "boro").agg(
        F.count(F.lit(1)).alias("total_permits")
    )
    return counts.withColumn("boro_name", recode("boro", BOROUGHS))


def month_panels(counts: DataFrame) -> DataFrame:
    """Points of the per-borough monthly line chart with each panel's month range."""
    rows = counts.where(F.col("boro_name").isNotNull()).select(
        "boro_name", "permit_month", F.col("total_permits").alias("y")
    )
    return series_panels(rows, ["boro_name"], "permit_month").select(
        "boro_name", "permit_month", "y", "point", "x_min", "x_max"
    )


def completion_time(typed: DataFrame, job_type: str = NEW_BUILDING, status: str = COMPLETED) -> DataFrame:
    """Days from permit to completion of completed jobs, per borough and permit year.

    Only jobs with both dates count.  A completion dated before its permit is
    a data error: such jobs are counted in ``completed_before_permit`` and
    left out of the mean and the median.  The exact median keeps one count
    per distinct number of days, not the values themselves, so its state is
    bounded by the span of durations however many jobs a group holds, and it
    is merged from partial results like the other aggregates.
    """
    rows = typed.where(
        (F.col("job_type") == F.lit(job_type)) & (F.col("job_status") == F.lit(status))
        & F.col("date_permit").isNotNull() & F.col("date_complt").isNotNull()
    ).select("boro", F.year("date_permit").alias("permit_year"), F.datediff("date_complt", "date_permit").alias("days"))
    valid = F.when(F.col("days") >= 0, F.col("days"))
    stats = rows.groupBy("boro", "permit_year").agg(
        F.count(valid).alias("completed_jobs"),
        F.avg(valid).alias("mean_days"),
        F.median(valid).alias("median_days"),
        F.count_if(F.col("days") < 0).alias("completed_before_permit"),
    )
    return stats.withColumn("boro_name", recode("boro", BOROUGHS))


def status_history(jobs: DataFrame) -> DataFrame:
    """Each job's statuses in the order it entered them, with the time until the next one.

    Every exported row counts, not only the latest: a job's span in a status
    runs from the first to the last export that shows it (``first_seen``,
    ``last_seen``, ``exports``).  A status the job re-enters later is part of
    the same span.  ``next_status`` and ``days_until_next`` (from entering
    this status to entering the next) follow the order of ``first_seen``.
    Rows whose export time cannot be read have no place in the order and are
    left out.

    Plan shape: two aggregates with map-side partial results (exports once,
    then one row per job and status), so a job with very many re-exports is
    reduced before it moves; the ordering window then runs per job over its
    few status rows only.
    """
    timed = jobs.select(
        "job_number", "job_status", parse_update_time("date_lst_upd").alias("export_time")
    ).where(F.col("export_time").isNotNull())
    exports = timed.distinct()
    spans = exports.groupBy("job_number", "job_status").agg(
        F.min("export_time").alias("first_seen"),
        F.max("export_time").alias("last_seen"),
        F.count(F.lit(1)).alias("exports"),
    )
    w = Window.partitionBy("job_number").orderBy(F.col("first_seen"), F.col("job_status").asc_nulls_last())
    next_seen = F.lead("first_seen").over(w)
    return spans.select(
        "job_number", "job_status", "first_seen", "last_seen", "exports",
        F.row_number().over(w).cast("long").alias("status_order"),
        F.lead("job_status").over(w).alias("next_status"),
        ((F.unix_seconds(next_seen) - F.unix_seconds(F.col("first_seen"))) / F.lit(86400.0)).alias("days_until_next"),
    )


def building_sites(jobs: DataFrame, job_type: str = NEW_BUILDING) -> DataFrame:
    """Jobs of one type that were permitted and not withdrawn, with ``date_permit``, ``date_complt`` and ``units``.

    Jobs that are completed on an unknown day are left out, as nobody can say
    when they were under construction.
    """
    latest = latest_state(jobs, [*LATEST_COLUMNS, "units_prop"])
    typed = latest.select(
        "job_number", "job_type", "job_status", "boro", parse_mdy("date_permit").alias("date_permit"), parse_mdy("date_complt").alias("date_complt"),
        F.col("units_prop").cast("long").alias("units"), "latitude", "longitude",
    )
    known = (F.col("job_status") != COMPLETED) | F.col("date_complt").isNotNull()
    return typed.where((F.col("job_type") == job_type) & (F.col("job_status") != WITHDRAWN) & F.col("date_permit").isNotNull() & known)


def open_by_month(sites: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Jobs and units under construction on the last day of each month in ``[start, end)``, per borough.

    A job adds one in the month of its permit and takes it away in the month of
    its completion, so the numbers under construction are running sums of a few
    rows for each borough; no job is copied for each month that it lasts.
    """
    first, last = F.to_date(F.lit(start)), F.add_months(F.to_date(F.lit(end)), -1)
    opened = F.greatest(month_start("date_permit"), first)
    # A completion before the permit, or before the first month, cancels the job.
    closed = F.when(F.col("date_complt").isNotNull(), F.greatest(month_start("date_complt"), opened))
    steps = F.array(F.struct(opened.alias("month"), F.lit(1).alias("n")), F.struct(closed.alias("month"), F.lit(-1).alias("n")))
    moves = sites.select("boro", "units", F.inline(F.filter(steps, lambda s: s["month"].isNotNull())))
    sums = moves.groupBy("boro", "month").agg(F.sum("n").alias("jobs"), F.sum(F.col("n") * F.col("units")).alias("units"))
    months = sums.select("boro").distinct().select("boro", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    zero = months.select("boro", "month", F.lit(0).alias("jobs"), F.lit(0).alias("units"))
    per_month = sums.where(F.col("month") <= last).union(zero).groupBy("boro", "month").agg(F.sum("jobs").alias("jobs"), F.sum("units").alias("units"))
    upto = Window.partitionBy("boro").orderBy("month")
    return per_month.select(
        F.last_day("month").alias("month_end"), "boro", F.sum("jobs").over(upto).alias("open_jobs"), F.coalesce(F.sum("units").over(upto), F.lit(0)).alias("open_units")
    )


def completion_curve(spells: DataFrame, beyond: int) -> DataFrame:
    """Share of jobs still unfinished after each number of days: ``(day, unfinished)``.

    The product-limit estimate from ``spells(days, finished, jobs)``.  Unfinished
    jobs count among those that could have been finished for as long as they have
    lasted.  The curve has a row for every day up to the longest spell and
    ``beyond`` days more, so the calendar bounds it however many jobs there are.
    """
    per_day = spells.groupBy("days").agg(F.sum(F.when(F.col("finished"), F.col("jobs")).otherwise(0)).alias("ended"), F.sum("jobs").alias("jobs"))
    days = spells.agg(F.max("days").alias("longest")).select(F.explode(F.sequence(F.lit(0), F.col("longest") + beyond)).alias("day"))
    filled = days.join(per_day, F.col("day") == F.col("days"), "left").na.fill(0, ["ended", "jobs"])
    lasting = F.sum("jobs").over(Window.orderBy(F.desc("day")))
    stays = filled.select("day", F.coalesce(1 - F.try_divide("ended", lasting), F.lit(1.0)).alias("stays"))
    return stays.select("day", F.product("stays").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)).alias("unfinished"))


def completion_forecast(sites: DataFrame, as_of: str = FORECAST_DATE, within: int = FORECAST_DAYS) -> DataFrame:
    """Open jobs and units per borough, and how many of them should be finished within so many days.

    An open job's chance follows from how long it has lasted and from the curve
    of all boroughs together.
    """
    day = F.to_date(F.lit(as_of))
    sound = F.col("date_complt").isNull() | ((F.col("date_complt") >= F.col("date_permit")) & (F.col("date_complt") < day))
    spells = sites.where((F.col("date_permit") < day) & sound).groupBy(
        "boro", F.col("date_complt").isNotNull().alias("finished"), F.datediff(F.coalesce("date_complt", day), "date_permit").alias("days")
    ).agg(F.count(F.lit(1)).alias("jobs"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
    spells = checkpoint_table(spells)
    curve = checkpoint_table(completion_curve(spells, within))
    later = curve.select((F.col("day") - within).alias("days"), F.col("unfinished").alias("later"))
    waiting = spells.where("NOT finished").join(curve.withColumnRenamed("day", "days"), "days").join(later, "days")
    chance = 1 - F.col("later") / F.col("unfinished")
    return waiting.groupBy("boro").agg(
        F.sum("jobs").alias("open_jobs"), F.sum("units").alias("open_units"),
        F.sum(F.col("jobs") * chance).alias("expected_jobs"), F.sum(F.col("units") * chance).alias("expected_units"),
    )


def codes_in_area(codes: DataFrame, state: str = AREA_STATE, counties: Sequence[str] = AREA_COUNTIES) -> DataFrame:
    """Standard postal codes of the given counties of one state."""
    return codes.where(
        (F.col("state") == F.lit(state))
        & (F.col("zipcode_type") == F.lit("Standard"))
        & F.col("county").isin(list(counties))
    )


def codes_by_outline(codes: DataFrame, shapes: DataFrame) -> DataFrame:
    """The county whose outline holds each postal code's point, next to the county that the list names.

    Where outlines overlap, ``county_fips`` is the smallest code and ``agrees``
    is true if any of them is the named county.
    """
    counties = shapes.select("county_fips", "state_abbv", "county_name").distinct()
    inside = containing_outlines(codes, shapes, "zipcode", "county_fips", "group", "order").join(counties, "county_fips")
    named = inside.join(codes.select("zipcode", "state", "county"), "zipcode").groupBy("zipcode").agg(
        F.min("county_fips").alias("county_fips"), F.count_distinct("county_fips").alias("containing"),
        F.max((F.col("state_abbv") == F.col("state")) & F.coalesce(F.col("county_name") == F.col("county"), F.lit(False))).alias("same"),
    )
    return codes.join(named, "zipcode", "left").select(
        "zipcode", "county_fips", F.coalesce("containing", F.lit(0)).alias("containing"), F.col("county").alias("stated_county"),
        F.when(F.col("county").isNotNull(), F.col("same")).alias("agrees"),
    )


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def _jobs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "permit_jobs")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    return latest_state(_jobs(spark, root))


def jobs_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the export whose permit or completion date text cannot be read."""
    return unreadable_dates(_jobs(spark, root))


def jobs_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return _latest(spark, root)


def jobs_completed(spark: SparkSession, root: str) -> DataFrame:
    return completed(_latest(spark, root))


def jobs_typed_dates(spark: SparkSession, root: str) -> DataFrame:
    return typed_dates(_latest(spark, root))


def jobs_new_buildings(spark: SparkSession, root: str) -> DataFrame:
    return new_buildings(typed_dates(_latest(spark, root)))


def jobs_monthly_counts(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    typed = typed_dates(_latest(spark, root)).where(F.col("job_type") == F.lit(NEW_BUILDING))
    return monthly_counts(typed, start, end)


def jobs_month_panels(spark: SparkSession, root: str) -> DataFrame:
    return month_panels(jobs_monthly_counts(spark, root))


def jobs_completion_time(spark: SparkSession, root: str) -> DataFrame:
    """How long completed new buildings took from permit to completion, by borough and permit year."""
    return completion_time(typed_dates(_latest(spark, root)))


def jobs_status_history(spark: SparkSession, root: str) -> DataFrame:
    """How every job moved between statuses across its exports."""
    return status_history(_jobs(spark, root))


def jobs_under_construction(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """New buildings and their units under construction at each month's end per borough."""
    return open_by_month(building_sites(_jobs(spark, root)), start, end)


def jobs_completion_forecast(spark: SparkSession, root: str, as_of: str = FORECAST_DATE, within: int = FORECAST_DAYS) -> DataFrame:
    """New buildings under construction on a day, and how many should be finished within a year, per borough."""
    known = _jobs(spark, root).where(parse_update_time("date_lst_upd") < F.to_timestamp(F.lit(as_of)))
    return completion_forecast(building_sites(known), as_of, within)


def postal_codes_in_area(spark: SparkSession, root: str) -> DataFrame:
    return codes_in_area(read_table(spark, root, "postal_codes"))


def postal_codes_by_outline(spark: SparkSession, root: str) -> DataFrame:
    """Which county each postal code lies in, by the county outlines."""
    return codes_by_outline(read_lookup(spark, root, "postal_codes"), read_lookup(spark, root, "county_shapes"))


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

_CASES = " ".join(f"WHEN boro = {k} THEN '{v}'" for k, v in BOROUGHS.items())

_LATEST = f"""once AS (SELECT DISTINCT {', '.join(LATEST_COLUMNS)} FROM permit_jobs),
latest AS (
  SELECT o.* FROM once o
  JOIN (SELECT job_number, max(try_strptime(date_lst_upd, '%m/%d/%Y %H:%M:%S')) AS t FROM once GROUP BY 1) m
    ON m.job_number = o.job_number AND m.t = try_strptime(o.date_lst_upd, '%m/%d/%Y %H:%M:%S'))"""

LATEST_SQL = f"WITH {_LATEST} SELECT * FROM latest"

COMPLETED_SQL = (
    f"WITH {_LATEST} SELECT job_number, job_type, job_status, date_permit, date_complt, boro "
    f"FROM latest WHERE job_status = '{COMPLETED}'"
)

_TYPED = f"""typed AS (
  SELECT job_number, ownership, job_type, job_status, {q.mdy_date('date_permit')} AS date_permit,
         {q.mdy_date('date_complt')} AS date_complt, date_lst_upd, boro, latitude, longitude
  FROM latest)"""

TYPED_SQL = f"WITH {_LATEST}, {_TYPED} SELECT * FROM typed"

NEW_BUILDINGS_SQL = f"""WITH {_LATEST}, {_TYPED}
SELECT job_number, job_status, date_permit, date_complt, boro,
       row_number() OVER (ORDER BY date_permit ASC NULLS LAST, job_number) AS position
FROM typed WHERE job_type = '{NEW_BUILDING}'"""

_COUNTS = f"""counts AS (
  SELECT CAST(date_trunc('month', date_permit) AS DATE) AS permit_month, boro, count(*) AS total_permits,
         CASE {_CASES} END AS boro_name
  FROM typed WHERE job_type = '{NEW_BUILDING}'
    AND date_permit >= DATE '{RANGE_START}' AND date_permit < DATE '{RANGE_END}'
  GROUP BY 1, 2)"""

MONTHLY_COUNTS_SQL = f"WITH {_LATEST}, {_TYPED}, {_COUNTS} SELECT * FROM counts"

MONTH_PANELS_SQL = f"""WITH {_LATEST}, {_TYPED}, {_COUNTS}
SELECT boro_name, permit_month, total_permits AS y,
       row_number() OVER (PARTITION BY boro_name ORDER BY permit_month) AS point,
       min(permit_month) OVER (PARTITION BY boro_name) AS x_min,
       max(permit_month) OVER (PARTITION BY boro_name) AS x_max
FROM counts WHERE boro_name IS NOT NULL"""

COMPLETION_TIME_SQL = f"""WITH {_LATEST}, {_TYPED},
d AS (
  SELECT boro, year(date_permit) AS permit_year, date_complt - date_permit AS days FROM typed
  WHERE job_type = '{NEW_BUILDING}' AND job_status = '{COMPLETED}'
    AND date_permit IS NOT NULL AND date_complt IS NOT NULL)
SELECT boro, permit_year,
       count(CASE WHEN days >= 0 THEN 1 END) AS completed_jobs,
       avg(CASE WHEN days >= 0 THEN days END) AS mean_days,
       median(CASE WHEN days >= 0 THEN days END) AS median_days,
       count(CASE WHEN days < 0 THEN 1 END) AS completed_before_permit,
       CASE {_CASES} END AS boro_name
FROM d GROUP BY boro, permit_year"""

STATUS_HISTORY_SQL = """WITH t AS (
  SELECT DISTINCT job_number, job_status, try_strptime(date_lst_upd, '%m/%d/%Y %H:%M:%S') AS export_time FROM permit_jobs),
s AS (
  SELECT job_number, job_status, min(export_time) AS first_seen, max(export_time) AS last_seen, count(*) AS exports
  FROM t WHERE export_time IS NOT NULL GROUP BY 1, 2)
SELECT job_number, job_status, first_seen, last_seen, exports,
       row_number() OVER w AS status_order, lead(job_status) OVER w AS next_status,
       (epoch(lead(first_seen) OVER w) - epoch(first_seen)) / 86400.0 AS days_until_next
FROM s WINDOW w AS (PARTITION BY job_number ORDER BY first_seen, job_status NULLS LAST)"""

QUARANTINE_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT job_number, date_lst_upd, '{f}' AS field, {f} AS raw_text FROM permit_jobs "
    f"WHERE {f} IS NOT NULL AND {q.mdy_date(f)} IS NULL"
    for f in DATE_FIELDS
) + ")"

_AREA = ", ".join(f"'{c}'" for c in AREA_COUNTIES)

POSTAL_CODES_SQL = (
    f"SELECT * FROM postal_codes WHERE state = '{AREA_STATE}' AND zipcode_type = 'Standard' AND county IN ({_AREA})"
)

_SITES = f"""sites AS (
  SELECT boro, units_prop AS units, {q.mdy_date('date_permit')} AS opened, {q.mdy_date('date_complt')} AS closed, job_status
  FROM newest WHERE job_type = '{NEW_BUILDING}' AND job_status <> '{WITHDRAWN}' AND {q.mdy_date('date_permit')} IS NOT NULL
    AND NOT (job_status = '{COMPLETED}' AND {q.mdy_date('date_complt')} IS NULL))"""


def newest_sql(condition: str = "IS NOT NULL") -> str:
    time = "try_strptime(date_lst_upd, '%m/%d/%Y %H:%M:%S')"
    return f"""newest AS (
  SELECT * FROM (SELECT DISTINCT * FROM permit_jobs) WHERE {time} {condition}
  QUALIFY row_number() OVER (PARTITION BY job_number ORDER BY {time} DESC) = 1)"""


UNDER_CONSTRUCTION_SQL = f"""WITH {newest_sql()}, {_SITES},
months AS (SELECT last_day(m::DATE) AS month_end FROM generate_series(DATE '{RANGE_START}', DATE '{RANGE_END}' - 1, INTERVAL 1 MONTH) t(m))
SELECT month_end, b.boro, count(s.opened) AS open_jobs, coalesce(sum(s.units), 0)::BIGINT AS open_units
FROM months CROSS JOIN (SELECT DISTINCT boro FROM sites) b
LEFT JOIN sites s ON s.boro IS NOT DISTINCT FROM b.boro AND s.opened <= month_end AND (s.closed IS NULL OR s.closed > month_end)
GROUP BY 1, 2"""

COMPLETION_FORECAST_SQL = f"""WITH {newest_sql(f"< TIMESTAMP '{FORECAST_DATE}'")}, {_SITES},
spells AS (
  SELECT boro, units, closed IS NOT NULL AS finished, coalesce(closed, DATE '{FORECAST_DATE}') - opened AS days FROM sites
  WHERE opened < DATE '{FORECAST_DATE}' AND (closed IS NULL OR (closed >= opened AND closed < DATE '{FORECAST_DATE}'))),
steps AS (
  SELECT d.days, 1 - count(*) FILTER (s.finished AND s.days = d.days) / count(*) AS stays
  FROM (SELECT DISTINCT days FROM spells WHERE finished) d JOIN spells s ON s.days >= d.days GROUP BY d.days),
chances AS (
  SELECT o.days, 1 - coalesce(product(stays), 1) AS chance
  FROM (SELECT DISTINCT days FROM spells WHERE NOT finished) o
  LEFT JOIN steps t ON t.days > o.days AND t.days <= o.days + {FORECAST_DAYS} GROUP BY o.days)
SELECT boro, count(*) AS open_jobs, sum(units)::BIGINT AS open_units, sum(chance) AS expected_jobs, sum(units * chance) AS expected_units
FROM spells JOIN chances USING (days) WHERE NOT finished GROUP BY boro"""

BY_OUTLINE_SQL = """WITH edges AS (
  SELECT county_fips, state_abbv, county_name, long AS x1, lat AS y1,
         coalesce(lead(long) OVER w, first(long) OVER w) AS x2, coalesce(lead(lat) OVER w, first(lat) OVER w) AS y2
  FROM county_shapes WINDOW w AS (PARTITION BY "group" ORDER BY "order")),
inside AS (
  SELECT zipcode, county_fips, bool_or(state_abbv = state AND county_name IS NOT DISTINCT FROM county) AS same
  FROM postal_codes JOIN edges ON (y1 > lat) <> (y2 > lat) AND lng < (x2 - x1) * (lat - y1) / (y2 - y1) + x1
  GROUP BY 1, 2 HAVING count(*) % 2 = 1),
found AS (SELECT zipcode, min(county_fips) AS county_fips, count(*) AS containing, bool_or(same) AS same FROM inside GROUP BY 1)
SELECT zipcode, county_fips, coalesce(containing, 0) AS containing, county AS stated_county, CASE WHEN county IS NOT NULL THEN same END AS agrees
FROM postal_codes LEFT JOIN found USING (zipcode)"""
