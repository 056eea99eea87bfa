"""Where the city builds and where people move, place by place.

Places come from lookup tables of fixed size (postal codes, county outlines).
Jobs meet them by their coordinates: each job is compared with the few postal
codes of the area, and with other jobs only within its own and the next cells of
a grid.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitas.functions import distance_km, in_date_range, parse_mdy, place_code, recode, sum_or_zero
from civitas.operators import linked_groups
from civitas.plans import flows, housing
from civitas.plans import sql as q
from civitas.plans.flows import CODES, IN, NET, OUT
from civitas.plans.housing import BOROUGHS, LATEST_COLUMNS, NEW_BUILDING, RANGE_END, RANGE_START
from civitas.sources import checkpoint_table, read_lookup, read_table

# Counties of the five boroughs, by borough code.
BOROUGH_COUNTIES = {1: "Newhaven County", 2: "Bronwick County", 3: "Kingsmere County", 4: "Queensbury County", 5: "Richter County"}
# The years that the migration estimates cover.
FLOW_YEARS = ("2015-01-01", "2020-01-01")
CLUSTER_DATE = "2022-06-30"
REACH_KM = 0.2
KM_PER_DEGREE = 111.0


def located_permits(jobs: DataFrame, start: str, end: str) -> DataFrame:
    """New buildings of any status with a permit date in ``[start, end)``: borough, units and coordinates of their latest row."""
    latest = housing.latest_state(jobs, [*LATEST_COLUMNS, "units_prop"])
    permitted = in_date_range(parse_mdy("date_permit"), start, end)
    return latest.where((F.col("job_type") == NEW_BUILDING) & permitted).select("boro", F.col("units_prop").cast("long").alias("units"), "latitude", "longitude")


def borough_profile(focus: DataFrame, permits: DataFrame, codes: DataFrame) -> DataFrame:
    """One line per borough: movers, permits and new units, also per 1,000 residents."""
    moved = focus.groupBy(F.col("county_name_geo_a").alias("county")).agg(sum_or_zero(OUT).alias("movers_out"), sum_or_zero(IN).alias("movers_in"), sum_or_zero(NET).alias("net_migration"))
    built = permits.groupBy("boro").agg(F.count(F.lit(1)).alias("permits"), F.coalesce(F.sum("units"), F.lit(0)).alias("new_units"))
    people = codes.groupBy("county").agg(F.sum("population").alias("residents"))
    boroughs = F.array(*[F.struct(F.lit(boro).alias("boro"), F.lit(county).alias("county")) for boro, county in BOROUGH_COUNTIES.items()])
    five = focus.sparkSession.range(1).select(F.inline(boroughs))
    joined = five.join(moved, "county", "left").join(built, "boro", "left").join(people, "county", "left")
    filled = joined.na.fill(0, ["movers_out", "movers_in", "net_migration", "permits", "new_units"])
    return filled.select(
        "boro", recode("boro", BOROUGHS).alias("boro_name"), "county", "movers_out", "movers_in", "net_migration", "permits", "new_units", "residents",
        F.try_divide(F.col("net_migration") * 1000, "residents").alias("net_per_1000"), F.try_divide(F.col("new_units") * 1000, "residents").alias("units_per_1000"),
    )


def permits_by_code(permits: DataFrame, codes: DataFrame) -> DataFrame:
    """Permits and units of each postal code, a job counting for the code whose point is nearest.

    ``codes`` are those of one area, a few hundred at most; all of them travel
    with the jobs as one row.
    """
    area = codes.agg(F.collect_list(F.struct("zipcode", "lat", "lng")).alias("area"))
    km = F.transform("area", lambda c: F.struct(distance_km("longitude", "latitude", c["lng"], c["lat"]).alias("km"), c["zipcode"].alias("zipcode")))
    nearest = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.array_min(km))
    placed = permits.crossJoin(F.broadcast(area)).select("units", nearest.alias("nearest"))
    sums = placed.groupBy(F.col("nearest.zipcode").alias("code")).agg(
        F.count(F.lit(1)).alias("permits"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.max("nearest.km").alias("farthest_km")
    )
    joined = codes.select("zipcode", "population").join(sums, F.col("zipcode") == F.col("code"), "full")
    return joined.na.fill(0, ["permits", "units"]).select(
        "zipcode", "permits", "units", "farthest_km", "population", F.try_divide(F.col("units") * 1000, "population").alias("units_per_1000")
    )


def permit_surges(counts: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Monthly permits per borough split into trend, season and remainder, which is also given in standard deviations.

    The trend is a centred yearly mean, so the first and last six months have none.
    """
    months = F.sequence(F.to_date(F.lit(start)), F.add_months(F.to_date(F.lit(end)), -1), F.expr("INTERVAL 1 MONTH"))
    every = counts.select("boro").distinct().select("boro", F.explode(months).alias("permit_month"), F.lit(0).cast("long").alias("permits"))
    filled = counts.select("boro", "permit_month", F.col("total_permits").alias("permits")).union(every).groupBy("boro", "permit_month").agg(F.sum("permits").alias("permits"))
    boro = Window.partitionBy("boro")
    order = boro.orderBy("permit_month")
    trend = ((F.lag("permits", 6).over(order) + F.lead("permits", 6).over(order)) / 2 + F.sum("permits").over(order.rowsBetween(-5, 5))) / 12
    month = Window.partitionBy("boro", F.month("permit_month"))
    seasonal = filled.withColumn("trend", trend).withColumn("mean", F.avg(F.col("permits") - F.col("trend")).over(month))
    # Every calendar month has equally many rows, so the season is taken from the mean of the twelve means.
    # Rounding turns what floating point leaves of an exact zero into one.
    parts = seasonal.withColumn("season", F.col("mean") - F.avg("mean").over(boro)).withColumn("remainder", F.round(F.col("permits") - F.col("trend") - F.col("season"), 12))
    return parts.select(
        "permit_month", "boro", "permits", "trend", "season", "remainder", F.try_divide("remainder", F.stddev_samp("remainder").over(boro)).alias("surge")
    )


def construction_clusters(sites: DataFrame, as_of: str = CLUSTER_DATE, reach_km: float = REACH_KM) -> DataFrame:
    """Groups of jobs under construction that chains of neighbours within ``reach_km`` connect.

    Jobs at one point are first taken together, so a large site is one point and
    its jobs are never paired.  Points meet those in their own and the eight next
    cells of a grid that is no finer than the reach.
    """
    day = F.to_date(F.lit(as_of))
    going = sites.where((F.col("date_permit") <= day) & (F.col("date_complt").isNull() | (F.col("date_complt") > day)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    going = checkpoint_table(going.select("job_number", "units", "latitude", "longitude"))
    points = checkpoint_table(going.groupBy("latitude", "longitude").agg(F.min("job_number").alias("node"), F.count(F.lit(1)).alias("jobs")))
    step = reach_km / KM_PER_DEGREE * 1.01
    row = F.floor(F.col("latitude") / step)
    # Degrees of longitude shrink away from the equator; each row of cells, with those next to it, uses its own width.
    placed = points.withColumn("row", row)
    near = placed.select("node", "latitude", "longitude", F.explode(F.array(*[F.col("row") + d for d in (-1, 0, 1)])).alias("row"))

    def column(df: DataFrame) -> DataFrame:
        widest = F.least(F.abs(F.col("row")) + 2, F.lit(89.9 / step)) * step
        return df.withColumn("column", F.floor(F.col("longitude") / (step / F.cos(F.radians(widest)))))

    others = column(near).select(F.col("node").alias("b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lng_b"), "row", F.explode(F.array(*[F.col("column") + d for d in (-1, 0, 1)])).alias("column"))
    km = distance_km("longitude", "latitude", "lng_b", "lat_b")
    links = checkpoint_table(column(placed).join(others, ["row", "column"]).where((F.col("node") != F.col("b")) & (km <= reach_km)).select(F.col("node").alias("a"), "b"))
    beside = links.join(points.select(F.col("node").alias("b"), "jobs"), "b").groupBy(F.col("a").alias("node")).agg(F.sum("jobs").alias("beside"))
    known = points.join(beside, "node", "left").join(linked_groups(points.select("node"), links), "node")
    jobs = going.join(known, ["latitude", "longitude"])
    sizes = jobs.groupBy("group").agg(F.count(F.lit(1)).alias("cluster_jobs"), F.coalesce(F.sum("units"), F.lit(0)).alias("cluster_units"))
    return jobs.join(sizes, "group").select(
        "job_number", (F.coalesce("beside", F.lit(0)) + F.col("jobs") - 1).alias("neighbours"), F.col("group").alias("cluster"), "cluster_jobs", "cluster_units"
    )


def expected_movers(edges: DataFrame, shapes: DataFrame, codes: DataFrame) -> DataFrame:
    """Movers between counties against what their residents and distance let expect.

    A gravity model: the log of movers is linear in the logs of both counties'
    residents and of the distance.  One aggregate gives the few sums that the
    least-squares fit needs.
    """
    digits = [F.col(c).rlike("^[0-9]{3}$") for c in CODES]
    ends = {"from": place_code(*CODES[:2]), "to": place_code(*CODES[2:])}
    moves = flows.edges_once(edges, [*CODES, OUT]).where((F.col(OUT) > 0) & digits[0] & digits[1] & digits[2] & digits[3])
    pairs = moves.select(*[code.alias(f"{end}_fips") for end, code in ends.items()], F.col(OUT).alias("movers")).where("from_fips <> to_fips")
    people = codes.groupBy(F.col("state").alias("state_abbv"), F.col("county").alias("county_name")).agg(F.sum("population").alias("residents"))
    named = shapes.select("county_fips", "state_abbv", "county_name").distinct().join(people, ["state_abbv", "county_name"], "left")
    places = flows.county_centres(shapes).join(named.groupBy("county_fips").agg(F.sum("residents").alias("residents")), "county_fips")
    for end in ends:
        place = places.select(F.col("county_fips").alias(f"{end}_fips"), F.struct("lon", "lat", "residents").alias(end))
        pairs = pairs.join(place, f"{end}_fips", "left")
    pairs = pairs.withColumn("km", distance_km(*(F.col(end)[c] for end in ends for c in ("lon", "lat"))))
    able = (F.col("km") > 0) & (F.col("from.residents") > 0) & (F.col("to.residents") > 0)
    logs = [F.when(able, F.log(c)) for c in ("from.residents", "to.residents", "km", "movers")]
    pairs = checkpoint_table(pairs.select("from_fips", "to_fips", "movers", "km", *[c.alias(f"x{i}") for i, c in enumerate(logs)]))
    names = [f"x{i}" for i in range(4)]
    moments = pairs.agg(*[F.avg(c) for c in names], *[F.covar_pop(a, b) for a in names for b in names]).first()
    expected = F.lit(None).cast("double")
    if moments[0] is not None:
        means, spread = np.array(moments[:4]), np.array(moments[4:]).reshape(4, 4)
        if np.linalg.matrix_rank(spread[:3, :3]) == 3:
            slopes = np.linalg.solve(spread[:3, :3], spread[:3, 3])
            expected = F.exp(sum(F.lit(float(b)) * F.col(c) for b, c in zip(slopes, names)) + float(means[3] - slopes @ means[:3]))
    return pairs.withColumn("expected", expected).select("from_fips", "to_fips", "movers", "km", "expected", (F.col("movers") / F.col("expected")).alias("ratio"))


def lookup_coverage(edges: DataFrame, crosswalk: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every county of the flows and the lookup tables, with the tables that have it and the movers each gap hides."""
    once = flows.edges_once(edges, [*CODES, OUT, IN])

    def counties(state: str, county: str, *movers: F.Column) -> DataFrame:
        known = F.col(state).rlike("^[0-9]{3}$") & F.col(county).rlike("^[0-9]{3}$")
        return once.where(known).select(place_code(state, county).alias("county_fips"), F.lit("flows").alias("table"), *movers)

    none = F.lit(0.0).alias("to"), F.lit(0.0).alias("from")
    found = counties(*CODES[:2], *none).union(counties(*CODES[2:], F.col(OUT), F.col(IN)))
    for name, table in (("crosswalk", crosswalk), ("shapes", shapes)):
        found = found.union(table.select("county_fips").distinct().select("county_fips", F.lit(name), *none))
    has = [F.max(F.col("table") == name).alias(f"in_{name}") for name in ("flows", "crosswalk", "shapes")]
    return found.groupBy("county_fips").agg(*has, sum_or_zero("to").alias("movers_to"), sum_or_zero("from").alias("movers_from"))


# --------------------------------------------------------------------------
# Queries over a folder of exports
# --------------------------------------------------------------------------

def jobs_by_postal_code(spark: SparkSession, root: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Where housing is added, for how many people."""
    return permits_by_code(located_permits(read_table(spark, root, "permit_jobs"), start, end), housing.postal_codes_in_area(spark, root))


def jobs_permit_surges(spark: SparkSession, root: str) -> DataFrame:
    """Months with a rush or slump of permits, after trend and season."""
    return permit_surges(housing.jobs_monthly_counts(spark, root))


def jobs_construction_clusters(spark: SparkSession, root: str, as_of: str = CLUSTER_DATE, reach_km: float = REACH_KM) -> DataFrame:
    """Building sites so close together that inspections should be planned together."""
    return construction_clusters(housing.building_sites(read_table(spark, root, "permit_jobs")), as_of, reach_km)


def flows_expected_movers(spark: SparkSession, root: str) -> DataFrame:
    """County pairs with far more or fewer movers than residents and distance explain."""
    return expected_movers(flows.worksheet(spark, root), read_table(spark, root, "county_shapes"), read_table(spark, root, "postal_codes"))


def lookup_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counties that the crosswalk or the outlines lack."""
    return lookup_coverage(flows.worksheet(spark, root), read_lookup(spark, root, "market_crosswalk"), read_lookup(spark, root, "county_shapes"))


# --------------------------------------------------------------------------
# The expected results as SQL (DuckDB), over views named after the tables
# --------------------------------------------------------------------------

_SPHERE = "2 * 6371 * asin(sqrt(pow(sin(radians({1} - {3}) / 2), 2) + cos(radians({1})) * cos(radians({3})) * pow(sin(radians({0} - {2}) / 2), 2)))"

_PERMITS = f"""permits AS (
  SELECT boro, units_prop AS units, latitude, longitude, {q.mdy_date('date_permit')} AS opened FROM newest WHERE job_type = '{NEW_BUILDING}')"""

_NAMED = " UNION ALL ".join(f"SELECT {boro} AS boro, '{BOROUGHS[boro]}' AS boro_name, '{county}' AS county" for boro, county in BOROUGH_COUNTIES.items())

BOROUGH_PROFILE_SQL = f"""WITH {housing.newest_sql()}, {_PERMITS}, focus AS ({flows.FOCUS_AREA_SQL}), codes AS ({housing.POSTAL_CODES_SQL}),
named AS ({_NAMED}),
rows AS (
  SELECT named.*, (SELECT coalesce(sum({OUT}), 0) FROM focus WHERE county_name_geo_a = county) AS movers_out,
    (SELECT coalesce(sum({IN}), 0) FROM focus WHERE county_name_geo_a = county) AS movers_in,
    (SELECT coalesce(sum({NET}), 0) FROM focus WHERE county_name_geo_a = county) AS net_migration,
    (SELECT count(*) FROM permits p WHERE p.boro = named.boro AND opened >= DATE '{FLOW_YEARS[0]}' AND opened < DATE '{FLOW_YEARS[1]}') AS permits,
    (SELECT coalesce(sum(units), 0) FROM permits p WHERE p.boro = named.boro AND opened >= DATE '{FLOW_YEARS[0]}' AND opened < DATE '{FLOW_YEARS[1]}')::BIGINT AS new_units,
    (SELECT sum(population) FROM codes WHERE codes.county = named.county)::BIGINT AS residents
  FROM named)
SELECT *, net_migration * 1000 / nullif(residents, 0) AS net_per_1000, new_units * 1000 / nullif(residents, 0) AS units_per_1000 FROM rows"""

BY_POSTAL_CODE_SQL = f"""WITH {housing.newest_sql()}, {_PERMITS}, codes AS ({housing.POSTAL_CODES_SQL}),
numbered AS (SELECT *, row_number() OVER () AS n FROM permits WHERE opened >= DATE '{RANGE_START}' AND opened < DATE '{RANGE_END}'),
near AS (
  SELECT n, units, zipcode, {_SPHERE.format('longitude', 'latitude', 'lng', 'lat')} AS km FROM numbered CROSS JOIN codes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY km, zipcode) = 1)
SELECT zipcode, count(n) AS permits, coalesce(sum(units), 0)::BIGINT AS units, max(km) AS farthest_km, any_value(population) AS population,
       coalesce(sum(units), 0) * 1000 / nullif(any_value(population), 0) AS units_per_1000
FROM codes LEFT JOIN near USING (zipcode) GROUP BY zipcode
UNION ALL SELECT NULL, count(*), coalesce(sum(units), 0), NULL, NULL, NULL FROM numbered WHERE latitude IS NULL OR longitude IS NULL HAVING count(*) > 0"""

PERMIT_SURGES_SQL = f"""WITH counts AS ({housing.MONTHLY_COUNTS_SQL}),
grid AS (
  SELECT b.boro, m::DATE AS permit_month, coalesce(c.total_permits, 0) AS permits, row_number() OVER (PARTITION BY b.boro ORDER BY m) AS n
  FROM (SELECT DISTINCT boro FROM counts) b CROSS JOIN generate_series(DATE '{RANGE_START}', DATE '{RANGE_END}' - 1, INTERVAL 1 MONTH) t(m)
  LEFT JOIN counts c ON c.boro IS NOT DISTINCT FROM b.boro AND c.permit_month = m),
trends AS (
  SELECT g.boro, g.permit_month, g.permits, CASE WHEN count(*) = 13 THEN sum(o.permits * CASE WHEN abs(o.n - g.n) = 6 THEN 0.5 ELSE 1 END) / 12 END::DOUBLE AS trend
  FROM grid g JOIN grid o ON o.boro IS NOT DISTINCT FROM g.boro AND abs(o.n - g.n) <= 6 GROUP BY ALL),
means AS (SELECT boro, month(permit_month) AS m, avg(permits - trend) AS mean FROM trends GROUP BY ALL),
seasons AS (SELECT boro, m, mean - avg(mean) OVER (PARTITION BY boro) AS season FROM means),
parts AS (
  SELECT t.*, season, round(permits - trend - season, 12) AS remainder FROM trends t JOIN seasons s ON s.boro IS NOT DISTINCT FROM t.boro AND m = month(permit_month))
SELECT permit_month, boro, permits, trend, season, remainder, remainder / nullif(stddev_samp(remainder) OVER (PARTITION BY boro), 0) AS surge FROM parts"""

CLUSTERS_SQL = f"""WITH RECURSIVE {housing.newest_sql()},
going AS (
  SELECT job_number, units_prop AS units, latitude, longitude FROM newest
  WHERE job_type = '{NEW_BUILDING}' AND job_status <> '{housing.WITHDRAWN}' AND {q.mdy_date('date_permit')} <= DATE '{CLUSTER_DATE}'
    AND NOT (job_status = '{housing.COMPLETED}' AND {q.mdy_date('date_complt')} IS NULL)
    AND coalesce({q.mdy_date('date_complt')} > DATE '{CLUSTER_DATE}', true) AND latitude IS NOT NULL AND longitude IS NOT NULL),
links AS (SELECT a.job_number AS x, b.job_number AS y FROM going a JOIN going b ON a.job_number <> b.job_number AND abs(a.latitude - b.latitude) < 0.01
          AND {_SPHERE.format('a.longitude', 'a.latitude', 'b.longitude', 'b.latitude')} <= {REACH_KM}),
reached AS (SELECT job_number AS x, job_number AS y FROM going UNION SELECT r.x, l.y FROM reached r JOIN links l ON l.x = r.y),
clusters AS (SELECT r.x AS job_number, min(r.y) AS cluster, count(*) AS cluster_jobs, coalesce(sum(units), 0)::BIGINT AS cluster_units FROM reached r JOIN going ON job_number = r.y GROUP BY 1)
SELECT job_number, (SELECT count(*) FROM links WHERE x = job_number) AS neighbours, cluster, cluster_jobs, cluster_units FROM clusters"""

COVERAGE_SQL = f"""WITH e AS (SELECT DISTINCT {', '.join(CODES)}, {OUT} AS o, {IN} AS i FROM county_flows),
found AS (
  SELECT {q.place(*CODES[:2])} AS county_fips, 1 AS f, 0 AS c, 0 AS s, 0 AS o, 0 AS i FROM e WHERE regexp_full_match({CODES[0]}, '[0-9]{{3}}') AND regexp_full_match({CODES[1]}, '[0-9]{{3}}')
  UNION ALL SELECT {q.place(*CODES[2:])}, 1, 0, 0, o, i FROM e WHERE regexp_full_match({CODES[2]}, '[0-9]{{3}}') AND regexp_full_match({CODES[3]}, '[0-9]{{3}}')
  UNION ALL SELECT county_fips, 0, 1, 0, 0, 0 FROM market_crosswalk UNION ALL SELECT county_fips, 0, 0, 1, 0, 0 FROM county_shapes)
SELECT county_fips, max(f) = 1 AS in_flows, max(c) = 1 AS in_crosswalk, max(s) = 1 AS in_shapes, coalesce(sum(o), 0)::DOUBLE AS movers_to, coalesce(sum(i), 0)::DOUBLE AS movers_from
FROM found GROUP BY 1"""
