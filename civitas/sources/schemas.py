"""Declared schemas of the exports the jobs read.

Readers never infer types: codes stay text (``'012'`` is not 12), amounts
stay text until the cleaning rules read them, and a file whose columns do not
match fails at read time instead of yielding silently wrong values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def schema_of(fields: str) -> StructType:
    """Schema from ``"name type, name type"`` text (no session needed)."""
    out = []
    for item in fields.split(","):
        name, type_name = item.split()
        out.append(StructField(name.strip("`"), _TYPES[type_name], True))
    return StructType(out)

SPEND_LINES = schema_of(
    "line_id long, fiscal_year int, agency_name string, ps_or_otps string, "
    "expenditures_fy21_000_000 string, modified_budget_for_fy21 string, object_class string, "
    "budget_code string, line_memo string, posted_at timestamp"
)

# Tax sources in the order the report lists them, then transfers and totals.
REVENUE_SOURCES = (
    "property",
    "personal_income_general_fund_revenue",
    "general_corporation",
    "financial_corporation",
    "unincorporated_business",
    "sales",
    "commercial_rent",
    "real_property_transfer",
    "mortgage_recording",
    "utility",
    "hotel_occupancy",
    "cigarette",
    "other_taxes",
)
REVENUE_NON_SOURCES = (
    "less_transfers_to_debt_service_funds_and_adjustments",
    "total_taxes",
    "personal_income_total",
)

REVENUE_WIDE = schema_of(
    "jurisdiction_id long, jurisdiction string, year string, "
    + ", ".join(f"{c} string" for c in REVENUE_SOURCES + REVENUE_NON_SOURCES)
)

POPULATION_COUNTS = schema_of("jurisdiction_id long, year string, population string")

PRICE_INDEX = schema_of(
    "sheet_row int, year string, average_cpi_u double, pct_change_dec_dec double"
)

# The flow worksheet has no header row; its 16 columns are named by position.
FLOW_COLUMNS = (
    "state_code_geo_a",
    "fips_county_code_geo_a",
    "state_code_geo_b",
    "fips_county_code_geo_b",
    "state_name_geo_a",
    "county_name_geo_a",
    "state_name_geo_b",
    "county_name_geo_b",
    "b_to_a_flow",
    "b_to_a_flow_moe",
    "a_to_b_counterflow",
    "a_to_b_counterflow_moe",
    "net_migration_b_to_a",
    "net_migration_b_to_a_moe",
    "gross_migration_a_and_b",
    "gross_migration_a_and_b_moe",
)
COUNTY_FLOWS = schema_of(
    ", ".join(f"{c} {'string' if i < 8 else 'double'}" for i, c in enumerate(FLOW_COLUMNS))
)

MARKET_CROSSWALK = schema_of("county_fips string, media_market string")

COUNTY_SHAPES = schema_of(
    "long double, lat double, `order` int, hole boolean, piece int, `group` string, "
    "county_fips string, state_abbv string, state_fips string, county_name string"
)

POSTAL_CODES = schema_of(
    "zipcode string, zipcode_type string, major_city string, state string, county string, "
    "population long, lat double, lng double"
)

PERMIT_JOBS = schema_of(
    "job_number string, job_type string, job_status string, date_permit string, "
    "date_complt string, date_lst_upd string, boro int, bin long, ownership string, "
    "units_prop int, latitude double, longitude double, job_description string"
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "spend_lines": SPEND_LINES,
    "revenue_wide": REVENUE_WIDE,
    "population_counts": POPULATION_COUNTS,
    "price_index": PRICE_INDEX,
    "county_flows": COUNTY_FLOWS,
    "market_crosswalk": MARKET_CROSSWALK,
    "county_shapes": COUNTY_SHAPES,
    "postal_codes": POSTAL_CODES,
    "permit_jobs": PERMIT_JOBS,
}
