"""Column expressions used by every analysis."""

from civitas.functions.dates import (
    in_date_range,
    mdy_unreadable,
    month_start,
    parse_mdy,
    parse_update_time,
    parse_ymd,
    strip_midnight,
)
from civitas.functions.geo import albers_xy, distance_km
from civitas.functions.names import clean_column_names, clean_names, humanize_name, name_columns, resolve_positions
from civitas.functions.numbers import (
    accounting_unreadable,
    change_ratio,
    clean_accounting_text,
    fixed_part,
    floating_part,
    format_percent,
    format_thousands,
    joined_parts,
    money_sum,
    nan_to_null,
    number_text_unreadable,
    parse_accounting,
    parse_number,
    ratio,
    strict_sum,
    strip_blanks,
    sum_or_zero,
)
from civitas.functions.text import (
    humanize,
    is_in_keep_null,
    normalize_code,
    normalize_key,
    not_in_keep_null,
    paste_codes,
    place_code,
    recode,
    sign_class,
    strip_one_leading_zero,
    title_case,
)

__all__ = [
    "accounting_unreadable", "albers_xy", "change_ratio", "clean_accounting_text",
    "clean_column_names", "clean_names", "distance_km", "fixed_part", "floating_part", "format_percent", "format_thousands",
    "humanize", "humanize_name", "in_date_range", "joined_parts", "money_sum", "is_in_keep_null", "mdy_unreadable", "month_start",
    "name_columns", "nan_to_null", "normalize_code", "normalize_key", "not_in_keep_null",
    "number_text_unreadable", "parse_accounting", "parse_mdy", "parse_number",
    "parse_update_time", "parse_ymd", "paste_codes", "place_code", "ratio", "recode",
    "resolve_positions", "sign_class", "strict_sum", "strip_blanks", "strip_midnight",
    "strip_one_leading_zero", "sum_or_zero", "title_case",
]
