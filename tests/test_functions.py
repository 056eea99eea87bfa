"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from civitas.functions import (
    albers_xy,
    clean_names,
    format_percent,
    humanize_name,
    is_in_keep_null,
    not_in_keep_null,
    parse_accounting,
    parse_mdy,
    parse_number,
    place_code,
    ratio,
    recode,
    sign_class,
    strict_sum,
    sum_or_zero,
    title_case,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_number_accepts_plain_decimals_only(spark):
    got = one_column(spark, [" 5 ", "1.2e2", "-3.5", ".5", "", "N/A", "12d", "$5", None, "Infinity"], parse_number)
    assert got == [5.0, 120.0, -3.5, 0.5, None, None, None, None, None, None]


def test_accounting_text_rules(spark):
    values = ["1,234", "(1,234)", "-1,234", "--5", "- 0", "( 0)", "- 0.5", "$5", "12d", "-(5)", "", None]
    got = one_column(spark, values, parse_accounting)
    assert got == [1234.0, -1234.0, -1234.0, -5.0, 0.0, 0.0, 0.5, None, None, None, None, None]


def test_ratio_division_by_zero_and_nan(spark):
    df = spark.createDataFrame(
        [(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (6.0, 3.0), (float("inf"), float("inf"))], "a double, b double"
    )
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[5] is None
    assert got[4] == 2.0


def test_missing_value_sums(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", None), ("c", 2.0)], "k string, v double")
    got = {r["k"]: (r["z"], r["s"]) for r in df.groupBy("k").agg(sum_or_zero("v").alias("z"), strict_sum("v").alias("s")).collect()}
    assert got == {"a": (0.0, None), "b": (1.0, None), "c": (2.0, 2.0)}


def test_not_in_keeps_missing_keys(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "s string")
    assert sorted(df.where(not_in_keep_null("s", ["x"])).collect(), key=str) == sorted([("y",), (None,)], key=str)
    assert [r[0] for r in df.where(is_in_keep_null("s", ["x"])).collect()] == ["x"]


def test_title_case_restarts_after_separators(spark):
    values = ["CHILDREN'S SERVICES", "HEALTH+HOSPITALS", "dept (nyc)-parks/rec", "MUSÉE CIVIQUE", None, ""]
    got = one_column(spark, values, title_case)
    assert got == ["Children's Services", "Health+Hospitals", "Dept (Nyc)-Parks/Rec", "Musée Civique", None, ""]


def test_humanized_names():
    assert humanize_name("personal_income_general_fund_revenue") == "Personal Income General Fund Revenue"
    assert humanize_name("financial_corporation") == "Financial Corporation"


def test_place_codes(spark):
    df = spark.createDataFrame([("012", "086"), ("001", "001"), ("EUR", None)], "s string, c string")
    assert [r[0] for r in df.select(place_code("s", "c")).collect()] == ["12086", "01001", "EURNA"]


def test_mdy_dates(spark):
    values = ["1/5/2020 0:00:00", "12/31/2019 0:00:00", "2/30/2020 0:00:00", "1/5/20 0:00:00", "2020-01-05", "00/00/0000", None]
    got = one_column(spark, values, parse_mdy)
    assert got == [datetime.date(2020, 1, 5), datetime.date(2019, 12, 31), None, None, None, None, None]


def test_percent_text(spark):
    got = one_column(spark, [0.126, -0.0004, 0.00049, None], format_percent, "double")
    assert got == ["12.6%", "0.0%", "0.0%", None]


def test_sign_class_and_recode(spark):
    assert one_column(spark, [3.0, -1.0, 0.0, None], sign_class, "double") == ["Positive", "Negative", "", ""]
    assert one_column(spark, [1, 5, 6, None], lambda c: recode(c, {1: "Manhattan", 5: "Staten Island"}), "int") == [
        "Manhattan", "Staten Island", None, None,
    ]


def test_clean_names_unique_snake_case():
    got = clean_names(["Job #", "jobType", "Expenditures FY21 ($000,000)", "2020 Total", "Job #", "", "Units Prop."])
    assert got == ["job_number", "job_type", "expenditures_fy21_000_000", "x2020_total", "job_number_2", "x", "units_prop"]


def test_albers_origin_and_symmetry(spark):
    df = spark.createDataFrame([(-96.0, 23.0), (-100.0, 40.0), (-92.0, 40.0)], "lon double, lat double")
    x, y = albers_xy("lon", "lat")
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert rows[0]["x"] == pytest.approx(0.0, abs=1e-12) and rows[0]["y"] == pytest.approx(0.0, abs=1e-12)
    assert rows[1]["x"] == pytest.approx(-rows[2]["x"]) and rows[1]["y"] == pytest.approx(rows[2]["y"])
