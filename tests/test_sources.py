"""Readers and sinks: declared schemas, exact round trips and whole rewrites."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from civitas.functions import clean_column_names
from civitas.plans import jobs
from civitas.sources import read_csv, read_json_pages, read_lookup, read_table, workbook_files, write_and_reload, write_table
from civitas.sources.schemas import PRICE_INDEX, schema_of


def test_declared_schema_keeps_codes_as_text(spark, tables):
    flows = read_table(spark, tables("sf0.01"), "county_flows")
    assert dict(flows.dtypes)["state_code_geo_a"] == "string"
    assert flows.where(F.length("state_code_geo_a") != 3).count() == 0


def test_csv_round_trip_with_missing_values(spark, tables):
    folder = tempfile.mkdtemp(prefix="civitas-csv-")
    src = read_table(spark, tables("odd"), "price_index")
    write_table(src, folder, fmt="csv")
    back = read_csv(spark, folder, PRICE_INDEX)
    assert sorted(back.collect()) == sorted(src.collect())


def test_missing_parquet_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="civitas-table-")
    spark.range(2).write.parquet(os.path.join(folder, "t.parquet"))
    with pytest.raises(ValueError, match="missing columns: name"):
        read_table(spark, folder, "t", schema_of("id long, name string"))


def test_workbooks_read_from_a_folder(spark):
    folder = tempfile.mkdtemp(prefix="civitas-books-")
    with open(os.path.join(folder, "a.xlsx"), "wb") as out:
        out.write(b"x")
    assert [bytes(r["content"]) for r in workbook_files(spark, folder).collect()] == [b"x"]


def test_broken_json_pages_are_set_aside_whole(spark):
    folder = tempfile.mkdtemp(prefix="civitas-json-")
    # Made-up export pages for the test; the second lacks a field in every record.
    pages = {
        "a.json": json.dumps([{"line_id": "1", "agency_name": " Parks\n\u00e9 ", "budget_code": ""}, {"line_id": "2", "agency_name": None}]),
        "b.json": json.dumps([{"budget_code": "7", "line_id": "3", "more": [1]}], indent=2),
        "cut.json": json.dumps([{"line_id": "1"}, {"line_id": "4", "agency_name": "Par"}])[:-5],
        "one.json": '{"line_id": "5"}', "two.json": '[{"line_id": "6"}] [{"line_id": "7"}]', "none.json": "[]", "empty.json": "",
    }
    for name, text in pages.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    records, broken = read_json_pages(spark, folder, schema_of("line_id long, agency_name string, budget_code string"))
    assert sorted(map(tuple, records.collect())) == [("1", " Parks\n\u00e9 ", ""), ("2", None, None), ("3", None, "7")]
    aside = {os.path.basename(r["page"]): r["content"] for r in broken.collect()}
    assert aside == {name: pages[name] for name in aside} and {"cut.json", "one.json", "two.json"} <= set(aside) <= {"cut.json", "one.json", "two.json", "empty.json"}


def test_spend_pages_load_one_row_per_line(spark):
    folder = tempfile.mkdtemp(prefix="civitas-json-")
    record = {"line_id": "7", "fiscal_year": "2021", "expenditures_fy21_000_000": " 1.2e2 ", "posted_at": "2021-03-01T10:00:00.000001Z"}
    for name in ("a", "b"):
        with open(os.path.join(folder, f"{name}.json"), "w") as out:
            json.dump([record, record], out)
    (row,) = jobs.load_spend_pages(spark, folder, tempfile.mkdtemp(prefix="civitas-out-")).collect()
    assert (row["line_id"], row["fiscal_year"], row["amount"], row["line_memo"]) == (7, 2021, 120.0, None)
    assert row["posted_at"].microsecond == 1


def test_csv_files_follow_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="civitas-csv files-")
    # Made-up export files: other column orders, quoted line breaks and quotes, an extra column.
    files = {"a.csv": 'Job Number,Units\n x ,7\n"a ""b""\nc, d",\nNA,1\n', "b.csv": '\ufeffUNITS,extra,job_number\n8,9,back\\slash\n'}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    schema = schema_of("job_number string, units int")
    got = {tuple(r) for r in read_csv(spark, folder, schema).collect()}
    assert got == {(" x ", 7), ('a "b"\nc, d', None), ("NA", 1), ("back\\slash", 8)}
    with open(os.path.join(folder, "c.csv"), "w") as out:
        out.write("job_number,other\n1,2\n")
    with pytest.raises(ValueError, match="c.csv: missing columns: units"):
        read_csv(spark, folder, schema)


def test_wrongly_typed_lookup_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="civitas-table-")
    spark.range(2).selectExpr("id AS county_fips", "'m' AS media_market").write.parquet(os.path.join(folder, "market_crosswalk.parquet"))
    with pytest.raises(ValueError, match="county_fips is bigint, not string"):
        read_lookup(spark, folder, "market_crosswalk")


def test_rewrite_replaces_whole_table(spark, tables):
    folder = os.path.join(tempfile.mkdtemp(prefix="civitas-sink-"), "lines")
    lines = read_table(spark, tables("sf0.01"), "spend_lines").select("line_id", "fiscal_year")
    first = write_and_reload(spark, lines, folder, ["fiscal_year"]).count()
    second = write_and_reload(spark, lines, folder, ["fiscal_year"]).count()
    assert first == second == lines.count()


def test_clean_column_names_on_frame(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Job #` int, `jobType` int, `Job #_` int")
    assert clean_column_names(df).columns == ["job_number", "job_type", "job_number_2"]


def test_latest_state_upsert_newer_rows_win(spark):
    from civitas.plans import housing

    table = os.path.join(tempfile.mkdtemp(prefix="civitas-upsert-"), "latest")
    cols = "job_number string, job_type string, job_status string, date_permit string, date_complt string, " \
        "date_lst_upd string, boro int, bin long, ownership string, latitude double, longitude double"

    def rows(*items):
        return spark.createDataFrame(
            [(j, "New Building", s, None, None, t, 1, 7, None, None, None) for j, s, t in items], cols
        )

    first = rows(("j1", "1. Filed", "01/02/2020 10:00:00"), ("j2", "1. Filed", "01/02/2020 10:00:00"))
    housing.upsert_latest_state(spark, first, table, "a")
    later = rows(("j1", "3. Permitted", "05/02/2020 10:00:00"), ("j2", "9. Withdrawn", "01/01/2019 00:00:00"))
    state = housing.upsert_latest_state(spark, later, table, "b")
    got = {r["job_number"]: r["job_status"] for r in state.collect()}
    assert got == {"j1": "3. Permitted", "j2": "1. Filed"}
    again = housing.upsert_latest_state(spark, later, table, "b")
    assert sorted(again.collect()) == sorted(state.collect())
