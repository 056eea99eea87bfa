"""Operators on small hand-made tables: ordering, reshaping, joins and chart bounds."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from civitas.operators import (
    attach_single_row,
    drop_columns,
    drop_missing,
    index_to_first_overall,
    join_null_safe,
    keep_matching,
    latest_per_key,
    map_columns,
    nearest_peers,
    number_rows,
    order_categories,
    pivot_wide,
    rename_columns,
    select_columns,
    sequence,
    top_n_with_ties,
    unpivot_long,
)
from civitas.operators.neighbours import half_l1


@pytest.mark.parametrize("groups", [["g"], []])
def test_sequence_equals_a_plain_window(spark, groups):
    """With NULL groups, NULL running values and a third of the rows tied on the value."""
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), i, rng.choice([7, None, rng.randint(-50, 50)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id long, v long").withColumn("v", F.col("v").cast("decimal(20,2)"))
    order = [F.col("v").desc_nulls_first(), F.col("id")]
    w = Window.partitionBy(*groups).orderBy(*order)
    plain = df.select(
        "g", "id", F.row_number().over(w).alias("pos"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
        F.sum("v").over(Window.partitionBy(*groups)).alias("tot"),
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sequence(df, order, groups, F.col("v"), "pos", "run", "tot").select(plain.columns).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got, key=lambda r: r["id"]) == sorted(plain.collect(), key=lambda r: r["id"])


def test_rows_are_numbered_in_order_across_ranges(spark):
    df = spark.createDataFrame([(None if i == 3 else f"k{i:03d}",) for i in range(200)], "k string").repartition(5)
    got = number_rows(df, [F.asc_nulls_last("k")]).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 201)) and got[0]["k"] == "k000" and got[-1]["k"] is None


def test_top_n_keeps_ties_and_drops_nulls(spark):
    df = spark.createDataFrame(
        [("c", "s1", 5.0), ("c", "s2", 5.0), ("c", "s3", 4.0), ("c", "s4", None)], "g string, s string, v double"
    )
    got = {r["s"]: r["rank"] for r in top_n_with_ties(df, ["g"], "v", 1).collect()}
    assert got == {"s1": 1, "s2": 1}


def test_pivot_undoes_unpivot(spark):
    wide = spark.createDataFrame([(1, 10.0, None), (2, 3.0, 4.0)], "id int, a double, b double")
    long = unpivot_long(wide, ["id"], ["a", "b"], "k", "v")
    assert long.count() == 4
    back = pivot_wide(long, ["id"], "k", "v", ["a", "b"])
    assert sorted(back.collect()) == sorted(wide.collect())


def test_pivot_refuses_repeated_cells(spark):
    long = spark.createDataFrame([(1, "a", 1.0), (1, "a", 2.0)], "id int, k string, v double")
    with pytest.raises(Exception, match="repeated cell"):
        pivot_wide(long, ["id"], "k", "v", ["a"]).collect()


def test_null_keys_match_in_null_safe_join(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    right = spark.createDataFrame([(None, 10), ("x", 20)], "k string, b int")
    got = sorted((r["a"], r["b"]) for r in join_null_safe(left, right, ["k"]).collect())
    assert got == [(1, 10), (2, 20)]


def test_single_row_lookup_must_have_one_row(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    one = spark.createDataFrame([(5.0,)], "base double")
    assert sorted(r["base"] for r in attach_single_row(df, one).collect()) == [5.0, 5.0]
    two = spark.createDataFrame([(5.0,), (6.0,)], "base double")
    with pytest.raises(Exception, match="exactly one row"):
        attach_single_row(df, two).collect()


def test_latest_per_key_takes_newest_and_ignores_order(spark):
    rows = [("j1", 1, "old"), ("j1", 3, "new"), ("j1", 2, "mid"), ("j2", None, "unknown"), ("j2", 1, "known")]
    df = spark.createDataFrame(rows, "k string, t int, s string")
    for parts in (1, 3):
        got = {r["k"]: r["s"] for r in latest_per_key(df.repartition(parts), ["k"], [F.col("t")]).collect()}
        assert got == {"j1": "new", "j2": "known"}


def test_unknown_column_fails_at_analysis(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(AnalysisException):
        df.select("b")


def test_column_verbs_by_position_and_name(spark):
    df = spark.createDataFrame([(1, "a", 2.0, "x")], "id long, name string, amount double, note string")
    assert select_columns(df, (1, 2), "note").columns == ["id", "name", "note"]
    assert select_columns(df, 4, 1).columns == ["note", "id"]
    assert rename_columns(df, {"label": 2, "value": "amount"}).columns == ["id", "label", "value", "note"]
    assert drop_columns(df, "note").columns == ["id", "name", "amount"]
    with pytest.raises(ValueError):
        drop_columns(df, "missing")
    mapped = map_columns(df, [(3, 3)], lambda c: c * 10).first()
    assert mapped["amount"] == 20.0 and mapped["id"] == 1
    assert map_columns(df, None, lambda c: c.cast("string")).dtypes == [(c, "string") for c in df.columns]


def test_drop_missing_counts_nan(spark):
    df = spark.createDataFrame(
        [(1, 1.0), (2, None), (3, float("nan")), (None, 4.0)], "id long, v double"
    )
    assert [r["id"] for r in drop_missing(df).collect()] == [1]
    assert sorted((r["id"] is None, r["id"] or 0) for r in drop_missing(df, ["v"]).collect()) == [(False, 1), (True, 0)]


def test_keep_matching_never_repeats_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, k string")
    keys = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert [r["id"] for r in keep_matching(df, keys, ["k"]).collect()] == [1]


def test_index_to_first_overall(spark):
    df = spark.createDataFrame(
        [(2001, 150.0), (2000, 100.0), (2002, 50.0), (None, 999.0)], "year int, v double"
    )
    got = {r["year"]: r["idx"] for r in index_to_first_overall(df, "v", "year", "idx").collect()}
    assert got == {2000: 1.0, 2001: 1.5, 2002: 0.5, None: 9.99}


def test_order_categories_by_mean(spark):
    df = spark.createDataFrame(
        [("b", 1.0), ("b", 3.0), ("a", 2.0), ("c", 0.5), ("d", None)], "label string, key double"
    )
    got = [(r["label"], r["category_order"]) for r in order_categories(df, "label", "key").orderBy("category_order").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3), ("d", 4)]


def test_nearest_peers_find_nine_in_ten(spark):
    rng = np.random.default_rng(11)
    mixes = rng.dirichlet(np.full(13, 2.0), 1500)
    mixes[1000:1040] = mixes[3]
    rows = [(5000 - i, [float(x) for x in mix]) for i, mix in enumerate(mixes)]
    got = nearest_peers(spark.createDataFrame(rows, "id long, vector array<double>"), 10).collect()
    distances = half_l1(mixes, mixes)
    np.fill_diagonal(distances, np.inf)
    tenth = np.sort(distances, axis=1)[:, 9]
    assert all(r["distance"] == pytest.approx(distances[5000 - r["id"], 5000 - r["peer"]]) for r in got)
    assert np.mean([r["distance"] <= tenth[5000 - r["id"]] + 1e-12 for r in got]) >= 0.9
    assert sorted((r["id"], r["rank"]) for r in got) == sorted((i, rank) for i, _ in rows for rank in range(1, 11))
    # Equal vectors are each other's nearest, by id.
    assert [r["peer"] for r in sorted(got, key=lambda r: r["rank"]) if r["id"] == 4997] == list(range(3961, 3971))


def test_nearest_peers_of_few_or_none(spark):
    few = spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [0.5, 0.5])], "id long, vector array<double>")
    assert sorted(map(tuple, nearest_peers(few, 5).collect())) == [(1, 1, 3, 0.5), (1, 2, 2, 1.0), (2, 1, 3, 0.5), (2, 2, 1, 1.0), (3, 1, 1, 0.5), (3, 2, 2, 0.5)]
    assert nearest_peers(few.limit(1), 5).count() == 0 and nearest_peers(few.limit(0), 5).count() == 0
