"""Small hand-built cases for the building blocks, including the worked examples of each job's
documented behaviour. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelforge.functions.columns import fantasy_score, height_inches, position_class, valid_height
from panelforge.operators.ordering import ordered_split, random_split, shift_rows, skip_rows, with_row_index
from panelforge.operators.relational import label_codes
from panelforge.operators.windows import history_windows, latest_per_entity, next_row_values, value_at_period
from panelforge.plans import forecast, profile
from tests.conftest import as_multiset


def test_height_repair(spark):
    texts = ["10-Jun", "2-Jul", "11-May", "3-jun", "5-Abc", "Jul-00", "6-10", "", None, " 10-Jun", "100-Jun"]
    df = spark.createDataFrame([(t,) for t in texts], "h string")
    rows = df.select("h", valid_height("h").alias("ok"), height_inches("h").alias("inches")).collect()
    got = {r["h"]: (bool(r["ok"]), r["inches"]) for r in rows}
    assert got["10-Jun"] == (True, 82)
    assert got["2-Jul"] == (True, 86)
    assert got["11-May"] == (True, 71)
    assert got["3-jun"] == (True, 3)
    assert got["5-Abc"] == (True, 5)
    for bad in ["Jul-00", "6-10", "", " 10-Jun", "100-Jun"]:
        assert got[bad] == (False, None)


def test_position_classes_are_exact(spark):
    df = spark.createDataFrame([("PG",), ("C-F",), ("pg",), (" C",), (None,), ("SF-SG",)], "p string")
    got = {r["p"]: r["c"] for r in df.select("p", position_class("p").alias("c")).collect()}
    assert got == {"PG": 2, "C-F": 1, "pg": None, " C": None, None: None, "SF-SG": 1}


def test_fantasy_score_example(spark):
    df = spark.createDataFrame([(20.0, 10.0, 4.0, 1.0, 2.0, 3.0, 1.0, 1.0, 1.0), (20.0, None, 4.0, 1.0, 2.0, 3.0, 1.0, 1.0, 1.0)],
                               "PTS double, TRB double, AST double, BLK double, STL double, TOV double, FG3 double, FG2 double, FT double")
    got = [r[0] for r in df.select(fantasy_score()).collect()]
    assert got[0] == pytest.approx(44.0) and got[1] is None


def test_next_row_targets_example(spark):
    rows = [("a", 2021, 0, 10.0), ("a", 2022, 0, 12.0), ("a", 2022, 1, 20.0), ("a", 2024, 0, 14.0), ("b", 2020, 0, 1.0)]
    df = spark.createDataFrame(rows, "Player string, Year long, seq long, PTS double")
    out = next_row_values(df, "Player", ["Year", "seq"], ["PTS"]).orderBy("Player", "Year", "seq").collect()
    assert [r["target_PTS"] for r in out] == [12.0, 20.0, 14.0, None, None]


def test_history_windows_example(spark):
    rows = [("a", 2000 + i, 0, float(i + 1)) for i in range(8)] + [("b", 2000 + i, 0, 100.0) for i in range(5)]
    df = spark.createDataFrame(rows, "Player string, Year long, seq long, PTS double")
    out = history_windows(df, "Player", ["Year", "seq"], ["PTS"], "PTS", length=5).orderBy("end_Year").collect()
    assert [r["label"] for r in out] == [6.0, 7.0, 8.0]
    assert [x[0] for x in out[0]["window"]] == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_row_index_and_offsets(spark):
    df = spark.createDataFrame([(f"k{i:02d}", i % 3) for i in range(23)], "k string, g long").repartition(5)
    order = [F.col("k").asc()]
    numbered = with_row_index(df, order, index_col="n", start=1).orderBy("n").collect()
    assert [r["n"] for r in numbered] == list(range(1, 24))
    assert [r["k"] for r in numbered] == sorted(f"k{i:02d}" for i in range(23))
    skipped = skip_rows(df, order, 1, index_col="row_no").orderBy("row_no").collect()
    assert [r["row_no"] for r in skipped] == list(range(22)) and skipped[0]["k"] == "k01"
    shifted = shift_rows(df, order, {"k": "prev_k"}).orderBy("k").collect()
    assert shifted[0]["prev_k"] is None and shifted[5]["prev_k"] == "k04"


def test_splits_have_exact_sizes(spark):
    df = spark.createDataFrame([(f"p{i}", i, 0) for i in range(11)], "Player string, Year long, seq long")
    flagged = random_split(df, ["Player", "Year", "seq"], 0.2, 42).collect()
    assert sum(r["is_test"] for r in flagged) == 3
    again = random_split(df.repartition(3), ["Player", "Year", "seq"], 0.2, 42).collect()
    assert {r["Player"] for r in flagged if r["is_test"]} == {r["Player"] for r in again if r["is_test"]}
    ordered = ordered_split(df, [F.col("Year").asc()], 0.8).orderBy("Year").collect()
    assert [r["is_test"] for r in ordered] == [False] * 8 + [True] * 3


def test_splits_order_only_rows_at_the_cut(spark):
    """Coarse keys decide for all other rows, nulls and repeated rows included."""
    rows = [(None if i < 4 else i % 9, i) for i in range(50)] + [(3, 48)] * 5
    df = spark.createDataFrame(rows, "year int, k int")
    order = [F.col("year").asc_nulls_first(), F.col("k").asc()]
    for share in (0.0, 0.05, 0.4, 1.0):
        found = ordered_split(df, order, share, coarse=F.col("year")).collect()
        trained = sorted(((r.year is not None, r.year or 0, r.k) for r in found if not r.is_test))
        assert len(found) == 55 and trained == sorted((y is not None, y or 0, k) for y, k in rows)[: int(share * 55 + 1e-9)]


def test_next_rows_need_no_further_shuffle(spark):
    """Rows dealt by their entity when they are numbered stay there for later windows."""
    from panelforge.operators.windows import number_within

    df = spark.createDataFrame([(f"p{i % 5}", i % 3, float(i)) for i in range(40)], "Player string, Year long, PTS double")
    numbered = number_within(df, ["Player", "Year"], [F.col("PTS").asc()], dealt_by="Player")
    labelled = next_row_values(numbered, "Player", ["Year", "seq"], ["PTS"])
    assert labelled._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_panel_rows_are_dealt_by_player_once(spark, data_dir, monkeypatch):
    from panelforge.plans import inputs, panel

    folder = f"{data_dir}/sf0.001"
    labelled = next_row_values(inputs.player_panel(spark, folder), "Player", ["Year", "seq"], ["PTS"])
    assert "hashpartitioning(Player" not in labelled._jdf.queryExecution().executedPlan().toString()
    # A player with too many rows for one task changes how the panel is built, not its rows.
    monkeypatch.setattr(panel, "fits_tasks", lambda *_: False)
    spread = next_row_values(inputs.player_panel(spark, folder), "Player", ["Year", "seq"], ["PTS"])
    assert as_multiset(spread.collect()) == as_multiset(labelled.collect())


def test_larger_panels_get_more_buckets(spark, data_dir, monkeypatch):
    from panelforge import session
    from panelforge.plans import inputs

    folder = f"{data_dir}/sf0.001"
    few = inputs.player_panel(spark, folder)
    monkeypatch.setattr(session, "BUCKET_ROWS", 100)
    many = inputs.player_panel(spark, folder)
    assert many.rdd.getNumPartitions() >= few.count() / 100 > few.rdd.getNumPartitions()
    assert as_multiset(many.collect()) == as_multiset(few.collect())


def test_next_rows_and_windows_of_large_entities(spark):
    rows = [("a", 2000 + i, 0, float(i)) for i in range(9)] + [(None, 2000 + i, 0, 5.0) for i in range(7)] + [("b", 2001, 0, None)]
    df = spark.createDataFrame(rows, "Player string, Year long, seq long, PTS double")
    steps = [lambda n: next_row_values(df, "Player", ["Year", "seq"], ["PTS"], hot_rows=n),
             lambda n: history_windows(df, "Player", ["Year", "seq"], ["PTS"], "PTS", length=3, hot_rows=n)]
    for step in steps:
        one_task, many = ({tuple(map(str, r)) for r in step(n).collect()} for n in (100, 5))
        assert one_task == many and len(many) > 5


def test_label_codes_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("b",), ("Z",), ("a",)], "Tm string")
    got = {r["Tm"]: r["code"] for r in label_codes(df, "Tm").collect()}
    assert got == {"Z": 0, "a": 1, "b": 2}


def test_latest_and_period_values(spark):
    rows = [("a", 2023, 0, 1), ("a", 2024, 1, 2), ("a", 2024, 0, 1), ("b", 2020, 0, 2)]
    df = spark.createDataFrame(rows, "Player string, Year long, seq long, Pos long")
    latest = {r["Player"]: (r["Year"], r["seq"]) for r in latest_per_entity(df, "Player", [("Year", True), ("seq", True)], ["Year", "seq"]).collect()}
    assert latest == {"a": (2024, 1), "b": (2020, 0)}
    final = {r["Player"]: (r["Pos"], r["has_row"]) for r in value_at_period(df, "Player", "Year", 2024, "Pos", "seq").collect()}
    assert final == {"a": (1, True), "b": (0, False)}


def test_summary_examples(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 6.0)], "a double, p double")
    desc = {r["column_name"]: r for r in profile.describe_numeric(df, ["a"]).collect()}["a"]
    assert (desc["q25"], desc["q50"], desc["q75"]) == (1.75, 2.5, 3.25)
    assert desc["stddev"] == pytest.approx(1.290994, abs=1e-6)
    metrics = forecast.regression_summary(df, {"t": ("a", "p")}).collect()[0]
    assert metrics["mse"] == pytest.approx(1.0) and metrics["r2"] == pytest.approx(0.2)
    assert metrics["corr"] == pytest.approx(0.956183, abs=1e-6)
    corr = {(r["col_x"], r["col_y"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "p"]).collect()}
    assert corr[("a", "p")] == pytest.approx(0.956183, abs=1e-6) and corr[("a", "a")] == 1.0


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (10.0, 5.0), (None, None)], "x double, c double")
    hist = {(r["metric"], r["bin"]): r["count"] for r in profile.histograms(df, ["x", "c"], bins=20).collect()}
    assert hist[("x", 1)] == 1 and hist[("x", 3)] == 1 and hist[("x", 20)] == 1
    assert hist[("c", 1)] == 3 and sum(hist[("c", b)] for b in range(1, 21)) == 3
    assert len(hist) == 40


def test_least_squares_recovers_exact_fit(spark):
    rows = [(float(i), float(i % 3), 2.0 + 3.0 * i - 1.5 * (i % 3)) for i in range(30)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y double").withColumn("x3", F.col("x1") * 2)
    model = forecast.fit_least_squares(df, ["x1", "x2", "x3"], ["y"])["y"]
    pred = df.select((F.col("y") - forecast.linear_prediction(model, ["x1", "x2", "x3"])).alias("e"))
    assert max(abs(r["e"]) for r in pred.collect()) < 1e-8


def test_number_within_small_and_hot_groups(spark):
    from panelforge.operators.windows import number_within

    rows = [("hot", 1, float(i)) for i in range(40)] + [("a", 1, 2.0), ("a", 1, 1.0), ("b", 2, 5.0)]
    df = spark.createDataFrame(rows, "Player string, Year long, v double")
    order = [F.col("v").desc()]
    for hot_rows in (10_000, 5):
        out = {(r["Player"], r["v"]): r["seq"] for r in number_within(df, ["Player", "Year"], order, hot_rows=hot_rows).collect()}
        assert out[("a", 2.0)] == 0 and out[("a", 1.0)] == 1 and out[("b", 5.0)] == 0
        assert [out[("hot", float(i))] for i in range(39, -1, -1)] == list(range(40))


def test_histogram_of_a_column_without_values(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "x double, y double")
    assert {r["metric"] for r in profile.histograms(df, ["x", "y"], bins=4).collect()} == {"y"}
    assert profile.histograms(df, ["x"], bins=4).collect() == []


def test_exact_quartiles_of_repeated_and_missing_values(spark):
    import numpy as np

    columns = {"a": [5.0] * 40 + [1.0, 2.5, 9.0], "b": [float(k * k % 17) for k in range(43)], "c": [7.0] + [None] * 42, "d": [None] * 43}
    df = spark.createDataFrame(list(zip(*columns.values(), strict=True)), "a double, b double, c double, d double")
    found = {r["column_name"]: r for r in profile.describe_numeric(df, list(columns)).collect()}
    for name in "abc":
        values = [v for v in columns[name] if v is not None]
        assert [found[name][q] for q in ("q25", "q50", "q75")] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]).tolist())
    assert found["c"]["stddev"] is None
    assert found["d"]["count"] == 0 and found["d"]["q50"] is None and found["d"]["min"] is None


def test_pair_density_counts_rows_with_both_values(spark):
    rows = [(0.0, 0.0), (10.0, 10.0), (10.0, 0.0), (10.0, 0.5), (None, 99.0), (99.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    found = {(r["x_bin"], r["y_bin"]): r["count"] for r in profile.pair_density(df, [("x", "y")], bins=10).collect()}
    assert found == {(1, 1): 1, (10, 10): 1, (10, 1): 2}
