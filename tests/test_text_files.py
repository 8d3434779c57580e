"""Delimited files as typed tables, and history windows, on small rows made up here."""

from __future__ import annotations

import numpy as np

from panelforge.jobs.deliveries import load_season_lines
from panelforge.operators.windows import history_windows
from panelforge.sources.tables import scan_csv


def test_columns_are_found_by_name_and_text_is_kept(spark, tmp_path):
    path = tmp_path / "drafts.csv"
    path.write_text('extra;season;player_name\n1;2001.0; "A ""B"" ;C"\nx;NA;"two\r\nlines "\n;;NA \n1;word;\n', newline="")
    got = [tuple(r) for r in scan_csv(spark, str(path), scan_schema("player_name string, season long, round long"), sep=";").collect()]
    assert [r[1:] for r in got] == [(2001, None), (None, None), (None, None), (None, None)]
    assert [r[0] for r in got][1:] == ["two\r\nlines ", "NA ", None]


def scan_schema(text):
    from pyspark.sql.types import StructType

    return StructType.fromDDL(text)


def test_files_with_other_headers_load_under_one_layout(spark, tmp_path):
    (tmp_path / "totals.csv").write_text("Player,Year,Tm,PTS\nAnn,1990,X,12.5\n")
    (tmp_path / "lines.csv").write_text("Points,Team,Player,Year\nNA,Y,Bo,2019\n")
    (tmp_path / "2021to2022_playoffs.csv").write_text("PTS;Tm;Player\n3;Z;Cy\n;;Di\n")
    got = load_season_lines(spark, *(str(tmp_path / n) for n in ("totals.csv", "lines.csv")), [str(tmp_path / "2021to2022_playoffs.csv")])
    rows = {tuple(r) for r in got.select("file_name", "Year", "Player", "Tm", "PTS", "G").collect()}
    assert rows == {
        ("totals.csv", 1990, "Ann", "X", 12.5, None), ("lines.csv", 2019, "Bo", "Y", None, None),
        ("2021to2022_playoffs.csv", 2022, "Cy", "Z", 3.0, None), ("2021to2022_playoffs.csv", 2022, "Di", None, None, None),
    }


def test_windows_equal_a_plain_loop(spark):
    random = np.random.default_rng(3)
    rows = [(f"p{who}", year, float(random.integers(9)), None if year % 4 == 0 else float(year)) for who, n in enumerate((1, 3, 4, 9)) for year in range(n)]
    got = history_windows(spark.createDataFrame(rows, "who string, year long, x double, y double"), "who", ["year"], ["x", "year"], "y", length=3, horizon=1)
    assert got.columns == ["who", "end_year", "window", "label"]
    expected = []
    for k in range(len(rows) - 3):
        part = rows[k : k + 4]
        if part[0][0] == part[3][0]:
            expected.append((part[2][0], part[2][1], [[r[2], float(r[1])] for r in part[:3]], part[3][3]))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == expected
