"""Arriving and redelivered files, resumed refreshes, and tables that keep an order."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from panelforge.jobs import positions
from panelforge.jobs.feeds import loose_name
from panelforge.session import prepare, work_dir
from panelforge.streaming import split_seasons as stream


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/sf0.001/split_seasons.parquet")


def test_old_file_arrives_late_and_stream_resumes(spark, data_dir, lines, tmp_path):
    given, landing = f"{data_dir}/sf0.001/split_seasons.parquet", tmp_path / "landing"
    landing.mkdir()

    def catch_up():
        query = stream.start_cleaning_stream(spark, str(landing), str(tmp_path / "table"), str(tmp_path / "progress"))
        query.awaitTermination()
        return stream.read_cleaned(spark, str(tmp_path / "table")).count()

    for k, age in enumerate((0, 30, 400)):
        shutil.copyfile(given, landing / f"{k}.parquet")
        then = time.time() - age * 86_400
        os.utime(landing / f"{k}.parquet", (then, then))
        each = stream.cleaned_with_file(lines).count()
        assert catch_up() == (k + 1) * each
    assert catch_up() == 3 * each


def test_merge_replaces_files(spark, lines):
    table = work_dir(spark, "merge-test")
    stream.merge_deliveries(spark, lines, table)
    before = stream.read_merged(spark, table)
    want = sorted(map(str, stream.cleaned_with_file(lines).select(*before.columns).collect()))
    assert sorted(map(str, before.collect())) == want
    name = before.groupBy("file_name").count().orderBy("file_name").first()["file_name"]
    # A merge that stops before its manifest is published changes nothing.
    stream.cleaned_with_file(lines).write.parquet(f"{table}/deliveries/delivery=merge-stopped")
    assert stream.read_merged(spark, table).count() == len(want)
    kinds = {f.name: f.dataType for f in lines.schema if f.name != "file_name"}
    empty = lines.filter(F.col("file_name") == name).withColumns({c: F.lit(None).cast(t) for c, t in kinds.items()})
    assert stream.cleaned_with_file(empty).count() == 0
    for _ in range(2):
        stream.merge_deliveries(spark, empty, table)
        after = stream.read_merged(spark, table)
        assert after.filter(F.col("file_name") == name).count() == 0
        assert after.count() == len([w for w in want if f"file_name='{name}'" not in w])


def test_sorted_panel_reads_back_in_order(spark, data_dir):
    numbers = [r.row_no for r in positions.sorted_panel(spark, f"{data_dir}/sf0.001").collect()]
    assert numbers == list(range(1, len(numbers) + 1))


def test_names_lose_stars_before_spaces(spark):
    names = spark.createDataFrame([("Jo Li*",), ("Jo Li* ",), ("  jo   LI",)], "name string")
    assert [r[0] for r in names.select(loose_name("name")).collect()] == ["jo li", "jo li*", "jo li"]


def test_of_two_merges_at_once_one_fails(spark, lines, monkeypatch):
    table = work_dir(spark, "merge-race")
    stream.merge_deliveries(spark, lines, table)
    seen_by_both = stream._manifest(spark, table)
    stream.merge_deliveries(spark, lines.limit(3), table)
    after = stream.read_merged(spark, table).count()
    with monkeypatch.context() as patch:
        patch.setattr(stream, "_manifest", lambda *_: seen_by_both)
        with pytest.raises(Exception, match="(?i)exist"):
            stream.merge_deliveries(spark, lines, table)
    assert stream.read_merged(spark, table).count() == after
    stream.merge_deliveries(spark, lines, table)  # and can be repeated
