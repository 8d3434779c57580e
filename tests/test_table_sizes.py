"""Work that must stay bounded, or in proportion, as tables grow."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from panelforge.plans import profile
from panelforge.session import prepare


def test_tasks_read_small_parts_of_a_file(spark, tmp_path):
    values = np.random.default_rng(1).random(5_000_000)  # 40 MB
    pq.write_table(pa.table({"x": values}), tmp_path / "t.parquet", row_group_size=500_000, use_dictionary=False)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert prepare(spark).read.parquet(str(tmp_path / "t.parquet")).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_number_of_sketches_does_not_grow_with_the_partitions(spark):
    rows = spark.range(0, 1001, numPartitions=50).selectExpr("CAST(id AS DOUBLE) AS x")
    found = profile.describe_numeric(rows, ["x"], approx=True)
    assert "Coalesce" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.select("count", "min", "q25", "q50", "q75", "max").collect()] == [(1001, 0, 250, 500, 750, 1000)]
