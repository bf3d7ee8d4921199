"""Small files merged day by day while more arrive. The rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import bag
from orderlake.plans.compaction import compact_days


def test_days_are_merged_once(spark, scratch_dir):
    path, table = f"{scratch_dir}/landed", "bronze.t_compacted"
    day = F.when(F.col("id") % 5 > 0, F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") % 5).cast("int"))).alias("p_creation_date")
    land = lambda *ids: spark.range(*ids).select((F.col("id") % 7).alias("a"), F.repeat(F.lit("x"), 50).alias("b"), day).repartition(3).write.mode("append").partitionBy("p_creation_date").parquet(path)
    files = lambda: {f for f in spark.read.table(table).inputFiles()}
    same = lambda: bag(map(tuple, spark.read.table(table).collect())) == bag(map(tuple, spark.read.parquet(path).collect()))

    land(100)
    land(100)
    report = compact_days(spark.read.parquet(path), table).collect()
    assert same() and len(report) == 5
    assert all(r["row_count"] == 40 and r["files_before"] > 1 and r["files_after"] == 1 for r in report)
    before = files()
    compact_days(spark.read.parquet(path), table)
    assert files() == before
    # Late rows of one day: only that day is written again.
    land(1, 2)
    earlier = spark.read.table(table).where("p_creation_date <> DATE'2023-01-02'").inputFiles()
    compact_days(spark.read.parquet(path), table)
    assert same() and set(earlier) < files() and len(files() - before) == 1


def test_large_days_keep_several_files(spark, scratch_dir):
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("a"), F.lit(dt.date(2023, 1, 1)).alias("p_creation_date"))
    rows.repartition(8).write.partitionBy("p_creation_date").parquet(f"{scratch_dir}/landed")
    report = compact_days(spark.read.parquet(f"{scratch_dir}/landed"), "bronze.t_large_days", target_bytes=400_000).first()
    assert report["files_before"] == 8 and 1 < report["files_after"] < 8
