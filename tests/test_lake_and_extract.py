"""Table writers and extracts: whole replacement, partition replacement, schema rules, reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.plans import extract
from orderlake.sinks import lake
from orderlake.sources import jdbc

ORDERS = "order_id bigint, city_code string, creation_time timestamp_ntz"


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def ts(day: int, hour: int = 8) -> dt.datetime:
    return dt.datetime(2023, 1, day, hour)


def test_replace_drops_days_missing_from_new_input(spark):
    first = orders(spark, [(1, "AAA", ts(1)), (2, "BBB", ts(2)), (3, "CCC", None)])
    extract.extract_to_bronze(first, "t_replace", partition_col="creation_time")
    second = orders(spark, [(4, "DDD", ts(2))])
    stored = extract.extract_to_bronze(second, "t_replace", partition_col="creation_time")
    assert [tuple(r) for r in stored.collect()] == [(4, "DDD", ts(2), dt.date(2023, 1, 2))]


def test_null_day_gets_null_partition_and_rerun_is_idempotent(spark):
    rows = orders(spark, [(1, "AAA", ts(1)), (1, "AAA", ts(1)), (3, None, None)])
    once = sorted(map(tuple, extract.extract_to_bronze(rows, "t_rerun", partition_col="creation_time").collect()), key=str)
    twice = sorted(map(tuple, extract.extract_to_bronze(rows, "t_rerun", partition_col="creation_time").collect()), key=str)
    assert once == twice
    assert (3, None, None, None) in once and once.count((1, "AAA", ts(1), dt.date(2023, 1, 1))) == 2


def test_partition_column_must_be_date_or_timestamp(spark):
    rows = orders(spark, [(1, "AAA", ts(1))])
    with pytest.raises(TypeError):
        extract.extract_to_bronze(rows, "t_bad_part", partition_col="city_code")
    assert not spark.catalog.tableExists("bronze.public_t_bad_part")


def test_incompatible_schema_is_rejected_before_writing(spark):
    extract.extract_to_bronze(orders(spark, [(1, "AAA", ts(1))]), "t_schema", partition_col="creation_time")
    other = spark.createDataFrame([(1, 5, ts(1))], "order_id bigint, city_code int, creation_time timestamp_ntz")
    with pytest.raises(lake.SchemaMismatchError):
        extract.extract_to_bronze(other, "t_schema", partition_col="creation_time")
    assert spark.read.table("bronze.public_t_schema").first()["city_code"] == "AAA"


def test_replace_partitions_keeps_other_days(spark):
    base = orders(spark, [(1, "AAA", ts(1)), (2, "BBB", ts(2)), (3, "CCC", ts(3))])
    extract.extract_to_bronze(base, "t_range", partition_col="creation_time")
    update = orders(spark, [(20, "XXX", ts(2)), (21, "YYY", ts(2, 23)), (30, "ZZZ", ts(3)), (40, "OUT", ts(5))])
    in_range = extract.extract_date_range(update, "t_range", "creation_time", "2023-01-02", "2023-01-03")
    assert sorted(r["order_id"] for r in in_range.collect()) == [20, 21, 30]
    assert sorted(r["order_id"] for r in spark.read.table("bronze.public_t_range").collect()) == [1, 20, 21, 30]


def test_materialize_allows_schema_change(spark):
    lake.materialize_table(spark.createDataFrame([(1,)], "a int"), "snap.t_change")
    stored = lake.materialize_table(spark.createDataFrame([("x", 2.0)], "b string, c double"), "snap.t_change")
    assert stored.columns == ["b", "c"] and stored.count() == 1


def test_create_if_absent_keeps_first_rows(spark):
    first = lake.create_table_if_absent(spark.createDataFrame([(1,)], "a int"), "src.t_once")
    assert first.count() == 1
    second = lake.create_table_if_absent(spark.createDataFrame([(2,), (3,)], "a int"), "src.t_once")
    assert [r["a"] for r in second.collect()] == [1]


def test_seed_source_orders_cuts_city_code(spark):
    from orderlake.plans.gold import seed_source_orders_if_absent

    rows = orders(spark, [(1, "XYZ-X2", ts(1)), (2, None, ts(1)), (3, " ab", ts(1))])
    stored = seed_source_orders_if_absent(rows, "src.t_seeded")
    assert sorted((r["order_id"], r["city_code"]) for r in stored.collect()) == [(1, "XYZ"), (2, None), (3, " ab")]


def test_slices_cover_every_row_once(spark):
    rows = spark.createDataFrame([(i,) for i in [None, -5, 0, 1, 7, 10, 11, 99, None]], "order_id bigint")
    for lower, upper, slices in [(0, 10, 3), (0, 10, 1), (5, 5, 4), (0, 100, 7)]:
        sliced = extract.read_sliced(rows, "order_id", lower, upper, slices)
        assert sliced.count() == 9
        assert sorted((r[0] is None, r[0] or 0) for r in sliced.collect()) == sorted(
            (r[0] is None, r[0] or 0) for r in rows.collect()
        )


def test_quantile_slices_hold_about_the_same(spark, sf_mid):
    messages = spark.read.parquet(f"{sf_mid}/chat_messages.parquet")
    bounds = jdbc.quantile_bounds(messages, "order_id", 8)
    largest_id = messages.where("order_id IS NOT NULL").groupBy("order_id").count().agg(F.max("count")).first()[0]
    sizes = [messages.where(p).count() for p in jdbc.range_predicates("order_id", bounds)]
    assert sum(sizes) == messages.count() and len(sizes) == 8
    assert max(sizes) <= max(2 * sum(sizes) / 8, largest_id + sum(sizes) / 8)
    assert jdbc.quantile_bounds(messages.limit(0), "order_id", 8) == []
    inside = jdbc.quantile_bounds(messages, "order_id", 4, bounds[1], bounds[2])
    assert all(bounds[1] <= b <= bounds[2] for b in inside)


def test_read_by_path_recovers_partition(spark):
    rows = orders(spark, [(1, "AAA", ts(1)), (2, "BBB", None)])
    extract.extract_to_bronze(rows, "t_path", partition_col="creation_time")
    back = lake.table_location(spark, "bronze.public_t_path")
    from orderlake.sources.files import read_parquet_path

    got = sorted(map(tuple, read_parquet_path(spark, back, "p_creation_date").collect()), key=str)
    assert got == sorted([(1, "AAA", ts(1), dt.date(2023, 1, 1)), (2, "BBB", None, None)], key=str)


def test_publish_at_location(spark, scratch_dir):
    stored = lake.publish_at_location(
        spark.createDataFrame([(1,)], "a int"), "product_db", "metrics", f"file://{scratch_dir}", "folder", "product-1"
    )
    assert stored.count() == 1
    assert spark.catalog.getDatabase("product_db").locationUri.rstrip("/").endswith("/folder/product-1")


def test_gold_reads_prune_partitions(spark, sf_small):
    from orderlake.plans.gold import gold_rows_for_days_job

    rows = gold_rows_for_days_job(spark, sf_small, "2023-01-01", "2023-01-03")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p_creation_date" in plan
    assert rows.where(~F.col("p_creation_date").between(dt.date(2023, 1, 1), dt.date(2023, 1, 3))).count() == 0
