"""Tables that are replaced while others read or write them, and ranges that became empty."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from orderlake.models.forecast import monthly_order_forecast
from orderlake.plans.extract import extract_date_range
from orderlake.plans.gold import gold_backfill
from orderlake.sinks import lake

ORDERS = "order_id long, city_code string, creation_time timestamp_ntz"
MESSAGES = (
    "sender_app_type string, customer_id long, from_id long, to_id long, chat_started_by_message boolean, order_id long, "
    "order_stage string, courier_id long, message_sent_time timestamp_ntz"
)


def test_results_stay_readable_and_runs_may_overlap(spark):
    frame = lambda n: spark.createDataFrame([(i, i % 3) for i in range(n)], "a int, part int")
    first = lake.replace_table(frame(5), "versions.t", partition_by="part")
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda n: lake.replace_table(frame(n), "versions.t", partition_by="part"), range(10, 14)))
    assert first.count() == 5
    assert [r.count() for r in results] == [10, 11, 12, 13]
    assert spark.read.table("versions.t").count() in range(10, 14)
    path = lake.table_location(spark, "versions.t")
    spark.sql("DROP VIEW versions.t")
    assert lake.VERSION_PREFIX in path and lake.VERSION_PREFIX in lake.table_location(spark, "versions.t")


def test_readers_never_miss_a_table_that_is_replaced(spark):
    frames = [spark.range(n).selectExpr("id", "id % 2 AS part") for n in (4, 6)] + [spark.range(8).selectExpr("'x' AS other")]
    lake.materialize_table(frames[0], "versions.busy")
    with ThreadPoolExecutor(1) as pool:
        writes = pool.submit(lambda: [lake.materialize_table(frames[i % 3], "versions.busy") for i in range(20)])
        seen = set()
        while not writes.done():
            seen.add(spark.read.table("versions.busy").count())
        writes.result()
    assert seen <= {4, 6, 8}


def test_changed_partitions_leave_other_files_and_are_found_without_a_catalog(spark):
    rows = lambda *pairs: spark.createDataFrame(pairs, "a int, part string")
    lake.replace_table(rows((1, "x"), (2, "it's 1:2"), (3, None), (4, "old")), "versions.parts", partition_by="part")
    before = {f for f in spark.read.table("versions.parts").inputFiles() if "part=x" in f}
    earlier = lake.current_version(spark, "versions.parts")
    lake.replace_partitions(rows((20, "it's 1:2"), (30, None), (50, "new")), "versions.parts", "part", values=["old"])
    want = [(1, "x"), (20, "it's 1:2"), (30, None), (50, "new")]
    assert sorted(map(tuple, spark.read.table("versions.parts").collect())) == want
    assert before <= set(spark.read.table("versions.parts").inputFiles())
    spark.sql("DROP VIEW versions.parts")
    spark.sql(f"DROP TABLE {earlier}")
    assert lake.attach_table(spark, "versions.parts")
    assert sorted(map(tuple, spark.read.table("versions.parts").collect())) == want


def test_days_that_became_empty_end_up_empty(spark):
    day = lambda d: dt.datetime(2023, 1, d, 9)
    rows = spark.createDataFrame([(1, "AAA", day(1)), (2, "AAA", day(2)), (3, "AAA", day(9))], ORDERS)
    run = lambda source: extract_date_range(source, "ranged", "creation_time", "2023-01-01", "2023-01-03", schema="t")
    assert run(rows.limit(0)).count() == 0
    assert run(rows).count() == 2
    assert [r["order_id"] for r in run(rows.where("order_id = 2")).collect()] == [2]


def test_a_repeated_backfill_picks_up_new_rows(spark):
    at = dt.datetime(2023, 1, 2, 9)
    messages = spark.createDataFrame([], MESSAGES)
    run = lambda ids: gold_backfill(
        spark, spark.createDataFrame([(i, "AAA", at) for i in ids], ORDERS), messages, "2023-01-02", "2023-01-03", "again", "versions.gold"
    )
    assert run([1]).count() == 1
    assert run([1, 2]).count() == 2


def test_forecast_counts_days_within_a_month(spark):
    rows = [(i, dt.date(2023, m, 1 + 6 * (i % 2))) for m in (1, 2, 3) for i in range(10)]
    found = monthly_order_forecast(spark.createDataFrame(rows, "order_id long, p_creation_month date")).collect()
    assert [r["num_orders"] for r in sorted(found) if r["kind"] == "history"] == [10, 10, 10]
