"""Gold kept up to date from touched orders, its changes, and runs from a table list."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, duck
from orderlake.operators.conversations import conversation_summary
from orderlake.plans import conversations, gold
from orderlake.sinks.lake import current_version
from orderlake.sources.files import read_source

ORDERS = "order_id long, city_code string, creation_time timestamp_ntz"
MESSAGES = (
    "sender_app_type string, customer_id long, from_id long, to_id long, chat_started_by_message boolean, order_id long, "
    "order_stage string, courier_id long, message_sent_time timestamp_ntz"
)


def message(order, time):
    return ("Customer iOS", 1, 1, 2, True, order, "ACCEPTED", 2, time)


def test_touched_orders_leave_the_files_of_other_days(spark):
    """Made-up orders on four days; late messages reach the first, and one day gets a new order."""
    day = lambda d: dt.datetime(2023, 1, d, 9)
    orders = [(1, "A", day(1)), (2, "B", day(2)), (2, "B", day(2)), (3, "C", day(3)), (None, "D", day(3)), (4, "A", day(9)), (None, "E", None), (5, "N", None)]
    messages = [message(1, day(1)), message(2, day(2)), message(1, day(9)), message(4, day(9)), message(None, day(9)), message(77, day(9))]
    frames = lambda up_to: (
        spark.createDataFrame([o for o in orders if up_to is None or (o[2] and o[2] < up_to)], ORDERS),
        spark.createDataFrame([m for m in messages if up_to is None or m[-1] < up_to], MESSAGES),
    )
    table = "gold.t_touched"
    conversations.build_gold(*frames(day(5)), table=table)
    files = lambda: {f for f in spark.read.table(table).inputFiles() if "=2023-01-02" in f or "=2023-01-03" in f}
    before, full = files(), frames(None)
    want = [tuple(r) for r in conversation_summary(*full).collect()]
    for _ in range(2):
        fresh = gold.refresh_touched_orders(*full, day(5), table)
        assert sorted(r["order_id"] or 0 for r in fresh.collect()) == [0, 1, 4, 5]
        assert_same_bag(spark.read.table(table).select(*conversation_summary(*full).columns), want)
    assert files() == before and len(before) >= 2


def test_changes_lead_from_one_version_to_the_next(spark, sf_small):
    orders, messages = read_source(spark, sf_small, "delivery_orders"), read_source(spark, sf_small, "chat_messages")
    conversations.build_gold(orders.where("order_id % 3 > 0"), messages.where("from_id % 5 > 0"), "gold.t_changes")
    version = current_version(spark, "gold.t_changes")
    conversations.build_gold(orders, messages, "gold.t_changes")
    rows = lambda name: Counter(map(tuple, spark.read.table(name).collect()))
    state = rows(version)
    for change, copies, *row in gold.changes_since(spark, version, "gold.t_changes").collect():
        assert copies > 0
        state[tuple(row)] += copies if change == "added" else -copies
    assert +state == rows("gold.t_changes") and min(state.values()) >= 0


def test_one_bad_entry_leaves_every_table_untouched(spark, sf_small):
    listed = gold.ListedTable
    good = [listed("list", "delivery_orders", "creation_time")]
    gold.refresh_listed_tables(spark, sf_small, [*gold.CHAT_TABLES, *good])
    tables = ["bronze.list_delivery_orders", "bronze.public_chat_messages", conversations.GOLD_TABLE]
    before = [current_version(spark, t) for t in tables]
    bad = [listed("list", "no_such_table"), listed("list", "chat_messages", "no_such_column"), listed("list", "chat_messages", "order_stage"), good[0], listed("list", "delivery_orders")]
    for entry in bad:
        with pytest.raises((ValueError, TypeError)):
            gold.refresh_listed_tables(spark, sf_small, [*gold.CHAT_TABLES, *good, entry])
    assert [current_version(spark, t) for t in tables] == before


def test_report_of_listed_tables(spark, sf_small):
    got = gold.refresh_listed_tables(spark, sf_small)
    assert_same_bag(got, duck(sf_small).execute(gold.LISTED_TABLES_SQL).fetchall())
    assert spark.read.table(conversations.GOLD_TABLE).count() == read_source(spark, sf_small, "delivery_orders").count()
    assert spark.read.table("bronze.metrics_order_descriptors").where(F.col("p_creation_date").isNull()).count() > 0
