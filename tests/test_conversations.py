"""Conversation summary: hand-derived sample, edge cases, and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag, duck
from orderlake.operators.conversations import GOLD_COLUMNS, conversation_summary
from orderlake.plans import conversations as jobs

ORDER_SCHEMA = "order_id bigint, city_code string, creation_time timestamp_ntz"
MESSAGE_SCHEMA = (
    "sender_app_type string, customer_id bigint, from_id bigint, to_id bigint, "
    "chat_started_by_message boolean, order_id bigint, order_stage string, courier_id bigint, "
    "message_sent_time timestamp_ntz"
)


def t(hms: str, day: str = "2022-09-19") -> dt.datetime:
    return dt.datetime.fromisoformat(f"{day} {hms}")


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def messages_df(spark, rows):
    """rows: (order_id, time, app, customer, courier, from, to, stage)."""
    full = [(app, cust, frm, to, False, oid, stage, cour, ts) for (oid, ts, app, cust, cour, frm, to, stage) in rows]
    return spark.createDataFrame(full, MESSAGE_SCHEMA)


@pytest.fixture()
def sample(spark):
    orders = orders_df(
        spark,
        [(1, "BCN", t("08:00:00")), (2, "BUC", t("09:00:00")), (3, "MAD", t("10:00:00")), (4, "TBI", t("11:00:00"))],
    )
    messages = messages_df(
        spark,
        [
            (1, t("08:01:47"), "Customer iOS", 10, 20, 10, 20, "PICKING_UP"),
            (1, t("08:10:47"), "Courier iOS", 10, 20, 20, 10, "PICKING_UP"),
            (1, t("08:11:47"), "Customer iOS", 10, 20, 10, 20, "PICKING_UP"),
            (1, t("08:12:47"), "Courier iOS", 10, 20, 20, 10, "DELIVERING"),
            (2, t("08:00:47"), "Courier iOS", 11, 21, 21, 11, "DELIVERING"),
            (3, t("08:00:47"), "Courier iOS", 12, 22, 22, 12, "PICKING_UP"),
            (3, t("08:10:48"), "Courier iOS", 12, 22, 12, 12, "PICKING_UP"),
        ],
    )
    return orders, messages


def by_order(df):
    return {r["order_id"]: r for r in df.collect()}


def test_sample_final_stage(sample):
    orders, messages = sample
    rows = by_order(conversation_summary(orders, messages))
    assert list(conversation_summary(orders, messages).columns) == GOLD_COLUMNS
    o1, o2, o3, o4 = rows[1], rows[2], rows[3], rows[4]
    assert o1["first_courier_message"] == t("08:10:47")
    assert o1["first_customer_message"] == t("08:01:47")
    assert (o1["num_messages_courier"], o1["num_messages_customer"]) == (2, 2)
    assert o1["first_message_by"] == "Customer"
    assert o1["second_message_sent_at"] == t("08:10:47")
    assert o1["last_message_order_stage"] == "DELIVERING"
    assert o1["first_response_time_delay_seconds"] == 540
    assert (o2["num_messages_courier"], o2["num_messages_customer"]) == (1, 0)
    assert o2["second_message_sent_at"] is None and o2["first_response_time_delay_seconds"] is None
    assert o3["first_customer_message"] == t("08:10:48")
    assert o3["first_response_time_delay_seconds"] == 601
    assert all(o4[c] is None for c in GOLD_COLUMNS[2:12])
    assert o4["p_creation_date"] == dt.date(2022, 9, 19)


def test_sample_opening_stage(sample):
    orders, messages = sample
    rows = by_order(conversation_summary(orders, messages, stage="opening"))
    assert [rows[i]["last_message_order_stage"] for i in (1, 2, 3, 4)] == ["PICKING_UP", "DELIVERING", "PICKING_UP", None]


def test_stage_rules_with_nulls(spark):
    orders = orders_df(spark, [(1, "AAA", t("08:00:00")), (2, "BBB", t("08:00:00"))])
    messages = messages_df(
        spark,
        [
            (1, t("08:01:00"), "x", 10, 20, 10, 20, "A"),
            (1, t("08:02:00"), "x", 10, 20, 20, 10, "B"),
            (1, t("08:03:00"), "x", 10, 20, 10, 20, None),
            (2, t("08:01:00"), "x", 11, 21, 11, 21, None),
            (2, t("08:02:00"), "x", 11, 21, 21, 11, "B"),
        ],
    )
    final = by_order(conversation_summary(orders, messages))
    opening = by_order(conversation_summary(orders, messages, stage="opening"))
    assert final[1]["last_message_order_stage"] == "B" and opening[1]["last_message_order_stage"] == "A"
    assert final[2]["last_message_order_stage"] == "B" and opening[2]["last_message_order_stage"] is None


def test_ties_are_deterministic(spark):
    orders = orders_df(spark, [(1, "AAA", t("08:00:00"))])
    rows = [
        (1, t("08:01:00"), "x", 10, 20, 20, 10, "B"),
        (1, t("08:01:00"), "x", 10, 20, 10, 20, "A"),
    ]
    one = by_order(conversation_summary(orders, messages_df(spark, rows)))[1]
    two = by_order(conversation_summary(orders, messages_df(spark, rows[::-1])))[1]
    assert one.asDict() == two.asDict()
    assert one["first_message_by"] == "Courier"
    assert one["first_response_time_delay_seconds"] == 0


def test_response_is_second_message_and_cut_to_seconds(spark):
    orders = orders_df(spark, [(1, "AAA", t("08:00:00")), (2, "BBB", t("08:00:00"))])
    messages = messages_df(
        spark,
        [
            (1, t("08:00:00"), "x", 10, 20, 10, 20, "A"),
            (1, t("08:00:05"), "x", 10, 20, 10, 20, "A"),
            (1, t("08:01:00"), "x", 10, 20, 20, 10, "A"),
            (2, t("08:00:00.900000"), "x", 11, 21, 11, 21, "A"),
            (2, t("08:00:01.100000"), "x", 11, 21, 21, 11, "A"),
        ],
    )
    rows = by_order(conversation_summary(orders, messages))
    assert rows[1]["first_response_time_delay_seconds"] == 5
    assert rows[2]["first_response_time_delay_seconds"] == 1


def test_roles_nulls_and_orphans(spark):
    orders = orders_df(spark, [(1, "AAA", t("08:00:00")), (1, "AAA", t("08:00:00")), (2, "BBB", t("08:00:00"))])
    messages = messages_df(
        spark,
        [
            (1, t("08:01:00"), "x", 10, 10, 10, 10, "A"),
            (2, None, "x", 11, 21, None, 21, "A"),
            (2, t("08:05:00"), "x", 11, 21, 21, 11, "B"),
            (9, t("08:05:00"), "x", 11, 21, 21, 11, "B"),
            (None, t("08:05:00"), "x", 11, 21, 21, 11, "B"),
        ],
    )
    gold = conversation_summary(orders, messages)
    assert gold.count() == 3
    rows = by_order(gold)
    assert rows[1]["first_message_by"] == "Courier"
    two = rows[2]
    assert two["first_message_by"] == "Unidentified user type"
    assert two["second_message_sent_at"] == t("08:05:00")
    assert two["first_response_time_delay_seconds"] == 0
    assert (two["num_messages_courier"], two["num_messages_customer"]) == (1, 0)
    with_orphans = conversation_summary(orders, messages, include_orphans=True)
    assert with_orphans.count() == 5
    assert with_orphans.where(F.col("city_code").isNull()).count() == 2


def test_empty_messages(spark):
    orders = orders_df(spark, [(1, "AAA", t("08:00:00"))])
    gold = conversation_summary(orders, messages_df(spark, []))
    row = gold.collect()[0]
    assert all(row[c] is None for c in GOLD_COLUMNS[2:12])


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.conversation_summary_job, jobs.CONVERSATION_SUMMARY_SQL),
        (jobs.conversation_summary_as_written_job, jobs.CONVERSATION_SUMMARY_AS_WRITTEN_SQL),
        (jobs.conversation_summary_with_orphans_job, jobs.CONVERSATION_SUMMARY_WITH_ORPHANS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    got = job(spark, source)
    assert got.columns == GOLD_COLUMNS
    assert_same_bag(got, duck(source).execute(sql).fetchall())
