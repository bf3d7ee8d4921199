"""The conversation summary against a brute-force Python version on generated chats, its
independence from input order and partitioning, and the shape of its plan."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.operators.conversations import GOLD_COLUMNS, conversation_summary

ORDER_SCHEMA = "order_id bigint, city_code string, creation_time timestamp_ntz"
MESSAGE_SCHEMA = (
    "sender_app_type string, customer_id bigint, from_id bigint, to_id bigint, "
    "chat_started_by_message boolean, order_id bigint, order_stage string, courier_id bigint, "
    "message_sent_time timestamp_ntz"
)
BASE = dt.datetime(2023, 3, 1, 12, 0, 0)


def role(m):
    _, customer, frm, _, _, _, _, courier, _ = m
    if frm is not None and courier is not None and frm == courier:
        return "Courier"
    if frm is not None and customer is not None and frm == customer:
        return "Customer"
    return "Unidentified user type"


def seq_key(m):
    app, _, frm, to, _, _, stage, _, ts = m
    parts = [ts, role(m), stage, frm, to, app]
    return tuple((v is not None, v if v is not None else 0) for v in parts)


def whole_seconds(a, b):
    epoch = dt.datetime(1970, 1, 1)
    return int((b - epoch).total_seconds() // 1) - int((a - epoch).total_seconds() // 1)


def brute_force(orders, messages):
    out = []
    for oid, city, created in orders:
        chat = sorted((m for m in messages if oid is not None and m[5] == oid), key=seq_key)
        if not chat:
            summary = [None] * 10
        else:
            times = [m[8] for m in chat if m[8] is not None]

            def by(r, chat=chat):
                return [m[8] for m in chat if role(m) == r and m[8] is not None]

            second = chat[1][8] if len(chat) > 1 else None
            stages = [m[6] for m in chat if m[6] is not None]
            start = min(times) if times else None
            summary = [
                min(by("Courier"), default=None),
                min(by("Customer"), default=None),
                sum(role(m) == "Courier" for m in chat),
                sum(role(m) == "Customer" for m in chat),
                start,
                max(times) if times else None,
                role(chat[0]),
                second,
                stages[-1] if stages else None,
                whole_seconds(start, second) if start is not None and second is not None else None,
            ]
        out.append(tuple([oid, city, *summary, created, created.date() if created else None]))
    return out


def sort_rows(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


times = st.one_of(st.none(), st.integers(0, 6).map(lambda s: BASE + dt.timedelta(seconds=s, microseconds=s * 150_000)))
message = st.tuples(
    st.sampled_from(["Customer iOS", "Courier Android", None]),
    st.sampled_from([10, 11]),
    st.one_of(st.none(), st.sampled_from([10, 11, 20, 21, 99])),
    st.sampled_from([10, 20, None]),
    st.just(False),
    st.one_of(st.none(), st.sampled_from([1, 2, 3])),
    st.one_of(st.none(), st.sampled_from(["ACCEPTED", "DELIVERING", "delivering "])),
    st.sampled_from([20, 21, 10]),
    times,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(message, max_size=14))
def test_matches_brute_force(spark, rows):
    orders = [(1, "AAA", BASE), (2, "BBB", None), (2, "BBB", None), (None, "CCC", BASE)]
    rows = rows + rows[:2]
    got = conversation_summary(spark.createDataFrame(orders, ORDER_SCHEMA), spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert sort_rows(tuple(r) for r in got.collect()) == sort_rows(brute_force(orders, rows))


def test_independent_of_order_and_partitioning(spark, sf_small):
    from pyspark.sql import functions as F

    orders = spark.read.parquet(f"{sf_small}/delivery_orders.parquet")
    messages = spark.read.parquet(f"{sf_small}/chat_messages.parquet")
    base = sort_rows(tuple(r) for r in conversation_summary(orders, messages).collect())
    shuffled = messages.repartition(13).orderBy(F.rand(3))
    again = sort_rows(tuple(r) for r in conversation_summary(orders.repartition(5), shuffled).collect())
    assert base == again
    assert len(base) == orders.count()


def test_plan_reduces_chats_before_the_shuffle_and_reads_messages_twice(spark, sf_small):
    orders = spark.read.parquet(f"{sf_small}/delivery_orders.parquet")
    messages = spark.read.parquet(f"{sf_small}/chat_messages.parquet")
    gold = conversation_summary(orders, messages)
    plan = gold._jdf.queryExecution().executedPlan().toString()
    assert plan.count("row_number(), 2, Partial") == plan.count("Window [") == 1
    assert plan.count("FileScan") == 3
    assert "explode" not in plan.lower()
    assert "partial_min" in plan and "partial_count" in plan
    assert "ReadSchema: struct<sender_app_type:string,customer_id:bigint,from_id:bigint,to_id:bigint,order_id:bigint" in plan
    assert "chat_started_by_message" not in plan
    assert gold.columns == GOLD_COLUMNS
