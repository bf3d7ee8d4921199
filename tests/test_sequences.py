"""Per-message sequence columns, stage transitions and gap sessions on hand-built chats,
including ties, NULL times and chats that cross day buckets."""

from __future__ import annotations

import datetime as dt

from orderlake.operators.sequence import gap_sessions, message_window_columns, stage_transitions

SCHEMA = (
    "sender_app_type string, customer_id bigint, from_id bigint, to_id bigint, "
    "chat_started_by_message boolean, order_id bigint, order_stage string, courier_id bigint, "
    "message_sent_time timestamp_ntz"
)


def t(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def messages(spark, rows):
    """rows: (order_id, time, from_id, stage); customer 10, courier 20."""
    return spark.createDataFrame(
        [("app", 10, frm, 0, False, oid, stage, 20, t(ts)) for oid, ts, frm, stage in rows], SCHEMA
    )


def test_window_columns_across_days_with_ties_and_nulls(spark):
    rows = [
        (1, None, 10, None),
        (1, "2023-01-01 23:59:00", 20, "A"),
        (1, "2023-01-02 00:01:00", 10, None),
        (1, "2023-01-02 00:01:00", 20, "B"),
        (1, "2023-01-05 09:00:00", 10, None),
        (2, "2023-01-01 10:00:00", 20, None),
        (None, "2023-01-01 10:00:00", 20, "X"),
    ]
    got = message_window_columns(messages(spark, rows))
    out = sorted(
        ((r["order_id"], r["message_sent_time"], r["user_type"], r["first_message_by"], r["next_message_time"], r["stage_so_far"]) for r in got.collect()),
        key=lambda x: (x[0], x[1] is not None, x[1] or dt.datetime.min, x[2]),
    )
    assert out == [
        (1, None, "Customer", "Customer", t("2023-01-01 23:59:00"), None),
        (1, t("2023-01-01 23:59:00"), "Courier", "Customer", t("2023-01-02 00:01:00"), "A"),
        (1, t("2023-01-02 00:01:00"), "Courier", "Customer", t("2023-01-02 00:01:00"), "B"),
        (1, t("2023-01-02 00:01:00"), "Customer", "Customer", t("2023-01-05 09:00:00"), "B"),
        (1, t("2023-01-05 09:00:00"), "Customer", "Customer", None, "B"),
        (2, t("2023-01-01 10:00:00"), "Courier", "Courier", None, None),
    ]


def test_transitions_cross_buckets_and_skip_null_stages(spark):
    rows = [
        (1, "2023-01-01 10:00:00", 10, "A"),
        (1, "2023-01-01 11:00:00", 10, None),
        (1, "2023-01-03 10:00:00", 20, "B"),
        (1, "2023-01-03 11:00:00", 20, "B"),
        (1, "2023-01-04 10:00:00", 20, "a"),
        (2, "2023-01-01 10:00:00", 20, "B"),
    ]
    got = sorted(tuple(r) for r in stage_transitions(messages(spark, rows)).collect())
    assert got == [("A", "B"), ("B", "a")]


def test_sessions_split_on_gaps_not_on_equal_times(spark):
    rows = [
        (1, "2023-01-01 23:50:00", 10, "A"),
        (1, "2023-01-02 00:10:00", 20, "A"),
        (1, "2023-01-02 00:10:00", 20, "A"),
        (1, "2023-01-02 00:40:01", 10, "A"),
        (1, None, 10, "A"),
        (2, "2023-01-02 00:00:00", 10, "A"),
        (2, "2023-01-02 00:30:00", 10, "A"),
    ]
    got = sorted(tuple(r) for r in gap_sessions(messages(spark, rows)).collect())
    assert got == [
        (1, 1, t("2023-01-01 23:50:00"), t("2023-01-02 00:10:00"), 3),
        (1, 2, t("2023-01-02 00:40:01"), t("2023-01-02 00:40:01"), 1),
        (2, 1, t("2023-01-02 00:00:00"), t("2023-01-02 00:30:00"), 2),
    ]


def test_messages_are_shuffled_once(spark):
    """With broadcasts of tables off, one exchange takes messages as they are; others take sums of buckets."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for columns in (message_window_columns, stage_transitions):
            plan = columns(messages(spark, [(1, "2023-01-01T10:00:00", 10, "A")]))._jdf.queryExecution().executedPlan().toString()
            lines = [line.lstrip(" :+-").split(" ")[0].split("(")[0] for line in plan.splitlines()]
            below = [next(op for op in lines[i + 1 :] if op != "Project") for i, op in enumerate(lines) if op == "Exchange"]
            assert below.count("BroadcastHashJoin") == 1 and set(below) <= {"BroadcastHashJoin", "SortAggregate", "HashAggregate", "Window"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
