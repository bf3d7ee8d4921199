"""Conversation summary: one gold row per order describing its customer-courier chat.

A conversation is every message sharing an ``order_id``. Messages are put in *sequence*: by
``message_sent_time`` ascending with NULL first, ties broken by role, ``order_stage``,
``from_id``, ``to_id`` and ``sender_app_type`` (NULLs first), plus any extra tie-breakers the
caller names. The sequence makes every column deterministic even when times tie.

Scale design. Every column except ``second_message_sent_at`` is a decomposable aggregate
(``min``/``max`` over a struct whose leading fields are the sequence key), so Spark computes it
with partial aggregation: a chat holding a large share of all messages is pre-reduced inside
each map task and never lands whole in one task. The time of the second message comes
from the first two rows of each order by time: Spark keeps two rows per order in each map task
before the shuffle, so a hot chat needs no special care there either. Both parts are partitioned by
order, and so is the join with the orders: the summary is not shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.roles import COURIER, CUSTOMER, sender_role
from orderlake.functions.timeparts import calendar_day, epoch_micros, whole_seconds_between

# Column order of the gold table; the partition column comes last.
GOLD_COLUMNS = [
    "order_id",
    "city_code",
    "first_courier_message",
    "first_customer_message",
    "num_messages_courier",
    "num_messages_customer",
    "conversation_started_at",
    "last_message_time",
    "first_message_by",
    "second_message_sent_at",
    "last_message_order_stage",
    "first_response_time_delay_seconds",
    "order_created_at",
    "p_creation_date",
]

# The ten columns that are NULL for an order without messages.
MESSAGE_SUMMARY_COLUMNS = GOLD_COLUMNS[2:12]

# Tie-breakers applied after the send time, in this order.
DEFAULT_TIE_BREAKERS = ("user_type", "order_stage", "from_id", "to_id", "sender_app_type")

# Stage rules: the last non-NULL stage of the whole chat, or the stage at the opening instant.
STAGE_FINAL = "final"
STAGE_OPENING = "opening"


def classify_senders(messages: DataFrame) -> DataFrame:
    """Add ``user_type``: 'Courier', 'Customer' or 'Unidentified user type', decided by ids."""
    return messages.withColumn("user_type", sender_role())


def _nulls_first(names: Sequence[str]) -> list[Column]:
    """Struct fields that sort ascending with NULLs first: a presence flag, then the value."""
    fields: list[Column] = []
    for i, name in enumerate(names):
        fields.append(F.col(name).isNotNull().alias(f"p{i}"))
        fields.append(F.col(name).alias(f"v{i}"))
    return fields


def sequence_key(time_col: str = "message_sent_time", tie_breakers: Sequence[str] = DEFAULT_TIE_BREAKERS) -> Column:
    """Struct that orders messages in sequence: time ascending NULL first, then the tie-breakers."""
    return F.struct(*_nulls_first([time_col, *tie_breakers]))


def _opening_key(time_col: str, tie_breakers: Sequence[str]) -> Column:
    """Struct whose maximum is the last message with a stage at the chat's opening instant.

    Leading fields rank the opening instant highest (the NULL-time group when there is one,
    else the earliest time), then prefer messages with a stage, then take the last of them in
    sequence order.
    """
    ts = F.col(time_col)
    return F.struct(
        ts.isNull().alias("a0"),
        (-epoch_micros(ts)).alias("a1"),
        F.col("order_stage").isNotNull().alias("a2"),
        *_nulls_first(tie_breakers),
        F.col("order_stage").alias("stage"),
    )


def summarize_messages(
    messages: DataFrame,
    key: str = "order_id",
    stage: str = STAGE_FINAL,
    tie_breakers: Sequence[str] = DEFAULT_TIE_BREAKERS,
    time_col: str = "message_sent_time",
    null_keys: bool = True,
) -> DataFrame:
    """One row per distinct ``key`` value (NULL included) with the ten message columns.

    ``messages`` must have ``user_type`` (see :func:`classify_senders`). Repeated rows count as
    separate messages. ``stage`` selects the stage rule: ``"final"`` gives the last non-NULL
    stage in sequence, ``"opening"`` the last non-NULL stage among the messages at the first
    message's instant. ``null_keys=False`` promises that ``key`` is never NULL, which spares a
    shuffle of the summary.
    """
    if stage not in (STAGE_FINAL, STAGE_OPENING):
        raise ValueError(f"stage must be {STAGE_FINAL!r} or {STAGE_OPENING!r}, got {stage!r}")
    ts = F.col(time_col)
    role = F.col("user_type")
    seq = sequence_key(time_col, tie_breakers)
    if stage == STAGE_FINAL:
        stage_value = F.max(
            F.when(F.col("order_stage").isNotNull(), F.struct(seq.alias("k"), F.col("order_stage").alias("stage")))
        )["stage"]
    else:
        stage_value = F.max(_opening_key(time_col, tie_breakers))["stage"]

    first_pass = messages.groupBy(key).agg(
        F.min(F.when(role == COURIER, ts)).alias("first_courier_message"),
        F.min(F.when(role == CUSTOMER, ts)).alias("first_customer_message"),
        F.count_if(role == COURIER).alias("num_messages_courier"),
        F.count_if(role == CUSTOMER).alias("num_messages_customer"),
        F.min(ts).alias("conversation_started_at"),
        F.max(ts).alias("last_message_time"),
        F.min(F.struct(seq.alias("k"), role.alias("role")))["role"].alias("first_message_by"),
        stage_value.alias("last_message_order_stage"),
    )

    by_time = Window.partitionBy("_k").orderBy(F.col("_ts").asc_nulls_first())
    second = (
        messages.select(F.col(key).alias("_k"), ts.alias("_ts"))
        .withColumn("_place", F.row_number().over(by_time))
        .where("_place <= 2")
        .groupBy("_k")
        .agg(F.max(F.when(F.col("_place") == 2, F.col("_ts"))).alias("_second"))
    )
    same = first_pass[key].eqNullSafe(second["_k"]) if null_keys else first_pass[key] == second["_k"]
    joined = first_pass.join(second, same, "left")
    return joined.select(
        first_pass[key].alias(key),
        "first_courier_message",
        "first_customer_message",
        "num_messages_courier",
        "num_messages_customer",
        "conversation_started_at",
        "last_message_time",
        "first_message_by",
        F.col("_second").alias("second_message_sent_at"),
        "last_message_order_stage",
        whole_seconds_between(F.col("conversation_started_at"), F.col("_second")).alias("first_response_time_delay_seconds"),
    )


def conversation_summary(
    orders: DataFrame,
    messages: DataFrame,
    stage: str = STAGE_FINAL,
    tie_breakers: Sequence[str] = DEFAULT_TIE_BREAKERS,
    include_orphans: bool = False,
) -> DataFrame:
    """The gold table: one row per ``orders`` row (repeated rows included), in gold column order.

    ``orders`` needs ``order_id``, ``city_code`` and ``creation_time``; ``messages`` needs the
    chat message columns. Messages of unknown or NULL orders are ignored unless
    ``include_orphans`` is set, which adds one row per unknown order id and one for NULL ids,
    with the order columns NULL.
    """
    classified = classify_senders(messages) if "user_type" not in messages.columns else messages
    if not include_orphans:
        classified = classified.where(F.col("order_id").isNotNull())
    summary = summarize_messages(classified, "order_id", stage, tie_breakers, null_keys=include_orphans)

    order_rows = orders.select(
        "order_id", "city_code", F.col("creation_time").alias("order_created_at")
    ).withColumn("p_creation_date", calendar_day("order_created_at"))
    # NULL ids match nothing, so orders and messages without an id stay rows of their own.
    gold = order_rows.join(summary, "order_id", "full" if include_orphans else "left")
    return gold.select(*GOLD_COLUMNS)
