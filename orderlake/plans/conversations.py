"""Gold conversation jobs: build the per-order chat summary from the source tables.

Each job takes a session and the folder of source tables, writes its lake table and returns
the stored rows. The SQL constants state the same results for DuckDB over the source tables
(registered as views under their names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.conversations import STAGE_FINAL, STAGE_OPENING, conversation_summary
from orderlake.sinks.lake import is_built_from, replace_table
from orderlake.sources.files import CHAT_MESSAGES, DELIVERY_ORDERS, read_source

GOLD_TABLE = "gold.customer_courier_conversations"
GOLD_AS_WRITTEN_TABLE = "gold.customer_courier_conversations_as_written"
GOLD_WITH_ORPHANS_TABLE = "gold.customer_courier_conversations_with_orphans"
PARTITION_COLUMN = "p_creation_date"


def build_gold(
    orders: DataFrame, messages: DataFrame, table: str = GOLD_TABLE, stage: str = STAGE_FINAL, built_from: str | None = None
) -> DataFrame:
    """Compute the summary and replace ``table`` as a whole, partitioned by order day."""
    gold = conversation_summary(orders, messages, stage=stage)
    return replace_table(gold, table, partition_by=PARTITION_COLUMN, built_from=built_from)


def conversation_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One gold row per order: roles' first times and counts, span, opener, second message,
    final stage and first response delay. Replaces the gold table."""
    orders = read_source(spark, source_dir, DELIVERY_ORDERS)
    messages = read_source(spark, source_dir, CHAT_MESSAGES)
    return build_gold(orders, messages, built_from=source_dir)


def stored_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold table as it is stored; built first if there is none from these sources."""
    if not is_built_from(spark, GOLD_TABLE, source_dir):
        conversation_summary_job(spark, source_dir)
    return spark.read.table(GOLD_TABLE)


def conversation_summary_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold summary with the stage taken at the chat's opening instant: what a running
    window frame (ending at the current row) read at the first message yields."""
    orders = read_source(spark, source_dir, DELIVERY_ORDERS)
    messages = read_source(spark, source_dir, CHAT_MESSAGES)
    return build_gold(orders, messages, GOLD_AS_WRITTEN_TABLE, STAGE_OPENING)


def conversation_summary_with_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold summary plus one row per unknown order id and one for messages without an order,
    so that no message is lost."""
    orders = read_source(spark, source_dir, DELIVERY_ORDERS)
    messages = read_source(spark, source_dir, CHAT_MESSAGES)
    gold = conversation_summary(orders, messages, include_orphans=True)
    return replace_table(gold, GOLD_WITH_ORPHANS_TABLE, partition_by=PARTITION_COLUMN)


# Reference SQL for DuckDB: messages numbered in sequence with a window, then aggregated.
_SEQUENCED_MESSAGES_SQL = """
m AS (
  SELECT *,
         CASE WHEN from_id = courier_id THEN 'Courier'
              WHEN from_id = customer_id THEN 'Customer'
              ELSE 'Unidentified user type' END AS user_type
  FROM chat_messages
),
s AS (
  SELECT *,
         row_number() OVER w AS pos,
         first_value(message_sent_time) OVER w AS first_time
  FROM m
  WINDOW w AS (PARTITION BY order_id ORDER BY message_sent_time ASC NULLS FIRST, user_type ASC NULLS FIRST,
               order_stage ASC NULLS FIRST, from_id ASC NULLS FIRST, to_id ASC NULLS FIRST,
               sender_app_type ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
g AS (
  SELECT order_id,
         min(message_sent_time) FILTER (WHERE user_type = 'Courier') AS first_courier_message,
         min(message_sent_time) FILTER (WHERE user_type = 'Customer') AS first_customer_message,
         count(*) FILTER (WHERE user_type = 'Courier') AS num_messages_courier,
         count(*) FILTER (WHERE user_type = 'Customer') AS num_messages_customer,
         min(message_sent_time) AS conversation_started_at,
         max(message_sent_time) AS last_message_time,
         max(user_type) FILTER (WHERE pos = 1) AS first_message_by,
         max(message_sent_time) FILTER (WHERE pos = 2) AS second_message_sent_at,
         {stage} AS last_message_order_stage
  FROM s
  GROUP BY order_id
)"""

_FINAL_STAGE = "arg_max(order_stage, pos) FILTER (WHERE order_stage IS NOT NULL)"
_OPENING_STAGE = (
    "arg_max(order_stage, pos) FILTER (WHERE order_stage IS NOT NULL "
    "AND message_sent_time IS NOT DISTINCT FROM first_time)"
)

_GOLD_SELECT = """
SELECT o.order_id, o.city_code, g.first_courier_message, g.first_customer_message,
       g.num_messages_courier, g.num_messages_customer, g.conversation_started_at,
       g.last_message_time, g.first_message_by, g.second_message_sent_at,
       g.last_message_order_stage,
       date_diff('second', g.conversation_started_at, g.second_message_sent_at)
         AS first_response_time_delay_seconds,
       o.creation_time AS order_created_at,
       CAST(o.creation_time AS DATE) AS p_creation_date
FROM delivery_orders o LEFT JOIN g ON o.order_id = g.order_id
"""

CONVERSATION_SUMMARY_SQL = "WITH " + _SEQUENCED_MESSAGES_SQL.format(stage=_FINAL_STAGE) + _GOLD_SELECT

CONVERSATION_SUMMARY_AS_WRITTEN_SQL = "WITH " + _SEQUENCED_MESSAGES_SQL.format(stage=_OPENING_STAGE) + _GOLD_SELECT

CONVERSATION_SUMMARY_WITH_ORPHANS_SQL = (
    "WITH "
    + _SEQUENCED_MESSAGES_SQL.format(stage=_FINAL_STAGE)
    + _GOLD_SELECT
    + """
UNION ALL
SELECT g.order_id, NULL, g.first_courier_message, g.first_customer_message,
       g.num_messages_courier, g.num_messages_customer, g.conversation_started_at,
       g.last_message_time, g.first_message_by, g.second_message_sent_at,
       g.last_message_order_stage,
       date_diff('second', g.conversation_started_at, g.second_message_sent_at),
       NULL, NULL
FROM g
WHERE g.order_id IS NULL
   OR g.order_id NOT IN (SELECT order_id FROM delivery_orders WHERE order_id IS NOT NULL)
"""
)
