"""Chat activity jobs over the message table (and, for gold-based reports, the orders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import activity, gold_reports, sequence, sketches
from orderlake.operators.conversations import conversation_summary
from orderlake.operators.graph import chat_edges, connected_components
from orderlake.plans.conversations import CONVERSATION_SUMMARY_SQL
from orderlake.sources.files import CHAT_MESSAGES, DELIVERY_ORDERS, read_source


def _messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, CHAT_MESSAGES)


def _gold(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversation_summary(read_source(spark, source_dir, DELIVERY_ORDERS), _messages(spark, source_dir))


def classify_message_senders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message with its id-derived sender role."""
    return activity.classified_senders(_messages(spark, source_dir))


def message_window_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per message: the chat opener's role, the next message's time and the stage so far."""
    return sequence.message_window_columns(_messages(spark, source_dir))


def self_addressed_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages sent to their own sender."""
    return activity.self_addressed_messages(_messages(spark, source_dir))


def sender_role_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per app name and id-derived role."""
    return activity.sender_role_mismatch(_messages(spark, source_dir))


def conversation_length_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many chats have each number of messages."""
    return activity.conversation_length_histogram(_messages(spark, source_dir))


def hourly_message_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages per hour of day and sender role."""
    return activity.hourly_message_volume_by_role(_messages(spark, source_dir))


def courier_daily_workload_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per courier and day: messages, messages sent, orders chatted on."""
    return activity.courier_daily_workload(_messages(spark, source_dir))


def top_couriers_monthly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten couriers with most messages sent, per month."""
    return activity.top_couriers_by_messages_monthly(_messages(spark, source_dir))


def customer_contact_frequency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer and month: orders with a chat and messages written."""
    return activity.customer_contact_frequency(_messages(spark, source_dir))


def customer_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who chat again in later months."""
    return activity.customer_retention_by_cohort(_messages(spark, source_dir))


def conversations_crossing_midnight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chats whose messages fall on more than one day."""
    return activity.conversations_crossing_midnight(_messages(spark, source_dir))


def courier_reassignments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chats that involved more than one courier."""
    return activity.courier_reassignments(_messages(spark, source_dir))


def order_stage_vocabulary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored stage values with counts, normalised form and length."""
    return activity.order_stage_vocabulary(_messages(spark, source_dir))


def stage_transition_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often chats move from one stage to another between consecutive messages."""
    transitions = sequence.stage_transitions(_messages(spark, source_dir))
    return transitions.groupBy("from_stage", "to_stage").agg(F.count(F.lit(1)).alias("transitions"))


def conversation_sessions_job(spark: SparkSession, source_dir: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Chats split into sessions separated by silences longer than 30 minutes."""
    return sequence.gap_sessions(_messages(spark, source_dir), gap_seconds)


def courier_customer_components_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users linked through chats, labelled with the smallest id of their component."""
    return connected_components(chat_edges(_messages(spark, source_dir)))


def time_to_first_courier_reply_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds from the customer's first message to the courier's first reply."""
    return gold_reports.time_to_first_courier_reply(_messages(spark, source_dir))


def approx_distinct_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct chatting customers per month."""
    return sketches.approx_distinct_customers_by_month(_messages(spark, source_dir))


def approx_distinct_couriers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct couriers with chat activity per day."""
    return sketches.approx_distinct_couriers_by_day(_messages(spark, source_dir))


def approx_heavy_hitter_orders_job(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Chats holding at least 1% of all messages, found in bounded memory."""
    return sketches.heavy_hitters(_messages(spark, source_dir), "order_id", share)


def final_stage_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per city and final chat stage."""
    return gold_reports.final_stage_distribution_by_city(_gold(spark, source_dir))


def daily_city_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily chat indicators per city."""
    return gold_reports.daily_city_conversation_kpis(_gold(spark, source_dir))


def response_delay_percentiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th percentile and maximum first delay per city."""
    return gold_reports.response_delay_percentiles_by_city(_gold(spark, source_dir))


def approx_delay_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile first delay per city."""
    return gold_reports.approx_delay_quantiles_by_city(_gold(spark, source_dir))


def first_sender_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chats per city by who opened them."""
    return gold_reports.first_sender_share_by_city(_gold(spark, source_dir))


def unanswered_conversations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chats where the customer, the courier or both never wrote."""
    return gold_reports.unanswered_conversations(_gold(spark, source_dir))


# Reference SQL for DuckDB over the source tables, one statement per job above.
_ROLE = (
    "CASE WHEN from_id = courier_id THEN 'Courier' WHEN from_id = customer_id THEN 'Customer' "
    "ELSE 'Unidentified user type' END"
)
_SEQUENCE = (
    "message_sent_time ASC NULLS FIRST, user_type ASC NULLS FIRST, order_stage ASC NULLS FIRST, "
    "from_id ASC NULLS FIRST, to_id ASC NULLS FIRST, sender_app_type ASC NULLS FIRST"
)

CLASSIFIED_SENDERS_SQL = f"""
SELECT order_id, from_id, customer_id, courier_id, message_sent_time, {_ROLE} AS user_type
FROM chat_messages
"""

MESSAGE_WINDOW_COLUMNS_SQL = f"""
WITH m AS (SELECT *, {_ROLE} AS user_type FROM chat_messages WHERE order_id IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_SEQUENCE}) AS pos FROM m)
SELECT order_id, message_sent_time, order_stage, user_type,
       first_value(user_type) OVER (PARTITION BY order_id ORDER BY pos) AS first_message_by,
       lead(message_sent_time) OVER (PARTITION BY order_id ORDER BY pos) AS next_message_time,
       arg_max(order_stage, pos) FILTER (WHERE order_stage IS NOT NULL) OVER (
         PARTITION BY order_id ORDER BY message_sent_time ASC NULLS FIRST
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stage_so_far
FROM s
"""

SELF_ADDRESSED_MESSAGES_SQL = """
SELECT order_id, from_id, sender_app_type, message_sent_time FROM chat_messages WHERE from_id = to_id
"""

SENDER_ROLE_MISMATCH_SQL = f"""
SELECT sender_app_type, {_ROLE} AS user_type, count(*) AS message_count FROM chat_messages GROUP BY 1, 2
"""

CONVERSATION_LENGTH_HISTOGRAM_SQL = """
SELECT message_count, count(*) AS conversations
FROM (SELECT order_id, count(*) AS message_count FROM chat_messages WHERE order_id IS NOT NULL GROUP BY 1)
GROUP BY 1
"""

HOURLY_MESSAGE_VOLUME_SQL = f"""
SELECT CAST(hour(message_sent_time) AS INTEGER) AS hour_of_day, {_ROLE} AS user_type, count(*) AS messages
FROM chat_messages WHERE message_sent_time IS NOT NULL GROUP BY 1, 2
"""

COURIER_DAILY_WORKLOAD_SQL = """
SELECT courier_id, CAST(message_sent_time AS DATE) AS message_day, count(*) AS messages,
       count(*) FILTER (WHERE from_id = courier_id) AS courier_sent, count(DISTINCT order_id) AS orders
FROM chat_messages WHERE courier_id IS NOT NULL AND message_sent_time IS NOT NULL GROUP BY 1, 2
"""

TOP_COURIERS_MONTHLY_SQL = """
SELECT month_start, CAST(rank AS INTEGER) AS rank, courier_id, messages_sent FROM (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY messages_sent DESC, courier_id ASC) AS rank
  FROM (SELECT CAST(date_trunc('month', message_sent_time) AS DATE) AS month_start, courier_id, count(*) AS messages_sent
        FROM chat_messages WHERE message_sent_time IS NOT NULL AND from_id = courier_id GROUP BY 1, 2))
WHERE rank <= 10
"""

CUSTOMER_CONTACT_FREQUENCY_SQL = f"""
SELECT customer_id, CAST(date_trunc('month', message_sent_time) AS DATE) AS month_start,
       count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE {_ROLE} = 'Customer') AS customer_messages
FROM chat_messages WHERE message_sent_time IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', message_sent_time) AS DATE) AS month FROM chat_messages
           WHERE customer_id IS NOT NULL AND message_sent_time IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

CONVERSATIONS_CROSSING_MIDNIGHT_SQL = """
SELECT order_id, min(CAST(message_sent_time AS DATE)) AS first_day, max(CAST(message_sent_time AS DATE)) AS last_day,
       count(DISTINCT CAST(message_sent_time AS DATE)) AS days_with_messages
FROM chat_messages WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT CAST(message_sent_time AS DATE)) > 1
"""

COURIER_REASSIGNMENTS_SQL = """
SELECT order_id, count(DISTINCT courier_id) AS courier_count, list_sort(list(DISTINCT courier_id)) AS couriers
FROM chat_messages WHERE order_id IS NOT NULL AND courier_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT courier_id) > 1
"""

ORDER_STAGE_VOCABULARY_SQL = r"""
SELECT order_stage, count(*) AS messages,
       upper(regexp_replace(order_stage, '^\s+|\s+$', '', 'g')) AS normalized,
       CAST(length(order_stage) AS INTEGER) AS length
FROM chat_messages GROUP BY 1
"""

STAGE_TRANSITION_COUNTS_SQL = f"""
WITH m AS (SELECT *, {_ROLE} AS user_type FROM chat_messages WHERE order_id IS NOT NULL AND order_stage IS NOT NULL),
p AS (SELECT lag(order_stage) OVER (PARTITION BY order_id ORDER BY {_SEQUENCE}) AS from_stage, order_stage AS to_stage FROM m)
SELECT from_stage, to_stage, count(*) AS transitions FROM p
WHERE from_stage IS NOT NULL AND from_stage <> to_stage GROUP BY 1, 2
"""

CONVERSATION_SESSIONS_SQL = """
WITH m AS (SELECT order_id, message_sent_time FROM chat_messages WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL),
l AS (SELECT *, lag(message_sent_time) OVER (PARTITION BY order_id ORDER BY message_sent_time) AS prev FROM m),
f AS (SELECT *, CASE WHEN prev IS NULL OR message_sent_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start FROM l),
n AS (SELECT *, sum(start) OVER (PARTITION BY order_id ORDER BY message_sent_time, start DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT order_id, CAST(session_no AS INTEGER) AS session_no, min(message_sent_time) AS session_start,
       max(message_sent_time) AS session_end, count(*) AS messages
FROM n GROUP BY 1, 2
"""

TIME_TO_FIRST_COURIER_REPLY_SQL = f"""
WITH m AS (SELECT order_id, message_sent_time, {_ROLE} AS user_type FROM chat_messages
           WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL),
c AS (SELECT order_id, min(message_sent_time) AS first_customer_message FROM m WHERE user_type = 'Customer' GROUP BY 1)
SELECT c.order_id, c.first_customer_message,
       (SELECT min(m.message_sent_time) FROM m WHERE m.order_id = c.order_id AND m.user_type = 'Courier'
          AND m.message_sent_time >= c.first_customer_message) AS first_courier_reply,
       date_diff('second', c.first_customer_message,
         (SELECT min(m.message_sent_time) FROM m WHERE m.order_id = c.order_id AND m.user_type = 'Courier'
            AND m.message_sent_time >= c.first_customer_message)) AS reply_seconds
FROM c
"""


def _over_gold(select: str) -> str:
    return f"WITH gold AS ({CONVERSATION_SUMMARY_SQL}) {select}"


FINAL_STAGE_DISTRIBUTION_SQL = _over_gold(
    "SELECT city_code, last_message_order_stage, count(*) AS orders FROM gold GROUP BY 1, 2"
)

DAILY_CITY_KPIS_SQL = _over_gold(
    """SELECT p_creation_date, city_code, count(*) AS orders, count(num_messages_courier) AS orders_with_chat,
       avg(first_response_time_delay_seconds) AS avg_first_response_delay_seconds,
       count(*) FILTER (WHERE first_message_by = 'Customer') AS customer_first_orders
FROM gold GROUP BY 1, 2"""
)

RESPONSE_DELAY_PERCENTILES_SQL = _over_gold(
    """SELECT city_code, any_value(n) AS conversations,
       min(d) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_delay_seconds,
       min(d) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90_delay_seconds,
       max(d) AS max_delay_seconds
FROM (SELECT city_code, first_response_time_delay_seconds AS d,
             row_number() OVER (PARTITION BY city_code ORDER BY first_response_time_delay_seconds) AS rn,
             count(*) OVER (PARTITION BY city_code) AS n
      FROM gold WHERE first_response_time_delay_seconds IS NOT NULL)
GROUP BY 1"""
)

FIRST_SENDER_SHARE_SQL = _over_gold(
    """SELECT city_code, count(*) AS conversations,
       count(*) FILTER (WHERE first_message_by = 'Customer') AS customer_first,
       count(*) FILTER (WHERE first_message_by = 'Courier') AS courier_first,
       count(*) FILTER (WHERE first_message_by = 'Unidentified user type') AS unidentified_first
FROM gold WHERE first_message_by IS NOT NULL GROUP BY 1"""
)

UNANSWERED_CONVERSATIONS_SQL = _over_gold(
    """SELECT order_id, city_code,
       CASE WHEN num_messages_courier = 0 AND num_messages_customer = 0 THEN 'Both'
            WHEN num_messages_courier = 0 THEN 'Courier' ELSE 'Customer' END AS silent_role,
       num_messages_courier + num_messages_customer AS messages
FROM gold WHERE num_messages_courier IS NOT NULL AND (num_messages_courier = 0 OR num_messages_customer = 0)"""
)
