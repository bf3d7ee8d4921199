"""Service level jobs over the source tables: open chats and reply times per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import service
from orderlake.plans.activity import CONVERSATION_SESSIONS_SQL
from orderlake.sources.files import CHAT_MESSAGES, DELIVERY_ORDERS, read_source


def peak_open_chats_job(spark: SparkSession, source_dir: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """The most chats open at the same moment, per city and day, to plan staffing by."""
    return service.peak_open_chats(read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES), gap_seconds)


def courier_response_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long customers wait for a courier's reply, by city and hour of day."""
    return service.courier_response_times(read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES))


# Reference SQL for DuckDB over the source tables: open sessions are counted anew at every start.
PEAK_OPEN_CHATS_SQL = f"""
WITH c AS (SELECT DISTINCT order_id, city_code FROM delivery_orders WHERE order_id IS NOT NULL),
s AS (SELECT c.city_code, s.session_start AS a, s.session_end AS b,
             unnest(generate_series(date_trunc('day', s.session_start), date_trunc('day', s.session_end), INTERVAL 1 DAY)) AS day
      FROM ({CONVERSATION_SESSIONS_SQL}) s JOIN c USING (order_id)),
p AS (SELECT DISTINCT city_code, day, greatest(a, day) AS at FROM s),
n AS (SELECT p.city_code, p.day, p.at, count(*) AS open FROM p JOIN s
      ON s.city_code IS NOT DISTINCT FROM p.city_code AND s.day = p.day AND s.a <= p.at AND p.at <= s.b GROUP BY ALL),
t AS (SELECT city_code, day, count(*) AS sessions FROM s GROUP BY ALL)
SELECT t.city_code, CAST(t.day AS DATE) AS chat_day, t.sessions, max(n.open) AS peak_open, arg_min(n.at, (-n.open, n.at)) AS peak_at
FROM t JOIN n ON t.city_code IS NOT DISTINCT FROM n.city_code AND t.day = n.day GROUP BY t.city_code, t.day, t.sessions
"""

COURIER_RESPONSE_TIMES_SQL = """
WITH m AS (SELECT order_id, message_sent_time AS t, CASE WHEN from_id = courier_id THEN 1 ELSE 0 END AS courier FROM chat_messages
           WHERE order_id IS NOT NULL AND message_sent_time IS NOT NULL AND (from_id = courier_id OR from_id = customer_id)),
g AS (SELECT *, coalesce(sum(courier) OVER (PARTITION BY order_id ORDER BY t, courier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM m),
r AS (SELECT order_id, min(t) FILTER (courier = 0) AS a, min(t) FILTER (courier = 1) AS b FROM g GROUP BY order_id, run),
c AS (SELECT DISTINCT order_id, city_code FROM delivery_orders)
SELECT city_code, CAST(hour(a) AS INTEGER) AS hour_of_day, count(*) AS replies,
       quantile_disc(date_diff('second', a, b), 0.5) AS p50_reply_seconds,
       quantile_disc(date_diff('second', a, b), 0.9) AS p90_reply_seconds
FROM r JOIN c USING (order_id) WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1, 2
"""
