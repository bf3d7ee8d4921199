"""Gold table operations: the daily refresh from bronze, day-range backfill, serving and audit.

Run the daily refresh from the command line::

    python -m orderlake.plans.gold --source-dir /data/source
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import bounded_string
from orderlake.functions.timeparts import on_days
from orderlake.operators.conversations import conversation_summary
from orderlake.operators.gold_reports import sample_rows
from orderlake.operators.versions import changed_rows
from orderlake.plans.conversations import (
    CONVERSATION_SUMMARY_SQL,
    GOLD_TABLE,
    PARTITION_COLUMN,
    build_gold,
    stored_gold,
)
from orderlake.plans.extract import (
    PARTITION_COLUMN as BRONZE_DAY,
    bronze_table_name,
    day_range_filter,
    with_partition_day,
)
from orderlake.session import checkpoint_root, stored
from orderlake.sinks.lake import (
    attach_table,
    check_schema,
    create_table_if_absent,
    ensure_database,
    replace_partitions,
    replace_table,
    table_location,
)
from orderlake.sources.files import BUILD_TARGETS, CHAT_MESSAGES, DELIVERY_ORDERS, MODEL_NODES, ORDER_DESCRIPTORS, read_source

PROGRESS_TABLE = "gold.backfill_progress"


@dataclass(frozen=True)
class ListedTable:
    """A source table to extract, and the date or timestamp column whose day partitions it in bronze."""

    schema: str
    table: str
    partition_column: str | None = None

    @property
    def bronze_table(self) -> str:
        return bronze_table_name(self.table, self.schema)


CHAT_TABLES = (ListedTable("public", DELIVERY_ORDERS, "creation_time"), ListedTable("public", CHAT_MESSAGES, "message_sent_time"))
DAILY_TABLES = (
    *CHAT_TABLES,
    ListedTable("metrics", ORDER_DESCRIPTORS, "p_creation_month"),
    ListedTable("config", BUILD_TARGETS),
    ListedTable("config", MODEL_NODES),
)


def checked_sources(spark: SparkSession, source_dir: str, tables: Sequence[ListedTable]) -> list[DataFrame]:
    """The listed tables, each with its partition day.

    Raises an error if one is unknown or listed twice, lacks its partition column or has one of another
    type, or has other columns than its bronze table; or if gold would lack one of its two tables.
    """
    names = [t.bronze_table for t in tables]
    if len(set(names)) < len(names):
        raise ValueError(f"a table is listed twice: {sorted(names)}")
    for needed in CHAT_TABLES:
        if needed.bronze_table not in names and not attach_table(spark, needed.bronze_table):
            raise ValueError(f"gold needs {needed.bronze_table}, which is neither listed nor stored")
    sources = []
    for listed in tables:
        try:
            source = read_source(spark, source_dir, listed.table)
        except AnalysisException as error:
            raise ValueError(f"cannot read source table {listed.table!r}") from error
        sources.append(with_partition_day(source, listed.partition_column))
        check_schema(sources[-1], listed.bronze_table, PARTITION_COLUMN if listed.partition_column else None)
    return sources


def refresh_listed_tables(spark: SparkSession, source_dir: str, tables: Sequence[ListedTable] = DAILY_TABLES) -> DataFrame:
    """Replace the bronze table of every listed source table, then rebuild gold, and report what was stored.

    The whole list is checked before anything is written, and gold is built only after every extract has
    succeeded; any error propagates. One row per table: its rows, and the number of days they fall on with
    the first and the last, NULL for tables without a partition column.
    """
    reports = []
    for listed, source in zip(tables, checked_sources(spark, source_dir, tables)):
        stored_rows = replace_table(source, listed.bronze_table, partition_by=PARTITION_COLUMN if listed.partition_column else None)
        day = F.col(PARTITION_COLUMN) if listed.partition_column else F.lit(None).cast("date")
        days = F.count_distinct(day) if listed.partition_column else F.lit(None).cast("long")
        reports.append(
            stored_rows.agg(F.count(F.lit(1)).alias("row_count"), days.alias("day_count"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
            .select(F.lit(listed.bronze_table).alias("bronze_table"), "*")
        )
    gold_from_bronze(spark, source_dir)
    return reduce(DataFrame.unionByName, reports)


def gold_from_bronze(spark: SparkSession, built_from: str | None = None) -> DataFrame:
    """Rebuild gold from the two bronze tables.

    Their day columns mean different days and are dropped; the join is on ``order_id`` only.
    """
    orders, messages = (spark.read.table(t.bronze_table).drop(BRONZE_DAY) for t in CHAT_TABLES)
    return build_gold(orders, messages, built_from=built_from)


def daily_conversation_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract orders and messages to bronze, then rebuild gold from the two bronze tables."""
    refresh_listed_tables(spark, source_dir, CHAT_TABLES)
    return spark.read.table(GOLD_TABLE)


def refresh_touched_orders(orders: DataFrame, messages: DataFrame, watermark: dt.datetime, table: str = GOLD_TABLE) -> DataFrame:
    """Bring the stored gold table up to date for orders touched since ``watermark``; return their rows.

    ``orders`` and ``messages`` are the full tables. An order is touched if a row of it, or a message, has
    no time or one from the watermark on; it is then summarised from its whole chat. Order rows without an
    id are judged one by one. Only partitions with rows of touched orders are replaced, and the other rows
    in them are kept, so gold equals a full rebuild if it was right up to the watermark.
    """
    spark = orders.sparkSession
    since = F.lit(str(watermark)).cast("timestamp_ntz")
    late = lambda time: F.col(time).isNull() | (F.col(time) >= since)
    ids = orders.where(late("creation_time")).select("order_id").unionByName(messages.where(late("message_sent_time")).select("order_id"))
    touched = stored(ids.dropna().distinct())

    def split(rows: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
        """Rows of touched orders, and the others."""
        nameless = F.col("order_id").isNull()
        return (
            rows.join(touched, "order_id", "left_semi").unionByName(rows.where(nameless & late(time))),
            rows.join(touched, "order_id", "left_anti").where(~(nameless & late(time))),
        )

    fresh = stored(conversation_summary(split(orders, "creation_time")[0], messages.join(touched, "order_id", "left_semi")))
    gold = spark.read.table(table).select(*fresh.columns)
    stale, kept = split(gold, "order_created_at")
    days = [r[0] for r in fresh.select(PARTITION_COLUMN).unionByName(stale.select(PARTITION_COLUMN)).distinct().collect()]
    replace_partitions(kept.where(on_days(PARTITION_COLUMN, days)).unionByName(fresh), table, PARTITION_COLUMN, values=days)
    return fresh


def changes_since(spark: SparkSession, version: str, table: str = GOLD_TABLE) -> DataFrame:
    """Rows that ``table`` gained or lost since ``version``, so that copies elsewhere can follow.

    ``version`` is what :func:`orderlake.sinks.lake.current_version` gave before the table was replaced.
    """
    return changed_rows(spark.read.table(version), spark.read.table(table))


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def committed_days(spark: SparkSession, run_name: str) -> set[dt.date]:
    """Days committed by the backfill ``run_name`` since it last ran to its end."""
    if not attach_table(spark, PROGRESS_TABLE):
        return set()
    spark.catalog.refreshTable(PROGRESS_TABLE)
    rows = spark.read.table(PROGRESS_TABLE).where(F.col("run_name") == run_name).select("day", "committed_at").collect()
    finished = max((at for day, at in rows if day is None), default=dt.datetime.min)
    return {day for day, at in rows if day is not None and at > finished}


def _record_day(spark: SparkSession, run_name: str, day: dt.date | None) -> None:
    """Note that a day is done, or with no day that the whole run is."""
    row = spark.createDataFrame([(run_name, day, dt.datetime.now())], "run_name string, day date, committed_at timestamp_ntz")
    ensure_database(spark, PROGRESS_TABLE.split(".")[0])
    row.write.mode("append").option("path", table_location(spark, PROGRESS_TABLE)).saveAsTable(PROGRESS_TABLE)


def gold_backfill(
    spark: SparkSession,
    orders: DataFrame,
    messages: DataFrame,
    start_day,
    end_day,
    run_name: str | None = None,
    table: str = GOLD_TABLE,
) -> DataFrame:
    """Rebuild the gold partitions of order days ``start_day``..``end_day``, one day at a time.

    Orders created in the range are summarised once from all their messages, whatever day
    they were sent, and the result is written to the checkpoint folder; each day's partition
    is then replaced from it and the day recorded in a progress table. A restart after a stop with
    the same ``run_name`` skips recorded days; a run after a finished one starts anew. Partitions outside the range keep their rows.
    """
    start, end = _as_date(start_day), _as_date(end_day)
    run_name = run_name or f"{table}:{start}:{end}"
    done = committed_days(spark, run_name)
    pending = [d for d in _days(start, end) if d not in done]
    if pending:
        checkpoint_root(spark)
        in_range = orders.where(day_range_filter("creation_time", pending[0], pending[-1]))
        chats = messages.join(in_range.select("order_id").where(F.col("order_id").isNotNull()).distinct(), "order_id", "left_semi")
        summary = conversation_summary(in_range, chats).checkpoint()
        for day in pending:
            replace_partitions(summary.where(F.col(PARTITION_COLUMN) == F.lit(day)), table, PARTITION_COLUMN, values=[day])
            _record_day(spark, run_name, day)
    _record_day(spark, run_name, None)
    spark.catalog.refreshTable(table)
    return spark.read.table(table).where(F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end)))


# Day range rebuilt when the backfill job runs without arguments: the first week of 2023.
DEFAULT_BACKFILL = (dt.date(2023, 1, 1), dt.date(2023, 1, 7))


def gold_backfill_job(spark: SparkSession, source_dir: str, start_day=DEFAULT_BACKFILL[0], end_day=DEFAULT_BACKFILL[1]) -> DataFrame:
    """Backfill gold for a range of order days from the source tables."""
    return gold_backfill(
        spark, read_source(spark, source_dir, DELIVERY_ORDERS), read_source(spark, source_dir, CHAT_MESSAGES), start_day, end_day,
        run_name=f"{source_dir}:{_as_date(start_day)}:{_as_date(end_day)}",
    )


def gold_rows_for_days(spark: SparkSession, start_day, end_day, table: str = GOLD_TABLE) -> DataFrame:
    """Stored gold rows of orders created ``start_day``..``end_day``; only those partitions are read."""
    start, end = _as_date(start_day), _as_date(end_day)
    return spark.read.table(table).where(F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end)))


def gold_rows_for_days_job(spark: SparkSession, source_dir: str, start_day=DEFAULT_BACKFILL[0], end_day=DEFAULT_BACKFILL[1]) -> DataFrame:
    """Serve the stored gold rows of a range of order days."""
    stored_gold(spark, source_dir)
    return gold_rows_for_days(spark, start_day, end_day)


# An analyst query over gold: chats, openers and delays per city and month of order creation.
CITY_MONTH_SQL = """
SELECT city_code,
       trunc(p_creation_date, 'MM') AS month_start,
       count(*) AS orders,
       count(num_messages_courier) AS orders_with_chat,
       avg(first_response_time_delay_seconds) AS avg_first_response_delay_seconds,
       sum(CASE WHEN first_message_by = 'Customer' THEN 1 ELSE 0 END) AS customer_opened
FROM {gold}
WHERE p_creation_date >= :since
GROUP BY city_code, trunc(p_creation_date, 'MM')
"""


def query_gold_sql(spark: SparkSession, sql_text: str, args: dict | None = None, table: str = GOLD_TABLE) -> DataFrame:
    """Run analyst SQL over the stored gold table, named ``{gold}`` in the text, with named
    parameters bound by Spark (never pasted into the text)."""
    return spark.sql(sql_text.format(gold=table), args=args or {})


def query_gold_sql_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the city-and-month analyst query over the stored gold table, from 2022-06-01."""
    stored_gold(spark, source_dir)
    return query_gold_sql(spark, CITY_MONTH_SQL, {"since": dt.date(2022, 6, 1)})


def sampled_conversation_audit_job(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A seeded random sample of gold rows for manual review of chats. Only sampled chats are summarised."""
    orders = read_source(spark, source_dir, DELIVERY_ORDERS).select("order_id", "city_code", "creation_time")
    sampled = sample_rows(orders, fraction, seed)
    messages = read_source(spark, source_dir, CHAT_MESSAGES).join(sampled.select("order_id"), "order_id", "left_semi")
    return conversation_summary(sampled, messages)


SOURCE_ORDERS_TABLE = "source.public_orders"
# Length bound of the source's city code column.
CITY_CODE_LENGTH = 3


def seed_source_orders_if_absent(orders: DataFrame, table: str = SOURCE_ORDERS_TABLE) -> DataFrame:
    """Create the operational orders table from ``orders`` only when it does not exist, with the
    city code cut to its bounded length; return the stored rows."""
    typed = orders.select(
        F.col("order_id").cast("bigint"),
        bounded_string("city_code", CITY_CODE_LENGTH).alias("city_code"),
        F.col("creation_time").cast("timestamp_ntz"),
    )
    return create_table_if_absent(typed, table)


def seed_source_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed the operational orders table from the delivery orders when absent."""
    return seed_source_orders_if_absent(read_source(spark, source_dir, DELIVERY_ORDERS))


def _listed(text: str) -> ListedTable:
    name, _, column = text.partition(":")
    schema, _, table = name.rpartition(".")
    return ListedTable(schema or "public", table, column or None)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Daily refresh of bronze and gold conversation tables.")
    parser.add_argument("--source-dir", required=True)
    parser.add_argument(
        "--table", action="append", metavar="SCHEMA.TABLE[:COLUMN]",
        help="source table to extract, and the column whose day partitions it; repeat for each table (default: the daily list)",
    )
    parser.add_argument("--backfill", nargs=2, metavar=("START_DAY", "END_DAY"), default=None)
    args = parser.parse_args(argv)

    from orderlake.session import build_session

    spark = build_session("conversation pipeline")
    if args.backfill:
        gold_backfill_job(spark, args.source_dir, *args.backfill)
    else:
        refresh_listed_tables(spark, args.source_dir, [_listed(t) for t in args.table] if args.table else DAILY_TABLES).show(truncate=False)



# Reference SQL for DuckDB over the source tables.
GOLD_ROWS_FOR_DEFAULT_DAYS_SQL = f"""
SELECT * FROM ({CONVERSATION_SUMMARY_SQL})
WHERE p_creation_date BETWEEN DATE '{DEFAULT_BACKFILL[0]}' AND DATE '{DEFAULT_BACKFILL[1]}'
"""

LISTED_TABLES_SQL = """
SELECT 'bronze.public_delivery_orders' AS bronze_table, count(*) AS row_count, count(DISTINCT CAST(creation_time AS DATE)) AS day_count,
       min(CAST(creation_time AS DATE)) AS first_day, max(CAST(creation_time AS DATE)) AS last_day FROM delivery_orders
UNION ALL SELECT 'bronze.public_chat_messages', count(*), count(DISTINCT CAST(message_sent_time AS DATE)),
       min(CAST(message_sent_time AS DATE)), max(CAST(message_sent_time AS DATE)) FROM chat_messages
UNION ALL SELECT 'bronze.metrics_order_descriptors', count(*), count(DISTINCT p_creation_month), min(p_creation_month), max(p_creation_month)
       FROM order_descriptors
UNION ALL SELECT 'bronze.config_build_targets', count(*), NULL, NULL, NULL FROM build_targets
UNION ALL SELECT 'bronze.config_model_nodes', count(*), NULL, NULL, NULL FROM model_nodes
"""

CITY_MONTH_OVER_SUMMARY_SQL = f"""
SELECT city_code, CAST(date_trunc('month', p_creation_date) AS DATE) AS month_start, count(*) AS orders,
       count(num_messages_courier) AS orders_with_chat,
       avg(first_response_time_delay_seconds) AS avg_first_response_delay_seconds,
       sum(CASE WHEN first_message_by = 'Customer' THEN 1 ELSE 0 END) AS customer_opened
FROM ({CONVERSATION_SUMMARY_SQL})
WHERE p_creation_date >= DATE '2022-06-01'
GROUP BY 1, 2
"""


if __name__ == "__main__":
    main()
