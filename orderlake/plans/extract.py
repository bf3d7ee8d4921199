"""Extract jobs: copy operational tables into day-partitioned bronze lake tables.

``extract_to_bronze`` is the entry point: a source table, its schema name (default
``public``) and an optional partition column, which must be a date or timestamp. The bronze
table ``bronze.<schema>_<table>`` is replaced as a whole on each run, so a rerun after a stop
yields the same table. Sources are read with their own schema, from Parquet files or over JDBC
(``orderlake.sources.jdbc``).

Run from the command line::

    python -m orderlake.plans.extract delivery_orders --source-dir /data/source -p creation_time
"""

from __future__ import annotations

import argparse
import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.timeparts import calendar_day, is_date_or_timestamp
from orderlake.sinks.lake import replace_partitions, replace_table, table_location
from orderlake.sources.files import CHAT_MESSAGES, DELIVERY_ORDERS, ORDER_DESCRIPTORS, read_parquet_path, read_source
from orderlake.sources.jdbc import quantile_bounds, range_predicates, slice_bounds

BRONZE = "bronze"
PARTITION_COLUMN = "p_creation_date"


def bronze_table_name(table: str, schema: str = "public") -> str:
    return f"{BRONZE}.{schema}_{table}"


def with_partition_day(source: DataFrame, partition_col: str | None) -> DataFrame:
    """Add ``p_creation_date`` = calendar day of ``partition_col``; reject other column types."""
    if partition_col is None:
        return source
    if partition_col not in source.columns:
        raise ValueError(f"partition column {partition_col!r} is not a column of the source")
    data_type = source.schema[partition_col].dataType
    if not is_date_or_timestamp(data_type):
        raise TypeError(f"partition column {partition_col!r} must be a date or timestamp, not {data_type.simpleString()}")
    return source.withColumn(PARTITION_COLUMN, calendar_day(partition_col))


def extract_to_bronze(source: DataFrame, table: str, schema: str = "public", partition_col: str | None = None) -> DataFrame:
    """Replace ``bronze.<schema>_<table>`` with ``source`` (plus the day column when
    partitioned) and return the stored rows. A schema that differs from the stored table is
    refused before anything is written."""
    staged = with_partition_day(source, partition_col)
    return replace_table(
        staged, bronze_table_name(table, schema), partition_by=PARTITION_COLUMN if partition_col else None
    )


def extract_delivery_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders into ``bronze.public_delivery_orders``, partitioned by day of creation."""
    return extract_to_bronze(read_source(spark, source_dir, DELIVERY_ORDERS), DELIVERY_ORDERS, partition_col="creation_time")


def extract_chat_messages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat messages into ``bronze.public_chat_messages``, partitioned by the day each was sent."""
    return extract_to_bronze(read_source(spark, source_dir, CHAT_MESSAGES), CHAT_MESSAGES, partition_col="message_sent_time")


def extract_order_descriptors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order descriptors into ``bronze.public_order_descriptors``, unpartitioned."""
    return extract_to_bronze(read_source(spark, source_dir, ORDER_DESCRIPTORS), ORDER_DESCRIPTORS)


def day_range_filter(column: str, start_day: dt.date, end_day: dt.date):
    """Rows whose ``column`` falls on a day from ``start_day`` to ``end_day`` inclusive.

    Compares the bare column with typed bounds so the predicate reaches the Parquet scan.
    """
    start = F.lit(f"{start_day.isoformat()} 00:00:00").cast("timestamp_ntz")
    stop = F.lit(f"{(end_day + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    col = F.col(column)
    return (col >= start) & (col < stop)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def extract_date_range(
    source: DataFrame, table: str, partition_col: str, start_day, end_day, schema: str = "public"
) -> DataFrame:
    """Copy only rows whose ``partition_col`` day lies in range, replacing just those day
    partitions of the bronze table; return the bronze rows of the range."""
    start, end = _as_date(start_day), _as_date(end_day)
    if end < start:
        raise ValueError("end_day is before start_day")
    selected = with_partition_day(source.where(day_range_filter(partition_col, start, end)), partition_col)
    days = [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    stored = replace_partitions(selected, bronze_table_name(table, schema), PARTITION_COLUMN, values=days)
    return stored.where(F.col(PARTITION_COLUMN).between(F.lit(start), F.lit(end)))


# Day range used when the incremental extract runs without arguments: the first week of 2023.
DEFAULT_RANGE = (dt.date(2023, 1, 1), dt.date(2023, 1, 7))


def incremental_extract_job(spark: SparkSession, source_dir: str, start_day=DEFAULT_RANGE[0], end_day=DEFAULT_RANGE[1]) -> DataFrame:
    """Orders created from ``start_day`` to ``end_day`` into their bronze day partitions only."""
    orders = read_source(spark, source_dir, DELIVERY_ORDERS)
    return extract_date_range(orders, DELIVERY_ORDERS, "creation_time", start_day, end_day)


def read_ranges(source: DataFrame, column: str, bounds: list[int]) -> DataFrame:
    """The source as a union of one scan for each range of ``column`` between ``bounds``; together they
    cover every row, NULLs included, none twice."""
    return reduce(DataFrame.unionByName, [source.where(predicate) for predicate in range_predicates(column, bounds)])


def read_sliced(source: DataFrame, column: str, lower: int, upper: int, slices: int) -> DataFrame:
    """The source as a union of ``slices`` ranges of equal width from ``lower`` to ``upper``."""
    return read_ranges(source, column, slice_bounds(lower, upper, slices))


def parallel_extract_job(
    spark: SparkSession, source_dir: str, column: str = "order_id", lower: int | None = None, upper: int | None = None, slices: int = 8
) -> DataFrame:
    """Chat messages read in order-id slices of about equal size, then written exactly as the plain extract."""
    messages = read_source(spark, source_dir, CHAT_MESSAGES)
    sliced = read_ranges(messages, column, quantile_bounds(messages, column, slices, lower, upper))
    return extract_to_bronze(sliced, CHAT_MESSAGES, partition_col="message_sent_time")


def read_bronze_orders_by_path_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract orders to bronze, then read the table's files by storage path, recovering the
    day from the folder names."""
    extract_delivery_orders_job(spark, source_dir)
    return read_parquet_path(spark, table_location(spark, bronze_table_name(DELIVERY_ORDERS)), PARTITION_COLUMN)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Copy a source table into the bronze layer.")
    parser.add_argument("table", help="source table name")
    parser.add_argument("-s", "--schema", default="public", help="source schema (default public)")
    parser.add_argument("-p", "--partition-col", default=None, help="date or timestamp column to partition by day")
    parser.add_argument("--source-dir", help="folder of <table>.parquet source files")
    parser.add_argument("--jdbc-url", help="JDBC URL of the source database")
    parser.add_argument("--jdbc-user", default=None)
    parser.add_argument("--jdbc-password-env", default=None, help="environment variable holding the password")
    args = parser.parse_args(argv)

    from orderlake.session import build_session
    from orderlake.sources.jdbc import read_jdbc

    spark = build_session(f"extract {args.schema}.{args.table}")
    if args.jdbc_url:
        import os

        props = {}
        if args.jdbc_user:
            props["user"] = args.jdbc_user
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        source = read_jdbc(spark, args.jdbc_url, f"{args.schema}.{args.table}", props)
    elif args.source_dir:
        source = read_source(spark, args.source_dir, args.table)
    else:
        parser.error("give --source-dir or --jdbc-url")
    extract_to_bronze(source, args.table, args.schema, args.partition_col)



def bronze_partition_row_counts(sources: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Rows per day in each source against rows stored in that day's bronze partition.

    ``sources`` maps a table label to (source rows, day column, bronze table name). One row per
    (table, day) present on either side, the NULL day included; counts are 0 where a side has
    no rows.
    """
    parts = []
    for label, (source, day_col, bronze_name) in sources.items():
        src = source.groupBy(calendar_day(day_col).alias(PARTITION_COLUMN)).agg(F.count(F.lit(1)).alias("source_rows"))
        stored = source.sparkSession.read.table(bronze_name)
        dst = stored.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("bronze_rows"))
        joined = src.join(dst, src[PARTITION_COLUMN].eqNullSafe(dst[PARTITION_COLUMN]), "full").select(
            F.lit(label).alias("table_name"),
            F.coalesce(src[PARTITION_COLUMN], dst[PARTITION_COLUMN]).alias(PARTITION_COLUMN),
            F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
            F.coalesce("bronze_rows", F.lit(0)).alias("bronze_rows"),
        )
        parts.append(joined)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class ExtractValidationError(RuntimeError):
    """Bronze day partitions hold other row counts than the source."""


def bronze_partition_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract orders and messages, then compare rows per day between source and bronze; the
    run fails when any day differs."""
    extract_delivery_orders_job(spark, source_dir)
    extract_chat_messages_job(spark, source_dir)
    counts = bronze_partition_row_counts(
        {
            DELIVERY_ORDERS: (read_source(spark, source_dir, DELIVERY_ORDERS), "creation_time", bronze_table_name(DELIVERY_ORDERS)),
            CHAT_MESSAGES: (read_source(spark, source_dir, CHAT_MESSAGES), "message_sent_time", bronze_table_name(CHAT_MESSAGES)),
        }
    )
    if counts.where(F.col("source_rows") != F.col("bronze_rows")).limit(1).count() > 0:
        raise ExtractValidationError("bronze row counts differ from the source")
    return counts


# Reference SQL for DuckDB over the source tables.
EXTRACTED_DELIVERY_ORDERS_SQL = "SELECT *, CAST(creation_time AS DATE) AS p_creation_date FROM delivery_orders"

EXTRACTED_CHAT_MESSAGES_SQL = "SELECT *, CAST(message_sent_time AS DATE) AS p_creation_date FROM chat_messages"

EXTRACTED_ORDER_DESCRIPTORS_SQL = "SELECT * FROM order_descriptors"

EXTRACTED_ORDER_RANGE_SQL = """
SELECT *, CAST(creation_time AS DATE) AS p_creation_date FROM delivery_orders
WHERE CAST(creation_time AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-07'
"""

BRONZE_PARTITION_ROW_COUNTS_SQL = """
SELECT 'delivery_orders' AS table_name, CAST(creation_time AS DATE) AS p_creation_date,
       count(*) AS source_rows, count(*) AS bronze_rows
FROM delivery_orders GROUP BY 2
UNION ALL
SELECT 'chat_messages', CAST(message_sent_time AS DATE), count(*), count(*) FROM chat_messages GROUP BY 2
"""


if __name__ == "__main__":
    main()
