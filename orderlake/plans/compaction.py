"""Merging of the many small files that a stream leaves, day by day.

A stream lands its rows in files as they arrive, a few for each day and batch. Readers that scan whole
days want few and large files. :func:`compact_days` keeps a table of them beside the landed files: a
day is written again only when rows have landed for it since, in as few files as the target size allows,
and readers of the table see each day either as it was or as it is now. The stream can go on meanwhile,
and a stop midway leaves the days not yet reached for the next run.

    python -m orderlake.plans.compaction --landed /lake/landed/chat_messages --table bronze.chat_messages_by_day
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.timeparts import on_days
from orderlake.plans.extract import PARTITION_COLUMN
from orderlake.sinks.lake import attach_table, current_version, replace_partitions

TARGET_BYTES = 128 << 20


def _files_by_day(rows: DataFrame) -> DataFrame:
    """Rows, files and bytes of each day; only the files' footers are read."""
    return (
        rows.groupBy(PARTITION_COLUMN, "_metadata.file_path", "_metadata.file_size")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .groupBy(PARTITION_COLUMN)
        .agg(F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes"))
    )


def compact_days(landed: DataFrame, table: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Bring ``table`` up to date with the ``landed`` files and report the files of each day.

    ``landed`` is read from files partitioned by ``p_creation_date`` to which rows are only ever added; so a
    day whose row count is stored already is left alone. One row per day, rows without one included:
    ``row_count``, and the day's files as landed (``files_before``) and as stored (``files_after``).
    """
    spark = landed.sparkSession
    days = _files_by_day(landed)
    if attach_table(spark, table):
        stored_days = spark.read.table(table).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("_stored"))
        same = days[PARTITION_COLUMN].eqNullSafe(stored_days[PARTITION_COLUMN]) & (F.col("row_count") == F.col("_stored"))
        due = days.join(stored_days, same, "left_anti")
    else:
        due = days
    # One row a day, so this is bounded by the calendar.
    layout, total = [], 0
    for row in due.collect():
        count = max(1, min(row["files"], -(-row["bytes"] // target_bytes)))
        layout.append((row[PARTITION_COLUMN], total, count))
        total += count
    if layout:
        tasks = F.broadcast(spark.createDataFrame(layout, "_day date, _first int, _count int"))
        task = F.col("_first") + F.pmod(F.xxhash64(*landed.columns), F.col("_count")).cast("int")
        due_rows = landed.where(on_days(PARTITION_COLUMN, [day for day, _, _ in layout])).join(tasks, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_day")))
        arranged = due_rows.select(*landed.columns, task.alias("_task")).repartitionById(total, "_task").drop("_task")
        replace_partitions(arranged, table, PARTITION_COLUMN, arranged=True)
    merged = _files_by_day(spark.read.table(current_version(spark, table))).select(F.col(PARTITION_COLUMN).alias("_day"), F.col("files").alias("files_after"))
    return days.join(merged, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_day"))).select(
        PARTITION_COLUMN, "row_count", F.col("files").alias("files_before"), "files_after"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Merge the small files of a stream into a table with few files a day.")
    parser.add_argument("--landed", required=True, help="folder that the stream writes to")
    parser.add_argument("--table", required=True, help="table of merged files, as <database>.<table>")
    parser.add_argument("--target-bytes", type=int, default=TARGET_BYTES)
    args = parser.parse_args(argv)

    from orderlake.session import build_session

    spark = build_session(f"compact {args.table}")
    compact_days(spark.read.parquet(args.landed), args.table, args.target_bytes).show(truncate=False)


if __name__ == "__main__":
    main()
