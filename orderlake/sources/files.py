"""Readers for source tables stored as Parquet and for lake tables read by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Operational tables of the order-and-chat source, by name.
DELIVERY_ORDERS = "delivery_orders"
CHAT_MESSAGES = "chat_messages"
ORDER_DESCRIPTORS = "order_descriptors"
DESCRIPTOR_CSV_LINES = "descriptor_csv_lines"
BUILD_TARGETS = "build_targets"
MODEL_NODES = "model_nodes"


def source_path(source_dir: str, name: str) -> str:
    """Location of source table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a whole source table with its own schema; Spark prunes columns and pushes filters."""
    return spark.read.parquet(source_path(source_dir, name))


def read_parquet_path(spark: SparkSession, path: str, partition_column: str | None = None) -> DataFrame:
    """Read a Parquet table by storage path, recovering partition columns from folder names.

    Partition values are read with type inference, so a day partition comes back as a
    ``date``; folders written for NULL values come back as NULL.
    """
    reader = spark.read.option("basePath", path)
    df = reader.parquet(path)
    if partition_column is not None and partition_column in df.columns:
        rest = [c for c in df.columns if c != partition_column]
        df = df.select(*rest, partition_column)
    return df


def read_warehouse_path(spark: SparkSession, relative_path: str, partition_column: str | None = None) -> DataFrame:
    """Read Parquet files at a path relative to the session's warehouse folder (for example
    ``bronze.db/public_delivery_orders``), bypassing the catalog."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return read_parquet_path(spark, f"{warehouse}/{relative_path.lstrip('/')}", partition_column)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table by its qualified name."""
    return spark.read.table(name)
