"""Lake table writers: replace, replace partitions, drop-and-rebuild, create-if-absent, publish.

A replaced table is a view over its current version. Every replacement writes a folder
``<database location>/<table>/version-...``, registers it as a table of its own, and then turns
the view to it in one catalog call. So readers never miss the table and never see half of a
replacement, even if its columns change; runs at the same time do not disturb each other, and
earlier versions stay readable, by name (:func:`current_version`) and through results read
before. A run that stops midway leaves the version before it current.

Replacing single partitions writes them to a ``change-...`` folder beside the versions and points
those partitions of the current version there, one catalog call for each. The other partitions
keep their files, and a reader sees each partition either old or new.

Old versions and the files of replaced partitions stay until an administrator removes them. A
fresh session with an empty catalog finds the latest complete version, and the changes after it,
by their names (:func:`attach_table`). The format is a parameter; Parquet is the default.

Before a partitioned write the rows are rebalanced on the partition column: adaptive execution
then gives each day one task (and splits a day that is too large), so the table gets few,
evenly sized files instead of one file per day per task.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DEFAULT_FORMAT = "parquet"


class SchemaMismatchError(ValueError):
    """A write would change the columns or types of a table that only accepts its own schema."""


def _split(name: str) -> tuple[str, str]:
    if "." not in name:
        raise ValueError(f"table name must be qualified as <database>.<table>: {name!r}")
    db, table = name.split(".", 1)
    return db, table


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` if absent (at ``location`` when given) and return its location."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


VERSION_PREFIX = "version-"
CHANGE_PREFIX = "change-"
BUILT_FROM = "built_from"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _table_folder(spark: SparkSession, name: str) -> str:
    db, table = _split(name)
    return f"{ensure_database(spark, db)}/{table}"


def _new_folder(spark: SparkSession, name: str, prefix: str) -> str:
    """A folder for a new version or change of the table; later ones have greater times."""
    return f"{_table_folder(spark, name)}/{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a file name pattern, in the store that Spark writes to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def _finished_writes(spark: SparkSession, name: str) -> list[str]:
    """Folder of the latest complete version and those of the complete changes after it, in order."""
    folder = _table_folder(spark, name)
    done = [p.rsplit("/", 1)[0] for p in _matching(spark, f"{folder}/{{{VERSION_PREFIX},{CHANGE_PREFIX}}}*/_SUCCESS")]
    done.sort(key=lambda path: path.rsplit("/", 1)[1].split("-", 1)[1])
    versions = [i for i, path in enumerate(done) if f"/{VERSION_PREFIX}" in path]
    return done[versions[-1]:] if versions else []


def _described(spark: SparkSession, name: str, row: str) -> str | None:
    found = spark.sql(f"DESCRIBE FORMATTED {name}").where(F.col("col_name") == row).select("data_type").first()
    return found[0] if found else None


def current_version(spark: SparkSession, name: str) -> str:
    """Catalog name of the table that holds the current rows of the existing table ``name``.

    It goes on naming those rows after ``name`` has been replaced.
    """
    if spark.catalog.getTable(name).tableType != "VIEW":
        return name
    return _described(spark, name, "View Text").rsplit(" ", 1)[1]


def table_location(spark: SparkSession, name: str) -> str:
    """Storage path of lake table ``name``; creates its database if needed.

    For a replaced table that is the folder of its latest version. Partitions replaced since lie in
    folders of their own, so read such a table by name.
    """
    if spark.catalog.tableExists(name):
        location = _described(spark, current_version(spark, name), "Location")
        if location:
            return location.rstrip("/")
    return (_finished_writes(spark, name) or [_table_folder(spark, name)])[0]


def _schema_in(spark: SparkSession, paths: list[str], fmt: str) -> StructType | None:
    """Schema of the first of ``paths`` that holds files."""
    for path in paths:
        try:
            return spark.read.format(fmt).load(path).schema
        except AnalysisException:
            continue
    return None


def attach_table(spark: SparkSession, name: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """Make sure that the catalog knows ``name`` if rows of it are stored; False if none are."""
    if spark.catalog.tableExists(name):
        return True
    writes = _finished_writes(spark, name)
    paths = writes or [_table_folder(spark, name)]
    schema = _schema_in(spark, paths, fmt)
    if schema is None:
        return False
    folders = [f.rsplit("/", 1)[1] for path in paths for f in _matching(spark, f"{path}/*=*")]
    if not writes:
        register_table(spark, name, fmt, partitioned=bool(folders))
        return True
    partition_by = folders[0].split("=", 1)[0] if folders else None
    version = _register_version(spark, name, writes[0], schema, partition_by, fmt)
    for change in writes[1:]:
        _point_partitions_at(spark, version, partition_by, change)
    _show_version(spark, name, version)
    return True


def stored_schema(spark: SparkSession, name: str, fmt: str = DEFAULT_FORMAT) -> StructType | None:
    """Schema of the table as stored; None if absent."""
    return spark.read.table(name).schema if attach_table(spark, name, fmt) else None


def _shape(schema: StructType, partition_by: str | None) -> list[tuple[str, str]]:
    fields = [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name != partition_by]
    if partition_by is not None:
        fields += [(f.name, f.dataType.simpleString()) for f in schema.fields if f.name == partition_by]
    return fields


def check_schema(df: DataFrame, name: str, partition_by: str | None = None, fmt: str = DEFAULT_FORMAT) -> None:
    """Raise :class:`SchemaMismatchError` if ``name`` exists with other columns or types."""
    stored = stored_schema(df.sparkSession, name, fmt)
    if stored is None:
        return
    if _shape(stored, partition_by) != _shape(df.schema, partition_by):
        raise SchemaMismatchError(
            f"{name} is stored as {_shape(stored, partition_by)}; refusing to write {_shape(df.schema, partition_by)}"
        )


def register_table(spark: SparkSession, name: str, fmt: str = DEFAULT_FORMAT, partitioned: bool = False) -> None:
    """Attach the files at the table's location to the catalog and pick up their partitions."""
    path = table_location(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def declare_table(df: DataFrame, name: str, partition_by: Iterable[str], fmt: str = DEFAULT_FORMAT) -> None:
    """Make sure that a table with the columns of ``df`` exists, so that it can be read before it has rows.

    It is for tables that grow by files written to their location; rows stored there become part of it.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        return
    path, partition_by = table_location(spark, name), list(partition_by)
    df.limit(0).write.format(fmt).mode("append").partitionBy(*partition_by).save(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    partitions = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt} PARTITIONED BY ({partitions}) LOCATION '{path}'")
    register_table(spark, name, fmt, partitioned=True)


def _prepared(df: DataFrame, partition_by: str | None, arranged: bool = False) -> DataFrame:
    if partition_by is None:
        return df
    rows = df.select(*[c for c in df.columns if c != partition_by], partition_by)
    return rows if arranged else rows.hint("rebalance", partition_by)


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    enforce_schema: bool = True,
    built_from: str | None = None,
    arranged: bool = False,
) -> DataFrame:
    """Replace the whole table with ``df`` (days missing from ``df`` disappear) and read it back.

    With ``enforce_schema`` the write is refused when the stored table has other columns or
    types. The partition column, if any, is stored last. Of runs at the same time the last wins.
    ``built_from`` is kept with the version, for :func:`is_built_from`. Rows that are ``arranged``
    already, with one task for each file, are not rebalanced.
    """
    spark = df.sparkSession
    if enforce_schema:
        check_schema(df, name, partition_by, fmt)
    rows = _prepared(df, partition_by, arranged)
    path = _new_folder(spark, name, VERSION_PREFIX)
    writer = rows.write.format(fmt)
    (writer if partition_by is None else writer.partitionBy(partition_by)).save(path)
    version = _register_version(spark, name, path, rows.schema, partition_by, fmt)
    if built_from is not None:
        spark.sql(f"ALTER TABLE {version} SET TBLPROPERTIES ('{BUILT_FROM}' = '{_digest(built_from)}')")
    _show_version(spark, name, version)
    return spark.read.schema(rows.schema).format(fmt).load(path)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def is_built_from(spark: SparkSession, name: str, built_from: str) -> bool:
    """True if the catalog has a version of ``name`` that was built from there and not changed since."""
    if not spark.catalog.tableExists(name):
        return False
    kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {current_version(spark, name)}").collect()}
    return kept.get(BUILT_FROM) == _digest(built_from)


def _register_version(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: str | None, fmt: str) -> str:
    """Create the catalog table for the version of ``name`` stored in ``path`` and return its name."""
    version = f"{name}_{path.rsplit('/', 1)[1].replace('-', '_')}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitions = f" PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {version} ({columns}) USING {fmt}{partitions} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {version} RECOVER PARTITIONS")
    return version


def _show_version(spark: SparkSession, name: str, version: str) -> None:
    """Turn the view ``name`` to ``version``, in one catalog call if the view exists."""
    shown = False
    while not shown:
        exists = spark.catalog.tableExists(name)
        if exists and spark.catalog.getTable(name).tableType != "VIEW":
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            exists = False
        try:
            spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS SELECT * FROM {version}")
            shown = True
        except AnalysisException as error:
            # Another run created or dropped it in between.
            if error.getCondition() not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_OR_VIEW_NOT_FOUND", "VIEW_ALREADY_EXISTS"):
                raise


def materialize_table(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Rebuild the table from ``df``; the schema may change freely. An old table stays until then."""
    return replace_table(df, name, fmt=fmt, enforce_schema=False)


def create_table_if_absent(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Store ``df`` as ``name`` only when no such table exists; return the stored rows."""
    spark = df.sparkSession
    if attach_table(spark, name, fmt):
        return spark.read.table(name)
    df.write.format(fmt).mode("errorifexists").option("path", table_location(spark, name)).saveAsTable(name)
    return spark.read.table(name)


def _partition_value(folder: str) -> str | None:
    value = unquote(folder.rsplit("/", 1)[1].split("=", 1)[1])
    return None if value == NULL_PARTITION else value


def _point_partitions_at(spark: SparkSession, table: str, partition_by: str, folder: str) -> None:
    """Make ``table`` read its partitions that lie in ``folder`` from there."""

    def clause(value: str | None) -> str:
        return f"PARTITION (`{partition_by}` = " + ("NULL)" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "')")

    known = {_partition_value(f"/{r[0]}") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for path in _matching(spark, f"{folder}/{partition_by}=*"):
        value = _partition_value(path)
        if value in known:
            spark.sql(f"ALTER TABLE {table} {clause(value)} SET LOCATION '{path}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clause(value)} LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def replace_partitions(
    df: DataFrame, name: str, partition_by: str, fmt: str = DEFAULT_FORMAT, values: Iterable = (), arranged: bool = False
) -> DataFrame:
    """Replace the partitions present in ``df`` and those in ``values``; others keep their files.

    A partition that is in ``values`` but has no rows in ``df`` ends up empty. ``df`` may read the
    table itself. Two runs at the same time must not replace the same partitions. Returns the
    whole stored table, whose partitions are looked up when it is read.
    """
    spark = df.sparkSession
    check_schema(df, name, partition_by, fmt)
    if not attach_table(spark, name, fmt):
        return replace_table(df, name, partition_by, fmt, arranged=arranged)
    path = _new_folder(spark, name, CHANGE_PREFIX)
    _prepared(df, partition_by, arranged).write.format(fmt).partitionBy(partition_by).save(path)
    filled = {_partition_value(p) for p in _matching(spark, f"{path}/{partition_by}=*")}
    for value in {NULL_PARTITION if v is None else str(v) for v in values} - {v or NULL_PARTITION for v in filled}:
        df.drop(partition_by).limit(0).write.format(fmt).save(f"{path}/{partition_by}={value}")
    version = current_version(spark, name)
    spark.sql(f"ALTER TABLE {version} UNSET TBLPROPERTIES IF EXISTS ('{BUILT_FROM}')")
    _point_partitions_at(spark, version, partition_by, path)
    return spark.read.table(name)


def publish_at_location(
    df: DataFrame, database: str, table: str, root: str, folder: str, product_id: str, fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Store a data product table in a database located at ``<root>/<folder>/<product_id>``.

    The database is created there when absent; the table is dropped and rebuilt inside it.
    """
    spark = df.sparkSession
    for part, label in ((folder, "folder"), (product_id, "product_id")):
        if not part or "/" in part:
            raise ValueError(f"{label} must be a non-empty name without '/': {part!r}")
    location = f"{root.rstrip('/')}/{folder}/{product_id}"
    actual = ensure_database(spark, database, location)
    if actual.rstrip("/").split(":", 1)[-1].lstrip("/") != location.split(":", 1)[-1].lstrip("/"):
        raise ValueError(f"database {database} already exists at {actual}, not at {location}")
    return materialize_table(df, f"{database}.{table}", fmt)
