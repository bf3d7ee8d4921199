"""What changed between two states of a table, repeated rows counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED = "added"
REMOVED = "removed"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row that the two hold a different number of times.

    ``change`` says whether ``after`` holds more copies (``added``) or fewer (``removed``), ``copies`` how
    many. NULLs are equal to each other. ``before`` less the removed and plus the added copies is ``after``.
    Both must have the same columns.
    """
    columns = before.columns
    signed = before.withColumn("_copies", F.lit(-1)).unionByName(after.select(*columns).withColumn("_copies", F.lit(1)))
    return (
        signed.groupBy(*columns)
        .agg(F.sum("_copies").alias("_copies"))
        .where("_copies <> 0")
        .select(
            F.when(F.col("_copies") > 0, F.lit(ADDED)).otherwise(F.lit(REMOVED)).alias("change"), F.abs("_copies").alias("copies"), *columns
        )
    )

