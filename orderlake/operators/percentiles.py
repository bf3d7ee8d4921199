"""Exact percentiles per group, without gathering a group's values in one task.

Rows are counted per value first. A group's values are then cut into ranges of a set width, so a task
only ever orders the values of one range; which range holds a rank follows from the range totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 4096


def exact_percentiles(rows: DataFrame, keys: list[str], value: str, percents: dict[str, int], count_name: str = "rows") -> DataFrame:
    """Per group the number of values and, for each name in ``percents``, the smallest value that at
    least so many percent of them do not exceed.

    ``value`` is a column of whole numbers; its nulls are left out, and a null key is a group. One row
    per group with a value.
    """
    counted = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("long").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_times"))
        .withColumn("_range", F.floor(F.col("_value") / F.lit(RANGE_WIDTH)))
    )
    in_range = Window.partitionBy(*keys, "_range").orderBy("_value")
    ranked = counted.withColumn("_up_to", F.sum("_times").over(in_range))
    # A range becomes one row: its total, and its values with how many of the range they reach.
    ranges = ranked.groupBy(*keys, "_range").agg(
        F.sum("_times").alias("_total"), F.collect_list(F.struct("_up_to", "_value")).alias("_values")
    )
    group = Window.partitionBy(*keys)
    placed = ranges.select(
        *keys,
        "_values",
        "_total",
        F.sum("_total").over(group).alias("_all"),
        F.coalesce(F.sum("_total").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )

    def at(percent: int):
        rank = F.ceil(F.col("_all") * percent / 100) - F.col("_before")
        reaching = F.filter("_values", lambda v: v["_up_to"] >= rank)
        return F.min(F.when((rank > 0) & (rank <= F.col("_total")), F.array_min(F.transform(reaching, lambda v: v["_value"]))))

    return placed.groupBy(*keys).agg(F.sum("_total").alias(count_name), *[at(p).alias(name) for name, p in percents.items()])
