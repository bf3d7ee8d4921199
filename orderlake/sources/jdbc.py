"""Read operational tables over JDBC, optionally in parallel slices of a numeric column.

Credentials come from the caller. ``preferTimestampNTZ`` keeps source timestamps without a
time zone, as the lake stores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def slice_bounds(lower: int, upper: int, slices: int) -> list[int]:
    """Inner boundaries splitting [lower, upper] into ``slices`` ranges of near-equal width."""
    if slices < 1:
        raise ValueError("slices must be at least 1")
    if upper < lower:
        raise ValueError("upper must not be below lower")
    width = (upper - lower) / slices
    bounds = sorted({lower + round(width * i) for i in range(1, slices)})
    return [b for b in bounds if lower < b <= upper]


def quantile_bounds(source: DataFrame, column: str, slices: int, lower: int | None = None, upper: int | None = None) -> list[int]:
    """Inner boundaries that give each slice about the same number of rows, however ids are spread.

    They come from a quantile summary of ``column``, whose rank error is a hundredth of a slice. Only values
    from ``lower`` to ``upper`` are divided. There are fewer boundaries where one value fills slices.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    value = F.col(column)
    inside = (value >= lower if lower is not None else F.lit(True)) & (value <= upper if upper is not None else F.lit(True))
    shares = [i / slices for i in range(1, slices)]
    found = source.where(inside).agg(F.percentile_approx(column, shares, 100 * slices)).first()[0] if shares else None
    return sorted(set(found or []))


def range_predicates(column: str, bounds: list[int]) -> list[Column]:
    """Predicates that cover every row exactly once, one for each range between ``bounds``; the first
    also takes NULLs."""
    col = F.col(column)
    if not bounds:
        return [F.lit(True)]
    predicates = [(col < F.lit(bounds[0])) | col.isNull()]
    for lo, hi in zip(bounds, bounds[1:]):
        predicates.append((col >= F.lit(lo)) & (col < F.lit(hi)))
    predicates.append(col >= F.lit(bounds[-1]))
    return predicates


def range_predicate_sql(column: str, bounds: list[int]) -> list[str]:
    """The same ranges as SQL text, for ``spark.read.jdbc(predicates=...)``."""
    if not bounds:
        return ["1 = 1"]
    out = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    out += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(bounds, bounds[1:])]
    out.append(f"{column} >= {bounds[-1]}")
    return out


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    slice_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    slices: int = 1,
    bounds: list[int] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` whole. With a slice column, each task reads one range: those between ``bounds``, or
    else ``slices`` of equal width. Rows outside the bounds and NULLs are still read exactly once."""
    props = {"fetchsize": str(fetch_size), "preferTimestampNTZ": "true", **(properties or {})}
    if slice_column is None or (slices <= 1 and not bounds):
        return spark.read.jdbc(url, table, properties=props)
    if bounds is None:
        if lower is None or upper is None:
            raise ValueError("slice bounds are required with a slice column")
        bounds = slice_bounds(lower, upper, slices)
    return spark.read.jdbc(url, table, predicates=range_predicate_sql(slice_column, bounds), properties=props)
