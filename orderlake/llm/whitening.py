"""Whitened principal components of vectors, with copies counted rather than repeated.

Embeddings hold many copies: the same text embedded again gives the same vector. Here equal vectors
are grouped first. The covariance is fitted on each distinct vector with a weight, which is one or
its number of copies; each distinct vector is whitened once; and the result is joined back to the
rows. Each task adds up its own weighted products of centred vectors, so what meets is one matrix
of the vectors' width, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.fixed_point import in_steps, lengths_of, matrix
from orderlake.operators.skew import salted_join
from orderlake.session import stored

# Directions with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12
SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact weighted sum of each dimension; row -1 has the sum of the weights."""
    total, count = None, 0
    for batch in batches:
        if batch.num_rows:
            x, weight = matrix(batch.column(0)), batch.column(1).to_numpy()
            total = weight @ x + (0 if total is None else total)
            count += int(weight.sum())
    if total is not None:
        yield pa.RecordBatch.from_pydict({"i": np.arange(-1, len(total)), "total": np.concatenate([[count], total])})


def _products(mean: np.ndarray):
    """A function that adds up the weighted products of a partition's centred vectors."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch.column(0)) - mean
                total += (centred * batch.column(1).to_numpy()[:, None]).T @ centred
        if total.any():
            i, j = np.triu_indices(len(mean))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total[i, j]})

    return products


def _summed(partial: DataFrame, keys: list[str]) -> list:
    """Totals over all partitions, merged by Spark before they reach the driver."""
    return partial.groupBy(*keys).agg(F.sum("total").alias("total")).orderBy(*keys).collect()


def _whitener(mean: np.ndarray, totals: np.ndarray, n: int, directions: np.ndarray, spread: np.ndarray):
    """A function that gives each distinct vector's deviation from the mean and its whitened components."""

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column(0))
            # Whole numbers wrap around on the way, which leaves a result that fits right.
            deviation = ((n * x - totals) ** 2).sum(axis=1)
            fits = ((float(n) * x - totals.astype(float)) ** 2).sum(axis=1) < 2.0**63
            whitened = ((x - mean) @ directions) / spread
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(deviation, mask=~fits), pa.array(list(whitened), pa.list_(pa.float64()))],
                ["x", "weight", "deviation", "whitened"],
            )

    return whiten


def _identity_error(whitened: DataFrame, count: int) -> float:
    """Largest difference between the covariance of the whitened components and the identity."""
    parts = [F.element_at("whitened", k + 1) for k in range(count)]
    weights = F.sum("weight")
    means = whitened.select(*[(F.sum(p * F.col("weight")) / weights) for p in parts], weights).first()
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    covariances = whitened.select(
        *[F.sum((parts[i] - means[i]) * (parts[j] - means[j]) * F.col("weight")) / means[count] for i, j in pairs]
    ).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(covariances, pairs))


def whitened_vectors(rows: DataFrame, components: int = 4, count_copies: bool = False) -> DataFrame:
    """The leading whitened components of each row's ``embedding``.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Vectors are taken in steps of
    1/256. The fit weighs each distinct vector once, or with ``count_copies`` as often as it occurs.
    Returns a row per row and component: ``component`` from 1 by falling variance, ``n`` the sum of the
    weights, ``deviation`` the exact squared distance from the mean times n squared (null if it passes
    the range of long), ``whitened``, ``explained`` the component's share of the variance, and
    ``identity_error``, how far the whitened components are from uncorrelated with variance 1.

    Rows whose vector is null, empty, or holds a null, a NaN or an infinity are left out, and so are
    vectors of another length than most. Repeated rows are each returned. There are fewer components if
    the vectors span fewer dimensions, and none if all are equal or the table is empty.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), in_steps("embedding").alias("x")).where("x IS NOT NULL")
    distinct = stored(usable.groupBy("x").agg(F.count(F.lit(1)).alias("copies")))
    lengths = lengths_of(distinct)
    if not lengths:
        return spark.createDataFrame([], SCHEMA)
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    fit = distinct.where(F.size("x") == next(iter(lengths))).select("x", weight.alias("weight"))
    n, *totals = [row["total"] for row in _summed(fit.mapInArrow(_sums, "i long, total long"), ["i"])]
    totals = np.array(totals, np.int64)
    mean = totals / n
    covariance = np.zeros((len(mean), len(mean)))
    for i, j, total in _summed(fit.mapInArrow(_products(mean), "i long, j long, total double"), ["i", "j"]):
        covariance[i, j] = covariance[j, i] = total / n
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    count = min(components, int((variances > variances[0] * LEAST_VARIANCE).sum()))
    if variances[0] <= 0 or not count:
        return spark.createDataFrame([], SCHEMA)
    whiten = _whitener(mean, totals, n, directions[:, :count], np.sqrt(variances[:count]))
    whitened = stored(fit.mapInArrow(whiten, "x array<long>, weight long, deviation long, whitened array<double>"))
    error = _identity_error(whitened, count)
    shares = F.array(*[F.lit(float(v / variances.sum())) for v in variances[:count]])
    joined = salted_join(usable, whitened.drop("weight"), "x")
    return joined.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four leading whitened components of every vector of ``embeddings``."""
    return whitened_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
