"""Whitening of embeddings with an exactly fitted principal basis.

Components become whole numbers, so the scatter matrix of all rows is exact
whatever the order or number of tasks.  Its eigenvectors come from
:mod:`deskqa.llm.eigen`.  Only sums over rows (a table of width times width)
reach the driver; the rows are projected where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.llm.eigen import Component, leading_components
from deskqa.llm.vectors import common_width, usable_rows
from deskqa.session import ensure_importable

# Components are fitted as floor(SCALE * component).
SCALE = 1024
# Rows with a scaled component beyond this take no part; all sums then fit 38 digits.
LARGEST = 2.0 ** 40


class Basis(NamedTuple):
    """Rows fitted, their sum per dimension, and the leading components."""

    rows: int
    sums: np.ndarray
    components: list[Component]


def _scatter(whole: np.ndarray) -> np.ndarray:
    """Sums of products of each pair of columns as Python integers; the first column is ones."""
    whole = np.column_stack([np.ones(len(whole)), whole])
    largest = max(1.0, np.abs(whole).max(initial=0))
    step = int(2 ** 53 // largest ** 2)
    if step < 1:
        exact = whole.astype(np.int64).astype(object)
        return exact.T @ exact
    total = np.zeros((whole.shape[1],) * 2, object)
    for k in range(0, len(whole), step):
        part = whole[k:k + step]
        total += (part.T @ part).astype(np.int64)
    return total


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Basis:
    """Principal basis of all usable vectors.

    Null vectors, vectors of another length than most, and those with null
    or non-finite components take no part.  There are fewer components where
    the rows do not vary in so many directions; an empty table has none.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    column = vectors.select(F.col(vector).cast("array<double>").alias("vector"))
    width = common_width(column, "vector")
    if not width:
        return Basis(0, np.zeros(0, object), [])
    low, high = np.tril_indices(width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            total += _scatter(usable_rows(batch, "vector", width, SCALE, LARGEST)[1])
        yield pa.RecordBatch.from_arrays([
            pa.array(low, pa.int32()), pa.array(high, pa.int32()),
            pa.array([int(v) for v in total[low, high]], pa.decimal128(38, 0))], ["a", "b", "total"])

    cells = column.mapInArrow(run, "a int, b int, total decimal(38,0)").groupBy("a", "b").agg(F.sum("total").alias("total"))
    total = np.zeros((width + 1, width + 1), object)
    for a, b, value in cells.collect():
        total[a, b] = total[b, a] = int(value)
    rows, sums = int(total[0, 0]), total[0, 1:]
    scatter = rows * total[1:, 1:] - np.outer(sums, sums)
    return Basis(rows, sums, leading_components(spark, scatter, max(1, rows) ** 2, components))


def whitened(vectors: DataFrame, basis: Basis, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per usable vector: ``id_column``, ``deviation`` and ``whitened``.

    ``whitened`` holds the distance from the mean along each component, in
    standard deviations.  ``deviation`` is the squared distance of the scaled
    vector from the mean, times the squared number of rows fitted, exact.
    """
    ensure_importable(vectors.sparkSession)
    width, rows = len(basis.sums), basis.rows
    mean = np.array([float(int(s)) for s in basis.sums]) / max(1, rows)
    axes = np.array([c.vector / np.sqrt(c.value) for c in basis.components]).reshape(len(basis.components), width).T
    chosen = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    id_type = chosen.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, whole = usable_rows(batch, "vector", width, SCALE, LARGEST)
            reach = (np.abs(whole).max(initial=0) + np.abs(mean).max(initial=0) + 1) * rows
            exact = np.int64 if reach * reach * max(1, width) < 2 ** 62 else object
            away = rows * whole.astype(np.int64).astype(exact) - basis.sums.astype(exact)
            deviation = (away * away).sum(axis=1)
            numbers = pa.array(deviation if exact is np.int64 else [int(d) for d in deviation])
            projected = (whole - mean) @ axes
            offsets = pa.array(np.arange(len(whole) + 1) * projected.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], numbers.cast(pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, projected.ravel())],
                ["id", "deviation", "whitened"])

    return chosen.mapInArrow(run, f"id {id_type}, deviation decimal(38,0), whitened array<double>").withColumnRenamed(
        "id", id_column)


def identity_error(rows: DataFrame, components: int) -> float:
    """Largest entry of the covariance of ``whitened`` less the identity; 0 without components."""
    w = [F.col("whitened")[k] for k in range(components)]
    off = [F.abs(F.avg(w[a] * w[b]) - F.avg(w[a]) * F.avg(w[b]) - float(a == b)) for a in range(components) for b in range(a + 1)]
    return rows.agg(F.greatest(F.lit(0.0), F.lit(0.0), *off)).first()[0] or 0.0
