"""Embedding columns as matrices inside Arrow-batched tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_width(df: DataFrame, vector: str) -> int:
    """The length that most vectors have (of equally many, the greater); 0 without any."""
    sizes = df.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("width")).count()
    first = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return first.width if first else 0


def usable_rows(batch: pa.RecordBatch, vector: str, width: int, scale: int,
                limit: float) -> tuple[pa.RecordBatch, np.ndarray]:
    """Rows whose vector can take part, and floor(scale * component) for them, as whole doubles.

    Left out are null vectors, vectors of another width and those with a
    component that is null, not finite, or ``limit`` or more from zero after
    scaling.
    """
    fits = pc.fill_null(pc.equal(pc.list_value_length(batch[vector]), width), False)
    batch = batch.filter(fits)
    values = batch[vector].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(batch.num_rows, width)
    with np.errstate(over="ignore", invalid="ignore"):
        whole = np.floor(values * scale)
        good = (np.abs(whole) < limit).all(axis=1)
    return (batch, whole) if good.all() else (batch.filter(pa.array(good)), whole[good])
