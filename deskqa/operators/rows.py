"""Row filters that keep upstream expressions computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, predicate) -> DataFrame:
    """Filter rows by ``predicate(row_struct)`` as part of the projection.

    A plain ``where`` on derived columns is pushed below the projection
    that derives them, and Catalyst then copies each derivation into the
    condition once per reference.  For expensive derivations (JSON
    parsing, regex chains) filtering a one-element array and exploding it
    keeps each value computed once per row.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.filter(F.array(row), predicate)).alias("_row")).select("_row.*")
