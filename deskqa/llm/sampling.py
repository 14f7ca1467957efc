"""Bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, doc_id: str = "doc_id",
                    seed: int = 7) -> DataFrame:
    """At most ``rows`` documents that have a label, with column ``label``.

    Rows are chosen by a hash of the id, so a rerun trains on the same ones.
    Of several labels for an id the largest counts; null ids and labels are
    ignored.
    """
    known = labels.select(F.col(doc_id).alias("_key"), F.col(label).alias("label")).dropna()
    chosen = known.groupBy("_key").agg(F.max("label").alias("label")).orderBy(
        F.xxhash64("_key", F.lit(seed)), "_key").limit(rows)
    return docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_key")).drop("_key")
