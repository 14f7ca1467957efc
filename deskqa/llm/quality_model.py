"""Score document quality by co-training two views.

One classifier sees the text, another only what is known about it: source,
language and length.  Over several rounds each labels the unlabelled
documents that it is surest of, and the other trains on them.  Both are then
calibrated on labelled documents kept aside, and their evidence is combined.
"""

from __future__ import annotations

from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.llm import linear
from deskqa.llm.sampling import labelled_sample
from deskqa.llm.text import utf8
from deskqa.session import ensure_importable

PAIRS = 256
VALUES = 64


def text_view(text: bytes) -> np.ndarray:
    """Frequencies of hashed letter pairs, and how varied and how cased the words are."""
    out = np.zeros(PAIRS + 4, np.float32)
    words = text.split()
    if not words:
        return out
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    pairs = (b[:-1] * 40503 + b[1:] * 30011 >> 3) % PAIRS
    out[:PAIRS] = 10 * np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs)))
    letters = sum(map(len, words))
    out[PAIRS:] = (3 * np.log(len(set(words))) / np.log(len(words) + 1), letters / len(words) / 3,
                   3 * np.count_nonzero((b >= 65) & (b <= 90)) / letters, np.log(len(words)) / 3)
    return out


def metadata_view(source: str | None, lang: str | None, length: int | None) -> np.ndarray:
    """One-hot hashed source and language, and the length's order of magnitude."""
    out = np.zeros(VALUES + 16 + 24, np.float32)
    out[crc32((source or "").encode()) % VALUES] = 1
    out[VALUES + crc32((lang or "").encode()) % 16] = 1
    out[VALUES + 16 + min(23, int(np.log2(max(0, length or 0) + 1)))] = 1
    return out


class CoTrained(NamedTuple):
    """Weights of both views, their calibrations, and the combination."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, texts: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = [linear.logit(linear.probability(x, w)) for x, w in ((texts, self.text), (metadata, self.metadata))]
        return linear.probability(np.column_stack(views), self.combined)


def co_train(views: list[np.ndarray], y: np.ndarray, pools: list[np.ndarray], rounds: int = 4,
             sure: float = 0.95, share: float = 0.1) -> CoTrained:
    """Fit both views on labelled rows and pseudo-labelled pool rows.

    A fifth of the labelled rows is kept aside for calibration.  Per round a
    view passes on at most ``share`` of the pool for each class.
    """
    aside = np.arange(len(y)) % 5 == 0
    taught = [np.full(len(pools[0]), np.nan) for _ in views]

    def fitted(k: int) -> np.ndarray:
        known = ~np.isnan(taught[k])
        return linear.fit(np.vstack([views[k][~aside], pools[k][known]]), np.r_[y[~aside], taught[k][known]])

    for _ in range(rounds):
        chances = [linear.probability(pools[k], fitted(k)) for k in (0, 1)]
        for k, p in enumerate(chances):
            for label, confidence in ((1.0, p), (0.0, 1 - p)):
                open_rows = np.isnan(taught[1 - k]) & (confidence >= sure)
                surest = np.argsort(-confidence * open_rows, kind="stable")[:int(share * len(p))]
                taught[1 - k][surest[open_rows[surest]]] = label
    weights = [fitted(k) for k in (0, 1)]
    held = np.column_stack([linear.logit(linear.probability(views[k][aside], weights[k])) for k in (0, 1)])
    return CoTrained(*weights, linear.fit(held, y[aside]))


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
          lang: str = "lang", label: str = "quality", train_rows: int = 10_000) -> CoTrained:
    """Co-train on at most ``train_rows`` labelled and as many unlabelled documents.

    Rows are chosen by a hash of their id.  Without labels every document
    gets the same score.
    """
    ensure_importable(docs.sparkSession)
    columns = docs.select(doc_id, utf8(text).alias("text"), F.col(source).cast("string").alias("source"),
                          F.col(lang).cast("string").alias("lang"), F.length(text).alias("length"))
    unlabelled = docs.select(doc_id).join(labels.where(F.col(label).isNotNull()).select(doc_id), doc_id, "left_anti")

    def look(batches):
        for batch in batches:
            yield pd.DataFrame({"text": [text_view(t).tobytes() for t in batch["text"]],
                                "metadata": [metadata_view(*r).tobytes() for r in _metadata(batch)],
                                "label": batch["label"].astype("float64")})

    found = []
    for marks in (labels.select(doc_id, label), unlabelled.withColumn(label, F.lit(0))):
        rows = labelled_sample(columns, marks, label, train_rows, doc_id).drop(doc_id).mapInPandas(
            look, "text binary, metadata binary, label double").toPandas()
        found.append([np.frombuffer(b"".join(rows[c]), np.float32).reshape(len(rows), -1 if len(rows) else width)
                      for c, width in (("text", PAIRS + 4), ("metadata", VALUES + 40))] + [rows["label"].to_numpy()])
    (*views, y), (*pools, _) = found
    return co_train(views, (y > 0).astype(float), pools)


def _metadata(batch: pd.DataFrame):
    return ((s, g, None if pd.isna(n) else int(n)) for s, g, n in zip(batch["source"], batch["lang"], batch["length"]))


def with_quality(docs: DataFrame, model: CoTrained, name: str = "quality", text: str = "text",
                 source: str = "source", lang: str = "lang") -> DataFrame:
    """Add each document's probability of good quality.

    Null and empty texts are scored by their metadata and an empty text
    view; repeated rows share a score; an empty table stays empty.
    """
    ensure_importable(docs.sparkSession)
    known = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series, sources: pd.Series, langs: pd.Series, lengths: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        rows = pd.DataFrame({"source": sources, "lang": langs, "length": lengths})
        return pd.Series(known.value.score(np.stack([text_view(t) for t in texts]),
                                           np.stack([metadata_view(*r) for r in _metadata(rows)])))

    return docs.withColumn(name, F.pandas_udf(score, "double").asNondeterministic()(
        utf8(text), F.col(source).cast("string"), F.col(lang).cast("string"), F.length(text)))
