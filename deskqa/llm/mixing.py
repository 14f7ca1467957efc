"""Sample a corpus so that its tokens meet target shares per source, language and topic.

Token weights are raked: the sampling probabilities of all cells (source x
language x topic) are scaled so that one marginal meets its target, then the
next, again and again until all hold.  Documents are then kept with their
cell's probability.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.llm.staging import staged
from deskqa.llm.text import free_name

# A value with a smaller share of the tokens joins the group of rare values
# unless a target names it, so the number of groups is bounded.
LEAST_SHARE = 0.001


def _words(text: str):
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"\s+"), "")


def with_topic(docs: DataFrame, name: str, text: str = "text", topics: int = 8, buckets: int = 64,
               seed: int = 7) -> DataFrame:
    """Add the nearest of ``topics`` centres of hashed word frequencies.

    The centres are k-means over all documents; texts without words are a
    point like any other.  The same documents give the same topics.
    """
    words, counts, vector = (free_name(docs, f"{name}_{x}") for x in ("words", "counts", "vector"))
    hashing = HashingTF(inputCol=words, outputCol=counts, numFeatures=buckets)
    unit = Normalizer(inputCol=counts, outputCol=vector)
    points = unit.transform(hashing.transform(docs.withColumn(words, _words(text)))).drop(words, counts)
    sample = staged(points.select(vector), "topic-points")
    if sample.isEmpty():
        return docs.withColumn(name, F.lit(None).cast("int"))
    model = KMeans(featuresCol=vector, predictionCol=name, k=topics, maxIter=8, seed=seed).fit(sample)
    return model.transform(points).drop(vector)


def tempered(shares: dict, power: float = 0.7) -> dict:
    """Target shares that give rare values more than their part."""
    raised = {k: v ** power for k, v in shares.items()}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(cells: list[tuple], tokens: np.ndarray, targets: list[dict], keep: float, rounds: int = 500) -> np.ndarray:
    """Sampling probability of each cell by iterative proportional fitting.

    ``cells`` are tuples of one value per marginal, ``targets`` their wanted
    shares of the sampled tokens; the sample holds ``keep`` of all tokens.
    A probability never exceeds one, so a target above what a value has is
    met as nearly as it can be.
    """
    groups = []
    for d, target in enumerate(targets):
        members = defaultdict(list)
        for k, cell in enumerate(cells):
            members[cell[d]].append(k)
        groups += [(np.array(v), target.get(k, 0.0) * keep * tokens.sum()) for k, v in members.items()]
    p = np.full(len(cells), keep)
    for _ in range(rounds):
        before = p.copy()
        for members, wanted in groups:
            have = p[members] @ tokens[members]
            if have > 0:
                p[members] = np.minimum(1.0, p[members] * wanted / have)
        if np.abs(p - before).max(initial=0) < 1e-9:
            break
    return p


def with_sampling(docs: DataFrame, name: str = "sampling", doc_id: str = "doc_id", text: str = "text",
                  source: str = "source", lang: str = "lang", targets: dict[str, dict] | None = None,
                  keep: float = 0.75, seed: int = 11) -> DataFrame:
    """Add a struct ``(topic, n_tokens, probability, kept)`` per document.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to wanted token
    shares per value; a marginal without targets gets its own shares,
    tempered towards the rare values.  Null values, and values under a
    thousandth of the tokens that no target names, form one group, whose key
    is None.  ``kept``
    depends on the id alone, so repeated rows are kept or dropped together;
    rows without id are always kept, as are documents without words.  An
    empty table stays empty.
    """
    topic, tokens, chance = (free_name(docs, f"{name}_{x}") for x in ("topic", "tokens", "p"))
    marked = with_topic(docs, topic, text).withColumn(tokens, F.size(_words(text)).cast("bigint"))
    columns = {"source": source, "lang": lang, "topic": topic}
    cells = staged(marked.groupBy(*[F.col(c).cast("string").alias(k) for k, c in columns.items()])
                   .agg(F.sum(tokens).alias("tokens")), "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    named = {k: [str(v) for v in (targets or {}).get(k, {}) if v is not None] for k in columns}
    shares = {k: {r[0]: r[1] / total for r in cells.groupBy(k).agg(F.sum("tokens").alias("n"))
                  .where((F.col("n") >= LEAST_SHARE * total) | F.col(k).isin(named[k]))
                  .where(F.col(k).isNotNull() & (F.col("n") > 0)).collect()}
              for k in columns}
    grouped = [F.when(F.col(k).isin(list(shares[k])), F.col(k)).alias(k) for k in columns]
    rows = cells.select(*grouped, "tokens").groupBy(*columns).agg(F.sum("tokens").alias("tokens")).collect()
    wanted = []
    for k in columns:
        rest = 1 - sum(shares[k].values())
        own = shares[k] | ({None: rest} if rest > 1e-12 else {})
        wanted.append((targets or {}).get(k) or tempered(own))
    p = rake([tuple(r[k] for k in columns) for r in rows], np.array([float(r.tokens) for r in rows]), wanted, keep)
    keys = [free_name(docs, f"{name}_{k}_key") for k in columns]
    chances = docs.sparkSession.createDataFrame(
        [(*(r[k] for k in columns), float(x)) for r, x in zip(rows, p)],
        ", ".join(f"`{k}` string" for k in keys) + f", `{chance}` double")
    same = [F.when(F.col(c).cast("string").isin(list(shares[k])), F.col(c).cast("string")).eqNullSafe(F.col(key))
            for (k, c), key in zip(columns.items(), keys)]
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))
    probability = F.when((F.col(tokens) == 0) | F.col(doc_id).isNull(), 1.0).otherwise(F.coalesce(chance, F.lit(1.0)))
    return marked.join(F.broadcast(chances), same[0] & same[1] & same[2], "left").withColumn(name, F.struct(
        F.col(topic).alias("topic"), F.col(tokens).alias("n_tokens"), probability.alias("probability"),
        (draw < probability).alias("kept"))).drop(topic, tokens, chance, *keys)


def sample_documents(docs: DataFrame, **options) -> DataFrame:
    """The sampled documents, columns unchanged."""
    name = free_name(docs, "sampling")
    return with_sampling(docs, name, **options).where(F.col(name).kept).drop(name)
