"""Toxicity categories scored by a chain of linear classifiers.

Categories are predicted one after another.  Each model sees the words of
the text and the probabilities of all earlier categories.  In training those
probabilities come from models that have not seen the row, so a later model
learns how far an earlier one can be trusted on new text.  The last link is
the labelled overall judgement.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.llm import linear
from deskqa.llm.sampling import labelled_sample
from deskqa.llm.text import free_name, plain_words, utf8
from deskqa.session import ensure_importable

# Words that mark a training text as an example of a category.
CATEGORY_WORDS = {
    "insult": ("clown", "dumb", "fool", "idiot", "imbecile", "loser", "moron", "stupid"),
    "contempt": ("disgusting", "filth", "garbage", "pathetic", "scum", "trash", "vermin", "worthless"),
}
OVERALL = "toxic"
_GROUPS = {f"<{name}>".encode(): {w.encode() for w in group} for name, group in CATEGORY_WORDS.items()}


# Word beginnings of these lengths in bytes count as features beside whole
# words, so that inflected and compound forms of a word share their evidence.
STEMS = (4, 5, 6, 7, 8)


def terms(text: bytes) -> Counter:
    """The distinct words of a text, and with how many of them share it each word beginning and category."""
    words = set(plain_words(text))
    found = Counter(words)
    for n in STEMS:
        found.update(w[:n] + b"*" for w in words if len(w) > n)
    found.update({name: hits for name, group in _GROUPS.items() if (hits := len(words & group))})
    return found


class Chain(NamedTuple):
    """Terms that are features, and one weight vector per category in order."""

    words: dict[bytes, int]
    categories: tuple[str, ...]
    weights: list[np.ndarray]

    def features(self, texts) -> np.ndarray:
        x = np.zeros((len(texts), len(self.words)), np.float32)
        for row, text in zip(x, texts):
            found = terms(text)
            for word in self.words.keys() & found.keys():
                row[self.words[word]] = np.log2(found[word] + 1)
        return x

    def score(self, texts) -> pd.DataFrame:
        x = self.features(texts)
        for weights in self.weights:
            x = np.column_stack([x, linear.probability(x, weights)])
        return pd.DataFrame(x[:, len(self.words):].astype(float), columns=self.categories)


def _telling_words(sample: DataFrame, words: int, least_docs: int) -> list[bytes]:
    """The words whose presence depends most on the label (chi-square)."""
    def count(batches):
        seen, marked = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                present = terms(text).keys()
                seen.update(present)
                if label > 0:
                    marked.update(present)
        yield pd.DataFrame({"word": list(seen), "n": list(seen.values()), "n_marked": [marked[w] for w in seen]})

    rate = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = (sample.mapInPandas(count, "word binary, n bigint, n_marked bigint")
              .groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_marked").alias("n_marked"))
              .where(F.col("n") >= least_docs))
    gap = F.col("n_marked") - F.col("n") * rate
    return [bytes(r.word) for r in counts.orderBy(F.desc(gap * gap / F.col("n")), "word").limit(words).collect()]


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          train_rows: int = 10_000, words: int = 200, least_docs: int = 5, folds: int = 5, ridge: float = 0.2) -> Chain:
    """Fit the chain on at most ``train_rows`` labelled documents.

    Without labels every model is a constant low probability.
    """
    ensure_importable(docs.sparkSession)
    sample = labelled_sample(docs.select(doc_id, utf8(text).alias("text")), labels, label, train_rows, doc_id) \
        .select("text", (F.col("label") > 0).cast("double").alias("label"))
    seeds = [*_GROUPS, *(w for group in _GROUPS.values() for w in sorted(group))]
    known = list(dict.fromkeys(seeds + _telling_words(sample, words, least_docs)))
    categories = (*CATEGORY_WORDS, OVERALL)
    chain = Chain({w: k for k, w in enumerate(known)}, categories, [])

    def present(batches):
        for batch in batches:
            x = chain.features(batch["text"])
            yield pd.DataFrame({"at": [np.flatnonzero(r) for r in x], "value": [r[r != 0] for r in x], "label": batch["label"]})

    rows = sample.mapInPandas(present, "at array<int>, value array<float>, label double").toPandas()
    x = np.zeros((len(rows), len(known)), np.float32)
    for row, at, value in zip(x, rows["at"], rows["value"]):
        row[np.asarray(at, int)] = value
    targets = [(x[:, [chain.words[w.encode()] for w in group]] > 0).any(1) for group in CATEGORY_WORDS.values()]
    for y in (*targets, rows["label"].to_numpy() > 0):
        weights = linear.fit(x, y.astype(float), ridge)
        if not len(rows):  # nothing is known to be toxic
            weights[-1] = linear.logit(np.array(0.0))
        chain.weights.append(weights)
        x = np.column_stack([x, linear.out_of_fold(x, y.astype(float), folds, ridge)])
    return chain


def scores(spark, chain: Chain, text: str = "text") -> Column:
    """A struct with the probability of each category, for whole texts.

    Null and empty texts are scored as texts without any known word.
    """
    model = spark.sparkContext.broadcast(chain)
    schema = ", ".join(f"{c} double" for c in chain.categories)
    return F.pandas_udf(lambda texts: model.value.score(list(texts)), schema).asNondeterministic()(utf8(text))


def drop_toxic(docs: DataFrame, chain: Chain, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Documents whose overall probability is under ``threshold``, columns unchanged.

    Rows are judged one by one: repeated rows share a verdict, rows with
    null or empty text stay, and an empty table stays empty.
    """
    name = free_name(docs, "toxicity")
    return docs.withColumn(name, scores(docs.sparkSession, chain, text)).where(
        F.col(name)[OVERALL] < threshold).drop(name)
