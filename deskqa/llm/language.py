"""Identify the language of web pages from text, markup, address and host.

Four pieces of evidence are multiplied as in Bayes' rule: the likelihood of
the page's text under each language, how often pages of a language declare
the page's markup language, how often they have its address suffix, and how
common the language is on the page's host.  The last three are learned from
the pages themselves by grouped sums.  A host's language shares are smoothed
towards those of its domain, and these towards those of all pages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.llm.sampling import labelled_sample
from deskqa.llm.staging import staged
from deskqa.llm.text import utf8
from deskqa.llm.url_filter import TAG, host_of
from deskqa.session import ensure_importable

BUCKETS = 1 << 13


class LetterModel(NamedTuple):
    """Log probabilities of hashed letter triples per language."""

    languages: list[str]
    weights: np.ndarray

    def evidence(self, text: bytes, trust: int) -> np.ndarray:
        """Log likelihood per language, as if the text had at most ``trust`` letters.

        Letters of running text depend on each other, so the plain sum
        would drown all other evidence.
        """
        triples = letter_triples(text)
        if not len(triples):
            return np.zeros(len(self.languages))
        counts = np.bincount(triples, minlength=BUCKETS)
        return counts @ self.weights * (min(trust, len(triples)) / len(triples))


def letter_triples(text: bytes) -> np.ndarray:
    b = np.frombuffer(b" ".join(text.lower().split()), np.uint8).astype(np.uint32)
    return ((b[:-2] * 40503 + b[1:-1] * 1566 + b[2:] * 30011) ^ (b[:-2] << 5)) % BUCKETS if len(b) > 2 else b[:0]


def train_letters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  train_rows: int = 20_000) -> LetterModel:
    """Letter statistics of at most ``train_rows`` documents with a known language.

    Without any the model knows one language, ``und`` (undetermined).
    """
    ensure_importable(docs.sparkSession)
    chosen = labelled_sample(docs.select(doc_id, utf8(text).alias("text")), docs, lang, train_rows, doc_id)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, language in zip(batch["text"], batch["label"]):
                sums[language] = sums.get(language, 0) + np.bincount(letter_triples(value), minlength=BUCKETS)
        for language, counts in sums.items():
            yield pd.DataFrame({"lang": language, "triple": np.flatnonzero(counts), "n": counts[counts > 0]})

    counts = (chosen.mapInPandas(count, "lang string, triple int, n bigint")
              .groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique()) or ["und"]
    table = np.full((BUCKETS, len(languages)), 0.5)
    for k, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[own["triple"], k] += own["n"]
    return LetterModel(languages, np.log(table / table.sum(0)))


def _normal(logs: list[Column]) -> list[Column]:
    """Probabilities from log weights."""
    top = F.greatest(*logs) if len(logs) > 1 else logs[0]
    raised = [F.exp(x - top) for x in logs]
    return [x / sum(raised[1:], raised[0]) for x in raised]


def identify_languages(pages: DataFrame, model: LetterModel, page_id: str = "page_id", url: str = "url",
                       html: str = "html", trust: int = 60, smoothing: float = 20.0) -> DataFrame:
    """Per page ``(page_id, language, probability, text_language, declared, host)``.

    ``smoothing`` is the number of pages that a parent level counts for.  A
    page's own share is taken out of its host's counts before they are used,
    so no text is counted twice.  Null or empty pages are judged by the rest
    of the evidence, addresses without a host by all pages; ties go to the
    first language in alphabetical order.  Repeated rows each get a row.
    """
    ensure_importable(pages.sparkSession)
    letters, n = pages.sparkSession.sparkContext.broadcast(model), len(model.languages)
    score = F.pandas_udf(lambda texts: pd.Series([letters.value.evidence(TAG.sub(b" ", t), trust) for t in texts]),
                         "array<double>")
    host = host_of(F.col(url))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html[^>]*?\slang=["']?([a-z]{2})""", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), host.alias("host"),
                        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                        F.regexp_extract(host, r"\.([a-z]{2})$", 1).alias("suffix"),
                        F.coalesce(declared, F.lit("")).alias("declared"), score(utf8(html)).alias("text"))
    own = [f"own{k}" for k in range(n)]
    rows = staged(rows.select("*", *[p.alias(c) for p, c in zip(_normal([F.col("text")[k] for k in range(n)]), own)]),
                  "page-evidence")

    def sums(*keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(f"{keys[0] if keys else 'all'}{k}") for k, c in enumerate(own)])

    # At most 677 declared languages and 677 two-letter suffixes.
    found = (rows.crossJoin(F.broadcast(sums())).join(F.broadcast(sums("declared")), "declared")
             .join(F.broadcast(sums("suffix")), "suffix").join(sums("domain"), "domain").join(sums("host"), "host"))

    def without_own(level: str) -> list[Column]:
        return [F.greatest(F.col(f"{level}{k}") - F.col(own[k]), F.lit(0.0)) for k in range(n)]

    def total(parts: list[Column]) -> Column:
        return sum(parts[1:], parts[0])

    everywhere = [x + 1 for x in without_own("all")]
    prior = [x / total(everywhere) for x in everywhere]
    for level in ("domain", "host"):
        counts = without_own(level)
        prior = [(c + smoothing * p) / (total(counts) + smoothing) for c, p in zip(counts, prior)]
        found = found.select("*", *[p.alias(f"{level}_share{k}") for k, p in enumerate(prior)])
        prior = [F.col(f"{level}_share{k}") for k in range(n)]
    logs = [F.col("text")[k] + F.log(prior[k]) + sum(
        (F.log((without_own(x)[k] + 1) / (everywhere[k] + 1)) for x in ("declared", "suffix")), F.lit(0.0))
        for k in range(n)]
    names = F.array(*[F.lit(x) for x in model.languages])
    scored = found.select("*", *[x.alias(f"log{k}") for k, x in enumerate(logs)]).select(
        "page_id", "host", "declared", F.array(*own).alias("by_text"),
        F.array(*_normal([F.col(f"log{k}") for k in range(n)])).alias("p"))

    def best(values: str) -> Column:
        return names[(F.array_position(values, F.array_max(values)) - 1).cast("int")]

    return scored.select("page_id", best("p").alias("language"), F.array_max("p").alias("probability"),
                         best("by_text").alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"),
                         "host")
