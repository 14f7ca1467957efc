"""Reject documents by simple limits and as robust multivariate outliers.

Each text gets a vector of statistics.  Per language and source, the centre
and spread of ordinary texts are estimated by the minimum covariance
determinant: of all halves of the texts, the one with the smallest spread,
found by repeatedly keeping the texts nearest to the current centre.  Texts
at a large Mahalanobis distance from it are rejected.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.llm.staging import staged
from deskqa.llm.text import spaced_words, utf8
from deskqa.session import ensure_importable

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the outlier test looks at, each about normally distributed in prose.
SHAPE = ("word_length", "symbol_share", "dup_line_share", "repeat_share", "capital_share", "distinct_share")
WINDOW = 8
# Spread that each statistic has at least, so that a group of very even texts
# does not reject harmless ones; repeats have their own limit beside this test.
LEAST_SPREAD = np.array([0.05, 0.05, 0.2, 0.2, 0.05, 0.05])
# Texts that one estimate is made from; larger groups are averaged over chunks.
CHUNK = 20_000


def text_statistics(text: bytes) -> tuple:
    """``COUNTS`` and ``SHAPE`` of one whole text."""
    words = spaced_words(text)
    n = len(words)
    if not n:
        return 0, 0, 0, 0, 0, *[0.0] * len(SHAPE)
    joined = b"".join(words)
    # Bytes 80 to BF continue a character.
    chars = len(joined.translate(None, bytes(range(0x80, 0xC0))))
    symbols = len(joined) - len(joined.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = len(lines) - len(set(lines))
    in_repeats = _words_in_repeats(words)
    capitals = len(joined) - len(joined.translate(None, bytes(range(65, 91))))
    distinct = len(set(words))
    return (n, chars, symbols, repeated, in_repeats, np.log(chars / n), np.sqrt(symbols / chars),
            np.sqrt(repeated / len(lines)), np.sqrt(in_repeats / n), np.sqrt(capitals / chars),
            np.log(distinct) / np.log(n + 1))


def _words_in_repeats(words: list[bytes]) -> int:
    """Words inside windows of eight words that the text has at least twice."""
    if len(words) <= WINDOW:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    windows = [line[a:b - 1] for a, b in zip([0, *ends], ends[WINDOW - 1:])]
    if len(set(windows)) == len(windows):
        return 0
    times, covered, past = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + WINDOW - max(at, past)
            past = at + WINDOW
    return covered


def robust_estimate(x: np.ndarray, core: float = 0.75, starts: int = 4,
                    steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the ``core`` share of rows with the least determinant."""
    n, d = x.shape
    h = max(1, int(np.ceil(core * n)))
    noise = np.diag(LEAST_SPREAD ** 2)
    middle = np.median(x, 0)
    spread = np.median(np.abs(x - middle), 0) + LEAST_SPREAD
    rng = np.random.default_rng(n)
    seeds = [np.argsort((((x - middle) / spread) ** 2).sum(1), kind="stable")[:h]]
    seeds += [rng.permutation(n)[:min(n, d + 1)] for _ in range(starts - 1)]
    best = None
    for rows in seeds:
        last = np.inf
        for _ in range(steps):
            centre = x[rows].mean(0)
            spread = (x[rows] - centre).T @ (x[rows] - centre) / len(rows) + noise
            far = ((x - centre) @ np.linalg.inv(spread) * (x - centre)).sum(1)
            size = np.linalg.slogdet(spread)[1]
            if len(rows) == h and size >= last - 1e-9:
                break
            last = size if len(rows) == h else np.inf
            rows = np.argpartition(far, h - 1)[:h]
        if best is None or size < best[0]:
            best = size, centre, spread, far
    _, centre, spread, far = best
    # Half of normal data lies within this squared distance.
    half = d * (1 - 2 / (9 * d)) ** 3
    return centre, spread * max(1.0, np.median(far) / half)


def _models(texts: DataFrame, prior_rows: int) -> DataFrame:
    """Centre and inverse covariance of each (lang, source).

    A group's estimate is drawn towards that of its language as if that had
    been seen in ``prior_rows`` more texts.
    """
    d = len(SHAPE)
    groups = texts.groupBy("lang", "source").agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))

    def estimate(chunk: pd.DataFrame) -> pd.DataFrame:
        # Ordered by value, so that the estimate does not depend on how rows arrive.
        shapes = np.array(sorted(map(tuple, chunk["shape"])))
        centre, spread = robust_estimate(shapes)
        return pd.DataFrame([(chunk["lang"].iloc[0], chunk["source"].iloc[0], len(chunk), [*centre, *spread.ravel()])],
                            columns=["lang", "source", "n", "estimate"])

    chunks = (texts.join(groups, ["lang", "source"])
              .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "shape"), "chunks"))
              .repartition("lang", "source", "chunk").groupBy("lang", "source", "chunk")
              .applyInPandas(estimate, "lang string, source string, n bigint, estimate array<double>"))
    parts = range(d + d * d)
    sums = [F.sum(F.col("estimate")[k] * F.col("n")).alias(f"e{k}") for k in parts]
    own = staged(chunks.groupBy("lang", "source").agg(F.sum("n").alias("n"), *sums), "estimates")
    whole = own.groupBy("lang").agg(F.sum("n").alias("all_n"), *[F.sum(f"e{k}").alias(f"all{k}") for k in parts])
    mixed = own.join(whole, "lang").select("lang", "source", F.array(*[
        (F.col(f"e{k}") + prior_rows * F.col(f"all{k}") / F.col("all_n")) / (F.col("n") + prior_rows)
        for k in parts]).alias("estimate"))

    @F.pandas_udf("array<double>")
    def inverted(estimates: pd.Series) -> pd.Series:
        return pd.Series([[*e[:d], *np.linalg.inv(np.reshape(e[d:], (d, d))).ravel()] for e in estimates])

    return mixed.select("lang", "source", inverted("estimate").alias("model"))


def with_quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       source: str = "source", least_words: int = 20, most_repeated: int = 30,
                       farthest: float = 5.3, prior_rows: int = 200) -> DataFrame:
    """Per document its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts under ``least_words`` words or with over
    ``most_repeated`` percent of words in repeated passages; the others are
    kept up to a Mahalanobis distance of ``farthest``, which one normal text in
    ten thousand exceeds.  Null and empty texts have no words and fail.  Null
    languages and sources form groups of their own; repeated rows are judged
    alike; an empty table gives no rows.
    """
    ensure_importable(docs.sparkSession)

    def measure(texts: pd.Series) -> pd.DataFrame:
        found = [text_statistics(t) for t in texts]
        return pd.DataFrame([(*f[:len(COUNTS)], list(f[len(COUNTS):])) for f in found], columns=[*COUNTS, "shape"])

    schema = ", ".join(f"{c} bigint" for c in COUNTS) + ", shape array<double>"
    group = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(k) for k, c in (("lang", lang), ("source", source))]
    measured = docs.select(F.col(doc_id).alias("doc_id"), *group,
                           F.pandas_udf(measure, schema).asNondeterministic()(utf8(text)).alias("found"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = staged(measured.select("doc_id", "lang", "source", "found.*").withColumn("base_failed", failed), "statistics")
    models = _models(rows.where("not base_failed").select("doc_id", "lang", "source", "shape"), prior_rows)
    d = range(len(SHAPE))
    off = [F.col("shape")[k] - F.col("model")[k] for k in d]
    far = sum((off[i] * off[j] * F.col("model")[len(SHAPE) * (i + 1) + j] for i in d for j in d), F.lit(0.0))
    distance = F.when(~F.col("base_failed"), F.sqrt(F.greatest(far, F.lit(0.0))))
    return (rows.join(models, ["lang", "source"], "left").select("doc_id", *COUNTS, "base_failed",
                                                                 distance.alias("distance"))
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)))
