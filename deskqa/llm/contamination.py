"""Find benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words.  A document
contains a window only if it contains every word shingle of it, so looking
for one shingle is enough to find all candidates; the window's rarest
shingle in the corpus gives the fewest.  At each place where a document has
that shingle, the window's position and length fix the only place where the
window could lie, and the words there are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.llm.text import free_name, plain_words, utf8
from deskqa.session import ensure_importable

_MATCH = "struct<n_words:bigint,spans:array<struct<first:bigint,past:bigint>>,items:array<string>>"


def _shingles(words: list[bytes], size: int):
    return zip(*(words[k:] for k in range(size)))


def _windows(words: list[bytes], window: int, shingle: int):
    """(first word, number of words, shingle size) of each window of an item."""
    size = min(window, len(words))
    for first in range(len(words) - size + 1 if words else 0):
        yield first, size, min(shingle, size)


def _corpus_counts(docs: DataFrame, text: str, wanted) -> Counter:
    """How often each wanted shingle occurs in all documents."""
    def count(batches):
        found = Counter()
        for batch in batches:
            for value in batch[text]:
                words = plain_words(value)
                for size, numbers in wanted.value.items():
                    found.update(filter(None, map(numbers.get, _shingles(words, size))))
        yield pd.DataFrame({"shingle": list(found), "n": list(found.values())}, dtype="int64")

    counts = docs.select(utf8(text).alias(text)).mapInPandas(count, "shingle bigint, n bigint")
    return Counter({r.shingle: r.n for r in counts.groupBy("shingle").agg(F.sum("n").alias("n")).collect()})


def _block_matcher(docs: DataFrame, text: str, items: list[tuple[str | None, list[bytes]]],
                   window: int, shingle: int):
    """A pandas UDF that finds the windows of these items in a text."""
    sc = docs.sparkSession.sparkContext
    numbers: dict[int, dict] = defaultdict(dict)
    for _, words in items:
        size = min(shingle, window, len(words))
        for s in _shingles(words, size) if size else ():
            numbers[size].setdefault(s, sum(map(len, numbers.values())) + 1)
    counts = _corpus_counts(docs, text, sc.broadcast(dict(numbers))) if numbers else Counter()
    prefixes: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for k, (_, words) in enumerate(items):
        ranked = [(counts[numbers[size][s]], numbers[size][s]) for size in [min(shingle, window, len(words))]
                  if size for s in _shingles(words, size)]
        for first, n, size in _windows(words, window, shingle):
            at = min(range(first, first + n - size + 1), key=ranked.__getitem__)
            if ranked[at][0]:
                prefixes[size][tuple(words[at:at + size])].append((at - first, k, first, n))
    index = sc.broadcast((items, {size: dict(p) for size, p in prefixes.items()}))

    def find(value: bytes):
        known, by_size = index.value
        words = plain_words(value)
        spans, ids = set(), set()
        for size, probe in by_size.items():
            for at, s in enumerate(_shingles(words, size)):
                if s in probe:
                    for offset, k, first, n in probe[s]:
                        start = at - offset
                        if start >= 0 and words[start:start + n] == known[k][1][first:first + n]:
                            spans.add((start, start + n))
                            ids.add(known[k][0])
        merged: list[list[int]] = []
        for a, b in sorted(spans):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
            else:
                merged.append([a, b])
        return len(words), [tuple(s) for s in merged], sorted(ids - {None})

    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find(t) for t in texts], columns=["n_words", "spans", "items"])

    return F.pandas_udf(match, _MATCH).asNondeterministic()


def _covered(spans: Column) -> Column:
    """Words covered by sorted spans that may overlap."""
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("past"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0).cast("bigint"), s.past - F.greatest(s.first, a.past))).alias("n"),
        F.greatest(a.past, s.past).alias("past"))).n


def with_contamination(docs: DataFrame, benchmark: DataFrame, name: str = "contamination",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window: int = 10, shingle: int = 5, block_bytes: int = 2_000_000) -> DataFrame:
    """Add a struct ``(n_words, n_hit, items)`` per document.

    ``n_hit`` counts the document's words inside any occurrence of an item
    window, ``items`` lists the ids of the items found, sorted as strings.
    An item shorter than ``window`` is one window.  The benchmark is taken
    in blocks of about ``block_bytes`` of text, so what each task holds
    stays bounded for a benchmark of any size.

    Null or empty texts have no words and match nothing.  Repeated
    documents are judged one by one; repeated items count once by id; an
    item without id still marks words but is not listed.  An empty
    benchmark marks nothing.  ``name`` must be a free column name.
    """
    ensure_importable(docs.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), utf8(item_text).alias("words")).distinct()
    size = items.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    found = []
    for b in range(blocks):
        block = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == b).collect()
        udf = _block_matcher(docs, text, [(r.id, plain_words(bytes(r.words))) for r in block], window, shingle)
        found.append(free_name(docs, f"block{b}"))
        docs = docs.withColumn(found[-1], udf(utf8(text)))
    spans = F.array_sort(F.flatten(F.array(*[F.col(c).spans for c in found])))
    ids = reduce(F.array_union, [F.col(c)["items"] for c in found])
    return docs.withColumn(name, F.struct(
        F.col(found[0]).n_words.alias("n_words"), _covered(spans).alias("n_hit"),
        F.array_sort(ids).alias("items"))).drop(*found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents without any benchmark window, columns unchanged."""
    name = free_name(docs, "contamination")
    return with_contamination(docs, benchmark, name, **options).where(F.col(name).n_hit == 0).drop(name)
