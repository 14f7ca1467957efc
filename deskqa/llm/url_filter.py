"""Block or allow web pages by their address.

Rules for hosts and paths come first.  Addresses without a rule are judged by
their words: concatenated names are split into the likeliest words by a
unigram model (Viterbi), and multinomial naive Bayes scores the words of host
and path.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.llm.staging import staged
from deskqa.llm.text import free_name, plain_words, utf8
from deskqa.session import ensure_importable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of advertising, tracking, gambling and adult addresses: an address
# with one of them is a training example of an address to block.
BLOCK_WORDS = frozenset(
    "ad ads adserver adult advert affiliate banner bet betting casino clickbait doubleclick escort gambling "
    "jackpot malware nude phishing poker popup porn promo sex slots spam sponsor track tracker tracking "
    "warez xxx".split())
TAG = re.compile(rb"<(script|style)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
LONGEST_WORD = 24
# A word of addresses counts as if it had been seen this often more, in blocked
# and other addresses alike.
SMOOTHING = 5.0
# Parts that the rows of one common name, word or address are dealt into.
SALTS = 16


def host_of(url: Column) -> Column:
    """The lower-cased host, empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (such as ``example.net/en/``) that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class Splitter:
    """Splits concatenated names into their likeliest words.

    ``total`` is the number of running words behind ``counts``, if those are only a part.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None):
        self.total = total or sum(counts.values()) + 1
        self.known = {w: log(n / self.total) for w, n in counts.items()}

    def _cost(self, word: str) -> float:
        return self.known.get(word, -log(self.total) - 2.3 * len(word))

    def split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(max((best[start][0] + self._cost(name[start:end]), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def word_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """Counts of the words of all pages' texts, for splitting names: ``word``, ``n``."""
    def count(batches):
        for batch in batches:
            found = Counter()
            for page in batch["html"]:
                found.update(w for w in plain_words(TAG.sub(b" ", page)) if len(w) <= LONGEST_WORD)
            yield pd.DataFrame({"word": pd.Series([w.decode("utf-8", "replace") for w in found], dtype="object"),
                                "n": pd.Series(list(found.values()), dtype="int64")})

    return (pages.select(utf8(html).alias("html")).mapInPandas(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")))


def split_names(names: DataFrame, counts: DataFrame, block_words: frozenset[str]) -> DataFrame:
    """The words of each distinct ``name``: ``name``, ``words``."""
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.max("n"), F.lit(1)).alias("top")).first()
    total, floor = size.total + 1, max(1, size.top // 100)
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - F.col("at") + 1))
    parts = starts.select("name", F.explode(F.transform(lengths, lambda n: F.substring("name", F.col("at"), n))).alias("word"))
    known = parts.distinct().join(counts, "word").groupBy("name").agg(
        F.collect_list(F.struct("word", "n")).alias("known"))

    def split(batches):
        for batch in batches:
            words = []
            for name, found, numbers in zip(batch["name"], batch["known"], batch["n"]):
                mine = dict(zip(found, numbers)) if found is not None else {}
                # Words to block are known to the splitter even where texts avoid them.
                mine |= {w: max(floor, mine.get(w, 1)) for w in block_words if w in name}
                words.append(Splitter(mine, total).split(name))
            yield pd.DataFrame({"name": batch["name"], "words": words})

    return names.join(known, "name", "left").select(
        "name", F.col("known.word").alias("known"), F.col("known.n").alias("n")).mapInPandas(split, "name string, words array<string>")


def _spread_join(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join to a table with one row per key, where ``rows`` may hold very many of one key."""
    salt = free_name(rows, "salt")
    dealt = rows.withColumn(salt, F.monotonically_increasing_id() % SALTS)
    copies = table.withColumn(salt, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))))
    return dealt.join(copies, [key, salt], how).drop(salt)


def address_scores(addresses: DataFrame, counts: DataFrame, block_words: frozenset[str]) -> tuple[DataFrame, float]:
    """Log odds for blocking each address by its words, and those of an address without words.

    ``addresses`` has ``address`` (a key), ``host``, ``path`` and ``n``, the number of its pages.
    """
    def names(text: str, in_host: bool):
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1)),
                           lambda x: F.struct(x.alias("name"), F.lit(in_host).alias("in_host")))

    tokens = staged(addresses.select("address", "n", F.explode(F.concat(names("host", True), names("path", False))).alias("t"))
                    .select("address", "n", "t.*"), "address-names")
    splits = staged(split_names(tokens.select("name").distinct(), counts, block_words), "split-names")
    word = F.explode("words").alias("word")
    words = _spread_join(tokens, splits, "name").select("address", "n", "in_host", word)
    to_block = F.col("word").isin(sorted(block_words))
    # Words of the host carry a mark.
    marked = F.when(F.col("in_host"), F.concat("word", F.lit("."))).otherwise(F.col("word"))
    words = staged(words.select("address", "n", marked.alias("word"), to_block.alias("to_block")), "address-words")
    labels = words.groupBy("address").agg(F.bool_or("to_block").alias("bad"))
    per_word = staged(words.join(labels, "address").groupBy("word").agg(
        F.sum(F.when(F.col("bad"), F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("bad"), 0).otherwise(F.col("n"))).alias("good")), "address-word-counts")
    seen = per_word.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).first()
    pages = addresses.join(labels, "address", "left").agg(
        F.sum(F.when(F.col("bad"), F.col("n"))).alias("bad"), F.sum("n").alias("all")).first()
    blocked = pages.bad or 0
    prior = log((blocked + 1) / ((pages["all"] or 0) - blocked + 1))
    if not seen.bad or not seen.good:
        return addresses.select("address", F.lit(prior).alias("score")), prior
    every = seen.bad + seen.good

    def frequency(label: str, total: int):
        return F.log((F.col(label) + SMOOTHING * total / every) / total)

    weights = per_word.select("word", (frequency("bad", seen.bad) - frequency("good", seen.good)).alias("weight"))
    scores = _spread_join(words.select("address", "word"), weights, "word").groupBy("address").agg(
        (F.sum("weight") + prior).alias("score"))
    return scores, prior


def judge_pages(pages: DataFrame, rules: dict[str, str], name: str = "address", url: str = "url",
                html: str = "html", block_words: frozenset[str] = BLOCK_WORDS) -> DataFrame:
    """Add a struct ``(host, path, rule, score, verdict)`` per page.

    ``rules`` maps rules to ``allow`` or ``block``.  ``score`` is the log odds
    for blocking by the words of the address.  A null address, or one
    without ``://``, has empty host and path and is allowed; so is any
    page when no address holds a word to block.  Repeated rows share a verdict and
    an empty table stays empty.
    """
    ensure_importable(pages.sparkSession)
    found, key = free_name(pages, f"{name}_found"), free_name(pages, f"{name}_key")
    host, path = F.col(f"{found}.host"), F.col(f"{found}.path")
    judged = pages.withColumn(found, F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")))
    judged = judged.withColumn(key, F.md5(F.concat(host, path)))
    addresses = staged(judged.groupBy(F.col(key).alias("address"), host.alias("host"), path.alias("path")).agg(
        F.count("*").alias("n")), "addresses")
    scores, prior = address_scores(addresses, staged(word_counts(pages, html), "word-counts"), block_words)
    score = free_name(pages, f"{name}_score")
    judged = _spread_join(judged, scores.select(F.col("address").alias(key), F.col("score").alias(score)), key, "left")
    judged = judged.withColumn(found, F.struct(
        host.alias("host"), path.alias("path"), rule_of(host, path, rules).alias("rule"),
        F.coalesce(score, F.lit(prior)).alias("score"))).drop(key, score)
    rule = F.col(f"{found}.rule")
    decided = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[rule] if rules else F.lit(None)
    verdict = F.coalesce(decided, F.when((F.col(f"{found}.score") > 0) & (host != ""), "block").otherwise("allow"))
    return judged.withColumn(name, F.struct(f"{found}.*", verdict.alias("verdict"))).drop(found)
