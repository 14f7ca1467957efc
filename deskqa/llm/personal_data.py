"""Personal data in texts: strict patterns, and looser forms judged without hand labels.

Strict matches always count.  Looser forms (``ann (at) mail dot org``, phone
numbers without a country code, cards in unusual groups) are candidates.
Labelers built from patterns, gazetteers and nearby words vote on each
candidate or abstain.  Expectation-maximisation over all votes of the corpus
estimates how reliable each labeler is and so how likely each candidate is
real.  A linear classifier trained on these likelihoods, which sees form and
nearby words but no votes, decides.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.llm import linear
from deskqa.llm.staging import staged
from deskqa.session import ensure_importable

KINDS = ("email", "ip", "card", "phone")

# Strict forms.  A match that fails its check below is dropped.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MAILBOX_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"

NUMBER = re.compile(r"[0-9]+")

# Looser forms: addresses spelt out around one of the marks, and numbers.
AT_MARKS = (" at ", "(at)", "[at]")
SPELT_HOST = re.compile(r" ?[A-Za-z0-9-]{1,63}(?:(?: ?[(\[]dot[)\]] ?| dot |\.)[A-Za-z0-9-]{1,63})+")
LOOSE = {
    "ip": re.compile(r"[0-9]{1,3}(?:(?:\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"[0-9]{4}(?:[ .-]{0,3}[0-9]{4}){3}(?![0-9])"),
    "phone": re.compile(r"\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,5}(?![0-9A-Za-z])"),
}

# Endings of hosts that take mail, first digits of payment cards.
HOST_ENDINGS = frozenset("at au be biz br ca ch cn com de dk edu es eu fi fr gov ie in info int io it jp mx net nl no nz "
                         "org pl pt ru se uk us".split())
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
# Words that announce a kind, in English, German, French and Spanish, and words that announce other numbers.
CUES = {
    "email": frozenset("address adresse contact contacto correo courriel email kontakt mail mailto reach write".split()),
    "ip": frozenset("address adresse dirección host ip ping server serveur servidor".split()),
    "card": frozenset("amex card carte credit debit karte kreditkarte mastercard tarjeta visa".split()),
    "phone": frozenset("call cell fax handy mobil mobile phone ring tel telefon telephone teléfono téléphone whatsapp".split()),
}
OTHER_CUES = frozenset("article batch chapter doi figure invoice isbn issn item order page part rechnung release section "
                       "serial ticket tracking version".split())
WORD = re.compile(r"[^\W\d_]+")

# Candidates that the final classifier is trained on, chosen by a hash.
TRAINING_ROWS = 10_000
FORM_FEATURES, WORD_FEATURES = 192, 64

SPANS = "array<struct<kind string, start int, end int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in number[-2::-2]]
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    """The check that a strict match has to pass."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    if kind == "card":
        number = digits(found) if len(found) <= 40 else ""
        return 14 <= len(number) <= 19 and passes_luhn(number)
    return kind == "email" or 10 <= len(digits(found)) <= 15


def _places(text: str, mark: str) -> Iterator[int]:
    at = text.find(mark)
    while at >= 0:
        yield at
        at = text.find(mark, at + 1)


def _mailbox(text: str, free: int, end: int) -> int:
    """Where the mailbox name that ends at ``end`` starts, not before ``free``."""
    return free + len(text[free:end].rstrip(MAILBOX_CHARACTERS))


def _emails(text: str) -> Iterator[int]:
    """Where matches of :data:`EMAIL` may start: at the mailbox name before each @."""
    free = 0
    for at in _places(text, "@"):
        if (start := _mailbox(text, free, at)) < at:
            yield start
        free = at + 1


def _matches(pattern: re.Pattern, text: str, starts) -> Iterator[re.Match]:
    """Leftmost matches without overlap, tried at ``starts`` or, inside the match before, at its end."""
    free = 0
    for start in starts:
        found = pattern.match(text, max(start, free))
        if found:
            free = found.end()
            yield found


def strict_spans(text: str) -> list[Span]:
    """All valid strict matches, by start and then kind."""
    numbers = [m.start() for m in NUMBER.finditer(text)]
    tried = {"email": (EMAIL, _emails(text)), "ip": (IP, numbers), "card": (CARD, numbers),
             "phone": (PHONE, _places(text, "+"))}
    return in_order([Span(kind, *m.span()) for kind, (pattern, starts) in tried.items()
                     for m in _matches(pattern, text, starts) if is_valid(kind, m[0])])


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def loose_spans(text: str, taken: list[Span]) -> list[Span]:
    """Candidates in looser forms that touch none of ``taken`` and not each other."""
    found = []
    for mark in AT_MARKS:
        for at in _places(text, mark):
            end = at - (text[at - 1:at] == " ")
            start = _mailbox(text, max(0, end - 64), end)
            host = SPELT_HOST.match(text, at + len(mark))
            if start < end and host:
                found.append(Span("email", start, host.end()))
    numbers = [m.start() - (text[m.start() - 1:m.start()] == "(") for m in NUMBER.finditer(text)]
    for kind, pattern in LOOSE.items():
        found += [Span(kind, *m.span()) for m in _matches(pattern, text, numbers)
                  if kind != "phone" or 9 <= len(digits(m[0])) <= 15]
    free, kept, others = 0, [], iter(taken)
    other = next(others, None)
    for span in in_order(found):
        while other and other.end <= span.start:
            other = next(others, None)
        if span.start >= free and not (other and other.start < span.end):
            kept.append(span)
            free = span.end
    return kept


def is_ruled_out(text: str, span: Span) -> bool:
    """Whether a candidate's checksum fails, which settles it."""
    return span.kind == "card" and not passes_luhn(digits(text[span.start:span.end]))


def votes(text: str, span: Span, strict: bool) -> str:
    """One vote for each labeler: + for personal data, - against, 0 for none.

    In order: strict pattern with its check, usual grouping, gazetteer,
    announcing words, and what stands directly beside the span.
    """
    kind, found = span.kind, text[span.start:span.end]
    number, before = digits(found), text[max(0, span.start - 40):span.start]
    near = {w.lower() for w in WORD.findall(before)[-4:]}
    grouped = {
        "email": bool(re.search(r"@|[(\[{]at|dot", found, re.I)),
        "ip": ":" in found or all(int(p) <= 255 for p in re.findall("[0-9]{1,9}", found)),
        "card": bool(re.fullmatch(r"[0-9]{14,19}|[0-9]{4}([ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}", found)),
        "phone": bool(re.match(r"\+|00|0[1-9]|\(", found) or re.fullmatch(r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}", found)),
    }[kind]
    listed = {
        "email": re.split(r"[^A-Za-z0-9-]+", found.lower())[-1] in HOST_ENDINGS,
        "ip": ":" in found or not number.startswith("0"),
        "card": number.startswith(CARD_STARTS),
        "phone": None,
    }[kind]
    beside = text[max(0, span.start - 1):span.start] + text[span.end:span.end + 1]
    return "".join((
        "+" if strict else "-" if is_ruled_out(text, span) else "0",
        "+" if grouped else "-",
        "0" if listed is None else "+" if listed else "-",
        "+" if near & CUES[kind] else "-" if near & OTHER_CUES else "0",
        "-" if re.search(r"[\w=#/]", beside) else "+",
    ))


def features(text: str, span: Span) -> list[int]:
    """Numbers of the features a span has: its form, then the words around it."""
    found = text[span.start:span.end]
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", lambda m: str(min(9, len(m[0]))), found[:40]))
    before, after = text[max(0, span.start - 40):span.start], text[span.end:span.end + 20]
    form = [shape, f"digits {len(digits(found))}", f"sum {passes_luhn(digits(found[:40]))}", f"before {before[-1:].isalnum()}",
            f"after {after[:1].isalnum()}", f"end {re.split('[^A-Za-z0-9]+', found.lower())[-1] if span.kind == 'email' else ''}", ""]
    words = [w.lower() for w in WORD.findall(before)[-3:] + WORD.findall(after)[:1]]
    return sorted({zlib.crc32(f"{span.kind} {f}".encode()) % FORM_FEATURES for f in form}
                  | {FORM_FEATURES + zlib.crc32(f"{span.kind} {w}".encode()) % WORD_FEATURES for w in words})


def matrix(rows: list[list[int]]) -> np.ndarray:
    out = np.zeros((len(rows), FORM_FEATURES + WORD_FEATURES), np.float32)
    for line, row in zip(out, rows):
        line[np.asarray(row, int)] = 1
    return out


def likelihoods(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely each combination of votes means personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  At the start, and as
    weak evidence throughout, each is believed right more often than wrong.
    The first one, a strict pattern with its checksum, is always right.
    """
    patterns = list(counts)
    if not patterns:
        return {}
    amount = np.array([counts[p] for p in patterns], float)
    seen = np.array([[["-0+".index(v) == k for k in range(3)] for v in p] for p in patterns], float)
    belief = np.array([[1.0, 2.0, 4.0], [4.0, 2.0, 1.0]])[:, None]
    rates, share = belief / belief.sum(axis=2, keepdims=True) * np.ones((2, seen.shape[1], 1)), 0.5
    for _ in range(rounds):
        score = np.einsum("plv,clv->pc", seen, np.log(rates)) + np.log([share, 1 - share])
        real = 1 / (1 + np.exp(np.clip(score[:, 1] - score[:, 0], -500, 500)))
        real = np.select([seen[:, 0, 0] == 1, seen[:, 0, 2] == 1], [0.0, 1.0], real)
        weights = np.array([amount * real, amount * (1 - real)])
        rates = np.einsum("cp,plv->clv", weights, seen) + belief
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weights[0].sum() + 1) / (amount.sum() + 2)
    return dict(zip(patterns, real.tolist()))


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"].dropna():
            strict = strict_spans(text)
            rows += [(s.kind, votes(text, s, True), features(text, s)) for s in strict]
            rows += [(s.kind, votes(text, s, False), features(text, s)) for s in loose_spans(text, strict)]
        yield pd.DataFrame(rows, columns=["kind", "votes", "features"])


def train(docs: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of the span classifier, learned from the texts themselves.

    Votes are counted over all documents; the classifier is fitted on at most
    ``rows`` different candidates.  Without any candidate it accepts none.
    """
    ensure_importable(docs.sparkSession)
    found = staged(docs.select(F.col(text).cast("string").alias("text")).mapInPandas(
        _candidates, "kind string, votes string, features array<int>"), "candidates")
    counts: dict[str, dict[str, int]] = {kind: {} for kind in KINDS}
    for kind, pattern, count in found.groupBy("kind", "votes").count().collect():
        counts[kind][pattern] = count
    likely = {kind: likelihoods(patterns) for kind, patterns in counts.items()}
    sample = found.distinct().orderBy(F.xxhash64("kind", "votes", "features"), "kind", "votes").limit(rows).collect()
    if not sample:
        return np.append(np.zeros(FORM_FEATURES + WORD_FEATURES), -30.0)
    return linear.fit(matrix([r.features for r in sample]), np.array([likely[r.kind][r.votes] for r in sample]))


def spans(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """The personal data in a text: struct of ``strict`` and ``added`` spans.

    Places are code points, the end exclusive; both lists are ordered by
    start, then kind.  Null and empty texts have no spans.
    """
    ensure_importable(docs.sparkSession)

    @F.pandas_udf(f"strict {SPANS}, added {SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        strict = [strict_spans(t) if t else [] for t in texts]
        loose = [[c for c in loose_spans(t, s) if not is_ruled_out(t, c)] if t else [] for t, s in zip(texts, strict)]
        rows = [features(t, s) for t, found in zip(texts, loose) for s in found]
        accepted = iter(linear.probability(matrix(rows), weights) >= 0.5)
        added = [[s for s in found if next(accepted)] for found in loose]
        return pd.DataFrame({name: pd.Series([[s._asdict() for s in found] for found in lists], dtype=object)
                             for name, lists in (("strict", strict), ("added", added))})

    return find(F.col(text).cast("string"))


def with_personal_data(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Documents with their spans, found by a classifier trained on them, as column ``name``.

    A column that has this name already is replaced.  Repeated rows are
    treated alike.
    """
    return docs.withColumn(name, spans(docs, train(docs, text), text))
