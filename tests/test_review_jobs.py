"""Checks, comparisons and trials around published datasets."""

import json
import re
import tempfile
import pytest
from pyspark.sql import functions as F

from deskqa.operators import dataset as D
from deskqa.operators.names import name_occurrences
from deskqa.operators.rules import load_rule_sets
from deskqa.plans import dataset, generate, review
from deskqa.sources.settings import parse_settings
from deskqa.sources.tables import read_table


def free_names(text, names):
    """Names that stand free in a text, with their counts, each name searched by itself."""
    text = re.sub(r"\[(EMAIL|NAME|USER)\]", "\x00", text or "").lower()
    found = {n: len(re.findall(rf"(?<![^\W]){re.escape(n)}(?![^\W])", text)) for n in names}
    return {n: c for n, c in found.items() if c}


def test_names_are_found_where_they_stand_free(spark):
    # Names and texts made up for the test.
    names = ["jdoe", "doe, jane", "ann", "user", "a b c d e f", "(!)", r"x\e1", "ünal", "anna-lena k."]
    texts = ["JDoe asked jdoe.", "jdoe2 _jdoe", "Doe, Jane (jdoe)", "[USER] and user [user]", None, "", "a b c d e f g",
             r"see (!) and X\E1 now", "Ünal/ünal ann ann", "Anna-Lena K.x anna-lena k. k", "ann " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    dictionary = spark.createDataFrame([(n,) for n in names], "user_name string")
    got = {}
    for r in name_occurrences(rows, dictionary, "id").collect():
        got.setdefault(r.id, {})[r.user_name] = r.occurrences
    assert got == {k: f for k, t in enumerate(texts) if (f := free_names(t, names))}
    assert got[0] == {"jdoe": 2} and got[3] == {"user": 2} and 1 not in got


def test_run_differences(spark, tables):
    tickets, replies = read_table(spark, tables, "tickets"), read_table(spark, tables, "model_replies")
    runs = []
    for answers in (replies, replies.where("request_id % 3 > 0").withColumn(
            "generated_text", F.replace("generated_text", F.lit('"summary": "'), F.lit('"summary": "In short: ')))):
        accepted, _, scored = dataset.replayed(tickets, answers)
        runs.append((D.ticket_outcomes(scored, accepted), accepted))
    (before, first), (after, second) = [({r.source_path: r for r in o.collect()}, {r.source_path: r for r in a.collect()})
                                        for o, a in runs]
    want = {}
    for path in before:
        a, b = before[path], after[path]
        both = path in first and path in second
        changed = [c for c in D.QA_COLUMNS if first[path][c] != second[path][c]] if both else []
        if changed or (a.status, a.quality_score) != (b.status, b.quality_score):
            want[path] = (a.status, b.status, a.quality_score, b.quality_score, changed)
    got = {r.source_path: tuple(r)[1:] for r in review.run_differences(*runs).collect()}
    assert want and got == want
    swapped = {r.source_path: tuple(r)[1:] for r in review.run_differences(*runs[::-1]).collect()}
    assert swapped == {p: (b, a, y, x, c) for p, (a, b, x, y, c) in got.items()}
    assert review.run_differences(runs[0], runs[0]).count() == 0


def test_failed_calls_are_set_aside_and_asked_again(spark, tables):
    tickets, base = read_table(spark, tables, "tickets"), tempfile.mkdtemp(prefix="outage-")

    def grader(requests):
        # Made-up outage: every third ticket's first call fails.
        down = (F.pmod(F.xxhash64("source_path"), F.lit(3)) == 0) & F.col("sent").isNull()
        return requests.select("source_path", F.when(~down, F.lit('{"score": 90}')).alias("generated_text"),
                               F.when(down, F.lit("failed")).otherwise(F.lit("answered")).alias("status"), F.lit(2).alias("sends"))

    def writer(requests):
        return requests.select("source_path", F.lit('{"question": "q", "answer": "a"}').alias("generated_text"))

    def run(k):
        return generate.run_qa_dataset(spark, tickets, grader, writer, f"{base}/stage", out_dir=f"{base}/{k}/a", rejected_dir=f"{base}/{k}/r")

    first, total = run(1), tickets.count()
    failed = {r.source_path for r in first.failed_calls.collect()}
    report = first.report.first()
    assert 0 < len(failed) < total and (report.failed, report.accepted, report.rejected) == (len(failed), total - len(failed), 0)
    assert first.rejected.count() == 0 and failed.isdisjoint(r.source_path for r in first.accepted.collect())
    second = run(2)
    assert {r.source_path for r in second.outcomes.where("quality_asked").collect()} == failed
    assert second.accepted.count() == total and second.failed_calls.isEmpty()
    assert {r.quality_sends for r in second.outcomes.collect()} == {2, 4}


def test_settings_files():
    shipped = generate.DatasetConfig()
    assert parse_settings("context_max_chars = 24000") == shipped
    edited = parse_settings("[quality]\nscore_threshold = 60\ntemperature = 1\n[retrieval]\ntop_k = 5")
    assert (edited.context_chars, edited.threshold, edited.quality.temperature, edited.top_k) == (12000, 60, 1.0, 5)
    for text in ("x = 1", "[quality]\nscore_threshold = 101", "[quality]\nscore_threshold = '60'", "[", "[qa]\nmax_tokens = true",
                 "context_max_chars = 0"):
        with pytest.raises(ValueError):
            parse_settings(text)
