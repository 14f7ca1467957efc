"""Ticket jobs compared with plain-Python statements of their rules."""

import json

import pytest
from deskqa.plans import tickets as jobs


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_validate_rule_sets_flags_draft(spark, tables):
    rows = jobs.validate_rule_sets(spark, tables).collect()
    problems = {(r.rule_set, r.problem) for r in rows}
    assert ("draft", "bad_pattern") in problems
    assert ("draft", "bad_date") in problems
    assert ("draft", "unknown_section") in problems
    assert not any(p[0] == "site" and p[1] in ("bad_pattern", "bad_date", "unknown_section")
                   for p in problems)


@pytest.fixture(scope="module")
def contexts(spark, tables):
    return {k: r["ticket_context"] for (k,), r in by_key(
        jobs.build_ticket_context(spark, tables, 24000), "source_path").items()}
