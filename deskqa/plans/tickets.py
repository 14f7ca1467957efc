"""Ticket-table jobs: normalization, rules, threads, context, redaction,
summaries, search, paging, lookup and de-duplication.

Every job takes ``(spark, tables_dir)`` and reads ``tickets`` (and, where
rules apply, ``rule_entries``) from that folder.  All of them are map-only
passes over the ticket table except where a count or a per-number
reduction is the point of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.functions.text import (BOILERPLATE_CLOSE_NOTES, REDACTION_RULES, is_boilerplate, norm,
                                   redact, truncate_at_sentence)
from deskqa.operators import records, rules, threads
from deskqa.operators.context import DEFAULT_CONTEXT_CHARS, build_ticket_context as _context
from deskqa.operators.context import with_ticket_context
from deskqa.sources.tables import read_table

SITE = "site"

NORMALIZED_FIELDS = ("number", "state", "category", "subcategory", "u_resource", "close_code",
                     "contact_type", "assignment_group", "short_description", "opened_at")


def _tickets(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "tickets")


def _site_rules(spark, tables_dir, name: str = SITE) -> rules.RuleSet:
    return rules.load_rule_sets(read_table(spark, tables_dir, "rule_entries"), names=[name])[0]


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and category fields with nulls as '' and white space stripped."""
    t = _tickets(spark, tables_dir)
    return t.select("source_path", *[norm(F.col("incident_fields")[f]).alias(f)
                                     for f in NORMALIZED_FIELDS])


def filter_opened_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets opened on or after the site cutoff, compared as text."""
    rs = _site_rules(spark, tables_dir)
    t = _tickets(spark, tables_dir).select(
        "source_path", norm(F.col("incident_fields.opened_at")).alias("opened_at"))
    return t.where(rules.opened_since(F.col("opened_at"), rs.min_opened_date))


def filter_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets whose state is allowed by the site rule set, ignoring case."""
    rs = _site_rules(spark, tables_dir)
    t = _tickets(spark, tables_dir).select(
        "source_path", norm(F.col("incident_fields.state")).alias("state"))
    return t.where(rules.state_allowed(F.lower("state"), rs.allowed_states))


def filter_allow_deny(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per ticket and field against the site allow/deny lists."""
    rs = _site_rules(spark, tables_dir)
    inc = F.col("incident_fields")
    verdicts = []
    for fname, section, has_allow in rules.ALLOW_DENY_FIELDS:
        value = norm(inc[fname])
        allowed = rs.allowed.get(section, frozenset()) if has_allow else frozenset()
        verdicts.append(F.struct(F.lit(fname).alias("field"), value.alias("value"),
                                 rules.allow_deny_passes(F.lower(value), allowed,
                                                         rs.rejected.get(section, frozenset()))
                                 .alias("passes")))
    return (_tickets(spark, tables_dir).select("source_path", F.explode(F.array(*verdicts)).alias("v"))
            .select("source_path", "v.field", "v.value", "v.passes"))


def filter_title_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first site title pattern each ticket title matches, if any."""
    rs = _site_rules(spark, tables_dir)
    t = _tickets(spark, tables_dir).select(
        "source_path", norm(F.col("incident_fields.short_description")).alias("title"))
    return (t.withColumn("matched", rules.first_title_match(F.col("title"), rs.title_patterns))
            .withColumn("rejected", F.col("matched").isNotNull()))


def _all_rule_sets(spark, tables_dir):
    return rules.load_rule_sets(read_table(spark, tables_dir, "rule_entries"), skip_invalid=True)


def apply_rejection_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rule set against every ticket: the first failing rule."""
    return rules.rule_outcomes(_tickets(spark, tables_dir), _all_rule_sets(spark, tables_dir))


def rejection_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets per rule set and outcome (the failing rule, or 'kept')."""
    o = rules.rule_outcomes(_tickets(spark, tables_dir), _all_rule_sets(spark, tables_dir))
    return (o.select("rule_set", F.coalesce("failed_rule", F.lit("kept")).alias("outcome"))
            .groupBy("rule_set", "outcome").agg(F.count(F.lit(1)).alias("tickets")))


def eligibility_by_resource(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per resource: tickets and how many pass the site rule set."""
    rs = _site_rules(spark, tables_dir)
    t = rules.with_rule_inputs(_tickets(spark, tables_dir)).select(
        norm(F.col("incident_fields.u_resource")).alias("resource"),
        rules.failed_rule(rs).isNull().alias("kept"))
    return (t.groupBy("resource")
            .agg(F.count(F.lit(1)).alias("tickets"), F.count_if("kept").alias("kept"))
            .withColumn("kept_share", F.col("kept") / F.col("tickets")))


def validate_rule_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems found in the rule table, per distinct entry and problem."""
    return rules.validate_rule_sets(read_table(spark, tables_dir, "rule_entries"))


def eligible_ticket_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tickets are eligible, and what would the model see for each?"""
    rs = _site_rules(spark, tables_dir)
    t = _tickets(spark, tables_dir)
    kept = rules.apply_rules(t.select("source_path", "incident_fields", "metadata", "discussions"), rs)
    ctx = with_ticket_context(kept, DEFAULT_CONTEXT_CHARS)
    return ctx.select("source_path", records.incident_number().alias("incident_number"),
                      "ticket_context")


def truncate_descriptions(spark: SparkSession, tables_dir: str, max_chars: int = 500) -> DataFrame:
    """Descriptions shortened to a budget at a late sentence end."""
    t = _tickets(spark, tables_dir).select(
        "source_path", norm(F.col("incident_fields.description")).alias("t"))
    t = t.withColumn("truncated", truncate_at_sentence("t", max_chars))
    return t.select("source_path", F.length("t").alias("length"), "truncated",
                    F.length("truncated").alias("truncated_length"))


def drop_noise_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.drop_noise_comments(_tickets(spark, tables_dir))


def clean_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.clean_comments(_tickets(spark, tables_dir))


def flag_boilerplate_close_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir).select(
        "source_path", norm(F.col("incident_fields.close_notes")).alias("close_notes"))
    return t.withColumn("boilerplate", is_boilerplate(F.col("close_notes")))


def pack_threads(spark: SparkSession, tables_dir: str, budget: int = 600) -> DataFrame:
    return threads.pack_threads(_tickets(spark, tables_dir), budget)


def build_ticket_context(spark: SparkSession, tables_dir: str, max_chars: int = 2000) -> DataFrame:
    return _context(_tickets(spark, tables_dir), max_chars)


def redact_pii(spark: SparkSession, tables_dir: str) -> DataFrame:
    inc = F.col("incident_fields")
    return _tickets(spark, tables_dir).select(
        "source_path", redact(norm(inc["short_description"])).alias("title"),
        redact(norm(inc["description"])).alias("description"))


def _occurrences(text, token: str):
    return (F.length(text) - F.length(F.replace(text, F.lit(token), F.lit("")))) / F.lit(len(token))


def redaction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replacements each redaction rule makes, per column, in one pass.

    No rule can match inside a replacement token ('[' and ']' are outside
    every pattern) and no token overlaps itself, so the matches of a rule
    equal the growth in occurrences of its token; each rule's regex runs
    once, on a staged column.
    """
    inc = F.col("incident_fields")
    staged = _tickets(spark, tables_dir).select(
        norm(inc["short_description"]).alias("title_0"), norm(inc["description"]).alias("description_0"))
    counts = []
    for column in ("title", "description"):
        for i, (name, pattern, replacement) in enumerate(REDACTION_RULES):
            before, after = f"{column}_{i}", f"{column}_{i + 1}"
            staged = staged.withColumn(after, F.regexp_replace(before, pattern, replacement))
            token = replacement.removeprefix("$1")
            staged = staged.withColumn(
                f"n__{name}__{column}",
                (_occurrences(F.col(after), token) - _occurrences(F.col(before), token))
                .cast("bigint"))
            counts.append((name, column))
    aggs = []
    for (r, col) in counts:
        c = f"n__{r}__{col}"
        aggs += [F.sum(c).alias(f"m__{r}__{col}"), F.count_if(F.col(c) > 0).alias(f"t__{r}__{col}")]
    totals = staged.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(col).alias("column"),
                              F.coalesce(F.col(f"m__{r}__{col}"), F.lit(0)).cast("bigint").alias("matches"),
                              F.col(f"t__{r}__{col}").cast("bigint").alias("tickets"))
                     for (r, col) in counts])
    return totals.select(F.explode(rows).alias("x")).select("x.*")


def snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tickets(spark, tables_dir)
    return t.select("source_path", records.snapshot_json(t).alias("snapshot"))


def flatten_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.flatten_tickets(_tickets(spark, tables_dir))


def ticket_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.ticket_summaries(_tickets(spark, tables_dir))


def ticket_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail view of every ticket: attributes, text fields and threads."""
    return records.ticket_details(_tickets(spark, tables_dir))


# A saved browser query: free terms and (field, value) filters.
EXAMPLE_SEARCH_TERMS = ("job", "fails")
EXAMPLE_SEARCH_FILTERS = (("resource", "halcyon"),)


def search_tickets(spark: SparkSession, tables_dir: str, terms=EXAMPLE_SEARCH_TERMS,
                   filters=EXAMPLE_SEARCH_FILTERS) -> DataFrame:
    return records.search_tickets(_tickets(spark, tables_dir), terms, filters).select(
        "source_path", "incident_number")


def batch_search_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.batch_search(_tickets(spark, tables_dir),
                                read_table(spark, tables_dir, "ticket_searches"))


def take_first_tickets(spark: SparkSession, tables_dir: str, offset: int = 100, n: int = 50
                       ) -> DataFrame:
    t = _tickets(spark, tables_dir).select(
        "source_path", norm(F.col("incident_fields.number")).alias("number"))
    return records.take_first(t, n, "source_path", offset).select("position", "source_path", "number")


def lookup_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.lookup_tickets(_tickets(spark, tables_dir),
                                  read_table(spark, tables_dir, "trace_requests"))


def dedupe_reexported_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.dedupe_reexported(_tickets(spark, tables_dir))


def approx_context_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context length p50/p90/p99 per resource, from mergeable sketches."""
    t = _tickets(spark, tables_dir).select("incident_fields", "discussions")
    ctx = with_ticket_context(t, DEFAULT_CONTEXT_CHARS)
    lengths = ctx.select(norm(F.col("incident_fields.u_resource")).alias("resource"),
                         F.length("ticket_context").alias("L"))
    q = F.percentile_approx("L", [0.5, 0.9, 0.99], 10000)
    return (lengths.groupBy("resource").agg(F.count(F.lit(1)).alias("tickets"), q.alias("q"))
            .select("resource", "tickets", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_distinct_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incident numbers per resource, estimated with HyperLogLog++."""
    t = _tickets(spark, tables_dir).select(
        norm(F.col("incident_fields.u_resource")).alias("resource"),
        records.incident_number().alias("n"))
    return t.groupBy("resource").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.approx_count_distinct(F.when(F.col("n") != "", F.col("n")), 0.01).alias("incidents"))


# ---- The same results stated as SQL (DuckDB dialect), used to test the jobs.

# Python's 29 white-space characters as an RE2 class.
_SQL_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
           r"\x{202f}\x{205f}\x{3000}]")


def sql_norm(expr: str) -> str:
    return f"regexp_replace(coalesce(CAST({expr} AS VARCHAR), ''), '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')"


def sql_first_present(a: str, b: str) -> str:
    return sql_norm(f"CASE WHEN {a} IS NOT NULL AND {a} <> '' THEN {a} ELSE {b} END")


def _inc(field: str) -> str:
    return f"struct_extract(incident_fields, '{field}')"


_NUMBER = sql_first_present(_inc("number"), "struct_extract(metadata, 'incident_number')")

NORMALIZED_FIELDS_SQL = ("SELECT source_path, "
                         + ", ".join(f"{sql_norm(_inc(f))} AS {f}" for f in NORMALIZED_FIELDS)
                         + " FROM tickets")

TICKETS_FROM_OFFSET_SQL = f"""
SELECT position, source_path, number FROM (
  SELECT CAST(row_number() OVER (ORDER BY source_path) - 1 AS BIGINT) AS position, source_path,
         {sql_norm(_inc('number'))} AS number
  FROM tickets)
WHERE position >= 100 AND position < 150
"""

_SITE_STATES = (f"SELECT DISTINCT lower({sql_norm('value')}) FROM rule_entries WHERE rule_set = 'site' "
                f"AND section = 'state' AND list = 'allowed' AND value IS NOT NULL "
                f"AND {sql_norm('value')} <> ''")

ALLOWED_STATE_TICKETS_SQL = f"""
SELECT source_path, {sql_norm(_inc('state'))} AS state FROM tickets
WHERE {sql_norm(_inc('state'))} <> '' AND lower({sql_norm(_inc('state'))}) IN ({_SITE_STATES})
"""

OPENED_SINCE_CUTOFF_SQL = f"""
WITH c AS (SELECT min({sql_norm('value')}) AS cutoff FROM rule_entries
           WHERE rule_set = 'site' AND section = 'date' AND list = 'min_opened_date'
             AND {sql_norm('value')} <> '')
SELECT source_path, {sql_norm(_inc('opened_at'))} AS opened_at FROM tickets, c
WHERE c.cutoff IS NULL OR ({sql_norm(_inc('opened_at'))} <> ''
                           AND {sql_norm(_inc('opened_at'))} >= c.cutoff)
"""

CURRENT_RECORD_PER_INCIDENT_SQL = f"""
WITH t AS (SELECT source_path, {_NUMBER} AS n FROM tickets)
SELECT n AS incident_number, max(source_path) AS source_path, count(*) AS copies
FROM t WHERE n <> '' GROUP BY n
UNION ALL
SELECT '' AS incident_number, source_path, CAST(1 AS BIGINT) AS copies FROM t WHERE n = ''
"""

FIRST_TICKET_PER_TRACE_SQL = f"""
WITH t AS (SELECT n, min(source_path) AS sp
           FROM (SELECT {_NUMBER} AS n, source_path FROM tickets) WHERE n <> '' GROUP BY n)
SELECT r.trace_id, {sql_norm('r.incident_number')} AS needle, t.sp AS source_path
FROM trace_requests r LEFT JOIN t
  ON t.n = {sql_norm('r.incident_number')} AND {sql_norm('r.incident_number')} <> ''
"""

TICKET_SUMMARY_SQL = f"""
SELECT {sql_norm('source_path')} AS source_path, {_NUMBER} AS incident_number,
       {sql_first_present(_inc('sys_id'), "struct_extract(metadata, 'sys_id')")} AS sys_id,
       {", ".join(f"{sql_norm(_inc(f))} AS {f}" for f in records.FLAT_FIELDS)},
       array_to_string(list_filter(list_transform(coalesce(rejection_reasons, []),
                                                  lambda x: {sql_norm('x')}), lambda x: x <> ''), ',')
         AS rejection_reasons
FROM tickets
"""

_BOILERPLATE_SQL_RE = "(?i)^(?:" + "|".join(
    p.lstrip("^").rstrip("$") + ("" if "comment:" in p else "$") for p in BOILERPLATE_CLOSE_NOTES) + ")"

BOILERPLATE_CLOSE_NOTES_SQL = f"""
SELECT source_path, {sql_norm(_inc('close_notes'))} AS close_notes,
       {sql_norm(_inc('close_notes'))} <> ''
       AND regexp_matches({sql_norm(_inc('close_notes'))}, '{_BOILERPLATE_SQL_RE}') AS boilerplate
FROM tickets
"""


def context_section_usage(spark: SparkSession, tables_dir: str,
                          max_chars: int = DEFAULT_CONTEXT_CHARS) -> DataFrame:
    """Per context section: how often it is present and how much of its budget it uses.

    For tuning the section shares: tickets, present (non-empty section),
    mean and p90 of used characters, and how often the text fills its
    budget (it was cut, or packing stopped early).
    """
    t = _tickets(spark, tables_dir).select("source_path", "incident_fields", "discussions")
    ctx = with_ticket_context(t, max_chars, keep_sections=True)
    s = ctx.select(F.explode("sections").alias("s")).select(
        F.col("s.name").alias("section"), F.length("s.text").alias("used"),
        F.col("s.budget").alias("budget"))
    return s.groupBy("section").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("used") > 0).alias("present"),
        F.avg("used").alias("mean_used"),
        F.percentile_approx("used", 0.9, 10000).alias("p90_used"),
        F.avg("budget").alias("mean_budget"),
        F.count_if(F.col("used") >= F.col("budget") * 0.95).alias("near_budget"))
