"""Rejection rules: which tickets are eligible for the dataset.

A rule set is configuration, read from a ``rule_entries`` table (one row
per list value) into a small driver-side :class:`RuleSet`.  Each set
compiles into one Spark expression that names the first failing rule, so
evaluating any number of rule sets over the ticket table is a single
map-only pass with no join and no shuffle.

Rule order: date, state, close_code, contact_type, title, category,
resource, assignment_group.  Values are compared after ``norm`` and
lower-casing; set entries are normed, lower-cased and blanks dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskqa.functions.regex import is_valid_python_regex, to_java
from deskqa.functions.text import norm
from deskqa.operators.rows import keep_rows

# The allow/deny checks: ticket field, rule-file section, lists used.
ALLOW_DENY_FIELDS = (
    ("close_code", "close_codes", True),
    ("contact_type", "contact_types", True),
    ("category", "categories", True),
    ("u_resource", "resources", True),
    ("assignment_group", "assignment_groups", False),
)

RULE_ORDER = ("date", "state", "close_code", "contact_type", "title", "category",
              "resource", "assignment_group")

# Section/list pairs a rule file may hold.
KNOWN_LISTS = (
    ("date", "min_opened_date"),
    ("state", "allowed"),
    ("close_codes", "allowed"), ("close_codes", "rejected"),
    ("contact_types", "allowed"), ("contact_types", "rejected"),
    ("categories", "allowed"), ("categories", "rejected"),
    ("resources", "allowed"), ("resources", "rejected"),
    ("assignment_groups", "rejected"),
    ("auto_generated", "reject_if_short_description_matches"),
)

# States kept by a rule set that names none.
DEFAULT_STATES = frozenset({"closed", "resolved"})

_PY_WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _py_norm(v) -> str:
    return "" if v is None else str(v).strip(_PY_WS)


@dataclass(frozen=True)
class RuleSet:
    """One rule file: a date cutoff, allow/deny sets and title patterns."""

    name: str
    min_opened_date: str = ""
    allowed_states: frozenset = DEFAULT_STATES
    allowed: dict = field(default_factory=dict)
    rejected: dict = field(default_factory=dict)
    title_patterns: tuple = ()

    @staticmethod
    def from_rows(name: str, rows) -> "RuleSet":
        """Build from (section, list, value) rows.

        A list with no rows is empty; a row with a null value marks a list
        that is present and empty.  A missing state list rejects everything.
        """
        lists: dict[tuple[str, str], list[str]] = {}
        for section, lst, value in rows:
            bucket = lists.setdefault((section, lst), [])
            if value is not None:
                bucket.append(value)

        def value_set(section, lst):
            return frozenset(v for v in (_py_norm(x).lower() for x in lists.get((section, lst), []))
                             if v)

        dates = [_py_norm(v) for v in lists.get(("date", "min_opened_date"), [])]
        dates = [d for d in dates if d]
        allowed = {sec: value_set(sec, "allowed") for _, sec, has_allow in ALLOW_DENY_FIELDS
                   if has_allow}
        rejected = {sec: value_set(sec, "rejected") for _, sec, _a in ALLOW_DENY_FIELDS}
        patterns = sorted(v for v in lists.get(
            ("auto_generated", "reject_if_short_description_matches"), []) if _py_norm(v))
        return RuleSet(
            name=name,
            min_opened_date=min(dates) if dates else "",
            allowed_states=value_set("state", "allowed"),
            allowed=allowed,
            rejected=rejected,
            title_patterns=tuple(patterns),
        )


def blocking_problems(rows) -> dict[str, set]:
    """Problems that stop a rule set from running, per set, from (rule_set,
    section, list, value) rows: unknown sections, patterns Python's ``re``
    rejects and malformed dates.  The same checks as
    :func:`validate_rule_sets`, applied to an already collected rule file."""
    known = set(KNOWN_LISTS)
    found: dict[str, set] = {}
    for rule_set, section, lst, value in rows:
        problems = found.setdefault(rule_set, set())
        if (section, lst) not in known:
            problems.add("unknown_section")
        if value is None:
            continue
        v = _py_norm(value)
        if (section, lst) == ("auto_generated", "reject_if_short_description_matches") and v \
                and not is_valid_python_regex(value):
            problems.add("bad_pattern")
        if (section, lst) == ("date", "min_opened_date") and v and not _DATE_TEXT.match(v):
            problems.add("bad_date")
    return {k: v for k, v in found.items() if v}


def load_rule_sets(rule_entries: DataFrame, names=None, skip_invalid: bool = False
                   ) -> list[RuleSet]:
    """Read rule sets from a rule table, in name order.

    Only the distinct entries of the wanted sets reach the driver, where a
    rule set has to fit anyway to be applied.  A named set with blocking
    problems raises before any ticket is touched; with ``skip_invalid``
    such sets are left out instead (used when evaluating every set of a
    table at once).
    """
    selected = rule_entries
    if names is not None:
        selected = selected.where(F.col("rule_set").isin(list(names)))
    rows = selected.select("rule_set", "section", "list", "value").distinct().collect()
    bad = blocking_problems([(r.rule_set, r.section, r.list, r.value) for r in rows])
    if bad and not skip_invalid:
        detail = ", ".join(f"{k}: {', '.join(sorted(v))}" for k, v in sorted(bad.items()))
        raise ValueError(f"rule sets with blocking problems: {detail}")
    by_set: dict[str, list] = {}
    for r in rows:
        if r.rule_set not in bad:
            by_set.setdefault(r.rule_set, []).append((r.section, r.list, r.value))
    if names is not None:
        for n in names:
            if n not in bad:
                by_set.setdefault(n, [])
    return [RuleSet.from_rows(n, by_set[n]) for n in sorted(by_set)]


RULE_INPUT = "_rule_input"


def rule_inputs(incident: Column | str = "incident_fields") -> Column:
    """The normed values the rules read, computed once per ticket.

    Rule sets compare lower-cased values, dates and titles as they are; a
    null incident struct gives all-blank values.
    """
    inc = F.col(incident) if isinstance(incident, str) else incident
    lowered = {f: F.lower(norm(inc[f])) for f, _s, _a in ALLOW_DENY_FIELDS}
    return F.struct(norm(inc["opened_at"]).alias("opened_at"),
                    F.lower(norm(inc["state"])).alias("state"),
                    norm(inc["short_description"]).alias("title"),
                    *[v.alias(f) for f, v in lowered.items()])


def with_rule_inputs(df: DataFrame, incident: Column | str = "incident_fields") -> DataFrame:
    return df.withColumn(RULE_INPUT, rule_inputs(incident))


def allow_deny_passes(value: Column, allowed: frozenset, rejected: frozenset) -> Column:
    """Allow list (empty allows all, else blank fails), then deny list.

    ``value`` must already be lower-cased."""
    v = value
    ok = F.lit(True) if not allowed else ((v != "") & v.isin(sorted(allowed)))
    if rejected:
        ok = ok & ~((v != "") & v.isin(sorted(rejected)))
    return ok


def opened_since(opened_at: Column, cutoff: str) -> Column:
    if not cutoff:
        return F.lit(True)
    return (opened_at != "") & (opened_at >= F.lit(cutoff))


def state_allowed(state: Column, allowed: frozenset) -> Column:
    """``state`` must already be lower-cased."""
    if not allowed:
        return F.lit(False)
    s = state
    return (s != "") & s.isin(sorted(allowed))


def first_title_match(title: Column, patterns) -> Column:
    """The first pattern (in the given order) that matches the title, else null."""
    result = F.lit(None).cast("string")
    for p in reversed(list(patterns)):
        result = F.when(title.rlike(to_java(p, ignore_case=True)), F.lit(p)).otherwise(result)
    return F.when(title == "", F.lit(None).cast("string")).otherwise(result)


def failed_rule(rules: RuleSet, inputs: Column | str = RULE_INPUT) -> Column:
    """Name of the first rule the ticket fails, or null when it is kept.

    ``inputs`` is the staged :func:`rule_inputs` struct.
    """
    r = F.col(inputs) if isinstance(inputs, str) else inputs
    checks = [
        ("date", opened_since(r["opened_at"], rules.min_opened_date)),
        ("state", state_allowed(r["state"], rules.allowed_states)),
    ]
    fields = {f: (sec, has) for f, sec, has in ALLOW_DENY_FIELDS}
    for rule, fname in (("close_code", "close_code"), ("contact_type", "contact_type"),
                        ("title", None), ("category", "category"), ("resource", "u_resource"),
                        ("assignment_group", "assignment_group")):
        if fname is None:
            checks.append(("title", first_title_match(r["title"], rules.title_patterns).isNull()))
            continue
        sec, has_allow = fields[fname]
        allowed = rules.allowed.get(sec, frozenset()) if has_allow else frozenset()
        checks.append((rule, allow_deny_passes(r[fname], allowed,
                                               rules.rejected.get(sec, frozenset()))))
    result = F.lit(None).cast("string")
    for name, passes in reversed(checks):
        result = F.when(~passes, F.lit(name)).otherwise(result)
    return result


def apply_rules(tickets: DataFrame, rules: RuleSet, incident: str = "incident_fields") -> DataFrame:
    """Keep the tickets that pass every rule of one rule set."""
    staged = with_rule_inputs(tickets, incident)
    return keep_rows(staged, lambda t: failed_rule(rules, t[RULE_INPUT]).isNull()).drop(RULE_INPUT)


def rule_outcomes(tickets: DataFrame, rule_sets, incident: str = "incident_fields",
                  key: str = "source_path") -> DataFrame:
    """One row per rule set and ticket: rule_set, key, failed_rule, kept.

    All sets are evaluated in one projection and exploded, so the ticket
    table is scanned once however many rule sets there are.
    """
    outcomes = F.array(*[
        F.struct(F.lit(rs.name).alias("rule_set"), failed_rule(rs).alias("failed_rule"))
        for rs in rule_sets
    ])
    return (tickets.select(F.col(key), rule_inputs(incident).alias(RULE_INPUT))
            .select(F.col(key), F.explode(outcomes).alias("o"))
            .select(F.col("o.rule_set").alias("rule_set"), F.col(key),
                    F.col("o.failed_rule").alias("failed_rule"),
                    F.col("o.failed_rule").isNull().alias("kept")))


BLOCKING_PROBLEMS = ("unknown_section", "bad_pattern", "bad_date")


@F.pandas_udf(T.BooleanType())
def _valid_python_regex(patterns):
    return patterns.map(lambda p: p is None or is_valid_python_regex(p))


_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")


def validate_rule_sets(rule_entries: DataFrame) -> DataFrame:
    """Problems per distinct (rule_set, section, list, value).

    unknown_section, bad_pattern (Python's ``re`` rejects it), bad_date,
    blank (a non-null value that is blank after norm, outside date) and
    duplicate (another row of the same list has an equal lowered value,
    outside date and patterns).  Null values are never problems.  Counting
    duplicates is a grouped count over the table, so no list is collected.
    """
    known = F.lit(False)
    for sec, lst in KNOWN_LISTS:
        known = known | ((F.col("section") == sec) & (F.col("list") == lst))
    v = F.col("value")
    nv = norm(v)
    is_date = (F.col("section") == "date") & (F.col("list") == "min_opened_date")
    is_pattern = ((F.col("section") == "auto_generated")
                  & (F.col("list") == "reject_if_short_description_matches"))
    dup_key = F.lower(nv)
    from pyspark.sql import Window

    w = Window.partitionBy("rule_set", "section", "list", dup_key)
    flagged = rule_entries.select(
        "rule_set", "section", "list", "value",
        F.array_compact(F.array(
            F.when(~known, F.lit("unknown_section")),
            F.when(v.isNotNull() & is_pattern & (nv != "") & ~_valid_python_regex(v),
                   F.lit("bad_pattern")),
            F.when(v.isNotNull() & is_date & (nv != "") & ~nv.rlike(_DATE_RE), F.lit("bad_date")),
            F.when(v.isNotNull() & ~is_date & (nv == ""), F.lit("blank")),
            F.when(v.isNotNull() & ~is_date & ~is_pattern
                   & (F.count(v).over(w) > 1), F.lit("duplicate")),
        )).alias("problems"),
    )
    return (flagged.select("rule_set", "section", "list", "value",
                           F.explode("problems").alias("problem"))
            .groupBy("rule_set", "section", "list", "value", "problem")
            .agg(F.count(F.lit(1)).alias("rows")))


__all__ = [
    "RuleSet", "load_rule_sets", "failed_rule", "apply_rules", "rule_outcomes",
    "validate_rule_sets", "allow_deny_passes", "opened_since", "state_allowed",
    "first_title_match", "ALLOW_DENY_FIELDS", "RULE_ORDER", "BLOCKING_PROBLEMS",
]

