"""Ticket records: flat projections, summaries, snapshots, paging, lookup,
search and de-duplication of re-exported incidents."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskqa.functions.text import norm
from deskqa.operators.context import DEFAULT_CONTEXT_CHARS, with_ticket_context
from deskqa.operators.joins import broadcast_if_small
from deskqa.operators.models import stage
from deskqa.session import ensure_importable, scratch_path

# Identity and category fields copied from incident_fields after norm.
FLAT_FIELDS = ("state", "category", "subcategory", "u_resource", "short_description", "close_code")


def first_present(*values: Column) -> Column:
    """norm of the first raw value that is neither null nor empty.

    The choice is made before stripping, so a value of only spaces wins
    and becomes ''.
    """
    chosen = F.lit(None).cast("string")
    for v in reversed(values):
        s = v.cast("string")
        chosen = F.when(s.isNotNull() & (s != ""), s).otherwise(chosen)
    return norm(chosen)


def incident_number(incident: str = "incident_fields", metadata: str = "metadata") -> Column:
    return first_present(F.col(incident)["number"], F.col(metadata)["incident_number"])


def sys_id(incident: str = "incident_fields", metadata: str = "metadata") -> Column:
    return first_present(F.col(incident)["sys_id"], F.col(metadata)["sys_id"])


def snapshot_json(df: DataFrame, cols=None) -> Column:
    """The whole record as compact JSON with keys sorted at every level.

    Converting the row struct to a variant object sorts object keys at
    every level; printing the variant gives compact JSON.  A record that
    cannot be converted gives ``{}``.
    """
    cols = cols or df.columns
    record = F.struct(*[F.col(c) for c in cols])
    return F.coalesce(F.to_json(F.to_variant_object(record)), F.lit("{}"))


def flatten_tickets(tickets: DataFrame, max_chars: int = DEFAULT_CONTEXT_CHARS) -> DataFrame:
    """The flat model-input record: identity fields, the context and a snapshot."""
    base = tickets.withColumn("original_ticket_json", snapshot_json(tickets))
    base = with_ticket_context(base, max_chars)
    inc = F.col("incident_fields")
    return base.select(
        "source_path",
        incident_number().alias("incident_number"),
        sys_id().alias("sys_id"),
        *[norm(inc[f]).alias(f) for f in FLAT_FIELDS],
        "ticket_context",
        "original_ticket_json",
    )


def summary_columns(df: DataFrame) -> list[Column]:
    """The ten one-line summary fields, from nested or flat ticket rows.

    Top-level values win over nested ones, as in flat pipeline outputs.
    """
    cols = set(df.columns)
    nested = "incident_fields" in cols
    meta = "metadata" in cols

    def field(name):
        options = []
        if name in cols:
            options.append(F.col(name))
        if nested:
            options.append(F.col("incident_fields")[name])
        return first_present(*options) if options else F.lit("")

    num_opts = [F.col("incident_number")] if "incident_number" in cols else []
    if nested:
        num_opts.append(F.col("incident_fields")["number"])
    if meta:
        num_opts.append(F.col("metadata")["incident_number"])
    if "number" in cols:
        num_opts.append(F.col("number"))
    sys_opts = [F.col("sys_id")] if "sys_id" in cols else []
    if nested:
        sys_opts.append(F.col("incident_fields")["sys_id"])
    if meta:
        sys_opts.append(F.col("metadata")["sys_id"])
    if "rejection_reasons" in cols:
        reasons = F.array_join(F.filter(F.transform(F.coalesce("rejection_reasons", F.array()),
                                                    lambda x: norm(x)), lambda x: x != ""), ",")
    else:
        reasons = F.lit("")
    return [
        norm(F.col("source_path")).alias("source_path") if "source_path" in cols
        else F.lit("").alias("source_path"),
        (first_present(*num_opts) if num_opts else F.lit("")).alias("incident_number"),
        (first_present(*sys_opts) if sys_opts else F.lit("")).alias("sys_id"),
        *[field(f).alias(f) for f in FLAT_FIELDS],
        reasons.alias("rejection_reasons"),
    ]


SUMMARY_ORDER = ("source_path", "incident_number", "sys_id", "state", "category", "subcategory",
                 "u_resource", "short_description", "close_code", "rejection_reasons")
# Search blob field order.
BLOB_ORDER = ("incident_number", "sys_id", "state", "category", "subcategory", "u_resource",
              "short_description", "close_code", "source_path", "rejection_reasons")


def ticket_summaries(tickets: DataFrame) -> DataFrame:
    return tickets.select(*summary_columns(tickets)).select(*SUMMARY_ORDER)


def search_blob(summaries: DataFrame) -> Column:
    return F.lower(F.concat_ws(" ", *[F.when(F.col(c) != "", F.col(c)) for c in BLOB_ORDER]))


# Search field aliases as users type them.
SEARCH_FIELDS = {
    "incident": "incident_number", "incident_number": "incident_number", "number": "incident_number",
    "sys_id": "sys_id", "sysid": "sys_id",
    "state": "state", "category": "category", "subcategory": "subcategory",
    "resource": "u_resource", "u_resource": "u_resource",
    "close_code": "close_code", "closecode": "close_code",
    "source": "source_path", "source_path": "source_path", "path": "source_path",
}


def search_predicate(terms=(), filters=()) -> Column:
    """Conjunctive, case-insensitive substring match over summary rows."""
    blob = F.col("_blob")
    pred = F.lit(True)
    for t in terms:
        pred = pred & blob.contains(F.lit(t.lower()))
    for field, value in filters:
        target = SEARCH_FIELDS.get(field.lower())
        hay = F.lower(F.col(target)) if target else blob
        pred = pred & hay.contains(F.lit(value.lower()))
    return pred


def search_tickets(tickets: DataFrame, terms=(), filters=()) -> DataFrame:
    """Summaries of the tickets that match every term and filter."""
    s = ticket_summaries(tickets)
    return s.withColumn("_blob", search_blob(s)).where(search_predicate(terms, filters)).drop("_blob")


# Most tickets and most searches that meet in one task.
TICKET_BLOCK_ROWS = 20_000
SEARCH_BLOCK_ROWS = 50_000
FOUND_SCHEMA = "search_id bigint, matches bigint, first_match string"


def _found(tickets: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
    """Each search's number of tickets among these, and the smallest path."""
    tickets = tickets.sort_values("source_path")
    paths, n = tickets["source_path"].tolist(), len(tickets)
    texts = {name: tickets[name].tolist() for name in tickets.columns}
    holding, found = {}, []
    for search_id, fields, wanted in zip(searches["search_id"], searches["fields"], searches["texts"]):
        bits = np.packbits(np.ones(n, bool))
        for condition in zip(fields, wanted):
            # Tested once for all searches that share it, and kept as one bit per ticket.
            if condition not in holding:
                name, text = condition
                holding[condition] = np.packbits(np.fromiter((text in t for t in texts[name]), bool, n))
            bits = bits & holding[condition]
        hits = np.flatnonzero(np.unpackbits(bits, count=n))
        if len(hits):
            found.append((search_id, len(hits), paths[hits[0]]))
    return pd.DataFrame(found, columns=["search_id", "matches", "first_match"])


def batch_search(tickets: DataFrame, searches: DataFrame, ticket_block_rows: int = TICKET_BLOCK_ROWS,
                 search_block_rows: int = SEARCH_BLOCK_ROWS) -> DataFrame:
    """Run every saved search over every ticket: search_id, matches, first_match.

    Blocks of tickets meet blocks of searches, and each search leaves a task
    as one count, so matching pairs of search and ticket are never rows.
    """
    ensure_importable(tickets.sparkSession)
    ticket_blocks = max(1, math.ceil(tickets.count() / ticket_block_rows))
    search_blocks = max(1, math.ceil(searches.count() / search_block_rows))
    s = ticket_summaries(tickets)
    searched = sorted(set(SEARCH_FIELDS.values()))
    t = s.select("source_path", *[F.lower(c).alias(f"in_{c}") for c in searched], search_blob(s).alias("in_any")).withColumns({
        "_tickets": F.pmod(F.xxhash64("source_path"), F.lit(ticket_blocks)).cast("int"),
        "_searches": F.explode(F.sequence(F.lit(0), F.lit(search_blocks - 1)))})

    def searched_in(field: Column) -> Column:
        place = F.lit("in_any")
        for alias, target in SEARCH_FIELDS.items():
            place = F.when(field == alias, F.lit(f"in_{target}")).otherwise(place)
        return place

    terms = F.transform(F.coalesce("terms", F.array()), lambda t: F.struct(F.lit("in_any").alias("field"), F.lower(t).alias("text")))
    filters = F.transform(F.coalesce("filters", F.array()), lambda f: F.struct(
        F.when(f["field"].isNotNull(), searched_in(F.lower(f["field"]))).alias("field"), F.lower(f["value"]).alias("text")))
    # Every ticket holds an empty text.
    conditions = F.filter(F.concat(terms, filters), lambda c: c["field"].isNotNull() & (c["text"] != ""))
    q = searches.select("search_id", conditions.alias("_c")).select(
        "search_id", F.col("_c.field").alias("fields"), F.col("_c.text").alias("texts"),
        F.pmod(F.xxhash64("search_id"), F.lit(search_blocks)).cast("int").alias("_searches"),
        F.explode(F.sequence(F.lit(0), F.lit(ticket_blocks - 1))).alias("_tickets"))
    keys = ["_tickets", "_searches"]

    def block(tickets: pd.DataFrame, searches: pd.DataFrame) -> pd.DataFrame:
        return _found(tickets.drop(columns=keys), searches)

    counted = t.groupBy(*keys).cogroup(q.groupBy(*keys)).applyInPandas(block, FOUND_SCHEMA).groupBy("search_id").agg(
        F.sum("matches").alias("matches"), F.min("first_match").alias("first_match"))
    return (searches.select("search_id").join(counted, "search_id", "left")
            .select("search_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    "first_match"))


def with_positions(df: DataFrame, order_by: str) -> DataFrame:
    """Every row with its ``position`` (from 0) in the order of a column.

    The rows are sorted in ranges, many tasks at a time, and each range
    starts at the number of rows before it.
    """
    spark = df.sparkSession
    # The lower 33 bits of this id count the rows of a partition.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranges = stage(df.repartitionByRange(order_by).sortWithinPartitions(order_by)
                   .withColumns({"_range": F.spark_partition_id(), "_row": row}), scratch_path(spark, "sorted-ranges"))
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_n"))
    # One row per range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return ranges.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + F.col("_row")).alias("position"))


# Up to this position a page is cut from the first rows of each partition.
SHALLOW_ROWS = 100_000


def take_first(df: DataFrame, n: int, order_by: str = "source_path", offset: int = 0,
               shallow_rows: int = SHALLOW_ROWS) -> DataFrame:
    """Rows at positions offset .. offset+n-1 of the order, with their position.

    For pages near the start each partition keeps only its own first
    offset+n rows before a single merge.  For deep pages all rows get their
    position in parallel (:func:`with_positions`).
    """
    if offset + n > shallow_rows:
        return with_positions(df, order_by).where(F.col("position").between(offset, offset + n - 1))
    top = df.orderBy(F.col(order_by).asc()).limit(offset + n)
    ranked = top.withColumn("position", (F.row_number().over(Window.orderBy(F.col(order_by))) - 1)
                            .cast("bigint"))
    return ranked.where(F.col("position") >= offset)


def lookup_tickets(tickets: DataFrame, needles: DataFrame, needle_col: str = "incident_number",
                   key: str = "trace_id") -> DataFrame:
    """For each request, the ticket with the smallest path carrying its number.

    The ticket side is first cut to the requested numbers with a semi-join
    (the request list is broadcast when its size is proven small), then
    reduced to (number, min path) with a partial aggregation, so a number
    that repeats many times is combined map-side.
    """
    req = needles.select(key, norm(F.col(needle_col)).alias("needle"))
    wanted = req.select(F.col("needle").alias("n")).where(F.col("n") != "").distinct()
    numbered = tickets.select(incident_number().alias("n"), "source_path").where(F.col("n") != "")
    first = (numbered.join(broadcast_if_small(wanted, needles), "n", "left_semi")
             .groupBy("n").agg(F.min("source_path").alias("source_path")))
    return (req.join(first, (req["needle"] == first["n"]) & (req["needle"] != ""), "left")
            .select(key, "needle", "source_path"))


def dedupe_reexported(tickets: DataFrame) -> DataFrame:
    """One current record per incident number: the greatest source_path.

    Blank numbers are kept as they are.  The reduction is a max over
    (path) per number with a copies count, both partial aggregates, so a
    number exported very many times is still combined map-side.
    """
    t = tickets.select(incident_number().alias("incident_number"), "source_path")
    numbered = (t.where(F.col("incident_number") != "")
                .groupBy("incident_number")
                .agg(F.max("source_path").alias("source_path"), F.count(F.lit(1)).alias("copies")))
    blank = t.where(F.col("incident_number") == "").withColumn("copies", F.lit(1).cast("bigint"))
    return numbered.select("incident_number", "source_path", "copies").unionByName(blank)


# Attributes shown in a ticket's detail view, top-level values first.
DETAIL_ATTRIBUTES = ("incident_number", "number", "sys_id", "state", "active", "opened_at",
                     "closed_at", "priority", "assignment_group", "assigned_to", "sys_created_by",
                     "contact_type", "category", "subcategory", "u_resource", "close_code",
                     "source_path")
DETAIL_TEXTS = ("short_description", "description", "close_notes")


def ticket_details(tickets: DataFrame) -> DataFrame:
    """The detail view of each ticket, one column per shown field.

    Attributes take the top-level value when it is non-empty, else the
    ``incident_fields`` one, as stored ('' when neither is set).  The three
    text fields prefer the nested value and are normed.  Both threads are
    their non-blank entry texts, normed, in stored order, joined by blank
    lines, without noise removal or cleaning.
    """
    cols = set(tickets.columns)
    nested = "incident_fields" in cols
    inner = ({f.name for f in tickets.schema["incident_fields"].dataType.fields}
             if nested else set())

    def attribute(name):
        options = ([F.col(name).cast("string")] if name in cols else []) + (
            [F.col("incident_fields")[name]] if name in inner else [])
        chosen = F.lit(None).cast("string")
        for v in reversed(options):
            chosen = F.when(v.isNotNull() & (v != ""), v).otherwise(chosen)
        return F.coalesce(chosen, F.lit(""))

    def text(name):
        options = ([F.col("incident_fields")[name]] if name in inner else []) + (
            [F.col(name)] if name in cols else [])
        chosen = F.lit(None).cast("string")
        for v in reversed(options):
            chosen = F.when(v.isNotNull() & (v != ""), v).otherwise(chosen)
        return norm(chosen)

    def thread(name):
        if "discussions" not in cols:
            return F.lit("")
        entries = F.coalesce(F.col("discussions")[name], F.array())
        texts = F.transform(F.filter(entries, lambda e: e.isNotNull()), lambda e: norm(e["text"]))
        return F.array_join(F.filter(texts, lambda t: t != ""), "\n\n")

    return tickets.select(
        *[attribute(a).alias(a) for a in DETAIL_ATTRIBUTES],
        *[text(t).alias(t) for t in DETAIL_TEXTS],
        thread("customer_facing_comments").alias("customer_facing_comments"),
        thread("internal_work_notes").alias("internal_work_notes"))
