"""Ingest of raw ticket export files (one JSON object per file).

Files arrive as a binary file listing: ``path``, ``modification_time``,
``length``, ``content``.  Each file is parsed once, into a variant; its
outcome is ``parse_error``, ``filtered`` (a rejection rule failed) or
``written``.  Unknown keys and nested values pass through unchanged; only
the top-level ``attachments`` key is dropped from written records, or cut
down to the texts it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.functions.json import is_one_value, json_elements
from deskqa.functions.text import norm
from deskqa.operators.joins import broadcast_if_small
from deskqa.operators.rules import RULE_INPUT, RuleSet, failed_rule, rule_inputs

INCIDENT_FIELDS = ("number", "sys_id", "opened_at", "closed_at", "state", "active", "priority",
                   "close_code", "contact_type", "short_description", "description", "close_notes",
                   "category", "subcategory", "u_resource", "u_user_category", "assignment_group",
                   "assigned_to", "sys_created_by")

BOM = "\ufeff"


def is_export_file(path: Column) -> Column:
    """A ``.json`` name that is neither hidden nor ``_``-prefixed, at any depth."""
    name = F.element_at(F.split(path, "/"), -1)
    return path.endswith(".json") & ~name.startswith(".") & ~name.startswith("_")


def with_parsed_document(df: DataFrame, text: str, value: str = "obj", error: str = "error",
                         prefix: str = "_doc") -> DataFrame:
    """Add the document in ``text`` as a variant ``value``, or why it is unusable.

    The text is parsed once, as an element before an end marker, so that
    trailing text and text that closes the array are rejected.  Errors are
    ``not_json`` (empty, byte-order mark, not one standard JSON value) and
    ``not_object``.  Each step is its own column so the parse runs once.
    """
    t = F.col(text)
    elements = f"{prefix}_elements"
    staged = df.withColumn(elements, json_elements(t))
    staged = staged.withColumn(f"{prefix}_single", is_one_value(F.col(elements)))
    staged = staged.withColumn(f"{prefix}_value", F.when(F.col(f"{prefix}_single"), F.get(F.col(elements), 0)))
    staged = staged.withColumn(f"{prefix}_kind", F.schema_of_variant(f"{prefix}_value"))
    # A JSON null element comes back as a missing value, so "is it one JSON
    # value" is read from the wrapper's size, not from the value.
    err = (F.when(t.isNull() | (t == "") | t.startswith(BOM) | ~F.col(f"{prefix}_single"),
                  F.lit("not_json"))
           .when(F.coalesce(~F.col(f"{prefix}_kind").startswith("OBJECT"), F.lit(True)),
                 F.lit("not_object")))
    staged = staged.withColumn(error, err)
    return (staged.withColumn(value, F.when(F.col(error).isNull(), F.col(f"{prefix}_value")))
            .drop(elements, f"{prefix}_single", f"{prefix}_value", f"{prefix}_kind"))


def parse_files(files: DataFrame) -> DataFrame:
    """Considered files with ``error`` and the parsed object ``obj`` (a variant).

    Errors: ``invalid_utf8``, then ``not_json`` (empty, byte-order mark,
    not exactly one standard JSON value), then ``not_object``.
    """
    considered = files.where(is_export_file(F.col("path")))
    text = F.col("content").cast("string")
    staged = considered.select("path", "modification_time",
                               F.when(F.is_valid_utf8(text), text).alias("_text"),
                               F.is_valid_utf8(text).alias("_utf8"))
    parsed = with_parsed_document(staged, "_text", "obj", "_err")
    return parsed.select(
        "path", "modification_time",
        F.when(~F.col("_utf8"), F.lit("invalid_utf8")).otherwise(F.col("_err")).alias("error"),
        F.when(F.col("_utf8"), F.col("obj")).alias("obj"))


def top_level(obj: Column) -> Column:
    return F.try_variant_get(obj, "$", "map<string,variant>")


def object_keys(obj: Column) -> Column:
    return F.array_sort(F.map_keys(top_level(obj)))


def without_attachments(obj: Column) -> Column:
    """The object's top-level entries except ``attachments``."""
    return F.map_filter(top_level(obj), lambda k, v: k != "attachments")


def attached_texts(obj: Column) -> Column:
    """The normed texts among an export's attachments, in list order.

    An attachment is text when its ``content_base64`` is valid Base64 of
    valid UTF-8 without NUL; others and blank ones are left out.
    """
    contents = F.transform(F.try_variant_get(obj, "$.attachments", "array<variant>"),
                           lambda a: F.try_variant_get(a, "$.content_base64", "variant"))
    encoded = F.transform(F.filter(contents, lambda v: F.schema_of_variant(v) == "STRING"),
                          lambda v: F.try_variant_get(v, "$", "string"))
    valid = F.filter(encoded, lambda t: (F.length(t) % 4 == 0) & t.rlike(r"^[A-Za-z0-9+/]*+={0,2}\z"))
    decoded = F.transform(valid, lambda t: F.unbase64(t).cast("string"))
    texts = F.transform(F.filter(decoded, lambda t: F.is_valid_utf8(t) & ~t.contains("\x00")), norm)
    return F.coalesce(F.filter(texts, lambda t: t != ""), F.array().cast("array<string>"))


def incident_view(obj: Column) -> Column:
    """Typed ``incident_fields`` struct from a parsed object; a non-object
    value (or a missing one) gives all-null fields."""
    return F.struct(*[F.try_variant_get(obj, f"$.incident_fields.{f}", "string").alias(f)
                      for f in INCIDENT_FIELDS])


def export_number(obj: Column) -> Column:
    """norm of incident_fields.number if non-empty, else of metadata.incident_number."""
    a = F.try_variant_get(obj, "$.incident_fields.number", "string")
    b = F.try_variant_get(obj, "$.metadata.incident_number", "string")
    return norm(F.when(a.isNotNull() & (a != ""), a).otherwise(b))


def classify_exports(files: DataFrame, rules: RuleSet, root_mode: str = "relative",
                     root: str = "", keep_attachments: bool = False,
                     attachment_texts: bool = False) -> DataFrame:
    """One row per considered file: path, outcome, failed_rule, incident_number, record.

    ``record`` is the JSON text to write (null unless written): the parsed
    object without ``attachments`` (unless ``keep_attachments``; with
    ``attachment_texts`` only the texts in them stay) and with ``source_path`` stamped, either
    the path relative to the export root (``relative``), the file name alone
    (``name``) or ``root`` + path as discovered.
    """
    parsed = parse_files(files).withColumn(RULE_INPUT, rule_inputs(incident_view(F.col("obj"))))
    staged = parsed.select(
        "path", "modification_time", "error", "obj", failed_rule(rules).alias("_rule"))
    source = {"relative": F.col("path"), "name": F.element_at(F.split("path", "/"), -1)}.get(
        root_mode, F.concat(F.lit(root.rstrip("/") + "/"), F.col("path")))
    outcome = (F.when(F.col("error").isNotNull(), F.lit("parse_error"))
               .when(F.col("_rule").isNotNull(), F.lit("filtered"))
               .otherwise(F.lit("written")))
    staged = staged.select(
        "path", "modification_time", "obj", outcome.alias("outcome"),
        F.when(F.col("error").isNull(), F.col("_rule")).alias("failed_rule"),
        F.when(F.col("error").isNull(), export_number(F.col("obj"))).alias("incident_number"),
        *([attached_texts(F.col("obj")).alias("_texts")] if attachment_texts else []))
    entries = stamped_record(F.col("obj"), source, keep_attachments and not attachment_texts)
    if attachment_texts:
        texts = F.to_variant_object(F.transform("_texts", lambda t: F.struct(t.alias("text"))))
        kept = F.create_map(F.lit("attachments"), F.try_variant_get(texts, "$", "variant"))
        entries = F.map_concat(entries, F.map_filter(kept, lambda k, v: F.size("_texts") > 0))
    record = F.to_json(entries)
    return staged.select("path", "modification_time", "outcome", "failed_rule", "incident_number",
                         F.when(F.col("outcome") == "written", record).alias("record"))


def stamped_record(obj: Column, source_path: Column, keep_attachments: bool = False) -> Column:
    """The object, usually without ``attachments``, with ``source_path`` replaced."""
    entries = F.map_filter(top_level(obj) if keep_attachments else without_attachments(obj), lambda k, v: k != "source_path")
    as_variant = F.try_variant_get(F.to_variant_object(F.array(source_path)), "$[0]", "variant")
    stamp = F.create_map(F.lit("source_path"), as_variant)
    return F.map_concat(entries, stamp)


def withhold(classified: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Classified exports where records of withdrawn incidents are not written.

    Their outcome is ``withdrawn`` and their record null.  ``withdrawn`` has
    distinct lower-cased incident numbers in ``number``.
    """
    numbers = broadcast_if_small(withdrawn.select("number", F.lit(True).alias("_withdrawn")), withdrawn)
    joined = classified.join(numbers, F.lower("incident_number") == F.col("number"), "left")
    gone = (F.col("outcome") == "written") & F.col("_withdrawn").isNotNull()
    return joined.withColumns({"outcome": F.when(gone, F.lit("withdrawn")).otherwise(F.col("outcome")),
                               "record": F.when(~gone, F.col("record"))}).select(*classified.columns)
