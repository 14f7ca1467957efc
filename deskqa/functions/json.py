"""JSON recovery from model replies, on Spark's variant type.

:func:`parse_json` parses standard JSON (double quotes, no NaN; of a
repeated key the last value counts) and stops after the first complete value, ignoring any
text that follows.  That prefix parse is exactly what recovering "the
object that starts at the first brace" needs.  To test whether a whole
text is one value, the text is put into an array before an end marker: only
if the text is a single complete value is the marker the second element.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from deskqa.functions.text import as_col, lstrip, norm, strip

FENCE = "```"


# Follows the text in the array; no text holds it by chance.
END_MARK = "end of text 5b1e9c07"


def parse_json(text: Column) -> Column:
    """The JSON value a text starts with, as a variant, or null.

    Spark refuses objects that repeat a key unless the session allows them,
    so this sets ``spark.sql.variant.allowDuplicateKeys`` on the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def json_elements(text: Column) -> Column:
    """The elements of ``[text, END_MARK]`` as variants, null if that does not parse."""
    return F.try_variant_get(parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]'))),
                             "$", "array<variant>")


def is_one_value(elements: Column) -> Column:
    """Whether :func:`json_elements` come from a text that is one JSON value."""
    mark = F.try_variant_get(F.get(elements, 1), "$", "string")
    return F.coalesce((F.size(elements) == 2) & (mark == END_MARK), F.lit(False))


def unwrap_reply(text: Column | str) -> Column:
    """Normed reply with code fences and a leading ``json`` tag removed."""
    s = norm(as_col(text))
    unfenced = strip(F.replace(F.replace(F.replace(s, F.lit(FENCE + "json"), F.lit("")),
                                         F.lit(FENCE + "JSON"), F.lit("")), F.lit(FENCE), F.lit("")))
    s = F.when(s.contains(FENCE), unfenced).otherwise(s)
    return F.when(F.lower(s).startswith("json"), lstrip(F.substring(s, 4, 1 << 30))).otherwise(s)


def extract_object(text: Column | str) -> Column:
    """The JSON object a reply holds, as a variant, or null.

    A reply that is wholly one JSON value gives it when it is an object
    and null otherwise.  Otherwise the object starting at the first ``{``
    is taken, with any trailing text ignored; no later brace is tried.
    Must be applied to an already unwrapped text column (see
    :func:`unwrap_reply`), bound once per row.
    """
    s = as_col(text)
    whole = is_one_value(json_elements(s))
    first = F.instr(s, "{")
    tail = F.substring(s, first, 1 << 30)
    from_brace = F.when(first > 0, parse_json(tail))
    return (F.when(s.isNull() | (s == ""), F.lit(None))
            .when(whole, F.when(F.startswith(s, F.lit("{")), parse_json(s)))
            .otherwise(from_brace))


def variant_text(v: Column) -> Column:
    """A variant value as text: strings as themselves, other values as JSON,
    JSON null or a missing value as null."""
    kind = F.schema_of_variant(v)
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")
