"""Chat requests for the two model stages, built as Spark expressions.

Each request row carries ``messages`` (system, then user), the sampling
parameters and the JSON Schema the reply must follow.  The wording here is
this library's own; sites can pass their own templates.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import norm

QUALITY_SCHEMA = {
    "type": "object",
    "properties": {
        "score": {"type": "integer", "minimum": 0, "maximum": 100},
        "keep": {"type": "boolean"},
        "reason": {"type": "string", "minLength": 1, "maxLength": 200},
    },
    "required": ["score", "keep", "reason"],
    "additionalProperties": False,
}

QA_SCHEMA = {
    "type": "object",
    "properties": {
        "question": {"type": "string", "minLength": 1, "maxLength": 800},
        "answer": {"type": "string", "minLength": 1, "maxLength": 6400},
        "summary": {"type": "string", "minLength": 1, "maxLength": 400},
        "tags": {"type": "array", "items": {"type": "string"}, "minItems": 1, "maxItems": 8},
    },
    "required": ["question", "answer", "summary", "tags"],
    "additionalProperties": False,
}

# Points a grader gives for each aspect of a ticket; they sum to 100.
RUBRIC = {
    "clarity": (30, "Can a reader tell what went wrong and where?"),
    "completeness": (40, "Does the ticket record what ended the problem?"),
    "depth": (20, "Does it go into technical particulars?"),
    "reproducibility": (10, "Would the same steps help the next person?"),
}
RETIRED_SYSTEM_LIMIT = 30

QUALITY_SYSTEM = (
    "You grade support tickets as source material for a knowledge base. A ticket's comments run from the oldest to the "
    "newest; files attached to it are not shown. Add up these points:\n"
    + "\n".join(f"{name} (0 to {points}): {what}" for name, (points, what) in RUBRIC.items())
    + f"\nIf the ticket is about a system that no longer exists, the sum is at most {RETIRED_SYSTEM_LIMIT}."
)

QUALITY_INSTRUCTIONS = (
    "Return a JSON object: `score` is the sum, `keep` says whether the ticket belongs in the knowledge base, "
    f"`reason` explains it in {QUALITY_SCHEMA['properties']['reason']['maxLength']} characters or fewer.\n\nTicket:\n"
)

QA_SYSTEM = (
    "You write knowledge-base entries from support tickets. Everything in an entry has to be in its ticket. Comments run "
    "from the oldest to the newest; files attached to the ticket are not shown."
)


def _limits(schema: dict) -> str:
    """The schema's fields and sizes in words."""
    return "; ".join(
        f"`{name}`: {field['minItems']} to {field['maxItems']} keywords" if field["type"] == "array"
        else f"`{name}`: up to {field['maxLength']} characters" for name, field in schema["properties"].items())


QA_INSTRUCTIONS = (
    f"Return a JSON object with these fields. {_limits(QA_SCHEMA)}. The question is what the ticket's author needed "
    "to know, the answer is what the ticket says about it, and the summary is both in brief. Leave out who was "
    "involved.\n\n"
)

DOCS_INTRO = "Pages of the documentation on similar subjects, for terms and names only:\n"


@dataclass(frozen=True)
class StageParams:
    temperature: float
    max_tokens: int


# Shipped sampling settings of the two stages.
QUALITY_PARAMS = StageParams(temperature=0.0, max_tokens=512)
QA_PARAMS = StageParams(temperature=0.1, max_tokens=6144)
CONTEXT_CHARS = 24000


def filled(template: str, placeholder: str, value: Column) -> Column:
    """``template`` with every ``{placeholder}`` replaced by ``value``, whatever the value holds."""
    parts = template.split("{" + placeholder + "}")
    return F.concat(F.lit(parts[0]), *[c for part in parts[1:] for c in (value, F.lit(part))])


def _messages(system: str, user: Column) -> Column:
    return F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system).alias("content")),
        F.struct(F.lit("user").alias("role"), user.alias("content")),
    )


def quality_requests(flat: DataFrame, context_chars: int = CONTEXT_CHARS,
                     params: StageParams = QUALITY_PARAMS, system: str = QUALITY_SYSTEM,
                     template: str = QUALITY_INSTRUCTIONS + "{context}") -> DataFrame:
    """Grading requests for rows with ``source_path`` and ``ticket_context``.

    ``template`` is the user message; ``{context}`` stands for the ticket's context.
    """
    staged = flat.withColumn("context_sent", F.substring(norm("ticket_context"), 1, context_chars))
    return staged.select(
        "source_path", "context_sent",
        _messages(system, filled(template, "context", F.col("context_sent"))).alias("messages"),
        F.lit(json.dumps(QUALITY_SCHEMA)).alias("response_schema"),
        F.lit(float(params.temperature)).alias("temperature"),
        F.lit(int(params.max_tokens)).alias("max_tokens"))


def qa_requests(rows: DataFrame, context_chars: int = CONTEXT_CHARS, params: StageParams = QA_PARAMS,
                system: str = QA_SYSTEM, instructions: str = QA_INSTRUCTIONS) -> DataFrame:
    """Q&A requests for rows with ``source_path``, ``ticket_context`` and ``docs_context``.

    The documentation block comes before the ticket, only when there is one.
    """
    staged = rows.withColumns({
        "context_sent": F.substring(norm("ticket_context"), 1, context_chars),
        "_docs": norm("docs_context"),
    })
    docs_block = F.when(F.col("_docs") != "", F.concat(F.lit("\n" + DOCS_INTRO), F.col("_docs"),
                                                       F.lit("\n"))).otherwise(F.lit(""))
    user = F.concat(F.lit(instructions), docs_block, F.lit("Ticket:\n"), F.col("context_sent"))
    return staged.select(
        "source_path", "context_sent", (F.col("_docs") != "").alias("has_docs"),
        _messages(system, user).alias("messages"),
        F.lit(json.dumps(QA_SCHEMA)).alias("response_schema"),
        F.lit(float(params.temperature)).alias("temperature"),
        F.lit(int(params.max_tokens)).alias("max_tokens"))
