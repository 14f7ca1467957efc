"""The five-section text a model sees for each ticket.

Sections and their share of the budget ``M`` (each ``int(M * share)``):
metadata 0.10, problem 0.15, resolution 0.20, customer comments 0.30 and
work notes 0.25.  Blank or stock closing notes drop the resolution section
and give half its budget to each thread.  The joined text is truncated to
``M`` once more.

Texts attached to a ticket, where given, form a sixth section of share 0.10
between resolution and comments, which the comments give up.

The builder is staged over named columns so that Catalyst keeps each
intermediate value computed once instead of inlining it into every use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import is_boilerplate, norm, truncate_at_sentence
from deskqa.operators.threads import pack_thread

# Section shares of the context budget.
SHARES = {"metadata": 0.10, "problem": 0.15, "resolution": 0.20, "comments": 0.30, "notes": 0.25}
ATTACHMENT_SHARE = 0.10
COMMENT_SHARE_BESIDE_ATTACHMENTS = 0.20

# User categories that say nothing about the ticket.
UNINFORMATIVE_USER_CATEGORIES = ("important", "other")

DEFAULT_CONTEXT_CHARS = 24000


def _budget(max_chars: int, share: float) -> int:
    return int(max_chars * share)


def with_ticket_context(df: DataFrame, max_chars: int = DEFAULT_CONTEXT_CHARS,
                        out: str = "ticket_context", incident: str = "incident_fields",
                        discussions: str = "discussions", keep_sections: bool = False,
                        attachments: str | None = None) -> DataFrame:
    """Add the model context column ``out`` built from the ticket structs.

    ``attachments`` names a column of attached texts; tickets without any
    get the same context as without it.

    With ``keep_sections`` the per-section texts and budgets are kept as a
    ``sections`` array of (name, text, budget) structs, for budget tuning.
    """
    inc = F.col(incident)
    b_meta = _budget(max_chars, SHARES["metadata"])
    b_prob = _budget(max_chars, SHARES["problem"])
    b_res = _budget(max_chars, SHARES["resolution"])
    b_com = _budget(max_chars, SHARES["comments"])
    b_notes = _budget(max_chars, SHARES["notes"])
    attached = F.array_join(attachments, "\n\n") if attachments else F.lit("")
    comment_room = F.lit(b_com)
    if attachments:
        comment_room = F.when(F.col("_c_attached") != "", F.lit(_budget(max_chars, COMMENT_SHARE_BESIDE_ATTACHMENTS))).otherwise(comment_room)

    cols = list(df.columns)
    staged = df.withColumns({
        "_c_res": norm(inc["u_resource"]), "_c_cat": norm(inc["category"]),
        "_c_sub": norm(inc["subcategory"]), "_c_code": norm(inc["close_code"]),
        "_c_ucat": norm(inc["u_user_category"]), "_c_title": norm(inc["short_description"]),
        "_c_desc": norm(inc["description"]), "_c_notes": norm(inc["close_notes"]),
        "_c_attached": F.coalesce(attached, F.lit("")),
    })
    meta = F.concat_ws(
        " | ",
        F.when(F.col("_c_res") != "", F.concat(F.lit("Resource: "), "_c_res")),
        F.when(F.col("_c_cat") != "", F.concat(
            F.lit("Category: "), "_c_cat",
            F.when(F.col("_c_sub") != "", F.concat(F.lit(" > "), "_c_sub")).otherwise(F.lit("")))),
        F.when((F.col("_c_ucat") != "")
               & ~F.lower("_c_ucat").isin(*UNINFORMATIVE_USER_CATEGORIES),
               F.concat(F.lit("User category: "), "_c_ucat")),
        F.when(F.col("_c_code") != "", F.concat(F.lit("Resolved: "), "_c_code")),
    )
    issue = F.concat(F.lit("Issue: "), "_c_title")
    room = F.lit(b_prob) - F.length(issue) - F.lit(10)
    has_resolution = (F.col("_c_notes") != "") & ~is_boilerplate("_c_notes")
    extra = F.when(has_resolution, F.lit(0)).otherwise(F.lit(b_res // 2))
    staged = staged.withColumns({
        "_c_meta_raw": meta,
        "_c_room": room,
        "_c_has_res": has_resolution,
    })
    staged = staged.withColumns({
        "_c_meta": truncate_at_sentence("_c_meta_raw", b_meta),
        "_c_problem": F.when(
            F.col("_c_title") != "",
            F.concat(issue, F.when((F.col("_c_desc") != "") & (F.col("_c_room") > 50),
                                   F.concat(F.lit("\nDetails: "),
                                            truncate_at_sentence("_c_desc", F.col("_c_room"))))
                     .otherwise(F.lit("")))
        ).otherwise(F.when(F.col("_c_desc") != "", truncate_at_sentence("_c_desc", b_prob))
                    .otherwise(F.lit(""))),
        "_c_resolution": F.when(F.col("_c_has_res"), truncate_at_sentence("_c_notes", b_res))
        .otherwise(F.lit("")),
        "_c_comments": pack_thread(F.col(discussions)["customer_facing_comments"],
                                   comment_room + extra),
        "_c_worknotes": pack_thread(F.col(discussions)["internal_work_notes"],
                                    F.lit(b_notes) + extra),
        "_c_attachments": truncate_at_sentence("_c_attached", _budget(max_chars, ATTACHMENT_SHARE)),
    })

    def section(colname, prefix):
        return F.when(F.col(colname) != "", F.concat(F.lit(prefix), colname))

    staged = staged.withColumn("_c_joined", F.concat_ws(
        "\n",
        F.when(F.col("_c_meta") != "", F.col("_c_meta")),
        section("_c_problem", "\n"),
        section("_c_resolution", "\nResolution:\n"),
        *([section("_c_attachments", "\nAttachments:\n")] if attachments else []),
        section("_c_comments", "\nComments:\n"),
        section("_c_worknotes", "\nWork Notes:\n"),
    ))
    extra_cols = []
    if keep_sections:
        def sec(name, col, budget):
            return F.struct(F.lit(name).alias("name"), F.col(col).alias("text"),
                            budget.cast("int").alias("budget"))

        extra_cols.append(F.array(
            sec("metadata", "_c_meta", F.lit(b_meta)), sec("problem", "_c_problem", F.lit(b_prob)),
            sec("resolution", "_c_resolution", F.lit(b_res)),
            *([sec("attachments", "_c_attachments", F.lit(_budget(max_chars, ATTACHMENT_SHARE)))] if attachments else []),
            sec("comments", "_c_comments", comment_room + extra),
            sec("work_notes", "_c_worknotes", F.lit(b_notes) + extra)).alias("sections"))
    return staged.select(*cols, truncate_at_sentence("_c_joined", max_chars).alias(out), *extra_cols)


def build_ticket_context(tickets: DataFrame, max_chars: int = 2000,
                         key: str = "source_path") -> DataFrame:
    """One row per ticket: key and ticket_context."""
    return with_ticket_context(tickets.select(key, "incident_fields", "discussions"),
                               max_chars).select(key, "ticket_context")
