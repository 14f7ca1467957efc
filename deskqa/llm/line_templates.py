"""Drop lines that follow a template found in many documents.

Lines are parsed into a tree of fixed depth: first by their number of words,
then by their leading words; words with digits are variable fields from the
start.  In a leaf, a word that few lines have at its place is a variable
field too.  What remains fixed is the line's template.  Lines that two
documents share as they are, and lines of a template that recurs across
documents, are boilerplate: the document with the smallest id keeps them, so
no passage is lost, and all others drop them.

All steps are DataFrame operations.  Lines travel as hashes; only lines of
leaves that hold different lines, some of them rare, are read again as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.llm.staging import staged

# A word that holds a digit, tried at word starts only.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
FIELD = "<*>"
# Leaves are first told apart by so many buckets: a bound on what is broadcast.
LEAF_BUCKETS = 1 << 20
# A word is fixed if at least this share of its leaf's different lines have it,
# so the same text gives the same templates in a small and in a large corpus.
COMMON_SHARE = 0.2


def _text_lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\n")


def _parsed(docs: DataFrame, doc_id: str, text: str, depth: int) -> DataFrame:
    """Each line that is not blank: its place, hash, masked form and leaf of the tree."""
    lines = docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("doc"), F.posexplode(_text_lines(text)).alias("line_no", "line")).select(
        "doc", "line_no", F.btrim("line", F.lit(" \t\r")).alias("line")).where("line != ''")
    masked = lines.select("doc", "line_no", F.xxhash64("line").alias("exact"), F.when(
        F.col("line").rlike("[0-9]"), F.regexp_replace("line", VARIABLE, FIELD)).otherwise(F.col("line")).alias("masked"))
    spaces = F.length("masked") - F.length(F.replace("masked", F.lit(" "), F.lit("")))
    return masked.select("doc", "line_no", "exact", "masked",
                         F.xxhash64(spaces, F.substring_index("masked", " ", depth)).alias("leaf"),
                         F.xxhash64("masked").alias("shape"))


def _generalised(docs: DataFrame, shapes: DataFrame, doc_id: str, text: str, depth: int, min_docs: int,
                 fixed_share: float) -> DataFrame:
    """Templates ``(shape, template)`` of lines that differ in some fields."""
    leaves = shapes.groupBy("leaf").agg(F.count("*").alias("size"), F.sum("n").alias("n"), F.min("n").alias("least"))
    varied = staged(leaves.where((F.col("size") > 1) & (F.col("n") >= min_docs) & (F.col("least") < min_docs))
                    .select("leaf", "size"), "leaves")
    bucket = F.pmod("leaf", F.lit(LEAF_BUCKETS))
    lines = _parsed(docs, doc_id, text, depth).join(
        F.broadcast(varied.select(bucket.alias("bucket")).distinct()), F.col("bucket") == bucket, "left_semi")
    members = lines.join(varied, "leaf").groupBy("leaf", "shape").agg(
        F.first("masked").alias("masked"), F.first("size").alias("size"))
    places = staged(members.select("leaf", "size", "shape", F.posexplode(F.split("masked", " ")).alias("at", "word"))
                    .withColumn("word", F.xxhash64("at", "word")).drop("at"), "line-words")
    common = places.groupBy("leaf", "word").agg(F.count("*").alias("n"), F.first("size").alias("size")).where(
        (F.col("n") > 1) & (F.col("n") >= F.col("size") * COMMON_SHARE))
    kept = common.select("leaf", "word", F.lit(True).alias("fixed"))
    return (places.join(kept, ["leaf", "word"], "left").groupBy("leaf", "shape")
            .agg(F.bit_xor(F.when(F.col("fixed"), F.col("word"))).alias("words"),
                 F.count("fixed").alias("fixed"), F.count("*").alias("n"))
            .where(F.col("fixed") >= F.col("n") * fixed_share)
            .select("shape", F.xxhash64("leaf", "words").alias("template")))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without the sorted positions ``dropped``: the runs between them."""
    ends = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size(lines)))
    runs = F.transform(F.sequence(F.lit(1), F.size(dropped) + 1), lambda k: F.slice(
        lines, F.element_at(ends, k) + 2, F.element_at(ends, k + 1) - F.element_at(ends, k) - 1))
    return F.flatten(runs)


def drop_template_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = 3,
                        min_docs: int = 3, fixed_share: float = 0.7) -> DataFrame:
    """Per document ``(doc_id, text, n_lines, n_dropped)``, the text without boilerplate lines.

    The same line in two documents is boilerplate.  A template counts if
    lines of at least ``min_docs`` documents follow it and at least
    ``fixed_share`` of its words are fixed.  Blank lines stay.
    A null text stays null with one (empty) line; rows without id stay
    unchanged and do not count; repeated rows of an id are one document.
    An empty table gives no rows.
    """
    lines = staged(_parsed(docs, doc_id, text, depth).select("doc", "line_no", "exact", "leaf", "shape"), "lines")
    copies = lines.groupBy("exact").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    shapes = lines.groupBy("leaf", "shape").agg(F.count("*").alias("n"), F.max(F.expr("exact != shape")).alias("masked"))
    # A line can follow two templates, one by its digits and one by its leaf; it counts for both.
    by_digits = shapes.where((F.col("n") >= min_docs) & F.col("masked"))
    templates = by_digits.select("shape", F.col("shape").alias("template")).unionByName(
        _generalised(docs, shapes, doc_id, text, depth, min_docs, fixed_share))
    matched = staged(lines.select("doc", "line_no", "shape").join(templates, "shape").drop("shape"), "templates")
    recurring = (matched.groupBy("template").agg(F.count_distinct("doc").alias("docs"), F.min("doc").alias("first"))
                 .where(F.col("docs") >= min_docs).select("template", "first"))
    dropped = (matched.join(recurring, "template").where("doc > first").select("doc", "line_no")
               .unionByName(lines.join(copies, "exact").where("doc > first").select("doc", "line_no")).groupBy("doc")
               .agg(F.array_sort(F.collect_set("line_no")).alias("dropped")))
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(
        dropped, F.col("doc_id") == F.col("doc"), "left").select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            F.array_join(_without(_text_lines("text"), F.col("dropped")), "\n")).alias("text"),
        F.size(_text_lines("text")).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
