"""Discussion threads: noise removal, cleaning and budgeted packing.

Threads are ``array<struct<created_by, text>>`` stored newest first.  All
work is done with higher-order array functions inside one row, so a
ticket's thread never leaves its task and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import as_col, bind, clean_comment, is_noise_entry, truncate_bound

THREADS = ("customer_facing_comments", "internal_work_notes")


def thread_entries(tickets: DataFrame, key: str = "source_path") -> DataFrame:
    """One row per stored entry of both threads: key, thread, position, entry."""
    def tagged(thread):
        return lambda e, i: F.struct(F.lit(thread).alias("thread"), i.alias("position"),
                                     e.alias("entry"))

    parts = [F.transform(F.coalesce(F.col("discussions")[t], F.array()), tagged(t)) for t in THREADS]
    return (tickets.select(key, F.explode(F.concat(*parts)).alias("x"))
            .select(key, "x.thread", "x.position", "x.entry"))


def drop_noise_comments(tickets: DataFrame, key: str = "source_path") -> DataFrame:
    """Entries that survive noise removal, with their stored position."""
    return (thread_entries(tickets, key)
            .where(~is_noise_entry(F.col("entry")))
            .select(key, "thread", "position",
                    F.col("entry.created_by").alias("created_by"),
                    F.col("entry.text").alias("text")))


def clean_comments(tickets: DataFrame, key: str = "source_path") -> DataFrame:
    """Every non-null entry of both threads, cleaned."""
    return (thread_entries(tickets, key)
            .where(F.col("entry").isNotNull())
            .select(key, "thread", "position", clean_comment(F.col("entry.text")).alias("cleaned")))


def cleaned_thread(thread: Column | str) -> Column:
    """Oldest first, noise dropped, texts cleaned, blank results dropped."""
    entries = F.reverse(F.coalesce(as_col(thread), F.array()))
    kept = F.filter(entries, lambda e: ~is_noise_entry(e))
    return F.filter(F.transform(kept, lambda e: clean_comment(e["text"])), lambda t: t != "")


def _omitted_marker(k: Column) -> Column:
    return F.concat(F.lit("...["), k.cast("string"), F.lit(" more comment(s) omitted]"))


def pack_comments(comments: Column, budget: Column | int) -> Column:
    """Fold cleaned comments into a character budget.

    Returns ``struct(packed, emitted)``.  For comment ``i`` of ``n`` the room
    is the budget minus what was emitted so far, less 20 unless it is the
    last.  Room of 50 or less emits the omission marker and stops.  Each
    step depends on the previous truncated length, so this is a fold.
    """
    b = F.lit(budget) if isinstance(budget, int) else budget
    n = F.size(comments)
    init = F.struct(F.lit(0).alias("i"), F.lit(0).alias("used"), F.lit(False).alias("done"),
                    F.lit(0).alias("emitted"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, c: Column) -> Column:
        room = b - acc["used"] - F.when(acc["i"] < n - 1, F.lit(20)).otherwise(F.lit(0))
        stop = F.struct((acc["i"] + 1).alias("i"), acc["used"].alias("used"),
                        F.lit(True).alias("done"), acc["emitted"].alias("emitted"),
                        F.concat(acc["parts"], F.array(_omitted_marker(n - acc["i"]))).alias("parts"))

        def go(piece: Column) -> Column:
            return F.struct((acc["i"] + 1).alias("i"), (acc["used"] + F.length(piece)).alias("used"),
                            F.lit(False).alias("done"), (acc["emitted"] + 1).alias("emitted"),
                            F.concat(acc["parts"], F.array(piece)).alias("parts"))

        def fit(r: Column) -> Column:
            return F.when(r <= 50, stop).otherwise(bind(truncate_bound(c, r), go))

        return F.when(acc["done"], acc).otherwise(bind(room, fit))

    folded = F.aggregate(comments, init, step,
                         lambda acc: F.struct(F.array_join(acc["parts"], "\n\n").alias("packed"),
                                              acc["emitted"].alias("emitted")))
    # When everything fits with the 20-character reserve and more than 50
    # characters of room to spare at every step (total + 70 < budget), no
    # comment is cut and no marker is added: skip the fold.
    total = F.aggregate(comments, F.lit(0), lambda acc, c: acc + F.length(c))
    fits = F.struct(F.array_join(comments, "\n\n").alias("packed"), n.alias("emitted"))
    return F.when(total + F.lit(70) < b, fits).otherwise(folded)


def pack_thread(thread: Column | str, budget: Column | int) -> Column:
    """Packed text of a stored (newest-first) thread within ``budget``."""
    return pack_comments(cleaned_thread(thread), budget)["packed"]


def pack_threads(tickets: DataFrame, budget: int = 600, thread: str = "customer_facing_comments",
                 key: str = "source_path") -> DataFrame:
    """One row per ticket: key, packed, comments (n), emitted."""
    staged = tickets.select(key, cleaned_thread(F.col("discussions")[thread]).alias("c"))
    packed = staged.select(key, F.size("c").alias("comments"), pack_comments(F.col("c"), budget).alias("p"))
    return packed.select(key, F.col("p.packed").alias("packed"), "comments",
                         F.col("p.emitted").alias("emitted"))
