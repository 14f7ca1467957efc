"""Names of a large dictionary in many texts, without testing each name on each text.

A name that stands free in a text consists of whole words of that text.  So
texts and names are both turned into hashes of word sequences and joined on
them; only matching pairs are then searched for the exact name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import WORD, norm

# Words of a name that are hashed; longer names are found by their first ones.
KEY_WORDS = 4
# What redaction writes in place of personal data.
PLACEHOLDERS = r"\[(?:EMAIL|NAME|USER)\]"
NOT_A_PERSON = "system"


def known_names(tickets: DataFrame) -> DataFrame:
    """Distinct lower-cased names of everyone who created, got or commented on a ticket: ``user_name``."""
    authors = [F.transform(F.coalesce(F.col("discussions")[thread], F.array()), lambda e: e["created_by"])
               for thread in ("customer_facing_comments", "internal_work_notes")]
    people = F.array(F.col("incident_fields")["sys_created_by"], F.col("incident_fields")["assigned_to"])
    values = tickets.select(F.explode(F.flatten(F.array(people, *authors))).alias("v"))
    names = values.select(F.lower(norm("v")).alias("user_name"))
    return names.where(~F.col("user_name").isin("", NOT_A_PERSON)).distinct()


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD}+)"), F.lit(1))


def name_occurrences(texts: DataFrame, names: DataFrame, *key: str) -> DataFrame:
    """How often each name stands free in each text: ``key``, ``user_name``, ``occurrences``.

    ``texts`` has the columns ``key``, unique together, and ``text``; ``names``
    has ``user_name``, lower-cased.  Case does not matter.  A name counts from
    left to right without overlap, where no letter, digit or underscore
    touches it, and not inside the placeholders of redaction.  Null texts
    hold no names.
    """
    lowered = texts.select(*key, F.lower(F.regexp_replace("text", PLACEHOLDERS, "\x00")).alias("text"))
    parts = names.select("user_name", F.slice(_words(F.col("user_name")), 1, KEY_WORDS).alias("w"))
    hashed = parts.select("user_name", F.xxhash64("w").alias("sequence"))
    words = lowered.select(*key, _words(F.col("text")).alias("w")).where(F.col("w").isNotNull())

    def sequences(length: int) -> Column:
        starts = F.when(F.size("w") >= length, F.sequence(F.lit(1), F.size("w") - length + 1)).otherwise(F.array())
        return F.transform(starts, lambda at: F.xxhash64(F.slice("w", at, length)))

    # Names without any word share the hash of no words, which every text has.
    every = F.array_distinct(F.flatten(F.array(F.array(F.xxhash64(F.slice("w", 1, 0))), *map(sequences, range(1, KEY_WORDS + 1)))))
    pairs = words.select(*key, F.explode(every).alias("sequence")).join(hashed, "sequence").drop("sequence")
    quoted = F.concat(F.lit(r"\Q"), F.replace("user_name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    free = F.concat(F.lit(f"(?<!{WORD})"), quoted, F.lit(f"(?!{WORD})"))
    counted = pairs.join(lowered, list(key)).select(*key, "user_name", F.regexp_count("text", free).cast("bigint").alias("occurrences"))
    return counted.where("occurrences > 0")
