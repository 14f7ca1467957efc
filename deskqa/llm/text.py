"""Splitting raw UTF-8 text into words inside Python tasks.

Columns are passed as ``binary``, so a text reaches Python as its UTF-8
bytes and is split by C routines of ``bytes``; null counts as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Byte table: A-Z become a-z; digits, letters and all bytes of non-ASCII
# characters stay; every other byte becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def utf8(column: str | Column) -> Column:
    """The column's text as UTF-8 bytes, null as no bytes."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Runs of characters other than ASCII white space, case kept."""
    return text.split()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
