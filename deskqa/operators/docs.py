"""Documentation pages: reading, Markdown stripping, titles, URLs and chunks.

A page is split at its second-level headings into an intro chunk and one
chunk per long-enough section.  Everything is a per-row expression plus
one ``posexplode``; no page is ever gathered with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskqa.functions.text import SPACE, WORD, as_col, strip
from deskqa.operators.rows import keep_rows

# Folders whose files are assets, not pages.
ASSET_FOLDERS = ("images", "img", "stylesheets")

DEFAULT_BASE_URL = "https://docs.example.org/"
MAX_CHUNK_CHARS = 3000
MIN_INTRO_CHARS = 81      # an intro is kept when longer than 80 characters
MIN_SECTION_CHARS = 40    # a section is kept with at least 40 characters

# Markdown clean-up, in order: images, links (keep text), HTML comments,
# admonition marker lines, attribute lists, heading marks, emphasis,
# runs of blank lines.
MARKDOWN_REWRITES = (
    (r"(?sUd)!\[.*?\]\(.*?\)", ""),
    (r"(?Ud)\[([^\]]+)\]\([^\)]+\)", "$1"),
    (r"(?sUd)<!--.*?-->", ""),
    (rf"(?mUd)^[!?]{{3}}\+?{SPACE}+{WORD}+.*$", ""),
    (r"(?Ud)\{[^}\n]+\}", ""),
    (rf"(?mUd)^#{{1,6}}{SPACE}+", ""),
    (r"(?Ud)\*{1,3}([^*\n]+)\*{1,3}", "$1"),
    (r"\n{3,}", "\n\n"),
)

_TITLE_RE = r"(?mUd)^# (.*)$"
_SECTION_RE = r"(?mUd)^## (.*)$"
_FIRST_TITLE_LINE_RE = r"(?Ud)\A((?s:.*?))(?m:^)# .*(?m:$)"


def is_page_path(path: Column) -> Column:
    """A Markdown file outside asset folders (folder names below the root)."""
    parts = F.split(path, "/")
    folders = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    return path.endswith(".md") & ~F.arrays_overlap(folders, F.array(*[F.lit(a) for a in ASSET_FOLDERS]))


def decode_page(content: Column) -> Column:
    """UTF-8 with invalid sequences replaced, CRLF and lone CR made LF."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "\r\n?", "\n")


def read_markdown_pages(files: DataFrame) -> DataFrame:
    """Pages from a binary file listing (``path``, ``content``): path, text."""
    return (files.where(is_page_path(F.col("path")))
            .select("path", decode_page(F.col("content")).alias("text")))


def strip_markdown(text: Column | str) -> Column:
    t = as_col(text)
    for pattern, replacement in MARKDOWN_REWRITES:
        t = F.regexp_replace(t, pattern, replacement)
    return strip(t)


def page_title(text: Column | str) -> Column:
    """Text of the first ``# `` line, stripped; '' when there is none."""
    return strip(F.regexp_extract(as_col(text), _TITLE_RE, 1))


def page_url(path: Column | str, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Public URL: base + path + '/', minus a final index.md or .md."""
    p = as_col(path)
    base = base_url.rstrip("/") + "/"
    return (F.when(p == "index.md", F.lit(base))
            .when(p.endswith("/index.md"),
                  F.concat(F.lit(base), F.substring(p, F.lit(1), F.length(p) - 9), F.lit("/")))
            .when(p.endswith(".md"), F.concat(F.lit(base), F.substring(p, F.lit(1), F.length(p) - 3),
                                              F.lit("/")))
            .otherwise(F.concat(F.lit(base), p, F.lit("/"))))


def page_metadata(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return pages.select("path", page_title("text").alias("title"),
                        page_url(F.col("path"), base_url).alias("url"))


def chunk_pages(pages: DataFrame, base_url: str = DEFAULT_BASE_URL,
                max_chunk_chars: int = MAX_CHUNK_CHARS, carry=()) -> DataFrame:
    """One row per kept chunk: path, chunk_no, url, page_title, section_heading, text.

    Pieces are the intro (before the first ``## `` line, without its first
    ``# `` line) and each section body.  The intro is kept when its cleaned
    text is over 80 characters, a section with at least 40.  Texts are cut
    at ``max_chunk_chars``.  Columns named in ``carry`` are passed through.
    """
    carry = list(carry)
    staged = pages.select(
        "path", *carry, page_title("text").alias("page_title"), page_url(F.col("path"), base_url).alias("url"),
        F.split(F.col("text"), _SECTION_RE, -1).alias("_parts"),
        F.regexp_extract_all(F.col("text"), F.lit(_SECTION_RE), 1).alias("_headings"),
    )
    pieces = F.concat(
        F.array(F.struct(F.lit(None).cast("string").alias("heading"),
                         F.regexp_replace(F.get(F.col("_parts"), 0), _FIRST_TITLE_LINE_RE, "$1")
                         .alias("body"))),
        F.transform(F.col("_headings"),
                    lambda h, i: F.struct(strip(h).alias("heading"),
                                          F.get(F.col("_parts"), i + 1).alias("body"))),
    )
    exploded = staged.select("path", *carry, "url", "page_title",
                             F.posexplode(pieces).alias("chunk_no", "p"))
    cleaned = exploded.select("path", *carry, "chunk_no", "url", "page_title",
                              F.col("p.heading").alias("_heading"),
                              strip_markdown(F.col("p.body")).alias("_body"))
    is_intro = F.col("chunk_no") == 0
    kept = keep_rows(cleaned, lambda r: F.when(r["chunk_no"] == 0, F.length(r["_body"]) >= MIN_INTRO_CHARS)
                     .otherwise(F.length(r["_body"]) >= MIN_SECTION_CHARS))
    text = F.when(is_intro, F.concat(F.col("page_title"), F.lit("\n\n"), F.col("_body"))).otherwise(
        F.concat(F.col("page_title"), F.lit(" — "), F.col("_heading"), F.lit("\n\n"), F.col("_body")))
    return kept.select(
        "path", F.col("chunk_no").cast("int").alias("chunk_no"), "url", "page_title",
        F.when(is_intro, F.col("page_title")).otherwise(F.col("_heading")).alias("section_heading"),
        F.substring(text, 1, max_chunk_chars).alias("text"), *carry)
