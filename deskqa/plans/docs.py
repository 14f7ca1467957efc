"""Documentation jobs: pages, chunks, embeddings, retrieval and the index.

Each job takes ``(spark, tables_dir)`` and reads ``doc_pages`` (a binary
file listing of the docs tree) and, for retrieval, ``tickets``.  The
offline stand-in encoder ``letters-26`` makes retrieval reproducible; pass
another encoder to the operators for real models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.functions.text import norm
from deskqa.operators import docs as D
from deskqa.operators.models import LetterCountEncoder, embed, stage
from deskqa.operators.retrieval import approx_top_k, top_k
from deskqa.session import scratch_path
from deskqa.sources.index import read_chunk_index, write_chunk_index
from deskqa.sources.tables import read_table

TOP_K = 3
# Separator between retrieved documentation sections in the prompt block.
DOCS_SEPARATOR = "\n\n---\n\n"
DOCS_SNIPPET_CHARS = 1000


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_markdown_pages(read_table(spark, tables_dir, "doc_pages"))


def read_markdown_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages(spark, tables_dir)


def strip_markdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages(spark, tables_dir).select("path", D.strip_markdown("text").alias("plain"))


def page_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.page_metadata(pages(spark, tables_dir))


def chunk_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.chunk_pages(pages(spark, tables_dir))


def _encoder():
    return LetterCountEncoder()


def chunk_vectors(chunks: DataFrame, encoder=None, element_type: str = "double") -> DataFrame:
    encoder = encoder or _encoder()
    return embed(chunks, "text", encoder, out="vec", element_type=element_type)


def ticket_titles(tickets: DataFrame) -> DataFrame:
    """Tickets with a non-blank title, as (qid, t) retrieval queries."""
    return tickets.select(F.col("source_path").alias("qid"),
                          norm(F.col("incident_fields.short_description")).alias("t")).where(F.col("t") != "")


def ticket_queries(tickets: DataFrame, encoder=None) -> DataFrame:
    """Tickets with a non-blank title, as embedded (qid, vec) retrieval queries."""
    encoder = encoder or _encoder()
    return embed(ticket_titles(tickets), "t", encoder, out="vec", element_type="double").select(
        "qid", "vec")


def embed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunk texts and ticket titles embedded by one shared model."""
    enc = _encoder()
    chunks = chunk_pages(spark, tables_dir).select(
        F.lit("chunk").alias("kind"),
        F.concat(F.col("path"), F.lit("#"), F.col("chunk_no").cast("string")).alias("id"),
        F.col("text"))
    titles = read_table(spark, tables_dir, "tickets").select(
        F.lit("ticket").alias("kind"), F.col("source_path").alias("id"),
        norm(F.col("incident_fields.short_description")).alias("text"))
    both = chunks.unionByName(titles)
    return embed(both, "text", enc, out="embedding").select(
        "kind", "id", F.lit(enc.name).alias("model"), "embedding")


def _hits(spark, tables_dir, approximate=False) -> DataFrame:
    # Chunk vectors are read more than once (size check, then the search),
    # so the encoder's output is staged instead of recomputed.
    chunks = stage(chunk_vectors(chunk_pages(spark, tables_dir)), scratch_path(spark, "chunk-vectors"))
    tickets = read_table(spark, tables_dir, "tickets")
    if approximate:
        hits = approx_top_k(ticket_queries(tickets), chunks, TOP_K)
    else:
        hits = top_k(ticket_titles(tickets), chunks, TOP_K, encoder=_encoder(), text_col="t")
    return hits.select(
        F.col("qid").alias("source_path"), F.col("rank").cast("int").alias("rank"), "path",
        "chunk_no", "score")


def top_k_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir)


def approx_top_k_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hits(spark, tables_dir, approximate=True)


def docs_context(tickets: DataFrame, hits: DataFrame, chunks: DataFrame) -> DataFrame:
    """Per ticket: docs_chunks (headings, best first) and docs_context.

    Hits are at most k per ticket, so gathering them per ticket is bounded.
    Tickets without hits get '' and [].
    """
    heading = F.concat(F.col("page_title"), F.lit(" — "), F.col("section_heading"))
    joined = hits.join(chunks.select("path", "chunk_no", "page_title", "section_heading", "text"),
                       ["path", "chunk_no"])
    per = (joined.groupBy("source_path")
           .agg(F.array_sort(F.collect_list(F.struct(
               F.col("rank"), heading.alias("h"),
               F.concat(F.lit("["), heading, F.lit("]\n"),
                        F.substring("text", 1, DOCS_SNIPPET_CHARS)).alias("part")))).alias("hits")))
    per = per.select("source_path", F.transform("hits", lambda x: x["h"]).alias("docs_chunks"),
                     F.array_join(F.transform("hits", lambda x: x["part"]), DOCS_SEPARATOR)
                     .alias("docs_context"))
    return (tickets.select("source_path").join(per, "source_path", "left")
            .select("source_path",
                    F.coalesce("docs_chunks", F.array().cast("array<string>")).alias("docs_chunks"),
                    F.coalesce("docs_context", F.lit("")).alias("docs_context")))


def attach_docs_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickets = read_table(spark, tables_dir, "tickets")
    return docs_context(tickets, _hits(spark, tables_dir), chunk_pages(spark, tables_dir))


def index_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages read, chunks kept, vector width and model, in one pass."""
    enc = _encoder()
    p = pages(spark, tables_dir)
    c = D.chunk_pages(p)
    marks = p.select(F.lit(1).alias("pg"), F.lit(0).alias("ch")).unionByName(
        c.select(F.lit(0).alias("pg"), F.lit(1).alias("ch")))
    counts = marks.agg(F.count_if(F.col("pg") == 1).alias("pages"),
                       F.count_if(F.col("ch") == 1).alias("chunks"))
    chunks = F.when(F.col("chunks") == 0,
                    F.raise_error(F.lit("the documentation tree produced no chunks"))
                    ).otherwise(F.col("chunks"))
    return counts.select(F.col("pages").cast("bigint"), chunks.cast("bigint").alias("chunks"),
                         F.lit(enc.width).cast("int").alias("width"), F.lit(enc.name).alias("model"))


def build_index_table(spark: SparkSession, files: DataFrame, encoder=None) -> DataFrame:
    """Chunk rows with model name, unit vector and the page's time."""
    encoder = encoder or _encoder()
    pg = files.where(D.is_page_path(F.col("path"))).select(
        "path", D.decode_page(F.col("content")).alias("text"),
        F.col("modification_time").alias("page_modified"))
    chunks = D.chunk_pages(pg, carry=["page_modified"])
    return embed(chunks, "text", encoder, out="embedding").withColumn("model", F.lit(encoder.name))


def build_docs_index(spark: SparkSession, tables_dir: str, out: str | None = None,
                     encoder=None) -> DataFrame:
    """Build and save the chunk index, failing on zero chunks; return it as saved."""
    encoder = encoder or _encoder()
    out = out or scratch_path(spark, "docs-index")
    table = build_index_table(spark, read_table(spark, tables_dir, "doc_pages"), encoder)
    return write_chunk_index(table, out).select("path", "chunk_no", "url", "page_title", "section_heading",
                                                "text", "model", "embedding")


def save_chunk_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_docs_index(spark, tables_dir)


def doc_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its chunks, how often they are retrieved, and at rank 1."""
    p = pages(spark, tables_dir)
    chunks = D.chunk_pages(p).groupBy("path").agg(F.count(F.lit(1)).alias("chunks"))
    hits = _hits(spark, tables_dir).groupBy("path").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(F.col("rank") == 1).alias("first_hits"))
    return (p.select("path").join(chunks, "path", "left").join(hits, "path", "left")
            .select("path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                              for c in ("chunks", "hits", "first_hits")]))


def stale_docs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages retrieved for tickets opened after the page was last modified.

    Dates are compared as text in UTC, as tickets hold them.
    """
    utc = F.to_utc_timestamp("modification_time", F.current_timezone())
    modified = read_table(spark, tables_dir, "doc_pages").select(
        "path", F.col("modification_time").alias("modified_at"),
        F.date_format(utc, "yyyy-MM-dd HH:mm:ss").alias("modified"))
    opened = read_table(spark, tables_dir, "tickets").select(
        "source_path", norm("incident_fields.opened_at").alias("opened"))
    pairs = _hits(spark, tables_dir).select("source_path", "path").distinct()
    later = F.col("opened") > F.col("modified")
    counts = pairs.join(opened, "source_path").join(modified, "path").groupBy("path", "modified_at").agg(
        F.count("*").alias("tickets"), F.count_if(later).alias("later_tickets"),
        F.max(F.when(later, F.col("opened"))).alias("last_opened"))
    return counts.where("later_tickets > 0").join(
        page_metadata(spark, tables_dir).select("path", "title"), "path").select(
        "path", "title", "modified_at", "tickets", "later_tickets", "last_opened")


def refresh_chunk_index(spark: SparkSession, files: DataFrame, index_path: str,
                        encoder=None) -> DataFrame:
    """Bring a saved index up to date with the docs tree.

    Pages newer than their indexed copy, or not in the index, are re-chunked
    and re-embedded; chunks of unchanged pages are copied as they are; chunks
    of pages no longer in the tree are dropped.  The result equals a full
    rebuild while embedding only what changed.
    """
    encoder = encoder or _encoder()
    old = read_chunk_index(spark, index_path, encoder.name)
    pages_now = files.where(D.is_page_path(F.col("path"))).select("path", "modification_time")
    indexed = old.groupBy("path").agg(F.max("page_modified").alias("indexed_at"))
    status = pages_now.join(indexed, "path", "left").select(
        "path", (F.col("indexed_at").isNull() | (F.col("modification_time") > F.col("indexed_at")))
        .alias("stale"))
    unchanged = old.join(status.where(~F.col("stale")).select("path"), "path", "left_semi")
    changed_files = files.join(status.where(F.col("stale")).select("path"), "path", "left_semi")
    fresh = build_index_table(spark, changed_files, encoder)
    cols = ["path", "chunk_no", "url", "page_title", "section_heading", "text", "model",
            "embedding", "page_modified"]
    return write_chunk_index(unchanged.select(*cols).unionByName(fresh.select(*cols)), index_path)


def index_docs_tree(spark: SparkSession, docs_root: str, out: str, encoder=None) -> DataFrame:
    """Build and save the chunk index of a Markdown docs folder."""
    from deskqa.sources.files import read_docs_tree

    encoder = encoder or _encoder()
    return write_chunk_index(build_index_table(spark, read_docs_tree(spark, docs_root), encoder), out)
