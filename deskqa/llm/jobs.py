"""Corpus jobs over a folder of Parquet tables: ``(spark, tables_dir) -> DataFrame``.

They read ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskqa.llm import (contamination, language, line_templates, mixing, personal_data, quality_model,
                        quality_rules, simhash, token_store, toxicity, url_filter, whitening)
from deskqa.llm.staging import staged
from deskqa.session import scratch_path
from deskqa.sources.tables import read_table

# Parts of sites that are blocked or allowed whatever their addresses say.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its likeliest language by text, markup, address and host."""
    letters = language.train_letters(read_table(spark, tables_dir, "documents"))
    return language.identify_languages(read_table(spark, tables_dir, "pages"), letters)


def corpus_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its topic, sampling probability and whether the balanced sample has it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixing.with_sampling(docs, "sampling").select("doc_id", "source", "lang", "sampling.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and which items those are from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.with_contamination(docs, read_table(spark, tables_dir, "benchmark"), "found")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"))


def quality_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts of words, symbols and repeats, and whether rules and outlier test keep it."""
    return quality_rules.with_quality_rules(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash and the smallest document id reachable over links of 4 bits or fewer."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash.near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the site rule that fits, and whether to block or allow it."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_pages(pages, SITE_RULES, "address").select("page_id", "address.*")


def without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its text without lines that follow a template of many documents."""
    return line_templates.drop_template_lines(read_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of good quality by text and metadata."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality_model.train(docs, read_table(spark, tables_dir, "labels"))
    return quality_model.with_quality(docs, model, "quality").select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of each toxicity category and the verdict."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", toxicity.scores(spark, chain).alias("p")).select(
        "doc_id", *[F.col("p")[c].alias(f"p_{c}") for c in chain.categories],
        (F.col("p")[toxicity.OVERALL] >= 0.5).alias("toxic"))


def stored_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents' token ids to a new store and read back where each one lies.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "tokens")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    token_store.write_tokens(docs, path, file, END_OF_DOCUMENT)
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: position, length and checksum of its token ids in the token files."""
    return stored_tokens(read_table(spark, tables_dir, "documents"))


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind strict patterns find, and all spans of it.

    ``spans`` lists them as kind:start:end, with those that the trained classifier adds.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs, "found").select("doc_id", "found.*")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def place(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.array_position(F.lit(list(personal_data.KINDS)), s["kind"]).alias("order"),
                        s["kind"].alias("kind"), s["end"].alias("end"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    everything = F.array_sort(F.transform(F.concat("strict", "added"), place))
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(everything).alias("spans"), F.size("added").cast("bigint").alias("n_added"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per embedding and principal component: the whitened value and how well the whole fit holds.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    basis = whitening.fit(vectors)
    rows = staged(whitening.whitened(vectors, basis), "whitened")
    shares = F.array(*[F.lit(c.share) for c in basis.components]).cast("array<double>")
    error = whitening.identity_error(rows, len(basis.components))
    return rows.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"),
                       F.posexplode(F.arrays_zip("whitened", shares.alias("share"))).alias("k", "c")).select(
        "vec_id", (F.col("k") + 1).cast("int").alias("component"), F.lit(basis.rows).cast("bigint").alias("n"), "deviation",
        "c.whitened", F.col("c.share").alias("explained"), F.lit(error).alias("identity_error"))
