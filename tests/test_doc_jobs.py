"""Documentation and retrieval jobs compared with plain-Python statements."""

import pytest
from deskqa.plans import docs as jobs


def test_approx_recall(spark, tables):
    exact = {(r.source_path, r.path, r.chunk_no) for r in jobs.top_k_chunks(spark, tables).collect()}
    approx = jobs.approx_top_k_chunks(spark, tables).collect()
    found = {(r.source_path, r.path, r.chunk_no) for r in approx}
    assert len(exact & found) >= 0.9 * len(exact)


def test_index_roundtrip(spark, tables):
    report = jobs.index_report(spark, tables).collect()[0]
    assert report.width == 26 and report.model == "letters-26"
    idx = jobs.build_docs_index(spark, tables).collect()
    assert len(idx) == report.chunks
    for r in idx:
        n = sum(x * x for x in r.embedding) ** 0.5
        assert n == 0 or abs(n - 1) < 1e-3
    counts = jobs.doc_hit_counts(spark, tables).collect()
    total_hits = jobs.top_k_chunks(spark, tables).count()
    assert sum(r.hits for r in counts) == total_hits
    assert all(r.first_hits <= r.hits for r in counts)


def test_index_model_check_and_missing_index(spark, tables):
    import tempfile

    from deskqa.operators.models import LetterCountEncoder
    from deskqa.sources.index import read_chunk_index

    path = tempfile.mkdtemp(prefix="index-") + "/idx"
    jobs.build_docs_index(spark, tables, path)
    assert read_chunk_index(spark, path, LetterCountEncoder.name).count() > 0
    with pytest.raises(ValueError):
        read_chunk_index(spark, path, "another-model")
    missing = read_chunk_index(spark, path + "-absent", LetterCountEncoder.name)
    assert missing.count() == 0
    tickets = read_table_for(spark, tables)
    ctx = jobs.docs_context(tickets, spark.createDataFrame(
        [], "source_path string, rank int, path string, chunk_no int"), missing)
    assert {(r.docs_context, tuple(r.docs_chunks)) for r in ctx.collect()} == {("", ())}


def read_table_for(spark, tables, name="tickets"):
    from deskqa.sources.tables import read_table

    return read_table(spark, tables, name)


def test_blocked_and_broadcast_paths_agree(spark, tables):
    from deskqa.operators.retrieval import top_k, top_k_blocked

    chunks = jobs.chunk_vectors(jobs.chunk_pages(spark, tables))
    queries = jobs.ticket_queries(read_table_for(spark, tables))
    wide = {(r.qid, r.rank, r.path, r.chunk_no) for r in top_k(queries, chunks, 3).collect()}
    forced = {(r.qid, r.rank, r.path, r.chunk_no)
              for r in top_k(queries, chunks, 3, max_broadcast_bytes=0).collect()}
    small_blocks = {(r.qid, r.rank, r.path, r.chunk_no)
                    for r in top_k_blocked(queries, chunks, 3, query_block_rows=7,
                                           chunk_block_rows=11).collect()}
    assert wide == forced == small_blocks


def test_failed_index_build_keeps_the_saved_index(spark, tables):
    import tempfile

    from deskqa.sources.index import read_chunk_index, write_chunk_index

    path = tempfile.mkdtemp(prefix="index-") + "/idx"
    files = read_table_for(spark, tables, "doc_pages")
    saved = write_chunk_index(jobs.build_index_table(spark, files), path).count()
    with pytest.raises(ValueError):
        write_chunk_index(jobs.build_index_table(spark, files.limit(0)), path)
    assert read_chunk_index(spark, path).count() == saved > 0
    # Pages that left the tree leave the index; the others are copied.
    rest = files.where("path not like '%index.md'")
    fresh = {(r.path, r.chunk_no) for r in jobs.refresh_chunk_index(spark, rest, path).collect()}
    assert fresh == {(r.path, r.chunk_no) for r in jobs.build_index_table(spark, rest).collect()}


def test_blocks_meet_over_many_partitions(spark):
    import numpy as np

    from deskqa.operators.retrieval import approx_top_k, top_k_blocked

    rng = np.random.default_rng(2)
    chunks, queries = (rng.normal(size=(n, 13)) for n in (3000, 40))
    chunks, queries = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (chunks, queries))
    c = spark.createDataFrame([(f"p{k:05d}", 0, v.tolist()) for k, v in enumerate(chunks)], "path string, chunk_no int, vec array<double>")
    q = spark.createDataFrame([(f"q{k}", v.tolist()) for k, v in enumerate(queries)], "qid string, vec array<double>")
    best = np.argsort(-(queries @ chunks.T), axis=1, kind="stable")[:, :3]
    want = {(f"q{k}", rank + 1, f"p{j:05d}") for k, row in enumerate(best) for rank, j in enumerate(row)}
    before = {key: spark.conf.get(key) for key in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        found = top_k_blocked(q, c, 3, query_block_rows=15, chunk_block_rows=400).collect()
        near = approx_top_k(q, c, 3).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {(r.qid, r["rank"], r.path) for r in found} == want
    assert len({(r.qid, r.path) for r in near} & {(a, p) for a, _, p in want}) >= 0.9 * len(want)
