"""Searches and pages over many tickets, compared with plain loops."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from deskqa.operators import records
from deskqa.operators.retrieval import _local_topk, cluster_chunks, top_k, top_k_pruned
from deskqa.sources.tables import read_table


def expected_matches(spark, tables, searches):
    rows = [r.asDict() for r in records.ticket_summaries(read_table(spark, tables, "tickets")).collect()]
    want = {}
    for q in searches:
        paths = []
        for r in rows:
            blob = " ".join(r[c] for c in records.BLOB_ORDER if r[c]).lower()
            fields = [(r[records.SEARCH_FIELDS[f.lower()]].lower() if f.lower() in records.SEARCH_FIELDS else blob, v.lower())
                      for f, v in q["filters"] or [] if f is not None and v is not None]
            if all((t or "").lower() in blob for t in q["terms"] or []) and all(v in text for text, v in fields):
                paths.append(r["source_path"])
        want[q["search_id"]] = (len(paths), min(paths, default=None))
    return want


def test_saved_searches_of_every_kind(spark, tables):
    cases = [([], []), (None, None), (["e"], []), (["JOB", ""], []), ([None], []), (["zzzz"], []), (["in"], [("state", "CLOSED")]),
             ([], [("resource", "a"), ("anything", "inc000")]), (["error"], [("STATE", "closed"), (None, "x"), ("path", None)]),
             (["exports/20"], [("source", ".json")]), (["é"], [])]
    searches = [{"search_id": k, "terms": t, "filters": f} for k, (t, f) in enumerate(cases)]
    df = spark.createDataFrame([(q["search_id"], q["terms"], q["filters"]) for q in searches],
                               "search_id bigint, terms array<string>, filters array<struct<field string, value string>>")
    result = records.batch_search(read_table(spark, tables, "tickets"), df)
    assert {r.search_id: (r.matches, r.first_match) for r in result.collect()} == expected_matches(spark, tables, searches)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_saved_searches_count_in_blocks_instead_of_listing_pairs(spark):
    tickets = spark.range(400).select(F.format_string("t%03d", "id").alias("source_path"), F.lit("open").alias("state"))
    searches = spark.createDataFrame([(k, ["t"], [("state", "OPEN")]) for k in range(300)] + [(300, ["t1", "9"], [])],
                                     "search_id bigint, terms array<string>, filters array<struct<field string, value string>>")
    found = records.batch_search(tickets, searches, ticket_block_rows=100, search_block_rows=150)
    want = {k: (400, "t000") for k in range(300)} | {300: (19, "t109")}
    assert {r.search_id: (r.matches, r.first_match) for r in found.collect()} == want
    # The join that brings the counts to the searches is the only one.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def hits(df):
    return {(r.qid, r.rank): (r.path, r.chunk_no) for r in df.collect()}


def peak_bytes(queries, chunks):
    rng = np.random.default_rng(8)
    near = (np.array([f"p{k:06}" for k in range(chunks)], object), np.zeros(chunks, np.int32), rng.normal(size=(chunks, 26)))
    asked = rng.normal(size=(queries, 26))
    tracemalloc.start()
    try:
        _local_topk(list(range(queries)), asked, *near, 3)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_similarity_products_take_little_memory():
    assert peak_bytes(10_000, 2_000) < 40e6


def test_chunks_are_not_copied_for_each_batch_of_queries():
    assert peak_bytes(2, 100_000) < 100_000 * 26 * 8


def test_pruned_search_is_exact_and_skips_most_pairs(spark):
    rng = np.random.default_rng(5)
    topics = rng.normal(size=(40, 12))
    topics /= np.linalg.norm(topics, axis=1, keepdims=True)

    def near(n):
        return np.round(topics[rng.integers(0, len(topics), n)] + rng.normal(scale=0.02, size=(n, 12)), 6)

    pages, asked = near(6000), near(150)
    pages[100:103] = pages[5]  # ties
    chunks = spark.createDataFrame([(f"p{k % 700:03}", k, v.tolist()) for k, v in enumerate(pages)], "path string, chunk_no int, vec array<double>")
    queries = spark.createDataFrame([(f"q{k}", v.tolist()) for k, v in enumerate(asked)], "qid string, vec array<double>")
    scores = asked @ pages.T
    want = {}
    for q, row in enumerate(scores):
        order = sorted(range(len(pages)), key=lambda j: (-round(row[j], 9), f"p{j % 700:03}", j))
        want |= {(f"q{q}", k + 1): (f"p{j % 700:03}", j) for k, j in enumerate(order[:3])}
    assert hits(top_k_pruned(queries, chunks, 3, decimals=9, cluster_rows=100)) == want
    index = cluster_chunks(chunks, 100)
    first = index.nearest(asked, 3)
    least = np.array([np.sort(row)[-3] for row in scores])
    opened = [*first, *index.promising(asked, least, 3, 9)]
    assert sum(index.sizes[c].sum() for c in opened) < scores.size / 2


def test_pruned_search_of_scattered_and_few_chunks(spark):
    rng = np.random.default_rng(6)
    queries = spark.createDataFrame([(f"q{k}", v.tolist()) for k, v in enumerate(rng.normal(size=(30, 9)))], "qid string, vec array<double>")
    for n in (2, 500):
        chunks = spark.createDataFrame([("p", k, v.tolist()) for k, v in enumerate(rng.normal(size=(n, 9)))], "path string, chunk_no int, vec array<double>")
        assert hits(top_k_pruned(queries, chunks, 3, cluster_rows=20)) == hits(top_k(queries, chunks, 3))
    assert hits(top_k(queries.where(F.lit(False)), chunks, 3, max_broadcast_bytes=0)) == {}
