"""Top-k similarity join between query vectors and documentation chunks.

Exact search scores every (query, chunk) pair by inner product, so the
work is the product of both sides; what matters at scale is that pairs
are never materialized as rows.  Two plans:

* **Broadcast**: when the chunk matrix is within a checked size bound, it
  is shipped once to every worker and each Arrow batch of queries is
  multiplied against it in NumPy; only the k best hits per query leave the
  task.
* **Blocked**: otherwise queries and chunks are cut into bounded blocks,
  every (query block, chunk block) pair meets in one ``cogroup`` task that
  emits its local top k per query, and a per-query merge of at most
  ``k * chunk_blocks`` candidates keeps the global top k.

Beyond the broadcast bound, chunks are first put into clusters of known
radius.  A query skips a cluster when even a chunk at its edge would score
less than the k hits already found, so close pages are not compared with
far tickets.  Where that would spare less than half of the pairs, the plain
blocked plan runs.

Scores are computed in doubles.  Ties are ranked by (path, chunk_no), with
scores compared after rounding to 12 decimals so that summation-order noise
cannot reorder equal scores.

The approximate variant restricts each query to the chunks of a share of
the centroids, the nearest ones (an inverted-file index), using the same
blocked kernel keyed by cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskqa.operators.models import embed, stage
from deskqa.session import ensure_importable, scratch_path

# Bytes of chunk vectors that may be replicated to every task.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Scores evaluated per NumPy product (query rows x chunk columns).
PRODUCT_CELLS = 500_000
# Mean rows of a cluster in the pruned search, and most clusters: their centres are broadcast.
CLUSTER_ROWS = 1000
MAX_CLUSTERS = 4096
RANK_DECIMALS = 12

HIT_SCHEMA = T.StructType([
    T.StructField("qid", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def _in_order(paths, chunk_nos, cmat):
    """Chunks sorted by (path, chunk_no), as arrays."""
    order = np.array(sorted(range(len(paths)), key=lambda j: (paths[j], chunk_nos[j])), dtype=np.int64)
    return np.asarray(paths, object)[order], np.asarray(chunk_nos)[order], cmat[order]


def _local_topk(qids, qmat, paths, chunk_nos, cmat, k, decimals=RANK_DECIMALS):
    """Top k per query row among chunks that are :func:`_in_order`; the earlier one wins a tie.

    Returns the columns of :data:`HIT_SCHEMA`.
    """
    n, parts = len(paths), []
    if not n or not len(qids):
        return [], [], [], []
    qids = np.asarray(qids, object)
    kk, step = min(k, n), max(1, PRODUCT_CELLS // n)
    for start in range(0, len(qids), step):
        scores = qmat[start:start + step] @ cmat.T
        # One whole number per pair: the rounded score, then the chunk's place.
        keys = np.rint(scores * 10.0 ** decimals).astype(np.int64) * n - np.arange(n)
        best = np.argpartition(-keys, kk - 1, axis=1)[:, :kk]
        parts.append((np.repeat(qids[start:start + step], kk), best.ravel(),
                      np.take_along_axis(scores, best, axis=1).ravel()))
    chosen = np.concatenate([x[1] for x in parts])
    return (np.concatenate([x[0] for x in parts]), paths[chosen], chunk_nos[chosen],
            np.concatenate([x[2] for x in parts]))


def _matrix(series) -> np.ndarray:
    rows = [np.asarray(v, dtype=np.float64) for v in series]
    return np.vstack(rows) if rows else np.zeros((0, 0))


def _rank(cands: DataFrame, k: int, decimals: int = RANK_DECIMALS) -> DataFrame:
    w = Window.partitionBy("qid").orderBy(F.col("_key").desc(), F.col("path"), F.col("chunk_no"))
    return (cands.withColumn("_key", F.round("score", decimals))
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k).drop("_key"))


def top_k_broadcast(queries: DataFrame, chunk_rows, k: int, encoder=None,
                    text_col: str | None = None, decimals: int = RANK_DECIMALS) -> DataFrame:
    """Queries against an in-memory chunk list of (path, chunk_no, vec).

    Queries have (qid, vec), or (qid, text_col) with an ``encoder``: then each
    Arrow batch is encoded and searched in the same task.
    """
    spark = queries.sparkSession
    ensure_importable(spark)
    paths = [r[0] for r in chunk_rows]
    nos = [int(r[1]) for r in chunk_rows]
    mat = _matrix([r[2] for r in chunk_rows])
    # Sorted once here instead of in every batch of queries.
    shared = spark.sparkContext.broadcast(_in_order(paths, nos, mat) if paths else (paths, nos, mat))
    source = text_col if encoder is not None else "vec"

    def run(batches):
        p, c, m = shared.value
        for pdf in batches:
            if encoder is not None:
                qm = np.asarray(encoder.encode(pdf[source].fillna("").tolist()), dtype=np.float64)
            else:
                qm = _matrix(pdf[source])
            q, pp, cc, ss = _local_topk(pdf["qid"].tolist(), qm, p, c, m, k, decimals)
            yield pd.DataFrame({"qid": pd.Series(q, dtype=object), "path": pd.Series(pp, dtype=object),
                                "chunk_no": pd.Series(cc, dtype="int32"),
                                "score": pd.Series(ss, dtype="float64")})

    hits = queries.select("qid", source).mapInPandas(run, HIT_SCHEMA)
    return _rank(hits, k, decimals)


def _largest(df: DataFrame, key: str | None) -> int:
    """Rows of the largest group of ``key``, or all rows without one."""
    if key is None:
        return df.count()
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def top_k_blocked(queries: DataFrame, chunks: DataFrame, k: int, query_block_rows: int = 20000,
                  chunk_block_rows: int = 20000, key: str | None = None,
                  decimals: int = RANK_DECIMALS) -> DataFrame:
    """Exact top k without replicating the chunk side to every task.

    ``queries`` has (qid, vec), ``chunks`` (path, chunk_no, vec).  With
    ``key``, both sides carry that column and only equal keys meet.
    """
    ensure_importable(queries.sparkSession)
    nq, nc = _largest(queries, key), _largest(chunks, key)
    qb = max(1, math.ceil(nq / query_block_rows))
    cb = max(1, math.ceil(nc / chunk_block_rows))
    kcol = [key] if key else []
    q = (queries.select("qid", "vec", *kcol)
         .withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(qb)).cast("int"))
         .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))))
    c = (chunks.select("path", "chunk_no", "vec", *kcol)
         .withColumn("cb", F.pmod(F.xxhash64("path", "chunk_no"), F.lit(cb)).cast("int"))
         .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))

    def block(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        q, p, c, sc = [], [], [], []
        if len(qpdf) and len(cpdf):
            near = _in_order(cpdf["path"].tolist(), cpdf["chunk_no"].tolist(), _matrix(cpdf["vec"]))
            q, p, c, sc = _local_topk(qpdf["qid"].tolist(), _matrix(qpdf["vec"]), *near, k, decimals)
        return pd.DataFrame({"qid": pd.Series(q, dtype=object), "path": pd.Series(p, dtype=object),
                             "chunk_no": pd.Series(c, dtype="int32"),
                             "score": pd.Series(sc, dtype="float64")})

    groups = kcol + ["qb", "cb"]
    cands = q.groupBy(*groups).cogroup(c.groupBy(*groups)).applyInPandas(block, HIT_SCHEMA)
    return _rank(cands, k, decimals)


@dataclass
class ClusteredChunks:
    """Chunks (path, chunk_no, vec, cluster) with each cluster's centre, radius and number of chunks."""

    chunks: DataFrame
    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def nearest(self, vecs: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the clusters with the most similar centres, as many as hold ``k`` chunks."""
        order = np.argsort(-(vecs @ self.centres.T), axis=1, kind="stable")
        needed = (np.cumsum(self.sizes[order], axis=1) < k).sum(axis=1) + 1
        return [row[:n] for row, n in zip(order, needed)]

    def promising(self, vecs: np.ndarray, least: np.ndarray, k: int, decimals: int) -> list[np.ndarray]:
        """The other clusters where a chunk could score ``least`` or more, up to rounding."""
        best = vecs @ self.centres.T + np.linalg.norm(vecs, axis=1)[:, None] * self.radii
        slack = 10.0 ** -decimals + 1e-9 * (1 + np.abs(best))
        hopeful = best + slack >= least[:, None]
        for row, known in zip(hopeful, self.nearest(vecs, k)):
            row[known] = False
        return [np.flatnonzero(row) for row in hopeful]


def cluster_chunks(chunks: DataFrame, cluster_rows: int = CLUSTER_ROWS, seed: int = 7) -> ClusteredChunks:
    """K-means clusters of all chunk vectors, staged with their radii."""
    spark = chunks.sparkSession
    ensure_importable(spark)
    points = chunks.select(array_to_vector(F.col("vec").cast("array<double>")).alias("features"))
    count = min(max(2, chunks.count() // cluster_rows), MAX_CLUSTERS)
    centres = np.array(KMeans(k=count, maxIter=10, seed=seed).fit(points).clusterCenters())
    shared = spark.sparkContext.broadcast(centres)

    @F.pandas_udf("cluster int, distance double")
    def place(vecs: pd.Series) -> pd.DataFrame:
        m, c = _matrix(vecs), shared.value
        at = np.argmin((c * c).sum(axis=1) - 2 * m @ c.T, axis=1)
        return pd.DataFrame({"cluster": at.astype(np.int32), "distance": np.linalg.norm(m - c[at], axis=1)})

    placed = stage(chunks.select("path", "chunk_no", "vec", place("vec").alias("place")).select(
        "path", "chunk_no", "vec", "place.*"), scratch_path(spark, "clustered-chunks"))
    radii, sizes = np.zeros(len(centres)), np.zeros(len(centres), np.int64)
    for r in placed.groupBy("cluster").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect():
        radii[r.cluster], sizes[r.cluster] = r.radius, r.n
    return ClusteredChunks(placed.drop("distance"), centres, radii, sizes)


def top_k_pruned(queries: DataFrame, chunks: DataFrame, k: int, decimals: int = RANK_DECIMALS,
                 cluster_rows: int = CLUSTER_ROWS) -> DataFrame:
    """Exact top k that skips clusters of chunks too far from a query.

    ``queries`` has (qid, vec) with unique, non-null ``qid``.
    """
    spark = queries.sparkSession
    queries = stage(queries.select("qid", "vec"), scratch_path(spark, "search-queries"))
    index = cluster_chunks(chunks, cluster_rows)
    found = ClusteredChunks(None, index.centres, index.radii, index.sizes)
    shared = spark.sparkContext.broadcast(found)

    @F.pandas_udf("array<int>")
    def nearest(vecs: pd.Series) -> pd.Series:
        return pd.Series(shared.value.nearest(_matrix(vecs), k))

    @F.pandas_udf("clusters array<int>, pairs bigint")
    def promising(vecs: pd.Series, least: pd.Series) -> pd.DataFrame:
        clusters = shared.value.promising(_matrix(vecs), least.to_numpy(), k, decimals)
        return pd.DataFrame({"clusters": clusters, "pairs": [int(shared.value.sizes[c].sum()) for c in clusters]})

    near = stage(top_k_blocked(queries.withColumn("cluster", F.explode(nearest("vec"))), index.chunks, k,
                               key="cluster", decimals=decimals), scratch_path(spark, "near-hits"))
    least = near.groupBy("qid").agg(F.min("score").alias("least"))
    left = stage(queries.join(least, "qid").select("qid", "vec", promising("vec", "least").alias("left")).select(
        "qid", "vec", "left.*"), scratch_path(spark, "promising-clusters"))
    work = left.agg(F.sum("pairs").alias("pairs"), F.count("*").alias("n")).first()
    if (work.pairs or 0) > work.n * int(index.sizes.sum()) / 2:
        return top_k_blocked(queries, index.chunks, k, decimals=decimals)
    further = top_k_blocked(left.select("qid", "vec", F.explode("clusters").alias("cluster")), index.chunks, k,
                            key="cluster", decimals=decimals)
    return _rank(near.unionByName(further).drop("rank"), k, decimals)


def top_k(queries: DataFrame, chunks: DataFrame, k: int = 3,
          max_broadcast_bytes: int = BROADCAST_MAX_BYTES, encoder=None,
          text_col: str | None = None, decimals: int = RANK_DECIMALS) -> DataFrame:
    """Exact top-k chunks per query: qid, path, chunk_no, score, rank.

    Queries carry ``vec``, or ``text_col`` to be embedded with ``encoder``.
    Scores that agree to ``decimals`` places are ties.
    The chunk side is broadcast only when its row count times vector width
    is proven under ``max_broadcast_bytes``; otherwise the pruned plan runs.
    """
    width_row = chunks.select(F.max(F.size("vec")).alias("w"), F.count(F.lit(1)).alias("n")).first()
    width, n = (width_row.w or 0), width_row.n
    if n * max(width, 1) * 8 <= max_broadcast_bytes:
        rows = chunks.select("path", "chunk_no", "vec").collect()
        return top_k_broadcast(queries, [(r.path, r.chunk_no, r.vec) for r in rows], k,
                               encoder, text_col, decimals)
    if encoder is not None:
        queries = embed(queries, text_col, encoder, out="vec", element_type="double")
    return top_k_pruned(queries, chunks, k, decimals)


def approx_top_k(queries: DataFrame, chunks: DataFrame, k: int = 3, probed: float = 0.25,
                 seed: int = 7) -> DataFrame:
    """Approximate top k with an inverted-file index over k-means centroids.

    All chunk vectors train about sqrt(chunks) centroids; chunks are
    assigned to their nearest one, and each query is compared only with the
    chunks of its most similar centroids: the share ``probed`` of them, at
    least eight.  Returned scores are exact inner products.
    """
    n = chunks.count()
    if n < 4:
        return top_k_blocked(queries, chunks, k)
    points = chunks.select(array_to_vector(F.col("vec").cast("array<double>")).alias("features"))
    centres = KMeans(k=max(2, math.isqrt(n)), maxIter=10, seed=seed).fit(points).clusterCenters()
    cent = np.array([c / (np.linalg.norm(c) or 1.0) for c in centres])
    probes = min(max(8, math.ceil(probed * len(cent))), len(cent))
    shared = chunks.sparkSession.sparkContext.broadcast(cent)

    @F.pandas_udf("array<int>")
    def nearest(vecs: pd.Series) -> pd.Series:
        m = _matrix(vecs)
        if m.size == 0:
            return pd.Series([[] for _ in range(len(vecs))])
        s = m @ shared.value.T
        order = np.argsort(-s, axis=1, kind="stable")[:, :probes]
        return pd.Series([row.astype(np.int32).tolist() for row in order])

    @F.pandas_udf("int")
    def nearest_one(vecs: pd.Series) -> pd.Series:
        m = _matrix(vecs)
        if m.size == 0:
            return pd.Series([0] * len(vecs), dtype="int32")
        return pd.Series(np.argmax(m @ shared.value.T, axis=1).astype(np.int32))

    c = chunks.withColumn("cluster", nearest_one("vec"))
    q = queries.withColumn("cluster", F.explode(nearest("vec")))
    # A chunk lives in one cluster, so the per-query merge sees no repeats.
    hits = stage(top_k_blocked(q, c, k, key="cluster"), scratch_path(chunks.sparkSession, "approximate-hits"))
    # Queries whose probed lists held fewer than min(k, chunks) chunks are
    # answered exactly instead, so every query gets its full hit list.
    full = hits.groupBy("qid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min(k, n))
    short = queries.join(full.select("qid"), "qid", "left_anti")
    if short.limit(1).count() == 0:
        return hits
    return hits.unionByName(top_k_blocked(short, chunks, k))
