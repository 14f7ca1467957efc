"""Hard negatives for contrastive training, by exact table-lookup scoring.

Scores are whole-number inner products, computed by the method of the Four
Russians.  For every group of eight dimensions, an anchor's sums over all 256
subsets of its components are tabled once.  A candidate's components are cut
into bit planes, each packed into one byte per group.  A byte then looks up
the sum of the anchor's components where the candidate has that bit, and the
planes are added with shifts into the full score.

Anchors are a stated query set.  They are scored in blocks of bounded size
against all rows, which stay where they are: only each task's best few rows
per anchor are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskqa.llm.staging import staged
from deskqa.llm.vectors import common_width, usable_rows
from deskqa.session import ensure_importable

# Components are scored as floor(SCALE * component).
SCALE = 256
# Rows with a scaled component beyond this take no part; scores then fit 64 bits.
LARGEST = 2.0 ** 20
# Bytes of anchor components sent to the tasks at a time.
BLOCK_BYTES = 16 * 2 ** 20
# Anchors and candidates scored together, so that tables and sums stay in the processor's cache.
TILE_ANCHORS, TILE_ROWS = 128, 1024

NEGATIVES = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
             "negative_score bigint")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Per group of eight dimensions and byte: every anchor's sum over the byte's set bits."""
    count, width = anchors.shape
    groups = -(-width // 8)
    padded = np.zeros((count, groups * 8), np.int64)
    padded[:, :width] = anchors
    largest = int(np.abs(padded).sum(axis=1).max(initial=0))
    tables = np.zeros((groups, 256, count), np.int16 if largest < 2 ** 15 else np.int32 if largest < 2 ** 31 else np.int64)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + padded[:, bit::8].T[:, None].astype(tables.dtype)
    return tables


def bit_planes(rows: np.ndarray) -> tuple[int, np.ndarray]:
    """The least component, and what exceeds it as packed bytes: (plane, group, row), low bits first."""
    least = int(rows.min(initial=0))
    above = rows - least
    planes = range(int(above.max(initial=0)).bit_length())
    packed = [np.packbits((above >> p) & 1 == 1, axis=1, bitorder="little").T for p in planes]
    return least, np.array(packed, np.uint8).reshape(len(planes), -(-rows.shape[1] // 8), len(rows))


def scores(least: int, planes: np.ndarray, tables: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor); ``totals`` are the anchors' component sums."""
    shape = planes.shape[2], len(totals)
    out = np.zeros(shape, np.int64)
    found, plane_sum = np.empty(shape, tables.dtype), np.empty(shape, tables.dtype)
    for plane in planes[::-1]:
        plane_sum[:] = 0
        for table, index in zip(tables, plane):
            np.take(table, index, axis=0, out=found, mode="clip")
            plane_sum += found
        out <<= 1
        out += plane_sum
    return out + least * totals


def first_of_each(slot: np.ndarray, score: np.ndarray, row_id: np.ndarray, count: int) -> np.ndarray:
    """Positions of each slot's first ``count`` entries by falling score, then id."""
    order = np.lexsort((row_id, -score, slot))
    ordered = slot[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, int)
    place = np.arange(len(ordered)) - np.repeat(starts, np.diff(np.r_[starts, len(ordered)]))
    return order[place < count]


class Anchors:
    """A block of anchors with, per anchor, the score bounds of the rows looked for.

    ``slots`` numbers what is looked for: each slot belongs to an anchor
    (``owner``) and takes rows scoring between ``low`` and ``high``.
    """

    def __init__(self, ids, labels, vectors, owner=None, low=None, high=None):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.owner, self.low, self.high = owner, low, high

    def same_label(self, ids, labels, rows, count) -> Iterator[tuple]:
        """Per anchor: the best rows of its label, itself left out."""
        for label in np.intersect1d(labels, self.labels):
            mine, theirs = np.flatnonzero(self.labels == label), np.flatnonzero(labels == label)
            for tile, at, found in self._tiles(mine, theirs, rows):
                found[ids[at][:, None] == self.ids[tile][None]] = np.iinfo(np.int64).min
                # One whole number orders rows by score, then id; the ids of a tile are ranked for it.
                rank = np.argsort(np.argsort(ids[at], kind="stable"), kind="stable")
                bounded = np.maximum(found, -2 ** 52)
                keys = bounded * len(at) + (len(at) - 1 - rank)[:, None]
                best = np.argpartition(-keys, min(count, len(at)) - 1, axis=0)[:count]
                value = np.take_along_axis(found, best, axis=0)
                real = value > np.iinfo(np.int64).min
                yield np.broadcast_to(tile, best.shape)[real], value[real], ids[at][best][real]

    def other_label(self, ids, labels, rows, count) -> Iterator[tuple]:
        """Per slot: the best rows of another label within its bounds."""
        lowest, highest = np.full(len(self.ids), np.iinfo(np.int64).max), np.full(len(self.ids), np.iinfo(np.int64).min)
        np.minimum.at(lowest, self.owner, self.low)
        np.maximum.at(highest, self.owner, self.high)
        order = np.argsort(self.owner, kind="stable")
        first = np.searchsorted(self.owner[order], np.arange(len(self.ids) + 1))
        for tile, at, found in self._tiles(np.flatnonzero(lowest <= highest), np.arange(len(ids)), rows):
            near = (found >= lowest[tile]) & (found <= highest[tile]) & (labels[at][:, None] != self.labels[tile])
            row, column = np.nonzero(near)
            value, owner = found[row, column], tile[column]
            for nth in range(int(np.diff(first).max(initial=0))):
                has = first[owner] + nth < first[owner + 1]
                slot = order[np.where(has, first[owner] + nth, 0)]
                has &= (value >= self.low[slot]) & (value <= self.high[slot])
                slot, score, row_id = slot[has], value[has], ids[at][row[has]]
                best = first_of_each(slot, score, row_id, count)
                yield slot[best], score[best], row_id[best]

    def _tiles(self, mine, theirs, rows):
        """Scores of the anchors ``mine`` with the rows ``theirs``, a tile at a time."""
        packed = [(at, *bit_planes(rows[at])) for k in range(0, len(theirs), TILE_ROWS)
                  for at in [theirs[k:k + TILE_ROWS]]]
        for k in range(0, len(mine), TILE_ANCHORS):
            tile = mine[k:k + TILE_ANCHORS]
            tables, totals = subset_sums(self.vectors[tile]), self.vectors[tile].sum(axis=1)
            for at, least, planes in packed:
                yield tile, at, scores(least, planes, tables, totals)


def _best(vectors: DataFrame, width: int, block: Anchors, search: str, count: int) -> DataFrame:
    """The best rows of each slot: ``(slot, score, id, rank)``, ranked from 1."""
    shared = vectors.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            batch, rows = usable_rows(batch, "vector", width, SCALE, LARGEST)
            ids, labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label"))
            parts = [best, *getattr(shared.value, search)(ids, labels, rows.astype(np.int64), count)]
            best = tuple(np.concatenate(column) for column in zip(*parts))
            best = tuple(column[first_of_each(*best, count)] for column in best)
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in best], ["slot", "score", "id"])

    found = vectors.mapInArrow(run, "slot bigint, score bigint, id bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, id_column: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 5, low: int = 80,
                   high: int = 100) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``anchors`` is the condition that makes a row an anchor.  Its positives are
    the ``positives`` best-scoring rows of its label with another id.  For each
    positive, the ``negatives`` best rows of other labels that score between
    ``low`` and ``high`` per cent of the positive are returned, see
    :data:`NEGATIVES`; ties go to the smaller id.

    Rows without an id, label or vector, with a null or non-finite component,
    or with another vector length than most rows take no part.  Equal anchor
    rows count once, other repeated rows as rows of their own.  An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    ensure_importable(spark)
    marked = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                            F.col(vector).cast("array<double>").alias("vector"), anchors.alias("anchor"))
    usable = marked.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
    width = common_width(usable, "vector")
    rows = usable.drop("anchor")
    chosen = staged(usable.where("anchor").drop("anchor").distinct(), "anchors")
    per_block = max(1, BLOCK_BYTES // (8 * max(width, 1)))
    blocks = -(-chosen.count() // per_block) if width else 0
    result = spark.createDataFrame([], NEGATIVES)
    for k in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id", "label", "vector"), F.lit(blocks)) == k)
        table = pa.Table.from_batches(part.toArrow().to_batches()).combine_chunks()
        if not table.num_rows:
            continue
        batch, components = usable_rows(table.to_batches()[0], "vector", width, SCALE, LARGEST)
        block = Anchors(*(batch[c].to_numpy(zero_copy_only=False) for c in ("id", "label")), components.astype(np.int64))
        found = _best(rows, width, block, "same_label", positives).toPandas()
        owner, score = found["slot"].to_numpy(), found["score"].to_numpy()
        # 100 * negative >= low * positive, in whole numbers.
        block.owner, block.low, block.high = owner, -(-low * score // 100), high * score // 100
        pairs = spark.createDataFrame(
            found.assign(anchor_id=block.ids[owner], positive_id=found["id"], positive_score=score, slot=np.arange(len(found)))
            [["slot", "anchor_id", "positive_id", "positive_score"]],
            "slot bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        hits = _best(rows, width, block, "other_label", negatives)
        result = result.unionByName(staged(hits.join(pairs, "slot").select(
            "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return result
