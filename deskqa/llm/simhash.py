"""SimHash near-duplicate groups by a self-join of binary tries.

Two fingerprints that differ in at most ``bits`` bits agree on at least one
of ``bits + 1`` blocks of bits.  So every distinct fingerprint is dealt once
per block to the trie of the fingerprints that share that block.  In each
trie, pairs of nodes are walked down together: bits in which they differ
add up, and a pair over the budget is dropped with all below it.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskqa.llm.components import connected_components
from deskqa.llm.staging import staged
from deskqa.llm.text import spaced_words, utf8
from deskqa.session import ensure_importable

WIDTH = 64
# Node pairs walked at once; pairs of codes below two nodes that are compared
# directly; fingerprints in one task.
FRONTIER = 50_000
LEAF_PAIRS = 64
TASK_CODES = 100_000


def simhash(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The text's fingerprint as a signed 64-bit number.

    A bit is set if more than half of the XXH64 hashes of the lower-cased
    word shingles have it; a text without words gives zero.
    """
    words = spaced_words(text.lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = zip([0, *ends], ends[min(shingle, len(words)) - 1:])
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b - 1], seed) for a, b in spans), np.uint64)
    ones = np.zeros(WIDTH, np.int64)
    for part in np.split(hashes, range(65536, len(hashes), 65536)):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair (i, j); ``root`` maps members to their group."""
    while (root[i] != root[j]).any():
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _leaf_pairs(a: np.ndarray, a_end: np.ndarray, b: np.ndarray, b_end: np.ndarray):
    """Every pair of positions from ranges [a, a_end) and [b, b_end)."""
    wide = b_end - b
    each = (a_end - a) * wide
    k = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    wide = np.repeat(wide, each)
    return np.repeat(a, each) + k // wide, np.repeat(b, each) + k % wide


def link_codes(codes: np.ndarray, shared: int, bits: int) -> np.ndarray:
    """Group sorted distinct codes that agree on the first ``shared`` bits.

    Returns each code's group under links of at most ``bits`` differing
    bits.  A first walk links codes one bit apart; node pairs that lie in
    one group already are not walked again, so dense groups of near copies
    cost little more than their size.
    """
    n = len(codes)
    root = np.arange(n)
    top = codes >> np.uint64(WIDTH - shared)
    first = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    start = np.stack([first, np.r_[first[1:], n], first, np.r_[first[1:], n], np.zeros_like(first)])
    for budget in sorted({min(1, bits), bits}):
        steps = np.r_[0, np.cumsum(root[1:] != root[:-1])]
        stack = [(shared, start)]
        while stack:
            depth, pairs = stack.pop()
            a, a_end, b, b_end, errors = pairs
            grouped = (root[a] == root[b]) & (steps[a] == steps[a_end - 1]) & (steps[b] == steps[b_end - 1])
            pairs = pairs[:, ~grouped]
            if not pairs.shape[1]:
                continue
            if pairs.shape[1] > FRONTIER:
                stack += [(depth, half) for half in np.array_split(pairs, 2, axis=1)]
                continue
            a, a_end, b, b_end, errors = pairs
            leaf = (a_end - a) * (b_end - b) <= LEAF_PAIRS
            i, j = _leaf_pairs(a[leaf], a_end[leaf], b[leaf], b_end[leaf])
            near = np.bitwise_count(codes[i] ^ codes[j]) <= budget
            if near.any():
                root = _join_roots(root, i[near], j[near])
                steps = np.r_[0, np.cumsum(root[1:] != root[:-1])]
            a, a_end, b, b_end, errors = pairs[:, ~leaf]
            if not len(a):
                continue
            bit = np.uint64(1 << (WIDTH - 1 - depth))
            above = ~(bit | (bit - np.uint64(1)))
            a_mid = np.searchsorted(codes, (codes[a] & above) | bit)
            b_mid = np.searchsorted(codes, (codes[b] & above) | bit)
            below = np.concatenate([
                np.stack([a, a_mid, b, b_mid, errors]), np.stack([a_mid, a_end, b_mid, b_end, errors]),
                np.stack([a, a_mid, b_mid, b_end, errors + 1]),
                np.stack([a_mid, a_end, b, b_mid, errors + 1])[:, a != b]], axis=1)
            kept = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)
            stack.append((depth + 1, below[:, kept]))
    return root


def _blocks(bits: int) -> list[tuple[int, int]]:
    """(first bit from the top, number of bits) of each block."""
    edges = [round(k * WIDTH / (bits + 1)) for k in range(bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _tasks(counts: list, task_codes: int) -> list[tuple[int, int, int, int]]:
    """(block, value, first task, slices): pack small tries, slice large ones.

    A trie over ``task_codes`` is cut into slices; each pair of slices is a
    task of its own, so all pairs still meet.
    """
    out, task, room = [], 0, task_codes
    for r in sorted(counts, key=lambda r: (r.block, r.value)):
        if r.n > task_codes:
            slices = -(-2 * r.n // task_codes)
            out.append((r.block, r.value, task + 1, slices))
            task, room = task + 1 + slices * (slices + 1) // 2, task_codes
            continue
        if r.n > room:
            task, room = task + 1, task_codes
        out.append((r.block, r.value, task, 1))
        room -= r.n
    return out


def link_fingerprints(codes: DataFrame, bits: int = 4, task_codes: int = TASK_CODES) -> DataFrame:
    """Links ``(a, b)`` that connect all codes within ``bits`` differing bits.

    ``codes`` has distinct bigint ``fingerprint`` and ``node``.  Of a group
    found in one task, each member is linked to one other, not all pairs.
    """
    spark = codes.sparkSession
    blocks = _blocks(bits)
    keys = F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", WIDTH - at - size)
                              .bitwiseAND(F.lit((1 << size) - 1)).alias("value"))
                     for k, (at, size) in enumerate(blocks)])
    dealt = codes.select("fingerprint", "node", F.inline(keys))
    # At most 2**13 values in each of five blocks, whatever the number of rows.
    counts = dealt.groupBy("block", "value").agg(F.count("*").alias("n")).where("n > 1").collect()
    plan = spark.createDataFrame(_tasks(counts, task_codes), "block int, value bigint, task bigint, slices bigint")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    task = F.explode(F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1), lambda other: (
        F.col("task") + F.floor(F.greatest(own, other) * (F.greatest(own, other) + 1) / 2) + F.least(own, other))))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        for k, rows in group.groupby("block"):
            at, size = blocks[k]
            code = rows["fingerprint"].to_numpy().view(np.uint64)
            turned = (code << np.uint64(at)) | (code >> np.uint64(WIDTH - at)) if at else code
            order = np.argsort(turned)
            node = rows["node"].to_numpy()[order]
            root = link_codes(turned[order], size, bits)
            linked = root != np.arange(len(root))
            out.append(pd.DataFrame({"a": node[linked], "b": node[root[linked]]}))
        return pd.concat(out)

    return (dealt.join(F.broadcast(plan), ["block", "value"])
            .select("block", "fingerprint", "node", task.alias("task"))
            .groupBy("task").applyInPandas(link, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                          bits: int = 4) -> DataFrame:
    """Per document ``(doc_id, fingerprint, component_id)``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked;
    ``component_id`` is the smallest id reachable, the document's own
    included.  Null and empty texts have fingerprint zero and are linked
    like any other.  Repeated rows each get a row.  A row without id gets
    its group's component, null if nobody in the group has an id.  An empty
    table gives no rows; other columns are not read.
    """
    ensure_importable(docs.sparkSession)
    hashed = F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), "bigint")
    prints = staged(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"),
                                hashed(utf8(text)).alias("fingerprint")), "fingerprints")
    codes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "codes")
    links = link_fingerprints(codes.where("node is not null"), bits)
    groups = connected_components(links)
    found = codes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, columns unchanged.

    Repeated rows of one id are one document; rows without id are dropped,
    as nothing tells them apart from their group.
    """
    groups = near_duplicate_groups(docs, doc_id, **options)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(first, doc_id, "left_semi").dropDuplicates([doc_id])
