"""Token ids of a corpus in files that give any token by its position.

Ids are stored as directly addressable codes: an id is cut into chunks of
eight bits, lowest first.  Level 0 holds the first chunk of every id; a
bitmap tells which ids go on, and level 1 holds the next chunk of only
those, and so on.  A rank directory counts the set bits before each word of
a bitmap, so the place of an id's next chunk is one lookup away and no
block has to be decoded to read one token.

A store is a folder of two Parquet tables.  ``segments`` holds runs of whole
documents in ascending id order; ``parts`` tells at which corpus position
each written partition starts.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import accumulate, chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deskqa.llm.text import utf8
from deskqa.session import ensure_importable

CHUNK = 8
# Bits of a bitmap between two entries of its rank directory.
RANK_BITS = 512
CODES = "chunks array<binary>, flags array<binary>, ranks array<binary>"
SEGMENT = f"part int, segment int, first bigint, n_tokens bigint, doc_ids array<bigint>, ends array<bigint>, {CODES}"


def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """(chunks, continuation bitmaps, rank directories) of each level."""
    chunks, flags, ranks = [], [], []
    while True:
        chunks.append((ids & 255).astype(np.uint8).tobytes())
        rest = ids >> CHUNK
        more = rest > 0
        if not more.any():
            return chunks, flags, ranks
        flags.append(np.packbits(more, bitorder="little").tobytes())
        before = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint32)
        ranks.append((np.cumsum(before, dtype=np.uint32) - before).astype("<u4").tobytes())
        ids = rest[more]


def unpack(chunks: list[bytes], flags: list[bytes]) -> np.ndarray:
    """All ids of a segment as little-endian unsigned 32-bit numbers."""
    ids = np.frombuffer(chunks[-1], np.uint8).astype("<u4")
    for level in range(len(flags) - 1, -1, -1):
        low = np.frombuffer(chunks[level], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(flags[level], np.uint8), count=len(low), bitorder="little").view(bool)
        low[more] |= ids << CHUNK
        ids = low
    return ids


def pick(chunks: list[bytes], flags: list[bytes], ranks: list[bytes], at: int) -> int:
    """The id at one position, read from single chunks, bitmap words and rank entries."""
    value = 0
    for level, chunk in enumerate(chunks):
        value |= chunk[at] << (CHUNK * level)
        if level == len(flags) or not flags[level][at // 8] >> at % 8 & 1:
            break
        block = at // RANK_BITS
        bits = int.from_bytes(flags[level][block * RANK_BITS // 8:at // 8 + 1], "little")
        before = bits & ((1 << at - block * RANK_BITS) - 1)
        at = int.from_bytes(ranks[level][4 * block:4 * block + 4], "little") + before.bit_count()
    return value


# A full stop or comma between a letter and white space is a word by itself.
_LONE_MARK = re.compile(rb"([.,])(?<=[a-zA-Z][.,])(?=\s|$)")


# First bytes of the combining marks that a letter can be composed with.
_COMBINING = re.compile(rb"[\xcc\xcd]")


class WordEncoder:
    """Encodes texts with a tokenizer to which case and white space do not matter.

    The ids of a word do not depend on its neighbours then, so each
    distinct word is encoded once and remembered.  When ``remember`` words
    are known, those not met again since the last time are forgotten.
    """

    def __init__(self, tokenizer_json: str, remember: int = 600_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.remember = remember
        # Ids that end a run of letters, if the vocabulary marks them.
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _words(self, text: bytes) -> list[bytes]:
        if b"<|" in text:  # names of special tokens have a case
            return _LONE_MARK.sub(rb" \1", text).split()
        if b"\xcc" not in text and b"\xcd" not in text:
            return _LONE_MARK.sub(rb" \1", text.lower()).split()
        # Some small letters compose with a mark where their capitals do not.
        return [w if _COMBINING.search(w) else w.lower() for w in _LONE_MARK.sub(rb" \1", text).split()]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        split = [self._words(text) for text in texts]
        if len(self.known) > self.remember:
            self.known, self.older = {}, self.known
        new = []
        for word in set(chain.from_iterable(split)).difference(self.known):
            if word in self.older:
                self.known[word] = self.older[word]
            else:
                new.append(word)
        for at in range(0, len(new), 5000):
            self._learn(new[at:at + 5000])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> None:
        """Encode new words: runs of letters as one text, which is faster, others one by one."""
        texts = [w.decode() for w in new]
        letters = [k for k, text in enumerate(texts) if text.isalpha()]
        if letters:
            ids = self._encode([" ".join([texts[k] for k in letters])])[0]
            ends = 4 * (np.flatnonzero(self.last[np.frombuffer(ids, "<u4")]) + 1)
            if len(ends) == len(letters):
                ends = ends.tolist()
                self.known.update((new[k], ids[a:b]) for k, a, b in zip(letters, [0, *ends], ends))
        rest = [k for k, word in enumerate(new) if word not in self.known]
        self.known.update(zip([new[k] for k in rest], self._encode([texts[k] for k in rest])))


class TextEncoder:
    """Encodes whole texts, for tokenizers that keep white space."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        return [array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
                for text in texts]


def _portions(texts: list[bytes], size: int = 1_000_000):
    """Slices of about ``size`` bytes, at least one text each."""
    first = held = 0
    for k, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield slice(first, k + 1)
            first, held = k + 1, 0
    yield slice(first, len(texts))


def _one_thread() -> None:
    """Spark runs a task per core; threads inside a task would only take memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                 text: str = "text", encoder=WordEncoder, segment_tokens: int = 1_000_000) -> None:
    """Encode every whole text, append ``end_id`` and write a token store to ``path``.

    Documents are stored in ascending id order, rows without id first;
    repeated ids all stay, in the order of their texts.  A null or empty
    text is stored as its end id alone.  An empty table makes an empty
    store.  A segment closes after ``segment_tokens`` tokens, never inside a
    document.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches):
        _one_thread()
        encode, part = encoder(vocabulary.value), TaskContext.get().partitionId()
        number = first = size = 0
        ids, texts = [], []

        def close():
            tokens = np.frombuffer(b"".join(texts), "<u4")
            ends = list(accumulate(len(t) // 4 for t in texts))
            row = (part, number, first, len(tokens), ids, ends, *pack(tokens))
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENT.split(", ")])

        for batch in batches:
            keys, values = batch["doc_id"].tolist(), batch["text"].tolist()
            encoded = (x for part_of in _portions(values) for x in encode(values[part_of]))
            for key, tokens in zip(keys, encoded):
                ids.append(None if key is None else int(key))
                texts.append(tokens + end)
                size += len(texts[-1]) // 4
                if size >= segment_tokens:
                    yield close()
                    number, first, size, ids, texts = number + 1, first + size, 0, [], []
        if ids:
            yield close()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), utf8(text).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .select(F.col("doc_id").cast("string").alias("doc_id"), "text")
     .mapInPandas(segments, SEGMENT).write.parquet(f"{path}/segments"))
    # One row per written partition.
    sizes = (spark.read.parquet(f"{path}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .orderBy("part").collect())
    starts = accumulate((r.n for r in sizes), initial=0)
    spark.createDataFrame([(r.part, s) for r, s in zip(sizes, starts)], "part int, start bigint") \
        .coalesce(1).write.parquet(f"{path}/parts")


def _segments(spark: SparkSession, path: str) -> DataFrame:
    parts = spark.read.parquet(f"{path}/parts")
    return spark.read.parquet(f"{path}/segments").join(F.broadcast(parts), "part").withColumn(
        "start", F.col("start") + F.col("first"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document: ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the corpus position of its first token, ``ids`` are its ids as
    little-endian unsigned 32-bit numbers.
    """
    def documents(batches):
        for batch in batches:
            for r in batch.itertuples():
                ids = unpack(list(r.chunks), list(r.flags)).tobytes()
                firsts = [0, *r.ends[:-1]]
                yield pd.DataFrame({"doc_id": pd.array([None if k is None else int(k) for k in r.doc_ids], "Int64"),
                                    "start": r.start + np.array(firsts, np.int64),
                                    "n_tokens": np.array(r.ends, np.int64) - firsts,
                                    "ids": [ids[4 * a:4 * b] for a, b in zip(firsts, r.ends)]})

    # Ids go to Python as text: beside nulls, pandas would round large numbers.
    return (_segments(spark, path).select("start", F.col("doc_ids").cast("array<string>"), "ends", "chunks", "flags")
            .mapInPandas(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The token id at a corpus position, found without decoding its neighbours."""
    found = _segments(spark, path).where(
        (F.col("start") <= position) & (F.col("start") + F.col("n_tokens") > position)).first()
    if found is None:
        raise IndexError(f"no token at position {position}")
    return pick(found.chunks, found.flags, found.ranks, position - found.start)
