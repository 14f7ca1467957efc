import numpy as np
import pytest
import xxhash
from corpora import by_id, documents, prose

from deskqa.llm import simhash
from deskqa.llm.components import connected_components


def groups(codes, bits):
    """Smallest member reachable over links of at most ``bits`` bits, by trying all pairs."""
    root = list(range(len(codes)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, a in enumerate(codes):
        for j, b in enumerate(codes[:i]):
            if int(a ^ b).bit_count() <= bits:
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(k) for k in range(len(codes))]


def test_fingerprint_counts_bits():
    text = "One two three TWO one two three two nine"
    words = text.lower().split()
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]), seed=42).intdigest() for i in range(6)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 6)
    assert simhash.simhash(text.encode()) % 2 ** 64 == want
    assert simhash.simhash(b" \n") == 0
    assert simhash.simhash(b"a B") % 2 ** 64 == xxhash.xxh64("a b", seed=42).intdigest()


@pytest.mark.parametrize("task_codes", [100_000, 40])
def test_links_connect_what_all_pairs_connect(spark, task_codes):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2 ** 64, 12, dtype=np.uint64)
    codes = {int(c) for c in centres} | {0, 2 ** 64 - 1}
    while len(codes) < 300:
        code = int(rng.choice(centres))
        for bit in rng.integers(0, 64, rng.integers(1, 8)):
            code ^= 1 << int(bit)
        codes.add(code)
    codes = sorted(codes)
    table = spark.createDataFrame([(c - 2 ** 64 if c >= 2 ** 63 else c, k) for k, c in enumerate(codes)],
                                  "fingerprint bigint, node bigint")
    found = {r.node: r.component for r in connected_components(
        simhash.link_fingerprints(table, 4, task_codes)).collect()}
    assert [found.get(k, k) for k in range(len(codes))] == groups(codes, 4)


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(5, 60)] + [(90, 91), (91, 91), (None, 3)],
                                  "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {k: 5 for k in range(6, 61)} | {91: 90}
    assert connected_components(links.limit(0)).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = prose(1, 300)
    texts = [prose(2, 80), text, None, text.upper(), "", text + " end", "x" * 200_000, prose(3, 9)]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id in (1, 7)"))
    found = simhash.near_duplicate_groups(docs)
    assert found.count() == 10
    assert {k: r.component_id for k, r in by_id(found).items()} == {0: 0, 1: 1, 2: 2, 3: 1, 4: 2, 5: 1, 6: 6, 7: 7}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 6, 7]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0
