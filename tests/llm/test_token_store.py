import os

import numpy as np
import pytest
from corpora import by_id, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from deskqa.llm import token_store as store

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(FILE), reason="TOKENIZER_DIR has no vocabulary")


@given(st.lists(st.one_of(st.integers(0, 255), st.integers(0, 70_000), st.integers(0, 2 ** 32 - 1)), min_size=1,
                max_size=3000))
@settings(max_examples=60, deadline=None)
def test_codes_round_trip_and_give_any_position(ids):
    chunks, flags, ranks = store.pack(np.array(ids, np.uint32))
    assert store.unpack(chunks, flags).tolist() == ids
    for at in {0, len(ids) // 2, len(ids) - 1, min(len(ids) - 1, 512)}:
        assert store.pick(chunks, flags, ranks, at) == ids[at]


@needs_vocabulary
@given(st.text(alphabet=st.sampled_from("aÉé'sSt \n\t ́Σ 1٣<|endoftext|>日本.,"), max_size=50))
@settings(max_examples=300, deadline=None)
def test_remembered_words_give_the_ids_of_the_whole_text(text):
    with open(FILE, encoding="utf-8") as f:
        encode = store.WordEncoder(f.read(), remember=5)
    want = encode.tokenizer.encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode([text.encode(), b"", text.encode()])] == [want, [], want]


@needs_vocabulary
def test_decomposed_capitals_give_the_ids_of_the_whole_text():
    with open(FILE, encoding="utf-8") as f:
        encode = store.WordEncoder(f.read())
    texts = [f"The {letter}{chr(mark)}ab Word" for letter in "ABCDEHJKTWYZ" for mark in range(0x300, 0x370)]
    want = [encode.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode([text.encode() for text in texts])] == want


@needs_vocabulary
def test_store_holds_documents_in_order(spark, tmp_path):
    texts = [prose(1, 50), None, "", prose(2, 5000), "Ünïcode 日本", prose(3, 10)]
    docs = documents(spark, texts).repartition(4)
    path = str(tmp_path / "tokens")
    store.write_tokens(docs, path, FILE, end_id=1, segment_tokens=100)
    found, tokenizer, at, everything = by_id(store.read_tokens(spark, path)), Tokenizer.from_file(FILE), 0, []
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[k].start, found[k].n_tokens) == (at, len(ids))
        assert np.frombuffer(found[k].ids, "<u4").tolist() == ids
        at, everything = at + len(ids), everything + ids
    for position in (0, 200, at - 1):
        assert store.token_at(spark, path, position) == everything[position]
    with pytest.raises(IndexError):
        store.token_at(spark, path, at)


@needs_vocabulary
def test_missing_and_repeated_ids(spark, tmp_path):
    rows = [(None, "a b"), (2 ** 60 + 1, "c"), (2 ** 60 + 1, "b"), (5, "d")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    store.write_tokens(docs, str(tmp_path / "t"), FILE, end_id=1)
    found = store.read_tokens(spark, str(tmp_path / "t")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 5, 2 ** 60 + 1, 2 ** 60 + 1]
    store.write_tokens(docs.limit(0), str(tmp_path / "none"), FILE, end_id=1)
    assert store.read_tokens(spark, str(tmp_path / "none")).count() == 0
