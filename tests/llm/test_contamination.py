import re

from corpora import by_id, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from deskqa.llm import contamination
from deskqa.llm.text import plain_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    """Hit words and item ids by trying every window at every place."""
    words, hit, ids = fold(text), set(), set()
    for item, item_text in items:
        own = fold(item_text)
        size = min(window, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for start in range(len(words) - size + 1):
                if words[start:start + size] == own[at:at + size]:
                    hit |= set(range(start, start + size))
                    ids |= {item} - {None}
    return len(words), len(hit), sorted(ids)


@given(st.text(max_size=60))
@settings(max_examples=200, deadline=None)
def test_words_follow_the_character_classes(text):
    text = text.encode("utf-8", "ignore").decode()
    assert [w.decode() for w in plain_words(text.encode())] == fold(text)


def test_windows_equal_brute_force(spark):
    passage, other = prose(1, 25), prose(2, 12)
    items = [("7", passage), ("7", passage), ("12", other), (None, prose(3, 11)), ("3", "Élan Vital!"), ("4", None),
             ("5", " ... "), ("6", "w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1 w2 w1")]
    words = passage.split()
    texts = [None, "", "!?", prose(9, 40), prose(4, 30) + " " + passage.upper() + "\n" + prose(5, 30),
             " ".join(words[3:13]), " ".join(words[3:12]), " ".join(words[:12] + words[5:20]), "an élan  vital.",
             prose(3, 11), "w1 w2 " * 3000, passage + " " + other, passage + " " + other]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_bytes in (2_000_000, 100):
        found = by_id(contamination.with_contamination(documents(spark, texts), benchmark, "c", window=10,
                                                       block_bytes=block_bytes))
        for k, text in enumerate(texts):
            c = found[k].c
            assert (c.n_words, c.n_hit, c["items"]) == expected(text, items, 10), (k, text)


def test_clean_documents_stay_with_their_columns(spark):
    docs = documents(spark, [prose(1, 50), prose(2, 50), None])
    benchmark = spark.createDataFrame([("1", prose(1, 20))], "item_id string, text string")
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(by_id(kept)) == [1, 2]
    assert contamination.drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert contamination.drop_contaminated(docs, benchmark.limit(0)).count() == 3
