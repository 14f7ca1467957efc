import random
import re

from corpora import by_id, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from deskqa.llm import personal_data as private


def plain_spans(text):
    """The strict forms tried at every place, as (start, kind, end)."""
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 14 <= len(d) <= 19 and sum(
            sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 10 <= len(d) <= 15),
    }
    return sorted((m.start(), list(tests).index(kind), m.end()) for kind, (pattern, test) in tests.items()
                  for m in re.finditer(pattern, text) if test(m[0], re.sub("[^0-9]", "", m[0])))


PIECES = ["a", "b.", "@", "@x", "1", "23", ".", "1.2", "-", " ", "+4", "(", "255", "é", "_", "4539 1488 0343 6467", "+1 (9"]


@given(st.lists(st.sampled_from(PIECES), max_size=20).map("".join))
@settings(max_examples=1500, deadline=None)
def test_strict_spans_equal_plain_patterns(text):
    found = [(s.start, private.KINDS.index(s.kind), s.end) for s in private.strict_spans(text)]
    assert found == plain_spans(text)


def test_long_runs_are_searched_in_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "+1" * 100_000, "1.1." * 100_000, "@" * 300_000, "a@b" * 100_000):
        private.loose_spans(text, private.strict_spans(text))


def test_reliable_labelers_outvote_a_poor_one():
    # Made-up votes: the last labeler votes at random.
    likely = private.likelihoods({"+++++": 50, "+++0-": 50, "0++0+": 20, "0++0-": 20, "0---+": 40, "0----": 40})
    assert min(likely["0++0+"], likely["0++0-"]) > 0.9 > 0.1 > max(likely["0---+"], likely["0----"])


def corpus():
    """Made-up texts: strict and spelt-out data, and order numbers that only look alike."""
    rng, texts = random.Random(3), []
    for k in range(400):
        name, n = f"ann{k}", [rng.randrange(1000, 9999) for _ in range(4)]
        data = (f"mail {name}@post.example.org", f"mail {name} (at) post dot example dot org", f"call +1 212 555 {n[0]}",
                f"call (212) 555-{n[0]}", f"order 9{n[0] % 100} 33{n[1] % 10} 8{n[2]}/4", "nothing")[k % 6]
        texts.append(f"{prose(k, 8)} {data} {prose(k + 1000, 5)}")
    return texts


def test_spelt_out_forms_are_added_and_other_numbers_left(spark):
    texts = corpus()
    found = by_id(private.with_personal_data(documents(spark, texts), "Found"))
    kinds = [[s.kind for s in found[k].Found.added] for k in range(len(texts))]
    strict = [[s.kind for s in found[k].Found.strict] for k in range(len(texts))]
    want = {1: ["email"], 3: ["phone"]}
    assert sum(kinds[k] == want.get(k % 6, []) for k in range(len(texts))) >= 0.98 * len(texts)
    assert all(strict[k] == {0: ["email"], 2: ["phone"]}.get(k % 6, []) for k in range(len(texts)))
    assert found[1].n_words == "extra"


def test_odd_rows(spark):
    texts = [None, "", "é a@b.org", "é a@b.org", prose(1, 30_000) + " 1.2.3.4", "4539 1488 0343 6468"]
    found = by_id(private.with_personal_data(documents(spark, texts), "spans"))
    spans = [[tuple(s) for s in found[k].spans.strict + found[k].spans.added] for k in range(len(texts))]
    assert spans[:4] == [[], [], [("email", 2, 9)], [("email", 2, 9)]] and spans[5] == []
    assert [s[0] for s in spans[4]] == ["ip"] and texts[4][spans[4][0][1]:spans[4][0][2]] == "1.2.3.4"
    assert private.with_personal_data(documents(spark, []), "spans").count() == 0
