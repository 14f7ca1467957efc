import re
from collections import Counter

import numpy as np
from corpora import by_id, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskqa.llm import line_templates, linear, mixing, quality_model, quality_rules, toxicity


def counts(text):
    """Word, symbol and repeat counts, stated plainly."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines, covered = set(), 0, set()
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= set(range(i, i + 8))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered)


@given(st.text(alphabet="ab é#<\n\t日", max_size=120))
@settings(max_examples=300, deadline=None)
def test_text_statistics_equal_plain_counts(text):
    assert quality_rules.text_statistics(text.encode())[:5] == counts(text)


def test_core_estimate_ignores_outliers():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 1, (1000, 6))
    x[:200] += 30
    centre, spread = quality_rules.robust_estimate(x)
    assert np.abs(centre).max() < 0.3 and 0.5 < np.linalg.det(spread) ** (1 / 6) < 1.6


def test_outliers_and_short_texts_are_rejected(spark):
    texts = [prose(k, 60 + k) for k in range(80)] + ["$%& |## " * 40, None, "", "few words", "again " * 5000,
                                                     " ".join(f"{w}&&&" for w in prose(900, 80).split())]
    found = by_id(quality_rules.with_quality_rules(documents(spark, texts, langs=("en", None), sources=("a", None))))
    assert len(found) == len(texts)
    assert [k for k, r in found.items() if k < 80 and not r.kept] == []
    assert all(found[k].base_failed and not found[k].kept for k in range(80, 85))
    assert not found[85].base_failed and not found[85].kept
    assert quality_rules.with_quality_rules(documents(spark, texts).limit(0)).count() == 0


def test_recurring_templates_are_dropped_after_their_first_document(spark):
    unique = [prose(100 + k, 20) for k in range(8)]
    posted = [f"Posted here by {name} in section {k} of the daily board" for k, name in
              enumerate("ann bob cyd dan eve fay gus hal".split())]
    texts = [f"{u}\n\n{p}\nAll rights reserved." for u, p in zip(unique, posted)] + [None, "", "All rights reserved."]
    docs = documents(spark, texts)
    found = by_id(line_templates.drop_template_lines(docs.unionByName(docs.where("doc_id = 3")), min_docs=3,
                                                     fixed_share=0.6))
    assert found[0].text == texts[0] and found[0].n_dropped == 0
    for k in range(1, 8):
        assert found[k].text == f"{unique[k]}\n" and (found[k].n_lines, found[k].n_dropped) == (4, 2)
    assert found[8].text is None and found[9].text == "" and found[10].text == ""
    assert line_templates.drop_template_lines(docs.limit(0)).count() == 0


def test_a_line_of_two_documents_is_dropped_from_the_second(spark):
    shared = prose(1, 60)
    texts = [f"{prose(2, 20)}\n{shared}", prose(3, 20), f"{shared}\n{prose(4, 20)}", f"{prose(5, 9)}\n{prose(5, 9)}"]
    found = by_id(line_templates.drop_template_lines(documents(spark, texts)))
    assert [found[k].text for k in range(4)] == [texts[0], texts[1], prose(4, 20), texts[3]]


def test_fields_stay_variable_in_a_large_corpus(spark):
    names, topics = ([f"{kind}{a}{b}" for a in "abcde" for b in "vwxyz"] for kind in ("n", "t"))
    texts = [f"Posted here by {a} about {b} for all readers of the daily board" for a in names for b in topics[::3]]
    found = by_id(line_templates.drop_template_lines(documents(spark, texts)))
    assert [r.n_dropped for _, r in sorted(found.items())] == [0] + [1] * (len(texts) - 1)


def test_frequent_lines_count_for_the_template_of_rare_ones(spark):
    names = ["ann", "ann", "ann", "bob", "cyd"]
    docs = documents(spark, [f"Posted here by {name} in the garden section of our daily board" for name in names])
    found = by_id(line_templates.drop_template_lines(docs))
    assert [found[k].n_dropped for k in range(5)] == [0, 1, 1, 1, 1]


def test_raking_meets_all_marginals():
    cells = [(s, g) for s in "abc" for g in "xy"]
    tokens = np.array([500.0, 100, 80, 90, 60, 70])
    targets = [{"a": 0.5, "b": 0.25, "c": 0.25}, {"x": 0.6, "y": 0.4}]
    p = mixing.rake(cells, tokens, targets, keep=0.5)
    assert (p <= 1).all()
    for d, target in enumerate(targets):
        for value, share in target.items():
            got = sum(a * b for a, b, c in zip(p, tokens, cells) if c[d] == value)
            assert abs(got / (0.5 * tokens.sum()) - share) < 1e-6


def test_sample_moves_towards_targets(spark):
    texts = [None, ""] + [prose(k, 30) for k in range(900)]
    docs = documents(spark, texts, langs=("en", "de", None), sources=("big",) * 7 + ("small", None))
    found = mixing.with_sampling(docs, "s", targets={"source": {"big": 0.6, "small": 0.2, None: 0.2}}, keep=0.5)
    rows = found.collect()
    assert len(rows) == len(texts) and all(0 <= r.s.probability <= 1 for r in rows)
    kept = Counter()
    for r in rows:
        kept[r.source] += r.s.n_tokens * r.s.kept
    assert abs(kept["big"] / kept.total() - 0.6) < 0.08
    sample = mixing.sample_documents(docs)
    assert sample.columns == docs.columns and {0, 1} <= by_id(sample).keys()
    assert mixing.sample_documents(docs.limit(0)).count() == 0


def test_logistic_regression_separates_and_falls_back():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] - x[:, 1] > 0).astype(float)
    assert ((linear.probability(x, linear.fit(x, y)) > 0.5) == (y > 0)).mean() > 0.97
    assert ((linear.out_of_fold(x, y) > 0.5) == (y > 0)).mean() > 0.95
    assert linear.probability(x, linear.fit(x, np.zeros(400))).max() < 0.01
    assert linear.fit(x[:0], y[:0]).tolist() == [0, 0, 0, 0]


def toxic_texts(n):
    """Made-up texts; every fourth holds insults."""
    words = ("idiot", "moron", "scum", "worthless", "loser", "trash")
    return [prose(k, 80) + (f" {words[k % 6]} {prose(k + 9, 9)} {words[(k + 1) % 6]}" if k % 4 == 0 else "")
            for k in range(n)]


def test_toxicity_on_held_out_documents(spark):
    texts = toxic_texts(400) + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (5, None)],
                                   "doc_id bigint, toxic int")
    kept = toxicity.drop_toxic(docs, toxicity.train(docs, labels))
    ids = set(by_id(kept))
    assert kept.columns == docs.columns and {400, 401} <= ids
    held_out = range(200, 400)
    assert sum(k in ids for k in held_out if k % 4 == 0) <= 3
    assert sum(k not in ids for k in held_out if k % 4) <= 2
    assert toxicity.drop_toxic(docs, toxicity.train(docs, labels.limit(0))).count() == len(texts)


def test_quality_on_held_out_documents(spark):
    texts = [prose(k, 80) if k % 3 else " ".join(f"{w}$$" for w in prose(k, 80).split()) for k in range(400)]
    docs = documents(spark, [*texts, None, ""], sources=("a", None))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)], "doc_id bigint, quality int")
    found = by_id(quality_model.with_quality(docs, quality_model.train(docs, labels), "score"))
    right = sum((found[k].score >= 0.5) == (k % 3 > 0) for k in range(200, 400))
    assert right >= 196 and 0 <= found[400].score <= 1
    same = quality_model.with_quality(docs, quality_model.train(docs, labels.limit(0)), "score")
    assert same.count() == 402


def test_named_rare_source_meets_its_target(spark):
    texts = [prose(k, 2000 if k % 50 else 40) for k in range(300)]
    sources = ["tiny" if k % 50 == 0 else "big" for k in range(300)]
    docs = documents(spark, texts, sources=sources)
    found = by_id(mixing.with_sampling(docs, "s", targets={"source": {"big": 0.9996, "tiny": 0.0004}}))
    words = {name: sum(found[k].s.n_tokens for k in found if sources[k] == name) for name in ("big", "tiny")}
    assert words["tiny"] < 0.001 * words["big"]
    sampled = {name: sum(found[k].s.n_tokens * found[k].s.probability for k in found if sources[k] == name) for name in words}
    # Languages and topics have targets of their own, so the share is met nearly, not exactly.
    assert 0.0003 < sampled["tiny"] / sum(sampled.values()) < 0.0005


def test_estimate_of_a_group_does_not_depend_on_row_order(spark):
    docs = documents(spark, [prose(k, 60 + k % 40) for k in range(150)])
    a, b = (by_id(quality_rules.with_quality_rules(d)) for d in (docs.coalesce(1).orderBy("doc_id"), docs.coalesce(1).orderBy(F.desc("doc_id"))))
    assert {k: r.distance for k, r in a.items()} == {k: r.distance for k, r in b.items()}
