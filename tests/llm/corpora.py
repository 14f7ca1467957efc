"""Small invented corpora for the tests."""

import random

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, Found string"


def prose(seed, words, vocabulary=400):
    """Made-up text: random words, a full stop now and then."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" + "." * (rng.random() < 0.1) for _ in range(words))


def documents(spark, texts, langs=("en",), sources=("a",)):
    """Documents numbered from 0, with two extra columns whose names operators might use."""
    rows = [(k, t, langs[k % len(langs)], sources[k % len(sources)], len(t or ""), "extra", "extra")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}
