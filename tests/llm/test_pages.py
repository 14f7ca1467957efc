import re
from collections import Counter
from math import log

from corpora import by_id, documents, prose

from deskqa.llm import language, url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# Made-up addresses: (url, host, path, rule).
ADDRESSES = [
    ("https://Shop.Example.NET/en/1?x=/de/", "shop.example.net", "/en/1", "example.net/en/"),
    ("https://example.net/EN/1", "example.net", "/EN/1", "net/"),
    ("http://badexample.com/de/1", "badexample.com", "/de/1", None),
    ("http://a.example.com/de/#top", "a.example.com", "/de/", "example.com/de/"),
    ("http://x.net", "x.net", "", None),
    ("http://x.org?u=http://y.net/", "x.org", "", None),
    ("http://x.org/fr/http://y.net/", "x.org", "/fr/http://y.net/", "org/fr/"),
    ("example.net/en/", "", "", None), (None, "", "", None), ("", "", "", None), ("://", "", "", None),
    ("http://x.org/a\nb#c", "x.org", "/a\nb", None),
]


def pages(spark, urls, html="<p>free news house garden weather</p>"):
    return spark.createDataFrame([(k, u, html, "extra") for k, u in enumerate(urls)],
                                 "page_id bigint, url string, html string, host string")


def test_rules_and_address_parts(spark):
    found = by_id(url_filter.judge_pages(pages(spark, [a[0] for a in ADDRESSES]), RULES), "page_id")
    for k, (_, host, path, rule) in enumerate(ADDRESSES):
        got = found[k].address
        assert (got.host, got.path, got.rule) == (host, path, rule)
        if rule:
            assert got.verdict == RULES[rule]
    assert url_filter.judge_pages(pages(spark, []), RULES).count() == 0


def test_names_are_split_into_likely_words():
    split = url_filter.Splitter({"free": 50, "news": 50, "house": 30, "new": 20, "s": 5, "a": 90})
    assert split.split("freenewshouse") == ["free", "news", "house"]
    assert "".join(split.split("xqfreezz")) == "xqfreezz"


def test_concatenated_names_are_blocked(spark):
    bad = [f"http://{a}{b}.example.org/{k}" for k, (a, b) in enumerate(
        [("casino", "house"), ("free", "casino"), ("casino", "news"), ("news", "casino")] * 5)]
    good = [f"http://{a}{b}.example.org/{k}" for k, (a, b) in enumerate(
        [("garden", "house"), ("free", "weather"), ("house", "news"), ("news", "garden")] * 20)]
    found = by_id(url_filter.judge_pages(pages(spark, bad + good), {}), "page_id")
    assert [r.address.verdict for _, r in sorted(found.items())] == ["block"] * 20 + ["allow"] * 80


def test_scores_equal_a_plain_count(spark):
    # Made-up pages: a word in one text only, repeated rows, null and very long values.
    texts = ["garden house weather news"] * 3 + ["zymurgy", None, "", "news " * 20_000]
    urls = ["http://gardenhouse.example.org/a", "http://casinonews.example.org/b", "http://casinonews.example.org/b",
            "http://newszymurgy.example.org/c/News", None, "http://1.2.3.4/5", "http://x.org/" + "house" * 600]
    df = spark.createDataFrame([(k % 6, u, h, "x", 1) for k, (u, h) in enumerate(zip(urls, texts))],
                               "page_id bigint, url string, html string, salt string, address int")
    got = url_filter.judge_pages(df, {}, "judged")
    assert got.columns == [*df.columns, "judged"]
    counts = Counter(w for t in texts for w in (t or "").split())
    floor = max(1, max(counts.values()) // 100)
    split = url_filter.Splitter(counts | {w: max(floor, counts[w]) for w in url_filter.BLOCK_WORDS}, counts.total() + 1).split
    pages = []
    for url in urls:
        host, _, path = (url or "").partition("://")[2].partition("/")
        pages.append([w + mark for part, mark in ((host, "."), (path.lower(), "")) for name in re.findall("[a-z]+", part) for w in split(name)])
    assert "zymurgy." in pages[3] and "casino." in pages[1]
    bad = [any(w.rstrip(".") in url_filter.BLOCK_WORDS for w in words) for words in pages]
    seen = {b: Counter(w for words, x in zip(pages, bad) if x == b for w in words) for b in (True, False)}
    every, prior = sum(c.total() for c in seen.values()), log((sum(bad) + 1) / (len(bad) - sum(bad) + 1))

    def weight(word):
        part = {b: (c[word] + url_filter.SMOOTHING * c.total() / every) / c.total() for b, c in seen.items()}
        return log(part[True] / part[False])

    want = {(u, round(prior + sum(map(weight, words)), 6)) for u, words in zip(urls, pages)}
    rows = got.collect()
    assert len(rows) == len(urls) and {(r.url, round(r.judged.score, 6)) for r in rows} == want


def test_evidence_settles_pages_that_text_cannot(spark):
    english, german = (lambda k: "the of and that with " + re.sub("w", "th", prose(k, 40)),
                       lambda k: "der und nicht das ein " + re.sub("w", "sch", prose(k, 40)))
    docs = documents(spark, [f(k) for k in range(40) for f in (english, german)] + [None], langs=("en", "de"))
    model = language.train_letters(docs)
    rows = [(k, f"http://www.a{k % 3}.de/{k}", f'<html lang="de"><p>{german(100 + k)}</p>') for k in range(30)]
    rows += [(k, f"http://www.b.com/{k}", f'<html lang="en"><p>{english(100 + k)}</p>') for k in range(30, 60)]
    rows += [(60, "http://www.a1.de/x", '<html lang="de"></html>'), (61, None, None), (62, "http://www.b.com/", ""),
             (63, "http://new.b.com/", '<html lang="de">' + english(500) * 500)]
    found = by_id(language.identify_languages(spark.createDataFrame(rows, "page_id bigint, url string, html string"),
                                              model), "page_id")
    assert len(found) == len(rows)
    assert [found[k].language for k in range(60)] == ["de"] * 30 + ["en"] * 30
    assert (found[60].language, found[62].language, found[63].language) == ("de", "en", "en")
    assert found[61].language in ("de", "en") and found[60].declared == "de" and found[61].declared is None
    nobody = language.train_letters(docs.limit(0))
    assert nobody.languages == ["und"]
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert language.identify_languages(empty, model).count() == 0
