"""Address rules and templates, source divergence and hard negatives, against plain versions of each."""

import re
import string
from collections import Counter, defaultdict

import numpy as np

from dimcraft.llm import hard_negatives, source_divergence, url_filter
from dimcraft.llm.queries import ADDRESS_RULES

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def judge(spark, urls, rules=ADDRESS_RULES, **options):
    """Verdicts by row; the pages have a column whose name the filter uses itself."""
    rows = [(i, *(row if isinstance(row, tuple) else (row, None)), "own") for i, row in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean, verdict string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return {r.page_id: r for r in url_filter.judged(pages, rules, **options).collect()}


def test_longest_rule_decides(spark):
    # Made-up addresses.
    hosts = ["a.com", "example.com", "M.Example.COM", "www.example.com", "x.www.example.com", "notexample.com", "b.net", "com", "b.org", ""]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/en/1", "/EN/1", "/es/1?q=/fr/", "/fr/#x", "?/en/", "/en")]
    urls += [None, "", "no address", "://", "a://b.com/x://c.net/es/", "http://b.net/es/\nmore", "http://" + "a." * 3000 + "com/" + "x/" * 3000]
    urls += ["http://b.net/es/copy"] * 30
    got = judge(spark, urls)
    assert got.keys() == set(range(len(urls)))
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0].translate(LOWER)
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        fits = [(h + p, verdict) for h, p, verdict in ADDRESS_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url


def test_templates_learn_from_labels(spark):
    # Made-up addresses of one host: offers are unwanted and stories are not; most of both are labelled.
    words = ["".join(np.random.default_rng(i).choice(list("abcdefgh"), 8)) for i in range(60)]
    urls = [(f"http://shop.org/offer/{word}/{i}", None if i % 5 == 0 else True) for i, word in enumerate(words)]
    urls += [(f"http://shop.org/story/{word}/{i}.html", None if i % 5 == 0 else False) for i, word in enumerate(words)]
    urls += [("http://shop.org/about/us", None), ("http://new.org/offer/x/1", None), (None, None)]
    got = judge(spark, urls, rules=[("shop.org", "/offer/" + words[0], "allow")], unwanted="bad")
    assert [got[i].verdict for i in range(60)] == ["allow", *["block"] * 59]
    assert all(got[i].verdict == "allow" for i in range(60, len(urls)))
    assert {got[i].template for i in range(60)} == {"/offer/*/#"}


def test_no_pages_and_no_rules(spark):
    assert judge(spark, [("http://a.com/", None)], rules=[])[0].verdict == "allow"
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    assert url_filter.judged(pages, rules).count() == 0


def plain_divergence(rows):
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        found = [x.translate(LOWER) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= 3]
        of = {source: found for (name, source), found in counts.items() if name == lang}
        shares = lambda found: {t: 1 + 10 ** 9 * (found[t] + 1) // (sum(found[k] for k in kept) + len(kept)) for t in kept}
        p, q = {source: shares(found) for source, found in of.items()}, shares(sum(of.values(), Counter()))
        apart = lambda a, b: (a - b) ** 2 // b
        for source in of:
            pairs = [(-sum(apart(p[source][t], p[other][t]) for t in kept), other) for other in of if other != source]
            terms = [(-apart(p[source][t], q[t]), t) for t in kept if of[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda item: (item[0], item[1].encode()))[:None if part == "pair" else 200]
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def test_divergence_matches_the_plain_version(spark, docs, corpus, empty):
    columns = ["lang", "source", "part", "item", "value", "rank"]
    got = source_divergence.divergence(docs).select(columns).collect()
    assert sorted(map(tuple, got)) == plain_divergence([(lang, source, text) for _, text, lang, source, _ in corpus])
    assert source_divergence.divergence(empty).count() == 0


def test_terms_of_all_lengths(spark):
    # Made-up terms around the lengths where packing changes, side by side in several texts.
    terms = [letter * n for letter in ("a", "Z", "é", "中", "\U0001f600") for n in (1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 32, 33, 70000)]
    rng = np.random.default_rng(1)
    rows = [("xx", str(i % 3), sep.join(rng.permutation(terms))) for i, sep in enumerate([" ", "1", "\n", "_", "\0", "-"])]
    rows += [("xx", "0", "tail"), ("xx", "1", "Tail"), ("xx", "1", "tail"), ("yy", "only", "1 2"), ("zz", "a", None), ("zz", "b", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").coalesce(1)
    got = source_divergence.divergence(docs).select("lang", "source", "part", "item", "value", "rank").collect()
    assert sorted(map(tuple, got)) == plain_divergence(rows)


def plain_negatives(rows):
    rows = [(key, label, np.floor(256 * np.array(v, dtype=float)).astype(int).tolist()) for key, label, v in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for key, label, v in (row for row in rows if row[0] % 50 == 0):
        near = sorted((-sum(a * b for a, b in zip(v, w)), k, name) for k, name, w in rows if k != key and len(w) == len(v))
        for s, k, _ in [x for x in near if x[2] == label][:5]:
            hard = [(t, other) for t, other, name in near if name != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(key, k, rank, other, -s, -t) for rank, (t, other) in enumerate(hard, 1)]
    return sorted(out)


def test_hard_negatives_match_the_plain_version(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(hard_negatives, "TASK_ANCHORS", 3)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 20))
    rows = [(i, i % 4, (centres[i % 3] + rng.normal(size=20) / (1 + i % 9)).astype("f4").tolist()) for i in range(600)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(120)]  # copies, anchors among them
    rows += [(2000, None, [1.0] * 20), (2050, 1, None), (2100, 1, [float("nan")] * 20), (2150, 1, [None] * 20), (2200, 1, []),
             (2250, 9, [1.0, 2.0]), (2300, 1, [0.0] * 20), (2350, 8, [1e9] * 20), (2351, 8, [1e6] * 20), (2352, 2, [7e5] * 20)]
    rows = [row for row in rows if row[0] != 2350]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(4)
    assert sorted(map(tuple, hard_negatives.mined(vectors, vectors.where("vec_id % 50 = 0")).collect())) == plain_negatives(rows)
    assert hard_negatives.mined(vectors.limit(0), vectors.limit(0)).count() == 0


def test_intervals_hold_the_exact_scores():
    rng = np.random.default_rng(2)
    for size in (1, 3, 64, 100):
        vectors, anchors = np.floor(rng.normal(size=(200, size)) * 90 + 30), np.floor(rng.normal(size=(20, size)) * 200)
        vectors[:20] = vectors[0]
        low, high = hard_negatives.bounds(anchors, *hard_negatives.encode(vectors))
        exact = anchors @ vectors.T
        assert ((low <= exact) & (exact <= high)).all()
