"""Language identification, page extraction and vector search."""

import numpy as np

from dimcraft.llm import html_text, language, vector_search
from dimcraft.sources.tables import read_table

# A made-up page with what surrounds an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body><header><p>Site, name</p></header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies, fine, yes</div>
<div id="story"><h1>Bread &amp; salt</h1><p>First, with <b>bo</b>ld<br>and a <a href=x>link</a>, long enough.<p>Second&nbsp;one</p>
<div class="ad">Buy, now, here</div><form><p>Name, please</p></form></div>
<section id="comments"><p>Nice, really, very, nice, post.</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text():
    assert html_text.main_text(PAGE) == "Bread & salt First, with bold and a link, long enough. Second one"
    assert [html_text.main_text(x) for x in (None, "", "plain", "a < b", "<p>open", "<")] == ["", "", "plain", "a < b", "open", "<"]


def test_names_do_not_drop_the_article():
    # Made-up pages.
    story = "<p>One, two, three, four.</p><p>Five, six.</p>"
    menu = '<div class="site-header">Site, name</div><div class="main-menu">Home, news</div>'
    for name in ("content-sidebar-wrap", "has-sidebar", "widget", "search"):
        for page in (f"<article>{story}</article>", f"<main><div>{story}</div></main>", f"<div>{story}</div>"):
            assert html_text.main_text(f'<body>{menu}<div class="{name}">{page}</div></body>') == "One, two, three, four. Five, six."
    comments = '<div id="comments"><article class="comment"><p>Nice.</p></article></div>'
    assert html_text.main_text(f"<main><article>{story}</article>{comments}</main>") == "One, two, three, four. Five, six."


def test_forms_and_hidden_blocks_around_the_article():
    # Made-up pages.
    story = "<p>One, two, three, four, and so many more words that nobody would take them for a label.</p><p>Five.</p>"
    want = "One, two, three, four, and so many more words that nobody would take them for a label. Five."
    around = ['<form id="aspnetForm">', '<div class="wrap hidden md:block">', '<div title="The hidden costs of trade">',
              '<div style="display:none">', "<section hidden>", "<div class=hidden>"]
    for opened in around:
        for inner in (story, f"<article>{story}</article>"):
            assert html_text.main_text(f"<body><nav>Home</nav>{opened}{inner}</{opened[1:].split()[0].strip('>')}></body>") == want
    unseen = ("<form><p>Name, please</p><div>Mail, please, now</div></form>", "<div hidden>Secret, really</div>",
              '<p style="color: red; display: none">Other, text</p>', "<div aria-hidden='true'>Icon</div>")
    for block in unseen:
        assert html_text.main_text(f"<body><div>{story}{block}</div></body>") == want


def test_short_text_beside_a_long_section_stays():
    # A made-up page.
    long = "<p>" + "A long, long paragraph. " * 20 + "</p>"
    page = (f"<body>Start.<div><a href=a>Home</a> <a href=b>News</a></div><section>{long * 10}</section><section><p>Short.</p></section>"
            "<ul><li>Item</li></ul><table><tr><td>Cell</td></tr></table><div class=ad>Buy</div></body>")
    assert html_text.main_text(page) == " ".join(["Start.", *["A long, long paragraph."] * 200, "Short. Item Cell"])
    blocks = "".join(f'<div class="elementor-widget"><div class="inner"><p>{text}</p></div></div>' for text in ("One, two.", "Three.", "Four."))
    assert html_text.main_text(f"<body><div>{blocks}</div></body>") == "One, two. Three. Four."


def test_languages_are_told_on_held_out_documents(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    hidden = docs.selectExpr("doc_id", "text", "if(doc_id % 5 = 0, null, lang) lang", "source")
    got = {r.key: r for r in language.identify(language.document_evidence(hidden)).collect()}
    held_out = [(r.lang, got[r.doc_id].language) for r in docs.where("doc_id % 5 = 0").collect()]
    assert np.mean([a == b for a, b in held_out]) > 0.98


def test_rare_languages_are_known(spark):
    # Made-up words: a common language, two rare ones of which one has its own script, and a stray label on common texts.
    rng = np.random.default_rng(7)
    letters = {"en": "etaoinshr", "fi": "kylmvuopj", "el": "αβγδεηικλ", "eng": "etaoinshr"}
    words = {name: ["".join(rng.choice(list(of), 5)) for _ in range(200)] for name, of in letters.items()}
    words["eng"] = words["en"]
    letters["ka"], words["ka"] = "აბგდევზთ", ["".join(rng.choice(list("აბგდევზთ"), 5)) for _ in range(200)]
    # Too few rows of the last language to fit it; its declaration is all there is.
    labels = ["en"] * 4000 + ["fi"] * 20 + ["el"] * 20 + ["eng"] * 20 + ["ka"] * 3
    rows = [(i, " ".join(rng.choice(words[name], 40)), name, "web") for i, name in enumerate(labels)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.key: r for r in language.identify(language.document_evidence(docs)).collect()}
    assert all(got[i].accepted for i in range(len(labels)))
    assert all(got[i].language == name for i, name in enumerate(labels) if name != "eng")


def test_texts_without_letters_are_rejected(docs, corpus, empty):
    got = {r.key: r.accepted for r in language.identify(language.document_evidence(docs)).collect()}
    assert not any(got[key] for key, text, *_ in corpus if not (text or "").strip())
    assert language.identify(language.document_evidence(empty)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=16).astype("f4").tolist()) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # copies
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0, 2.0]), (2100, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.neighbours(vectors, vectors.where("vec_id % 20 = 0"), 10).collect()
    keys, data = np.array([k for k, _ in rows[:960]]), np.array([v for _, v in rows[:960]], dtype=float)
    hits = total = 0
    for query in {r.query_id for r in got}:
        score = data @ data[keys == query][0]
        want = [k for k in keys[np.lexsort((keys, -score.round(9)))] if k != query][:10]
        found = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert [rank for rank, _ in found] == list(range(1, 11))
        hits, total = hits + len({x for _, x in found} & set(want)), total + 10
    assert total == 10 * sum(k % 20 == 0 for k in keys) and hits / total > 0.95
    assert vector_search.neighbours(vectors.limit(0), vectors, 3).count() == 0
