"""Main texts of pages and verdicts on urls."""

from __future__ import annotations

import re
import time

from lakeforge.llm import html_text, url_filter

PROSE = "The river rose in the night, and by morning the lower road, the mill and the orchard were under water."

# A made-up page with what surrounds an article on real ones.
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "<p>no</p>";</script></head>
<body><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News</a></ul></nav>
<div class="cookie-notice">We use cookies, and more cookies, for reasons.</div>
<div id="content"><h1>High &amp; low&nbsp;water</h1><p><b>{PROSE}<br>Second
 line.<p>{PROSE} <i>Again</i>st.</p><blockquote>Short &lt;quote&gt;</blockquote>
<div class="share"><a href="#">Share</a></div><form><p>Your name, please</p></form></div>
<aside><p>{PROSE}</p></aside><section id="comments"><p>{PROSE} {PROSE} {PROSE}</p></section>
<footer>&copy; 2020</footer></body></html>"""


def test_article_without_its_surroundings():
    assert html_text.main_text(PAGE) == f"High & low water {PROSE} Second line. {PROSE} Against. Short <quote>"


def test_article_element_is_taken_whole():
    page = f"<body><div class=ad>Buy, now</div><article><h1>A</h1><p>One.<p>{PROSE}</article><footer>x</footer>"
    assert html_text.main_text(page) == f"A One. {PROSE}"


def test_wrappers_that_only_mention_marks():
    for names in ("content has-sidebar", "post no-comments", "with-sidebar", "sidebar-left-layout"):
        inner = f"<article><p>{PROSE}</article>" if names.startswith("sidebar") else f"<p>{PROSE}"
        page = f'<body><div class="{names}">{inner}<div class="sidebar"><p>{PROSE} {PROSE}</p></div></div>'
        assert html_text.main_text(page) == PROSE, names


def test_comments_that_are_articles_stay_out():
    comments = f'<section class="comments"><article><p>{PROSE} {PROSE}</article></section>'
    for page in (f"<article><p>{PROSE}{comments}</article>", f"<article><p>{PROSE}</article>{comments}"):
        assert html_text.main_text(page) == PROSE


def test_sections_side_by_side_are_one_article():
    # Made-up page without an article element: a long section, a short list, a section of one paragraph, a box of links.
    page = f"""<body><div><section><p>{PROSE}<p>{PROSE}<p>{PROSE}</section><ul><li>One<li>Two</ul><section><p>{PROSE}</section>
    <div><a href=x>{PROSE}</a></div></div>"""
    assert html_text.main_text(page) == f"{PROSE} {PROSE} {PROSE} One Two {PROSE}"


def test_time_grows_with_the_page_not_its_depth():
    start = time.process_time()
    for tag in ("div", "b", "header", "article", "li"):
        page = f"<{tag}>" * 100_000 + f"<p>{PROSE}</p>" + "</i>" * 100_000
        assert html_text.main_text(page) == ("" if tag == "header" else PROSE)
    assert time.process_time() - start < 60


def test_pages_of_the_tables(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet").toPandas()
    import html as references

    for page in pages["html"]:
        inside = re.search(r"(?s)<article>(.*?)(</article>|$)", page)[1]
        plain = references.unescape(re.sub(r"<[^>]*>", " ", inside))
        assert html_text.main_text(page).split() == plain.split()


def test_odd_pages(spark):
    odd = [None, "", "   ", "plain words, no markup", "<p>", "</div></p>x", "<b>" * 5000 + "deep, text", "<p>a</p>" * 20_000, "<!-- x"]
    rows = spark.createDataFrame([(i, h, "old") for i, h in enumerate(odd)], "page_id long, html string, text string")
    found = {r.page_id: r.text for r in html_text.extract_text(rows).collect()}
    assert [found[i] for i in (0, 1, 2, 3, 4, 5, 6, 8)] == ["", "", "", "plain words, no markup", "", "x", "deep, text", ""]
    assert found[7] == " ".join("a" * 20_000)
    assert html_text.extract_text(rows.limit(0)).count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "http://EXAMPLE.com/en/1?q#f": ("example.com", "/en/1", "example.com/en/", "block"),
        "https://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://www.example.com/en/x": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://notexample.com/en/x": ("notexample.com", "/en/x", "com/", "allow"),
        "http://b.net/fr/1": ("b.net", "/fr/1", "net/fr/", "block"),
        "http://b.net/fr": ("b.net", "/fr", None, None),
        "http://a.com?x://y/": ("a.com", "", None, None),
        "a.com/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u) for i, u in enumerate(cases)] + [(0, "http://a.com/x")]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), url_filter.SITE_RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_mined_rules_carry_over(spark):
    """Spanish folders are blocked wherever a rule decides, so they are blocked elsewhere too."""
    urls = [f"http://h{i % 7}.net/es/{i}" for i in range(50)] + [f"http://h{i % 7}.com/de/{i}" for i in range(50)]
    rows = spark.createDataFrame([(u,) for u in [*urls, "http://x.org/es/1", "http://x.org/de/1", "http://x.org/it/1"]], "url string")
    found = {r.url: r.verdict for r in url_filter.judge_urls(rows, url_filter.SITE_RULES).collect()}
    assert found["http://x.org/es/1"] == "block"
    assert found["http://x.org/de/1"] == found["http://x.org/it/1"] == "allow"
    assert url_filter.judge_urls(rows.limit(0), url_filter.SITE_RULES).count() == 0
