"""URL decisions over links, and main text of differently built pages; all pages are made up for the tests."""

import re
import time

import pytest

from casetally.llm import main_text, urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}


def test_decisions_follow_redirects_and_canonical_links(spark):
    pages = spark.createDataFrame([
        (1, "http://a.org/1", '<link rel="canonical" href="https://x.net/1">'),
        (2, "http://b.org/2", "<link href='//a.org/1#top' rel='canonical'>"),
        (3, "http://c.org/3", '<META http-equiv="refresh" content="0; url=http://b.org/2">'),
        (4, "http://d.org/4", '<link rel=canonical href="http://example.net/en/4"><meta http-equiv=refresh content="0;url=http://y.net/4">'),
        (5, "http://e.org/5", '<link rel="canonical" href="/other">'), (6, "http://e.org/other", None),
        (7, None, '<link rel="canonical" href="http://x.net/1">'), (8, "no address", None), (1, "http://a.org/1", None), (9, "http://X.NET", None)],
        "page_id long, url string, html string").withColumnRenamed("page_id", "verdict_of")
    got = sorted((r.verdict_of, r.rule, r.verdict) for r in urls.judge_urls(pages, urls.links_in_pages(pages), RULES).collect())
    assert got == [(1, None, "block"), (1, None, "block"), (2, None, "block"), (3, None, "block"), (4, None, "allow"), (5, None, "allow"),
                   (6, None, "allow"), (7, None, "allow"), (8, None, "allow"), (9, None, "allow")]


def test_relative_links_and_redirects_in_either_order(spark):
    links = [("http://a.org/x/y/1?q=2", '<meta content="0; url=http://x.net/1" http-equiv="refresh">', "http://x.net/1"),
             ("http://a.org/x/y/1?q=2", "<link rel=canonical href=page.html?a=1&amp;b=2>", "http://a.org/x/y/page.html?a=1&b=2"),
             ("http://a.org/x/y/1", "<link rel=canonical href=../z>", "http://a.org/x/z"), ("http://a.org/x/y/1", "<link rel=canonical href=./../../../..>", "http://a.org/"),
             ("http://a.org", "<link rel=canonical href=z>", "http://a.org/z"), ("http://a.org/x?q=1", "<link rel=canonical href='?q=2'>", "http://a.org/x?q=2"),
             ("http://a.org/x", "<link rel=canonical href=/y/>", "http://a.org/y/"), ("no address", "<link rel=canonical href=z?http://x.net>", None)]
    found = urls.links_in_pages(spark.createDataFrame([(s, h) for s, h, _ in links], "url string, html string")).collect()
    assert sorted(map(str, found)) == sorted(str(type(found[0])(source=s, target=t)) for s, _, t in links)


def test_long_chains_and_large_stars_are_one_component(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(300)] + [(7, 7), (5000, 5000), (None, 3)]
    found = {r.node: r.component for r in urls.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(300)} | {5000: 5000}


LONG = "A long paragraph, with commas, about one thing and another; it goes on. " * 4


def test_surroundings_are_left_out():
    page = f"""<html><head><title>Title</title></head><body><header><h2>Site name</h2></header><div id="cookie-notice"><p>{LONG}</p></div>
      <div class=sidebar><p>{LONG}</p></div><main><article><h1>Head &amp; line</h1><p>First <b>bo</b>ld&nbsp;text, {LONG}<p>Second.<ul><li>One, two</ul>
      <script>if (a < b) x("<p>no</p>")</script><form><p>Sign up, please.</p></form></article><section class="comments"><p>{LONG}</p></section></main>
      <div class="adBanner">Buy.</div><footer>&copy; 2024</footer></body>"""
    assert main_text.main_text(page) == " ".join(f"Head & line First bold text, {LONG} Second. One, two".split())


@pytest.mark.parametrize("wrapper", [
    'div class="content has-sidebar"', 'div class="layout sidebar-right"', 'div class="elementor-widget elementor-widget-text-editor"',
    'div style="overflow:hidden"', "div data-state='hidden' title=\"class=ad\"", 'form id="page"'])
def test_wrappers_named_after_what_is_beside_the_text(wrapper):
    text = " ".join(f"{LONG} {LONG}".split())
    end = wrapper.split()[0]
    for inner in (f"<article><p>{LONG}<p>{LONG}</article>", f"<div><p>{LONG}<p>{LONG}</div>"):
        page = f"<html><head><title>Title</title><body style='overflow:hidden'><{wrapper}>{inner}<div class=sidebar><p>{LONG}</div></{end}><div hidden><p>{LONG}</div>"
        assert main_text.main_text(page) == text


def test_parts_that_are_all_named_as_surroundings_are_kept_if_nothing_else_has_text():
    assert main_text.main_text(f"<div class=promo>{LONG}</div><div class=social>{LONG}</div>") == " ".join(f"{LONG} {LONG}".split())


def test_comments_marked_as_articles_are_left_out():
    comments = f"<ol class=comment-list><li><article><p>{LONG}</p></article></li></ol>"
    assert main_text.main_text(f"<article><p>{LONG * 3}</p></article>{comments}") == " ".join((LONG * 3).split())


def test_most_of_the_text_beside_an_article():
    assert main_text.main_text(f"<div class=ad>{LONG}</div><article><p>Short, but whole.</article>") == "Short, but whole."
    assert main_text.main_text(f"<div class=social-story><p>{LONG * 3}</div><article>Next story</article>").startswith(" ".join((LONG * 3).split()))


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>"), ("<table><tr><td>", "</table>")])
def test_lists_tables_and_headings_of_an_article_are_kept(start, end):
    items = "".join(f"<li>Item {i}" for i in range(10))
    rows = "".join(f"<tr><th>Row {i}<td>{i}" for i in range(5))
    paragraphs = f"<p>{LONG}" * 4
    article = f"""<h1>Title</h1>{paragraphs}<h2>Part</h2>{paragraphs}<ul>{items}</ul><h3>Smaller part</h3>{paragraphs}
      <figure><table><caption>Counts</caption>{rows}</table></figure><dl><dt>Term<dd>Meaning</dl><pre>x = 1</pre>"""
    menu = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(40))
    whole = " ".join(re.sub("<[^>]*>", " ", article).split())
    assert main_text.main_text(f"<body><div><div><div>{menu}</div></div></div>{start}{article}{end}<footer>End</footer>") == whole


def test_menus_without_a_name_lose_to_the_text():
    links = "".join(f"<tr><td><a href=/{i}>Link {i}</a></td></tr>" for i in range(40))
    assert main_text.main_text(f"<body><div><div><table>{links}</table></div></div><div><p>{LONG}</p><p>{LONG}</p></div>") == " ".join(f"{LONG} {LONG}".split())


def test_pages_without_text_and_broken_pages():
    assert [main_text.main_text(p) for p in (None, "", "<p></p>", "<!-- open", "<script>x", "<a href='")] == [""] * 6
    assert main_text.main_text("plain, text") == "plain, text" == main_text.main_text("<p>plain, text")
    assert main_text.main_text("<div>" * 3000 + "deep") == "deep"


@pytest.mark.parametrize("start, end", [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>")])
def test_surroundings_without_telling_names_lose_to_the_text(start, end):
    menu = "<div class=top><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>"
    plain_menu = "<div class=oben><ul><li>Start<li>Nachrichten</ul></div>"
    table = "<div class='search-results'><table><tr><td>Found<td>12</table></div><p class='social-study'>One study, in short."
    article = f"<p>{LONG}<p>{LONG}{table}<p>{LONG}"
    whole = " ".join(re.sub("<[^>]*>", " ", article).split())
    assert main_text.main_text(f"<body>{menu}{plain_menu}{start}{article}{end}<div class=x><p>Copyright 2020</div>") == whole


def test_comments_in_any_language_beside_an_article():
    assert main_text.main_text(f"<article><p>{LONG}<p>{LONG}</article><div class=kommentare><p>{LONG}</div>") == " ".join(f"{LONG} {LONG}".split())


def test_long_footer_of_a_short_page():
    assert main_text.main_text(f"<div><p>Short, but whole.</div><div class=footer><p>{LONG}</div>") == "Short, but whole."


def test_path_values_alone_find_the_text_of_most_pages(spark, data_dir, monkeypatch):
    pages = [r.html for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("html").collect()]
    whole = [main_text.main_text(p) for p in pages]
    for names in ("SURROUNDINGS", "FORMS"):
        monkeypatch.setattr(main_text, names, frozenset())
    monkeypatch.setattr(main_text, "BOILERPLATE", frozenset({"head"}))
    assert sum(main_text.main_text(p) == text for p, text in zip(pages, whole)) >= 0.9 * len(pages)


def test_time_of_deeply_nested_text():
    start = time.process_time()
    assert len(main_text.main_text("<div>word" * 4000).split()) >= 1
    assert time.process_time() - start < 2
