"""Main text of pages: small pages with known text, and the repetition of templates."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest

from txwait.llm.main_text import Page, extract_main_text, page_texts


@pytest.mark.parametrize(("html", "text"), [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<article><h1>Title</h1><p>One <b>two</b>three<br>four\n five</p></article><footer>no</footer>", "Title One twothree four five"),
    ("<article><p><b>open<br><p>next</p></article>", "open next"),
    ("<body><script>var t='</p>';</script><!-- <p>no</p> --><div class='ad'>buy</div><p>yes</p><div id=comments>nice!</div>", "yes"),
    ("<article>text<section class='reader comments'><p>first!</p></section><p>more</p></article>", "text more"),
    ("<p>a < b &lt;i&gt; 5&#233;&nbsp;x</p", "a < b <i> 5é x"),
    ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one two a b"),
    ("<main><header><h1>Kept</h1></header>x</main>", "Kept x"),
    ("</div></p><P CLASS=\"lead\">Upper", "Upper"),
    ("<p title='a > b'>quoted</p><p title=\"open>still read", "quoted still read"),
    ("<div class='content-sidebar-wrap'><article><p>Story</p></article><aside>side</aside></div>", "Story"),
    ("<div class='site has-sidebar'><p>Story</p><div class='sidebar'>side</div></div>", "Story"),
    ("<div class='widget'><article><p>A long story</p></article></div><div class='related'><article>Next</article></div>", "A long story"),
    ("<form id='aspnetForm'><input><nav>menu</nav><article><p>Story</p></article><button>go</button></form>", "Story"),
    ("<form><p>Story</p><select><option>de</select></form>", "Story"),
    ("<article>Story<div id='comments'><article>nice, and a very long comment</article></div></article>", "Story"),
    ("<article>Story</article><article class='comment'>nice!</article>", "Story"),
    ("<form><p>name</p></form><aside>side</aside><p>grade admin</p>", "grade admin"),
])
def test_text_of_small_pages(html, text):
    assert Page(html).text(frozenset()) == text


def test_repeated_subtrees_of_a_host_are_deleted(spark):
    """Invented pages whose notice has no telling name: only its repetition gives it away."""
    page = "<body><div><p>Welcome to our site</p></div><div><p>Story {0}</p></div>"
    rows = [(i, f"https://big.example/{i}", page.format(i), "x") for i in range(30)]
    rows += [(100, "https://small.example/", page.format("alone"), "x"), (101, None, None, "x"), (None, "no host", "<p>text", "x")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert got == {**{i: f"Story {i}" for i in range(30)}, 100: "Welcome to our site Story alone", 101: "", None: "text"}


def test_templates_are_deleted_on_hosts_of_any_size(spark):
    """Invented pages of one host, of which 15 in 3,000 share a notice."""
    rows = [(i, f"https://a.example/{i}", ("<div>We moved</div>" if i < 15 else "") + f"<p>Story {i}</p>") for i in range(3000)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 3000 and all(r.text == f"Story {r.page_id}" for r in got)


def test_copies_of_a_page_are_no_templates(spark):
    """Invented pages, each under 50 addresses of a host; only the text in ``nav`` and ``head`` differs between copies."""
    kinds = {"a": "<div><p>Plain story</p></div>", "b": "<article><h1>Title</h1><div><p>Body</p><ul><li>item</ul></div></article>",
             "c": "<div><article><section>Wrapped</section></article></div>"}
    rows = [(i, f"https://{k}.example/{i}", f"<head><title>{i}</title></head><body><nav>{i}</nav>{html}") for k, html in kinds.items() for i in range(50)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {"a": "Plain story", "b": "Title Body item", "c": "Wrapped"}
    assert len(got) == 150 and all(r.text == texts[r.url[8]] for r in got)


def test_articles_keep_what_they_all_quote(spark):
    rows = [(i, "https://a.example/", f"<article><p>Quoted by all.</p><p>{i}</p></article>") for i in range(20)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Quoted by all. {r.page_id}" for r in got)


def test_a_list_that_some_articles_share_is_kept(spark):
    """Invented recipes of one host: a third have the same list, all have the same unlabelled box."""
    rows = [(i, "https://a.example/", f"<article><div>Cook with us</div><p>Dish {i}</p>{'<ul><li>salt<li>pepper</ul>' if i % 3 == 0 else ''}</article>")
            for i in range(45)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Dish {i}" + " salt pepper" * (i % 3 == 0) for i in range(45)}


@pytest.mark.parametrize("html", ["<i>" * 40_000 + "</b>" * 40_000, "<div>" * 40_000 + "</p>" * 40_000, "<div class=menu>" * 40_000, "<p>" * 40_000 + "<td>" * 40_000])
def test_broken_markup_takes_little_time(html):
    start = time.perf_counter()
    page = Page(html + "end")
    page.surrounded()
    assert page.text(frozenset()) in ("end", "")
    assert time.perf_counter() - start < 3


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:  # each page of this table has one article without anything to leave out
        article = re.search(r"<article>(.*?)(?:</article>|$)", pages[r.page_id], re.S)[1]
        blocks = re.sub(r"</?(?:p|h1|br)\b[^>]*>|<[^>]*$", " ", article)
        assert r.text == " ".join(unescape(re.sub(r"</?b>", "", blocks)).split())
        assert r.n_chars == len(r.text)
