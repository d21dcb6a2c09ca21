"""Main text of pages: markup, references, boilerplate shared by a host, and odd pages. Pages are made up."""

import os
import random
import re
import tracemalloc
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starhold.llm import html_text


def blocks(html: str) -> list[str]:
    return html_text.text_blocks(html)[0]


def test_article_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><article>";</script></head>
    <body class="menu-open"><header>Site</header><nav><ul><li>Menu</ul></nav><!-- <p>old</p> --><div class='ad'>Buy <div>now</div></div>
    <article class="post"><header><h1>A &amp; B</h1></header><p>One<b>two</b>  &lt;three&gt;<br>four&nbsp;five<p>un&#233;closed &am
    <div class="sidebar">side</div><form><p>form</p></form><a href="x>y">link</a><ul><li>a<li>b</ul>
    <table><tr><td>c</td><td>d</td></tr></table><section id="comments"><p>me too</p></section><p hidden>no</p></article>
    <aside>more</aside><footer>end</footer></body></html>"""
    assert blocks(page) == ["A & B", "Onetwo <three> four five", "unéclosed &am", "link", "a", "b", "c d"]


def test_odd_markup():
    assert blocks("") == [] and blocks("plain  text") == ["plain text"] and blocks("a < b") == ["a < b"]
    assert blocks("<article><p>cut &amp") == ["cut &"] and blocks("<p>x<script>never closed") == ["x"]
    assert blocks("<article>a</article>out<article>b</article>") == ["a", "b"]
    assert len(blocks("<article>" + "<p>w</p>" * 50_000)) == 50_000


def test_noise_ends_where_html_ends_it():
    assert blocks('<article><p class="promo">Buy<p>Text<p>More</article>') == ["Text", "More"]
    assert blocks('<article><p class="promo">Buy <b>now<div>Text</div>More</article>') == ["Text", "More"]
    assert blocks('<article><ul><li class="ad">Buy<ul><li>this<li>that</ul>now<li>Text</ul>More</article>') == ["Text", "More"]
    assert blocks('<article><ul><li>Text<li class="ad"><p>Buy</ul>More</article>') == ["Text", "More"]
    assert blocks('<article><section><div class="ad">Buy</section>Text</article><article>More</article>') == ["Text", "More"]
    assert blocks('<article><table><tr><td class="ad">Buy<td>Text<tr><td>More</table>End</article>') == ["Text", "More", "End"]
    assert blocks('<article><dl><dt>Text<dd class="ad">Buy<dt>More</dl></article>') == ["Text", "More"]
    # End tags of other elements don't end it.
    assert blocks('<article><b>Text<div class="ad">Buy</b></i></p></li> <div>this</div> now</div>More</article>') == ["Text", "More"]
    assert blocks('<article>Text <span class="ad">Buy <span>this</span> now</span>more</article>') == ["Text more"]
    assert len(blocks("<article>" + "<b><p class=ad>x<p>w" * 50_000)) == 50_000


def test_wrappers_of_the_article_are_kept():
    assert blocks("<form action=x><div>Site</div><article><p>Text</article><select><option>a</select></form>") == ["Text"]
    assert blocks("<form><h1>Title</h1><p>Text<input name=q></form>") == ["Title", "Text"]
    assert blocks('Top<div class="search-page social"><div id=banner><main><p>Text</main></div></div>') == ["Text"]
    # Not a wrapper: the article lies elsewhere, or in a menu.
    assert blocks('<article>Text</article><div class="related-posts"><article>Teaser</article></div>') == ["Text"]
    assert blocks("<p>Text<form><h3>Sign up</h3></form><nav><form><h1>Site</h1></form></nav>") == ["Text"]


def test_names_and_formulas_in_an_article():
    page = '<article>Rose to<div class="share-price search">12</div><math><mi>x</mi></math><div class="{}">gone</div></article>'
    for noise in ("share", "x social-share", "ad-box-2", "post comments-area", "site-footer"):
        assert blocks(page.format(noise)) == ["Rose to", "12", "x"]
    for text in ("comment-free", "shared", "advert-ising", "menu-of-the-day"):
        assert blocks(page.format(text)) == ["Rose to", "12", "x", "gone"]


def brute_force(pages: list[list[str]], run: int, least: int) -> set[tuple[str, ...]]:
    on = {}
    for i, tokens in enumerate(pages):
        for k in range(len(tokens) - run + 1):
            on.setdefault(tuple(tokens[k : k + run]), set()).add(i)
    return {window for window, found in on.items() if len(found) >= least}


def test_sorted_suffixes_equal_a_search_for_repeated_runs():
    rng = random.Random(6)
    for _ in range(400):
        run, least = rng.randint(1, 9), rng.randint(1, 4)
        shared = [rng.choice("abc") for _ in range(12)]
        pages = [[rng.choice("abcde") for _ in range(rng.randint(0, 9))] + shared[: rng.randint(0, 12)] for _ in range(rng.randint(1, 7))]
        got = [tuple(pages[p][i : i + run]) for p, i in html_text.frequent_runs(pages, run, least)]
        assert len(got) == len(set(got)) and set(got) == brute_force(pages, run, least)


def test_split_hosts_lose_no_boilerplate(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    menu, note = " ".join(words[:11]), " ".join(words[20:31])  # on all pages, and on a fifth to a quarter of them
    rows = [
        (i, f"http://a.example/{i}", f"<div>{menu}</div><p>{' '.join(rng.choices(words[100:], k=30))}</p>" + f"<div>{note}</div>" * (i % 9 in (2, 5))) for i in range(400)
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").select(
        "page_id", "url", html_text.host_of(F.col("url")).alias("host"), html_text.parsed("html").alias("page")
    ).select("page_id", "url", "host", "page.blocks")
    whole, split = ({r["page_id"]: r["text"] for r in html_text.without_shared_runs(pages, stream=n).collect()} for n in (10**6, 900))
    assert whole == split and all(menu not in t and note not in t and len(t.split()) == 30 for t in whole.values())


def test_runs_shared_by_a_host_are_removed(spark):
    menu, foot = "<div>Home News About us Our team Contact form Terms of use</div>", "<div>All content is ours and may not be copied at all</div>"
    page = lambda i: f"{menu}<div>Story {i} tells what no other page tells, number {i}.</div>{foot}"
    rows = [(i, f"http://www.a.example/{i}", page(i)) for i in range(300)]
    rows += [(1000, "http://b.example/", page(5)), (1001, None, None), (1002, "no url", ""), (1003, "http://a.example/z", "<main>" + foot + "</main>"), (1004, "http://a.example/y", f"<!-- <article>x</article> -->{menu}Own words")]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == f"Story {i} tells what no other page tells, number {i}." for i in range(300))
    assert got[1000].count("\n") == 2 and got[1001] == got[1002] == "" and got[1003].startswith("All content") and got[1004] == "Own words"


def test_only_boilerplate_of_a_host_is_cut(spark):
    menu = "<ul><li>Home<li>News and views<li>About us<li>Contact form<li>Terms of use</ul>"
    quote = "We hold that every town needs a library of its own"
    story = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    foot = lambda i: f"<div>All content is ours and may not be copied at all, page {i} of many</div>"
    rows = [(i, f"http://a.example/{i}", f"{menu}<p>The {story(i)}</p>{f'<p>{quote}</p>' if i < 2 else ''}{foot(i)}") for i in range(10)]
    rows += [(20 + i, f"http://a.example/copy{i}", rows[5][2]) for i in range(9)]
    rows += [(40 + i, f"http://b.example/?from={i}", f"{menu}<p>{story(40)}</p>") for i in range(2)]
    rows += [(50, "http://c.example/", f"<p>{quote}</p><p>{story(50)}</p>"), (50, "http://c.example/", f"<p>{quote}</p><p>{story(51)}</p>")]
    got = [(r["page_id"], r["text"]) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    of = dict(got)
    assert len(got) == len(rows)
    for i in range(10):
        assert of[i].split("\n") == [f"The {story(i)}", *[quote] * (i < 2), f"{i} of many"]
    assert {of[20 + i] for i in range(9)} == {of[5]}
    assert of[40] == of[41] and of[40].startswith("Home\n") and of[40].endswith(story(40))
    assert {t for i, t in got if i == 50} == {f"{quote}\n{story(50)}", f"{quote}\n{story(51)}"}


def test_notices_in_articles_are_removed(spark):
    note = "Write to our office to get this letter every week"
    quote = "We hold that every town needs a library of its own"
    story = lambda i: " ".join(f"word{i}x{k}" for k in range(12))
    page = lambda i: f"<article><p>{story(i)}</p><p>{note}</p><p>{quote}</p></article>"
    rows = [(i, f"http://a.example/{i}", page(i) + f"<footer><p>{note}</p></footer>" * (i % 3 == 0)) for i in range(10)]
    rows += [(20 + i, f"http://b.example/{i}", page(i) + f"<footer><p>{note}</p></footer>" * (i == 3)) for i in range(10)]  # one advert doesn't make it a notice
    # The headline of one article, listed beside the others.
    rows += [(40 + i, f"http://c.example/{i}", f"<article><h1>{story(i)}</h1></article><aside>{story(0)}</aside>") for i in range(10)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(10):
        assert got[i] == f"{story(i)}\n{quote}" and got[20 + i] == f"{story(i)}\n{note}\n{quote}" and got[40 + i] == story(i)


def test_whole_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    html = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for r in html_text.extract_page_text(spark, folder).collect():
        article = re.search("<article>(.*?)</article>", html[r["page_id"]] or "<article></article>", re.S)[1]
        want = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article)]
        assert r["text"] == "\n".join(filter(None, want)) and r["n_chars"] == len(r["text"])


def test_memory_for_words_does_not_grow_with_the_pages():
    pages = pd.Series([[" ".join(f"w{(7 * i + j) % 9000}" for j in range(300))] for i in range(2000)])
    tracemalloc.start()
    codes = list(html_text.token_codes(pages))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [len(c) for c in codes] == [300] * 2000 and peak < 10_000_000
    # Equal words have equal codes on all pages, also on those read later.
    assert np.array_equal(codes[0][7:], codes[1][:-7]) and np.array_equal(codes[0][7 * 9:], codes[9][: -7 * 9])
    assert np.array_equal(codes[99][7:], codes[100][:-7])
