from __future__ import annotations

import random
import re
from collections import Counter
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from railgauge.llm.html_tree import Page
from railgauge.llm.main_text import extract
from railgauge.llm.queries import page_main_texts, read_table
from railgauge.llm.site_templates import recurring_subtrees, with_main_text
from tests.inspection import configured
from tests.llm.corpus import table, tuples

# All pages defined here are synthetic; the malformed HTML is intentional.
PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_HTML = "<h1>Title</h1><p>The story itself.</p>"


def extract_main_text(page):
    return extract(page).text


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("", ""),
        ("just\n\t text", "just text"),
        ("<p>un<b>bro</b>ken<br>line<p>next</p>last", "unbroken line next last"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; a < b &am</p>",
            "<b> &amp; é😀 a < b &am",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE>a<!-- <p>b -->c',
            "ac",
        ),
        (
            '<p title="a > b" data-x=it\'s>kept</p><p hidden>no</p><p title="hidden">too',
            "kept too",
        ),
        (
            "<ul><li class=ad>no<li>one<li>two</ul><table><td>a<td>b</table>",
            "one two a b",
        ),
        ("<nav>menu</nav><footer>foot</footer>", ""),
        ("</div></p>text<div><a href='cut off", "text"),
        (
            "<article><p>See <a>this</a> <a>and that</a>.</article>",
            "See this and that.",
        ),
    ],
)
def test_converts_html_to_text(html, expected):
    assert extract_main_text(Page(html)) == expected


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<form>Search</form></main>Imprint",
        "<article><header><h1>Title</h1></header><div class='adSlot'>Buy</div>The story itself.",
        f"<article>{ARTICLE_HTML}<article><p>A comment, longer than the story.</article></article>",
        f"<article>{ARTICLE_HTML}</article><article class=teaser><p>Longer than the story itself.</p>",
        f"<article>{ARTICLE_HTML}</article><aside><article><p>A teaser, longer than the story.</p>",
        "<article class='post tag-social-media'><h2>Title</h2><p>The story itself.</p></article>",
        "<div class='layout has-sidebar'><h2>Title</h2><p>The story itself.</p></div>",
        "<div class=widget><article><h2>Title</h2><p>The story itself.</p></article></div>",
        "<article><h1>Title</h1>The <span class=share-price>story</span> <b class=ad>itself.</b>",
        "<article><h2 id=related-work>Title</h2><section id=social-impact>The story itself.",
        "<article><h1>Title</h1>The</article><article>story itself.</article>",
        "<h1>Title</h1><article>The story itself.</article><div class=share-buttons>Share</div>",
        "<div><h1>Title</h1><p>The story</p></div><div><p>itself.</p></div>",
        "<div><h1>Title</h1>The story</div><div>itself.</div>",
        "<main><h1>Title</h1><ul><li><a>The story</a><li><a>itself.</a></ul></main>",
        f"<form><div class='has-sidebar'>{ARTICLE_HTML}<div id=sidebar>Side</div></div></form>",
        f"<div id='cookie-notice'>OK?</div><div>{ARTICLE_HTML}</div><div class=comments><p>{'No. ' * 30}",
        f"<div><a>Home page</a> <a>All the news</a></div><div>{ARTICLE_HTML}</div><div>Buy now</div>",
    ],
)
def test_extracts_article_from_different_layouts(html):
    assert extract_main_text(Page(html)) == "Title The story itself."


def test_long_deeply_nested_page_is_not_truncated():
    assert extract_main_text(Page("<div><b>a " * 30_000)) == " ".join("a" * 30_000)


@given(
    st.lists(
        st.sampled_from([*'<>/"= &', *"p b li div body nav main article h1".split()])
    )
)
def test_malformed_html_yields_whitespace_normalized_text(fragments):
    text = extract_main_text(Page("".join(fragments)))
    assert text == " ".join(text.split())


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_removes_only_boilerplate_repeated_within_same_host(spark, broadcast_threshold):
    slogan = "<div>Best <i>site</i></div>"
    call_to_action = "<p>Do tell</p>"
    quote = "<p>So it goes</p>"
    cases = [
        (
            f"http://Own.example:80/{i}",
            f"{slogan}<p>Story {i} of <i>site</i>",
            f"Story {i} of site",
        )
        for i in range(3)
    ]
    cases += [
        (
            f"http://blog.example/{i}",
            f"<article>{i}{quote * (i < 3)}{call_to_action}",
            text,
        )
        for i, text in enumerate(["0 So it goes", "1 So it goes", "2 So it goes", "3"])
    ]
    cases += [
        (f"http://mirror.example/{i}", f"<nav>{i}</nav><p>Same", "Same")
        for i in range(5)
    ]
    cases += [
        (f"http://small.example/{i}", f"{slogan}{i}", f"Best site {i}")
        for i in range(2)
    ]
    cases += [(None, f"{slogan}{i}", f"Best site {i}") for i in range(3)]
    pages_df = table(
        spark, [(i, url, html) for i, (url, html, _) in enumerate(cases)], PAGES_SCHEMA
    )
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_threshold):
        texts = tuples(with_main_text(pages_df).select("page_id", "text"))
    assert texts == [(i, case[2]) for i, case in enumerate(cases)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "::", None, "old", "mine"),
        *[(1, "http://a.example", "<p>x", "old", None)] * 2,
    ]
    pages_df = table(spark, rows, f"{PAGES_SCHEMA}, text string, _host string")
    assert tuples(with_main_text(pages_df).drop("url", "html")) == [
        (1, "x", None, 0, 0),
        (1, "x", None, 0, 0),
        (None, "", "mine", 0, 0),
    ]
    assert with_main_text(pages_df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_feeds):
    def extract_article(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        return " ".join(unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = tuples(read_table(spark, sample_feeds, "pages"))
    expected = [
        (i, url, extract_article(html), len(extract_article(html)))
        for i, url, html in pages
    ]
    assert [row[:4] for row in tuples(page_main_texts(spark, sample_feeds))] == expected


def test_subtree_frequency_alone_removes_reworded_boilerplate_from_sample(
    spark, sample_feeds
):
    pages_df = read_table(spark, sample_feeds, "pages")
    expected = tuples(with_main_text(pages_df).select("page_id", "url", "text"))
    frequency_only_texts = dict(
        tuples(with_main_text(pages_df, by_markup=False).select("page_id", "text"))
    )
    hosts = {page_id: url.split("/")[2].lower() for page_id, url, _ in expected}
    article_counts = Counter(
        host for host, _ in {(hosts[n], text) for n, _, text in expected}
    )
    assert sum(article_counts[host] >= 3 for host in hosts.values()) > 0.8 * len(hosts)
    for page_id, _, text in expected:
        assert (frequency_only_texts[page_id] == text) == (
            article_counts[hosts[page_id]] >= 3
        )


def test_preserves_content_shared_by_all_recipe_pages(spark):
    def make_recipe_html(n):
        sections = (
            f"<h2>Ingredients</h2><ul><li>salt<li>{n}</ul><h2>Method</h2><p>Boil.</p>"
        )
        return f"{sections}<ol><li>Wait {n}<li>Serve</ol>"

    wrappers = ("<article>{}</article>", "<div>{}</div>")
    rows = [
        (
            n,
            f"http://{host_id}.example/{n}",
            f"<div><a>menu {n}</a></div>{wrapper.format(make_recipe_html(n))}",
        )
        for host_id, wrapper in enumerate(wrappers)
        for n in range(5)
    ]
    for row in with_main_text(table(spark, rows, PAGES_SCHEMA)).collect():
        assert (
            row.text
            == f"Ingredients salt {row.page_id} Method Boil. Wait {row.page_id} Serve"
        )
        assert (row.template_chars, row.markup_chars) == (len("menu 0"), 0)


def test_subtree_counts_match_reference_counts_per_host(spark):
    rng = random.Random(2)
    blocks = [f"<p>notice {n}</p>" for n in range(8)]
    pages = [
        (f"h{rng.randrange(20)}.example", rng.sample(blocks, 4) * 2) for _ in range(90)
    ]
    rows = [
        (n, f"http://{host}/{n}", f"<article>{n}{''.join(page_blocks)}</article>")
        for n, (host, page_blocks) in enumerate(pages)
    ]
    pages_per_host = Counter(host for host, _ in pages)
    block_counts = Counter(
        (host, block) for host, page_blocks in pages for block in set(page_blocks)
    )
    assert tuples(recurring_subtrees(table(spark, rows * 2, PAGES_SCHEMA))) == sorted(
        (host, Page(block).elements[1].digest, count, count / pages_per_host[host])
        for (host, block), count in block_counts.items()
        if count >= max(3, pages_per_host[host] / 2)
    )
