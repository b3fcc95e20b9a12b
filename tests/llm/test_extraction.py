"""Tests for min-cut optimality and main text extraction. All pages are synthetic."""

import html
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_classifier,
    find_min_cut_source_side,
)
from gatebook.llm.queries import page_main_texts, read_table
from tests.llm.support import collect_by_key, table

PAGES_SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = (
    "The river rose through the night and the town moved its boats uphill before dawn. "
    * 3
)
ARTICLE_TEXT = ARTICLE_TEXT.strip()
ASIDE_TEXT = (
    "Somebody else wrote this long remark, which belongs nowhere in the article itself. "
    * 2
)
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4))
CASES = {
    "semantic markup": (
        f"""<title>Site</title><header><h1>Site name</h1></header><nav><ul>{LINKS}</ul></nav>
        <div id=cookie-notice><p>{ARTICLE_TEXT}</div>
        <main><article><header><h1>Flood</h1><div>By somebody</div></header>
        <p>{ARTICLE_TEXT}<div class="adSlot"><p>Buy boats today.</p></div><p>Ok
        <ul><li>ropes<li>oars</ul><form><p>Tell us what you think.<button>Send</button></form>
        <section class="post-comments"><article><p>{ARTICLE_TEXT}</p></article></section></article>
        <aside><p>{ARTICLE_TEXT}</aside></main><footer><p>All rights reserved.</footer>""",
        ["Flood", ARTICLE_TEXT, "Ok", "ropes", "oars"],
    ),
    "no hints at all": (
        f"""<div><ul>{LINKS}</ul></div><div><h1>Flood</h1><div>{ARTICLE_TEXT}</div><div>Then it fell</div>
        <div>{ARTICLE_TEXT}</div></div><div><ul>{LINKS}</ul><div>Town paper 2020</div></div>""",
        ["Flood", ARTICLE_TEXT, "Then it fell", ARTICLE_TEXT],
    ),
    "prose around an unmarked article": (
        f"""<div class="x1"><p>We use small files to remember you, as the law says we may.</p></div>
        <div><div class="x3"><h1>Flood</h1><p>{ARTICLE_TEXT}<p>It fell.<p>{ARTICLE_TEXT}<p>The end</div>
        <div class="x4"><h3>About</h3><p>We have been printing local news for many years.</p></div>
        <div class="x5"><h3>2 Comments</h3><div><b>Reader</b><p>{ARTICLE_TEXT}</p></div></div></div>
        <div class="x6"><p>Nothing on this site may be copied without asking us first.</p></div>""",
        ["Flood", ARTICLE_TEXT, "It fell.", ARTICLE_TEXT, "The end"],
    ),
    "an article in unequal sections": (
        f"<div><h2>One</h2><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div><div><h2>Two</h2><p>{ARTICLE_TEXT}</div>",
        ["One", ARTICLE_TEXT, ARTICLE_TEXT, ARTICLE_TEXT, "Two", ARTICLE_TEXT],
    ),
    "a table as layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Flood</h1>{ARTICLE_TEXT}<tr><td>Town paper 2020</table>",
        ["Flood", ARTICLE_TEXT],
    ),
    "references and inline markup": (
        """<article><P title='a>b'> Fish&nbsp;&amp;\n\t<B>chi</B>ps &lt;p&gt; &#233;&#x41;<br>1 < 2
        <!-- <p>hidden --><script>"</p>"</script><span hidden>no</span>
        <svg><text>no</text></svg>.""",
        ["Fish & chips <p> éA 1 < 2 ."],
    ),
    "a page inside a form and a layout class": (
        f'<form><div class="has-sidebar"><h1>Flood</h1><p>{ARTICLE_TEXT}</p></div></form>',
        ["Flood", ARTICLE_TEXT],
    ),
    "teasers and a misleading wrapper": (
        """<div class="sidebar-left"><article class="comments-open"><div class="post-header">
        <h1><a href="/">Flood</a></h1>Monday</div><p>So.<div class=ad>Buy</div><p>No.
        <div class=ad>Buy</div></article></div>
        <main><article><h3>Drought</h3><p>Read on.</p></article></main>""",
        ["Flood", "So.", "No."],
    ),
    "wrappers named after what else they hold": (
        f"""<a href="#a">Skip</a><form><div class="content-sidebar-wrap">
        <div class="comments-open"><h1>Flood</h1><p>{ARTICLE_TEXT}</p></div>
        <div class="sidebar"><p>{ASIDE_TEXT}</p></div></div></form>""",
        ["Flood", ARTICLE_TEXT],
    ),
    "a titled frame with more prose than the article": (
        f"<div><h1>Flood</h1><p>{ARTICLE_TEXT}</div><div class=modal><h1>Join</h1><p>{ASIDE_TEXT * 3}</div>",
        ["Flood", ARTICLE_TEXT],
    ),
    "nothing but a titled sidebar": (
        f"<aside class=sidebar><h1>Join</h1><p>{ARTICLE_TEXT}</aside>",
        [],
    ),
    "nothing but a wordy header": (
        f"<div class=header><h1>Site</h1><p>{ASIDE_TEXT[:120]}</div>",
        [],
    ),
    "headings in headers and with anchors": (
        f"""<header><h1>Site</h1></header><article><header><h2>Flood</h2></header><p>{ARTICLE_TEXT}
        <h3 id="related-work" class="section-header">Related work</h3><p>{ARTICLE_TEXT}</article>""",
        ["Flood", ARTICLE_TEXT, "Related work", ARTICLE_TEXT],
    ),
    "a title above the marked article": (
        f'<div><h1>Flood</h1><div class="entry-content"><p>{ARTICLE_TEXT}</div></div>',
        ["Flood", ARTICLE_TEXT],
    ),
    "names in one word and labels": (
        f"""<main><h1>Flood</h1><div class=adbox><p>{ASIDE_TEXT}</div><p class=lead>{ARTICLE_TEXT}
        <section aria-label="Social impact"><p>{ARTICLE_TEXT}</section><ol class=commentlist><li>{ASIDE_TEXT}
        </ol><div aria-label=Advertisement>{ASIDE_TEXT}</div><div id=sitefooter>{ASIDE_TEXT}</div></main>""",
        ["Flood", ARTICLE_TEXT, ARTICLE_TEXT],
    ),
    "a table and a list amid unmarked prose": (
        f"""<div><p>{ARTICLE_TEXT}<table><tr><th>Day<th>Level<tr><td>1<td>4 m</table>
        <ul><li>ropes<li>oars</ul><ul>{LINKS}</ul><p>{ARTICLE_TEXT}</div>""",
        [ARTICLE_TEXT, "Day", "Level", "1", "4 m", "ropes", "oars", ARTICLE_TEXT],
    ),
    "an unnamed thread longer than the article": (
        f"""<div><h1>Flood</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div>
        <div>{f"<div><b>Reader</b><p>{ASIDE_TEXT}</p><a href=/r>Answer</a></div>" * 5}</div>""",
        ["Flood", ARTICLE_TEXT, ARTICLE_TEXT],
    ),
    "a reference beyond all characters": (f"<article>a&#{'9' * 5000};", ["a\ufffd"]),
    "broken off": (
        f'</div></b><article><p>{ARTICLE_TEXT}<p>And th<a href="/x',
        [ARTICLE_TEXT, "And th"],
    ),
    "only a menu": (f"<ul>{LINKS}</ul>", []),
}


@settings(deadline=None, max_examples=300)
@given(st.data())
def test_min_cut_minimizes_labelling_cost(data):
    log_odds = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    pairs = st.sampled_from(list(itertools.combinations(range(len(log_odds)), 2)))
    edges = [
        (*pair, weight)
        for pair, weight in data.draw(st.lists(st.tuples(pairs, st.integers(0, 6))))
    ]

    def cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(log_odds, labels) if label != (score > 0)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    labellings = itertools.product([False, True], repeat=len(log_odds))
    assert cost(find_min_cut_source_side(log_odds, edges)) == min(map(cost, labellings))


@pytest.mark.parametrize("fitted", [False, True])
def test_extracts_articles_from_varied_page_layouts(spark, medium_data, fitted):
    pages = table(
        spark, [(0, name, page) for name, (page, _) in CASES.items()], PAGES_SCHEMA
    )
    samples = read_table(spark, medium_data, "pages")
    weights = fit_block_classifier(samples) if fitted else PRIOR_WEIGHTS
    actual = {row.url: row.text for row in extract_main_text(pages, weights).collect()}
    assert actual == {name: "\n\n".join(blocks) for name, (_, blocks) in CASES.items()}


def test_edge_case_rows(spark):
    long_page = "<article>" + "<div>" * 20_000 + f"<p>{ARTICLE_TEXT}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<p>{ARTICLE_TEXT}"),
        (None, "u", f"<p>{ARTICLE_TEXT}"),
    ]
    pages = table(
        spark, [*rows, (3, "u", long_page)], PAGES_SCHEMA, ["text", "shape", "content"]
    )
    actual = (
        extract_main_text(pages, fit_block_classifier(pages)).drop("declared").collect()
    )
    expected = [(1, None, ""), (2, "u", ""), *[(None, "u", ARTICLE_TEXT)] * 2]
    expected.append((3, "u", "\n\n".join([ARTICLE_TEXT] * 20_000)))
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_invalid_utf8_bytes_are_replaced(spark):
    pages = table(
        spark, [(1, "u", b"<article>Caf\xe9")], "page_id long, url string, html binary"
    )
    assert extract_main_text(pages).first().text == "Caf\ufffd"


def test_empty_table(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert np.array_equal(fit_block_classifier(pages), PRIOR_WEIGHTS)
    assert extract_main_text(pages).count() == 0


def test_extracts_articles_from_sample_pages(spark, medium_data):
    actual = collect_by_key(page_main_texts(spark, medium_data), "page_id")
    for page in read_table(spark, medium_data, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        assert tuple(actual[page.page_id]) == (page.page_id, page.url, text, len(text))
