"""Page extraction: the cut is minimal, and pages of several makes lose nothing but boilerplate."""

import itertools
import random
import time

import numpy as np
import pytest

from reelclean.llm.page_blocks import blocks_of
from reelclean.llm.page_text import BlockScorer, content_side, element_says, extract_text, teach

# Made-up pages.
PLAIN = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav>"
    "<div class='ad'>Buy this now.</div><article><h1>Fish &amp; chips</h1><p><b>First  part<br>goes on.<p>Second.</p>"
    "</article><footer>&copy; somebody</footer>"
)
NESTED = """<body class="has-sidebar"><header><div>Site</div></header><div id="cookie-notice">We use cookies.</div>
<div><div class="post"><h2>A title</h2><p>A first paragraph, long enough to be seen as one.</p><p>Short.</p>
<div class="advertisement">Buy it, it is very good for you.</div><p>Another &eacute; paragraph with <a href=x>a link</a> and much more text after it, as is usual.
<ul><li>One item of a list.</li></ul></div></div><section id="comments"><article><p>I like this very much.</p></article>
</section><aside><p>Read this as well: more stories.</p></aside><form><label>Name</label><button>Send</button></form>"""


def test_cut_is_minimal():
    draw = random.Random(4)
    for _ in range(200):
        nodes = draw.randint(1, 7)
        odds = [draw.uniform(-2, 2) for _ in range(nodes)]
        links = [(a, b, draw.random()) for a, b in itertools.combinations(range(nodes), 2) if draw.random() < 0.5]

        def cost(side):
            apart = sum(capacity for a, b, capacity in links if side[a] != side[b])
            return apart + sum(max(o, 0) if not kept else max(-o, 0) for o, kept in zip(odds, side))

        best = min(map(cost, itertools.product([False, True], repeat=nodes)))
        assert np.isclose(cost(content_side(odds, links)), best)


def test_pages(spark):
    rows = [(at, PLAIN, "x") for at in range(30)] + [(100, NESTED, "x"), (101, None, "x"), (102, "", "x"), (102, "", "x"),
            (103, "just text &amp more", "x"), (None, "<p>a</p>" * 20_000, "x"), (104, "<!-- open <p>gone", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = extract_text(pages).toPandas().set_index("page_id").text
    assert got[0] == "Fish & chips\nFirst part goes on.\nSecond."
    assert got[100] == (
        "A title\nA first paragraph, long enough to be seen as one.\nShort.\n"
        "Another é paragraph with a link and much more text after it, as is usual.\nOne item of a list."
    )
    assert got[101] == got[104] == "" and got[102].tolist() == ["", ""]
    assert len(got) == len(rows)
    assert extract_text(pages.limit(0)).count() == 0


def test_text_without_markup_is_content(spark):
    page = spark.createDataFrame([(1, "just text &amp more")], "page_id long, html string")
    assert extract_text(page).first()["text"] == "just text & more"


def test_unclosed_elements_keep_their_text():
    assert [block.text for block in blocks_of("<ul><li>a<li>b</ul><td>c<p>d", element_says)] == ["a", "b", "c", "d"]


LONG = "This is a paragraph that goes on for quite a while, as articles do."


@pytest.mark.parametrize(("html", "text"), [
    (f"<img alt=it's><p>{LONG}</p><p>It's another one.</p>", f"{LONG}\nIt's another one."),
    (f'<p class="a"">{LONG}</p>', LONG),
    (f'<svg class="i"/><p>{LONG}</p><svg><text>drawn</text></svg>', LONG),
    (f'<div class="social-history"><p>{LONG}</p><p>Short.</p></div>', f"{LONG}\nShort."),
    (f'<article><p>{LONG}</p><div class="market-share"><p>{LONG}</p></div></article>', f"{LONG}\n{LONG}"),
    (f'<article><p>{LONG}</p><div class="share-buttons">Share this</div></article>', LONG),
    (f'<a title="1 > 0" href=x>Go</a><p>{LONG} 1 < 2 &lt; 3</p></ no tag><p data-a=\'"\' hidden>gone</p>', f"{LONG} 1 < 2 < 3"),
])
def test_faulty_and_misleading_markup(html, text):
    assert BlockScorer().main_text(html) == text


@pytest.mark.parametrize("piece", ["<a ", "<div>", "</p>", "<svg ", "<p class='", "<!--", "<script", "<title></titl", "<", "&amp"])
def test_a_megabyte_of_open_markup_is_read_once(piece):
    start = time.process_time()
    BlockScorer().main_text("<p>Hello there</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def without_cut(blocks):
    return [BlockScorer().odds(block) > 0 for block in blocks]


def test_cut_finds_boilerplate_that_nothing_marks():
    links = "".join(f"<div><a href=/{name}>{name} and more</a></div>" for name in ("News", "Shops", "Travel"))
    page = f"<div><p>{LONG}</p><p>{LONG}</p></div><div>{links}<div>Follow us</div>{links}</div>"
    blocks = blocks_of(page, element_says)
    assert [b.text for b, keep in zip(blocks, without_cut(blocks)) if keep] == [LONG, LONG, "Follow us"]
    assert BlockScorer().main_text(page) == f"{LONG}\n{LONG}"


def test_class_names_of_a_site_are_learnt(spark):
    # Made-up pages with a box of links that no usual name marks.
    box = "<div class=x7><div class=x7><a href=/>More of this</a></div><div class=x7>{}</div></div>"
    page = f"<div class=q1><p>{LONG}</p><p>{LONG}</p></div>" + box
    scorer = teach(spark.createDataFrame([(page.format("<a href=/>Go on</a>"),)] * 90, "html string"))
    assert scorer.learnt[".x7"] < 0 < scorer.learnt[".q1"]
    new = page.format("Our new number is out now, have a look at it today")
    assert BlockScorer().main_text(new) != f"{LONG}\n{LONG}" == scorer.main_text(new)
