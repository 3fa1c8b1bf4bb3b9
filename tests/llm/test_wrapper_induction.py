"""Reading of web pages and alignment of their trees, on made-up pages."""

from __future__ import annotations

import random
import time
from functools import lru_cache

import pytest

from sluice.llm import wrappers
from sluice.llm.wrappers import blocks


def _texts(html):
    return [block.text for block in blocks(html)]


def test_class_names_only_support():
    page = """<body class="home no-sidebar"><div class="content with-sidebar"><div class="post-header"><h1>Head</h1></div><p class="share-price">Up 3%</p>
    <section id="related-work"><p>Earlier studies</p></section><div class="site-footer">Imprint</div><div id="readerComments"><p>First!</p></div>
    <div class="ad">Buy</div></div><div class="sidebar"><h2>More</h2></div></body>"""
    assert _texts(page) == ["Head", "Up 3%", "Earlier studies"]
    assert _texts("<form class=main><h1>Asked in a form page</h1><p>text</p></form><form>Search</form>") == ["Asked in a form page", "text"]


@pytest.mark.parametrize("part", ["<a ", "<div ", '<a "', "<b title='", "</x", "<!--", "<", "<script>", "<div>", "<p></div>", "<div><p>x"])
def test_malformed_pages_are_read_in_linear_time(part):
    text = "begin " + part * (1_000_000 // len(part))
    start = time.process_time()
    found = blocks(text)
    assert time.process_time() - start < 12 and found[0].text.startswith("begin")


def test_text_of_malformed_pages():
    assert _texts("<p>a < b and c <d") == ["a < b and c <d"]
    assert _texts('<p title="x>y">a</p><p title="x>b</p><i>c</i>') == ["a", "b", "c"]
    assert _texts("") == _texts("<p> </p>") == [] and _texts("&lt;p&gt; &amp;amp;") == ["<p> &amp;"]


def _random_tree(pick, depth=0):
    if depth == 3 or pick.random() < 0.4:
        return pick.choice("abcde")
    return (pick.choice(["div", "ul"]), tuple(_random_tree(pick, depth + 1) for _ in range(pick.randint(0, 4))))


def _html(tree):
    return f"<p>{tree}</p>" if isinstance(tree, str) else f"<{tree[0]}>{''.join(map(_html, tree[1]))}</{tree[0]}>"


@lru_cache(None)
def _best(a, b):
    """How many equal texts two lists of nodes share at most, pairing nodes in order and parents with parents."""
    if not a or not b:
        return 0
    if isinstance(a[0], str) or isinstance(b[0], str):
        first = int(a[0] == b[0])
    else:
        first = _best(a[0][1], b[0][1]) if a[0][0] == b[0][0] else 0
    return max(_best(a[1:], b), _best(a, b[1:]), first + _best(a[1:], b[1:]))


def test_matching_is_as_good_as_trying_all_pairings():
    pick = random.Random(9)
    for _ in range(400):
        a, b = (tuple(_random_tree(pick) for _ in range(4)) for _ in range(2))
        one, two = (wrappers.outline(blocks("".join(map(_html, tree)))) for tree in (a, b))
        pairs = wrappers.match_trees(one, two)
        assert len(pairs) == _best(a, b)
        places = [j for _, j in sorted(pairs)]
        assert places == sorted(set(places)) and len({i for i, _ in pairs}) == len(pairs)
        assert all(one[i][2] == two[j][2] for i, j in pairs)


def test_varying_menu_text_and_repeated_notice(spark):
    """A notice at one place on all pages goes, the same words elsewhere stay, whatever the lengths of the pages."""
    def page(i):
        rows = "".join(f"<p>line {i}.{n}</p>" for n in range(i % 7 + 1))
        quote = "<blockquote>We use cookies</blockquote>" if i == 3 else ""
        return f"<body><div class=x{i}><div>We use cookies</div><div class=story><h2>Story {i}</h2>{quote}{rows}</div><div>All rights reserved</div></div></body>"

    pages = spark.createDataFrame([(i, f"http://h.example/{i}", page(i)) for i in range(30)], "page_id long, url string, html string")
    found = {r.page_id: r.text.split("\n\n") for r in wrappers.extract_text(pages).collect()}
    assert found == {i: [f"Story {i}", *(["We use cookies"] if i == 3 else []), *(f"line {i}.{n}" for n in range(i % 7 + 1))] for i in range(30)}
