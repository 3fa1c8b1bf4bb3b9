"""Main text of web pages by wrapper induction.

Pages of one host share templates.  One page of every layout stands for it; the trees of all its
pages are aligned with that one by simple tree matching: of the ways to pair nodes in order, with
their parents paired too, the one that pairs most.  Text that nearly all pages have at the same
node belongs to the template; the other nodes are slots, and their text is the page's content.

Elements made for something else than content, such as menus and forms, are left out everywhere.
So are elements whose class or id consists of nothing but words for such things, unless the
page's article or headline is inside.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

#: A node is template when this many different pages, and this share of all of a layout, have its text.
MIN_AGREEING, AGREEING_SHARE = 4, 0.9
#: Stands for all layouts of a host.
_ALL = 0
#: Elements nested deeper than this count as siblings at this depth.
_MAX_DEPTH = 64

_NAME = re.compile(r"<(/?)([a-z][a-z0-9:-]*)", re.I)
_REST = re.compile(r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>")
_SKIPPED = frozenset("script style noscript template textarea title svg iframe object select".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = frozenset("p li dt dd option".split())
_BOILERPLATE = frozenset("nav footer aside button dialog menu head audio video canvas fieldset".split())
_HEADINGS = frozenset("article main h1".split())
_CONTAINERS = frozenset("html body div section article main".split())

# Words that name something beside the content, and words that such names add to them.
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright disqus"
    " footer header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promotion related replies respond search share sharing"
    " sidebar social sponsor sponsored subscribe subscription".split()
)
_PLAIN_WORDS = frozenset(
    "and area articles bar block bottom box button buttons container form global inner item items left links list main outer page policy post posts primary reader readers"
    " right secondary section site slot stories thread top unit user users widget wrap wrapper".split()
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)


class Block(NamedTuple):
    """A text and the elements around it: their tags, numbers within the page, and names."""

    tags: tuple[str, ...]
    numbers: tuple[int, ...]
    names: tuple[str, ...]
    text: str


def tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """The page's parts in order: (``text``, text, ""), (``open``, tag, attributes) and (``close``, tag, "").

    Reads forward only.  A tag ends at the first ``>`` outside of quotes; once quotes turn out not to
    be closed, they no longer count.  Without another ``>`` the rest is text.
    """
    at, quotes = 0, True
    while (begin := html.find("<", at)) >= 0:
        if begin > at:
            yield "text", html[at:begin], ""
        found = _NAME.match(html, begin)
        if found is None:
            if html.startswith("<!--", begin):
                end = html.find("-->", begin + 4) + 3
                at = end if end > 2 else len(html)
            elif html[begin + 1 : begin + 2] in ("!", "?", "/"):
                end = html.find(">", begin) + 1
                at = end or len(html)
            else:
                yield "text", "<", ""
                at = begin + 1
            continue
        rest = _REST.match(html, found.end()) if quotes else None
        quotes = rest is not None
        at = rest.end() if rest else html.find(">", found.end()) + 1
        if at == 0:
            yield "text", html[begin:], ""
            return
        tag = found[2].lower()
        if found[1]:
            yield "close", tag, ""
        elif tag in _SKIPPED:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            yield "open", tag, html[found.end() : at - 1]
    yield "text", html[at:], ""


def beside_content(names: str) -> bool:
    """Whether one of an element's names consists of words for boilerplate only, as ``site-footer`` does and ``with-sidebar`` does not."""
    for name in names.split():
        words = {w.lower() for w in _WORD.findall(name)}
        if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLAIN_WORDS:
            return True
    return False


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, without boilerplate elements.

    A block ends where a block element begins or ends.  Inline marks do not part words, a line
    break does.  Missing end tags are made up for by the end of an outer element.
    """
    out: list[tuple[Block, int]] = []
    path: list[tuple[str, int, str]] = []
    opened: Counter[str] = Counter()
    dropped: list[bool] = [False]
    #: For each open element, the number of the outermost one around it that is named as boilerplate.
    marks: list[int] = [0]
    words: list[str] = []
    kept_marks: set[int] = set()
    number = 0

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            out.append((Block(*(tuple(part) for part in zip(*path[:_MAX_DEPTH])), text) if path else Block((), (), (), text), marks[-1]))
        words.clear()

    def pop() -> str:
        dropped.pop()
        marks.pop()
        tag = path.pop()[0]
        opened[tag] -= 1
        return tag

    for kind, value, attributes in tokens(html):
        if kind == "text":
            if not dropped[-1]:
                words.append(value)
            continue
        if value in _INLINE:
            continue
        if value == "br":
            words.append(" ")
            continue
        close()
        if kind == "close":
            while opened[value] and pop() != value:
                pass
        elif value not in _VOID and not attributes.endswith("/"):
            if path and path[-1][0] in _CLOSED_BY_NEXT and path[-1][0] in (value, "p"):
                pop()
            number += 1
            names = " ".join(n for found in _NAMED.findall(attributes) for n in found if n) if attributes else ""
            inside = opened["article"] or opened["main"]
            aside = value == "form" or bool(names and value not in ("html", "body") and beside_content(names))
            if value in _HEADINGS:
                kept_marks.add(marks[-1])
            dropped.append(dropped[-1] or value in _BOILERPLATE or (value == "header" and not inside) or bool(attributes and _HIDDEN.search(attributes)))
            marks.append(marks[-1] or (number if aside and value not in _HEADINGS else 0))
            path.append((value, number, names))
            opened[value] += 1
    close()
    return [block for block, mark in out if not mark or mark in kept_marks]


def layout_of(found: list[Block]) -> int:
    """The layout of a page with these blocks, as a hash.

    Pages have one layout when the innermost container with most of their text has the same
    labels around it; numbers in classes and ids do not count.
    """
    sizes: Counter[tuple[int, ...]] = Counter()
    held: dict[tuple[int, ...], str] = {}
    for block in found:
        for depth in range(1, len(block.tags) + 1):
            if block.tags[depth - 1] in _CONTAINERS:
                key = block.numbers[:depth]
                sizes[key] += len(block.text)
                if key not in held:
                    held[key] = "/".join(f"{tag}.{'.'.join(names.split())}" for tag, names in zip(block.tags[:depth], block.names))
    total = sum(len(block.text) for block in found)
    most = max((key for key, size in sizes.items() if 2 * size > total), key=len, default=None)
    return _hash(re.sub(r"\d+", "0", held.get(most, "")))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def outline(found: list[Block]) -> list[list]:
    """The page's tree as one entry per block: the tags around it, their numbers, and a hash of both tags and text."""
    return [["/".join(b.tags), b.numbers, _hash("/".join(b.tags) + "\n" + b.text)] for b in found]


def _tree(entries: list[list], wanted: set[int]) -> list:
    """Nested (tag, hash, place, children) of the entries whose hash is ``wanted``; blocks have a hash and a place, elements children."""
    top: list = []
    path: list[tuple[int, list]] = [(0, top)]
    for place, (tags, numbers, key) in enumerate(entries):
        if key not in wanted:
            continue
        depth = 0
        while depth < min(len(numbers), len(path) - 1) and path[depth + 1][0] == numbers[depth]:
            depth += 1
        del path[depth + 1 :]
        for tag, number in zip(tags.split("/")[depth:] if numbers else [], numbers[depth:]):
            children: list = []
            path[-1][1].append((tag, None, -1, children))
            path.append((number, children))
        path[-1][1].append(("", key, place, []))
    return top


def match_trees(a: list[list], b: list[list]) -> list[tuple[int, int]]:
    """The blocks that two outlines share at the same node, as pairs of places.

    Blocks whose text the other page lacks cannot be paired, so they are left out of the trees first;
    what remains is about the size of the template.
    """
    both = {entry[2] for entry in a} & {entry[2] for entry in b}
    return _match(_tree(a, both), _tree(b, both)) if both else []


def _match(a: list, b: list) -> list[tuple[int, int]]:
    """Simple tree matching of two lists of nodes: the pairs of blocks of the best order-preserving pairing."""
    start = []
    while a and b and a[0][1] is not None and a[0][1] == b[0][1]:
        start.append((a[0][2], b[0][2]))
        a, b = a[1:], b[1:]
    end = []
    while a and b and a[-1][1] is not None and a[-1][1] == b[-1][1]:
        end.append((a[-1][2], b[-1][2]))
        a, b = a[:-1], b[:-1]
    inner: dict[tuple[int, int], list[tuple[int, int]]] = {}
    weights = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, (tag, key, place, children) in enumerate(a):
        for j, (other, other_key, other_place, other_children) in enumerate(b):
            if tag == other and key == other_key:
                inner[i, j] = [(place, other_place)] if key is not None else _match(children, other_children)
            weights[i + 1][j + 1] = max(weights[i][j + 1], weights[i + 1][j], weights[i][j] + len(inner.get((i, j), ())))
    middle, i, j = [], len(a), len(b)
    while i and j:
        if weights[i][j] == weights[i - 1][j]:
            i -= 1
        elif weights[i][j] == weights[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            middle += inner[i, j]
    return start + middle + end


def main_text(html: str, wrapper: dict[str, list[list]] | None) -> str:
    """The blocks that are not template, joined by empty lines.

    Where too few pages have the page's layout to tell, the content is what the page marks
    as article or main, else its whole body.
    """
    found, wrapper = blocks(html), wrapper or {}
    layout = str(layout_of(found)) if wrapper else ""
    template: set[int] = set()
    if wrapper:
        own = outline(found)
        for name in (str(_ALL), layout):
            template.update(place for place, _ in match_trees(own, wrapper.get(name, [])))
    marked = ["article" in block.tags or "main" in block.tags for block in found]
    everything = layout in wrapper or not any(marked)
    return "\n\n".join(block.text for place, (block, inside) in enumerate(zip(found, marked)) if (everything or inside) and place not in template)


def host(url: Column | str) -> Column:
    """The lower-case host of a URL, null if there is none."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` from all ``pages`` (``host``, ``url``, ``html``): the template of each layout, as JSON.

    Copies of a page, and pages with one URL, count once: they agree in their content too.  The page
    that stands for a layout is a rather short one: a fourth of the layout's pages are shorter.
    """

    def outlines(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [blocks(html) for html in frame["html"]]
            yield pd.DataFrame({"host": frame["host"], "url": frame["url"], "layout": [layout_of(b) for b in found], "n": [len(b) for b in found], "tree": [json.dumps(outline(b)) for b in found]})

    @F.pandas_udf("array<int>")
    def agreeing(tree: pd.Series, example: pd.Series) -> pd.Series:
        parsed = {e: json.loads(e) for e in example.unique()}
        return pd.Series([[place for _, place in match_trees(json.loads(t), parsed[e])] for t, e in zip(tree, example)], dtype=object)

    @F.pandas_udf("string")
    def template(example: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([json.dumps([entry for place, entry in enumerate(json.loads(e)) if place in set(p)]) for e, p in zip(example, places)], dtype=object)

    usable = pages.filter(F.col("host").isNotNull() & (F.octet_length("html") > 0))
    outlined = usable.select("host", F.xxhash64(F.substring_index("url", "#", 1)).alias("url"), "html").mapInPandas(outlines, "host string, url long, layout long, n int, tree string")
    single = outlined.groupBy("host", "url").agg(F.min(F.struct("layout", "n", "tree")).alias("page")).select("host", "page.*").distinct()
    each = stored(single, "page-trees").select("host", F.explode(F.array("layout", F.lit(_ALL).cast("long"))).alias("layout"), "n", "tree")
    sizes = each.groupBy("host", "layout").agg(F.count("*").alias("total"), F.percentile_approx("n", 0.25).alias("short")).filter(F.col("total") >= MIN_AGREEING)
    sizes = stored(sizes, "layout-sizes")  # small, so pages are joined with it where they are, whatever a host's share
    long_enough = each.join(sizes, ["host", "layout"]).filter(F.col("n") >= F.col("short"))
    examples = stored(long_enough.groupBy("host", "layout").agg(F.first("total").alias("total"), F.min(F.struct("n", "tree"))["tree"].alias("example")), "layout-examples")
    agreed = each.join(examples, ["host", "layout"]).select("host", "layout", F.explode(agreeing("tree", "example")).alias("place"))
    common = agreed.groupBy("host", "layout", "place").agg(F.count("*").alias("n"))
    places = common.join(examples.select("host", "layout", "total"), ["host", "layout"]).filter((F.col("n") >= AGREEING_SHARE * F.col("total")) & (F.col("n") >= MIN_AGREEING))
    constant = places.groupBy("host", "layout").agg(F.collect_list("place").alias("places"))
    layouts = examples.join(constant, ["host", "layout"], "left").select("host", F.col("layout").cast("string"), template("example", F.coalesce("places", F.array().cast("array<int>"))).alias("entries"))
    entry = F.concat(F.lit('"'), "layout", F.lit('": '), "entries")
    return layouts.groupBy("host").agg(F.concat(F.lit("{"), F.concat_ws(", ", F.collect_list(entry)), F.lit("}")).alias("wrapper"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages`` (``url``, ``html``); a null page has an empty text."""
    rows = pages.select("page_id", "url", "html", host("url").alias("host"))
    wrappers = stored(learn_wrappers(rows), "wrappers")

    @F.pandas_udf("string")
    def text(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        parsed = {w: json.loads(w) if w else None for w in wrapper.unique()}
        return pd.Series([main_text(h, parsed[w]) for h, w in zip(html, wrapper)], dtype=object)

    return rows.join(wrappers, "host", "left").select("page_id", "url", text(F.coalesce("html", F.lit("")), "wrapper").alias("text"))
