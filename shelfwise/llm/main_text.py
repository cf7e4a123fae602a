"""The main text of web pages, by the distribution of text over lines.

Markup is stripped so that each block of the page is a line. Lines of menus,
adverts, forms, comments and the like, and lines that are nothing but links,
count as empty. Text lengths are summed over a sliding window of lines: where
the sum surges from zero a stretch of text begins, where it dives back to zero
it ends. The stretch with the most text is the article, kept line by line.
Parts left out from the midst of a container's text don't end a stretch.

The same search runs inside <article> and <main>, where it takes lists of links
off; the other stretches there belong together, and their length counts several
times, so that a teaser in an <article> doesn't stand for the story.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Lines in the sliding window; so many empty ones in a row end a stretch.
WINDOW = 3
#: How many times the length of an <article> or <main> counts.
ARTICLE_WEIGHT = 3
_RAW = "script style noscript template textarea svg iframe title head object canvas select datalist".split()
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*(?:>|\Z)"
    r"|<svg\b[^>]*/>"
    rf"|<({'|'.join(x for x in _RAW if x != 'head')})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|</?[a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start another one's end: (ended, not beyond these).
_CELLS = ("table", "td", "th", "caption", "button")
_ENDS = dict.fromkeys(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split(),
    [(("p",), _CELLS)])
_ENDS |= {"li": [(("li",), ("ul", "ol", "menu", "dir", *_CELLS)), *_ENDS["li"]]}
_ENDS |= dict.fromkeys(("dt", "dd"), [(("dt", "dd"), ("dl", *_CELLS)), *_ENDS["dt"]])
_ENDS |= {"td": [(("td", "th"), ("table",))], "th": [(("td", "th"), ("table",))], "tr": [(("tr",), ("table",))]}
_ENDS |= dict.fromkeys(("thead", "tbody", "tfoot"), [(("thead", "tbody", "tfoot"), ("table",))])
_TABLE = frozenset("table thead tbody tfoot tr td th caption".split())
_ASIDE = frozenset("nav footer aside menu dialog button".split())
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words in a class, id or role that mark parts beside the article, however long they are.
_ANSWERS = frozenset(
    "comment comments consent cookie cookies disqus login newsletter popup replies responses signup subscribe "
    "subscription".split())
#: Words that mark such parts, but also stand at wrappers of the whole page.
_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo footer "
    "menu modal nav navbar navigation notice notices pagination pager promo promotion related search share sharing "
    "sidebar social sponsor sponsored toolbar widget widgets".split())
#: Those that are as well the topic of a <section> of an article, unless it is mostly links.
_TOPICS = frozenset("related search social".split())
_DIGITS = re.compile(r"\d+")
_HEADS = frozenset("header masthead topbar".split())
#: What follows these in a name tells of the element's surroundings or topic, as in has-sidebar.
_ABOUT = frozenset("has with without no not tag category".split())
#: Characters that a wrapper without a main heading holds at least; labels of a lone form are shorter.
_WRAPPED = 80


def _names(attributes: str) -> set[str]:
    found: set[str] = set()
    for m in _NAMED.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            for word in re.split(r"[^a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower()):
                if word in _ABOUT:
                    break
                found.add(word)
    return found


#: Elements that are text of the container around them.
_FLOW = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure".split())


class Block(NamedTuple):
    """An element that isn't inline; ``kind`` is its tag without digits, so that numbered pieces are alike."""

    name: str
    kind: str
    depth: int
    around: Block | None


class Line(NamedTuple):
    """Text of ``block``, the length that counts, and the number of the outermost <article> or <main> around, or 0.

    ``linked`` counts its characters in links, white space aside.
    """

    text: str
    length: int
    article: int
    block: Block | None
    linked: int


class Part(NamedTuple):
    """Lines of an element that seems to stand beside the article.

    ``sure`` if its length can't tell otherwise; ``topic`` if it may be a section of the article by that name.
    """

    start: int
    stop: int
    sure: bool
    topic: bool


def _read(page: str) -> tuple[list[Line], list[Part], list[int]]:
    """(lines, parts beside the article in order of their start, lines at which a main heading or <main> starts)."""
    lines: list[Line] = []
    parts: list[Part] = []
    heads: list[int] = []
    text: list[str] = []
    linked, in_link, articles, article = 0, 0, 0, 0
    # Open elements as (name, its block or None, number of its part or -1), and where each name and each block is.
    stack: list[tuple[str, Block | None, int]] = []
    places: defaultdict[str, list[int]] = defaultdict(lambda: [-1])
    blocks = [-1]

    def end_line() -> None:
        nonlocal linked
        line = " ".join("".join(text).split())
        if line:
            own = stack[blocks[-1]][1] if stack and blocks[-1] >= 0 else None
            # A linked heading or paragraph of an article is text of it.
            only_links = linked >= len(line.replace(" ", "")) and not (articles and own and own.name in _FLOW)
            lines.append(Line(line, 0 if only_links else len(line), article if articles else 0, own, linked))
        text.clear()
        linked = 0

    def close(place: int) -> None:
        nonlocal articles
        while len(stack) > place:
            name, block, part = stack.pop()
            places[name].pop()
            if block:
                blocks.pop()
            if part >= 0:
                parts[part] = parts[part]._replace(stop=len(lines))
            articles -= name in ("article", "main")

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            part = html.unescape(page[at:m.start()])
            text.append(part)
            linked += len("".join(part.split())) if in_link else 0
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
            continue
        if name not in _INLINE:
            end_line()
        if m[2]:
            in_link -= name == "a" and in_link > 0
            place = places[name][-1]
            if place < 0:
                continue
            if name in _INLINE:
                beyond = blocks[-1]
            elif name in _TABLE or place == len(stack) - 1:
                beyond = -1
            else:
                beyond = max([places[x][-1] for x in _CELLS])
            if place >= beyond:
                if stack[place][1]:
                    end_line()
                close(place)
            continue
        for ended, within in _ENDS.get(name, ()):
            place = max([places[x][-1] for x in ended])
            if place >= 0 and place > max([places[x][-1] for x in within]):
                close(place)
        if name in _VOID:
            continue
        names = _names(m[4]) if m[4] else set()
        sure = name in _ASIDE or bool(names & _ANSWERS)
        beside = name not in ("html", "body") and (
            sure or name in ("form", "fieldset") or bool(names & _BESIDE)
            or not articles and (name == "header" or bool(names & _HEADS)))
        if beside:
            end_line()
            topic = name == "section" and articles > 0 and not sure and names & _BESIDE <= _TOPICS
            parts.append(Part(len(lines), -1, sure, topic))
        if name in ("h1", "main"):
            heads.append(len(lines))
        if name in ("article", "main"):
            article += not articles
            articles += 1
        in_link += name == "a"
        block = None
        places[name].append(len(stack))
        if beside or name not in _INLINE:
            around = stack[blocks[-1]][1] if blocks[-1] >= 0 else None
            block = Block(name, name + _DIGITS.sub("", m[4]) if m[4] else name, around.depth + 1 if around else 0, around)
            blocks.append(len(stack))
        stack.append((name, block, len(parts) - 1 if beside else -1))
    text.append(html.unescape(page[at:]))
    end_line()
    close(0)
    return lines, parts, heads


def _beside(lines: list[Line], parts: list[Part], heads: list[int]) -> np.ndarray:
    """Whether each line lies in a part beside the article; wrappers that hold most of the text are none."""
    out = np.zeros(len(lines), bool)
    headed = [bisect_left(heads, p.start) < bisect_left(heads, p.stop) for p in parts]
    done = 0
    unsure = []
    for part, head in zip(parts, headed):
        if part.start >= done and part.sure and not head:
            out[part.start:part.stop] = True
            done = part.stop
        elif part.start >= done:
            own = lines[part.start:part.stop]
            if not part.topic or 2 * sum(n.linked for n in own) > sum(n.length for n in own):
                unsure.append((part, head))
    sums = np.concatenate(([0], np.cumsum(np.where(out, 0, [n.length for n in lines]))))
    done = 0
    for part, head in unsure:
        own = sums[part.stop] - sums[part.start]
        others = sums[-1] - own
        if part.start >= done and not (own > others if head else own > max(3 * others, _WRAPPED)):
            out[part.start:part.stop] = True
            done = part.stop
    return out


def _goes_on(before: Block | None, after: Block | None) -> bool:
    """Whether lines of these blocks are text of one container, whatever stands between them."""
    one, two = before, after
    below_one = below_two = None
    while one is not two:
        if two is None or one is not None and one.depth >= two.depth:
            below_one, one = one, one.around
        else:
            below_two, two = two, two.around
    if below_one and below_two and below_one.kind == below_two.kind:
        return True
    # Lines of the container itself, or of blocks in it that hold nothing but text.
    flows = [below is None or below.name in _FLOW for below in (below_one, below_two)]
    plain = [flow or below is own for flow, below, own in zip(flows, (below_one, below_two), (before, after))]
    return all(plain) or any(flows) and one is not None and one.name not in ("html", "body")


def page_lines(page: str) -> tuple[list[tuple[str, int]], dict[int, list[Line]]]:
    """(lines outside <article> and <main>, lines of each outermost one of these).

    A line outside is the text of a block and the length that counts.

    A gap of empty lines stands for parts beside the article, unless text of
    the same container goes on after them. Lists of links between such text
    are left out, unless they stand between paragraphs.
    """
    lines, parts, heads = _read(page)
    found: list[tuple[str, int]] = []
    articles: defaultdict[int, list[Line]] = defaultdict(list)
    last: Line | None = None
    links: list[Line] = []
    gap = False
    for line, beside in zip(lines, _beside(lines, parts, heads).tolist()):
        if beside:
            gap = True
        elif line.article:
            articles[line.article].append(line)
        elif not line.length:
            links.append(line)
        else:
            if last and (gap or links) and _goes_on(last.block, line.block):
                if len(links) < WINDOW or _in_flow(last, line):
                    found += [(n.text, len(n.text)) for n in links]
            else:
                found += [(n.text, 0) for n in links] + [("", 0)] * (WINDOW * gap)
            found.append(line[:2])
            last, links, gap = line, [], False
    return found, articles


def _in_flow(before: Line, after: Line) -> bool:
    """Whether what stands between these lines stands between paragraphs."""
    return all(n.block and n.block.name in _FLOW for n in (before, after))


def _stretches(lengths: np.ndarray) -> np.ndarray:
    """(first line, line after the last) of each stretch of text."""
    if not len(lengths):
        return np.empty((0, 2), int)
    ahead = np.convolve(lengths, np.ones(WINDOW, int))[WINDOW - 1:]
    behind = np.convolve(lengths, np.ones(WINDOW, int))[:len(lengths)]
    # A line lies in a stretch if text follows and text came within the window.
    return np.flatnonzero(np.diff((ahead > 0) & (behind > 0), prepend=False, append=False)).reshape(-1, 2)


def _longest_stretch(lines: list[tuple[str, int]]) -> tuple[int, str]:
    """(length, text) of the stretch with the most text."""
    lengths = np.array([n for _, n in lines], int)
    edges = _stretches(lengths)
    if not len(edges):
        return 0, ""
    surge, dive = max(edges, key=lambda e: lengths[e[0]:e[1]].sum())
    return int(lengths[surge:dive].sum()), " ".join(t for t, _ in lines[surge:dive] if t)


def _article_text(lines: list[Line]) -> tuple[int, str]:
    """(length, text) of all stretches of an <article>, with the lists of links between its paragraphs."""
    lengths = np.array([n.length for n in lines], int)
    edges = _stretches(lengths)
    kept: list[Line] = []
    for k, (surge, dive) in enumerate(edges):
        if k and _in_flow(lines[edges[k - 1][1] - 1], lines[surge]):
            kept += lines[edges[k - 1][1]:surge]
        kept += lines[surge:dive]
    return int(lengths.sum()), " ".join(n.text for n in kept)


def _is_teaser(lines: list[Line]) -> bool:
    """Whether an <article> has a heading that is a link, as to the story it announces."""
    return any(n.linked and n.block and _DIGITS.sub("", n.block.name) == "h" for n in lines)


def main_text(page: str | None) -> str:
    """Lines of the page's main stretch of text, joined by a space; empty for null.

    Of several articles all are taken, but for teasers much shorter than the longest one.
    """
    lines, articles = page_lines(page or "")
    length, text = _longest_stretch(lines)
    found = [(*_article_text(own), _is_teaser(own)) for own in articles.values()]
    longest = max((n for n, _, _ in found), default=0)
    if length > ARTICLE_WEIGHT * longest:
        return text
    return " ".join(t for n, t, teaser in found if t and not (teaser and ARTICLE_WEIGHT * n < longest))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; other columns stay, an own ``text`` is replaced.

    Null and empty pages, and pages without text outside menus and the like,
    give an empty text. Character references are decoded, white space within a
    block becomes one space, blocks are joined by one space. Pages are read
    whole, however long, and each row by itself, so repeated rows give equal texts.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = StructType([f for f in pages.schema if f.name != "text"]).add("text", "string")
    arrow = to_arrow_schema(schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts if f.name == "text" else batch.column(f.name) for f in arrow], schema=arrow)

    return pages.mapInArrow(extract, schema)
