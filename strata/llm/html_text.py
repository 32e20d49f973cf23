"""Main text of web pages by consensus within a host.

Pages of one host share a template.  Each page scores its containers by the running text below them and votes
for the path of the best one; paths are made of tags and classes with numbers generalised.  The path with the
most votes of a host names its article container.  Every page is extracted again from there, and from the
containers around it as far as their text belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(r"<!--|<(/?)([A-Za-z][^\s/>]*)|<[!?]")
TAG_END = re.compile(r"""(?:"[^"]*+"|'[^']*+'|[^>"'])*+>""")  # a > inside quotes does not end a tag
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = frozenset("script style noscript template textarea title iframe svg object select button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
CLOSES_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("article aside body div footer form header main nav ol section table ul".split())
LISTS = frozenset("dl li ol table tbody tfoot thead tr ul".split())  # parts of an article, never its container
PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination pager popup promo related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toc toolbar widget".split())
REPLY_WORDS = frozenset("comment comments discussion disqus replies reply".split())
DEEPEST = 512  # as in browsers, elements nested deeper stand beside each other
STATE = re.compile(r"^(?:has|with|no|without)[-_]", re.I)  # says what an element has, not what it is


class Paths:
    """The container paths of a page as a tree; the number of a path leads to its last step and its parent's number."""

    def __init__(self) -> None:
        self.steps, self.tags, self.parents, self.depths, self.articles = [""], [""], [0], [0], [False]
        self.numbers: dict[tuple[int, str], int] = {}

    def below(self, parent: int, step: str) -> int:
        number = self.numbers.get((parent, step))
        if number is None:
            number = self.numbers[parent, step] = len(self.steps)
            tag = _tag_of(step)
            self.steps.append(step)
            self.tags.append(tag)
            self.parents.append(parent)
            self.depths.append(self.depths[parent] + 1)
            self.articles.append(self.articles[parent] or tag in ("article", "main"))  # whether inside an article
        return number

    def chain(self, number: int) -> list[int]:
        """Numbers of all parts of a path, outermost first."""
        found = []
        while number:
            found.append(number)
            number = self.parents[number]
        return found[::-1]

    def find(self, path: str) -> int:
        """Number of a path written with slashes; 0 if the page lacks it."""
        number = 0
        for step in path.split("/"):
            number = self.numbers.get((number, step), 0)
            if not number:
                break
        return number

    def meeting(self, chain: Sequence[int]) -> list[int]:
        """For every path, how many steps of ``chain`` it shares."""
        shared = [0] * len(self.steps)
        for number in chain:
            shared[number] = self.depths[number]
        for number in range(1, len(shared)):
            shared[number] = shared[number] or shared[self.parents[number]]
        return shared


@dataclass
class Block:
    """One block of text, the path of the element it stands in and how much of it is links."""

    text: str
    path: int
    aside: bool
    linked: int


@dataclass
class Page:
    blocks: list[Block]
    paths: Paths


@dataclass
class Element:
    """An open or closed element: whether it looks like being beside the article, and the running text below it."""

    parent: int
    tag: str
    words: frozenset[str]
    aside: bool
    weight: float = 0.0


def _tag_of(step: str) -> str:
    return step.split(".")[0]


def _aside_words(tag: str, attributes: str, in_article: bool) -> frozenset[str]:
    """Words in an element's class, id and role that name things beside an article.

    Headings and paragraphs are judged by whole classes and roles only, as their ids name topics; so do the ids of
    sections inside an article.
    """
    if "=" not in attributes:
        return frozenset()
    topics = tag in PROSE or tag == "section" and in_article
    words: set[str] = set()
    for kind, *values in NAMES.findall(attributes):
        for name in "".join(values).split():
            if topics and kind.lower() == "id":
                if tag == "section" and name.lower() != "discussion":
                    words.add(name.lower())
            elif tag in PROSE:
                words.add(name.lower())
            elif not STATE.match(name):
                words.update(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
    return ASIDE_WORDS & words


def _is_aside(tag: str, words: frozenset[str], in_article: bool) -> bool:
    if tag in ASIDE_TAGS:
        return True
    if tag == "header" and not in_article:
        return True
    return bool(words) and tag not in ("html", "body", "article", "main")


def _running(text: str, linked: int) -> float:
    """Weight of a block as running text: one that is mostly links counts little."""
    return len(text) * (0.1 if 2 * linked > len(text) else 1)


def _clear_wrappers(elements: list[Element], blocks: Sequence[tuple[int, float]]) -> None:
    """Take back the mark of elements that hold the article itself, given the element and weight of each block.

    Such an element is around the page's article or main element, or is a form or has a telling name but leaves
    next to no running text outside.  Comments can outgrow an article, so they must leave none at all.
    """
    count = [0] * len(elements)
    for at, weight in blocks:
        elements[at].weight += weight
        count[at] += 1
    for i in range(len(elements) - 1, 0, -1):
        element = elements[i]
        count[element.parent] += count[i]
        if not element.aside:
            elements[element.parent].weight += element.weight
    around: dict[int, str] = {}
    for tag in ("article", "main"):
        own = [i for i, e in enumerate(elements) if e.tag == tag and not e.words]
        at = max(own, key=lambda i: (elements[i].weight, -i), default=0)
        while at > 0:
            at = elements[at].parent
            around[at] = tag
    for i in range(len(elements) - 1, 0, -1):
        element = elements[i]
        if not element.aside or not element.weight:
            continue
        if i in around:
            most = float("inf") if around[i] == "main" else element.weight
        elif count[i] > 1 and (element.tag == "form" or element.tag not in ASIDE_TAGS and element.tag != "header"):
            most = 0 if element.words & REPLY_WORDS else 0.1 * element.weight
        else:
            continue
        outside, child, at = 0.0, i, element.parent
        while at >= 0 and outside <= most:
            outside += elements[at].weight - (0 if elements[child].aside else elements[child].weight)
            child, at = at, elements[at].parent
        if outside <= most:
            element.aside, at = False, element.parent
            while at >= 0:
                elements[at].weight += element.weight
                at = -1 if elements[at].aside else elements[at].parent


def _step(tag: str, attributes: str) -> str:
    found = CLASS.search(attributes) if "=" in attributes else None
    names = sorted(set((found[1] or found[2] or found[3] or "").lower().split())) if found else []
    return ".".join([tag, *(re.sub(r"\d+", "#", n) for n in names)])


def _markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start, end, closing slash, name and attributes of every tag; comments and declarations have no name.

    Every character is passed a fixed number of times: a ``<`` with no ``>`` behind it ends the search, and once
    a quote inside a tag proves unclosed, quotes no longer protect a ``>``.
    """
    at, last, quoted = 0, html.rfind(">"), True
    while (match := MARKUP.search(html, at)) and (match.start() < last or match[0] == "<!--"):
        begin, at = match.span()
        if match[0] == "<!--":
            end = html.find("-->", at)
            at = end + 3 if end >= 0 else len(html)
            yield begin, at, "", "", ""
            continue
        end = TAG_END.match(html, at) if quoted and match[2] else None
        quoted = quoted and (end is not None or not match[2])
        start, at = at, end.end() if end else html.index(">", at) + 1
        yield begin, at, match[1] or "", (match[2] or "").lower(), html[start:at - 1] if match[2] else ""


def read_blocks(html: str) -> Page:
    """Text blocks of a page in order.  Unclosed and stray tags are tolerated; hidden content is left out."""
    blocks: list[tuple[str, int, int, int]] = []  # text, path, element, linked
    elements, paths = [Element(-1, "", frozenset(), False)], Paths()
    stack: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, path, element
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, stack[-1][1], stack[-1][2], linked))
        parts.clear()
        linked = 0

    for start, end, closing, tag, attributes in _markup(html):
        if start < at:  # inside hidden content
            continue
        if start > at:
            parts.append(html[at:start])
            linked += links and start - at
        at = end
        if not tag:
            continue
        if tag in HIDDEN:
            if not closing and not attributes.endswith("/"):
                found = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = found.end() if found else len(html)
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        links = 0
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth and not (tag not in SCOPES and any(s[0] in SCOPES for s in stack[depth + 1:])):
                del stack[depth:]
        elif tag not in VOID:
            ends = CLOSES_ITSELF.get(tag, {"p"} if tag in SCOPES or tag[0] == "h" else ())
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ends:
                    del stack[i:]
                    break
                if stack[i][0] in SCOPES:
                    break
            del stack[DEEPEST:]
            _, path, parent = stack[-1]
            words = _aside_words(tag, attributes, paths.articles[path])
            elements.append(Element(parent, tag, words, _is_aside(tag, words, paths.articles[path])))
            stack.append((tag, paths.below(path, _step(tag, attributes)), len(elements) - 1))
    parts.append(html[at:])
    flush()
    if any(e.aside for e in elements):
        _clear_wrappers(elements, [(element, _running(text, linked)) for text, _, element, linked in blocks])
    for element in elements[1:]:
        element.aside = element.aside or elements[element.parent].aside
    return Page([Block(text, path, elements[element].aside, linked) for text, path, element, linked in blocks], paths)


def _container(block: Block, paths: Paths) -> int:
    """Path of the container that a block stands in."""
    return block.path if paths.tags[block.path] in SCOPES else paths.parents[block.path]


def best_container(page: Page) -> tuple[str, float]:
    """Path of the container with the most running text, and that text's weight; the first one of equals.

    A block counts fully for the container around it and less for each one further out; a block that is mostly
    links counts little.  Lists and tables are parts of what is around them.
    """
    paths = page.paths
    scores = [0.0] * len(paths.steps)
    for block in page.blocks:
        if not block.aside:
            scores[_container(block, paths)] += _running(block.text, block.linked)
    best, top = 0, 0.0
    for number in range(len(scores) - 1, 0, -1):  # parents come before their children
        listed = paths.tags[number] in LISTS
        if not listed and scores[number] and scores[number] >= top:
            best, top = number, scores[number]
        scores[paths.parents[number]] += scores[number] * (1 if listed else 0.7)
    return "/".join(paths.steps[n] for n in paths.chain(best)), top


def widened(page: Page, inner: int) -> int:
    """The outermost container around ``inner`` that still belongs to the article.

    That is the article or main element, if there is one.  Otherwise a container belongs to the article if it has
    headings or paragraphs of its own; one that adds only other containers, and the body, do not.
    """
    paths, chain = page.paths, page.paths.chain(inner)
    for name in ("article", "main"):
        for number in chain:
            if paths.tags[number] == name:
                return number
    shared = paths.meeting(chain)
    outer_blocks = [b for b in page.blocks if not b.aside and shared[b.path] < len(chain)]
    texts = {shared[b.path] for b in outer_blocks}
    prose: dict[int, int] = {}  # container: fewest steps that a paragraph of its own shares with the chain
    for b in outer_blocks:
        if 2 * b.linked <= len(b.text):
            own = _container(b, paths)
            prose[own] = min(shared[b.path], prose.get(own, len(chain)))
    best, passed = len(chain), False
    for depth in range(len(chain) - 1, 0, -1):
        number = chain[depth - 1]
        passed = passed or depth in texts
        if paths.tags[number] in ("html", "body"):
            break
        if paths.tags[number] in LISTS:
            continue
        if prose.get(number, best) < best:
            best, passed = depth, False
        elif passed:
            break
    return chain[best - 1]


def _text_below(page: Page, number: int) -> list[str]:
    """Texts of the blocks in the container ``number`` that belong to the article."""
    below = page.paths.meeting([number])
    return [b.text for b in page.blocks if not b.aside and below[b.path]]


def main_text(html: str, agreed: str | None) -> str:
    """Article text around the agreed container path, or around the page's own best container if it lacks that path."""
    page = read_blocks(html)
    for path in (agreed, best_container(page)[0]):
        inner = page.paths.find(path) if path else 0
        if inner and _text_below(page, inner):
            return "\n\n".join(_text_below(page, widened(page, inner)))
    return "\n\n".join(b.text for b in page.blocks if not b.aside)


def extract_main_text(pages: DataFrame, key: Column, url: Column, html: Column, broadcast_bytes: int = 1 << 24) -> DataFrame:
    """Rows (key, url, text) for every page: its main text, blocks joined by an empty line.

    NULL and empty pages have the empty text; pages without a host in their url use their own best container.
    The agreed paths are broadcast only if they measure at most ``broadcast_bytes``; beyond that pages are joined
    to them by host, where adaptive execution splits a host with many pages.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(key.alias("key"), url.alias("url"), html.alias("html"), F.when(host != "", host).alias("host"))

    @F.pandas_udf("path string, weight double")
    def vote(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_container(read_blocks(h)) for h in pages.fillna("")], columns=["path", "weight"])

    votes = (
        rows.where("host is not null").select("host", vote("html").alias("vote")).select("host", "vote.*")
        .where("path != ''").groupBy("host", "path").agg(F.round(F.sum(F.log1p("weight")), 6).alias("votes"))
        .groupBy("host").agg(F.max(F.struct("votes", "path")).getField("path").alias("agreed")).checkpoint()
    )
    size = votes.agg(F.sum(F.length("host") + F.length("agreed") + 64)).first()[0] or 0

    @F.pandas_udf("string")
    def extract(pages: pd.Series, agreed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, a) for h, a in zip(pages.fillna(""), agreed.where(agreed.notna(), None))], dtype=object)

    return (
        rows.join(F.broadcast(votes) if size <= broadcast_bytes else votes, "host", "left")
        .select("key", "url", extract("html", "agreed").alias("text"))
    )
