"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered the more of them are links. Text
bodies are dense, menus are not. The element whose children have the largest sum of densities shows
where the main text is; the text is everything in the article, main element or page around it, so
titles, short sections and lists stay. Elements that by their name or class are page furniture are
left out beforehand unless they wrap the page's text, and lists of links beside the text afterwards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(
    r"""<(?:!--.*?(?:--!?>|\Z)|(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:"[^"]*+"|'[^']*+'|[^'">])*+)(?P<end>>|\Z|(?=["']))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

#: Elements whose content isn't markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
    "var", "wbr",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end an open one of the same kind, within the nearest of the containers.
ENDS_ITSELF = {
    "li": {"ul", "ol", "menu"},
    "dt": {"dl"},
    "dd": {"dl"},
    "tr": {"table"},
    "td": {"tr", "table"},
    "th": {"tr", "table"},
    "option": {"select"},
}
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "math", "head", "object"}
FURNITURE_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "dialog", "alert", "menu", "form"}
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bwith[_-])(?<!\bhas[_-])(?<!\bno[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"site-header|page-header|masthead|comments?|disqus\w*|replies|cookies?|consent|notice|alert|popup|modal|share|"
    r"sharing|social|newsletter|subscribe|signup|login|related|recommended)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names of furniture only on their own: parts of longer names, they also stand on text.
FURNITURE_CLASSES = {
    "widget", "widgets", "widget-area", "copyright", "colophon", "topbar", "toolbar", "col-left", "col-right",
    "left-col", "right-col", "left-column", "right-column",
}
#: What readers write is often longer than the text it is about.
_DISCUSSION = re.compile(r"(?:^|[\s_-])(?:comments?|disqus\w*|replies)(?:$|[\s_-])", re.IGNORECASE)


class _Element:
    __slots__ = (
        *("name", "parent", "children", "chars", "tags", "link_chars", "link_tags", "density", "inner", "skip"),
        *("articles", "titles", "discussion"),
    )

    def __init__(self, name: str, parent: _Element | None, skip: bool):
        self.name, self.parent, self.skip = name, parent, skip
        self.children: list[_Element] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.inner = 0.0
        self.articles, self.titles = int(name == "article"), int(name == "h1")
        self.discussion = False


def _is_page_header(within: _Element) -> bool:
    """Whether a header there is the page's: that of an article holds its title."""
    while within.parent is not None and within.name not in ("article", "main"):
        within = within.parent
    return within.parent is None


def _is_furniture(name: str, attributes: str, within: _Element) -> bool:
    if name in FURNITURE:
        return True
    if name == "header":
        return _is_page_header(within)
    for key, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        value = value.strip("\"'")
        if key.lower() == "role":
            if value.lower() in FURNITURE_ROLES:
                return True
        elif name not in ("html", "body", "article", "main"):
            names = set(value.lower().split())
            if _FURNITURE_NAME.search(value) or names & FURNITURE_CLASSES or ("header" in names and _is_page_header(within)):
                return True
    return False


def parse_page(html: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """The page's elements, outer before inner, and its texts with the elements that hold them.

    A text of None marks a break between blocks. Missing and stray end tags are mended as browsers
    do in the common cases.
    """
    root = _Element("body", None, False)
    elements, texts, at, here = [root], [], 0, root
    open_names = {"body": 1}

    def leave(element: _Element) -> _Element:
        open_names[element.name] -= 1
        return element.parent

    while at < len(html):
        tag = _TAG.search(html, at)
        if text := html[at : tag.start() if tag else len(html)]:
            texts.append((here, unescape(text)))
        if tag is None:
            break
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if not tag["end"]:  # the page breaks off within this tag
            break
        if name not in INLINE:
            texts.append((here, None))
        if name in ("html", "body"):
            continue
        if tag["close"]:
            if open_names.get(name):
                while here.name != name:
                    here = leave(here)
                here = leave(here)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in VOID:
            here.tags += 1
            continue
        if name not in INLINE and open_names.get("p"):  # a paragraph ends where another block begins
            while here.name != "p":
                here = leave(here)
            here = leave(here)
        if name in ENDS_ITSELF and open_names.get(name):
            inner = here
            while inner.name != name and inner.name not in ENDS_ITSELF[name]:
                inner = inner.parent
            if inner.name == name:
                while here is not inner:
                    here = leave(here)
                here = leave(here)
        attributes = tag["attributes"]
        element = _Element(name, here, _is_furniture(name, attributes, here))
        if attributes and "=" in attributes:
            element.discussion = any(
                key.lower() != "role" and _DISCUSSION.search(value.strip("\"'")) for key, value in _ATTRIBUTE.findall(attributes)
            )
        here.children.append(element)
        elements.append(element)
        open_names[name] = open_names.get(name, 0) + 1
        here = element
    return elements, texts


def _leave_out_furniture(elements: list[_Element], texts: list[tuple[_Element, str | None]]) -> None:
    """Extend ``skip`` to all that furniture contains, and lift it from what wraps the page's text.

    Layouts often name a wrapper after a part of it, as in "sidebar-layout", or put the whole page
    in a form. A wrapper holds the main element, the page's only article, or some of its articles
    and most of its text; on a page without these elements, most of the text. Links don't count as
    text.
    """
    places = {id(element): k for k, element in enumerate(elements)}
    chars, articles, mains, titles = ([0] * len(elements) for _ in range(4))
    for element, text in texts:
        if text:
            chars[places[id(element)]] += len(text.strip())
    for k in range(len(elements) - 1, 0, -1):  # inner before outer
        element, up = elements[k], places[id(elements[k].parent)]
        articles[k] += element.name == "article" and not element.discussion
        mains[k] += element.name == "main"
        titles[k] += element.name == "h1"
        chars[up] += chars[k] if element.name != "a" else 0
        articles[up] += articles[k]
        mains[up] += mains[k]
        titles[up] += titles[k]
    for k, element in enumerate(elements[1:], 1):
        if element.parent.skip:
            element.skip = True
        elif element.skip:
            most = 2 * chars[k] > chars[0]
            if articles[0] or mains[0]:
                wraps = mains[k] or (articles[k] and (articles[0] == 1 or most))
            else:
                wraps = most and (titles[k] or not element.discussion)
            element.skip = not wraps


def _measure(elements: list[_Element], texts: list[tuple[_Element, str | None]]) -> None:
    links = {id(e) for e in elements if e.name == "a"}
    for element, text in texts:
        if text and not element.skip:
            element.chars += len(text.strip())
    for element in reversed(elements):  # inner before outer
        if id(element) in links:
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if (up := element.parent) is not None and not element.skip:
            up.chars += element.chars
            up.tags += element.tags + 1
            up.link_chars += element.link_chars
            up.link_tags += element.link_tags
            up.articles += element.articles
            up.titles += element.titles
    body = elements[0]
    linked = body.link_chars / max(1, body.chars)
    for element in elements:
        chars, tags = element.chars, max(1, element.tags)
        if chars and not element.skip:
            link_chars, link_tags = max(1, element.link_chars), max(1, element.link_tags)
            base = math.log(chars / max(1, chars - element.link_chars) * element.link_chars + linked * chars + math.e)
            element.density = chars / tags * math.log(chars / link_chars * tags / link_tags + 1) / math.log(base + 1)
    for element in elements[1:]:
        if element.name not in INLINE:  # words set in bold are no body of text of their own
            element.parent.inner += element.density
    for element in elements[1:]:
        if not element.inner and element.name not in INLINE:
            element.inner = element.density


def _block_around(element: _Element, body: _Element) -> _Element:
    """The part of the page that an element's text belongs to.

    This is the main element around it, or else the smallest part with all articles, and in both
    cases with a title if the page has one. A page that marks neither is one part.
    """
    block, up = None, element
    while up is not None:
        if up.name == "main" or (up.name == "article" and block is None):
            block = up
        up = up.parent
    if block is None:
        return body
    while block is not body and (
        (block.name != "main" and block.articles < body.articles) or (body.titles and not block.titles)
    ):
        block = block.parent
    return block


def _links_elsewhere(element: _Element) -> bool:
    """A list of links, or an article that is little more than a link to its page."""
    if element.name in INLINE or element.name in HEADINGS:
        return False
    if element.name == "article":
        return 4 * element.link_chars > element.chars
    return element.link_tags > 2 and 2 * element.link_chars > element.chars


def extract_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, white space runs as one space."""
    elements, texts = parse_page(html or "")
    _leave_out_furniture(elements, texts)
    _measure(elements, texts)
    # The best element of each subtree: the one whose children's densities have the largest sum.
    best = {id(e): e for e in elements}
    for element in reversed(elements[1:]):
        if best[id(element)].inner > best[id(element.parent)].inner:
            best[id(element.parent)] = best[id(element)]
    main = best[id(elements[0])]
    threshold, up = main.density, main
    while (up := up.parent) is not None:
        threshold = min(threshold, up.density)
    taken: set[int] = set()
    marked: dict[int, _Element] = {}  # the article, or main element without articles, around each element
    whole: dict[int, _Element] = {}  # dense elements, or what is marked around them: all their text counts
    for element in elements:  # outer before inner
        parent = element.parent
        if parent is not None and id(parent) in marked:
            marked[id(element)] = marked[id(parent)]
        elif element.name == "article" or (element.name == "main" and not element.articles):
            marked[id(element)] = element
        dense = not element.skip and element.density >= threshold and element.chars > 0
        if dense and (parent is None or id(parent) in taken):
            taken.add(id(element))
            whole[id(best[id(element)])] = best[id(element)]
    whole = {id(e): e for e in (marked.get(key, element) for key, element in whole.items())}
    above: set[int] = set()
    for up in whole.values():
        while up is not None and id(up) not in above:
            above.add(id(up))
            up = up.parent
    block = _block_around(main, elements[0])
    full: set[int] = set()
    inside: set[int] = set()
    for element in elements:
        if element.skip:
            continue
        if id(element) in whole or id(element.parent) in full:
            full.add(id(element))
            inside.add(id(element))
        elif element is block or id(element.parent) in inside:
            if id(element) in above or not _links_elsewhere(element):
                inside.add(id(element))
    blocks = "".join(" " if text is None else text for element, text in texts if text is None or id(element) in inside)
    return " ".join(blocks.split())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page, empty where there is none.

    A null page is empty. Repeated rows stay; other columns are not read; an empty table gives an
    empty result. Each page is read whole and alone, so nothing is shuffled.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract_text(html.as_py()) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"]
            )

    schema = pages.select("page_id", "url").schema.add("text", "string")
    return pages.select("page_id", "url", "html").mapInArrow(extract, schema)
