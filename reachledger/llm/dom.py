"""Parse HTML into a layout (a tree of block elements) and the text blocks attached to its nodes.

Like a browser, the parser tolerates malformed HTML: it implicitly closes paragraphs, list items and cells,
and ignores unmatched end tags.
"""

import re
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# A label, such as "div.story", and the layouts of the children.
Layout = tuple[str, tuple["Layout", ...]]

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_REPEATING_TAGS = HEADING_TAGS | set("blockquote dd dt li p pre".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address aside caption details dialog dl fieldset figcaption figure footer header hgroup menu nav ol "
    "summary tfoot th thead ul".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _REPEATING_TAGS | _OTHER_BLOCK_TAGS
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags and class, id or role keywords that identify the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related share sidebar social sponsor sponsored subscribe".split()
)
_PAGE_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

# Elements beyond this depth still end a block, but their text is attached to the deepest node.
_MAX_DEPTH = 100

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_TAG_BODY_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)
        | (/?[a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>?
        | !--.*?(?:-->|\Z)
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


class Block(NamedTuple):
    """A block of text. ``node`` is the index of its layout node in document order."""

    node: int
    text: str
    link_chars: int


class Page(NamedTuple):
    layout: Layout
    blocks: list[Block]


class _Element:
    __slots__ = ("children", "furniture", "label", "layout", "node", "tag")

    def __init__(self, tag: str, label: str, is_boilerplate: bool) -> None:
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.children: list[_Element] = []
        self.layout: Layout = (label, ())
        self.node: int | None = None


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label, stripped of page-specific digits, and whether it is boilerplate."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = re.findall(
        "[a-z]+",
        " ".join(
            name for name in names if not name.startswith(_PAGE_MODIFIER_PREFIXES)
        ),
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    label = f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag
    return (
        label,
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_KEYWORDS.isdisjoint(words),
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [_Element("body", "body", False)]
        self.texts: list[tuple[_Element, list[str], int]] = []
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted: list[str] = []

    def text(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(text)
            if self._in_link:
                self._link_chars += len(text)

    def end_block(self) -> None:
        if self._pieces:
            self.texts.append((self.open[-1], self._pieces, self._link_chars))
            self._pieces, self._link_chars, self._in_link = [], 0, False
        self._muted.clear()

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "br":
            self.text(" ")
        elif tag == "hr":
            self.end_block()
        elif self._muted:
            if tag == self._muted[-1]:
                self._muted.append(tag)
        elif tag == "a" and "class" not in attributes:
            self._in_link = "href" in attributes
        elif (
            tag not in _IGNORED_TAGS
            and not attributes.endswith("/")
            and _classify_element(tag, attributes)[1]
        ):
            self._muted.append(tag)
        elif tag == "a":
            self._in_link = True

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        tags_to_close = _IMPLICITLY_CLOSED_BY.get(tag, ())
        while self.open[-1].tag == "p" or self.open[-1].tag in tags_to_close:
            self.open.pop()
        element = _Element(tag, *_classify_element(tag, attributes))
        if tag in ("main", "h1"):
            self._clear_wrappers(tag)
        if len(self.open) < _MAX_DEPTH:
            self.open[-1].children.append(element)
            self.open.append(element)

    def _clear_wrappers(self, tag: str) -> None:
        """Clear the boilerplate flag on ancestors of ``<main>`` or an article's title, regardless of their markup."""
        is_main_content = tag == "main" or any(
            element.tag == "article" for element in self.open
        )
        for element in self.open:
            if is_main_content or element.tag == "form":
                element.furniture = False

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break
        elif self._muted and tag == self._muted[-1]:
            self._muted.pop()
        elif tag == "a":
            self._in_link = False


def _compute_layouts(element: _Element) -> None:
    """Set layouts, collapsing adjacent same-layout paragraphs or items so articles of any length share a layout."""
    layouts = []
    for child in element.children:
        if child.children and not child.furniture:
            _compute_layouts(child)
        if not (
            layouts and child.tag in _REPEATING_TAGS and child.layout == layouts[-1]
        ):
            layouts.append(child.layout)
    element.layout = element.label, tuple(layouts)


def _assign_node_ids(element: _Element, node_id: int) -> int:
    """Assign node ids to elements outside boilerplate and return the next unused id."""
    if element.furniture:
        return node_id + 1
    element.node, prev_layout, child_id, next_id = (
        node_id,
        None,
        node_id + 1,
        node_id + 1,
    )
    for child in element.children:
        if not (child.tag in _REPEATING_TAGS and child.layout == prev_layout):
            child_id = next_id
        next_id = _assign_node_ids(child, child_id)
        prev_layout = child.layout
    return next_id


def parse(html: str | None) -> Page:
    """Return the layout and unescaped, whitespace-normalized text, excluding scripts, styles and marked boilerplate."""
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP_PATTERN.split(html or "")
    builder.text(leading_text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    for tag, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], strict=True
    ):
        if tag and tag[0] == "/":
            builder.end(tag[1:].lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    root = builder.open[0]
    _compute_layouts(root)
    _assign_node_ids(root, 0)
    blocks = (
        Block(
            element.node,
            " ".join("".join(map(unescape, fragments)).split()),
            link_chars,
        )
        for element, fragments, link_chars in builder.texts
        if element.node is not None
    )
    return Page(root.layout, [block for block in blocks if block.text])
