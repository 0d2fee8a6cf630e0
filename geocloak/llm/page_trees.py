"""Parse a web page into a tree whose internal nodes are block elements and whose leaves are text blocks."""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import chain

# Standard HTML tags, grouped by how they are parsed or rendered.
_HIDDEN_TEXT_TAGS = "script style title textarea noscript noframes iframe".split()
_HIDDEN_BLOCK_TAGS = frozenset(
    "template svg canvas audio video object select button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Tags of tree nodes, grouped by their role on a page.
TAG_GROUPS = {
    "text": [""],
    "page": ["html"],
    **{tag: [tag] for tag in "article main section header footer form h1".split()},
    "navigation": "nav menu search".split(),
    "aside": "aside dialog".split(),
    "box": "div center address details fieldset hgroup".split(),
    "paragraph": "p pre".split(),
    "heading": "h2 h3 h4 h5 h6 summary legend".split(),
    "list": "ul ol dl".split(),
    "table": "table thead tbody tfoot tr".split(),
    "item": "li dt dd caption figcaption".split(),
    "cell": "td th".split(),
    "quote": "blockquote figure".split(),
}
_BLOCK_TAGS = frozenset(chain(*TAG_GROUPS.values())) - {"", "html"}

# Open elements that each start tag implicitly closes, in addition to `p`.
_CELL_TAGS = ("td", "th")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": _CELL_TAGS,
    "th": _CELL_TAGS,
    "tr": (*_CELL_TAGS, "tr"),
}

# Common keywords in class names, ids and roles, grouped by the content type they suggest.
HINT_KEYWORDS = {
    "article": "article main content post entry story".split(),
    "advert": "ad ads advert adverts advertisement sponsored".split(),
    "comment": "comment comments reply replies".split(),
    "furniture": (
        "sponsor promo banner "
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar "
        "header masthead footer contentinfo copyright legal "
        "sidebar side aside complementary widget related recommended share social "
        "notice alert cookie cookies consent popup modal dialog newsletter subscribe signup login search"
    ).split(),
}
# One score per HINT_KEYWORDS category: the highest fraction of matching tokens in any one class name, id or role.
Hints = tuple[float, ...]
_NO_HINTS = (0.0,) * len(HINT_KEYWORDS)
_ADVERT_HINT_INDEX = list(HINT_KEYWORDS).index("advert")

# An unclosed construct matches to the end of the page, so no position is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({'|'.join(_HIDDEN_TEXT_TAGS)})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Letters after a digit do not start a new token, so a generated name such as `css-1ad2f` matches no keyword.
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d[\da-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{8})0*+(\d{0,8})\d*")


@dataclass
class PageTree:
    """Nodes in document order, stored as parallel lists. Node 0 is the root and is its own parent."""

    parents: list[int] = field(default_factory=lambda: [0])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[str] = field(default_factory=lambda: ["html"])
    hints: list[Hints] = field(default_factory=lambda: [_NO_HINTS])
    texts: list[str] = field(default_factory=lambda: [""])
    linked_chars: list[int] = field(default_factory=lambda: [0])

    def add(
        self,
        parent: int,
        tag: str = "",
        hints: Hints = _NO_HINTS,
        text: str = "",
        linked_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.hints.append(hints)
        self.texts.append(text)
        self.linked_chars.append(linked_chars)
        return len(self.parents) - 1


def parse_page(html: str) -> PageTree:
    """Parse any string as HTML, decoding character references and collapsing whitespace in text nodes."""
    builder = _TreeBuilder()
    leading_text, *parts = _MARKUP_PATTERN.split(html)
    builder.text(leading_text)
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return _prune_wrappers(builder.tree)


def _prune_wrappers(tree: PageTree) -> PageTree:
    """Remove uninformative nodes: elements without text, and `div` wrappers without hints or siblings."""
    has_text = list(map(bool, tree.texts))
    n_children = [0] * len(tree.parents)
    for node in range(len(tree.parents) - 1, 0, -1):
        has_text[tree.parents[node]] |= has_text[node]
        n_children[tree.parents[node]] += has_text[node]
    pruned, new_indices = PageTree(), [0]
    for node, (parent, *node_fields) in enumerate(
        zip(tree.parents, tree.tags, tree.hints, tree.texts, tree.linked_chars)
    ):
        if node:
            keep_node = has_text[node] and (
                n_children[parent] > 1 or node_fields[:2] != ["div", _NO_HINTS]
            )
            new_indices.append(
                pruned.add(new_indices[parent], *node_fields)
                if keep_node
                else new_indices[parent]
            )
    return pruned


class _TreeBuilder:
    def __init__(self):
        self.tree = PageTree()
        self._open = [0]
        self._open_tags = Counter()
        self._hidden_blocks = set()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False
        # The tag whose content is being skipped, and the open tag counts for that element and its descendants.
        self._unshown_tag, self._unshown = "", Counter()

    def text(self, text: str) -> None:
        if not (self._unshown or self._hidden_blocks):
            if "&" in text:
                text = entities.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
            self._pieces.append(text)
            self._linked_chars += self._in_link * len(text)

    def start(self, tag: str, attributes: str) -> None:
        if self._unshown:
            self._unshown[tag] += 1
            return
        hints, is_hidden = (
            _parse_attributes(attributes) if attributes else (_NO_HINTS, False)
        )
        if tag == "hr":
            self.end_block()
        elif tag in _VOID_TAGS:
            self._pieces.append(" " if tag == "br" else "")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (
                current_tag := self.tree.tags[self._open[-1]]
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._open.append(self.tree.add(self._open[-1], tag, hints))
            self._open_tags[tag] += 1
            if is_hidden:
                self._hidden_blocks.add(self._open[-1])
        elif tag in _HIDDEN_BLOCK_TAGS or (
            (is_hidden or hints[_ADVERT_HINT_INDEX]) and tag not in ("html", "body")
        ):
            if not attributes.endswith("/"):
                self._unshown_tag, self._unshown[tag] = tag, 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self._unshown.get(tag):
            self._unshown[tag] -= 1
            if not self._unshown[self._unshown_tag]:
                self._unshown.clear()
        elif self._open_tags.get(tag):
            self.end_block()
            while self._close() != tag:
                pass
            self._in_link = False
            self._unshown.clear()
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.tree.add(
                    self._open[-1],
                    text=text,
                    linked_chars=min(self._linked_chars, len(text)),
                )
            self._pieces, self._linked_chars = [], 0

    def _close(self) -> str:
        self._hidden_blocks.discard(self._open[-1])
        tag = self.tree.tags[self._open.pop()]
        self._open_tags[tag] -= 1
        return tag


def _parse_attributes(attributes: str) -> tuple[Hints, bool]:
    """Return the hint scores from an element's class, id and role, and whether the element is hidden."""
    hints, is_hidden = _NO_HINTS, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            for tokens in filter(None, map(_NAME_TOKEN_PATTERN.findall, value.split())):
                scores = (
                    sum(token.lower() in keywords for token in tokens) / len(tokens)
                    for keywords in HINT_KEYWORDS.values()
                )
                hints = tuple(map(max, hints, scores))
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return hints, is_hidden
