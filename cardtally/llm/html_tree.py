"""Lenient HTML parser that flattens a page into its elements in document order, each with a subtree hash."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import xxhash

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {tag: {"p"} for tag in BLOCK_TAGS - {"br"}} | {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</(?P=raw)\b[^>]*>?|\Z))
      | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
# Python refuses to parse integers with thousands of digits, and eight digits already exceed the largest code point.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element. Its descendants run up to index ``after`` (exclusive), and its text is ``texts[start:end]``."""

    tag: str
    markup: str
    parent: int
    start: int
    end: int = 0
    after: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        """Return the lowercased attributes, converting camelCase values to kebab-case ("adBox" becomes "ad-box")."""
        matches = _ATTRIBUTE.findall(self.markup)
        return {
            name.lower(): _CAMEL_CASE_BOUNDARY.sub("-", "".join(value)).lower()
            for name, *value in matches
        }


class Page:
    """A parsed page: its ``elements``, starting with the root, and the decoded ``texts`` between their tags.

    Scripts, styles, comments and similar markup are skipped. Missing end tags are inferred and unmatched ones ignored.
    An element's digest covers its tag, its words and its children's digests. Attributes are excluded because they
    often contain session ids or mark the active menu item.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("html", "", -1, 0)]
        self.texts = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags = Counter()
        position = 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._add_text(source[position : match.start()])
            position = match.end()
            _, is_end, tag, attributes = match.groups()
            if tag and is_end:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(source[position:])
        self._close_through(0)

    def _add_text(self, source: str) -> None:
        text = (
            html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", source))
            if "&" in source
            else source
        )
        self.texts.append(text)
        if normalized := " ".join(text.split()):
            self.elements[self._open[-1]].content.append(normalized)

    def _start(self, tag: str, attributes: str) -> None:
        while self.elements[self._open_blocks[-1]].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close_through(self._open_blocks[-1])
        index = len(self.elements)
        self.elements.append(Element(tag, attributes, self._open[-1], len(self.texts)))
        self._open.append(index)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(index)
        if (
            tag in VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            self._close_through(index)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(
                next(
                    index
                    for index in reversed(self._open)
                    if self.elements[index].tag == tag
                )
            )
        elif tag in ("p", "br"):
            self._start("br", "")

    def _close_through(self, index: int) -> None:
        while self._open and self._open[-1] >= index:
            element = self.elements[self._open.pop()]
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            element.end, element.after = len(self.texts), len(self.elements)
            if element.content:
                element.digest = xxhash.xxh3_64_intdigest(
                    "\n".join([element.tag, *element.content]).encode()
                )
                element.content.clear()
                if self._open:
                    self.elements[self._open[-1]].content.append(f"\t{element.digest}")
