"""Split an HTML page into blocks of visible text in linear time, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# Standard HTML elements, grouped by how they affect text flow.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TAGS = "iframe noscript script style textarea title".split()
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"tr"}, "p": _BLOCK_TAGS - {"br"}}

_MARKUP = re.compile(
    r"""<(?: (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
             (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--.*?(?:-->|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE) for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``container`` is the nearest block element, possibly itself. ``names`` joins id, class, role and itemprop."""

    tag: str
    names: str = ""
    parent: Element | None = None
    container: Element | None = None
    depth: int = 0
    in_link: bool = False
    hidden: bool = False


@dataclass(slots=True)
class Block:
    """A block of visible text. ``parts`` holds the parent element and character count of each text fragment."""

    text: str
    container: Element
    parts: list[tuple[Element, int]]


def parse_page(page: str) -> tuple[list[Element], list[Block]]:
    """Return all elements, parents before children, and the text blocks in document order."""
    builder, pos = _BlockBuilder(), 0
    while match := _MARKUP.search(page, pos):
        builder.text(page[pos : match.start()])
        pos = match.end()
        tag = (match["tag"] or "").lower()
        if match["closing"]:
            builder.close(tag)
        elif tag in _RAW_END:
            if not match["attributes"].endswith("/"):
                end_match = _RAW_END[tag].search(page, pos)
                pos = end_match.end() if end_match else len(page)
        elif tag:
            builder.open(tag, match["attributes"])
    builder.text(page[pos:])
    builder.end_block()
    return builder.elements, builder.blocks


class _BlockBuilder:
    def __init__(self) -> None:
        root = Element("html")
        root.container = root
        self.elements, self.blocks = [root], []
        self._current = root
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._pending: list[tuple[Element, str]] = []

    def text(self, raw: str) -> None:
        if raw and not self._current.hidden:
            self._pending.append(
                (
                    self._current,
                    (
                        html.unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", raw))
                        if "&" in raw
                        else raw
                    ),
                )
            )

    def end_block(self) -> None:
        if self._pending and (
            text := " ".join("".join(part for _, part in self._pending).split())
        ):
            parts = [(element, len(part.strip())) for element, part in self._pending]
            self.blocks.append(Block(text, parts[0][0].container, parts))
        self._pending.clear()

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.container.tag, ()):
                self._leave(self._current.container)
        elif tag == "a":
            self.close(tag)
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS and raw_attributes.endswith("/"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        parent = self._current
        element = Element(
            tag,
            " ".join(
                attributes[name]
                for name in ("id", "class", "role", "itemprop")
                if name in attributes
            ),
            parent,
            depth=parent.depth + 1,
            in_link=parent.in_link or tag == "a" and "href" in attributes,
            hidden=parent.hidden
            or tag in _IGNORED_TAGS
            or bool(attributes)
            and _is_hidden(attributes),
        )
        element.container = element if tag in _BLOCK_TAGS else parent.container
        self.elements.append(element)
        self._open[tag].append(element)
        self._current = element

    def close(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags that would close a block element."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        if stack := self._open[tag]:
            if (
                tag in _BLOCK_TAGS
                or stack[-1].hidden
                or stack[-1].container is self._current.container
            ):
                self._leave(stack[-1])

    def _leave(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = _HIDDEN_STYLE.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )
