"""Parse HTML into leaf blocks: the runs of text between block-level tags, each linked to its ancestors.

Parses any input in linear time. Unmatched end tags are ignored, and unclosed elements are closed with their parent.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Standard HTML tags, grouped by how they affect text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed head hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"(?P<text>[^<]++)"
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<(?P<unseen>{_NON_CONTENT_TAGS_PATTERN})(?![^\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</(?P=unseen)\s*+>|\Z))"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<[!?/][^>]*+>?"
    r"|(?P<sign><)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMERIC_ENTITY_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """A block-level element. The root has an empty tag and no parent."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None


class TextBlock(NamedTuple):
    """Decoded, whitespace-normalised text with its link character count (``linked``) and containing element.

    ``wrapping`` holds the attributes of the inline elements that enclose the entire text.
    """

    text: str
    linked: int
    element: Element
    wrapping: dict[str, str]


class HtmlPage:
    """A page parsed into ``elements`` and ``blocks`` in document order. Scripts, styles and comments are skipped."""

    def __init__(self, html: str):
        self._current = Element("", {}, None)
        self.elements = [self._current]
        self.blocks: list[TextBlock] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._around: dict[str, str] = {}
        self._wrapping = ()
        self._linked = 0
        self._in_link = False
        for text, _, closing_slash, tag, attributes, literal_lt in map(
            re.Match.groups, _TOKEN_PATTERN.finditer(html)
        ):
            if text or literal_lt:
                self._add_text(text or literal_lt)
            elif tag:
                self._add_tag(tag.lower(), bool(closing_slash), attributes)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            # Truncate numeric entities: int() rejects thousands of digits, and eight already exceed the Unicode range.
            text = unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if is_visible := not text.isspace():
            self._wrapping = tuple(self._around.values())
        if self._parts or is_visible:
            self._parts.append(text)
        if self._in_link:
            self._linked += len(text.strip())

    def _add_tag(self, tag: str, is_closing: bool, attributes: str) -> None:
        if is_closing:
            self._around.pop(tag, None)
        elif (
            attributes
            and tag in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and not self._parts
        ):
            self._around.setdefault(tag, attributes)
        if tag == "br":
            self._parts.append(" ")
        elif tag == "a":
            self._in_link = not is_closing and "href" in attributes.lower()
        elif tag not in _INLINE_TAGS:
            self._end_block()
            if is_closing:
                self._close(tag)
            elif tag not in _VOID_TAGS:
                self._start(tag, attributes)

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self._current.tag)
        self._current = Element(tag, _parse_attributes(attributes), self._current)
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
            self._in_link = False

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            inline_attributes = _parse_attributes("".join(self._wrapping))
            self.blocks.append(
                TextBlock(
                    text, min(self._linked, len(text)), self._current, inline_attributes
                )
            )
        self._parts, self._around, self._wrapping, self._linked = [], {}, (), 0


def _parse_attributes(attributes: str) -> dict[str, str]:
    return (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
