"""Parse an HTML page into elements, preserving the nesting in the source.

This runs on executors, once per page. Tags are tokenised with a single regular expression, which is
several times faster than ``html.parser`` and accepts any text, so malformed pages never fail a job.
"""

import re
from html import unescape
from itertools import batched

from listingflow.functions.text import WHITE_SPACE
from listingflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Void elements have no content or closing tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_MARKUP = re.compile(
    r"""<(?: (?i: (script|style) (?=[\s/>]) .*? (?:</\1\s*>|\Z) )
           | (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+) (?:>|\Z)
           | !-- .*? (?:-->|\Z)
           | [!?] [^>]*+ >? )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
# Named entities in attributes require a semicolon, so ``&copy=1`` in a URL is not decoded.
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")


class Element:
    """An HTML element whose text and descendants are stored as index ranges into its page."""

    __slots__ = (
        "tag",
        "attributes",
        "parent",
        "text_from",
        "text_to",
        "inner_from",
        "inner_to",
    )

    def __init__(self, tag, attributes, parent, text_from, inner_from):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.text_from = self.text_to = text_from
        self.inner_from = self.inner_to = inner_from

    @property
    def is_leaf(self) -> bool:
        """Whether the element has no child elements."""
        return self.inner_from == self.inner_to

    def enclosing(self, tags: tuple[str, ...]) -> "Element | None":
        """Return the nearest ancestor whose tag is in ``tags``, or None."""
        ancestor = self.parent
        while ancestor and ancestor.tag not in tags:
            ancestor = ancestor.parent
        return ancestor


class ParsedPage:
    """A parsed HTML page with its elements in document order and its full text."""

    def __init__(self, html: str):
        self.elements: list[Element] = []
        self._text_length = 0
        self._open_tags: list[str] = []
        self._innermost: Element | None = None
        text_nodes = []
        # Skip text before the first tag, since it belongs to no element.
        for _, is_closing, tag, attributes, text in batched(_MARKUP.split(html)[1:], 5):
            if is_closing:
                self._close(tag.lower())
            elif tag:
                self._open(tag.lower(), attributes)
            if text and (text_node := _decode_entities(text).strip(WHITE_SPACE)):
                text_nodes.append(text_node)
                self._text_length += len(text_node)
        while self._open_tags:
            self._close(self._open_tags[-1])
        self.whole_text = "".join(text_nodes)

    def find(self, tag: str, ancestor: Element | None = None) -> list[Element]:
        """Return all elements with ``tag``, optionally limited to descendants of ``ancestor``."""
        scope = (
            self.elements[ancestor.inner_from : ancestor.inner_to]
            if ancestor
            else self.elements
        )
        return [element for element in scope if element.tag == tag]

    def text(self, element: Element) -> str:
        """Return all text nodes inside an element, stripped and joined without a separator."""
        return self.whole_text[element.text_from : element.text_to]

    def _open(self, tag: str, attributes: str) -> None:
        text_from = self._text_length
        inner_from = len(self.elements) + 1
        element = Element(tag, attributes, self._innermost, text_from, inner_from)
        self.elements.append(element)
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and _SELF_CLOSING.search(attributes)
        ):
            return
        self._open_tags.append(tag)
        self._innermost = element

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag not in self._open_tags:
            return
        while True:
            element = self._innermost
            element.text_to, element.inner_to = self._text_length, len(self.elements)
            self._innermost = element.parent
            if self._open_tags.pop() == tag:
                return


def find_tag_attributes(html: str, target_tag: str) -> list[str]:
    """Return the raw attribute string of each matching tag without building the element tree."""
    matches = _MARKUP.findall(html)
    return [
        attrs
        for _, is_closing, tag, attrs in matches
        if not is_closing and tag.lower() == target_tag
    ]


def get_attribute(attributes: str, target_name: str) -> str | None:
    """Return an attribute's decoded value from a raw attribute string, or None if it is absent."""
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        if name.lower() == target_name:
            value = double_quoted or single_quoted or unquoted
            return _ATTRIBUTE_ENTITY.sub(
                lambda entity: _decode_entities(entity[0]), value
            )
    return None


def _decode_entities(text: str) -> str:
    """Decode entities, or return the text as is if a numeric one exceeds Python's digit limit."""
    try:
        return unescape(text) if "&" in text else text
    except ValueError:
        return text
