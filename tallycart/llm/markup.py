"""HTML parsing into text blocks, each with the path of its enclosing elements.

Like a browser, the parser tolerates missing or unmatched end tags and truncated pages. Inline
elements are dropped, but the length of link text is tracked.
"""

import html
import re
from collections import Counter

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
# Tags whose semantics rule out article content.
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select noscript template svg iframe".split()
)
# Keywords that mark an element as boilerplate when they appear in its class, id or role.
BOILERPLATE_NAMES = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner topbar
    toolbar footer contentinfo copyright sidebar aside complementary widget related share social
    notice disclaimer cookie cookies consent gdpr alert popup modal newsletter subscribe login
    ad ads adslot advert adverts advertisement advertising sponsor sponsored promo
    comment comments commentlist reply replies responses discussion
    """.split())

# Containers define the page layout. Text in other block elements belongs to the nearest container.
_CONTAINER_TAGS = BOILERPLATE_TAGS | set(
    "div main article section center table tr td th".split()
)
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "p pre blockquote address ul ol li dl dt dd figure figcaption caption details summary".split()
    )
)
# Open elements that each start tag implicitly closes. Any block tag closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_LEAF_TAGS = HEADING_TAGS | {"p"}

_MARKUP_RE = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as "has-sidebar" describe an element's context, not the element itself.
_MODIFIER_RE = re.compile(r"\b(?:has|with|without|no)[-_][\w-]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate numeric references: Python refuses to parse integers with thousands of digits, and
# eight digits are already outside the Unicode range.
_NUMERIC_CHAR_REF_RE = re.compile(r"&#0*(\d{1,8})\d*")

ROOT_ROLE = 0


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


class Element:
    """A block element spanning positions ``first`` to ``last`` of its page.

    ``kind`` is a hash of the tags and names on its path. ``role`` additionally distinguishes
    containers with the same path by their sibling order.
    """

    def __init__(
        self, parent: "Element | None", tag: str, attributes: str, position: int
    ):
        self.parent = parent
        self.tag = tag
        self.first = position
        self.last = position
        self.container = (
            self if parent is None or tag in _CONTAINER_TAGS else parent.container
        )
        self.chars = 0
        self.has_headline = tag in ("h1", "main")
        self.kind = self.role = ROOT_ROLE
        self.is_furniture = tag in BOILERPLATE_TAGS
        label = tag
        self._siblings = {}
        if attributes:
            attr_values = {
                name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)
            }
            names = " ".join(
                attr_values.get(name, "") for name in ("class", "id", "role")
            )
            words = [
                word.lower()
                for word in _NAME_WORD_RE.findall(_MODIFIER_RE.sub("", names))
            ]
            is_hidden = "hidden" in attr_values or _HIDDEN_STYLE_RE.search(
                attr_values.get("style", "")
            )
            self.is_furniture |= bool(is_hidden) or not BOILERPLATE_NAMES.isdisjoint(
                words
            )
            label = " ".join([tag, *words[:2]])
        if parent is not None:
            sibling_idx = parent._siblings[label] = parent._siblings.get(label, 0) + (
                tag in _CONTAINER_TAGS
            )
            self.kind = _hash(label, parent.kind)
            self.role = _hash(f"{label} {sibling_idx}", parent.role)

    def lineage(self) -> list["Element"]:
        """Return this element and its ancestors, innermost first."""
        elements = [self]
        while elements[-1].parent is not None:
            elements.append(elements[-1].parent)
        return elements


class TextBlock:
    """A run of text, with its non-link character count (``prose``) and its hash (``token``)."""

    def __init__(self, element: Element, text: str, link_chars: int, position: int):
        self.element = element
        self.text = text
        self.place = position
        self.prose = max(len(text) - link_chars, 0)
        self.token = _hash(f">{text}", element.role)


class ParsedPage:
    """A page's ``elements`` and text ``blocks`` in document order. The first element is the root."""

    def __init__(self, source: str):
        self.elements = [Element(None, "", "", -1)]
        self.blocks = []
        self._top = self.elements[0]
        self._open = Counter()
        self._pending = []
        self._linked = 0
        in_link = False

        parts = [*_MARKUP_RE.split(source), None, "", "br", ""]
        for position in range(0, len(parts), 5):
            text, _, is_end_tag, tag, attributes = parts[position : position + 5]
            if text:
                text = (
                    html.unescape(_NUMERIC_CHAR_REF_RE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._pending.append(text)
                self._linked += in_link * len(text)
            tag = tag and tag.lower()
            if tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag in ("br", "hr"):
                self._end_block(position)
            elif tag in _BLOCK_TAGS and not is_end_tag:
                self._end_block(position)
                self._start(tag, attributes, position + 2)
            elif self._open[tag]:
                self._end_block(position)
                in_link = False
                while self._end(position + 1) != tag:
                    pass
        while self._top is not None:
            self._end(len(parts))
        self._mark_furniture()

    def _end_block(self, position: int) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            self.blocks.append(TextBlock(self._top, text, self._linked, position))
            self._top.chars += len(text)
        self._pending, self._linked = [], 0

    def _start(self, tag: str, attributes: str, position: int) -> None:
        while self._top.tag in _LEAF_TAGS or self._top.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._end(position - 1)
        self._top = Element(self._top, tag, attributes, position)
        self._open[tag] += 1
        self.elements.append(self._top)

    def _end(self, position: int) -> str:
        element, self._top = self._top, self._top.parent
        element.last = position
        self._open[element.tag] -= 1
        if self._top is not None:
            self._top.chars += element.chars
            self._top.has_headline |= element.has_headline
        return element.tag

    def _mark_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants, exempting article wrappers such as forms."""
        root, *elements = self.elements
        for element in elements:
            may_wrap = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
            is_wrapper_candidate = element.has_headline or (
                may_wrap and not root.has_headline
            )
            if is_wrapper_candidate and 2 * element.chars > root.chars:
                element.is_furniture = False
            element.is_furniture |= element.parent.is_furniture
