"""Parse a web page into leaf blocks: the runs of text between block-level tags.

The parser runs in linear time and accepts any input, including unclosed, unmatched or truncated tags.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

# Block-level tags grouped by layout type ("shape").
SHAPES = {
    "box": """div section article main header footer nav aside form fieldset details dialog address
        center hgroup hr""",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl menu",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "quote": "blockquote",
    "code": "pre",
    "figure": "figure figcaption caption",
    "control": "select option button",
}
# Semantic roles, mapped to the tags, ARIA roles and class or id keywords that indicate them.
ROLES = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": """ad ads adbox adslot adunit advert adverts advertisement advertising sponsor
        sponsored promo""",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup paywall banner",
    "form": "form select button search newsletter subscribe signup login",
    "sidebar": "aside sidebar side complementary widget related recommended share sharing social",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar tags",
    "footer": "footer foot contentinfo copyright legal",
    "header": "header masthead topbar",
    "article": "article post entry story",
    "main": "main content",
}
CONTENT_ROLES = ("article", "main")
# Keywords from `ROLES` that also match as substrings, as in "cookiebar".
ROLE_STEMS = (
    "comments advert sponsor cookie newsletter sidebar navbar menu breadcrumb footer"
)

SHAPE_BITS = {shape: 1 << bit for bit, shape in enumerate(SHAPES)}
ROLE_BITS = {role: 1 << bit for bit, role in enumerate(ROLES, len(SHAPES))}
CONTENT_MASK = sum(ROLE_BITS[role] for role in CONTENT_ROLES)
BOILERPLATE_MASK = sum(ROLE_BITS.values()) - CONTENT_MASK

_SHAPE_OF_TAG = {
    tag: SHAPE_BITS[shape] for shape, tags in SHAPES.items() for tag in tags.split()
}
_ROLE_OF_WORD = {
    word: ROLE_BITS[role] for role, words in ROLES.items() for word in words.split()
}
_CONTAINER_MASK = SHAPE_BITS["box"] | SHAPE_BITS["cell"]
_HEADING_MASK = SHAPE_BITS["title"] | SHAPE_BITS["heading"]
# Roles that can also appear on a full-page wrapper element.
_LAYOUT_ROLE_MASK = ROLE_BITS["form"] | ROLE_BITS["sidebar"]
# Open elements implicitly closed by each start tag. Any block-level tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_WHOLE_PAGE_TAGS = ("html", "head", "body")
# Text in these tags is fallback content, rendered only if the browser cannot display the element.
_FALLBACK_TAGS = ("audio", "video", "canvas", "object")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*"""
_TOKEN = re.compile(
    rf"""([^<]+)
      | <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])(?![^<>]*/>)
            .*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
      | <[!?/][^>]*>?
      | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ROLE_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STEM = re.compile("|".join(ROLE_STEMS.split()))
# Names such as "has-sidebar" and "category-social" describe a state or a topic, not a role.
_QUALIFIER = re.compile(r"(?<![a-z])(?:has|with|without|no|category|tag)[-_][\w-]+")
_ANCHOR = re.compile(r"""href\s*=\s*["']?#\w""", re.IGNORECASE)
_HIDDEN = re.compile(
    r"""display\s*:\s*none|\shidden\s*(?:=|/?$|\s[\w-]+=)""", re.IGNORECASE
)
_OVERLONG_REFERENCE = re.compile(r"&#0*[1-9]\d{7,};?")
_LEADING_ZEROS = re.compile(r"&#0+(?=\d)")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. `path` holds its and its ancestors' shape and role bits; `inside`, its subtree's."""

    tag: str
    parent: Element | None
    shape: int = 0
    role: int = 0
    hidden: bool = False
    depth: int = 0
    path: int = 0
    inside: int = 0
    holds_main: bool = False
    plain_chars: int = 0
    container: Element | None = None


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int


def leaf_blocks(page: str) -> list[Block]:
    """Return visible, non-empty blocks in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    for text, _, closing, tag, attributes, bracket in _TOKEN.findall(page):
        if text or bracket:
            parser.add_text(text or bracket)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.end_block()
    _propagate_tree_stats(parser.elements)
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.elements = [Element("", None, SHAPE_BITS["box"])]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._texts: list[str] = []
        # Parent element of the current link. Closing it also ends an unclosed link.
        self._link_parent: Element | None = None
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        if self._current.hidden or not (self._texts or text.strip()):
            return
        if "&" in text:
            text = html.unescape(
                _LEADING_ZEROS.sub("&#", _OVERLONG_REFERENCE.sub("\ufffd", text))
            )
        self._texts.append(text)
        if self._link_parent:
            self._link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        shape = _SHAPE_OF_TAG.get(tag, 0)
        if tag == "a":
            is_anchor = self._current.shape & _HEADING_MASK and _ANCHOR.search(
                attributes
            )
            is_link = "href" in attributes.lower() and not is_anchor
            self._link_parent = self._current if is_link else None
        elif tag == "br":
            self.add_text(" ")
        elif shape:
            self.end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        if tag in _VOID_TAGS or tag in _WHOLE_PAGE_TAGS:
            return

        hidden = tag in _FALLBACK_TAGS or bool(
            attributes and _HIDDEN.search(attributes)
        )
        # Infer a role for an inline element only if it is not part of a text run.
        is_standalone = shape or (
            not self._texts and self._current.shape == SHAPE_BITS["box"]
        )
        role = _infer_role(tag, attributes) if is_standalone else 0
        if shape or hidden or role & BOILERPLATE_MASK:
            self._current = Element(
                tag, self._current, shape, role, hidden or self._current.hidden
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_parent = None
        if tag in _SHAPE_OF_TAG:
            self.end_block()
        if self._open[tag]:
            while self._leave() != tag:
                continue

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(Block(self._current, text, link_chars))
            self._current.plain_chars += len(text) - link_chars
        self._texts, self._link_chars = [], 0

    def _leave(self) -> str:
        element = self._current
        if element.shape or not element.hidden:
            self.end_block()
        if element is self._link_parent:
            self._link_parent = None
        self._current = element.parent
        self._open[element.tag] -= 1
        return element.tag


def _infer_role(tag: str, attributes: str) -> int:
    """Return the bit of the first matching role in `ROLES`, e.g. comments for "post-comments"."""
    role_mask = _ROLE_OF_WORD.get(tag, 0)
    is_heading = _SHAPE_OF_TAG.get(tag, 0) & _HEADING_MASK
    for attribute, value in _ROLE_ATTRIBUTE.findall(attributes) if attributes else ():
        # Skip heading ids, which are slugs of the heading text.
        if is_heading and attribute.lower() == "id":
            continue
        names = _QUALIFIER.sub("", value)
        for word in _NAME_WORD.findall(names) + _STEM.findall(names):
            role_mask |= _ROLE_OF_WORD.get(word.lower(), 0)
    if is_heading:
        role_mask &= ~ROLE_BITS["header"]
    return role_mask & -role_mask


def _wraps_article(element: Element, page_chars: int) -> bool:
    """Return whether the element contains the article, even if named e.g. "content-sidebar"."""
    if element.holds_main:
        return True
    has_content = (element.inside | _ROLE_OF_WORD.get(element.tag, 0)) & CONTENT_MASK
    is_page_wrapper = (
        element.role & _LAYOUT_ROLE_MASK and 2 * element.plain_chars > page_chars
    )
    return bool(
        element.inside & SHAPE_BITS["title"] and (has_content or is_page_wrapper)
    )


def _propagate_tree_stats(elements: list[Element]) -> None:
    """Aggregate sizes bottom-up and propagate paths top-down. Parents must precede their children."""
    root, *descendants = elements
    page_chars = sum(element.plain_chars for element in elements)
    for element in reversed(descendants):
        element.holds_main |= element.tag == "main"
        if _wraps_article(element, page_chars):
            element.role = (
                element.role & CONTENT_MASK
                or _ROLE_OF_WORD.get(element.tag, 0) & CONTENT_MASK
            )
        element.parent.holds_main |= element.holds_main
        element.inside |= element.shape | element.role
        element.parent.inside |= element.inside
        element.parent.plain_chars += element.plain_chars
    root.container = root
    for element in descendants:
        parent = element.parent
        element.depth = parent.depth + 1
        element.path = parent.path | element.shape | element.role
        element.container = (
            parent if parent.shape & _CONTAINER_MASK else parent.container
        )
