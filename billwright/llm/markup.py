"""Strip HTML markup from a web page, producing one line per text block."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Matches all non-text markup. Unterminated constructs extend to the end of the page, so no input is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Truncate decimal references to eight digits: that already exceeds the Unicode range, and thousands would break int().
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section table td th".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Elements that are implicitly closed by the next start tag of the same name.
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, main content, or a generic layout container.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion
    related replies share sharing sidebar social sponsor sponsored subscribe widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_LAYOUT_WORDS = _CONTENT_WORDS | frozenset(
    """area articles bar block body bottom box buttons container form icons item left links list page panel posts
    primary right section signup site slot stories text thread top unit user wrap wrapper""".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_SPLIT_PATTERN = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
ARTICLE_RANK = 3
_LANDMARK_RANKS = {"main": 2, "article": ARTICLE_RANK}


class Role(IntEnum):
    """Boilerplate level inferred from markup: 'ad-slot' is boilerplate by name, while 'related-work' is only suspect."""

    TEXT = 0
    SUSPECT = 1
    NAMED_FURNITURE = 2
    FURNITURE = 3


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its nearest ``block``, nearest container (``box``) and main-content ``landmark``."""

    tag: str
    classes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    box: "Element | None" = None
    landmark: "Element | None" = None
    rank: int = 0
    unseen: bool = False
    in_link: bool = False
    role: Role = Role.TEXT
    wraps_title: bool = False


class Line(NamedTuple):
    """A block's text, its link character count, and the container boundaries crossed since the previous line."""

    text: str
    link_chars: int
    crossed: int
    element: Element


def _tokenize_attributes(attributes: dict[str, str]) -> list[set[str]]:
    """Split each class, id, role and itemprop name into a set of lowercase tokens."""
    joined_values = " ".join(
        attributes.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    return [
        set(_NAME_SPLIT_PATTERN.sub(" ", name).lower().split())
        for name in joined_values.split()
    ]


def _infer_role_from_names(name_tokens: list[set[str]]) -> Role:
    remaining_tokens = [
        tokens - _BOILERPLATE_WORDS
        for tokens in name_tokens
        if tokens & _BOILERPLATE_WORDS
    ]
    return max(
        (
            Role.NAMED_FURNITURE if tokens <= _LAYOUT_WORDS else Role.SUSPECT
            for tokens in remaining_tokens
        ),
        default=Role.TEXT,
    )


def _resolve_role(element: Element) -> Role:
    """Apply role inheritance. Wrappers around an <h1> or <main> are treated as layout, regardless of class or id."""
    if element.tag == "main":
        return Role.TEXT
    is_layout = element.wraps_title and (
        element.role < Role.FURNITURE or element.tag == "form"
    )
    return element.parent.role if is_layout else max(element.role, element.parent.role)


class _MarkupStripper:
    def __init__(self):
        root = Element("")
        root.block = root.box = Element("body")
        root.box.box = root.box
        self.lines: list[Line] = []
        self.elements: list[Element] = []
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._link_chars = 0
        self._holder = None
        self._after_break = False
        self._left = self._entered = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        is_block = tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS
        if is_block or tag == "br" and self._after_break:
            self.end_line()
        if is_block and self._open_tags["p"]:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS and not (
            tag in _IGNORED_TAGS and raw_attributes.endswith("/")
        ):
            attributes = {
                name.lower(): value
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
            }
            self.elements.append(self._element(tag, attributes))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1
            self._entered += tag in _CONTAINER_TAGS

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._open[-1]
        classes = attributes.get("class") or attributes.get("id", "")
        element = Element(
            tag, classes, parent, parent.block, parent.box, parent.landmark, parent.rank
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        element.unseen, element.in_link = (
            parent.unseen or is_hidden,
            parent.in_link or tag == "a" and "href" in attributes,
        )
        name_tokens = (
            _tokenize_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else []
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and parent.rank
        )
        element.role = (
            Role.FURNITURE if is_boilerplate else _infer_role_from_names(name_tokens)
        )
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            element.block = element
        if tag in _CONTAINER_TAGS:
            element.box = element
            rank = _LANDMARK_RANKS.get(tag) or int(
                not element.role
                and any(tokens & _CONTENT_WORDS for tokens in name_tokens)
            )
            if rank > parent.rank:
                element.landmark, element.rank = element, rank
        while tag in ("h1", "main") and parent and not parent.wraps_title:
            parent.wraps_title, parent = True, parent.parent
        return element

    def close(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _PARAGRAPH_TAGS or closed_tag in _CONTAINER_TAGS:
                self.end_line()
            if closed_tag in _CONTAINER_TAGS:
                self._left, self._entered = self._left + (not self._entered), max(
                    self._entered - 1, 0
                )

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.unseen:
            text = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", raw_text))
            self._parts.append(text)
            if not text.isspace():
                self._holder, self._after_break = element.block, False
                self._link_chars += element.in_link and len(" ".join(text.split()))

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._link_chars, self._left + self._entered, self._holder)
            )
            self._left = self._entered = 0
        self._parts, self._link_chars = [], 0


def strip_markup(html: str) -> list[Line]:
    """Return the page's text blocks in document order, excluding hidden content."""
    stripper, position = _MarkupStripper(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        stripper.add_text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            stripper.close(match["tag"].lower())
        elif match["tag"]:
            stripper.open(match["tag"].lower(), match["attributes"])
    stripper.add_text(html[position:])
    stripper.end_line()
    for element in stripper.elements:
        element.role = _resolve_role(element)
    return stripper.lines
