"""Parse a web page into text blocks annotated with metadata from the markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from html.parser import HTMLParser

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Elements whose content is not body text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, ARIA roles, and class or id keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright discussion foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe teaser toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes and ids with these prefixes describe an element's topic or layout, not its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")


class Role(Enum):
    """The semantic role of an element, inferred from its tag and attributes."""

    PLAIN = auto()
    UNSEEN = auto()
    FURNITURE = auto()
    HEADER = auto()
    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()


@dataclass
class Block:
    """A text block. ``distance`` is the number of block-level tags since the previous block."""

    text: str
    link_density: float
    heading_level: int
    distance: int


@dataclass
class Element:
    """An HTML element spanning blocks ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    role: Role
    start: int
    stop: int = 0
    holds_main: bool = False


@dataclass
class Page:
    """A parsed page: blocks in document order, and elements with a role in post-order."""

    blocks: list[Block] = field(default_factory=list)
    marked: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks.

    Unmatched end tags are ignored, and unclosed elements end with their parent or the page.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.page


def _get_class_and_id_words(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Tokenize an element's classes and id. Skip heading ids, which only repeat the heading."""
    element_id = "" if tag in _HEADINGS else attributes.get("id")
    names = f"{attributes.get('class') or ''} {element_id or ''}".split()
    semantic_names = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    return {
        word.lower()
        for name in semantic_names
        for word in _NAME_WORD_PATTERN.findall(name)
    }


def _infer_role(tag: str, attributes: dict[str, str | None], in_code: bool) -> Role:
    """Infer an element's role. In code, classes like ``comment`` are only syntax highlighting."""
    style = attributes.get("style") or ""
    aria_role = attributes.get("role")
    if tag in ("html", "body"):
        return Role.PLAIN
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(style)
    ):
        return Role.UNSEEN
    if "main" in (tag, aria_role):
        return Role.MAIN
    use_class_and_id = attributes and (tag in _BLOCK_TAGS or not in_code)
    words = _get_class_and_id_words(tag, attributes) if use_class_and_id else set()
    if (
        tag in _BOILERPLATE_TAGS
        or aria_role in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_WORDS
    ):
        return Role.FURNITURE if tag in _BLOCK_TAGS else Role.UNSEEN
    if tag == "header" or (tag in _BLOCK_TAGS and "header" in words):
        return Role.HEADER
    if "article" in (tag, aria_role):
        return Role.ARTICLE
    return Role.CONTENT if tag in _BLOCK_TAGS and words & _CONTENT_WORDS else Role.PLAIN


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._stack: list[Element] = []
        self._block_tags: list[str] = []
        self._open: Counter[str | Role] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._distance = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        if tag == "a":
            self.handle_endtag("a")
        while self._block_tags and tag in _IMPLICITLY_CLOSED_BY.get(
            self._block_tags[-1], ()
        ):
            self._pop()
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag not in _VOID_TAGS:
            in_code = bool(self._open["pre"] or self._open["code"])
            element = Element(
                tag, _infer_role(tag, dict(attrs), in_code), len(self.page.blocks)
            )
            self._stack.append(element)
            self._block_tags += [tag] * (tag in _BLOCK_TAGS)
            self._open[tag] += 1
            self._open[element.role] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[Role.UNSEEN]:
            self._parts.append(data)
            self._after_break &= not data.strip()
            if self._open["a"]:
                self._link_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise an error."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._stack:
            self._pop()
        self._end_block()

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _pop(self) -> Element:
        element = self._stack.pop()
        self._open[element.tag] -= 1
        self._open[element.role] -= 1
        if element.tag in _BLOCK_TAGS:
            self._end_block()
            self._block_tags.pop()
        element.stop = len(self.page.blocks)
        if self._stack:
            self._stack[-1].holds_main |= (
                element.holds_main or element.role is Role.MAIN
            )
        if element.role is not Role.PLAIN and element.stop > element.start:
            self.page.marked.append(element)
        return element

    def _end_block(self) -> None:
        if self._open[Role.UNSEEN]:
            return
        if words := "".join(self._parts).split():
            text = " ".join(words)
            tag = self._block_tags[-1] if self._block_tags else ""
            level = int(tag[1]) if tag in _HEADINGS else 0
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.page.blocks.append(Block(text, link_density, level, self._distance))
            self._distance = 0
        self._parts, self._link_chars = [], 0
        self._distance += 1
