"""Tokenize possibly malformed HTML into tags and text nodes, each with its element context."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from operator import attrgetter
from typing import NamedTuple


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories, based on the HTML standard.
HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "blockquote br caption figcaption figure hgroup hr p pre"
)
LIST_TAGS = _name_set("dd dl dt li ol table tbody td tfoot th thead tr ul")
LAYOUT_TAGS = _name_set(
    "address article aside body center details dialog div fieldset footer form header html legend "
    "main menu nav section summary"
)
_BLOCK_TAGS = PROSE_TAGS | LIST_TAGS | LAYOUT_TAGS
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_NON_RENDERED_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_IMPLICITLY_CLOSED_BY = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th", "tr"),
    "th": ("td", "th", "tr"),
    "tr": ("tr",),
    "p": _BLOCK_TAGS - {"br"},
}

# Boilerplate indicators: tag names, and keywords in a class, id or role attribute.
_BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form header menu nav select svg template"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
# A class containing one of these keywords describes the page or its topic, not the element.
_MODIFIER_KEYWORDS = _name_set("category has no tag with without")

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_CLOSING_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_CHARREF_RE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its classification flags and word counts.

    ``is_furniture`` marks boilerplate. ``words`` counts all words, while ``prose`` excludes those
    in links and boilerplate. Both counts include descendants.
    """

    name: str
    parent: "Element | None" = None
    block: "Element | None" = None
    role: str = ""
    is_link: bool = False
    is_furniture: bool = False
    is_inset: bool = False
    in_article: bool = False
    holds_headline: bool = False
    holds_main: bool = False
    words: int = 0
    prose: int = 0


class Token(NamedTuple):
    """A start or end tag of ``element`` (empty ``text``), or a text node directly inside it.

    Tokens with the same ``line`` lie between the same two block-level tags.
    """

    element: Element
    line: int
    text: str = ""
    words: int = 0


@dataclass
class Page:
    tokens: list[Token] = field(default_factory=list)
    marks_article: bool = False

    def lines(self) -> dict[int, str]:
        """Return non-boilerplate text by line, collapsing whitespace and dropping empty lines."""
        parts_by_line: dict[int, list[str]] = {}
        for element, line, text, _ in self.tokens:
            if text and not element.is_furniture:
                parts_by_line.setdefault(line, []).append(text)
        normalised = (
            (line, " ".join("".join(parts).split()))
            for line, parts in parts_by_line.items()
        )
        return {line: text for line, text in normalised if text}


def _parse_attributes(element: Element, source: str) -> None:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(source)
    }
    if attrs.get("role") in ("article", "main"):
        element.role = attrs["role"]
    elif attrs.get("itemprop") == "articleBody":
        element.role = "article"
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [part.lower() for part in _NAME_PART_RE.findall(name)]
        if not _BOILERPLATE_KEYWORDS.isdisjoint(
            parts
        ) and _MODIFIER_KEYWORDS.isdisjoint(parts[:-1]):
            element.is_furniture = True
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_RE.search(attrs.get("style", "")):
        element.is_furniture = True


class _PageParser:
    """Parser that tracks open elements and closes those whose end tag is implied or missing."""

    def __init__(self) -> None:
        self.current = Element("")
        self.current.block = self.current
        self.elements, self.tokens = [self.current], []
        self.open_names: Counter[str] = Counter()
        self.line = 0

    def text(self, source: str) -> None:
        text = (
            unescape(_LONG_CHARREF_RE.sub(r"&#\1", source)) if "&" in source else source
        )
        # Estimate the word count from the text length for languages written without spaces.
        word_count = max(len(text.split()), len(text.strip()) // 12)
        self.current.words += word_count
        self.tokens.append(Token(self.current, self.line, text, word_count))

    def open(self, name: str, attributes: str) -> None:
        while name in _IMPLICITLY_CLOSED_BY.get(self.current.block.name, ()):
            self.close(self.current.block.name)
        parent = self.current
        element = Element(
            name, parent, parent.block, is_link=parent.is_link or name == "a"
        )
        element.is_furniture = name in _BOILERPLATE_TAGS
        if name in _BLOCK_TAGS and name not in _VOID_TAGS:
            element.block = element
        if name in ("article", "main"):
            element.role = name
        if attributes:
            _parse_attributes(element, attributes)
        self.elements.append(element)
        self._tag(element)
        if name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or name == "a" or attributes[-1:] != "/"
        ):
            self.current = element
            self.open_names[name] += 1

    def close(self, name: str) -> None:
        if name in ("body", "html"):
            return
        if not self.open_names[name]:
            self.line += name in ("br", "p")
            return
        while name in _BLOCK_TAGS or self.current.block is not self.current:
            closed, self.current = self.current, self.current.parent
            self.open_names[closed.name] -= 1
            self._tag(closed)
            if closed.name == name:
                return

    def _tag(self, element: Element) -> None:
        self.line += element.name in _BLOCK_TAGS
        self.tokens.append(Token(element, self.line))


def _propagate_boilerplate(elements: list[Element]) -> None:
    """Propagate boilerplate flags to descendants, ignoring flags set on content wrappers.

    An element is a wrapper if it is the body, contains the main element, or contains the headline
    and either is an article or has most of the page's words. Headings in an article's own header
    do not inherit the flag.
    """
    root, *descendants = elements
    direct_word_counts = [element.words for element in elements]
    for element in reversed(descendants):
        element.holds_headline |= element.name == "h1"
        element.holds_main |= element.role == "main" or element.name in ("body", "html")
        element.parent.words += element.words
        element.parent.holds_headline |= element.holds_headline
        element.parent.holds_main |= element.holds_main
    for element in descendants:
        parent = element.parent
        is_main_content = element.role == "article" or 2 * element.words > root.words
        contains_article = element.holds_headline and is_main_content
        is_wrapper = element.holds_main or (
            contains_article and element.name != "header"
        )
        is_title = (
            element.name in HEADING_TAGS
            and parent.name == "header"
            and parent.parent.role == "article"
            and not parent.parent.is_furniture
        )
        inherits_boilerplate = parent.is_furniture and not is_title
        element.is_furniture = inherits_boilerplate or (
            element.is_furniture and not is_wrapper
        )
    for element, word_count in zip(reversed(elements), reversed(direct_word_counts)):
        element.prose += 0 if element.is_furniture or element.is_link else word_count
        if element.parent:
            element.parent.prose += element.prose


def _mark_insets(elements: list[Element]) -> None:
    """Flag boilerplate elements located between two sibling text blocks."""
    pending_by_parent: dict[Element, list[Element]] = {}
    for element in elements[1:]:
        if element.is_furniture and element.parent in pending_by_parent:
            pending_by_parent[element.parent].append(element)
        elif element.prose and element.name not in LAYOUT_TAGS:
            for inset in pending_by_parent.get(element.parent, ()):
                inset.is_inset = True
            pending_by_parent[element.parent] = []


def _mark_article(elements: list[Element]) -> bool:
    """Flag the article declared in the markup, ignoring teasers. Return whether one was found."""
    root, *descendants = elements
    for role in ("article", "main"):
        candidates = (
            element for element in descendants if element.role == role and element.prose
        )
        best = max(candidates, key=attrgetter("holds_headline", "prose"), default=None)
        if best and (best.holds_headline or 3 * best.prose >= root.prose):
            for element in descendants:
                element.in_article = element is best or element.parent.in_article
            return True
    return False


def read_page(html: str) -> Page:
    """Parse a page into its visible tokens in linear time. Malformed markup never raises."""
    parser, position = _PageParser(), 0
    while match := _MARKUP_RE.search(html, position):
        if match.start() > position:
            parser.text(html[position : match.start()])
        position = match.end()
        closing_slash, name, attributes = match.groups("")
        name = name.lower()
        if closing_slash:
            parser.close(name)
        elif name in _NON_RENDERED_TAGS:
            if attributes[-1:] != "/":
                position = _CLOSING_TAG_PATTERNS[name].search(html, position).start()
        elif name and name != "head":
            parser.open(name, attributes)
    if position < len(html):
        parser.text(html[position:])
    _propagate_boilerplate(parser.elements)
    _mark_insets(parser.elements)
    return Page(parser.tokens, _mark_article(parser.elements))
