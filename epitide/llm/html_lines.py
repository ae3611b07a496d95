"""Parse HTML into lines, one per text block, using the standard library's event-driven parser."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that contain prose, and containers that group those blocks into page regions.
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_CONTAINER_TAGS = frozenset("article body center div html main section td".split())

# Elements whose content is never rendered as page text, and those that are never main content.
_IGNORED_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= set(
    "address br details dl fieldset figure hgroup hr ol summary table tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps each start tag to the open blocks it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th", "tr"), {"td", "th"}),
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disqus footer header
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" do not describe the element's own role.
_NON_ROLE_PATTERN = re.compile(r"(?:^|[-_])(?:category|has|no|tag|with)[-_]")
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Numeric character references far beyond any code point, which the parser can fail to convert.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Container:
    """An element that groups blocks, spanning lines ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    style: str
    parent: "Container | None"
    first: int
    end: int | None = None


@dataclass(frozen=True, slots=True)
class Line:
    """A block's text, the number of tags since the previous line, and its location in the page.

    ``furniture`` is the innermost enclosing boilerplate element, if any.
    """

    text: str
    tags: int
    link_chars: int
    block: str
    container: Container
    in_article: bool
    furniture: Container | None
    is_byline: bool

    @property
    def is_furniture(self) -> bool:
        return self.is_byline or self.furniture is not None

    @property
    def plain_chars(self) -> int:
        return 0 if self.is_furniture else max(len(self.text) - self.link_chars, 0)


@dataclass(slots=True)
class _Element:
    """An open element and the state its children inherit.

    ``home`` is the container for its direct text, and ``inner`` is the container for nested blocks.
    """

    tag: str
    block: str
    home: Container
    inner: Container
    unseen: bool = False
    furniture: Container | None = None
    in_link: bool = False
    in_article: bool = False
    in_title_area: bool = False


class _LineParser(HTMLParser):
    """Streaming parser that tracks only open elements and tolerates missing or unmatched end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = Container("html", "", None, 0)
        self.lines: list[Line] = []
        self._open = [_Element("", "", root, root)]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._tags = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._open[-1].block == "p":
                self._close("p")
            if self._open[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].block)
        elif tag == "a" and self._open[-1].tag == "a":
            self._close(tag)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._parts.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do; older parsers would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            element = self._open[-1]
            location = (
                element.block,
                element.home,
                element.in_article,
                element.furniture,
            )
            is_byline = element.in_title_area and element.block not in HEADING_TAGS
            self.lines.append(
                Line(text, self._tags, self._link_chars, *location, is_byline)
            )
            self._tags = 0
        self._parts, self._link_chars = [], 0

    def _element(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_main = "main" in (tag, attributes.get("role"))
        element = _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            parent.inner if tag in _BLOCK_TAGS else parent.home,
            parent.inner,
            parent.unseen or tag in _IGNORED_TAGS or _is_hidden(attributes),
            None if is_main else parent.furniture,
            (parent.in_link and tag not in PROSE_TAGS)
            or (tag == "a" and "href" in attributes),
            parent.in_article or is_main or tag == "article",
            parent.in_title_area,
        )
        if tag in _CONTAINER_TAGS:
            element.inner = Container(
                tag, attributes.get("class", ""), parent.inner, len(self.lines)
            )
            if tag not in ("div", "td"):
                element.home = element.inner

        # In a code block, classes such as "comment" are for syntax highlighting.
        is_exempt = is_main or tag in ("html", "body") or parent.block == "pre"
        roles = set() if is_exempt else _get_boilerplate_roles(tag, attributes)
        if roles == {"header"} and parent.in_article:
            element.in_title_area = True
        elif roles and tag in _BLOCK_TAGS:
            element.furniture = Container(tag, "", parent.furniture, len(self.lines))
        elif roles:
            element.unseen = True
        return element

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_line()
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            if element.tag in _CONTAINER_TAGS:
                element.inner.end = len(self.lines)
            if element.furniture not in (None, self._open[-1].furniture):
                element.furniture.end = len(self.lines)
            if element.tag == tag:
                return


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _get_boilerplate_roles(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate roles indicated by an element's tag, class, id and role.

    Heading ids are ignored because they are just anchors generated from the heading text.
    """
    attribute_names = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    tokens = " ".join(attributes.get(name, "") for name in attribute_names).split()
    parts = _NAME_PART_PATTERN.findall(
        " ".join(token for token in tokens if not _NON_ROLE_PATTERN.search(token))
    )
    roles = ({tag} & _BOILERPLATE_TAGS) | (
        set(map(str.lower, parts)) & _BOILERPLATE_KEYWORDS
    )
    return roles - {"header"} if tag in HEADING_TAGS else roles


def _find_page_wrapper(lines: list[Line]) -> Container | None:
    """Find a page wrapper misclassified as boilerplate, if excluding it would leave no text.

    The wrapper must contain the headline and either that headline's article or the whole page.
    """
    if any(line.plain_chars for line in lines):
        return None
    for line in lines:
        wrapper = line.furniture
        if line.block == "h1" and wrapper and wrapper.tag in _CONTAINER_TAGS | {"form"}:
            if line.in_article or (
                wrapper.first == 0 and wrapper.end in (None, len(lines))
            ):
                return wrapper
    return None


def parse_html_lines(html: str) -> list[Line]:
    """Return a page's visible text blocks, decoding character references and collapsing whitespace."""
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html))
    parser.close()
    parser.end_line()
    if wrapper := _find_page_wrapper(parser.lines):
        return [
            replace(line, furniture=None) if line.furniture is wrapper else line
            for line in parser.lines
        ]
    return parser.lines
