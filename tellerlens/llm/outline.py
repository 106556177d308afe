"""Parse a web page into a tree of block elements with text nodes as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML elements grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_PROSE_TAGS = frozenset(
    """audio button canvas datalist iframe label noscript object script select style svg template
    textarea title video""".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/ID keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar
    header masthead topbar banner footer contentinfo copyright legal
    sidebar aside complementary widget related recommended share sharing social
    notice alert alertdialog cookie cookies consent gdpr disclaimer dialog modal popup
    ad ads advert adverts advertisement advertising promo sponsor sponsored
    form search login signup subscribe newsletter
    comment comments reply replies respond responses""".split()
)

# Class names and IDs that indicate the main content.
ARTICLE_NAMES = frozenset("article content entry main post story".split())

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_STATE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node if `tag` is empty.

    `marks` holds an element's boilerplate markers. A text node stores its text fragments in
    `pieces`, its link count in `links` and the length of its link text in `link_chars`.
    """

    tag: str
    parent: "Node | None"
    marks: frozenset[str] = frozenset()
    pieces: list[str] = field(default_factory=list)
    links: int = 0
    link_chars: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    muted: bool
    link: int


def parse_outline(html: str) -> list[Node]:
    """Return a page's nodes in document order, starting with the body. Accepts any string."""
    parser = _OutlineParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    # Unparsed input starting with `<` is a tag or comment truncated at the end of the page.
    if not parser.rawdata.startswith("<"):
        parser.close()
    return parser.nodes


class _OutlineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None)]
        self.stack = [_OpenElement("", self.nodes[0], muted=False, link=0)]
        self.open_tags = Counter()
        self.run = None
        self.links_opened = self.link_counted = 0
        self.after_line_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "br":
            self._break_line()
        is_block = tag in BLOCK_TAGS and not self.stack[-1].muted
        if is_block:
            self.run = None
            while (current_tag := self.stack[-1].block.tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(current_tag)
        if tag in VOID_TAGS:
            return
        _, block, skip_text, link_id = self.stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        markers = _get_boilerplate_markers(
            tag, {} if self.open_tags["pre"] else attributes
        )
        if is_block:
            block = Node(_resolve_landmark_tag(tag, attributes), block, markers)
            self.nodes.append(block)
        elif tag == "a" and "href" in attributes:
            link_id = self.links_opened = self.links_opened + 1
        skip_text = (
            skip_text or tag in NON_PROSE_TAGS or (bool(markers) and not is_block)
        )
        self.stack.append(_OpenElement(tag, block, skip_text, link_id))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self.stack[-1].muted:
            self.run = None
        while self.open_tags[tag]:
            closed_tag = self.stack.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        _, block, skip_text, link_id = self.stack[-1]
        visible_chars = len(data.strip())
        if skip_text or not (visible_chars or self.run):
            return
        if self.run is None or self.run.parent is not block:
            self.run = Node("", block)
            self.nodes.append(self.run)
        self.run.pieces.append(data)
        if visible_chars:
            self.after_line_break = False
            if link_id:
                self.run.link_chars += visible_chars
                self.run.links += link_id != self.link_counted
                self.link_counted = link_id

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on unknown types."""
        return self.parse_bogus_comment(start, report)

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and a second consecutive one as a paragraph break."""
        self.handle_data(" ")
        if self.after_line_break:
            self.run = None
        self.after_line_break = True


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = BOILERPLATE_TAGS & {tag}
    if not attributes:
        return markers
    # A heading's ID is usually a slug of its text, so it does not indicate a role.
    attrs_to_check = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    )
    names = " ".join(
        attributes.get(attribute, "") for attribute in attrs_to_check
    ).split()
    is_article = tag == "main" or not ARTICLE_NAMES.isdisjoint(names)
    for name in names:
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        # Names like `has-sidebar`, or `comments-open` on a post, describe a state, not a role.
        is_state = name.startswith(_STATE_PREFIXES) or (is_article and len(words) > 1)
        is_article_header = len(words) > 1 and words - ARTICLE_NAMES == {"header"}
        if not (is_state or is_article_header):
            markers |= BOILERPLATE_NAMES & words
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(attributes.get("style", "")):
        markers |= {"hidden"}
    return markers


def _resolve_landmark_tag(tag: str, attributes: dict[str, str]) -> str:
    """Return a generic container's ARIA role if it is `article` or `main`, otherwise the tag."""
    role = attributes.get("role")
    return role if tag in ("div", "section") and role in ("article", "main") else tag
