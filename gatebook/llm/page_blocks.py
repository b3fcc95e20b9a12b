"""Parse a web page into text blocks, each with its position in the element tree.

The single-pass parser tolerates the same malformed HTML as browsers: unclosed and unmatched tags,
unquoted attributes and truncated pages. A page is parsed again only if its article turns out to be
inside elements misclassified as boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | [!?/][^>]*>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#[0-9]{100,};?")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML tags grouped by their role in a page.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt
    ruby s samp small span strike strong sub sup time tt u var""".split()
)
VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote li dd dt td th".split())
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Open elements that each start tag implicitly closes. Any block-level tag closes a paragraph.
CLOSED_BY = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Keywords in a class, id or role that indicate the article, boilerplate or just a layout modifier.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination paywall popup promo recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe teaser
    teasers toolbar topbar trending widget""".split()
)
# Prefixes and suffixes attached directly to those keywords, as in "sitefooter" or "adbox".
AFFIX_PATTERN = re.compile(
    "^(?:left|main|page|right|site|sub|top|user)(?=.)"
    "|(?<=.)(?:area|bar|block|box|container|form|links|list|slot|unit|wrap|wrapper)$"
)
LAYOUT_KEYWORDS = frozenset("has no with without".split())
# Headings that mark the rest of their parent element as reader comments or related links.
APPENDIX_HEADING_PATTERN = re.compile(
    r"""(\d+\s|readers?'?\s)?(comments?|kommentare|commentaires|comentarios)\W*\d*\W*
      | \d+\s(replies|responses) | leave\sa\s(comment|reply) | related\s(articles|posts|stories)""",
    re.IGNORECASE | re.VERBOSE,
)
# Characters per line. Blocks longer than one line count as prose.
LINE_CHARS = 80


class Zone(IntEnum):
    """The page region of a block, inferred from its enclosing elements."""

    PLAIN = 0
    ARTICLE = 1
    ARTICLE_HEADER = 2
    FORM = 3
    FRAME = 4
    UNSEEN = 5


class Element(NamedTuple):
    """An open element, identified by its start offset (``number``).

    ``article`` and ``frame`` identify its innermost article and boilerplate or form container.
    """

    tag: str
    number: int
    zone: Zone
    article: int | None = None
    frame: int | None = None


class Block(NamedTuple):
    """A run of text with ``depth`` ancestors, ``shared`` of them common to the previous block."""

    text: str
    link_share: float
    tag: str
    zone: Zone
    article: int | None
    frame: int | None
    parent: int
    depth: int
    shared: int

    @property
    def prose(self) -> int:
        """The number of characters in excess of ``LINE_CHARS``."""
        return max(len(self.text) - LINE_CHARS, 0)


@lru_cache(maxsize=4096)
def _zone_from_names(names: str) -> Zone:
    zone = Zone.PLAIN
    for name in names.split():
        words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & LAYOUT_KEYWORDS or name.startswith(("category-", "tag-")):
            continue
        if words & BOILERPLATE_KEYWORDS == {"header"} and words & ARTICLE_KEYWORDS:
            return Zone.ARTICLE_HEADER
        if (
            words | {AFFIX_PATTERN.sub("", word) for word in words}
        ) & BOILERPLATE_KEYWORDS:
            return Zone.FRAME
        if words & ARTICLE_KEYWORDS or words and words <= {"main", "content"}:
            zone = Zone.ARTICLE
    return zone


def _zone_from_attributes(tag: str, attributes: str) -> Zone:
    """Infer a zone from attributes. Heading names are ignored, as they just repeat the text."""
    if not attributes or tag in ("html", "body"):
        return Zone.PLAIN
    parsed_attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    if "hidden" in parsed_attrs or HIDDEN_STYLE_PATTERN.search(
        parsed_attrs.get("style", "")
    ):
        return Zone.UNSEEN
    names = [parsed_attrs.get(name, "") for name in ("class", "id", "role", "itemprop")]
    if parsed_attrs.get("aria-label", "").isalpha():
        names.append(parsed_attrs["aria-label"])
    return Zone.PLAIN if tag in HEADING_TAGS else _zone_from_names(" ".join(names))


def _resolve_zone(tag: str, attribute_zone: Zone, parent_zone: Zone) -> Zone:
    """Resolve an element's zone from its tag, its attributes and its parent's zone."""
    if Zone.UNSEEN in (attribute_zone, parent_zone) or tag in IGNORED_TAGS:
        return Zone.UNSEEN
    if tag == "main":
        return Zone.ARTICLE
    if tag == "header" and parent_zone is Zone.ARTICLE:
        return Zone.ARTICLE_HEADER
    if tag in BOILERPLATE_TAGS or Zone.FRAME in (attribute_zone, parent_zone):
        return Zone.FRAME
    if tag == "form":
        return Zone.FORM
    if tag == "article" or tag in HEADING_TAGS and parent_zone is Zone.ARTICLE_HEADER:
        return Zone.ARTICLE
    return attribute_zone or parent_zone


class _BlockParser:
    """Track open elements and buffer text into blocks. Wrappers inherit their parent's zone."""

    def __init__(self, wrappers: Container[int]) -> None:
        self.wrappers = wrappers
        self.outer_frames: dict[int, int | None] = {}
        self.blocks: list[Block] = []
        self.open = [Element("", -2, Zone.PLAIN), Element("", -1, Zone.PLAIN)]
        self.open_tags: Counter[str] = Counter()
        self.framed_articles: set[int] = set()
        self.gathered: list[str] = []
        self.in_link = False
        self.linked = self.least_depth = 0

    def add_text(self, text: str) -> None:
        if self.open[-1].zone is not Zone.UNSEEN:
            text = html.unescape(OVERLONG_REFERENCE_PATTERN.sub("\ufffd", text))
            self.gathered.append(text)
            self.linked += self.in_link and len(text.strip())

    def end_block(self) -> None:
        if not self.gathered:
            return
        text = " ".join("".join(self.gathered).split())
        if text:
            parent, element = self.open[-2:]
            zone, depth = element.zone, len(self.open)
            if element.tag in ("h2", "h3", "h4") and APPENDIX_HEADING_PATTERN.fullmatch(
                text
            ):
                zone, self.open[-2] = Zone.FRAME, parent._replace(zone=Zone.FRAME)
            link_density = min(self.linked / len(text), 1.0)
            tree_position = (
                element.article,
                element.frame,
                parent.number,
                depth,
                self.least_depth,
            )
            self.blocks.append(
                Block(text, link_density, element.tag, zone, *tree_position)
            )
            self.least_depth = depth
        self.gathered, self.linked = [], 0

    def start(self, tag: str, attributes: str, element_id: int) -> None:
        parent = self.open[-1]
        attribute_zone = _zone_from_attributes(tag, attributes)
        if tag in INLINE_TAGS:
            is_title = parent.tag == "h1" and parent.zone is Zone.ARTICLE
            self.in_link |= tag == "a" and "href" in attributes.lower() and not is_title
            zone = _resolve_zone(tag, attribute_zone, parent.zone)
            starts_block = zone is Zone.FRAME and parent.tag not in PROSE_TAGS
            if zone is not Zone.UNSEEN and not starts_block:
                return
        else:
            while tag not in IGNORED_TAGS and self.open[-1].tag in CLOSED_BY.get(
                tag, ("p",)
            ):
                self._close()
            parent = self.open[-1]
            zone = (
                parent.zone
                if element_id in self.wrappers
                else _resolve_zone(tag, attribute_zone, parent.zone)
            )
        if zone is not Zone.UNSEEN:
            self.end_block()
        elif attributes.endswith("/"):
            return
        article_id = parent.article
        container_id = parent.frame
        if attribute_zone is Zone.FRAME or tag == "form":
            self.outer_frames[element_id], container_id = container_id, element_id
        if tag in BOILERPLATE_TAGS and tag != "header":
            container_id = None
        if tag == "article" and zone is not Zone.UNSEEN:
            if zone is Zone.FRAME or article_id in self.framed_articles:
                self.framed_articles.add(element_id)
            zone, article_id = Zone.ARTICLE, element_id
        self.open.append(Element(tag, element_id, zone, article_id, container_id))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag == "a" or tag in PROSE_TAGS or tag in BOILERPLATE_TAGS:
            self.in_link = False
        if self.open_tags.get(tag):
            while self._close() != tag:
                pass

    def _close(self) -> str:
        if self.open[-1].zone is not Zone.UNSEEN:
            self.end_block()
        tag = self.open.pop().tag
        self.open_tags[tag] -= 1
        self.least_depth = min(self.least_depth, len(self.open))
        return tag


def _resolve_articles(
    blocks: list[Block], boilerplate_articles: set[int]
) -> list[Block]:
    """Reclassify blocks outside the main articles. Articles with an ``h1`` take precedence.

    An article nested in boilerplate is a comment or teaser, unless only such articles have one.
    """
    articles_with_h1 = {
        block.article
        for block in blocks
        if block.tag == "h1" and block.zone is Zone.ARTICLE
    }
    main_articles = articles_with_h1 - boilerplate_articles or articles_with_h1

    def reclassify_block(block: Block) -> Block:
        if block.article in main_articles:
            return block
        if block.article in boilerplate_articles:
            return block._replace(zone=Zone.FRAME)
        is_secondary = (
            block.zone is Zone.ARTICLE and main_articles and None not in main_articles
        )
        return block._replace(zone=Zone.PLAIN) if is_secondary else block

    return list(map(reclassify_block, blocks))


def _find_article_wrappers(
    blocks: list[Block], container_parents: dict[int, int | None]
) -> set[int]:
    """Return the ids of any form or boilerplate containers that wrap the page's article.

    A wrapper contains an ``h1`` and clearly more prose than the non-boilerplate blocks. If those
    blocks already have both an ``h1`` and prose, they are the article and there are no wrappers.
    """
    content_blocks = [block for block in blocks if block.zone <= Zone.ARTICLE]
    content_prose_chars = sum(block.prose for block in content_blocks)
    if content_prose_chars and any(block.tag == "h1" for block in content_blocks):
        return set()
    prose_chars = Counter()
    for block in blocks:
        prose_chars[block.frame] += block.prose
    containers_with_h1 = {block.frame for block in blocks if block.tag == "h1"}
    containers_with_h1 = (
        containers_with_h1 | set(map(container_parents.get, containers_with_h1))
    ) - {None}
    container_id = max(
        sorted(containers_with_h1), key=prose_chars.__getitem__, default=None
    )
    wrappers = set()
    if prose_chars[container_id] > content_prose_chars + LINE_CHARS:
        while container_id is not None:
            wrappers.add(container_id)
            container_id = container_parents[container_id]
    return wrappers


def _scan_page(page: str, wrappers: Container[int] = ()) -> tuple[list[Block], dict]:
    """Return a page's blocks and the enclosing container of each form or boilerplate container."""
    parser, position = _BlockParser(wrappers), 0
    for markup in MARKUP_PATTERN.finditer(page):
        start, stop = markup.span()
        if start > position:
            parser.add_text(page[position:start])
        position = stop
        _, closing_slash, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "br":
            parser.add_text(" ")
        elif tag == "hr":
            parser.end_block()
        elif closing_slash:
            parser.end(tag)
        elif tag and tag not in VOID_TAGS:
            parser.start(tag, attributes, start)
    parser.add_text(page[position:])
    parser.end_block()
    return _resolve_articles(parser.blocks, parser.framed_articles), parser.outer_frames


def parse_page_blocks(page: str | None) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace normalised."""
    page = (page or "").lstrip("\ufeff")
    blocks, container_parents = _scan_page(page)
    wrappers = _find_article_wrappers(blocks, container_parents)
    return _scan_page(page, wrappers)[0] if wrappers else blocks
