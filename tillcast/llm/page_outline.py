"""Parse an HTML page into text blocks and hashed subtrees, using its markup to identify boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Void elements, and elements whose content is not rendered as page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Elements that start a new text block: prose, boilerplate and other containers.
PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup hr html legend main ol section "
    "summary table tbody tfoot thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
_TAG_BITS = {tag: 1 << index for index, tag in enumerate(sorted(BLOCK_TAGS))}

# Keywords in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe toolbar topbar".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Modifier names such as "has-sidebar" or "tag-ads" do not describe the element's own role.
_MODIFIER_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"\b[a-zA-Z]*\d+[a-zA-Z]\w*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fast path: most tags have no relevant attributes and contain ordinary markup, so runs of these tags and
# the plain text between them bypass the general tokenizer.
_ORDINARY_TAGS = BLOCK_TAGS | {
    "a",
    "b",
    "br",
    "code",
    "em",
    "head",
    "i",
    "span",
    "strong",
}
_SIMPLE_TAG_PATTERN = re.compile(
    r'<(/?)([a-z][a-z0-9]*)(?: (?:href|lang)="[^"<>]*")?>(?:([^<&]+)(?=<))?'
)


class Subtree(NamedTuple):
    """An element spanning blocks ``first`` to ``end`` - 1. ``is_prose`` is true if it may be article text.

    Non-prose subtrees also have a ``frame``: a structural hash of their DOM path and the tag types they
    contain, which is stable when the text changes. ``is_aside`` is true if they sit alongside the main
    content, defined as the innermost element containing a title and most of the page's text.
    """

    digest: int
    is_prose: bool
    first: int
    end: int
    frame: int | None
    is_aside: bool


def outline(
    html: str, trust_markup: bool = True
) -> tuple[list[str | None], list[Subtree]]:
    """Return the visible text blocks in document order and the subtrees that contain them.

    A subtree's digest covers its block-level tags and text, but not attributes. With ``trust_markup``,
    a block is ``None`` if it is inside boilerplate or outside the marked-up article, or if it is mostly
    link text on a page with no article markup.
    """
    parser = _Parser()
    parser.read(html)
    if trust_markup:
        _mark_boilerplate(parser.elements)
        _mark_article(parser.elements, parser.blocks)
    has_article = any(element.in_article for element in parser.elements)

    def should_keep(block: _Block) -> bool:
        is_content = (
            block.element.in_article
            if has_article
            else 2 * block.link_chars <= len(block.text)
        )
        return not trust_markup or (is_content and not block.element.in_furniture)

    return [
        block.text if should_keep(block) else None for block in parser.blocks
    ], _build_subtrees(parser.elements)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    first: int
    named_furniture: bool = False
    is_main: bool = False
    is_silent: bool = False
    end: int = 0
    chars: int = 0
    # Bitmask of the block-level tags in this subtree, including the element's own.
    tag_bits: int = 0
    in_furniture: bool = False
    in_article: bool = False
    # Which of h1, article and main occur in this subtree, including the element itself.
    holds: frozenset[str] = frozenset()
    hasher: xxhash.xxh64 = field(default_factory=lambda: xxhash.xxh64())


class _Block(NamedTuple):
    text: str
    link_chars: int
    element: _Element


class _Parser(HTMLParser):
    """HTML parser that builds the element list without recursion and closes any unclosed tags."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("", None, 0)]
        self.blocks: list[_Block] = []
        # Stack of (open tag, element that owns its text). Plain inline tags reuse the enclosing element.
        self._open = [("", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        self.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        return self.parse_bogus_comment(position, report)

    def parse_starttag(self, position: int) -> int:
        return self._read_plain_tags(position) or super().parse_starttag(position)

    def parse_endtag(self, position: int) -> int:
        return self._read_plain_tags(position) or super().parse_endtag(position)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, since line numbers are never used."""
        return end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                enclosing_tag := self._open[-1][1].tag
            ) == "p" or enclosing_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        element = self._open[-1][1]
        attributes = dict(attrs)
        is_boilerplate = tag in BOILERPLATE_TAGS
        skip_text = tag in NON_CONTENT_TAGS
        if attributes:
            hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style") or ""
            )
            is_boilerplate = is_boilerplate or _has_boilerplate_name(attributes)
            skip_text = skip_text or bool(hidden and tag not in ("html", "body"))
        # Syntax highlighting uses class names such as "comment", which are not boilerplate inside code.
        is_boilerplate = is_boilerplate and not (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        if tag in BLOCK_TAGS or is_boilerplate or skip_text:
            is_main = tag == "main" or attributes.get("role") == "main"
            skip_text = skip_text or element.is_silent or tag not in BLOCK_TAGS
            element = _Element(
                tag, element, len(self.blocks), is_boilerplate, is_main, skip_text
            )
            if is_main or tag in ("h1", "article"):
                element.holds = frozenset(["main" if is_main else tag])
            self.elements.append(element)
        self._open.append((tag, element))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS or tag == "br":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1].is_silent:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def _read_plain_tags(self, position: int) -> int:
        """Parse consecutive simple tags from ``position`` and return the end offset, or 0 if none match."""
        end = 0
        while (
            match := _SIMPLE_TAG_PATTERN.match(self.rawdata, end or position)
        ) and match[2] in _ORDINARY_TAGS:
            closing_slash, tag, text = match.groups()
            if closing_slash:
                self.handle_endtag(tag)
            else:
                self.handle_starttag(tag, [])
            if text:
                self.handle_data(text)
            end = match.end()
        return end

    def _pop(self) -> str:
        tag, element = self._open[-1]
        if tag in BLOCK_TAGS and not element.is_silent:
            self._end_block()
            element.end = len(self.blocks)
            element.hasher.update(f"</{tag}>".encode())
            element.parent.hasher.update(element.hasher.digest())
            element.tag_bits |= _TAG_BITS[tag]
            element.parent.tag_bits |= element.tag_bits
            element.parent.chars += element.chars
            element.parent.holds |= element.holds
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        element = self._open[-1][1]
        if not self._parts or element.is_silent:
            return
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(_Block(text, self._link_chars, element))
            element.hasher.update(text.encode())
            element.chars += len(text)
        self._parts, self._link_chars = [], 0


def _build_subtrees(elements: list[_Element]) -> list[Subtree]:
    """Build a subtree per block-level element with text. DOM paths index each tag among same-tag siblings."""
    root = elements[0]
    visible = [
        element for element in elements if element.chars and element.tag in BLOCK_TAGS
    ]
    dominant_elements = [
        element for element in visible if 2 * element.chars > root.chars
    ]
    content_ancestors = {
        e.parent for e in dominant_elements if "h1" in e.holds and e.tag != "h1"
    }
    path_hashes = {root: 0}
    sibling_counts = Counter()
    subtrees = []
    for element in visible:
        structure_hash = None
        if element.tag not in PROSE_TAGS or element.tag_bits != _TAG_BITS[element.tag]:
            sibling_counts[element.parent, element.tag] += 1
            path_segment = (
                f"{element.tag} {sibling_counts[element.parent, element.tag]}"
            )
            path_hashes[element] = xxhash.xxh3_64_intdigest(
                path_segment.encode(), path_hashes[element.parent]
            )
        has_most_text = 2 * element.chars > root.chars
        is_prose = (
            element.tag in PROSE_TAGS
            or element.in_article
            or bool(element.holds)
            or has_most_text
        )
        if not is_prose:
            structure_hash = (
                xxhash.xxh3_64_intdigest(b"%d" % element.tag_bits, path_hashes[element])
                >> 1
            )
        is_aside = not is_prose and element.parent in content_ancestors
        digest = element.hasher.intdigest() >> 1
        subtrees.append(
            Subtree(
                digest, is_prose, element.first, element.end, structure_hash, is_aside
            )
        )
    return subtrees


def _has_boilerplate_name(attributes: dict[str, str | None]) -> bool:
    names = " ".join(filter(None, map(attributes.get, ("class", "id", "role"))))
    words = (
        _NAME_PART_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", _MODIFIER_NAME_PATTERN.sub("", names))
        )
        if names
        else ()
    )
    return not BOILERPLATE_NAMES.isdisjoint(map(str.lower, words))


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate by tag, class, id or role, except for article wrappers and the article's own header."""
    for element in elements[1:]:
        has_most_text = 2 * element.chars > elements[0].chars
        has_article_title = "h1" in element.holds and (
            "article" in element.holds
            or element.parent.tag == "article"
            or (has_most_text and element.tag == "form")
        )
        is_content = (
            element.tag in ("html", "body")
            or "main" in element.holds
            or has_article_title
        )
        element.in_furniture = element.parent.in_furniture or (
            element.named_furniture and not is_content
        )


def _mark_article(elements: list[_Element], blocks: list[_Block]) -> None:
    """Flag article content: prefer titled articles, then all articles unless they are teasers, then main."""
    candidates = [
        element
        for element in elements
        if not (element.in_furniture or element.is_silent)
    ]
    articles = [element for element in candidates if element.tag == "article"]
    titled_articles = [article for article in articles if "h1" in article.holds]
    total_chars = sum(
        len(block.text) for block in blocks if not block.element.in_furniture
    )
    are_teasers = (
        any(e.tag == "h1" for e in candidates)
        and 2 * sum(a.chars for a in articles) < total_chars
    )
    for element in (
        titled_articles
        or ([] if are_teasers else articles)
        or [e for e in candidates if e.is_main]
    ):
        element.in_article = True
    for element in elements[1:]:
        element.in_article |= element.parent.in_article
