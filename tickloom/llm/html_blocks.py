"""Splits possibly malformed HTML into text blocks in one linear pass, recording each block's structural context."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())

# Boilerplate keywords in class, id and role attributes. Strong words always indicate boilerplate, layout words may
# also name a wrapper around the whole page, and ambiguous words may also name a topic.
_STRONG_BOILERPLATE_WORDS = frozenset(
    "breadcrumb breadcrumbs comment commentlist comments complementary contentinfo disqus masthead modal pagination "
    "popup promo sponsored".split()
)
_LAYOUT_WORDS = frozenset(
    "ad ads advert advertisement adverts footer nav navbar sidebar toolbar".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "advertising alert banner consent cookie cookies dialog menu navigation newsletter notice related replies reply "
    "share sharing social sponsor subscribe widget".split()
)
# Generic position and container words, ignored when classifying a name.
_FILLER_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form icons info inner item items left links list "
    "main message panel posts right section signup site slot stories text top wrap wrapper".split()
)
# Class names such as has-sidebar, tag-social or comments-open describe the content and do not indicate boilerplate.
_DESCRIPTIVE_NAME = re.compile(
    r"^(?:category|has|is|no|tag|with)[-_]|[-_](?:allowed|closed|disabled|enabled|open)$"
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _UNRENDERED_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")


class Region(IntEnum):
    """The semantic page region indicated by the markup. Nested elements can only increase the value."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class BoilerplateLevel(IntEnum):
    """How strongly an element's tag or name indicates boilerplate."""

    NONE = 0
    TOPIC = 1
    LAYOUT = 2
    FIRM = 3


class Suspect:
    """A block-level element that may be boilerplate. ``level`` is its 1-based nesting depth among such elements."""

    def __init__(self, boilerplate_level: BoilerplateLevel, parent: "Suspect | None"):
        self.suspicion = boilerplate_level
        self.parent = parent
        self.level = parent.level + 1 if parent else 1
        self.strongest = (
            max(boilerplate_level, parent.strongest) if parent else boilerplate_level
        )


@dataclass
class Block:
    """A run of text between block-level tags. ``suspect`` is its innermost enclosing boilerplate candidate.

    ``shared_depth`` is the number of ancestors shared with the previous block.
    """

    text: str
    link_chars: int
    tag: str
    region: Region
    depth: int
    shared_depth: int
    suspect: Suspect | None
    in_header: bool


class _Element(NamedTuple):
    """An open element and its inherited context. ``depth`` counts block-level elements only."""

    tag: str = ""
    block_tag: str = ""
    depth: int = 0
    region: Region = Region.UNMARKED
    suspect: Suspect | None = None
    in_header: bool = False
    in_link: bool = False
    muted: bool = False


def split_blocks(page: str) -> list[Block]:
    """Return the page's non-empty blocks in order, with character references decoded and whitespace collapsed."""
    builder, position = _BlockBuilder(), 0
    while markup := _MARKUP.search(page, position):
        builder.add_text(page[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            builder.close(tag)
        elif tag in _END_TAG_PATTERNS:
            position = _END_TAG_PATTERNS[tag].search(page, position).start()
        elif tag:
            builder.open(tag, markup[3])
    builder.add_text(page[position:])
    builder.end_block()
    return builder.blocks


class _BlockBuilder:
    def __init__(self):
        self.blocks = []
        self._stack = [_Element()]
        self._open_tags = Counter()
        self._parts, self._link_chars = [], 0
        self._shared_depth = 0
        self._after_break = False

    def add_text(self, raw_text: str) -> None:
        if not raw_text or self._stack[-1].muted:
            return
        text = _unescape(raw_text) if "&" in raw_text else raw_text
        self._parts.append(text)
        self._link_chars += len(text.strip()) if self._stack[-1].in_link else 0
        self._after_break &= text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        elif tag == "br":
            self._break_line()
        if tag in _SIBLING_CLOSED_TAGS and tag in (
            self._stack[-1].tag,
            self._stack[-1].block_tag,
        ):
            self.close(tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(_make_child_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_count:
            self._open_tags[self._stack.pop().tag] -= 1
        self._shared_depth = min(self._shared_depth, self._stack[-1].depth)

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            context = (
                element.region,
                element.depth,
                self._shared_depth,
                element.suspect,
                element.in_header,
            )
            self.blocks.append(
                Block(text, self._link_chars, element.block_tag, *context)
            )
            self._shared_depth = element.depth
        self._parts, self._link_chars = [], 0

    def _break_line(self) -> None:
        """Treat a single line break as a space and two consecutive ones as a paragraph boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True


def _make_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    region, level = _classify_element(tag, attributes)
    if tag not in _BLOCK_TAGS:
        in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
        context = (
            parent.block_tag,
            parent.depth,
            parent.region,
            parent.suspect,
            parent.in_header,
        )
        max_level = (
            BoilerplateLevel.TOPIC
            if parent.block_tag == "p" or parent.block_tag in HEADING_TAGS
            else BoilerplateLevel.NONE
        )
        return _Element(tag, *context, in_link, parent.muted or level > max_level)
    if tag == "header" and parent.region == Region.UNMARKED:
        level = BoilerplateLevel.FIRM
    # A page has only one main region, so it does not inherit boilerplate candidates from its ancestors.
    enclosing = None if region == Region.MAIN else parent.suspect
    suspect = Suspect(level, enclosing) if level else enclosing
    in_header = parent.in_header or tag == "header"
    context = parent.depth + 1, max(parent.region, region), suspect, in_header
    return _Element(tag, tag, *context, parent.in_link, parent.muted)


def _classify_element(tag: str, attributes: str) -> tuple[Region, BoilerplateLevel]:
    if tag in _BOILERPLATE_TAGS:
        return Region.UNMARKED, (
            BoilerplateLevel.LAYOUT if tag == "form" else BoilerplateLevel.FIRM
        )
    role, level = tag, BoilerplateLevel.NONE
    if attributes and tag not in ("html", "body"):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        role = values.get("role", tag)
        names = " ".join(values.get(name, "") for name in ("class", "role")).split()
        # Heading ids are usually slugs of the heading text, and section ids often are too.
        id_level = (
            BoilerplateLevel.NONE
            if tag in HEADING_TAGS
            else _classify_name(values.get("id", ""), is_title=True)
        )
        if "hidden" in values or _INVISIBLE_STYLE.search(values.get("style", "")):
            level = BoilerplateLevel.FIRM
        elif role != "main":
            name_level = max([id_level, *map(_classify_name, names)])
            level = (
                min(name_level, BoilerplateLevel.LAYOUT)
                if role == "article"
                else name_level
            )
    return (
        Region.ARTICLE
        if role == "article"
        else Region.MAIN if role == "main" else Region.UNMARKED
    ), level


def _classify_name(name: str, is_title: bool = False) -> BoilerplateLevel:
    """Return the boilerplate level of a class, id or role name.

    A name with only boilerplate keywords and filler, like "related-posts", is FIRM, while "related-work" may be a topic.
    A name ending in a keyword, like "legal-notice", is also FIRM unless it may be a title, like "informed-consent".
    """
    words = [
        word
        for word in map(str.lower, _NAME_WORD.findall(name))
        if word not in _FILLER_WORDS
    ]
    keywords = {
        word
        for word in words
        if word in _STRONG_BOILERPLATE_WORDS
        or word in _LAYOUT_WORDS
        or word in _AMBIGUOUS_WORDS
    }
    if not keywords or _DESCRIPTIVE_NAME.search(name):
        return BoilerplateLevel.NONE
    if (
        keywords.issuperset(words)
        or len(keywords) > 1
        or keywords <= _STRONG_BOILERPLATE_WORDS
    ):
        return BoilerplateLevel.FIRM
    if keywords <= _LAYOUT_WORDS:
        return BoilerplateLevel.LAYOUT
    return (
        BoilerplateLevel.FIRM
        if words[-1] in keywords and not is_title
        else BoilerplateLevel.TOPIC
    )


def _unescape(raw_text: str) -> str:
    """Decode character references, truncating long decimal ones.

    Eight digits already exceed the Unicode range, and `int` rejects very long numbers.
    """
    return html.unescape(
        _LONG_CHAR_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw_text
        )
    )
