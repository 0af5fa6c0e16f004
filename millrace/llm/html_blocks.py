"""Split an HTML page into leaf blocks, each with its text and ancestor path.

A path is a bitmask, so its size is independent of nesting depth. It has one bit per known tag and
per semantic role, plus hashed bits for all other tags, classes and ids. The bits are only features:
this module does not decide whether a role is real or just part of a wrapper's or article's name.
"""

import re
import zlib
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple, Self

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
KNOWN_TAGS = (
    *HEADINGS,
    *"p div section ul ol li dl dt dd table td th blockquote pre figure figcaption".split(),
)
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
# Inline tags that wrap an advert. Others, such as a sponsored link, mark up words that belong to the sentence.
ADVERT_SLOT_TAGS = frozenset("ins small span".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template textarea title video".split()
)
# Maps a start tag to the elements it implicitly closes when one of them is the innermost open block.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

# Maps each role to the tags that indicate it and the keywords that indicate it in a class, id or role attribute.
ROLES = {
    "article": ("article", "article post entry story articlebody prose"),
    "main": ("main", "main content"),
    "menu": (
        "nav menu",
        "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar",
    ),
    "header": ("header", "header masthead topbar logo"),
    "footer": ("footer", "footer contentinfo copyright colophon"),
    "sidebar": ("aside", "sidebar aside complementary widget"),
    "notice": (
        "dialog",
        "cookie cookies gdpr notice banner popup modal dialog disclaimer paywall",
    ),
    "advert": (
        "",
        "ad ads adv advert adverts advertisement adsbygoogle sponsor sponsored promo",
    ),
    "form": (
        "form button select label fieldset",
        "form login signup subscribe newsletter",
    ),
    "comments": ("", "comment comments reply replies respond disqus"),
    "hidden": ("", "hidden"),
    # Ambiguous keywords: these name an article section about as often as they name boilerplate.
    "doubtful": (
        "",
        "advertising alert consent discussion foot legal rail recommended related search share side social tags",
    ),
}
HASHED_BITS = 32
PATH_BITS = len(ROLES) + len(KNOWN_TAGS) + HASHED_BITS
FEATURE_BITS = {name: 1 << index for index, name in enumerate([*ROLES, *KNOWN_TAGS])}
CONTENT_MASK = FEATURE_BITS["article"] | FEATURE_BITS["main"]
BOILERPLATE_MASK = sum(FEATURE_BITS[role] for role in ROLES) & ~CONTENT_MASK
LABEL_ATTRIBUTE = "data-main-text"

_TAG_BITS = {tag: FEATURE_BITS[tag] for tag in KNOWN_TAGS}
_TAG_BITS |= {
    tag: FEATURE_BITS[role] for role, (tags, _) in ROLES.items() for tag in tags.split()
}
_WORD_BITS = {
    word: FEATURE_BITS[role]
    for role, (_, words) in ROLES.items()
    for word in words.split()
}
# Classes such as "has-sidebar" or "category-social" describe an element's contents or topic, not its role.
_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category|format|overflow)[-_].*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and thousands would hit Python's int conversion limit.
_LONG_CHARREF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A run of text between block boundaries.

    Attributes:
        path: Feature bits of all elements that enclose the entire block.
        inner: Feature bits of the ancestors below the innermost one with a content role.
        leaf: Feature bits of the innermost block element.
        marks: Number of ancestors with a boilerplate role. Those that are ambiguous ("doubtful")
            or also have a content role count as 0.5.
        closed: Nesting levels exited since the previous block.
        opened: Nesting levels then entered to reach this block.
        label: Value of the nearest `data-main-text` attribute ("1" or "0") as a bool, or None if absent.
    """

    text: str
    path: int
    inner: int
    leaf: int
    marks: float
    closed: int
    opened: int
    link_share: float
    label: bool | None


class _Element(NamedTuple):
    tag: str
    path: int = 0
    inner: int = 0
    leaf: int = 0
    marks: float = 0
    depth: int = 0
    label: bool | None = None
    block_place: int = 0
    is_silent: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Parse possibly malformed HTML into ordered blocks, decoding character references and collapsing whitespace."""
    # Marked sections are not valid HTML and make the parser raise; browsers treat them as comments.
    return (
        _BlockParser()
        .read(_LONG_CHARREF_PATTERN.sub(r"&#\1", html.replace("<![", "<! [")))
        .blocks
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("")]
        self._last_depth = self._shallowest = self._shared_depth = 0
        self._open: Counter[str] = Counter()
        self._unseen = 0
        self._pieces: list[str] = []
        self._holder: _Element | None = None
        self._path = self._linked = 0

    def read(self, html: str) -> Self:
        self.feed(html)
        self.close()
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = (
            tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS and not self._unseen
        )
        if tag == "br":
            self._pieces.append(" ")
        elif is_block:
            self._end_block()
            while (innermost := self._stack[self._stack[-1].block_place].tag) in (
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            ):
                self.handle_endtag(innermost)
        if tag not in VOID_TAGS:
            self._push(tag, dict(attrs), is_block)

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        if tag in INLINE_TAGS and self._stack[-1].block_place == len(self._stack) - 1:
            # A misnested inline end tag, as in `<b><p>text</b> more`, must not close the paragraph.
            self._open[tag] -= 1
            return
        if tag not in INLINE_TAGS and not self._unseen:
            self._end_block()
        while len(self._stack) > 1:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] = max(self._open[closed_tag] - 1, 0)
            self._unseen -= closed_tag in NON_TEXT_TAGS
            if closed_tag == tag:
                break
        self._shallowest = min(self._shallowest, self._stack[-1].depth)

    def handle_data(self, data: str) -> None:
        if self._unseen or self._stack[-1].is_silent:
            return
        self._pieces.append(data)
        if data and not data.isspace():
            element = self._stack[-1]
            if self._holder is None:
                self._path, self._shared_depth = element.path, self._shallowest
            self._path &= element.path
            self._holder, self._shallowest = element, element.depth
            self._linked += len(data.strip()) if self._open["a"] else 0

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the partial markup instead of emitting it as text.
        if re.match("<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _push(
        self, tag: str, attributes: dict[str, str | None], is_block: bool
    ) -> None:
        parent = self._stack[-1]
        bits = 0
        label = self._stack[-1].label
        if tag in HEADINGS:
            # Ignore heading ids, which are anchor slugs of the heading text, such as "search-for-life".
            attributes.pop("id", None)
        if tag not in ("html", "head", "body"):
            bits = (_TAG_BITS.get(tag) or _hashed_bit(tag)) if is_block else 0
            bits |= _attribute_bits(attributes) if attributes else 0
        if LABEL_ATTRIBUTE in attributes:
            label = attributes[LABEL_ATTRIBUTE] == "1"
        path = parent.path | bits
        if is_block:
            inner_bits = 0 if bits & CONTENT_MASK else parent.inner | bits
            boilerplate_score = parent.marks + _marker_weight(bits)
            self._stack.append(
                _Element(
                    tag,
                    path,
                    inner_bits,
                    bits,
                    boilerplate_score,
                    parent.depth + 1,
                    label,
                    len(self._stack),
                )
            )
        else:
            # Drop inline hidden text and adverts here, since they cannot be labelled separately from their block.
            is_advert = tag in ADVERT_SLOT_TAGS and bool(bits & FEATURE_BITS["advert"])
            skip_text = parent.is_silent or is_advert or _is_invisible(attributes)
            self._stack.append(
                parent._replace(tag=tag, path=path, label=label, is_silent=skip_text)
            )
        self._open[tag] += 1
        self._unseen += tag in NON_TEXT_TAGS

    def _end_block(self) -> None:
        if element := self._holder:
            text = " ".join("".join(self._pieces).split())
            link_density = min(self._linked / len(text), 1.0)
            depth_changes = (
                self._last_depth - self._shared_depth,
                element.depth - self._shared_depth,
            )
            path_features = self._path, element.inner, element.leaf, element.marks
            self.blocks.append(
                Block(text, *path_features, *depth_changes, link_density, element.label)
            )
            self._last_depth = element.depth
        self._pieces, self._holder, self._linked = [], None, 0


def _marker_weight(bits: int) -> float:
    if not bits & BOILERPLATE_MASK:
        return 0
    return (
        0.5
        if bits & CONTENT_MASK or bits & BOILERPLATE_MASK == FEATURE_BITS["doubtful"]
        else 1
    )


def _is_invisible(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _INVISIBLE_STYLE_PATTERN.search(attributes.get("style") or "")
    )


def _attribute_bits(attributes: dict[str, str | None]) -> int:
    bits = FEATURE_BITS["hidden"] if _is_invisible(attributes) else 0
    for name, value in attributes.items():
        if name in ("class", "id", "role", "itemprop"):
            bits |= _name_bits(value or "")
    return bits


@lru_cache(maxsize=4096)
def _name_bits(names: str) -> int:
    bits = 0
    for name in names.split():
        for word in map(
            str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_PATTERN.sub("", name))
        ):
            bits |= _WORD_BITS.get(word) or _hashed_bit(word)
    return bits


def _hashed_bit(name: str) -> int:
    return 1 << (PATH_BITS - 1 - zlib.crc32(name.encode()) % HASHED_BITS)
