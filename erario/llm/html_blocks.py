"""Split an HTML page into text blocks in linear time, tolerating unclosed and unmatched tags."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Zones inferred from the markup. Nested elements inherit the highest enclosing zone.
UNMARKED, MAIN, ARTICLE, FURNITURE, _NO_TEXT = range(5)

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s"
    " samp small span strike strong sub sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
_BOILERPLATE_TAGS = _CONTROL_TAGS | set(
    "aside dialog footer form menu nav noscript template".split()
)

# Keywords in a class, id or role that identify boilerplate elements and their containers.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog disqus footer masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_CONTAINER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text block. ``slot`` hashes its DOM path and matches across pages with the same layout."""

    text: str
    slot: int
    zone: int


class _ElementContext(NamedTuple):
    tag: str
    slot: int
    zone: int
    is_link: bool


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[bytes, int]:
    """Return an element's signature (tag plus class, id and role without digits) and its zone."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    word_sets = [set(re.findall("[a-z]+", name)) for name in names.split()]
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_name = any(
        words & _BOILERPLATE_WORDS and not words & _CONTAINER_WORDS
        for words in word_sets
    )
    if (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or (has_boilerplate_name and tag != "main")
    ):
        zone = FURNITURE
    elif (
        "article" in (tag, attrs.get("role")) or attrs.get("itemprop") == "articlebody"
    ):
        zone = ARTICLE
    else:
        zone = MAIN if "main" in (tag, attrs.get("role")) else UNMARKED
    return f"/{tag} {re.sub('[0-9]+', '', names)}".encode(), zone


class _PageState:
    """Parser state for one page: the stack of open elements and the completed blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [_ElementContext("", 0, UNMARKED, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._has_plain_words = False
        self._start = self._open[0]

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.zone == _NO_TEXT:
            return
        if not self._pieces:
            self._start = element
        if "&" in text:
            text = unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if not (self._has_plain_words or element.is_link):
            self._has_plain_words = any(map(str.isalnum, text))

    def end_block(self) -> None:
        """Flush the current block. Link-only blocks outside marked content are treated as menus."""
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        start = self._start
        is_link_only = not self._has_plain_words and any(map(str.isalnum, text))
        is_menu = is_link_only and start.zone == UNMARKED and not self._open_tags["h1"]
        if text:
            self.blocks.append(
                Block(text, start.slot, FURNITURE if is_menu else start.zone)
            )
        self._pieces, self._has_plain_words = [], False

    def close(self, tag: str) -> None:
        if tag in _INLINE_TAGS:
            n_open = self._open_tags[tag]
            while (
                0 < n_open == self._open_tags[tag]
                and self._open[-1].tag in _INLINE_TAGS
            ):
                self._open_tags[self._open.pop().tag] -= 1
            return
        if tag not in _CONTROL_TAGS and not self._open_tags["svg"]:
            self.end_block()
        if self._open_tags[tag]:
            while (closed_tag := self._open.pop().tag) != tag:
                self._open_tags[closed_tag] -= 1
            self._open_tags[tag] -= 1

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _CONTROL_TAGS
        if is_block and not self._open_tags["svg"]:
            self.end_block()
            while self._open[-1].tag in _INLINE_TAGS:
                self.close(self._open[-1].tag)
            if self._open[-1].tag == "p":
                self.close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self.close(tag)
        if (
            tag in _BREAK_TAGS
            or attributes.endswith(("'/", '"/', " /"))
            or attributes == "/"
        ):
            return
        parent = self._open[-1]
        signature, zone = _classify_element(tag, attributes)
        if tag == "header" and parent.zone == UNMARKED:
            zone = FURNITURE
        elif zone == FURNITURE and not is_block:
            zone = _NO_TEXT
        # Treat <main> as content even inside a form or a wrapper with a sidebar-like name.
        zone = zone if tag == "main" else max(zone, parent.zone)
        slot = zlib.crc32(signature, parent.slot) if is_block else parent.slot
        self._open.append(
            _ElementContext(tag, slot, zone, parent.is_link or tag == "a")
        )
        self._open_tags[tag] += 1


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's text blocks in order, with HTML entities decoded and whitespace collapsed.

    Scripts, styles and controls are skipped. ``FURNITURE`` marks blocks that the markup identifies
    as boilerplate: forms, navigation, elements named like adverts or comments, and everything
    outside a marked article.
    """
    page = _PageState()
    parts = _MARKUP_PATTERN.split(html)
    for text, slash, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            page.add_text(text)
        if tag and (tag := tag.lower()) not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            if slash:
                page.close(tag)
            else:
                page.open(tag, attributes)
    page.add_text(parts[-1])
    page.end_block()
    content_zone = max(
        {block.zone for block in page.blocks} - {FURNITURE}, default=UNMARKED
    )
    return [
        block if block.zone >= content_zone else block._replace(zone=FURNITURE)
        for block in page.blocks
    ]
