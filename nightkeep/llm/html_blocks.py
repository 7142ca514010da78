"""Split an HTML page into blocks of visible text and assign each a zone based on its markup."""

import re
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser


class Zone(IntEnum):
    """Page regions, ordered from least to most likely to contain the main text."""

    HIDDEN = 0
    FURNITURE = 1
    FORM = 2
    UNMARKED = 3
    MAIN = 4
    ARTICLE = 5


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements and ARIA roles, grouped by display type and semantics.
VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
BLOCK_TAGS = _names(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul"
)
ITEM_TAGS = _names("dd dt li td th")
HEADING_TAGS = _names("h1 h2 h3 h4 h5 h6")
HIDDEN_TAGS = _names(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video"
)
BOILERPLATE_TAGS = _names("aside dialog footer header menu nav")
BOILERPLATE_ROLES = _names(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
# Keywords commonly used in class names and ids.
BOILERPLATE_WORDS = _names(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies copyright footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget"
)
QUALIFIER_WORDS = _names("category has no tag with without")
MAIN_CONTENT_WORDS = _names("article body content entry main post story")

_LONG_NUMERIC_CHARREF = re.compile(r"&#([0-9]{9,})")


def extract_blocks(html: str) -> list[tuple[str, Zone]]:
    """Return the blocks in page order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    # Truncate numeric references: nine digits is already invalid, and int() rejects very long ones.
    parser.feed(
        _LONG_NUMERIC_CHARREF.sub(lambda match: f"&#0{match[1].lstrip('0')[:9]}", html)
    )
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    """Parser that tracks open elements, tolerating missing and unmatched end tags like browsers."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[tuple[str, Zone]] = []
        # Stack of open elements: (tag, zone, innermost block tag enclosing the element's content).
        self._open = [("", Zone.UNMARKED, "")]
        self._depth: Counter[str] = Counter()
        self._parts: list[str] = []
        self._zone = Zone.HIDDEN
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        parent_tag, zone, block_tag = self._open[-1]
        if is_block and (zone != Zone.HIDDEN or parent_tag == block_tag):
            self._end_block()
            if block_tag == "p" or (
                block_tag in ITEM_TAGS and (tag in ITEM_TAGS or tag == "tr")
            ):
                self.handle_endtag(block_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            _, outer, block_tag = self._open[-1]
            self._open.append(
                (
                    tag,
                    _classify_zone(tag, dict(attrs), outer),
                    tag if is_block else block_tag,
                )
            )
            self._depth[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._open[-1][1] != Zone.HIDDEN:
            self._end_block()
        closed_tag = None
        while self._depth[tag] and closed_tag != tag:
            closed_tag = self._open.pop()[0]
            self._depth[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        # Drop inline boilerplate without splitting the enclosing block.
        if zone == Zone.HIDDEN or zone < min(self._zone, Zone.UNMARKED):
            return
        if not data.isspace():
            if self._zone < Zone.UNMARKED <= zone:
                self._parts.clear()
            self._zone = max(self._zone, zone)
            self._only_links &= self._depth["a"] > 0
        self._parts.append(data)

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        # A page may be truncated inside a tag or comment; don't emit that fragment as text.
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                is_menu_item = self._only_links and self._zone == Zone.UNMARKED
                self.blocks.append(
                    (text, Zone.FURNITURE if is_menu_item else self._zone)
                )
            self._parts, self._zone, self._only_links = [], Zone.HIDDEN, True


def _classify_zone(tag: str, attributes: dict[str, str | None], outer: Zone) -> Zone:
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = tag in HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
    if outer == Zone.HIDDEN or is_hidden:
        return Zone.HIDDEN
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(outer, Zone.MAIN)
    if tag in ("html", "body") or outer == Zone.FURNITURE:
        return outer
    # Ignore heading ids, which usually just repeat the heading text.
    identifier = "" if tag in HEADING_TAGS else attributes.get("id") or ""
    inferred_zone = _zone_from_class_and_id(
        attributes.get("class") or "", identifier, outer
    )
    is_boilerplate_tag = tag in BOILERPLATE_TAGS and (tag, outer) != (
        "header",
        Zone.ARTICLE,
    )
    if (
        is_boilerplate_tag
        or inferred_zone == Zone.FURNITURE
        or role in BOILERPLATE_ROLES
    ):
        return Zone.FURNITURE
    if tag == "article":
        return Zone.ARTICLE
    if tag == "form":
        return Zone.FORM
    return inferred_zone if tag in BLOCK_TAGS else outer


@lru_cache(maxsize=4096)
def _zone_from_class_and_id(classes: str, identifier: str, outer: Zone) -> Zone:
    """Infer an element's zone from its class names and id, falling back to ``outer``."""
    # A header inside an article contains the title, so it is not boilerplate.
    keywords = (
        BOILERPLATE_WORDS - {"header"} if outer == Zone.ARTICLE else BOILERPLATE_WORDS
    )
    names = [
        set(re.findall("[a-z]+", name))
        for name in f"{classes} {identifier}".lower().split()
    ]
    if any(words & keywords and not words & QUALIFIER_WORDS for words in names):
        return Zone.FURNITURE
    return (
        max(outer, Zone.MAIN)
        if any(words and words <= MAIN_CONTENT_WORDS for words in names)
        else outer
    )
