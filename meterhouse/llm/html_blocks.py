"""Extract visible text blocks from HTML and classify them as content or boilerplate based on the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements grouped by their effect on text flow, following the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_INVISIBLE_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_HEADER_NAMES = frozenset(["header", "site-header"])
# Class names such as "has-sidebar" or "tag-cookies" describe an element's context or topic, not its role.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Numbers with thousands of digits exceed Python's int conversion limit and are not valid code points anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Comment section headings in English, German, French and Spanish. One without a count may just be a chapter title.
_COMMENT_KEYWORDS = "(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
_WEAK_COMMENT_HEADING = re.compile(_COMMENT_KEYWORDS, re.IGNORECASE)
_STRONG_COMMENT_HEADING = re.compile(
    rf"\d+ {_COMMENT_KEYWORDS}|{_COMMENT_KEYWORDS} ?\(\d+\)|leave a (?:comment|reply)",
    re.IGNORECASE,
)

_MAX_LINK_DENSITY = 0.7
# Minimum content length before a comment section. An earlier comment count is treated as part of the byline.
_MIN_CHARS_BEFORE_COMMENTS = 200

FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)


class Block(NamedTuple):
    """Whitespace-normalized text and its zone: ``FURNITURE`` (boilerplate), ``UNMARKED``, ``MAIN`` or ``ARTICLE``."""

    text: str
    zone: int


class _Element(NamedTuple):
    tag: str = ""
    zone: int = UNMARKED
    in_furniture: bool = False
    in_header_or_form: bool = False
    in_link: bool = False
    invisible: bool = False


def extract_visible_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order. Tolerates malformed or truncated markup."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    # Drop an unterminated tag or comment, as browsers do. close() would emit it as text and take quadratic time.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._furniture_texts: list[str] = []
        self._link_chars = 0
        self._zone = UNMARKED
        self._chars_in_zone: Counter[int] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
            if self._open[-1].tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self.handle_endtag(self._open[-1].tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            # Ignore attributes in code blocks, where classes such as "comment" are only for syntax highlighting.
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, {} if in_code else dict(attrs)
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        is_comment_heading = tag in _HEADING_TAGS and self._announces_comments(
            "".join(self._texts).strip()
        )
        if is_comment_heading:
            self._zone = FURNITURE
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        if is_comment_heading:
            self._open[-1] = self._open[-1]._replace(in_furniture=True)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.invisible:
            return
        if element.in_furniture or element.in_header_or_form:
            self._furniture_texts.append(data)
        else:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if element.in_link else 0
            self._zone = element.zone

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class would raise an error."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the current block. Nested boilerplate, such as a button, is emitted after it as a separate block."""
        if text := " ".join("".join(self._texts).split()):
            is_menu = (
                self._zone != ARTICLE
                and self._link_chars > _MAX_LINK_DENSITY * len(text)
            )
            self.blocks.append(Block(text, FURNITURE if is_menu else self._zone))
            self._chars_in_zone[self.blocks[-1].zone] += len(text)
        if text := " ".join("".join(self._furniture_texts).split()):
            self.blocks.append(Block(text, FURNITURE))
        self._texts, self._furniture_texts, self._link_chars = [], [], 0

    def _announces_comments(self, heading: str) -> bool:
        """Return whether the heading marks the rest of its parent element as a comment section."""
        if (
            self._chars_in_zone[ARTICLE]
            and self._zone != ARTICLE
            and _WEAK_COMMENT_HEADING.fullmatch(heading)
        ):
            return True
        content_chars = self._chars_in_zone.total() - self._chars_in_zone[FURNITURE]
        return content_chars >= _MIN_CHARS_BEFORE_COMMENTS and bool(
            _STRONG_COMMENT_HEADING.fullmatch(heading)
        )


def _create_child_element(
    parent: _Element, tag: str, attributes: dict[str, str | None]
) -> _Element:
    if parent.invisible or tag in _INVISIBLE_TAGS:
        return _Element(tag, invisible=True)
    # The main element counts as content even inside a wrapper with a name such as "content-sidebar".
    if tag == "main" or attributes.get("role") == "main":
        return _Element(tag, max(parent.zone, MAIN))
    if (
        parent.in_furniture
        or tag in _BOILERPLATE_TAGS
        or (attributes and _has_boilerplate_attributes(tag, attributes))
    ):
        return _Element(tag, in_furniture=True)
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return _Element(tag, ARTICLE)
    # A header inside a main or article element counts as content. Those elements also reset the form flag, because
    # some sites wrap the whole page in a form.
    is_header = not _HEADER_NAMES.isdisjoint(
        (tag, attributes.get("id"), attributes.get("class"))
    )
    in_header_or_form = (
        parent.in_header_or_form
        or tag == "form"
        or (is_header and parent.zone == UNMARKED)
    )
    return _Element(
        tag,
        parent.zone,
        False,
        in_header_or_form,
        parent.in_link or "href" in attributes,
    )


def _has_boilerplate_attributes(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in ("html", "body"):
        return False
    names = _DESCRIPTIVE_NAME.sub(
        "", f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        or (
            tag not in _HEADING_TAGS
            and not _BOILERPLATE_NAMES.isdisjoint(
                map(str.lower, _NAME_WORD.findall(names))
            )
        )
    )
