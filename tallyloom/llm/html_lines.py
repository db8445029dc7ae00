"""Split an HTML page into lines of text, one per block, and classify each line from its markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line roles inferred from the markup: boilerplate, unclassified, or article prose.
FURNITURE, UNMARKED, PROSE = range(3)

# Content zones by increasing confidence: outside the main content, in a container such as "content", in an <article>.
_OUTSIDE, _MAIN, _ARTICLE = range(3)
_MIN_MAIN_CONTENT_RATIO = 1 / 3
_MAX_LINK_DENSITY = 0.8

# Matches a comment, an element whose content is not rendered as text, a tag, or a declaration. Each may be truncated.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea|noscript|iframe|template)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "article blockquote dd dt h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    """address aside body br caption center details dialog div dl fieldset figcaption figure footer form header hgroup
    hr html legend main menu nav ol option section summary table tbody tfoot thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select svg".split()
)

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Words in a class, id or role that indicate boilerplate, unless the name only describes a layout ("has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_LAYOUT_WORDS = frozenset("category has no tag with without".split())
_MAIN_CONTENT_NAMES = frozenset(
    """article article-body article-content articlebody content entry entry-content main main-content post post-body
    post-content story story-body""".split()
)


class Line(NamedTuple):
    tag: str
    text: str
    role: int


class _Element(NamedTuple):
    """An open element and its inherited state: innermost block tag, content zone, and boilerplate and link flags."""

    tag: str
    block: str
    zone: int
    furniture: bool
    link: bool


def extract_lines(html: str) -> list[Line]:
    """Return the page's non-empty blocks in order, with HTML entities decoded and whitespace collapsed.

    Accepts any input and runs in linear time. Unclosed elements are closed along with their parents.
    """
    parser = _LineParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _LineParser:
    def __init__(self):
        self._stack = [_Element("", "", _OUTSIDE, furniture=False, link=False)]
        self._open_tags = Counter()
        self._pending: list[tuple[str, _Element]] = []
        self._lines: list[tuple[Line, int]] = []

    def add_text(self, text: str) -> None:
        self._pending.append((_decode_entities(text), self._stack[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._stack[-1].block, ()):
                self.close(self._stack[-1].block)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._stack.append(_create_child_element(self._stack[-1], tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def finish(self) -> list[Line]:
        """Return the parsed lines. If main content is detected, mark all lines outside it as boilerplate."""
        self._end_line()
        chars_by_zone = [0, 0, 0]
        for line, zone in self._lines:
            chars_by_zone[zone] += len(line.text) * (line.role != FURNITURE)
        min_zone = (
            _ARTICLE
            if chars_by_zone[_ARTICLE]
            else (
                _MAIN
                if chars_by_zone[_MAIN] > _MIN_MAIN_CONTENT_RATIO * sum(chars_by_zone)
                else _OUTSIDE
            )
        )
        return [
            line if zone >= min_zone else line._replace(role=FURNITURE)
            for line, zone in self._lines
        ]

    def _end_line(self) -> None:
        if not self._pending:
            return
        parts = [
            part for part in self._pending if not part[1].furniture
        ] or self._pending
        self._pending = []
        text = " ".join("".join(fragment for fragment, _ in parts).split())
        if not text:
            return
        element = max(parts, key=lambda part: len(part[0].strip()))[1]
        is_prose = element.zone != _OUTSIDE and element.block in _PROSE_TAGS
        is_link_dense = sum(
            len(fragment.strip()) for fragment, parent in parts if parent.link
        ) > _MAX_LINK_DENSITY * len(text)
        if element.furniture or (
            is_link_dense and (element.block == "li" or not is_prose)
        ):
            role = FURNITURE
        else:
            role = PROSE if is_prose else UNMARKED
        self._lines.append((Line(element.block, text, role), element.zone))


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    zone = max(
        parent.zone,
        _ARTICLE if tag == "article" else _MAIN if tag == "main" else _OUTSIDE,
    )
    is_boilerplate = (
        parent.furniture
        or tag in _BOILERPLATE_TAGS
        or (tag == "header" and zone == _OUTSIDE)
    )
    if attributes and not is_boilerplate and tag not in ("html", "body"):
        attr_values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
        ).split()
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = is_hidden or any(
            _is_boilerplate_name(name, zone) for name in names
        )
        if not _MAIN_CONTENT_NAMES.isdisjoint(names):
            zone = max(zone, _MAIN)
    block = tag if tag in _BLOCK_TAGS else parent.block
    return _Element(
        tag, block, zone, is_boilerplate and tag != "main", parent.link or tag == "a"
    )


def _is_boilerplate_name(name: str, zone: int) -> bool:
    words = name.replace("_", "-").split("-")
    has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(words) or (
        "header" in words and zone == _OUTSIDE
    )
    return has_boilerplate_word and _LAYOUT_WORDS.isdisjoint(words)


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits. Eight are enough to detect an out-of-range code point.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
