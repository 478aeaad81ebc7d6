"""Split an HTML page into text blocks, skipping elements whose markup identifies them as boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import takewhile
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Python rejects integer strings with thousands of digits, and no valid code point needs more than seven.
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body div main section td".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_OTHER_BLOCK_TAGS = """address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure footer
form header hr li menu nav ol p pre summary table th tr ul"""
_BLOCK_TAGS = _HEADING_TAGS | _CONTAINER_TAGS | frozenset(_OTHER_BLOCK_TAGS.split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, unless prefixed as in "has-sidebar".
_BOILERPLATE_NAME = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!no-)(?<!with-)(?:ads?|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary
    |consent|contentinfo|cookies?|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice
    |pagination|popup|promo|related|replies|reply|share|sidebar|social|sponsor[a-z]*|subscribe|widget)(?![a-z])""",
    re.VERBOSE,
)


class Block(NamedTuple):
    text: str
    link_density: float
    heading: str
    in_article: bool
    container: int


class _Element(NamedTuple):
    """An open element and its inherited state. ``furniture`` is the reason it counts as boilerplate, or empty."""

    tag: str = ""
    furniture: str = ""
    in_article: bool = False
    in_link: bool = False
    heading: str = ""
    container: int = 0
    position: int = 0

    def child(
        self, tag: str, raw_attributes: str, position: int, match_keywords: bool
    ) -> "_Element":
        attributes = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes.lower())
        }
        is_main = (
            tag == "main"
            or attributes.get("role") == "main"
            or attributes.get("itemprop") == "articlebody"
        )
        # Some pages are wrapped entirely in a form, and an article's own header contains its title.
        is_exempt = (
            is_main
            or (tag == "article" and self.furniture == "form")
            or (tag in _HEADING_TAGS and self.in_article and self.furniture == "header")
        )
        return _Element(
            tag,
            (
                ""
                if is_exempt
                else self.furniture
                or _detect_boilerplate(tag, attributes, match_keywords)
            ),
            self.in_article or is_main or tag == "article",
            self.in_link or (tag == "a" and "href" in attributes),
            tag if tag in _HEADING_TAGS else self.heading,
            position if tag in _CONTAINER_TAGS else self.container,
            position,
        )


def _detect_boilerplate(
    tag: str, attributes: dict[str, str], match_keywords: bool
) -> str:
    if tag in _BOILERPLATE_TAGS:
        return tag
    if not attributes or tag in ("html", "body"):
        return ""
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return "hidden"
    match = _BOILERPLATE_NAME.search(
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return match[0] if match and match_keywords and tag not in _HEADING_TAGS else ""


class _PageParser:
    """State for one parsing pass. Elements at ``wrapper_positions`` are exempt from boilerplate keyword matching."""

    def __init__(self, wrapper_positions: Collection[int]):
        self.blocks: list[Block] = []
        self.around_titles: set[int] = set()
        self._wrappers = wrapper_positions
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_line_break = False

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].furniture:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append((decoded, self._open[-1]))
            self._after_line_break &= text.isspace()

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if words := "".join(fragment for fragment, _ in fragments).split():
            link_chars = sum(
                len("".join(fragment.split()))
                for fragment, element in fragments
                if element.in_link
            )
            text, parent = " ".join(words), fragments[0][1]
            link_density = link_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(
                    text,
                    link_density,
                    parent.heading,
                    parent.in_article,
                    parent.container,
                )
            )

    def open(self, tag: str, raw_attributes: str, position: int) -> None:
        if tag == "br":
            if self._after_line_break:
                self.end_block()
            self.add_text(" ")
            self._after_line_break = True
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.close(tag)
        if tag == "h1" and self._open[-1].furniture:
            ancestor_positions = (element.position for element in reversed(self._open))
            self.around_titles |= set(
                takewhile(lambda pos: pos not in self.around_titles, ancestor_positions)
            )
        if tag not in _VOID_TAGS and not (
            tag == "svg" and raw_attributes.endswith("/")
        ):
            self._open.append(
                self._open[-1].child(
                    tag, raw_attributes, position, position not in self._wrappers
                )
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            self._open_tags[self._open.pop().tag] -= 1


def _parse_page(markup: str, wrapper_positions: Collection[int] = ()) -> _PageParser:
    parser = _PageParser(wrapper_positions)
    position = 0
    for match in _MARKUP.finditer(markup):
        parser.add_text(markup[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"], position)
    parser.add_text(markup[position:])
    parser.end_block()
    return parser


def readings(markup: str) -> Iterator[list[Block]]:
    """Yield candidate parses of a page, each a list of blocks in document order. Accepts any string.

    Character references are decoded and whitespace is collapsed. Block elements and double line breaks separate
    blocks. The first parse applies every boilerplate rule, but a class such as "sidebar-left" or "comments-open" may
    only describe the layout of a wrapper around the whole article. If an ``h1`` appears inside boilerplate, a second
    parse therefore ignores the class, id and role keywords of its ancestors.
    """
    parser = _parse_page(markup)
    yield parser.blocks
    if parser.around_titles:
        yield _parse_page(markup, parser.around_titles).blocks
