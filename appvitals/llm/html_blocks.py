"""Parse HTML into text blocks, skipping elements that the markup identifies as hidden or boilerplate."""

import re
from collections import Counter
from functools import lru_cache
from html import unescape
from itertools import count
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
PROSE_TAGS = HEADING_TAGS | _name_set(
    "blockquote caption dd dt figcaption li p pre td th"
)

_BOILERPLATE_TAGS = _name_set("aside dialog footer header menu nav")
_BLOCK_TAGS = (PROSE_TAGS | _BOILERPLATE_TAGS) | _name_set(
    "address article body center details div dl fieldset figure form hgroup hr main ol section summary table tr ul"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist label object select svg template video"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = _name_set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)

_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes like "has-sidebar" and "tag-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references: a malicious one can exceed Python's digit limit for int conversion.
_NUMERIC_ENTITY_RE = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    """A text block and its position in the DOM.

    Blocks with the same path of tags and classes share a ``slot``, and siblings share a ``parent``. ``depth`` is the
    number of open elements, ``divs`` is how many of them are ``<div>``, and ``shared_depth`` is how many are shared
    with the previous block. ``article`` is the id of the enclosing article, or 0 if there is none.
    """

    text: str
    tag: str
    slot: int
    parent: int
    depth: int
    divs: int
    shared_depth: int
    article: int
    in_main: bool
    is_link: bool


class _BlockElement(NamedTuple):
    number: int = 0
    tag: str = ""
    slot: int = 0
    parent: int = 0
    depth: int = 0
    divs: int = 0


class _Element(NamedTuple):
    tag: str = ""
    block: _BlockElement = _BlockElement()
    hidden: bool = False
    suspect: int = 0
    article: int = 0
    in_main: bool = False


def parse_text_blocks(html: str) -> list[Block]:
    """Return the text blocks in order, with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser = _PageParser()
    parts = _MARKUP_RE.split(html)
    parser.add_text(parts[0])
    for is_end_tag, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag and is_end_tag:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


class _PageParser:
    """Incremental parser that tracks a page's open elements and completed blocks.

    Forms and elements with a boilerplate keyword in their class or id are only marked as suspected boilerplate. The
    mark is cleared if they contain an ``<h1>`` or the main element, as wrappers like ``<div class="sidebar-layout">``
    do.
    """

    def __init__(self):
        self.stack = [_Element()]
        self.open_tags = Counter()
        self.slots = {}
        self.outer_suspects = [0]
        self.cleared = {0}
        self.containers = set()
        self.blocks = []
        self.shared_depth = 0
        self.numbers = count(1)
        self.pieces = []
        self.link_chars = 0
        self.after_break = False

    def add_text(self, text: str) -> None:
        if not self.stack[-1].hidden:
            text = unescape(
                _NUMERIC_ENTITY_RE.sub(r"&#\1", text) if "&#" in text else text
            )
            self.pieces.append(text)
            self.after_break = self.after_break and text.isspace()
            self.link_chars += len(" ".join(text.split())) if self.open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block(interrupted=True)
            while (
                current_tag := self.stack[-1].block.tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.close(current_tag)
        if tag == "br":
            self._break_line()
        is_empty = (
            "href" not in attributes.lower()
            if tag == "a"
            else not is_block and attributes.endswith("/")
        )
        if tag in _VOID_TAGS or is_empty:
            return

        _, block, hidden, suspect_id, article_id, in_main = self.stack[-1]
        category, classes = (
            _classify_element(tag, attributes) if not hidden else ("hidden", "")
        )
        if category == "article" and not article_id:
            article_id = next(self.numbers)
        elif category == "suspect" and is_block:
            self.outer_suspects.append(suspect_id)
            suspect_id = len(self.outer_suspects) - 1
        elif category == "suspect":
            hidden = not (
                self.open_tags["pre"]
                or self.open_tags["code"]
                or block.tag in HEADING_TAGS
            )
        hidden = (
            hidden
            or category == "hidden"
            or (tag == "header" and not (article_id or in_main))
        )
        if (tag == "h1" or category == "main") and not hidden:
            self._clear(suspect_id)
        if is_block:
            slot = self.slots.setdefault(
                (block.slot, tag, classes), len(self.slots) + 1
            )
            div_depth = block.divs + (tag == "div")
            block = _BlockElement(
                next(self.numbers), tag, slot, block.number, len(self.stack), div_depth
            )
        self.stack.append(
            _Element(
                tag,
                block,
                hidden,
                suspect_id,
                article_id,
                in_main or category == "main",
            )
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > target_count >= 0:
            if self.stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self.open_tags[self.stack.pop().tag] -= 1
            self.shared_depth = min(self.shared_depth, len(self.stack) - 1)

    def finish(self) -> list[Block]:
        self._end_block()
        content_blocks, shared_depth = [], 0
        for suspect_id, block in self.blocks:
            shared_depth = min(shared_depth, block.shared_depth)
            if suspect_id in self.cleared:
                content_blocks.append(
                    block
                    if shared_depth == block.shared_depth
                    else block._replace(shared_depth=shared_depth)
                )
                shared_depth = block.depth
        return content_blocks

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a paragraph break."""
        if self.after_break:
            self._end_block(interrupted=True)
        self.add_text(" ")
        self.after_break = not self.stack[-1].hidden

    def _clear(self, suspect_id: int) -> None:
        while suspect_id not in self.cleared:
            self.cleared.add(suspect_id)
            suspect_id = self.outer_suspects[suspect_id]

    def _end_block(self, interrupted: bool = False) -> None:
        element = self.stack[-1]
        if interrupted:
            self.containers.add(element.block.number)
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        block = element.block
        if block.number in self.containers and block.tag not in PROSE_TAGS:
            # Treat bare text next to other blocks as an implicit child paragraph of its container.
            block = block._replace(parent=block.number, depth=block.depth + 1)
        # Inside an article's <header>, only headings count as content.
        if text and (block.tag in HEADING_TAGS or not self.open_tags["header"]):
            dom_position = (
                *block[1:],
                self.shared_depth,
                element.article,
                element.in_main,
            )
            self.blocks.append(
                (
                    element.suspect,
                    Block(text, *dom_position, self.link_chars >= 0.7 * len(text)),
                )
            )
            self.shared_depth = element.block.depth
        self.pieces, self.link_chars = [], 0


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's category (``hidden``, ``main``, ``suspect``, ``article`` or ``plain``) and its classes."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_RE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    classes = attrs.get("class", attrs.get("id", "") if tag == "div" else "")
    class_and_id = _MODIFIER_CLASS_RE.sub(
        "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    tokens = {
        token.lower() for token in re.findall("[A-Z]?[a-z0-9]+|[A-Z]+", class_and_id)
    }
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
    )
    if (
        is_hidden
        or tag in _NON_TEXT_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag in _BOILERPLATE_TAGS and tag != "header")
    ):
        return "hidden", classes
    if "main" in (tag, role):
        return "main", classes
    if tag == "form" or (
        tag not in ("html", "body") and tokens & _BOILERPLATE_KEYWORDS
    ):
        return "suspect", classes
    return "article" if "article" in (tag, role) else "plain", classes
