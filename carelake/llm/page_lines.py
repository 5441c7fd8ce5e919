"""Parse a web page into lines of visible text, one per block, annotated with features from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from carelake.llm.words import BoundedCache
from carelake.text.markup import (
    ATTRIBUTES,
    COMMENT,
    DECLARATION,
    TAG_NAME,
    decode_references,
    raw_text_element,
    tag,
)

# HTML tags grouped by layout behaviour.
HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_RAW_TEXT_TAGS = "iframe noscript script style textarea title".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())
_CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section td th".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    """address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tr
    ul""".split()
)
# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role tokens that indicate boilerplate or article content. A name only counts as boilerplate if
# it has a boilerplate word and all its other words are layout words, so "side-effects" does not match.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_COMMENT_WORDS = set(
    "comentario comentarios comment commentaire commentaires comments kommentar kommentare".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | set(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs complementary consent
    contentinfo cookie cookies copyright dialog discussion foot footer header login masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply search share
    sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_LAYOUT_WORDS = set(
    """area article articles bar block body bottom box buttons col column container content entry form global icons
    inline inner item items js left link links list main media mobile outer page panel post posts primary reader right
    row secondary section site slot stories story text thread tools top unit user wrap wrapper""".split()
)
_ARTICLE_WORDS = set("article content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    "|".join(
        [
            COMMENT,
            *map(raw_text_element, _RAW_TEXT_TAGS),
            rf"<(/?)({TAG_NAME})({ATTRIBUTES})>?+",
            DECLARATION,
        ]
    )
)
_TITLE_PATTERN = re.compile(rf"{tag('title')}([^<]*+)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?+|'([^']*+)'?+|(\S*+)))?+"""
)
# Skip names such as "has-sidebar" or "tag-social", which describe the page rather than the element.
_NAME_WORD_PATTERN = re.compile(
    r"\b(?:has|no|with|without|tag|category)[-_]\S*+|([A-Z]?[a-z]++|[A-Z]++)"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class ElementFeatures:
    """Features extracted from an element's attributes.

    `names` holds all class, role, itemprop and id tokens. `id_signs` holds the boilerplate markers found in the id, and
    `signs` those found in the other three attributes.
    """

    names: frozenset[str] = frozenset()
    signs: frozenset[str] = frozenset()
    id_signs: frozenset[str] = frozenset()
    hidden: bool = False


_EMPTY_FEATURES = ElementFeatures()


@dataclass(eq=False)
class Block:
    """A block element spanning the page's `lines[first:end]`. `box` is its nearest enclosing container."""

    tag: str
    parent: "Block | None" = None
    box: "Block | None" = None
    article: "Block | None" = None
    description: ElementFeatures = _EMPTY_FEATURES
    first: int = 0
    end: int = 0
    marks_content: bool = False
    in_content: bool = False
    is_furniture: bool = False

    @property
    def names(self) -> frozenset[str]:
        return self.description.names


@dataclass(eq=False)
class Line:
    text: str
    block: Block
    link_characters: int


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(name) if word)


def _get_boilerplate_markers(name: str) -> frozenset[str]:
    non_layout_words = _tokenize_name(name) - _LAYOUT_WORDS
    return non_layout_words if non_layout_words <= _BOILERPLATE_WORDS else frozenset()


def _extract_element_features(attributes: str) -> ElementFeatures:
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    element_id = values.get("id", "")
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    markers = frozenset().union(*map(_get_boilerplate_markers, labels.split()))
    return ElementFeatures(
        _tokenize_name(f"{labels} {element_id}"),
        markers,
        _get_boilerplate_markers(element_id),
        bool(hidden),
    )


# Cached because a site repeats the same few attribute strings on all of its pages.
_ELEMENT_FEATURES_CACHE = BoundedCache(_extract_element_features, 2**20)


class Page:
    """A page's `title`, `lines` and `blocks`, parsed in one pass. Malformed HTML is parsed on a best-effort basis."""

    def __init__(self, html: str):
        self.title = ""
        self.lines = []
        self.blocks = [Block("body")]
        # Stack of open elements as (tag, own or enclosing block, text is hidden, text is inside a link).
        self._open = [("", self.blocks[0], False, False)]
        self._open_tags = Counter()
        self._parts = []
        self._link_characters = 0
        self._after_break = False
        pos = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if pos < markup.start():
                self._add_text(html[pos : markup.start()])
            pos, (slash, name, attributes) = markup.end(), markup.groups()
            if slash:
                self._close(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            elif not self.title and (title_match := _TITLE_PATTERN.match(markup[0])):
                self.title = title_match[1]
        self._add_text(html[pos:])
        while self._open:
            self._pop()
        self._mark_furniture()

    def _add_text(self, text: str) -> None:
        _, _, is_hidden, in_link = self._open[-1]
        if not is_hidden:
            text = decode_references(text)
            self._parts.append(text)
            self._link_characters += len(text) if in_link else 0
            self._after_break = self._after_break and text.isspace()

    def _end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.lines.append(Line(text, self._open[-1][1], self._link_characters))
        self._parts, self._link_characters, self._after_break = [], 0, False

    def _start(self, name: str, attributes: str) -> None:
        is_block = name in _BLOCK_TAGS
        if is_block or name == "br" and self._after_break:
            self._end_line()
        elif name == "br":
            self._parts.append(" ")
            self._after_break = True
        while is_block and (
            (open_tag := self._open[-1][1].tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(name, ())
        ):
            self._close(open_tag)
        if (
            name in _VOID_TAGS
            or name in ("html", "head", "body")
            or not is_block
            and attributes[-2:] in ("/", " /", '"/')
        ):
            return

        _, block, is_hidden, in_link = self._open[-1]
        needs_features = attributes and (
            is_block or "hidden" in attributes or "none" in attributes
        )
        features = (
            _ELEMENT_FEATURES_CACHE[attributes] if needs_features else _EMPTY_FEATURES
        )
        if is_block:
            container = (
                block
                if block.tag in _CONTAINER_TAGS or block.box is None
                else block.box
            )
            block = Block(
                name, block, container, block.article, features, len(self.lines)
            )
            block.marks_content = name in (
                "article",
                "main",
            ) or not block.names.isdisjoint(_ARTICLE_WORDS)
            block.in_content = block.marks_content or block.parent.in_content
            block.article = block.article or (block if name == "article" else None)
            self.blocks.append(block)
        is_link = name == "a" and "href" in attributes.lower()
        self._open.append(
            (
                name,
                block,
                is_hidden or features.hidden or name in _NON_TEXT_TAGS,
                in_link or is_link,
            )
        )
        self._open_tags[name] += 1

    def _close(self, name: str) -> None:
        if self._open_tags[name]:
            while self._pop() != name:
                pass
        elif name == "p":
            self._end_line()

    def _pop(self) -> str:
        name, block, _, _ = self._open[-1]
        if name in _BLOCK_TAGS or not name:
            self._end_line()
            block.end = len(self.lines)
        self._open.pop()
        self._open_tags[name] -= 1
        return name

    def _signs(self, block: Block) -> frozenset[str]:
        """Return the boilerplate markers in a block's tag and attributes. An id that repeats a heading is just an anchor."""
        id_markers = block.description.id_signs
        first_line = self.lines[block.first] if block.first < block.end else None
        if id_markers and first_line and first_line.block.tag in HEADING_TAGS:
            id_markers -= _tokenize_name(first_line.text) - (
                set() if block.tag in HEADING_TAGS else _COMMENT_WORDS
            )
        markers = block.description.signs | id_markers | {block.tag} & _BOILERPLATE_TAGS
        belongs_to_article = block.article or not block.names.isdisjoint(
            _ARTICLE_WORDS - {"main"}
        )
        # Treat a nested <article> as a comment on the outer one.
        is_comment = block.tag == "article" and block.article is not block
        return markers - ({"header"} if belongs_to_article else set()) | (
            {"comment"} if is_comment else set()
        )

    def _mark_furniture(self) -> None:
        """Flag boilerplate such as menus, footers, ads and comments, excluding the main article and its wrappers."""
        cumulative_chars = [0, *accumulate(len(line.text) for line in self.lines)]
        cumulative_h1s = [0, *accumulate(line.block.tag == "h1" for line in self.lines)]
        markers = {block: self._signs(block) for block in self.blocks}

        def score_block(block: Block) -> tuple[bool, int]:
            return (
                cumulative_h1s[block.end] > cumulative_h1s[block.first],
                cumulative_chars[block.end] - cumulative_chars[block.first],
            )

        def flag_boilerplate(exempt: set[Block]) -> None:
            for block in reversed(self.blocks):
                if block in exempt:
                    exempt.add(block.parent)
            for block in self.blocks[1:]:
                block.is_furniture = (
                    block.parent.is_furniture
                    or bool(markers[block])
                    and block not in exempt
                )

        wrappers = {block for block in self.blocks if block.tag == "main"}
        asides = set()
        for block in self.blocks:
            if (
                markers[block]
                and block.tag in ("div", "form")
                and score_block(block) > (True, cumulative_chars[-1] / 2)
            ):
                wrappers.add(block)
            if (
                block.parent in asides
                or block.tag in ("aside", "footer", "nav")
                or markers[block] & _COMMENT_WORDS
            ):
                asides.add(block)
        flag_boilerplate(wrappers)

        # Restore the top article if it was flagged as boilerplate but has an <h1> or more text than all unflagged lines.
        articles = [
            block
            for block in self.blocks
            if block.article is block and block not in asides
        ]
        if articles and (main_article := max(articles, key=score_block)).is_furniture:
            if score_block(main_article) > (
                False,
                sum(
                    len(line.text) for line in self.lines if not line.block.is_furniture
                ),
            ):
                flag_boilerplate(wrappers | {main_article})


def get_text_container(block: Block) -> Block:
    """Return the container of a block's text. Single-line containers not marked as content are treated as paragraphs."""
    while block.box and (
        block.tag not in _CONTAINER_TAGS
        or block.end - block.first == 1
        and not block.marks_content
    ):
        block = block.box
    return block
