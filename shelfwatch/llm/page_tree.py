"""Parse possibly malformed HTML into a tree of block elements and their text."""

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass, field
from functools import cache
from html import unescape

from xxhash import xxh64_intdigest

# Element roles, inferred from markup and inherited by descendants. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2

# Element categories based on the HTML standard. Any other element is treated as inline.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ITEM_TAGS = frozenset(
    "p li dt dd tr option pre blockquote figure figcaption caption".split()
)
_TEXT_GROUP_TAGS = _HEADING_TAGS | _ITEM_TAGS | frozenset("ul ol dl hgroup".split())
_CONTAINER_TAGS = frozenset(
    "address article aside center details dialog div fieldset footer form header legend main menu"
    " nav section summary table tbody td tfoot th thead".split()
)
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_INLINE_TAGS = frozenset("a b em font i ins label small span strong sub sup u".split())
_NON_RENDERED_TAGS_PATTERN = (
    "script|style|title|textarea|noscript|iframe|noframes|noembed"
)

# Optional end tags: start tag -> (open elements it implicitly closes, ancestors that limit the scope).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}

# Tags, roles, and class or id keywords that identify boilerplate or main content.
_BOILERPLATE_TAGS = _CONTROL_TAGS | {"aside", "dialog", "footer", "form", "menu", "nav"}
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination"
    " popup related replies search share sidebar social subscribe".split()
)
# Words that describe only an element's position or layout, not its topic.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons col column container content"
    " entry form global header inline inner item items js left link links list main mobile page"
    " panel post posts primary reader right row secondary section side site slot stories story text"
    " thread top unit user widget wrap wrapper".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
_MAIN_CONTENT_ROLES = {"main": MAIN, "article": ARTICLE, "articlebody": ARTICLE}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
            | (?P<unshown>{_NON_RENDERED_TAGS_PATTERN})(?=[\s/>]).*?(?:</(?P=unshown)\s*+>|\Z)
            | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# References this long aren't valid code points, and the longest exceed Python's int conversion limit.
_OVERLONG_CHAR_REF_RE = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COPYRIGHT_RE = re.compile(r"©|copyright (?:©|\(c\)|[0-9]{4})", re.IGNORECASE)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Element:
    """The block elements at one DOM path. A path has the same ``node`` hash on all pages of a host.

    ``is_suspect`` flags a name that contains a boilerplate keyword, even if only as one part, as in
    ``related-work``.
    """

    tag: str
    node: int
    parent: int
    role: int
    is_suspect: bool = False
    blocks: int = 0
    holds_title: bool = False
    holds_main: bool = False
    children: Counter[str] = field(default_factory=Counter)

    @property
    def is_container(self) -> bool:
        """Whether this is a layout container rather than a paragraph, heading or list."""
        return self.tag == "tr" or self.tag not in _TEXT_GROUP_TAGS

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_TAGS

    @property
    def marks_prose(self) -> bool:
        """Whether the tag marks its content as prose, unlike a generic container such as ``div``."""
        return self.tag == "section" or not self.is_container

    @property
    def style(self) -> int:
        """A hash of the element's layout, computed from the sequence of its children's signatures."""
        return digest(" ".join(self.children))


def digest(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a ``bigint``."""
    return xxh64_intdigest(text.encode(errors="replace"), seed) >> 1


def _attributes(written: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE_RE.findall(written)
    }


def _names(attributes: dict[str, str], *keys: str) -> list[list[str]]:
    """Split each class, id or role name in the given attributes into lowercase words."""
    names = " ".join(attributes.get(key, "") for key in keys).split()
    return [[word.lower() for word in _NAME_WORD_RE.findall(name)] for name in names]


def _name_matches_keywords(names: list[list[str]], keywords: Set[str]) -> bool:
    """Check whether any name contains a keyword and consists only of boilerplate or layout words.

    For example, ``share-bar`` matches, but ``binary-search`` does not because it names a topic.
    """
    return any(
        not keywords.isdisjoint(name)
        and all(word in _BOILERPLATE_WORDS or word in _LAYOUT_WORDS for word in name)
        for name in names
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
    )


def _is_inline_boilerplate(written: str) -> bool:
    """Check whether an inline element is hidden or an advert.

    Only advert keywords are matched, since an inline ``comment`` is syntax-highlighted source code.
    """
    attributes = _attributes(written)
    return _is_hidden(attributes) or _name_matches_keywords(
        _names(attributes, "class", "id"), _ADVERT_WORDS
    )


def _classify_role(
    tag: str, attributes: dict[str, str], names: list[list[str]], in_story: bool
) -> int:
    if _is_hidden(attributes):
        return FURNITURE
    words = {word for name in names for word in name}
    role_hints = (
        tag,
        attributes.get("role", ""),
        attributes.get("itemprop", "").lower(),
    )
    role = max(_MAIN_CONTENT_ROLES.get(hint, UNMARKED) for hint in role_hints)
    if role and not _name_matches_keywords(names, {"comment"}):
        return role
    is_article_part = in_story or words & _ARTICLE_WORDS
    is_header = tag == "header" or (
        _name_matches_keywords(names, {"header"}) and "section" not in words
    )
    if (is_header and not is_article_part) or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    return FURNITURE if _name_matches_keywords(names, _BOILERPLATE_WORDS) else UNMARKED


def _describe(tag: str, written: str, in_story: bool) -> tuple[str, int, bool]:
    """Return the signature (tag plus name words), role and ``is_suspect`` flag for a start tag."""
    attributes = _attributes(written)
    # Ignore heading ids, which are anchors that repeat the heading text.
    names = _names(
        attributes, "class", "role", *(() if tag in _HEADING_TAGS else ("id",))
    )
    words = [word for name in names for word in name]
    is_suspect = _ARTICLE_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    return (
        ".".join([tag, *words]),
        _classify_role(tag, attributes, names, in_story),
        is_suspect,
    )


class PageTree:
    """A parsed page, with ``elements`` ordered parents first and text ``blocks`` in document order.

    Each block is a tuple of element index, text and number of characters inside links. Scripts,
    styles and comments are dropped. Parsing is linear in page length, regardless of nesting depth.
    """

    def __init__(self, html: str, site: str):
        self.elements = [Element("body", digest(site), -1, UNMARKED)]
        self.blocks: list[tuple[int, str, int]] = []
        self._numbers: dict[int, int] = {}
        self._open = [0]
        self._depths: dict[str, list[int]] = {}
        self._pending: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Open tag counts for inline adverts and hidden elements, whose text is skipped.
        self._muted: Counter[str] = Counter()
        # Start tags repeat within a page, so cache the result for each distinct one.
        self._describe = cache(_describe)

        position = 0
        for match in _MARKUP_RE.finditer(html):
            self._text(html[position : match.start()])
            position = match.end()
            if match["end"]:
                self._end(match["tag"].lower())
            elif match["tag"]:
                self._start(match["tag"].lower(), match["attributes"])
        self._text(html[position:])
        self._finish_block()
        self._inherit_roles()

    def _text(self, raw_text: str) -> None:
        if raw_text and not self._muted.total():
            sanitized = _OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            self._pending.append(unescape(sanitized))
            if self._in_link:
                self._link_chars += len(self._pending[-1].strip())

    def _start(self, tag: str, written: str) -> None:
        if self._muted[tag] or (
            tag in _INLINE_TAGS and written and _is_inline_boilerplate(written)
        ):
            self._muted[tag] += not written.endswith("/")
        if tag == "a":
            self._in_link = "href" in written.lower()
        elif tag in ("br", "hr"):
            self._finish_block()
        elif tag in _TEXT_GROUP_TAGS or tag in _CONTAINER_TAGS:
            self._end_implied_by(tag)
            self._push(tag, written)
        elif tag in _CONTROL_TAGS and not written.endswith("/"):
            self._push(tag, written)

    def _end(self, tag: str) -> None:
        if self._muted[tag]:
            self._muted[tag] -= 1
        if tag == "a":
            self._in_link = False
        elif depth := self._depth_of(
            *(_HEADING_TAGS if tag in _HEADING_TAGS else [tag])
        ):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self._finish_block()

    def _end_implied_by(self, tag: str) -> None:
        if self.elements[self._open[-1]].tag == "p":
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if self._depth_of(*tags_to_close) > self._depth_of(*scope_tags):
                self._close_from(self._depth_of(*tags_to_close))

    def _push(self, tag: str, written: str) -> None:
        self._finish_block()
        in_story = any(map(self._depths.get, ("article", "main", "section")))
        signature, role, is_suspect = self._describe(tag, written, in_story)
        parent = self.elements[self._open[-1]]
        parent.children[signature] += 1
        # Matching siblings such as paragraphs share a node; containers such as columns each get one.
        sibling_index = parent.children[signature] if tag in _CONTAINER_TAGS else 0
        node = digest(f"{signature} {sibling_index} {role}", parent.node)
        if node not in self._numbers:
            self._numbers[node] = len(self.elements)
            self.elements.append(Element(tag, node, self._open[-1], role, is_suspect))
        self._depths.setdefault(tag, []).append(len(self._open))
        self._open.append(self._numbers[node])

    def _depth_of(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close_from(self, depth: int) -> None:
        self._finish_block()
        self._in_link = False
        self._muted.clear()
        while len(self._open) > depth:
            self._depths[self.elements[self._open.pop()].tag].pop()

    def _finish_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    (self._open[-1], text, min(self._link_chars, len(text)))
                )
                element = self.elements[self._open[-1]]
                element.blocks += 1
                is_leading_block = (
                    element.blocks == 1 and element.parent >= 0 and not element.children
                )
                if (
                    is_leading_block
                    and not element.marks_prose
                    and _COPYRIGHT_RE.match(text)
                ):
                    element.role = (
                        element.role if self._depth_of("article") else FURNITURE
                    )
            self._pending, self._link_chars = [], 0

    def _inherit_roles(self) -> None:
        """Propagate roles down the tree. A page-level wrapper's name never makes it boilerplate."""
        char_counts = [0] * len(self.elements)
        for index, text, _ in self.blocks:
            char_counts[index] += len(text)
        for index in range(len(self.elements) - 1, 0, -1):
            element = self.elements[index]
            parent = self.elements[element.parent]
            char_counts[element.parent] += char_counts[index]
            is_main = element.role == MAIN or (
                element.role == ARTICLE and element.holds_title
            )
            parent.holds_main |= is_main or element.holds_main
            parent.holds_title |= element.tag == "h1" or element.holds_title
        for element, subtree_chars in zip(self.elements[1:], char_counts[1:]):
            is_wrapper = element.holds_main or (
                element.holds_title and 2 * subtree_chars > char_counts[0]
            )
            own_role = max(element.role, UNMARKED) if is_wrapper else element.role
            parent_role = self.elements[element.parent].role
            element.role = (
                FURNITURE
                if FURNITURE in (own_role, parent_role)
                else max(own_role, parent_role)
            )
