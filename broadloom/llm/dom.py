"""Parse HTML pages into trees of block elements and align pairs of those trees."""

import html
import operator
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import count, takewhile

import xxhash

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Body text elements, whose count varies from page to page.
PROSE_TAGS = HEADING_TAGS | {
    "p",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "blockquote",
    "pre",
    "figure",
    "figcaption",
    "address",
}
# Elements that never contain article text.
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | {"article", "main", "section", "div", "center", "details", "summary", "fieldset"}
)
BLOCK_TAGS |= {"hgroup", "table", "caption", "tr", "td", "th"}
CONTROL_TAGS = {"button", "label"}
VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
# Start tags that implicitly close an open element in the first set, unless one in the second set is open inside it.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Classes with these prefixes describe an element's state or topic, not its purpose.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

# Elements nested deeper than this are flattened into their ancestor's node. Their text is preserved.
MAX_DEPTH = 90
# If more than this many siblings share a label, they are treated as a list and collapsed into one outline node.
MAX_REPEATED_SIBLINGS = 8

TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|select|noscript|template|svg|iframe)(?=[\s>])[^<>]*+(?<!/)>.*?(?:</\1\s*>|\Z)
      | <[!?][^>]*+>?
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# A (label, child outlines) pair.
Outline = tuple[str, tuple]


@dataclass(eq=False)
class Node:
    """A block element.

    ``role`` is "furniture" (boilerplate), "article", "main" or empty. ``place`` is its pre-order index in the outline.
    """

    tag: str
    label: str
    role: str = ""
    parent: "Node | None" = None
    children: list["Node"] = field(default_factory=list)
    place: int = 0

    def lineage(self) -> list["Node"]:
        """Return the node and its ancestors, nearest first."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes


@dataclass(eq=False)
class TextBlock:
    """Text between two block boundaries. ``linked`` is the number of characters inside links."""

    node: Node
    text: str
    linked: int


def _get_label_and_role(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's label and role. The label is stable across pages that use the same template."""
    role = (
        "furniture"
        if tag in BOILERPLATE_TAGS or tag in CONTROL_TAGS
        else tag if tag in ("article", "main") else ""
    )
    if not attributes:
        return tag, role
    values = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("id", "class", "role")).split()
    words = re.findall(
        "[a-z]+",
        " ".join(name for name in names if not name.startswith(MODIFIER_PREFIXES)),
    )
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        role = "furniture"
    elif values.get("itemprop") == "articlebody" or values.get("role") in (
        "article",
        "main",
    ):
        role = values.get("role", "")
    elif not BOILERPLATE_KEYWORDS.isdisjoint(words):
        role = "furniture"
    return re.sub(r"(?<!^h)[0-9]+", "", ".".join([tag, *names[:1]])), role


class Page:
    """A parsed page: the tree under ``root`` and the text ``blocks`` in document order. Tolerates malformed HTML."""

    def __init__(self, markup: str):
        self.root, self.blocks = Node("body", "body"), []
        self._open = [self.root]
        self._pieces = []
        self._linked = 0
        self._in_link, self._muted_by = False, []
        offset = 0
        for token in TOKEN_PATTERN.finditer(markup):
            self._add_text(markup[offset : token.start()])
            offset = token.end()
            tag = (token["tag"] or "").lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                (
                    self._close({tag})
                    if token["end"]
                    else self._start(tag, token["attributes"])
                )
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag and tag not in VOID_TAGS and tag not in ("html", "body"):
                self._inline(tag, bool(token["end"]), token["attributes"])
        self._add_text(markup[offset:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._muted_by:
            self._pieces.append(
                html.unescape(re.sub(r"&#0*[0-9]{12,};?", "�", text))
                if "&" in text
                else text
            )
            self._linked += self._in_link * len(self._pieces[-1])

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(self._open[-1], text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if tag in self._muted_by[:1]:
            self._muted_by.pop() if is_end else self._muted_by.append(tag)
        elif not (is_end or self._muted_by or self._open[-1].tag == "pre"):
            self._muted_by = [tag] * (
                _get_label_and_role(tag, attributes)[1] == "furniture"
            )

    def _close(self, tags: set[str], scope_tags: set[str] = frozenset()) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in scope_tags:
                return
            if self._open[depth].tag in tags:
                del self._open[depth:]
                self._in_link, self._muted_by = False, []
                return

    def _start(self, tag: str, attributes: str) -> None:
        if self._open[-1].tag == "p" or self._open[-1].tag in HEADING_TAGS:
            self._close({self._open[-1].tag})
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if len(self._open) < MAX_DEPTH:
            node = Node(tag, *_get_label_and_role(tag, attributes), self._open[-1])
            node.parent.children.append(node)
            self._open.append(node)

    def outline(self) -> Outline:
        """Return the tree with repeated siblings collapsed, and set each node's ``place`` to its pre-order index."""
        indices = count()

        def collapse(nodes: list[Node]) -> Outline:
            index, groups = next(indices), {}
            for node in nodes:
                node.place = index
                if node.children:
                    totals = Counter(child.label for child in node.children)
                    seen = Counter()
                    for child in node.children:
                        groups.setdefault((child.label, seen[child.label]), []).append(
                            child
                        )
                        seen[child.label] += (
                            child.tag not in PROSE_TAGS
                            and totals[child.label] <= MAX_REPEATED_SIBLINGS
                        )
            return nodes[0].label, tuple(map(collapse, groups.values()))

        return collapse([self.root])


def _common_prefix_length(left: tuple[Outline, ...], right: tuple[Outline, ...]) -> int:
    """Count the leading siblings that are equal in both sequences."""
    return sum(takewhile(bool, map(operator.eq, left, right)))


class TreeMatcher:
    """Simple tree matching (Yang, 1991): a maximum node matching that preserves labels, parents and sibling order."""

    def __init__(self):
        self.size = lru_cache(1 << 16)(self._size)
        self.slots = lru_cache(1 << 10)(self._slots)

    def _table(
        self, left: tuple[Outline, ...], right: tuple[Outline, ...]
    ) -> list[list[int]]:
        """Build the dynamic programming table of maximum matching sizes for ``left[i:]`` and ``right[j:]``."""
        table = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for i in reversed(range(len(left))):
            for j in reversed(range(len(right))):
                match_size = (
                    self.size(left[i], right[j]) if left[i][0] == right[j][0] else 0
                )
                table[i][j] = max(
                    table[i + 1][j], table[i][j + 1], table[i + 1][j + 1] + match_size
                )
        return table

    def _size(self, left: Outline, right: Outline) -> int:
        if left[0] != right[0]:
            return 0
        return 1 + sum(
            self.size(left[1][i], right[1][j])
            for i, j in self._partners(left[1], right[1]).items()
        )

    def _partners(
        self, left: tuple[Outline, ...], right: tuple[Outline, ...]
    ) -> dict[int, int]:
        """Return an optimal matching of two sibling sequences, as a mapping from left to right indices.

        The table is quadratic, and a long page can have thousands of named sections. To keep it small, exclude the
        common prefix and suffix, which always match, and siblings whose label appears on only one side, which never do.
        """
        prefix_len = _common_prefix_length(left, right)
        suffix_len = _common_prefix_length(
            left[prefix_len:][::-1], right[prefix_len:][::-1]
        )
        rows, columns = range(prefix_len, len(left) - suffix_len), range(
            prefix_len, len(right) - suffix_len
        )
        matches = {i: i for i in range(prefix_len)} | {
            rows.stop + i: columns.stop + i for i in range(suffix_len)
        }
        shared = {left[i][0] for i in rows} & {right[j][0] for j in columns}
        rows, columns = [i for i in rows if left[i][0] in shared], [
            j for j in columns if right[j][0] in shared
        ]
        inner_matches = self._traced(
            tuple(left[i] for i in rows), tuple(right[j] for j in columns)
        )
        return matches | {rows[i]: columns[j] for i, j in inner_matches.items()}

    def _traced(
        self, left: tuple[Outline, ...], right: tuple[Outline, ...]
    ) -> dict[int, int]:
        table = self._table(left, right)
        matches = {}
        i = 0
        j = 0
        while i < len(left) and j < len(right):
            if (match_size := self.size(left[i], right[j])) and table[i][j] == table[
                i + 1
            ][j + 1] + match_size:
                matches[i], i, j = j, i + 1, j + 1
            elif table[i][j] == table[i + 1][j]:
                i += 1
            else:
                j += 1
        return matches

    def _slots(self, outline: Outline, template: Outline) -> list[int]:
        """Return a slot id for each node in pre-order. Nodes matching the same template node share an id across pages.

        An unmatched node's id is derived from its parent and label, so optional sections also align.
        """
        slots = []

        def visit(
            children: tuple[Outline, ...],
            template_children: tuple[Outline, ...],
            path: str,
        ) -> None:
            slots.append(xxhash.xxh3_64_intdigest(path.encode()) >> 1)
            matches = self._partners(children, template_children)
            unmatched_counts = Counter()
            for i, (label, grandchildren) in enumerate(children):
                if i in matches:
                    visit(
                        grandchildren,
                        template_children[matches[i]][1],
                        f"{path}/{matches[i]}",
                    )
                else:
                    unmatched_counts[label] += 1
                    visit(
                        grandchildren, (), f"{path}/{label}#{unmatched_counts[label]}"
                    )

        visit(outline[1], template[1], "")
        return slots
