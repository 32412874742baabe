"""Parse HTML into a tree of block elements, visible text runs and named inline elements."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Block tags start a new text block, non-content tags add no text, and void tags have no end tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table td th tr ul""".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
# Maximum number of unclosed inline elements carried over to the next text run.
_MAX_CARRIED_INLINE_ELEMENTS = 4


@dataclass(slots=True)
class Node:
    """A block element, a `text` run with its parent's tag, or an inline span (`stretch`) of a run."""

    parent: int
    depth: int
    tag: str
    # The element's class, id, role and itemprop values, separated by spaces.
    names: str = ""
    text: str = ""
    linked_characters: int = 0
    # A run's text with its original whitespace, and an inline element's span within that text.
    written: str = ""
    stretch: slice | None = None


@dataclass(slots=True)
class _InlineElement:
    """Parser state for an inline element with a class, id, role or itemprop."""

    tag: str
    names: str
    level: int
    start: int
    end: int | None = None


@dataclass(frozen=True)
class Page:
    """A parsed page with nodes in document order (parents before children). Node 0 is the root."""

    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\N{BOM}")))
    builder.close()
    builder.end_text()
    return Page(
        " ".join("".join(builder.title).split()),
        _drop_redundant_wrappers(builder.nodes),
    )


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(parent=-1, depth=0, tag="html")]
        self.title: list[str] = []
        # Stack of open elements as (tag, node index). The index is None in invisible subtrees.
        self._open: list[tuple[str, int | None]] = [("", 0)]
        self._open_tags: Counter[str] = Counter()
        self._link_level = 0
        self._pieces: list[str] = []
        self._characters = self._linked_characters = 0
        self._marks: list[_InlineElement] = []
        self._open_inline: defaultdict[str, list[_InlineElement | None]] = defaultdict(
            list
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            if self._open[-1][1] is not None:
                self.end_text()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
        parent = self._open[-1][1]
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
        elif parent is None or tag in _NON_CONTENT_TAGS or _is_hidden(tag, attributes):
            self._push(tag, None)
        elif tag in _BLOCK_TAGS:
            self._push(tag, len(self.nodes))
            self.nodes.append(
                Node(parent, self.nodes[parent].depth + 1, tag, _names(attributes))
            )
        else:
            names = _names(attributes)
            inline = (
                _InlineElement(tag, names, len(self._open), self._characters)
                if names
                else None
            )
            self._open_inline[tag].append(inline)
            if inline:
                self._marks.append(inline)
            if tag == "a":
                self._link_level = len(self._open) if "href" in attributes else 0

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_level = 0
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "p":
            self.end_text()
        elif self._open_inline[tag] and (inline := self._open_inline[tag].pop()):
            inline.end = self._characters

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._pieces.append(data)
            self._characters += len(data)
            if self._link_level:
                self._linked_characters += len(data)
        elif self._open[-1][0] == "title" and not self._open_tags["svg"]:
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...` as a bogus comment, as browsers do. Some HTMLParser versions raise on it."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if not (self._pieces or self._marks):
            return
        raw_text = "".join(self._pieces)
        if text := " ".join(raw_text.split()):
            parent_index = next(
                index for _, index in reversed(self._open) if index is not None
            )
            element = self.nodes[parent_index]
            link_chars = min(self._linked_characters, len(text))
            run_index = len(self.nodes)
            depth = element.depth + 1
            self.nodes.append(
                Node(parent_index, depth, element.tag, "", text, link_chars)
            )
            for inline in self._marks:
                if inline.start != (
                    end := len(raw_text) if inline.end is None else inline.end
                ):
                    self.nodes[run_index].written, span = raw_text, slice(
                        inline.start, end
                    )
                    self.nodes.append(
                        Node(
                            run_index, depth + 1, inline.tag, inline.names, stretch=span
                        )
                    )
        self._pieces.clear()
        self._characters = self._linked_characters = 0
        self._marks = [inline for inline in self._marks if inline.end is None][
            :_MAX_CARRIED_INLINE_ELEMENTS
        ]
        for inline in self._marks:
            inline.start = 0

    def _push(self, tag: str, node_index: int | None) -> None:
        self._open.append((tag, node_index))
        self._open_tags[tag] += 1

    def _close_last(self) -> str:
        if self._open[-1][1] is not None:
            self.end_text()
            self._marks = [
                inline for inline in self._marks if inline.level < len(self._open)
            ]
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_level:
            self._link_level = 0
        return tag


def _drop_redundant_wrappers(nodes: list[Node]) -> list[Node]:
    """Remove each unnamed element that is the only child of a parent with the same tag."""
    child_counts = Counter(node.parent for node in nodes)
    retained_nodes, new_indices = nodes[:1], [0]
    for node in nodes[1:]:
        parent = new_indices[node.parent]
        is_only_child = child_counts[node.parent] == 1
        if (
            is_only_child
            and node.tag == retained_nodes[parent].tag
            and not (node.text or node.names)
        ):
            new_indices.append(parent)
        else:
            new_indices.append(len(retained_nodes))
            node.parent, node.depth = parent, retained_nodes[parent].depth + 1
            retained_nodes.append(node)
    return retained_nodes


def _names(attributes: dict[str, str | None]) -> str:
    return " ".join(
        filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    )


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    # Treat <html> and <body> as visible, since some pages hide them until a script has run.
    if not attributes or tag in ("html", "body"):
        return False
    return "hidden" in attributes or bool(
        _HIDING_STYLE.search(attributes.get("style") or "")
    )
