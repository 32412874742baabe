"""Per-node DOM features for the content extraction model.

Each feature combines a few properties of a node, such as its tag, a class name token, its link
density or its section heading. Features are hashed and their weights are learned. No tag or token
is hard-coded as boilerplate here.
"""

import math
import re
import zlib
from collections import Counter
from functools import cache, lru_cache
from itertools import chain

import numpy as np

from sshsift.llm.dom import HEADING_TAGS, Node, Page
from sshsift.llm.tree_crf import Forest

FEATURE_COUNT = 1 << 15

_LANDMARK_NAMES = frozenset({"main", "articleBody"})
_LIST_TAGS = frozenset("blockquote dl ol table tr ul".split())
_SENTENCE_ENDS = tuple('.!?…。！？"”»')
_COPYRIGHT_MARKERS = ("©", "All rights reserved")
# Minimum number of non-link characters in an article's lead paragraph.
_LEAD_CHARACTERS = 80
# Maximum word count for a heading to be treated as a possible label, such as "3 comments".
_LABEL_WORDS = 4
# Maximum number of features a text node inherits from its ancestors.
_MAX_INHERITED_FEATURES = 12

Features = tuple[int, ...]


def is_landmark(node: Node) -> bool:
    """Return whether HTML, ARIA or microdata marks the element as an article or main content."""
    has_markup = node.tag in ("article", "main") or not _LANDMARK_NAMES.isdisjoint(
        node.names.split()
    )
    return has_markup and not node.text and not node.stretch


class Outline:
    """Subtree statistics for a page, and the anchor nodes used for positional features.

    The anchors are the headline, the *core* (the container that directly holds the most non-link
    text) and the *lead* (the container of the first full paragraph after the headline).
    """

    def __init__(self, page: Page) -> None:
        self._nodes = nodes = page.nodes
        self._length = [len(node.text) for node in nodes]
        self._prose = [len(node.text) - node.linked_characters for node in nodes]
        self._blocks = [int(bool(node.text)) for node in nodes]
        self._runs = [index for index, node in enumerate(nodes) if node.text]
        self.headline = self._find_headline(page.title)
        self._around_headline = self._path_to(self.headline)
        # Per node: its first text node (the root if none) and its number of multi-block children.
        self._opening = [index if node.text else 0 for index, node in enumerate(nodes)]
        self._parts = [0] * len(nodes)
        for index in range(len(nodes) - 1, 0, -1):
            parent = nodes[index].parent
            self._opening[parent] = self._opening[index] or self._opening[parent]
            self._length[parent] += self._length[index]
            self._prose[parent] += self._prose[index]
            self._blocks[parent] += self._blocks[index]
            self._parts[parent] += self._blocks[index] > 1

    def tree(self) -> Forest:
        nodes, prose_by_tag = self._nodes, Counter()
        for run in self._runs:
            prose_by_tag[nodes[run].tag] += self._prose[run]
        dominant_tag = max(prose_by_tag, key=prose_by_tag.get, default="")
        # Per element: the features its descendants inherit, and the last child tag and heading seen.
        inherited: list[Features] = [()] * len(nodes)
        last_child_tag = [""] * len(nodes)
        last_heading = [""] * len(nodes)
        features = []
        for index, (node, place) in enumerate(zip(nodes, self._places())):
            parent = node.parent
            if node.stretch:
                features.append(_inline_span_features(node, nodes[parent]))
            elif node.text:
                node_features = self._run_features(
                    index, place, node.tag == dominant_tag
                )
                features.append(
                    node_features
                    + inherited[parent]
                    + _heading_features("text", last_heading[parent])
                )
            else:
                first_text_node = nodes[self._opening[index]]
                is_headed = first_text_node.tag in HEADING_TAGS
                if index in self._around_headline or (
                    not self.headline and is_landmark(node)
                ):
                    role, heading = "wrapper", ""
                else:
                    role = "section" if is_headed and node.tag == "section" else "part"
                    heading = (
                        first_text_node.text if is_headed else last_heading[parent]
                    )
                node_features, inheritable = _name_features(
                    node.tag, node.names, role, is_headed, place[0]
                )
                node_features += self._element_features(
                    index, place, last_child_tag[parent]
                )
                features.append(node_features + _heading_features("element", heading))
                inheritable = (
                    inherited[parent] + inheritable + _heading_features("text", heading)
                )
                inherited[index] = tuple(dict.fromkeys(inheritable))[
                    -_MAX_INHERITED_FEATURES:
                ]
                last_child_tag[parent] = node.tag
                if is_headed and self._blocks[index] == 1:
                    last_heading[parent] = heading
        parents, depths = np.array([(node.parent, node.depth) for node in nodes]).T
        counts = np.array(list(map(len, features)))
        return Forest(
            parents,
            depths,
            counts,
            np.fromiter(chain.from_iterable(features), np.int32),
        )

    def _run_features(
        self, index: int, place: tuple, has_dominant_tag: bool
    ) -> Features:
        node = self._nodes[index]
        kind = "heading" if node.tag in HEADING_TAGS else node.tag
        kind = "headline" if index == self.headline else kind
        shape = (
            _log_size_bucket(len(node.text)),
            self._link_share(index),
            node.text.endswith(_SENTENCE_ENDS),
            has_dominant_tag,
            any(marker in node.text for marker in _COPYRIGHT_MARKERS),
        )
        return _shape_features("text", kind, shape) + _place_features(
            "text", kind, place
        )

    def _element_features(self, index: int, place: tuple, sibling_tag: str) -> Features:
        kind = "container" if self._blocks[index] > 1 else "block" * self._blocks[index]
        shape = (
            _log_size_bucket(self._prose[index]),
            self._link_share(index),
            4 * self._prose[index] // (self._prose[0] + 1),
            min(3, self._parts[index]),
            sibling_tag,
        )
        return _shape_features("element", kind, shape) + _place_features(
            "element", kind, place
        )

    def _link_share(self, index: int) -> int:
        """Return the link density in thirds, rounded up, or 4 if it exceeds 90%."""
        density = (
            1 - self._prose[index] / self._length[index] if self._length[index] else 0
        )
        return 4 if density > 0.9 else math.ceil(3 * density)

    def _find_headline(self, title: str) -> int:
        """Return the index of the candidate that heads the most non-link text, or 0 if none.

        Candidates are <h1> nodes and headings whose text appears in the title.
        """
        prose_by_heading, current_heading = {}, 0
        for run in self._runs:
            node = self._nodes[run]
            if node.tag == "h1" or (node.tag in HEADING_TAGS and node.text in title):
                current_heading, prose_by_heading[run] = run, 0
            elif current_heading:
                prose_by_heading[current_heading] += self._prose[run]
        return max(prose_by_heading, key=prose_by_heading.get, default=0)

    def _places(self) -> list[tuple[str, ...]]:
        """Return each node's position relative to the landmarks, core, lead and headline."""
        nodes, prose_by_container = self._nodes, Counter()
        containers = [0] * len(nodes)
        for index, node in enumerate(nodes[1:], start=1):
            is_container = self._blocks[index] > 1 and node.tag not in _LIST_TAGS
            containers[index] = index if is_container else containers[node.parent]
            if node.text:
                prose_by_container[containers[index]] += self._prose[index]
        core = max(prose_by_container, key=prose_by_container.get, default=0)
        paragraphs = (run for run in self._runs if self._prose[run] >= _LEAD_CHARACTERS)
        lead = next(
            (containers[run] for run in paragraphs if run > self.headline), core
        )
        relations = map(cache(self._bearings), (core, lead, containers[self.headline]))
        return list(zip(self._zones(), *relations, map(self._side, range(len(nodes)))))

    def _side(self, index: int) -> str:
        if not self.headline:
            return "anywhere"
        if index in self._around_headline:
            return "at"
        return "before" if index < self.headline else "after"

    def _zones(self) -> list[str]:
        """Label each node by its enclosing landmark, or as containing or outside the landmarks."""
        nodes = self._nodes
        landmarks = [
            i for i, node in enumerate(nodes) if self._blocks[i] and is_landmark(node)
        ]
        is_titled = not self.headline or not self._around_headline.isdisjoint(landmarks)
        zones = [f"beside {is_titled}" if landmarks else "none"] * len(nodes)
        for index in landmarks:
            while index >= 0 and zones[index] != "around":
                zones[index], index = "around", nodes[index].parent
        landmark_set = set(landmarks)
        for index, node in enumerate(nodes[1:], start=1):
            enclosing_zone = (
                zones[node.parent] if zones[node.parent].startswith("in") else ""
            )
            if index in landmark_set:
                contains_headline = not self.headline or index in self._around_headline
                kind = "titled" if contains_headline else f"other {is_titled}"
                zones[index] = f"in {kind} {node.tag == 'article'}"
            elif enclosing_zone:
                zones[index] = enclosing_zone
        return zones

    def _bearings(self, anchor: int) -> list[str]:
        """Label each node as the anchor, a descendant, an ancestor, in a sibling, or unrelated."""
        nodes = self._nodes
        anchor_node = self._nodes[anchor]
        relations = ["apart"] * len(nodes)
        for index in self._path_to(anchor):
            relations[index] = "around"
        relations[anchor] = "self"
        for index in range(max(1, anchor_node.parent + 1), len(nodes)):
            node = nodes[index]
            if node.parent == anchor_node.parent and index != anchor:
                relations[index] = "twin" if node == anchor_node else "sibling"
            elif index != anchor and relations[node.parent] != "around":
                relations[index] = relations[node.parent].replace("self", "inside")
        return relations

    def _path_to(self, index: int) -> set[int]:
        path = {index}
        while (index := self._nodes[index].parent) >= 0:
            path.add(index)
        return path


def _inline_span_features(node: Node, text_node: Node) -> Features:
    coverage_bucket = (
        2 * (node.stretch.stop - node.stretch.start) // len(text_node.text)
    )
    node_features, _ = _name_features(node.tag, node.names, "part", False, "inline")
    return node_features + _hash_features(
        ("inline",), ("inline", min(2, coverage_bucket))
    )


@lru_cache(maxsize=1 << 14)
def _name_features(
    tag: str, names: str, role: str, is_headed: bool, zone: str
) -> tuple[Features, Features]:
    """Return the tag and name features for an element and for its descendant text nodes.

    Features include the role because a token can have a different meaning on a headline wrapper
    (e.g. "has-sidebar") or on a section with a heading, whose id often just names its topic.
    """
    tokens = set(map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)))
    token_keys = [
        (role, token[:length]) for token in sorted(tokens) for length in (5, None)
    ]
    feature_keys = [("tag", tag, role, is_headed), *dict.fromkeys(token_keys)]
    node_features = _hash_features(
        ("tag", tag), ("tag", tag, role, is_headed, zone), *feature_keys
    )
    return node_features, _hash_features(*(("within", *key) for key in feature_keys))


@lru_cache(maxsize=1 << 10)
def _heading_features(subject: str, heading: str) -> Features:
    words = re.findall(r"[^\W\d]+", heading.lower())
    if not 0 < len(words) <= _LABEL_WORDS:
        return ()
    return _hash_features(
        (subject, "headed", *words), *((subject, "under", word) for word in words)
    )


@lru_cache(maxsize=1 << 14)
def _shape_features(subject: str, kind: str, shape: tuple) -> Features:
    single_keys = [(subject, *metric) for metric in enumerate(shape)]
    crossed_keys = (subject, kind), (subject, kind, *shape[:2]), (subject, *shape[1:4])
    return _hash_features(
        *crossed_keys, *single_keys, *((kind, *key) for key in single_keys)
    )


@lru_cache(maxsize=1 << 14)
def _place_features(subject: str, kind: str, place: tuple[str, ...]) -> Features:
    zone, *relations = place
    relation_keys = ((subject, zone, *relation) for relation in enumerate(relations))
    return _hash_features(
        (subject, zone), (subject, zone, kind), (subject, kind, *place), *relation_keys
    )


def _log_size_bucket(char_count: int) -> int:
    return min(9, char_count.bit_length())


def _hash_features(*feature_keys: tuple) -> Features:
    return tuple(
        zlib.crc32(ascii(key).encode()) % FEATURE_COUNT for key in feature_keys
    )
