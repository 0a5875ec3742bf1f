"""Parse HTML pages into trees of block elements and align them using simple tree matching."""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Generator, Iterator
from itertools import accumulate, islice
from math import isqrt

import numpy as np
import xxhash

from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# HTML tags grouped by role.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption caption address".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | TABLE_TAGS
    | set("div section article main center details summary fieldset hgroup".split())
)
_BLOCK_TAGS |= set("header footer nav aside form menu dialog".split())
_IGNORED_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select svg template object audio video canvas".split()
)
_NON_WRAPPER_TAGS = frozenset("header nav aside footer dialog".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= {
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "p": _BLOCK_TAGS,
}

# Keywords in a class, id or role that identify menus, notices, ads and comments. Their content varies between pages,
# so tree alignment cannot distinguish it from the article.
_BOILERPLATE_WORDS = frozenset("""
    ad ads adsbygoogle advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice alert
    popup modal dialog newsletter subscribe comment comments replies nav navbar navigation menu breadcrumb breadcrumbs
    pagination sidebar complementary related share sharing social footer contentinfo
    """.split())
# A header is treated as site boilerplate unless it is inside an article or is marked with one of _ARTICLE_WORDS.
_HEADER_WORDS = frozenset(["header", "masthead"])
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Maximum number of subtree scores cached per alignment. Evicted scores are recomputed.
_SCORE_CACHE_SIZE = 1 << 18


class Node:
    """An HTML block element. ``parts`` holds its child nodes and its own text blocks, in document order.

    ``label`` combines its tag and name, ``keys`` holds the hashes of its text blocks, ``pending`` buffers the block
    being parsed, and ``furniture`` flags the element as boilerplate.
    """

    def __init__(
        self,
        tag: str,
        label: str,
        parent: Node | None = None,
        is_boilerplate: bool = False,
    ) -> None:
        self.tag = tag
        self.label = label
        self.furniture = is_boilerplate
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.parts: list[Node | str] = []
        self.children: list[Node] = []
        self.keys: set[int] = set()
        self.link_chars = 0
        self.pending: list[str] = []

    def end_block(self) -> None:
        if self.pending and (block := " ".join("".join(self.pending).split())):
            self.parts.append(block)
            self.keys.add(hash_block(block))
        self.pending.clear()

    def blocks(self) -> list[str]:
        return [part for part in self.parts if isinstance(part, str)]

    def walk(self) -> list[Node]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def layout(self) -> int:
        """Hash the page's distinct label paths, ignoring prose and article contents so their length has no effect."""
        node_paths = [(self, 0)]
        for node, path in node_paths:
            containers = [
                child
                for child in node.children
                if child.tag not in PROSE_TAGS and not node.in_article
            ]
            node_paths += [
                (child, hash_block(f"{path} {child.label}")) for child in containers
            ]
        return hash_block(str(sorted({path for _, path in node_paths})))

    def outline(self) -> list:
        """Serialize the tree as a flat list of ``[tag, label, keys, n_children]`` entries in ``walk`` order."""
        return [
            [node.tag, node.label, sorted(node.keys), len(node.children)]
            for node in self.walk()
        ]

    @classmethod
    def from_outline(cls, outline: list) -> Node:
        parents = [sentinel := cls("", "")]
        for (tag, label, keys, n_children), parent in zip(outline, parents):
            node = cls(tag, label, parent)
            node.keys = set(keys)
            parent.children.append(node)
            parents += [node] * n_children
        return sentinel.children[0]


def hash_block(block: str) -> int:
    return xxhash.xxh3_64_intdigest(block.encode()) >> 1


def parse(page: str) -> Node:
    """Parse a page into a tree, dropping scripts, styles and elements marked up as boilerplate. Accepts any string."""
    node = root = Node("body", "body")
    stack = [("", root)]
    open_counts = Counter()
    in_link = False

    def close_element() -> str:
        tag, closed_node = stack.pop()
        open_counts[tag] -= 1
        if tag in _BLOCK_TAGS:
            closed_node.end_block()
        return tag

    tokens = _MARKUP.split(page)
    root.pending.append(html.unescape(tokens[0]))
    for slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        tag = (tag or "").lower()
        if tag == "a" or slash and tag in _BLOCK_TAGS:
            in_link = not slash
        if tag == "br":
            node.pending.append(" ")
        elif tag == "hr":
            node.end_block()
        elif slash:
            while open_counts[tag] and close_element() != tag:
                pass
        elif (
            tag
            and tag not in _IGNORED_TAGS
            and (tag in _BLOCK_TAGS or not attributes.endswith("/"))
        ):
            while tag in _IMPLICITLY_CLOSED_BY.get(stack[-1][0], ()):
                close_element()
            opened_node = _open_element(tag, attributes, stack[-1][1])
            if (
                tag in _BLOCK_TAGS
                or opened_node is not stack[-1][1]
                or open_counts[tag]
            ):
                stack.append((tag, opened_node))
                open_counts[tag] += 1
        node = stack[-1][1]
        if text:
            node.pending.append(html.unescape(text))
            node.link_chars += len(text.strip()) if in_link else 0
    for _, unclosed_node in reversed(stack):
        unclosed_node.end_block()
    _prune_boilerplate(root)
    return root


def _open_element(tag: str, attributes: str, parent: Node) -> Node:
    """Return the node for the element's text: a new node, or ``parent`` for a plain paragraph or inline element."""
    name, words, is_hidden = (
        _parse_attributes(attributes)
        if attributes and tag != "a"
        else ("", set(), False)
    )
    in_article = parent.in_article or not _ARTICLE_WORDS.isdisjoint(words)
    is_site_header = not in_article and (
        tag == "header" or not _HEADER_WORDS.isdisjoint(words)
    )
    is_boilerplate = (
        is_hidden
        or is_site_header
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(words)
    )
    if tag not in _BLOCK_TAGS:
        return Node(tag, tag, parent) if is_boilerplate else parent
    parent.end_block()
    if not is_boilerplate and tag == "p" and not name:
        return parent
    node = Node(
        "header" if is_site_header else tag,
        f"{tag}.{name}" if name else tag,
        parent,
        is_boilerplate,
    )
    parent.parts.append(node)
    return node


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's name (first class, id or role, without digits), its keywords, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = re.sub(
        r"\d+",
        "",
        f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}",
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return next(iter(names.split()), ""), set(re.findall("[a-z]+", names)), is_hidden


def _prune_boilerplate(root: Node) -> None:
    """Remove boilerplate nodes under ``root``, unless they contain an ``h1`` or ``main`` element.

    Such nodes are kept because they wrap the page content, for example a form or a ``div class="with-sidebar"``.
    """
    nodes, wrappers = [root], set()
    for node in nodes:
        for part in node.parts:
            if isinstance(part, Node) and not (
                part.furniture and part.tag in _NON_WRAPPER_TAGS
            ):
                nodes.append(part)
    for node in reversed(nodes):
        node.parts = [
            part
            for part in node.parts
            if isinstance(part, str) or part in wrappers or not part.furniture
        ]
        node.children = [part for part in node.parts if isinstance(part, Node)]
        if node.tag in ("h1", "main") or not wrappers.isdisjoint(node.children):
            wrappers.add(node)


def align_trees(one: Node, other: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Return the score and node pairs of the best tree matching that preserves ancestry and sibling order.

    See Yang, "Identifying syntactic differences between two programs" (1991). Nodes match if their labels are equal.
    Each pair scores 1, plus 1 for each shared text block.
    """
    matcher, pairs = _TreeMatcher(one, other), [(one, other)]
    for left, right in pairs:
        pairs += matcher.matches(left.children, right.children)
    return sum(1 + len(left.keys & right.keys) for left, right in pairs), pairs


class _SiblingIndex:
    """An index of sibling nodes for vectorized scoring of one node against all of them.

    ``groups`` maps each label to one ``(representative node, sibling positions)`` entry per distinct child forest.
    ``holders`` maps ``(label, block hash)`` to the positions of the siblings that contain that block.
    """

    def __init__(self, nodes: list[Node], forest_ids: dict[Node, int]) -> None:
        positions_by_forest = defaultdict(list)
        positions_by_block = defaultdict(list)
        for position, node in enumerate(nodes):
            positions_by_forest[node.label, forest_ids[node]].append(position)
            for key in node.keys:
                positions_by_block[node.label, key].append(position)
        self.groups = defaultdict(list)
        for (label, _), positions in positions_by_forest.items():
            self.groups[label].append((nodes[positions[0]], np.array(positions)))
        self.holders = {
            block: np.array(positions)
            for block, positions in positions_by_block.items()
        }
        self.first_row = np.zeros(len(nodes) + 1, np.int32)


class _TreeMatcher:
    """Simple tree matching between two trees, exact for any number of siblings.

    Text found in only one tree cannot affect the score, so subtrees that differ only in such text share a *shape* id
    and are scored once. Likewise, child lists with the same sequence of shapes share a *forest* id.
    """

    def __init__(self, one: Node, other: Node) -> None:
        left, right = one.walk(), other.walk()
        shared_keys = {key for node in left for key in node.keys} & {
            key for node in right for key in node.keys
        }
        self._shapes = {}
        self._forests = {}
        self._scores = {}
        ids = {}
        for node in reversed(left + right):
            forest_id = ids.setdefault(
                tuple(map(self._shapes.get, node.children)), len(ids)
            )
            self._forests[node] = forest_id
            self._shapes[node] = ids.setdefault(
                (node.label, frozenset(node.keys & shared_keys), forest_id), len(ids)
            )

    def matches(
        self, left: list[Node], right: list[Node]
    ) -> Iterator[tuple[Node, Node]]:
        """Yield the pairs in the best matching of two sibling lists, breaking ties in favor of earlier nodes."""
        # A match between identical shapes is always optimal, so the common prefix needs no dynamic programming (DP).
        i = 0
        while (
            i < min(len(left), len(right))
            and self._shapes[left[i]] == self._shapes[right[i]]
        ):
            yield left[i], right[i]
            i += 1
        if i < min(len(left), len(right)):
            yield from self._traced(left[i:], right[i:])

    def _traced(
        self, left: list[Node], right: list[Node]
    ) -> Iterator[tuple[Node, Node]]:
        """Backtrack through the DP table, storing only checkpoint rows and recomputing the rows in between."""
        siblings = _SiblingIndex(right, self._forests)
        stride = isqrt(len(left))
        column = len(right)

        def iter_rows(first_row: np.ndarray, nodes: list[Node]) -> Iterator[np.ndarray]:
            return accumulate(
                nodes,
                lambda row, node: _run_trampoline(self._next_row(row, node, siblings)),
                initial=first_row,
            )

        checkpoints = list(
            islice(iter_rows(siblings.first_row, left), 0, len(left), stride)
        )
        for start in reversed(range(0, len(left), stride)):
            nodes = left[start : start + stride]
            rows = list(iter_rows(checkpoints.pop(), nodes))
            for node in reversed(nodes):
                row = rows.pop()
                if row[column] > rows[-1][column]:
                    column = row.searchsorted(row[column]) - 1
                    yield node, right[column]

    def _next_row(
        self, row: np.ndarray, node: Node, siblings: _SiblingIndex
    ) -> Generator[Generator, int, np.ndarray]:
        """Compute the DP row for ``node`` from the previous ``row``: the best score for each prefix of ``siblings``."""
        match_scores = np.zeros(len(row) - 1, row.dtype)
        for other, positions in siblings.groups[node.label]:
            match_scores[positions] = 1 + (
                (yield self._score_below(node, other))
                if node.children and other.children
                else 0
            )
        for key in node.keys:
            if (node.label, key) in siblings.holders:
                match_scores[siblings.holders[node.label, key]] += 1
        next_row = row.copy()
        np.maximum(row[1:], row[:-1] + match_scores, out=next_row[1:])
        return np.maximum.accumulate(next_row, out=next_row)

    def _score_below(self, one: Node, other: Node) -> Generator[Generator, int, int]:
        """Return the score of the best matching between two nodes' children."""
        cache_key = self._forests[one], self._forests[other]
        if cache_key not in self._scores:
            siblings = _SiblingIndex(other.children, self._forests)
            row = siblings.first_row
            for child in one.children:
                row = yield from self._next_row(row, child, siblings)
            if len(self._scores) >= _SCORE_CACHE_SIZE:
                self._scores.clear()
            self._scores[cache_key] = int(row[-1])
        return self._scores[cache_key]


def _run_trampoline(task: Generator) -> np.ndarray:
    """Run a generator that yields sub-generators and receives their results, using a stack instead of recursion."""
    stack, result = [task], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result
