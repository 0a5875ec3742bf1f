"""Main text extraction from web pages using wrapper induction.

Pages from the same host share a template. A *seed* page is selected for each host, and every page of the host is
aligned with it by simple tree matching. For each seed node, Spark aggregates how many pages repeat its text and how
much other text they contain at that node. Text that most pages repeat is template text, and the node with the varying
text is the content slot. Together they form the host's *wrapper*, which a second pass applies to each page. No task
collects all pages of a host, so the input can be arbitrarily skewed by host.

A host with multiple layouts also gets a seed and a wrapper per layout, using only the votes of that layout's pages.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lower,
    regexp_extract,
    struct,
    when,
)

from shelfcast.functions.columns import aliased_columns
from shelfcast.llm.batches import map_texts, iter_slices
from shelfcast.llm.page_tree import (
    PROSE_TAGS,
    TABLE_TAGS,
    Node,
    align_trees,
    hash_block,
    parse,
)
from shelfcast.runtime import ship_modules_with_tasks, stage

ship_modules_with_tasks(__name__)

# A block is template text if more than this fraction of the voting pages repeat it at the same node.
_TEMPLATE_SHARE = 0.6
# Two pages may share a passage by chance, so a layout with fewer voting pages than this falls back to the host wrapper.
_MIN_LAYOUT_PAGES = 2
# A page sharing more than this fraction of its text with the seed is a near-duplicate and gives no template evidence.
_COPY_SHARE = 0.8
# The content slot search descends into a child that contains more than this fraction of the varying text.
_SLOT_SHARE = 0.66
# A node with at least this link density is treated as navigation.
_LINK_SHARE = 0.8
# The seed's outline is joined to every page of its host, so pages below this size are preferred as seeds.
_SEED_BYTES = 1 << 18

# Votes are keyed by seed node and block hash. These sentinels replace the hash for the two special counters.
_VARYING_CHARS, _VOTERS = -1, -2
# Sentinel layout that represents all pages of a host.
_HOST_LEVEL_LAYOUT = -1


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the main content of each page's ``html`` into ``text``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    ``wrappers`` defaults to those induced from ``pages``. Each page uses its layout's wrapper, falling back to its
    host's wrapper and then to single-page heuristics. Null or empty HTML yields an empty string. Duplicate rows get
    the same text.
    """
    wrappers = stage(induce_wrappers(pages)) if wrappers is None else wrappers

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        load_wrapper = lru_cache(256)(Wrapper)
        for htmls, wrapper_jsons in batches:
            for row_slice in iter_slices(htmls):
                pairs = zip(
                    wrapper_jsons[row_slice].to_pylist(), _decode_html(htmls[row_slice])
                )
                yield pa.array(
                    [
                        load_wrapper(wrapper).main_text(parse(html))
                        for wrapper, html in pairs
                    ],
                    pa.string(),
                )

    pages_with_wrappers = _lookup_by_host_and_layout(
        pages.select(struct("*").alias("row"), _extract_host()),
        "row.html",
        wrappers,
        "wrapper",
    )
    texts = pages_with_wrappers.select(
        "row", extract("row.html", coalesce("of_layout", "of_host")).alias("text")
    )
    return texts.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return a JSON ``wrapper`` per ``host`` and ``layout``: seed outline, template blocks and varying text counts."""
    pages_with_host = pages.select(_extract_host(), "html").filter(
        "host != '' AND html != ''"
    )
    seeds = stage(_select_seed_pages(pages_with_host))
    group_keys = ["host", "layout"]
    pages_with_seeds = _lookup_by_host_and_layout(
        pages_with_host, "html", seeds, "seed"
    )
    votes = pages_with_seeds.mapInArrow(
        _count_votes, "host string, layout long, node long, key long, amount long"
    )
    votes = votes.groupBy(*group_keys, "node", "key").agg(
        *aliased_columns(amount="sum(amount)")
    )
    voters_sql = f"max(if(key = {_VOTERS}, amount, 0))"
    votes = votes.groupBy(*group_keys).agg(
        *aliased_columns(
            voters=voters_sql,
            votes="sort_array(collect_list(array(node, key, amount)))",
        )
    )
    votes = votes.filter(
        f"layout = {_HOST_LEVEL_LAYOUT} OR voters >= {_MIN_LAYOUT_PAGES}"
    )
    template_sql = (
        f"filter(votes, vote -> vote[1] >= 0 AND vote[2] > {_TEMPLATE_SHARE} * voters)"
    )
    varying_sql = f"filter(votes, vote -> vote[1] = {_VARYING_CHARS})"
    wrapper_sql = (
        f"to_json(struct(seed, {template_sql} AS template, {varying_sql} AS varying))"
    )
    return seeds.join(votes, group_keys).select(
        *group_keys, *aliased_columns(wrapper=wrapper_sql)
    )


class Wrapper:
    """An extraction wrapper deserialised from JSON. If the JSON is missing, it has no template or content slot."""

    def __init__(self, wrapper_json: str | None) -> None:
        self._seed = parse("")
        self._template = set()
        self._slot = None
        if wrapper_json:
            fields = json.loads(wrapper_json)
            self._seed = Node.from_outline(json.loads(fields["seed"]))
            nodes = self._seed.walk()
            self._template = {
                (nodes[index], key) for index, key, _ in fields["template"]
            }
            self._slot = _find_content_slot(
                self._seed,
                {nodes[index]: chars for index, _, chars in fields["varying"]},
            )

    def main_text(self, page: Node) -> str:
        page_to_seed = {
            node: seed_node for seed_node, node in align_trees(self._seed, page)[1]
        }
        nodes = page.walk()
        for node in nodes:
            self._strip(node, page_to_seed.get(node))
        fallback_slot = _find_content_slot(
            page, {node: sum(map(len, node.blocks())) for node in nodes}
        )
        slot = next(
            (
                node
                for node, seed_node in page_to_seed.items()
                if seed_node is self._slot
            ),
            fallback_slot,
        )
        if fallback_slot.in_article and not slot.in_article:
            slot = fallback_slot
        return "\n".join(_iter_text_blocks(slot)) or "\n".join(
            _iter_text_blocks(fallback_slot)
        )

    def _strip(self, node: Node, seed_node: Node | None) -> None:
        """Remove the node's template text, or all of its text if it is mostly links.

        Inside an ``article`` element, plain prose is always kept, and other nodes are stripped only if all of their
        blocks are boilerplate.
        """
        blocks = node.blocks()
        if (
            not blocks
            or node.in_article
            and (
                node.tag == "article"
                or node.label in PROSE_TAGS
                or node.label in TABLE_TAGS
            )
        ):
            return
        boilerplate = {
            block
            for block in blocks
            if (seed_node, hash_block(block)) in self._template
        }
        if node.tag != "h1" and node.link_chars >= _LINK_SHARE * sum(map(len, blocks)):
            boilerplate = set(blocks)
        if not node.in_article or boilerplate.issuperset(blocks):
            node.parts = [part for part in node.parts if part not in boilerplate]


def _extract_host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return lower(regexp_extract("url", pattern, 1)).alias("host")


def _select_seed_pages(pages: DataFrame) -> DataFrame:
    """Return a ``seed`` outline per host, from its most common layout, and one per layout for multi-layout hosts."""
    sample_sql = f"min(struct(octet_length(html) div {_SEED_BYTES} AS size, xxhash64(html) AS lot, html))"
    layouts = pages.withColumn("layout", map_texts("html", _compute_layouts, "long"))
    layouts = layouts.groupBy("host", "layout").agg(
        *aliased_columns(drawn=sample_sql, n_pages="count(*)")
    )
    seed = map_texts("drawn.html", _compute_outlines, "string").alias("seed")
    layouts = stage(
        layouts.select("host", "layout", "n_pages", "drawn.size", "drawn.lot", seed)
    )
    hosts = layouts.groupBy("host").agg(
        *aliased_columns(
            seed="min(struct(size, -n_pages, lot, seed)).seed", layouts="count(*)"
        )
    )
    layout_seeds = layouts.filter(f"n_pages > {_MIN_LAYOUT_PAGES}").join(
        hosts.filter("layouts > 1"), "host", "left_semi"
    )
    return hosts.selectExpr("host", f"{_HOST_LEVEL_LAYOUT}L AS layout", "seed").union(
        layout_seeds.select("host", "layout", "seed")
    )


def _lookup_by_host_and_layout(
    pages: DataFrame, html_col: str, lookup: DataFrame, value_col: str
) -> DataFrame:
    """Join ``value_col`` from ``lookup`` to each page, by host as ``of_host`` and by layout as ``of_layout``.

    A page is parsed to compute its ``layout`` only if ``lookup`` has layout-level entries for its host.
    """
    is_host_level = f"layout = {_HOST_LEVEL_LAYOUT}"
    hosts = lookup.groupBy("host").agg(
        *aliased_columns(
            of_host=f"max(if({is_host_level}, {value_col}, NULL))",
            several=f"any(NOT {is_host_level})",
        )
    )
    layouts = lookup.filter(f"NOT {is_host_level}").selectExpr(
        "host", "layout", f"{value_col} AS of_layout"
    )
    layout = map_texts(when(col("several"), col(html_col)), _compute_layouts, "long")
    return (
        pages.join(hosts, "host", "left")
        .withColumn("layout", layout)
        .join(layouts, ["host", "layout"], "left")
    )


def _decode_html(htmls: pa.Array) -> list[str]:
    return [
        (html or b"").decode(errors="replace")
        for html in htmls.cast(pa.large_binary()).to_pylist()
    ]


def _compute_layouts(htmls: pa.Array) -> pa.Array:
    return pa.array([parse(html).layout() for html in _decode_html(htmls)], pa.int64())


def _compute_outlines(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [json.dumps(parse(html).outline()) for html in _decode_html(htmls)], pa.string()
    )


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load_seed = lru_cache(256)(lambda seed: Node.from_outline(json.loads(seed)))
    for batch in batches:
        totals = Counter()
        for row_slice in iter_slices(batch["html"]):
            columns = (
                batch[name][row_slice].to_pylist()
                for name in ("host", "layout", "of_host", "of_layout")
            )
            for host, layout, host_seed, layout_seed, page in zip(
                *columns, map(parse, _decode_html(batch["html"][row_slice]))
            ):
                votes = {
                    seed: _compute_page_votes(load_seed(seed), page)
                    for seed in {host_seed, layout_seed}
                    if seed
                }
                for layout_key, seed in (
                    (_HOST_LEVEL_LAYOUT, host_seed),
                    (layout, layout_seed),
                ):
                    for node_index, key, amount in votes.get(seed, ()):
                        totals[host, layout_key, node_index, key] += amount
        if totals:
            names = ["host", "layout", "node", "key", "amount"]
            yield pa.record_batch(
                [*map(list, zip(*totals)), list(totals.values())], names
            )


def _compute_page_votes(seed: Node, page: Node) -> list[tuple[int, int, int]]:
    """Return a page's votes on the seed's nodes. Text in unmatched nodes counts for the nearest matched ancestor."""
    seed_indices = {node: index for index, node in enumerate(seed.walk())}
    page_to_seed = {node: seed_node for seed_node, node in align_trees(seed, page)[1]}
    target_indices = {page: 0}
    votes = [(0, _VOTERS, 1)]
    repeated_chars = 0
    varying_chars = 0
    for node in page.walk():
        target_indices.update(
            (child, seed_indices.get(page_to_seed.get(child), target_indices[node]))
            for child in node.children
        )
        shared_keys = (
            node.keys & page_to_seed[node].keys if node in page_to_seed else set()
        )
        node_chars = sum(map(len, node.blocks()))
        shared_chars = (
            sum(
                len(block)
                for block in node.blocks()
                if hash_block(block) in shared_keys
            )
            if shared_keys
            else 0
        )
        votes += [(target_indices[node], key, 1) for key in shared_keys]
        votes.append(
            (
                target_indices[node],
                _VARYING_CHARS,
                max(node_chars - shared_chars - node.link_chars, 0),
            )
        )
        repeated_chars = repeated_chars + shared_chars
        varying_chars = varying_chars + node_chars - shared_chars
    return (
        votes
        if varying_chars
        and repeated_chars <= _COPY_SHARE * (repeated_chars + varying_chars)
        else []
    )


def _find_content_slot(root: Node, node_chars: Mapping[Node, int]) -> Node:
    """Find the ``article`` element with the headline or the most text, else the smallest container of most text."""
    nodes = root.walk()
    subtree_chars = {}
    has_headline = {}
    for node in reversed(nodes):
        subtree_chars[node] = node_chars.get(node, 0) + sum(
            subtree_chars[child] for child in node.children
        )
        has_headline[node] = (
            node.tag == "h1"
            and subtree_chars[node] > 0
            or any(has_headline[child] for child in node.children)
        )
    if articles := [node for node in nodes if node.tag == "article"]:
        best = max(
            articles,
            key=lambda article: (has_headline[article], subtree_chars[article]),
        )
        if (
            has_headline[best]
            or not has_headline[root]
            or subtree_chars[best] >= _SLOT_SHARE * subtree_chars[root]
        ):
            return best
    slot = root
    while containers := [
        child for child in slot.children if child.tag not in PROSE_TAGS
    ]:
        best = max(containers, key=subtree_chars.get)
        if (
            subtree_chars[best] <= _SLOT_SHARE * subtree_chars[slot]
            or has_headline[slot]
            and not has_headline[best]
        ):
            break
        slot = best
    return slot


def _iter_text_blocks(node: Node) -> Iterator[str]:
    stack = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += reversed(part.parts)
