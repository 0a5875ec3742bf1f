"""Connected components of similar items that share a hash bucket, without enumerating all pairs in a bucket.

Each bucket is partitioned into *blocks* of bounded weight. A task compares one *tile*, made of one or two blocks, at a
time. It runs union-find over the tile and returns a spanning forest, so the edge count never exceeds the member count.
The algorithm makes two passes:

1. Compare members within each block. This fully resolves small buckets. The blocks of a large bucket overlap slightly,
   so a cluster of near-duplicates is connected in linear time regardless of its size.
2. In large buckets that still contain multiple components, compare the blocks of the smaller components with all
   blocks. The largest component is not compared with itself again.

Any two items that share a bucket are therefore either compared or already connected. Only the second pass is
superlinear: its cost is proportional to the bucket size times the number of members that are similar to the rest but
not connected to them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, expr, struct

from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import join_null_safe
from shelfcast.operators.components import find_component_roots

Step = Callable[[DataFrame], DataFrame]

# Target block size in shingles, or in members when the items are short.
BLOCK_WEIGHT = 1 << 17
BLOCK_MEMBERS = 256

# About one in this many members of a large bucket is also assigned to a second block.
_BRIDGE_SAMPLING_FACTOR = 8


def find_connected_components(
    nodes: DataFrame, fetch: Step, screen: Step, verify: Step, keep: Step
) -> DataFrame:
    """Map each connected ``node`` to its component's ``root`` (the minimum node). Roots themselves have no row.

    ``nodes`` has the columns ``node``, ``weight`` (shingle count), ``buckets`` (one per band) and any small sketch
    columns. A tile is a row of ``tile`` and ``members``. Each member has its node's columns, with ``buckets`` truncated
    to the bands before the tile's band, plus its current ``component`` and its ``side``. Two members should be compared
    if their components differ, their sides sum to 0, and they share no earlier bucket that already covers the pair.

    - ``screen`` prefilters tiles, returning ``tile`` and ``member`` rows for members with a candidate match;
    - ``fetch`` adds the full content to a DataFrame of ``node`` values; the content is joined to candidates only;
    - ``verify`` takes tiles of candidates and returns edges between components, as ``one`` and ``other``;
    - ``keep`` persists a DataFrame until the job ends.
    """
    members = keep(_get_shared_bucket_members(nodes, keep))
    contents = keep(fetch(members.select("node").distinct()))

    def find_edges(assignments: DataFrame) -> DataFrame:
        candidates = screen(_group_by_tile(assignments)).select("tile", "member.*")
        return verify(_group_by_tile(candidates.join(contents, "node")))

    roots = find_component_roots(
        find_edges(_assign_intra_block_tiles(members)), "one", "other"
    )
    unresolved = keep(_get_unresolved_members(members, roots))
    if unresolved.isEmpty():
        return roots
    return find_component_roots(
        find_edges(_assign_cross_block_tiles(unresolved)).union(roots), "one", "other"
    )


def should_compare_in_tile(one: str, other: str) -> str:
    """Return a SQL predicate for whether two members should be compared in this tile rather than in another."""
    shared_buckets = f"filter({one}.buckets, (bucket, band) -> bucket <=> get({other}.buckets, band))"
    return f"{one}.side = -{other}.side AND size({shared_buckets}) = 0"


def _get_shared_bucket_members(nodes: DataFrame, keep: Step) -> DataFrame:
    """Return one row per node and ``bucket``, excluding singleton buckets, with the block count in ``blocks``."""
    clamped_weight = (
        f"greatest(least(weight, {BLOCK_WEIGHT}), {BLOCK_WEIGHT // BLOCK_MEMBERS})"
    )
    nodes = nodes.withColumn("weight", expr(clamped_weight))
    node_buckets = nodes.selectExpr("node", "weight", "explode(buckets) AS bucket")
    sizes = node_buckets.groupBy("bucket").agg(
        *aliased_columns(size="count(*)", blocks=_block_count("sum(weight)"))
    )
    shared_buckets = keep(sizes.filter("size > 1").drop("size"))
    members = (
        node_buckets.drop("weight").join(shared_buckets, "bucket").join(nodes, "node")
    )
    return members.withColumn(
        "buckets", expr("slice(buckets, 1, int(array_position(buckets, bucket)) - 1)")
    )


def _assign_intra_block_tiles(members: DataFrame) -> DataFrame:
    block_ids = f"array(pmod(xxhash64(node, bucket), blocks), pmod(xxhash64(bucket, node), {_BRIDGE_SAMPLING_FACTOR} * blocks))"
    assignments = members.withColumn(
        "block",
        expr(f"explode(filter(array_distinct({block_ids}), block -> block < blocks))"),
    )
    tile_columns = aliased_columns(
        tile="struct(bucket, block AS low, block AS high)", component="node", side="0"
    )
    return assignments.select("*", *tile_columns).drop("bucket", "blocks", "block")


def _get_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of large buckets that still have multiple components, reassigned to blocks.

    The first ``lesser_blocks`` blocks contain every component except the largest.
    """
    large_bucket_members = (
        members.filter("blocks > 1").drop("blocks").join(roots, "node", "left")
    )
    large_bucket_members = large_bucket_members.withColumn(
        "component", coalesce("root", "node")
    ).drop("root")
    components = large_bucket_members.groupBy("bucket", "component").agg(
        *aliased_columns(weight="sum(weight)")
    )
    bucket_stats = components.groupBy("bucket").agg(
        *aliased_columns(
            largest="max(struct(weight, component)).component",
            largest_blocks=_block_count("max(weight)"),
            lesser_blocks=_block_count("sum(weight) - max(weight)"),
        )
    )
    block_id = """
        if(component = largest, lesser_blocks + pmod(xxhash64(node), largest_blocks),
            pmod(xxhash64(node), lesser_blocks))
    """
    unresolved = join_null_safe(
        large_bucket_members,
        bucket_stats.filter("lesser_blocks > 0"),
        ["bucket"],
        "inner",
    )
    return unresolved.withColumn("block", expr(block_id)).drop("largest")


def _assign_cross_block_tiles(unresolved: DataFrame) -> DataFrame:
    partner_blocks = (
        "sequence(0, lesser_blocks + if(block < lesser_blocks, largest_blocks, 0) - 1)"
    )
    tile_columns = aliased_columns(
        tile="struct(bucket, least(block, partner) AS low, greatest(block, partner) AS high)",
        side="int(sign(block - partner))",
    )
    assignments = unresolved.withColumn(
        "partner", expr(f"explode({partner_blocks})")
    ).select("*", *tile_columns)
    return assignments.drop(
        "bucket", "largest_blocks", "lesser_blocks", "block", "partner"
    )


def _group_by_tile(assignments: DataFrame) -> DataFrame:
    member = struct(*(name for name in assignments.columns if name != "tile"))
    return assignments.groupBy("tile").agg(collect_list(member).alias("members"))


def _block_count(weight: str) -> str:
    return f"({weight} + {BLOCK_WEIGHT - 1}) div {BLOCK_WEIGHT}"
