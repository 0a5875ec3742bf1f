"""Line similarity: MinHash LSH bands and exact Jaccard verification, using only built-in Spark functions."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.columns import compute_once, let, aliased_columns
from shelfcast.llm.buckets import Step, should_compare_in_tile
from shelfcast.runtime import repartition_for_parallelism

# Number of bit offsets a permutation can use. Leaves enough of the 64 hash bits to rank the shingles of any line.
_SHIFTS = 40
# Shingles per row. Comparing within a row is cheaper than updating an aggregate, but each line's last row is padded.
_STRIDE = 32
# Number of 64-bit words in a line's shingle bitmap.
_BITMAP_WORDS = 32
# Number of bitmap layers. Both this and the word count must be powers of two.
_BITMAP_LAYERS = 8
# Text without spaces is split into passages at this interval, in characters.
_PASSAGE_CHARS = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Matches lines whose character shingle sets have a Jaccard similarity of at least ``min_percent``.

    A line shorter than the shingle size counts as one shingle. With the defaults, recall is 99.5% for pairs at 80%
    similarity and 99.998% for pairs at 90%.
    """

    shingle_chars: int = 10
    min_percent: int = 80
    bands: int = 10
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.band_rows) < 1
            or not 1 <= self.min_percent <= 100
        ):
            raise ValueError(
                "Shingles and bands cannot be empty, and the similarity must be from 1 to 100 percent"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with the given similarity become a candidate pair."""
        return 1 - (1 - similarity**self.band_rows) ** self.bands

    def signatures(self, lines: DataFrame) -> DataFrame:
        """Replace ``line`` with its shingle count (``weight``) and LSH ``buckets``. Other columns form the unique key.

        Shingles are exploded within a single codegen loop and are never shuffled. The hash expressions are inlined in
        every MinHash aggregate: Spark's subexpression elimination evaluates them once, which is cheaper than passing
        them in as columns.
        """
        keys = [name for name in lines.columns if name != "line"]
        encoded = lines.selectExpr(
            *keys, f"{_to_fixed_width('line')} AS wide"
        ).selectExpr("*", f"{self._last_start()} AS last")
        chunks = encoded.selectExpr(
            "*", f"explode_outer(sequence(1, last, {4 * _STRIDE})) AS start"
        )
        # Non-nullable columns avoid null checks on every shingle.
        chunk_expr = f"coalesce(substring(wide, start, {4 * (_STRIDE + self.shingle_chars - 1)}), X'')"
        chunks = chunks.select(
            *keys,
            "last",
            *aliased_columns(
                wide=chunk_expr, last_here="coalesce(last - start + 1, 1)"
            ),
        )
        hashes = [
            self._ranked(f"least({4 * i + 1}, last_here)") for i in range(_STRIDE)
        ]
        rng = random.Random(0)

        def build_minhash_expr(band: int, row: int) -> str:
            """Build SQL for one MinHash value. Each permutation uses its own bit shift and a random XOR mask."""
            shift = (band + row * _SHIFTS // self.band_rows) % _SHIFTS
            mask = rng.getrandbits(64) - 2**63
            shifted = [f"shiftleft({value}, {shift})" for value in hashes]
            return f"min({_min_xor(shifted, mask)})"

        buckets = ", ".join(
            f"xxhash64({band}, {', '.join(build_minhash_expr(band, row) for row in range(self.band_rows))})"
            for band in range(self.bands)
        )
        signature_aggs = aliased_columns(
            weight="max(last) div 4 + 1", buckets=f"array({buckets})"
        )
        return chunks.groupBy(*keys).agg(*signature_aggs)

    def prepared(self, lines: DataFrame, materialize: Step) -> DataFrame:
        """Add a shingle ``bitmap`` and bounds on the shingle set size to rows of ``node`` and ``line``.

        ``n_bits`` is the lower bound and ``n_shingles`` the upper. Each shingle sets one bit in one of several layers.
        The bitmap is the XOR of the layers, so the shingles that two long lines share do not saturate it.
        """
        lines = materialize(lines)
        encoded = repartition_for_parallelism(lines, "node").selectExpr(
            "node", f"{_to_fixed_width('line')} AS wide"
        )
        starts = encoded.selectExpr(
            "*", f"explode_outer(sequence(1, {self._last_start()}, 4)) AS start"
        )
        hashes = starts.selectExpr(
            "node", f"xxhash64({self._shingle('start')}) AS hash"
        )
        bit_cols = aliased_columns(
            word=f"shiftright(hash, 8) & {_BITMAP_WORDS - 1}",
            layer=f"shiftleft(1L, int(shiftright(hash, 32) & {_BITMAP_LAYERS - 1}))",
            bit="int(hash & 63)",
        )
        layers = [
            f"bit_or(shiftleft(shiftright(layer, {layer}) & 1, bit))"
            for layer in range(_BITMAP_LAYERS)
        ]
        n_bits = " + ".join(f"bit_count({layer})" for layer in layers)
        words = hashes.select("node", *bit_cols).groupBy("node", "word")
        words = words.agg(
            *aliased_columns(
                bits=" ^ ".join(layers), n_bits=n_bits, n_shingles="count(*)"
            )
        )
        ordered_words = ", ".join(
            f"bit_or(if(word = {word}, bits, 0L))" for word in range(_BITMAP_WORDS)
        )
        aggs = aliased_columns(
            bitmap=f"array({ordered_words})",
            n_bits="sum(n_bits)",
            n_shingles="sum(n_shingles)",
        )
        return lines.join(words.groupBy("node").agg(*aggs), "node")

    def links(self, tiles: DataFrame) -> DataFrame:
        """Run union-find within each tile over the member ``pairs`` that pass the bitmap filter.

        Most matches are confirmed by comparing passages. Full shingle sets are built only for pairs that are still
        unconnected afterwards.
        """
        candidates = (
            f"filter(sequence(0, i), j -> {self._may_link('one', 'members[j]')})"
        )
        pairs = f"flatten(transform(members, (one, i) -> transform({candidates}, j -> named_struct('i', i, 'j', j))))"
        tiles = compute_once(
            tiles.select("members"), pairs=pairs, labels="members.component"
        ).filter("size(pairs) > 0")
        tiles = _merge_similar_pairs(tiles, self._passages, self._passages_alike)
        tiles = _merge_similar_pairs(tiles, self._shingle_set, self._sets_alike)
        return tiles.selectExpr(
            "inline(arrays_zip(members.component, labels)) AS (one, other)"
        )

    def _may_link(self, left: str, right: str) -> str:
        """Build a SQL predicate for whether two members need comparing and pass the bitmap filter.

        The Hamming distance between two bitmaps is a lower bound on the number of differing shingles. This prunes most
        dissimilar pairs, with no false negatives, at 1% of the cost of a set intersection (Sandes, Teodoro and Melo,
        "Bitmap filter", 2020).
        """
        hamming_distance = array_sum(
            f"zip_with({left}.bitmap, {right}.bitmap, (a, b) -> bit_count(a ^ b))",
            zero="0",
        )
        total_shingles = f"({left}.n_shingles + {right}.n_shingles)"
        threshold = self.min_percent
        return f"""
            {left}.component != {right}.component AND {should_compare_in_tile(left, right)}
            AND {100 + threshold}L * {hamming_distance} <= {100 - threshold}L * {total_shingles}
        """

    def _passages(self, line: str) -> str:
        """Build SQL to split a line after spaces, extending each passage to cover every shingle that starts in it."""
        pattern = f"[^ ]{{0,{_PASSAGE_CHARS - 1}}}+ ?+"
        return f"regexp_extract_all(string({line}), '(?s)(?=(.{pattern}.{{0,{self.shingle_chars - 1}}}+)).{pattern}')"

    def _passages_alike(self, left: str, right: str) -> str:
        """Build a SQL predicate that confirms a match from passages alone. A false result is inconclusive.

        A shingle unique to the left line must lie in a passage unique to that line. Counting those passages' shingles,
        then tightening the count by excluding shingles in the right line's unique passages, gives a lower bound on the
        intersection and an upper bound on the union. A single-shingle line may be too short to split, so it falls back
        to the full set comparison.
        """
        width = self.shingle_chars
        shingle_count = f"greatest(length(passage) - {width - 1}, 1)"

        def meets_threshold(n_unshared: str) -> str:
            slack = f"100 * members[pair.i].n_bits - {self.min_percent} * members[pair.j].n_shingles"
            return f"{100 + self.min_percent}L * {n_unshared} <= {slack}"

        def to_shingles(passages: str) -> str:
            shingles = f"transform(sequence(1, {shingle_count}), start -> substring(passage, start, {width}))"
            return f"flatten(transform({passages}, passage -> {shingles}))"

        loose_bound = array_sum(f"transform(own, passage -> {shingle_count})", zero="0")
        tight_bound = f"size(array_except({to_shingles('own')}, {to_shingles(f'array_except({right}, {left})')}))"
        is_match = f"{meets_threshold('size(own)')} AND ({meets_threshold(loose_bound)} OR {meets_threshold(tight_bound)})"
        return f"members[pair.i].n_shingles > 1 AND {let('own', f'array_except({left}, {right})', is_match)}"

    def _sets_alike(self, left: str, right: str) -> str:
        intersection_size = f"(size({left}) - size(array_except({left}, {right})))"
        threshold = self.min_percent
        return f"{100 + threshold}L * {intersection_size} >= {threshold}L * (size({left}) + size({right}))"

    def _shingle_set(self, line: str) -> str:
        """Build SQL for the line's distinct shingles as 64-bit hashes."""
        hashes = f"transform(sequence(1, {self._last_start()}, 4), start -> xxhash64({self._shingle('start')}))"
        return f"array_distinct({let('wide', _to_fixed_width(line), hashes)})"

    def _ranked(self, start: str) -> str:
        """Build SQL for a shingle hash used only for ranking. CRC32 is hardware-accelerated, and xxhash64 mixes it."""
        return f"xxhash64(crc32({self._shingle(start)}))"

    def _shingle(self, start: str) -> str:
        return f"substring(wide, {start}, {4 * self.shingle_chars})"

    def _last_start(self) -> str:
        return f"greatest(length(wide) - {4 * self.shingle_chars - 1}, 1)"


def _min_xor(values: Sequence[str], mask: int, inverted: bool = False) -> str:
    """Build SQL for the minimum ``value ^ mask``, or its bitwise complement if ``inverted``.

    Values are reduced pairwise, and each result is complemented, which reverses the order for the next level. This
    lets the JVM emit branchless code. A plain ``least`` compiles to branches, which are often mispredicted on hashes.
    """
    if len(values) == 1:
        return f"{values[0]} ^ {~mask if inverted else mask}L"
    mid = len(values) // 2
    operands = ", ".join(
        _min_xor(half, mask, not inverted) for half in (values[:mid], values[mid:])
    )
    return f"~{'least' if inverted else 'greatest'}({operands})"


def _merge_similar_pairs(
    tiles: DataFrame,
    split_line: Callable[[str], str],
    is_similar: Callable[[str, str], str],
) -> DataFrame:
    """Merge the ``labels`` of each pair whose split lines satisfy ``is_similar``, skipping already connected pairs."""
    unconnected = "labels[pair.i] != labels[pair.j]"
    split_expr = f"transform(members, (member, at) -> if(array_contains(paired, at), {split_line('member.line')}, NULL))"
    relabel_expr = (
        "transform(labels, label -> if(label = labels[pair.i], labels[pair.j], label))"
    )
    merge_expr = f"if({unconnected} AND {is_similar('parts[pair.i]', 'parts[pair.j]')}, {relabel_expr}, labels)"
    parts = let("paired", "array_union(pairs.i, pairs.j)", split_expr)
    merged_labels = let(
        "parts", parts, f"aggregate(pairs, labels, (labels, pair) -> {merge_expr})"
    )
    tiles = compute_once(tiles, united=merged_labels).selectExpr(
        "members", "pairs", "united AS labels"
    )
    return tiles.withColumn("pairs", expr(f"filter(pairs, pair -> {unconnected})"))


def _to_fixed_width(line: str) -> str:
    """Build SQL to encode a line as four bytes per character, so extracting a shingle needs no scan from the start."""
    return f"encode({line}, 'UTF-32')"
