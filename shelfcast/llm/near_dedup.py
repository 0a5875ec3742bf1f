"""Near-duplicate document detection using b-bit MinHash.

See Li and König, "b-Bit Minwise Hashing" (2010). Each document is represented by its set of ASCII-lowercased word
shingles; a text shorter than the shingle size counts as one shingle. Documents with identical sets are collapsed into
one node up front. LSH banding on the full MinHash values generates candidate pairs. Only the low four bits of each
value are stored, so a popcount over 128-byte signatures filters candidates before their text is fetched. Every match
is then verified against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from shelfcast.functions.columns import aliased_columns
from shelfcast.functions.frames import with_group_aggregates
from shelfcast.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    build_byte_lookup,
    flatten_to_bytes,
    map_texts,
    mix64,
)
from shelfcast.llm.buckets import find_connected_components
from shelfcast.llm.identity import ROW_KEY, with_row_key, with_duplicate_index
from shelfcast.runtime import ship_modules_with_tasks, stage, staging

ship_modules_with_tasks(__name__)

NUM_HASHES = 256
BITS_PER_HASH = 4

_WORD_BYTES = build_byte_lookup(rb"[^\x20\x09-\x0D]")
# Probability that the low bits of two unrelated MinHash values match.
_COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
_LOWEST_BITS = np.uint64(0x1111111111111111)
# Upper bound on the probability that a pair exactly at the threshold shares no band. Underestimating its
# similarity by _MARGIN standard deviations is even less likely.
_MAX_MISS_RATE = 1e-5
_MARGIN = 5.5
_SHINGLES_PER_STEP = 256
_SKETCH_SCHEMA = (
    "struct<n_shingles: long, digest: binary, buckets: array<long>, signature: binary>"
)


@dataclass(frozen=True)
class DocumentSimilarity:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 5 <= self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 5 to 100 percent"
            )

    @property
    def band_rows(self) -> int:
        """The largest band size (fewest false positives) that stays within ``_MAX_MISS_RATE`` at the threshold."""
        threshold = self.min_percent / 100
        return max(
            rows
            for rows in range(1, NUM_HASHES + 1)
            if (1 - threshold**rows) ** (NUM_HASHES // rows) <= _MAX_MISS_RATE
        )

    @property
    def min_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to proceed to verification."""
        p_match = (
            _COLLISION_PROBABILITY
            + (1 - _COLLISION_PROBABILITY) * self.min_percent / 100
        )
        return self.min_percent / 100 - _MARGIN * math.sqrt(
            p_match * (1 - p_match) / NUM_HASHES
        ) / (1 - _COLLISION_PROBABILITY)

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )


def near_duplicate_groups(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true if first in its group) for each row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, including its own. Null, empty or
    blank text has no shingles and matches nothing. Rows with a null id are matched as usual and sort last. If a group
    has different texts with the same id, only one can be kept. Duplicate rows get the same result. Other columns are
    ignored.
    """
    return _assign_duplicate_groups(docs, similarity).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep the first row of each ``near_duplicate_groups`` group unchanged, also dropping its exact duplicates."""
    kept_keys = (
        _assign_duplicate_groups(docs, similarity).filter("kept").select(*ROW_KEY)
    )
    return (
        with_duplicate_index(with_row_key(docs).join(kept_keys, ROW_KEY, "semi"))
        .filter("repeat = 0")
        .select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, similarity: DocumentSimilarity
) -> DataFrame:
    texts = with_row_key(docs).select(*ROW_KEY, "row.doc_id", "row.text")
    sketch_col = map_texts(
        "text", lambda batch: compute_sketches(batch, similarity), _SKETCH_SCHEMA
    )
    with staging(docs.sparkSession) as materialize:
        sketches = texts.withColumn("sketch", sketch_col).select(
            *ROW_KEY, "doc_id", "sketch.*"
        )
        sketches = materialize(
            sketches.withColumn("serial", monotonically_increasing_id())
        )
        digests = sketches.drop("buckets", "signature").withColumn(
            "digest", expr("nvl(digest, binary(string(serial)))")
        )
        doc_nodes = materialize(
            with_group_aggregates(digests, ["digest"], node="min(serial)").drop(
                "digest"
            )
        )
        representatives = doc_nodes.filter("serial = node AND n_shingles > 0").select(
            "node", *ROW_KEY
        )
        nodes = sketches.selectExpr(
            "serial AS node", "n_shingles AS weight", "buckets", "signature"
        )

        def fetch_texts(node_ids: DataFrame) -> DataFrame:
            return (
                texts.join(representatives.join(node_ids, "node"), ROW_KEY)
                .select("node", "text")
                .dropDuplicates(["node"])
            )

        roots = find_connected_components(
            materialize(nodes.join(representatives, "node", "semi")),
            fetch=fetch_texts,
            screen=lambda tiles: _filter_candidates(tiles, similarity),
            verify=lambda tiles: _verify_candidates(tiles, similarity),
            keep=materialize,
        )
        grouped = doc_nodes.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        sort_key = f"struct({', '.join(ROW_KEY)}, doc_id)"
        grouped = with_group_aggregates(grouped, ["root"], first=f"min({sort_key})")
        result_cols = aliased_columns(
            component_id="first.doc_id", kept=f"{sort_key} = first"
        )
        return stage(grouped.select(*ROW_KEY, "doc_id", "n_shingles", *result_cols))


def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate row-wise Jaccard similarity from packed signatures, correcting for random collisions."""
    diff_bits = left ^ right
    diff_bits |= diff_bits >> 1
    diff_bits |= diff_bits >> 2
    match_rate = (
        1 - np.bitwise_count(diff_bits & _LOWEST_BITS).sum(axis=-1) / NUM_HASHES
    )
    return (match_rate - _COLLISION_PROBABILITY) / (1 - _COLLISION_PROBABILITY)


def compute_sketches(texts: pa.Array, similarity: DocumentSimilarity) -> pa.StructArray:
    """Compute each text's shingle count, shingle set digest (null if empty), LSH buckets and packed signature."""
    words = Words.of(pc.ascii_lower(texts), _WORD_BYTES)
    hashes_by_width = {
        0: np.zeros(0, np.uint64),
        **dict(words.window_hashes(similarity.shingle_words)),
    }
    multipliers = mix64(np.arange(NUM_HASHES)).astype(np.uint32) | 1
    minhashes = np.full((len(texts), NUM_HASHES), np.iinfo(np.uint32).max, np.uint32)
    shingle_counts, digests = [], []
    for doc_minhashes, start, n_words in zip(
        minhashes, words.bounds.tolist(), words.counts().tolist()
    ):
        width = min(n_words, similarity.shingle_words)
        shingles = np.sort(hashes_by_width[width][start : start + n_words - width + 1])
        shingles = np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
        shingle_counts.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles) if n_words else None)
        hashes32 = (shingles >> 32).astype(np.uint32)[:, None] | 1
        for i in range(0, len(hashes32), _SHINGLES_PER_STEP):
            np.minimum(
                doc_minhashes,
                (hashes32[i : i + _SHINGLES_PER_STEP] * multipliers).min(axis=0),
                out=doc_minhashes,
            )

    # A product's low bits depend on only a few bits of the shingle hash, so rehash each MinHash value with its index.
    minhashes = mix64(minhashes | np.arange(NUM_HASHES, dtype=np.uint64) << 32)
    band_rows = similarity.band_rows
    n_bands = NUM_HASHES // similarity.band_rows
    buckets = (
        minhashes[:, : n_bands * band_rows]
        .reshape(-1, band_rows)
        .sum(axis=1)
        .view(np.int64)
    )
    low_bits = (minhashes % (1 << BITS_PER_HASH)).astype(np.uint8)
    packed = low_bits[:, ::2] << BITS_PER_HASH | low_bits[:, 1::2]
    row_offsets = np.arange(len(texts) + 1, dtype=np.int32)
    fields = {
        "n_shingles": pa.array(shingle_counts, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "buckets": pa.ListArray.from_arrays(row_offsets * n_bands, buckets),
        "signature": to_binary_array(
            packed.ravel(), row_offsets * packed.shape[1]
        ).cast(pa.binary()),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _filter_candidates(tiles: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            is_candidate = np.zeros(len(members), np.bool_)
            for left, right in _iter_candidate_pairs(batch["members"], similarity):
                is_candidate[left] = is_candidate[right] = True
            tile = batch["tile"].take(batch["members"].value_parent_indices())
            yield pa.record_batch({"tile": tile, "member": members}).filter(
                is_candidate
            )

    return tiles.mapInArrow(
        filter_batches, tiles.selectExpr("tile", "get(members, 0) AS member").schema
    )


def _verify_candidates(tiles: DataFrame, similarity: DocumentSimilarity) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            components, texts = members.field("component").to_pylist(), members.field(
                "text"
            ).cast(pa.large_binary())
            edges = [
                edge
                for left, right in _iter_candidate_pairs(batch["members"], similarity)
                for edge in _build_spanning_forest(
                    zip(left.tolist(), right.tolist()), components, texts, similarity
                )
            ]
            left, right = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": left, "other": right})

    return tiles.select("members").mapInArrow(verify_batches, "one long, other long")


def _iter_candidate_pairs(
    tiles: pa.ListArray, similarity: DocumentSimilarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's candidate pairs as indices into the flattened members, highest estimated similarity first."""
    members = tiles.flatten()
    components = members.field("component").to_numpy()
    sides = members.field("side").to_numpy()
    signatures = (
        flatten_to_bytes(members.field("signature"))[0]
        .view(np.uint64)
        .reshape(-1, NUM_HASHES * BITS_PER_HASH // 64)
    )
    buckets = members.field("buckets").values.to_numpy()
    bucket_offsets = members.field("buckets").offsets.to_numpy()
    tile_offsets = lengths_to_offsets(tiles.value_lengths().to_numpy()).tolist()
    min_estimate = similarity.min_estimate
    for start, stop in zip(tile_offsets, tile_offsets[1:]):
        component = components[start:stop]
        side = sides[start:stop]
        left, right = np.nonzero(
            (component[:, None] < component) & (side[:, None] == -side)
        )
        earlier_buckets = buckets[bucket_offsets[start] : bucket_offsets[stop]].reshape(
            stop - start, -1
        )
        is_new = ~(earlier_buckets[left] == earlier_buckets[right]).any(axis=1)
        left = left[is_new] + start
        right = right[is_new] + start
        if len(left):
            estimates = estimate_similarity(signatures[left], signatures[right])
            top_indices = np.argsort(-estimates)[
                : np.count_nonzero(estimates >= min_estimate)
            ]
            yield left[top_indices], right[top_indices]


def _build_spanning_forest(
    pairs: Iterator[tuple[int, int]],
    components: list[int],
    texts: pa.Array,
    similarity: DocumentSimilarity,
) -> Iterator[tuple[int, int]]:
    """Yield an edge for each member pair whose full shingle sets match, skipping already connected pairs."""
    get_shingles = cache(lambda member: similarity.shingles(texts[member].as_py()))
    parents: dict[int, int] = {}

    def find_root(component: int) -> int:
        while (parent := parents.get(component, component)) != component:
            parents[component] = component = parents.get(parent, parent)
        return component

    for left, right in pairs:
        roots = find_root(components[left]), find_root(components[right])
        if roots[0] != roots[1] and similarity.links(
            get_shingles(left), get_shingles(right)
        ):
            parents[max(roots)] = min(roots)
            yield roots
