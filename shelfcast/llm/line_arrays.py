"""MinHash signatures and line comparison on Arrow batches, using less CPU per shingle than built-in functions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.batches import (
    lengths_to_offsets,
    flatten_to_bytes,
    map_texts,
    mix64,
    iter_slices,
)
from shelfcast.llm.buckets import Step
from shelfcast.llm.line_likeness import LineSimilarity
from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# Every permutation scans all hashes in a slice, so a slice should fit in a CPU core's cache.
_SLICE_BYTES = 1 << 17
# Number of high-order hash bits used to index a line's parity bitmap.
_PARITY_BITS = 11
# The odd base of the polynomial hash over a shingle's characters.
_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
_SIGNATURE_SCHEMA = "struct<weight: long, buckets: array<long>>"


class ArrowLineSimilarity(LineSimilarity):
    """``LineSimilarity`` computed in Python workers. It uses different permutations but has the same recall."""

    def signatures(self, lines: DataFrame) -> DataFrame:
        minhash_params = self.shingle_chars, self.bands, self.band_rows
        signature = map_texts(
            "line",
            lambda batch: _compute_signatures(batch, *minhash_params),
            _SIGNATURE_SCHEMA,
            _SLICE_BYTES,
        )
        return (
            lines.withColumn("signature", signature)
            .select("*", "signature.*")
            .drop("line", "signature")
        )

    def prepared(self, lines: DataFrame, materialise: Step) -> DataFrame:
        return lines

    def links(self, tiles: DataFrame) -> DataFrame:
        similarity_params = self.shingle_chars, self.min_percent
        return tiles.select("members").mapInArrow(
            lambda batches: _forests(batches, *similarity_params),
            "one long, other long",
        )


class _ShingleSet(NamedTuple):
    """A line's sorted, distinct shingle hashes and a parity bitmap in which each hash flips one bit."""

    hashes: np.ndarray
    parities: int

    @classmethod
    def of(cls, hashes: np.ndarray) -> _ShingleSet:
        hashes = np.sort(hashes)
        hashes = np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        flip_counts = np.bincount(
            (hashes >> (64 - _PARITY_BITS)).view(np.int64)
        ).astype(np.uint8)
        return cls(hashes, int.from_bytes(np.packbits(flip_counts & 1), "little"))

    def resembles(self, other: _ShingleSet, min_percent: int) -> bool:
        """Return whether the exact Jaccard similarity is at least ``min_percent``.

        The Hamming distance between the bitmaps is a lower bound on the size of the symmetric difference, so most
        dissimilar pairs are rejected early.
        """
        total_size = len(self.hashes) + len(other.hashes)
        max_difference = (100 - min_percent) * total_size // (100 + min_percent)
        if (self.parities ^ other.parities).bit_count() > max_difference:
            return False
        candidate_hashes = self.hashes.take(
            self.hashes.searchsorted(other.hashes), mode="clip"
        )
        return (
            total_size - 2 * np.count_nonzero(candidate_hashes == other.hashes)
            <= max_difference
        )


class _TileMember(NamedTuple):
    component: int
    side: int
    earlier_buckets: frozenset[int]
    shingles: _ShingleSet

    def meets(self, other: _TileMember) -> bool:
        return self.side == -other.side and self.earlier_buckets.isdisjoint(
            other.earlier_buckets
        )


def _compute_signatures(
    lines: pa.Array, shingle_chars: int, bands: int, band_rows: int
) -> pa.StructArray:
    hashes, offsets = _hash_shingles(lines, shingle_chars, np.uint32)
    hashes ^= hashes >> 16
    hashes |= 1
    permutations = np.arange(bands * band_rows, dtype=np.uint64)
    permuted_hashes = np.empty_like(hashes)
    minhashes = np.empty((len(permutations), len(lines)), np.uint32)
    for minhash_row, multiplier in zip(
        minhashes, mix64(permutations).astype(np.uint32) | 1
    ):
        np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted_hashes),
            offsets[:-1],
            out=minhash_row,
        )
    buckets = (
        mix64(minhashes.T | permutations << 32)
        .reshape(-1, band_rows)
        .sum(axis=1)
        .view(np.int64)
    )
    buckets_per_line = pa.ListArray.from_arrays(
        np.arange(len(offsets), dtype=np.int32) * bands, buckets
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(offsets) - shingle_chars + 1), buckets_per_line],
        ["weight", "buckets"],
    )


def _forests(
    batches: Iterator[pa.RecordBatch], shingle_chars: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, tile_sizes = (
            _iter_members(batch["members"].flatten(), shingle_chars),
            batch["members"].value_lengths().to_pylist(),
        )
        edges = [
            edge
            for size in tile_sizes
            for edge in _build_spanning_forest(list(islice(members, size)), min_percent)
        ]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"one": src, "other": dst})


def _build_spanning_forest(
    members: list[_TileMember], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield the edges that merge a tile's components, skipping pairs that are already connected."""
    labels = [member.component for member in members]
    for (i, left), (j, right) in combinations(enumerate(members), 2):
        if (
            labels[i] != labels[j]
            and left.meets(right)
            and left.shingles.resembles(right.shingles, min_percent)
        ):
            new_label, old_label = labels[i], labels[j]
            labels = [new_label if label == old_label else label for label in labels]
            yield new_label, old_label


def _iter_members(rows: pa.StructArray, shingle_chars: int) -> Iterator[_TileMember]:
    """Iterate over members lazily, so that only one tile's shingle sets are in memory at a time."""
    components, sides, buckets = (
        rows.field(name).to_pylist() for name in ("component", "side", "buckets")
    )
    return map(
        _TileMember,
        components,
        sides,
        map(frozenset, buckets),
        _iter_shingle_sets(rows.field("line"), shingle_chars),
    )


def _iter_shingle_sets(lines: pa.Array, shingle_chars: int) -> Iterator[_ShingleSet]:
    for row_slice in iter_slices(lines, _SLICE_BYTES):
        hashes, offsets = _hash_shingles(lines[row_slice], shingle_chars, np.uint64)
        yield from map(_ShingleSet.of, np.split(hashes, offsets[1:-1]))


def _hash_shingles(
    lines: pa.Array, shingle_chars: int, dtype: type[np.unsignedinteger]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the shingle hashes of all lines, and each line's offsets into it.

    Short lines are right-padded with newlines, which cannot occur within a line. Where a window would cross into the
    next line, the line's last shingle is repeated instead.
    """
    lines = pc.utf8_rpad(lines, shingle_chars, "\n")
    offsets = lengths_to_offsets(pc.utf8_length(lines).to_numpy())
    code_points = np.frombuffer(
        flatten_to_bytes(lines)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(dtype, copy=False)
    hashes = np.zeros(len(code_points) - shingle_chars + 1, dtype)
    base = _HASH_BASE.astype(dtype)
    for shift in range(shingle_chars):
        hashes += code_points[shift : shift + len(hashes)]
        hashes *= base
    last_shingle_indices = offsets[1:-1, None] - shingle_chars
    hashes[last_shingle_indices + np.arange(1, shingle_chars)] = hashes[
        last_shingle_indices
    ]
    return hashes, offsets
