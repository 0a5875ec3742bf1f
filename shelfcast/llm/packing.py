"""Pack documents into as few fixed-capacity training sequences as possible, using the minimum bin slack heuristic.

See Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999), and for the variant
that seeds each bin with the longest remaining piece, Fleszar and Hindi, "New heuristics for one-dimensional
bin-packing" (2002). Pieces of equal length are interchangeable, so the whole corpus is planned from its length
histogram, which has at most ``capacity`` rows regardless of corpus size. Spark then ranks the pieces of each length
and assigns each one to a slot.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
)

from shelfcast.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from shelfcast.llm.encoding import Encoder, cache_per_worker
from shelfcast.runtime import ship_modules_with_tasks, stage

ship_modules_with_tasks(__name__)

_SLOT_SCHEMA = (
    "length long, first_rank long, first_sequence long, copies long, first_offset long"
)


def split_into_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split only the documents that exceed ``capacity``.

    A document's first piece holds the remainder and the rest are full length. Returns ``doc_id``, ``piece`` (0-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (token ids as little-endian uint32).
    Null or empty text produces one piece containing only ``eos_id``. Every row is processed, even with a null or
    duplicate ``doc_id``. Other columns are ignored.
    """
    get_encoder = cache_per_worker(docs.sparkSession, tokenizer, Encoder)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                token_ids, doc_offsets = get_encoder().encode(
                    batch["text"][row_slice].fill_null(""), eos_id
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_slice], token_ids, doc_offsets, capacity
                )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def place(pieces: DataFrame, capacity: int, lanes: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``, preserving other columns.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of each length are salted into ``lanes``
    groups for ranking to avoid skew, since full-length pieces may make up most of the corpus. The result does not
    depend on partitioning.
    """
    pieces = stage(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    # Each pattern leaves some length with fewer pieces than it needs, so the pattern count is bounded by capacity alone.
    slots = pieces.sparkSession.createDataFrame(
        list(_iter_slots(plan_bins(histogram, capacity))), _SLOT_SCHEMA
    )
    slots = slots.groupBy("length").agg(
        collect_list(struct(*slots.columns[1:])).alias("slots")
    )

    salted = pieces.selectExpr(
        "struct(*) AS row", "length", f"pmod(xxhash64(doc_id, piece), {lanes}) AS lane"
    )
    lane_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", lane_offset.alias("before"))
    )
    lane_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = salted.join(offsets, ["length", "lane"]).select(
        "row", "length", (col("before") + lane_rank).alias("rank")
    )
    assigned = ranked.join(broadcast(slots), "length").selectExpr(
        "row",
        "length",
        "rank",
        "inline(array(array_max(filter(slots, slot -> slot.first_rank <= rank))))",
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def build_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Concatenate placed pieces into training sequences with ``sequence_id``, ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece counts by length) and the number of bins using each, until all pieces are packed.

    A pattern remains the fullest while enough of its pieces remain, so all of its bins are allocated in one step.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        pattern = _find_fullest_bin(remaining, capacity)
        n_bins = min(remaining[length] // copies for length, copies in pattern.items())
        yield pattern, n_bins
        for length, copies in pattern.items():
            remaining[length] -= n_bins * copies
            if not remaining[length]:
                del remaining[length]


def _find_fullest_bin(remaining: Mapping[int, int], capacity: int) -> Counter:
    """Return the minimum-slack pattern containing the longest piece. ``remaining`` counts pieces by descending length.

    Solves subset sum with a bitset: bit ``n`` of ``sums`` is set if a subset of the pieces tried so far sums to ``n``.
    Stopping at the first exact fit saves the short pieces, which fill gaps best, for later bins.
    """
    longest = next(iter(remaining))
    free_space = capacity - longest
    sums, mask, history = 1, (2 << free_space) - 1, []
    for length, count in remaining.items():
        if sums >> free_space:
            break
        for _ in range(min(count - (length == longest), free_space // length)):
            history.append((length, sums))
            sums |= (sums << length) & mask
    pattern = Counter([longest])
    target = sums.bit_length() - 1
    for length, prev_sums in reversed(history):
        if not prev_sums >> target & 1:
            pattern[length] += 1
            target -= length
    return pattern


def _iter_slots(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each length in each pattern, mapping piece ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, n_bins in plan:
        offset = 0
        for length, copies in pattern.items():
            yield length, next_rank[length], sequence_id, copies, offset
            next_rank[length] += n_bins * copies
            offset += length * copies
        sequence_id += n_bins


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_full_pieces, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_full_pieces + 1)
    piece_indices = concat_ranges(np.zeros_like(n_full_pieces), n_full_pieces + 1)
    lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, capacity)
    piece_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
        }
    )
