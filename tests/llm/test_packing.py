import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.packing import split_into_pieces, place, plan_bins, build_sequences
from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_dir,
    read_test_rows,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support.compare import assert_tables_equal


def get_sequence_lengths(placed_rows) -> list[int]:
    """Return each sequence's token count after asserting that its pieces are contiguous."""
    spans_by_sequence = defaultdict(list)
    for row in placed_rows:
        spans_by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    for offsets, lengths in (
        zip(*sorted(spans)) for spans in spans_by_sequence.values()
    ):
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


@settings(deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_includes_longest_remaining_piece_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            sums = {
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            }
            assert combination <= remaining and combination[longest]
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining -= combination
    assert not remaining


def test_uses_fewer_bins_than_best_fit_decreasing_at_scale():
    # Best-fit decreasing pairs 5 with 4, so it needs three bins for every two in this plan.
    histogram = {5: 10**12, 4: 10**12, 3: 3 * 10**12, 2: 10**12}
    assert sum(num_bins for _, num_bins in plan_bins(histogram, 10)) == 2 * 10**12


def test_packing_preserves_all_tokens_and_splits_only_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 * seed) for seed in range(40)),
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    placed = place(
        split_into_pieces(documents(spark, texts), BYTE_VOCABULARY, 0, 64), 64
    )
    rows = placed.orderBy("doc_id", "piece").collect()
    packed = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in build_sequences(placed).collect()
    }
    for doc_id, ids in enumerate(reference_token_ids(BYTE_VOCABULARY, texts)):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.piece for row in doc_rows] == list(
            range(math.ceil((len(ids) + 1) / 64))
        )
        assert all(row.length == 64 for row in doc_rows[1:])
        assert [row.start for row in doc_rows] == list(
            accumulate((row.length for row in doc_rows[:-1]), initial=0)
        )
        assert sum(
            (
                packed[row.sequence_id][row.offset : row.offset + row.length]
                for row in doc_rows
            ),
            [],
        ) == [*ids, 0]
    assert max(get_sequence_lengths(rows)) == 64


def test_placement_is_partition_independent_with_ties_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    pieces = spark.range(3000).selectExpr(
        "nullif(id % 700, 5) AS doc_id",
        "0 AS piece",
        "if(id % 700 < 400, 7, id % 10 + 1) AS length",
        "'x' AS offset",
    )
    pieces = pieces.withColumns(
        {name: lit("mine") for name in ("row", "rank", "lane", "count", "slots")}
    )
    placed = place(pieces, 10, lanes=16)
    assert_tables_equal(placed, place(pieces.repartition(5), 10, lanes=16))
    rows = placed.collect()
    assert (
        len(rows) == 3000
        and max(get_sequence_lengths(rows)) == 10
        and {(row.rank, row.lane) for row in rows} == {("mine",) * 2}
    )
    with pytest.raises(ValueError, match="length"):
        place(pieces, 9)


def test_packed_pieces_query_uses_near_optimal_sequence_count(spark):
    docs = read_test_rows("documents")
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(BYTE_VOCABULARY, [doc["text"] for doc in docs]),
        )
    )
    rows = queries.packed_pieces(spark, str(get_test_data_dir())).collect()
    for row in rows:
        piece = [*tokens_by_doc[row.doc_id], 0][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            b"".join(value.to_bytes(4, "little") for value in piece)
        )
    sequence_lengths = get_sequence_lengths(rows)
    assert (
        sum(sequence_lengths)
        == sum(len(token_ids) + 1 for token_ids in tokens_by_doc.values())
        and max(sequence_lengths) == 2048
    )
    assert len(sequence_lengths) <= 1.005 * math.ceil(sum(sequence_lengths) / 2048)
