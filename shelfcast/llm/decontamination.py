"""Detect and remove benchmark contamination in training text.

Texts are normalised by lowercasing A-Z and treating runs of letters, digits and non-ASCII characters as words.
An *n-gram* (the ``window`` column) is ``width`` consecutive words of a benchmark item, or the whole item if it is
shorter. The n-gram hashes are broadcast, each task scans its documents with a sliding window, and every hash match is
verified against the n-gram's text. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    translate,
    when,
    xxhash64,
)

from shelfcast.functions.columns import let
from shelfcast.llm.batches import (
    Words,
    build_byte_lookup,
    flatten_to_bytes,
    map_texts,
    find_runs,
)
from shelfcast.runtime import ship_modules_with_tasks, stage

ship_modules_with_tasks(__name__)

NGRAM_SIZE = 13
MIN_OVERLAP_PERCENT = 5
BROADCAST_BYTES = 128 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = build_byte_lookup(_WORD.encode())
# Index overhead per n-gram, on top of its text: hash, offset, item and its share of the prefilter.
_ENTRY_BYTES = 64
_OVERLAP_COLUMN = "_benchmark_overlap"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    min_percent: int = MIN_OVERLAP_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate documents with their overlap with ``benchmark`` (``item_id``, ``text``), adding or replacing columns:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching n-gram;
    - ``item_ids``: the benchmark items with a matching n-gram, in ascending order;
    - ``spans``: the runs of matched words in order, each with zero-based start and stop word and UTF-8 byte offsets;
    - ``contaminated``: whether there are matches and they cover at least ``min_percent`` percent of the words.

    Null texts in either input have no words. Items with a null id still match but are omitted from ``item_ids``.
    Duplicate items count once, and each document row is evaluated independently. If the n-grams need more than
    ``broadcast_bytes``, they are partitioned and the corpus is scanned once per partition.
    """
    ngrams = stage(_extract_ngrams(benchmark, width))
    index_bytes = (
        ngrams.selectExpr(f"sum(octet_length(window) + {_ENTRY_BYTES})").first()[0] or 1
    )
    n_partitions = math.ceil(index_bytes / broadcast_bytes)
    for partition in range(n_partitions):
        overlap = _scan(
            ngrams.filter(
                pmod(xxhash64("window", "item_id"), lit(n_partitions)) == partition
            )
        )
        if partition:
            docs = (
                stage(docs)
                .withColumn(_OVERLAP_COLUMN, array(_OVERLAP_COLUMN, overlap))
                .withColumn(_OVERLAP_COLUMN, _merge_scan_results(_OVERLAP_COLUMN))
            )
        else:
            docs = docs.withColumn(_OVERLAP_COLUMN, overlap)
    overlap = col(_OVERLAP_COLUMN)
    n_hit = expr(
        f"aggregate({_OVERLAP_COLUMN}.spans, 0L, (so_far, span) -> so_far + span.stop_word - span.first_word)"
    )
    output_columns = {
        "n_words": overlap["n_words"],
        "n_hit": n_hit,
        "item_ids": sort_array(array_compact(overlap["item_ids"])),
        "spans": overlap["spans"],
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * overlap["n_words"]),
    }
    return docs.withColumns(output_columns).drop(_OVERLAP_COLUMN)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flags as contaminated, leaving the columns unchanged."""
    annotated = find_contamination(
        docs.selectExpr("struct(*) AS row", "text"), benchmark, **options
    )
    return annotated.filter("NOT contaminated").select("row.*")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove matched spans from each document's ``text``, keeping all rows. Null texts stay null."""
    annotated = find_contamination(
        docs.selectExpr("struct(*) AS row", "text"), benchmark, **options
    )
    unmatched_segments = """
        zip_with(array_prepend(spans.stop_byte, 0), array_append(spans.first_byte, octet_length(text)),
            (first, stop) -> string(substring(bytes, first + 1, stop - first)))
    """
    cleaned = when(
        isnotnull("text"),
        expr(let("bytes", "binary(text)", f"array_join({unmatched_segments}, '')")),
    )
    return annotated.select(col("row").withField("text", cleaned).alias("row")).select(
        "row.*"
    )


def _extract_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct n-grams as words joined by single spaces."""
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(_WORD), 0
    )
    items = benchmark.select("item_id", words.alias("words")).filter("size(words) > 0")
    starts = f"sequence(1, greatest(size(words) - {width - 1}, 1))"
    ngrams = (
        f"transform({starts}, first -> array_join(slice(words, first, {width}), ' '))"
    )
    return items.selectExpr("item_id", f"explode({ngrams}) AS window").distinct()


def _scan(ngrams: DataFrame) -> Column:
    """Return the overlap of ``text`` with ``ngrams``. The caller must ensure they are small enough to broadcast."""
    broadcast_index = ngrams.sparkSession.sparkContext.broadcast(
        tuple(NgramIndex.of(ngrams.toArrow()))
    )
    item_type = ngrams.schema["item_id"].dataType.simpleString()
    span_type = (
        "struct<first_word: int, stop_word: int, first_byte: int, stop_byte: int>"
    )
    return_type = f"struct<n_words: long, item_ids: array<{item_type}>, spans: array<{span_type}>>"
    return map_texts(
        "text",
        lambda texts: NgramIndex(*broadcast_index.value).overlap(texts),
        return_type,
    )


def _merge_scan_results(scans: str) -> Column:
    """Combine an array of scan results for the same text, merging adjacent or overlapping spans."""
    last_span = "element_at(runs, -1)"
    merged_span = f"""
        named_struct('first_word', {last_span}.first_word, 'stop_word', greatest({last_span}.stop_word, span.stop_word),
            'first_byte', {last_span}.first_byte, 'stop_byte', greatest({last_span}.stop_byte, span.stop_byte))
    """
    spans = f"""
        aggregate(sort_array(flatten({scans}.spans)), slice({scans}[0].spans, 1, 0), (runs, span) ->
            if(size(runs) > 0 AND span.first_word <= {last_span}.stop_word,
                array_append(slice(runs, 1, size(runs) - 1), {merged_span}), array_append(runs, span)))
    """
    item_ids = f"array_distinct(flatten({scans}.item_ids))"
    return expr(
        f"named_struct('n_words', {scans}[0].n_words, 'item_ids', {item_ids}, 'spans', {spans})"
    )


class NgramIndex(NamedTuple):
    """N-grams sorted by hash. ``occupied`` is a prefilter on the top hash bits that rejects most non-matches."""

    hashes: np.ndarray
    occupied: np.ndarray
    widths: list[int]
    windows: pa.Array
    items: pa.DictionaryArray

    @classmethod
    def of(cls, table: pa.Table) -> NgramIndex:
        ngrams = table["window"].combine_chunks().cast(pa.large_binary())
        words = Words.of(ngrams, _WORD_BYTES)
        hashes = np.zeros(len(ngrams), np.uint64)
        widths = words.counts()
        for width, ngram_hashes in words.window_hashes(widths.max(initial=0)):
            hashes[widths == width] = ngram_hashes[words.bounds[:-1][widths == width]]
        occupied = np.zeros(16 << max(len(hashes).bit_length(), 14), np.bool_)
        occupied[_slot(hashes, occupied)] = True
        order = np.argsort(hashes)
        items = (
            table["item_id"].combine_chunks().take(order).dictionary_encode("encode")
        )
        return cls(
            hashes[order],
            occupied,
            np.unique(widths).tolist(),
            ngrams.take(order),
            items,
        )

    def overlap(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(pc.ascii_lower(texts), _WORD_BYTES)
        is_hit = np.zeros(len(words.codes), np.bool_)
        text_item_keys = [np.zeros(0, np.int64)]
        for width, hashes in words.window_hashes(max(self.widths, default=0)):
            if width in self.widths:
                for starts, entries in self._occurrences(words, width, hashes):
                    is_hit[starts[:, None] + np.arange(width)] = True
                    text_item_keys.append(
                        np.unique(
                            words.texts_at(starts) << 32
                            | self.items.indices.to_numpy()[entries]
                        )
                    )
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_keys)), 1 << 32
        )
        columns = [
            words.counts(),
            _group_into_lists(
                text_indices, self.items.dictionary.take(item_indices), len(texts)
            ),
        ]
        return pa.StructArray.from_arrays(
            [*columns, _build_match_spans(texts, words, is_hit)],
            ["n_words", "item_ids", "spans"],
        )

    def _occurrences(
        self, words: Words, width: int, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and index entries of verified matches, probing equal-hash entries in order."""
        starts = np.flatnonzero(self.occupied[_slot(hashes, self.occupied)])
        entries = np.searchsorted(self.hashes, hashes[starts])
        while True:
            is_hash_match = (entries < len(self.hashes)) & (
                self.hashes.take(entries, mode="clip") == hashes[starts]
            )
            starts, entries = starts[is_hash_match], entries[is_hash_match]
            if not len(starts):
                return
            columns = [
                words.vocabulary.take(words.codes[starts + offset])
                for offset in range(width)
            ]
            candidate_ngrams = pc.binary_join_element_wise(
                *columns, pa.scalar(b" ", pa.large_binary())
            )
            verified = pc.equal(candidate_ngrams, self.windows.take(entries)).to_numpy(
                False
            )
            verified &= words.texts_at(starts) == words.texts_at(starts + width - 1)
            yield starts[verified], entries[verified]
            entries = entries + 1


def _slot(hashes: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    return (hashes >> (65 - len(occupied).bit_length())).view(np.int64)


def _build_match_spans(
    texts: pa.Array, words: Words, is_hit: np.ndarray
) -> pa.ListArray:
    starts, stops = find_runs(is_hit, words.bounds)
    text_indices = words.texts_at(starts)
    word_base = words.bounds[text_indices]
    byte_base = flatten_to_bytes(texts)[1][text_indices]
    fields = {
        "first_word": starts - word_base,
        "stop_word": stops - word_base,
        "first_byte": words.first_bytes[starts] - byte_base,
        "stop_byte": words.stop_bytes[stops - 1] - byte_base,
    }
    spans = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return _group_into_lists(text_indices, spans, len(texts))


def _group_into_lists(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
