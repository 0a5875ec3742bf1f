"""Working on Arrow batches of texts inside tasks, with no Python object per word."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# Working arrays take some twenty times the bytes of their texts, so tasks go through a batch in slices of this size.
SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def map_texts(
    text: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """A column with the value that ``function`` gives each text. It gets bounded slices, with nulls as empty texts."""

    @arrow_udf(result_type)
    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_slices(texts, slice_bytes):
                yield function(texts[rows].fill_null(""))

    return over_slices(text)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of at most ``slice_bytes``. A longer text is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    first = 0
    while first < len(texts):
        stop = max(
            first + 1,
            int(np.searchsorted(bounds, bounds[first] + slice_bytes, "right")) - 1,
        )
        yield slice(first, stop)
        first = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one stops."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several runs, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_runs(marked: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of marked positions starts and stops. A run also stops at any of the ``breaks``."""
    joined = np.zeros(len(marked) + 1, np.bool_)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[breaks] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each text in them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two neighbouring bounds, without a copy."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def build_byte_lookup(pattern: bytes) -> bytes:
    """A table that has 1 for each byte that the regular expression matches."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit of a result depends on every bit of its input."""
    values = values.astype(np.uint64) + _STEP
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


class Words(NamedTuple):
    """The words of a slice of texts. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    stop_bytes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Take each longest run of bytes in the class ``word_bytes`` as a word."""
        data, text_bounds = flatten_to_bytes(texts)
        inside = np.frombuffer(data.tobytes().translate(word_bytes), np.bool_)
        firsts, stops = find_runs(inside, text_bounds)
        words = to_binary_array(
            data[inside], lengths_to_offsets(stops - firsts)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(firsts, text_bounds),
            firsts,
            stops,
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """The text that each word position belongs to."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def window_hashes(self, longest: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each width up to ``longest``, a 64-bit hash of the window that starts at each word.

        Windows run on into the next text; the caller leaves those out.
        """
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        windows = single = distinct[self.codes]
        for width in range(1, longest + 1):
            yield width, windows
            windows = windows[:-1] * _FIRST_MIX + single[width:]
