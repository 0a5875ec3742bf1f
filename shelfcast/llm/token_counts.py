"""Exact token counts, with tokenizer memory bounded by the chunk size instead of the longest document.

A tokenizer needs roughly 100 times its input size in memory. Large documents are therefore encoded in overlapping
chunks, which are merged at a *stable boundary*: a position away from the chunk edges where both chunks start a word
and encode it to the same token ids. Tokens never span words, and words are split from left to right without
lookbehind, so the left chunk is correct up to the boundary and the right chunk is correct from there on.
If the overlap has no stable boundary, it is doubled until one is found or the left chunk reaches the end of the text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.batches import map_texts
from shelfcast.llm.encoding import Encoder, cache_per_worker
from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# Safety margin at chunk edges, which may split a contraction or composed character. Special tokens add their length.
_UNSAFE_CHARS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, replacing existing columns with those names.

    ``tokenizer_file`` is a ``tokenizers`` .json file or a SentencePiece .model file; no special tokens are added.
    Null text is treated as empty. Rows are processed independently, so duplicates and other columns have no effect.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    vocabulary_cls = (
        SentencePieceVocabulary if tokenizer_file.endswith(".model") else JsonVocabulary
    )
    get_vocabulary = cache_per_worker(docs.sparkSession, tokenizer_file, vocabulary_cls)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        needs_chunking = pc.utf8_length(texts).to_numpy() > chunk_chars + overlap_chars
        counts = np.zeros(len(texts), np.int64)
        counts[~needs_chunking] = get_vocabulary().count_whole(
            texts.filter(~needs_chunking)
        )
        for row_idx in np.flatnonzero(needs_chunking):
            text = texts[row_idx].as_buffer().to_pybytes().decode(errors="replace")
            counts[row_idx] = count_tokens_chunked(
                get_vocabulary(), text, chunk_chars, overlap_chars
            )
        return pa.array(counts)

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": map_texts("text", count_batch_tokens, "long")}
    )


class Chunk(NamedTuple):
    """The token ids for ``text[first:stop]``, with each word's starting character offset and token index."""

    first: int
    stop: int
    ids: list[int]
    word_chars: np.ndarray
    word_tokens: np.ndarray

    def word(self, word_idx: int) -> tuple[int, list[int]]:
        """Return the next word's character offset and this word's token ids."""
        return (
            self.word_chars[word_idx + 1],
            self.ids[self.word_tokens[word_idx] : self.word_tokens[word_idx + 1]],
        )


class JsonVocabulary:
    """A ``tokenizers`` vocabulary. Word boundaries are determined by its pre-tokenizer."""

    def __init__(self, definition: bytes) -> None:
        self._encoder = Encoder(definition)
        special_token_lengths = [
            len(token.content) for token in self._encoder.added_tokens
        ]
        self.unsafe_chars = _UNSAFE_CHARS + max(special_token_lengths, default=0)

    def count_whole(self, texts: pa.Array) -> np.ndarray:
        return np.diff(self._encoder.encode(texts)[1])

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._encoder.tokenizer.encode(
            text[start:stop], add_special_tokens=False
        )
        token_indices = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        offsets = encoding.offsets
        char_offsets = np.array(
            [start + offsets[token_idx][0] for token_idx in token_indices.tolist()],
            np.int64,
        )
        return Chunk(start, stop, encoding.ids, char_offsets, token_indices)


class SentencePieceVocabulary:
    """A SentencePiece model. A word starts at a space that follows a non-space character."""

    unsafe_chars = _UNSAFE_CHARS

    def __init__(self, definition: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=definition)

    def count_whole(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text)) for text in texts.to_pylist()], np.int64
        )

    def chunk(self, text: str, start: int, stop: int) -> Chunk:
        encoding = self._processor.encode(text[start:stop], out_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        token_indices = [
            i for i in range(1, len(pieces)) if pieces[i][0] == "▁" != pieces[i - 1][-1]
        ]
        char_offsets = np.array(
            [start + offsets[token_idx][0] for token_idx in token_indices], np.int64
        )
        return Chunk(
            start,
            stop,
            encoding["ids"],
            char_offsets,
            np.array(token_indices, np.int64),
        )


def count_tokens_chunked(
    vocabulary: JsonVocabulary | SentencePieceVocabulary,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> int:
    """Count the tokens in ``text``, processing two adjacent chunks at a time."""
    left = vocabulary.chunk(text, 0, chunk_chars + overlap_chars)
    n_tokens = n_skipped = 0
    overlap = overlap_chars
    while left.stop < len(text):
        right = vocabulary.chunk(text, left.stop - overlap, left.stop + chunk_chars)
        boundary = _find_stable_boundary(
            left, n_skipped, right, vocabulary.unsafe_chars
        )
        if boundary:
            n_tokens += boundary[0] - n_skipped
            left = right
            n_skipped = boundary[1]
            overlap = overlap_chars
        else:
            left = vocabulary.chunk(text, left.first, left.stop + overlap)
            overlap = 2 * overlap
    return n_tokens + len(left.ids) - n_skipped


def _find_stable_boundary(
    left: Chunk, n_skipped: int, right: Chunk, unsafe_chars: int
) -> tuple[int, int] | None:
    """Find the first stable boundary after ``n_skipped`` tokens of the left chunk, as a token index in each chunk.

    Truncation can change the word it splits and the preceding word, so each chunk's last two words are excluded.
    """
    common_starts = np.intersect1d(
        left.word_chars[:-2], right.word_chars[:-2], return_indices=True
    )
    for char_offset, left_idx, right_idx in zip(*common_starts):
        in_safe_range = (
            right.first + unsafe_chars <= char_offset
            and left.word_chars[left_idx + 1] <= left.stop - unsafe_chars
        )
        if (
            in_safe_range
            and left.word_tokens[left_idx] >= n_skipped
            and left.word(left_idx) == right.word(right_idx)
        ):
            return int(left.word_tokens[left_idx]), int(right.word_tokens[right_idx])
    return None
