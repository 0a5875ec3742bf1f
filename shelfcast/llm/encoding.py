"""Encode texts as token ids in Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.batches import to_binary_array, lengths_to_offsets, flatten_to_bytes
from shelfcast.runtime import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

ID_TYPE = np.dtype("<u4")

# Size limit for each worker's cache of words and their token ids. The cache is cleared when it exceeds the limit.
_MEMORY_BYTES = 64 << 20
_WORDS_PER_CALL = 256

# The probe text covers every context in which a split can occur; see ``Encoder``.
_PUNCTUATION = ".,;:!?)\n"
_PROBE_TEXT = " One  two\n three \n\nit's 's of the 12 345 6. a-b , (é) \u0301x 語 語\tof the  New York, e.g... a! b?\nc\n\n "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: bytes) -> Tokenizer:
    """Load a tokenizer with truncation, padding and offset trimming disabled.

    Parallelism is off by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = None
    return tokenizer


def cache_per_worker(
    spark: SparkSession, path: str, factory: Callable[[bytes], object]
) -> Callable:
    """Return a getter for tasks that calls ``factory`` on the file's bytes, cached per Python worker and job.

    The vocabulary file is read on the driver and broadcast, so executors do not need a local copy.
    """
    broadcast = spark.sparkContext.broadcast({"definition": Path(path).read_bytes()})

    def get_or_create():
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return get_or_create


class Encoder:
    """A caching encoder that produces the same ids as ``tokenizers`` does on whole texts, adding no special tokens.

    Most tokenizers always start a new token at a space after a non-whitespace character, and at punctuation after a
    letter. For these, texts are split into *words* at those points and only cache misses are tokenized, about 5% of
    typical prose. If splitting changes the encoding of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        self.tokenizer = load_tokenizer(definition)
        self.added_tokens = list(self.tokenizer.get_added_tokens_decoder().values())
        self._known: list[pa.RecordBatch] = []
        self._cutting = not any(
            token.rstrip or set(token.content) & {" ", *_PUNCTUATION}
            for token in self.added_tokens
        )
        self._cutting &= (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self.tokenizer.encode(_PROBE_TEXT).ids
        )
        self._known.clear()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        data, text_offsets = flatten_to_bytes(texts)
        is_split = self._cuts(data)
        is_split[text_offsets] = True
        splits = np.flatnonzero(is_split)
        words = to_binary_array(data, splits).dictionary_encode()
        id_bytes, word_offsets = flatten_to_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            word_offsets[np.searchsorted(splits, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points in UTF-8 text, with one entry before each byte and one after the last."""
        is_split = np.zeros(len(data) + 1, np.bool_)
        if self._cutting:
            second_last_byte = data[:-2]
            last_byte = data[1:-1]
            next_byte = data[2:]
            after_letter = (last_byte | 0x20) - np.uint8(ord("a")) < 26
            is_split[2:-1] = _ends_with_non_whitespace(second_last_byte, last_byte) & (
                next_byte == ord(" ")
            )
            for char in _PUNCTUATION:
                is_split[2:-1] |= after_letter & (next_byte == ord(char))
        return is_split

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as bytes, tokenizing and caching any cache misses."""
        if sum(batch.nbytes for batch in self._known) > _MEMORY_BYTES:
            self._known.clear()
        cache = pa.Table.from_batches(
            self._known, pa.schema({"word": words.type, "ids": words.type})
        )
        hit_indices = pc.index_in(cache["word"], words)
        positions = [hit_indices.drop_null().to_numpy()]
        ids = cache["ids"].filter(hit_indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(words)), positions[0])
        if len(miss_indices):
            is_chainable = self._chainable(words.take(miss_indices))
            positions.append(
                np.concatenate(
                    [miss_indices[is_chainable], miss_indices[~is_chainable]]
                )
            )
            uncached_words = words.take(positions[-1])
            ids.append(self._tokenize(uncached_words, np.count_nonzero(is_chainable)))
            self._known.append(
                pa.record_batch({"word": uncached_words, "ids": ids[-1]})
            )
        return (
            pa.chunked_array(ids, words.type)
            .combine_chunks()
            .take(np.argsort(np.concatenate(positions)))
        )

    def _chainable(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words that start with a space and end with a non-whitespace character.

        These can be concatenated safely because there is always a split point between them.
        """
        data, offsets = flatten_to_bytes(words)
        has_safe_end = _ends_with_non_whitespace(
            data.take(offsets[1:] - 2, mode="clip"), data[offsets[1:] - 1]
        )
        return self._cutting & (data[offsets[:-1]] == ord(" ")) & has_safe_end

    def _tokenize(self, words: pa.Array, n_chainable: int) -> pa.Array:
        """Return each word's token ids. The first ``n_chainable`` are concatenated, which halves tokenization time."""
        texts = [word.decode(errors="replace") for word in words.to_numpy(False)]
        ids = []
        counts = []
        for batch_start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[batch_start : batch_start + _WORDS_PER_CALL]
            n_chained = max(n_chainable - batch_start, 0)
            inputs = ["".join(batch[:n_chained]), *batch[n_chained:]]
            encoding = self.tokenizer.encode(inputs, is_pretokenized=True)
            starts = lengths_to_offsets(list(map(len, inputs)))[encoding.word_ids] + [
                start for start, _ in encoding.offsets
            ]
            ids.append(np.array(encoding.ids, ID_TYPE))
            counts.append(
                np.diff(
                    np.searchsorted(starts, lengths_to_offsets(list(map(len, batch))))
                )
            )
        return to_binary_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )


def _ends_with_non_whitespace(
    second_last_byte: np.ndarray, last_byte: np.ndarray
) -> np.ndarray:
    """Check for a trailing visible ASCII character or two-byte character from U+00C0 up, which are never whitespace."""
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (second_last_byte >= 0xC3) & (second_last_byte <= 0xDF)
    )
