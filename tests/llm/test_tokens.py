import io
import random
import zlib
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, pre_tokenizers

from shelfcast.llm import queries
from shelfcast.llm.encoding import Encoder
from shelfcast.llm.seekable import DamagedFileError, FrameReader, FrameWriter
from shelfcast.llm.token_counts import (
    JsonVocabulary,
    SentencePieceVocabulary,
    count_tokens,
    count_tokens_chunked,
)
from shelfcast.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    BYTE_VOCABULARY,
    EDGE_CASE_TEXTS,
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    documents,
    get_test_data_dir,
    read_test_rows,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support.compare import rows_of

FRAGMENTS = [
    *"  \n\t.,!?)'<=1é語😀 \u0085̸̣́각 İΣ",
    *[
        "the",
        "The",
        " of",
        "a",
        "'s",
        "'ll",
        "  ",
        "\n\n",
        "123",
        "<|endoftext|>",
        "<|endof",
        "x" * 30,
    ],
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)


@cache
def loaded(factory, path):
    with open(path, "rb") as file:
        return factory(file.read())


@pytest.mark.parametrize("path", [WORD_VOCABULARY, BYTE_VOCABULARY])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(tricky_texts, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(path, texts):
    encoder = loaded(Encoder, path)
    tokenizer = loaded(Tokenizer.from_buffer, path)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_falls_back_to_full_text_encoding_when_splitting_is_unsafe():
    tokenizer = Tokenizer.from_file(BYTE_VOCABULARY)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = generate_text(1, 50)
    assert (
        Encoder(tokenizer.to_str().encode()).encode(pa.array([text]))[0].tolist()
        == tokenizer.encode(text).ids
    )


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("shelfcast.llm.encoding._MEMORY_BYTES", 3000)
    texts = [generate_text(seed % 3, 100) for seed in range(9)]
    actual = [
        loaded(Encoder, BYTE_VOCABULARY).encode(pa.array([text]))[0].tolist()
        for text in texts
    ]
    assert actual == reference_token_ids(BYTE_VOCABULARY, texts)


@pytest.mark.parametrize(
    "kind, path",
    [
        (JsonVocabulary, WORD_VOCABULARY),
        (JsonVocabulary, BYTE_VOCABULARY),
        (SentencePieceVocabulary, PIECE_VOCABULARY),
    ],
)
def test_chunked_count_matches_full_count_for_any_chunk_boundaries(kind, path):
    vocabulary = loaded(kind, path)
    rng = random.Random(0)
    for _ in range(600):
        fragments = rng.sample(FRAGMENTS, rng.randint(1, 12))
        text = "".join(rng.choices(fragments, k=rng.randint(0, 200)))
        expected = len(vocabulary.chunk(text, 0, len(text)).ids)
        assert (
            count_tokens_chunked(
                vocabulary, text, rng.randint(1, 60), rng.randint(1, 60)
            )
            == expected
        ), text


def test_chunk_overlap_expands_only_for_words_longer_than_overlap(monkeypatch):
    vocabulary = loaded(JsonVocabulary, WORD_VOCABULARY)
    chunk_sizes = []
    encode = vocabulary.chunk
    monkeypatch.setattr(
        vocabulary,
        "chunk",
        lambda text, *span: chunk_sizes.append(span[1] - span[0])
        or encode(text, *span),
    )
    text = f"{generate_text(1, 5000)} {'ab' * 2000} {generate_text(2, 5000)}"
    assert count_tokens_chunked(vocabulary, text, 1000, 100) == len(
        reference_token_ids(WORD_VOCABULARY, [text])[0]
    )
    assert (
        4000 < max(chunk_sizes) < 12_000 and chunk_sizes[0] == chunk_sizes[-1] == 1100
    )


def test_count_tokens_handles_edge_cases_and_long_texts_and_overwrites_conflicting_columns(
    spark,
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 40_000), "one"]
    docs = documents(spark, texts, [None] * len(texts)).withColumn(
        "n_tokens", lit("old")
    )
    rows = count_tokens(docs, WORD_VOCABULARY).collect()
    assert [row.n_tokens for row in rows] == list(
        map(len, reference_token_ids(WORD_VOCABULARY, texts))
    )
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]
    expected = loaded(SentencePieceVocabulary, PIECE_VOCABULARY).count_whole(
        pa.array(texts).fill_null("")
    )
    assert [
        row.n_tokens for row in count_tokens(docs, PIECE_VOCABULARY).collect()
    ] == expected.tolist()


def test_seekable_file_supports_random_access_and_standard_zstd_decompression():
    contents = [b"first" * 100, b"", b"third"]
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    for content in contents:
        writer.add(content)
    writer.finish(b"a note")
    reader = FrameReader(stream)
    assert [reader.content(frame) for frame in (2, 1, 0)] == contents[
        ::-1
    ] and reader.note() == b"a note"
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        stream.getvalue(), read_across_frames=True
    )
    assert zstd_reader.readall() == b"".join(contents)
    # Deliberately corrupted copies. The five-byte payload is stored uncompressed, so only the checksum detects the change.
    with pytest.raises(DamagedFileError, match="checksum"):
        FrameReader(io.BytesIO(stream.getvalue().replace(b"third", b"thirs"))).content(
            2
        )
    for size in (3, len(stream.getvalue()) - 1):
        with pytest.raises(DamagedFileError):
            FrameReader(io.BytesIO(stream.getvalue()[:size]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_all_rows_in_order(spark, tmp_path, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 30 * seed) for seed in range(20)),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(-3, len(texts) - 6), 99, 99]
    output_dir = str(tmp_path / "with a space")
    write_token_files(
        documents(spark, texts[::-1], doc_ids[::-1]),
        output_dir,
        WORD_VOCABULARY,
        end_id,
        shard_tokens=1000,
    )
    stored = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        [*token_ids, end_id]
        for token_ids in reference_token_ids(WORD_VOCABULARY, texts)
    ]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in stored] == list(
        zip(doc_ids, expected)
    )
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )
    assert len(list(tmp_path.glob("*/*.zst"))) > 5
    with pytest.raises(AnalysisException):
        write_token_files(documents(spark, texts), output_dir, WORD_VOCABULARY, end_id)


def test_decompresses_only_requested_documents_and_ignores_orphaned_shards(
    spark, tmp_path
):
    texts = [generate_text(seed, 200) for seed in range(6)]
    write_token_files(documents(spark, texts), str(tmp_path), WORD_VOCABULARY, 2)
    first_shard = min(tmp_path.glob("*.zst"))
    # Simulate an orphaned shard from a failed attempt, then corrupt the first document's frame.
    (tmp_path / "tokens-000000-stray.zst").write_bytes(data := first_shard.read_bytes())
    first_shard.write_bytes(data[:40] + bytes([data[40] ^ 1]) + data[41:])
    requested_ids = spark.createDataFrame(
        [(4,), (1,), (4,), (77,), (None,)], "doc_id long"
    )
    rows_by_id = {
        row.doc_id: row
        for row in read_token_files(spark, str(tmp_path), requested_ids).collect()
    }
    expected = reference_token_ids(WORD_VOCABULARY, texts)
    assert {
        doc_id: unpack_token_ids(row.ids)[:-1] for doc_id, row in rows_by_id.items()
    } == {1: expected[1], 4: expected[4]}
    assert rows_by_id[1].start == len(expected[0]) + 1
    with pytest.raises(PythonException, match="DamagedFileError"):
        read_token_files(spark, str(tmp_path)).collect()


def test_token_queries_match_reference_tokenizer(spark):
    docs = sorted((row["doc_id"], row["text"]) for row in read_test_rows("documents"))
    expected_stored = []
    expected_lengths = []
    start = 0
    for (doc_id, text), ids in zip(
        docs, reference_token_ids(WORD_VOCABULARY, [text for _, text in docs])
    ):
        checksum = zlib.crc32(
            b"".join(value.to_bytes(4, "little") for value in [*ids, 2])
        )
        expected_stored.append((doc_id, start, len(ids) + 1, checksum))
        expected_lengths.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
        start += len(ids) + 1
    assert (
        rows_of(queries.stored_tokens(spark, str(get_test_data_dir())))
        == expected_stored
    )
    assert (
        rows_of(queries.document_lengths(spark, str(get_test_data_dir())))
        == expected_lengths
    )
