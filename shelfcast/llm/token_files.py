"""Store a tokenized corpus as compressed binary files with random access to individual documents.

A *shard* is a seekable Zstandard file with one frame per document, in ascending ``doc_id`` order. A frame holds
little-endian 16-bit token ids, or 32-bit if the vocabulary requires it. The shard's metadata maps frames to documents.
The ``manifest`` Parquet table next to the shards lists the committed ones. Each task attempt writes uniquely named
shards and Spark commits the manifest, so leftovers from failed or duplicate attempts are never visible to readers.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, xxhash64

from shelfcast.llm.batches import SLICE_BYTES, lengths_to_offsets, iter_slices
from shelfcast.llm.encoding import ID_TYPE, Encoder, cache_per_worker
from shelfcast.llm.seekable import FrameReader, FrameWriter
from shelfcast.runtime import repartition_for_parallelism, ship_modules_with_tasks
from shelfcast.sources.files import Folder

ship_modules_with_tasks(__name__)

_MANIFEST_SCHEMA = (
    "shard string, part int, part_start long, n_tokens long, id_bytes int"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<i8")])
# Cap the number of documents per shard, since a task holds the shard's entire index in memory.
_MAX_DOCS_PER_SHARD = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 26,
    compression_level: int = 3,
) -> None:
    """Tokenize each ``text`` using ``tokenizer_file``, append ``end_id`` and write the token ids to ``folder``.

    Null or empty text is stored as just ``end_id``. Every row is written, sorted by ``doc_id`` with nulls first and
    ties broken by a hash of the text. Other columns are ignored. A shard is closed after the document that brings it
    to at least ``shard_tokens`` tokens. The write fails if the folder already contains a manifest.
    """
    spark = docs.sparkSession
    uri = Folder(spark, folder).uri
    get_encoder = cache_per_worker(spark, tokenizer_file, Encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_bytes = (
            2
            if max(get_encoder().tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
            else 4
        )
        documents = _encode_documents(batches, get_encoder(), end_id, id_bytes)
        tokens_written = 0
        for first_doc in documents:
            partition_id = TaskContext.get().partitionId()
            shard_name = f"tokens-{partition_id:06d}-{tokens_written:013d}-{uuid.uuid4().hex}.zst"
            index = _write_shard(
                f"{uri}/{shard_name}",
                chain([first_doc], documents),
                shard_tokens,
                compression_level,
            )
            n_tokens = int(index["n_tokens"].sum())
            manifest_row = [
                shard_name,
                np.int32(partition_id),
                tokens_written,
                n_tokens,
                np.int32(id_bytes),
            ]
            yield pa.record_batch(
                [pa.array([value]) for value in manifest_row],
                _get_column_names(_MANIFEST_SCHEMA),
            )
            tokens_written += n_tokens

    sorted_df = docs.select(col("doc_id").cast("long"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those in ``doc_ids_df``, in which case other frames are not decompressed.

    Returns ``doc_id``, ``start`` (the token offset in the full stored corpus), ``n_tokens`` and ``ids``, encoded as
    little-endian unsigned 32-bit integers. A frame checksum mismatch fails the job.
    """
    uri = Folder(spark, folder).uri
    shards_df = _read_manifest(spark, folder)
    if doc_ids_df is not None:
        index_df = _map_shards(
            shards_df,
            lambda shard: _list_shard(uri, shard),
            "shard string, frame long, doc_id long",
        )
        frames_by_shard = index_df.join(
            doc_ids_df.select("doc_id"), "doc_id", "semi"
        ).groupBy("shard")
        shards_df = shards_df.join(
            frames_by_shard.agg(sort_array(collect_list("frame")).alias("frames")),
            "shard",
        )
    return _map_shards(
        shards_df, lambda shard: _read_shard(uri, shard), _DOCUMENT_SCHEMA
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add each shard's ``start`` offset. The global window covers only one row per write task."""
    shards_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partition_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    partition_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
    return shards_df.join(
        partition_sizes_df.select("part", partition_offset.alias("before")), "part"
    ).selectExpr("shard", "id_bytes", "before + part_start AS start")


def _map_shards(
    shards_df: DataFrame,
    read_fn: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from read_fn(shard)

    return repartition_for_parallelism(shards_df, "shard").mapInArrow(
        read_partition, schema
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, end_id: int, id_bytes: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            ids, offsets = encoder.encode(
                batch["text"][row_slice].fill_null(""), end_id
            )
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(ids.astype(f"<u{id_bytes}"), offsets[1:-1]),
            )


def _write_shard(
    uri: str,
    documents: Iterator[tuple[int | None, np.ndarray]],
    shard_tokens: int,
    compression_level: int,
) -> np.ndarray:
    """Write documents from the iterator until the shard is full, and return the shard's index."""
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    entries, remaining_tokens = [], shard_tokens
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as stream:
        writer = FrameWriter(stream, compression_level)
        for doc_id, ids in documents:
            writer.add(ids.tobytes())
            entries.append((doc_id or 0, doc_id is None, len(ids)))
            remaining_tokens -= len(ids)
            if remaining_tokens <= 0 or len(entries) == _MAX_DOCS_PER_SHARD:
                break
        index = np.array(entries, _INDEX_ENTRY)
        writer.finish(index.tobytes())
    return index


def _list_shard(folder_uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_uri(f"{folder_uri}/{shard['shard']}")
    with filesystem.open_input_file(path) as stream:
        index = np.frombuffer(FrameReader(stream).note(), _INDEX_ENTRY)
    columns = [
        pa.repeat(shard["shard"], len(index)),
        pa.array(np.arange(len(index))),
        _get_doc_ids(index),
    ]
    yield pa.record_batch(columns, ["shard", "frame", "doc_id"])


def _read_shard(folder_uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_uri(f"{folder_uri}/{shard['shard']}")
    with filesystem.open_input_file(path) as stream:
        reader = FrameReader(
            stream if "frames" in shard else io.BufferedReader(stream, SLICE_BYTES)
        )
        index = np.frombuffer(reader.note(), _INDEX_ENTRY)
        lengths = index["n_tokens"]
        offsets = shard["start"] + lengths_to_offsets(index["n_tokens"])
        selected_frames = np.array(shard.get("frames", range(len(index))))
        batch_numbers = (
            np.cumsum(lengths[selected_frames]) * ID_TYPE.itemsize // SLICE_BYTES
        )
        for frames in np.split(
            selected_frames, np.flatnonzero(np.diff(batch_numbers)) + 1
        ):
            token_arrays = (
                np.frombuffer(reader.content(frame_idx), f"<u{shard['id_bytes']}")
                for frame_idx in frames.tolist()
            )
            ids = pa.array(
                [tokens.astype(ID_TYPE).tobytes() for tokens in token_arrays],
                pa.binary(),
            )
            columns = [
                _get_doc_ids(index[frames]),
                pa.array(offsets[frames]),
                pa.array(lengths[frames]),
                ids,
            ]
            yield pa.record_batch(columns, _get_column_names(_DOCUMENT_SCHEMA))


def _get_doc_ids(index: np.ndarray) -> pa.Array:
    return pa.array(index["doc_id"].copy(), pa.int64(), mask=index["no_id"].copy())


def _get_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
