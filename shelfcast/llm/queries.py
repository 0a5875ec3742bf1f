"""Predefined queries over a directory of corpus tables. Each ``query(spark, data_dir)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from shelfcast.llm import (
    decontamination,
    extraction,
    licences,
    line_dedup,
    near_dedup,
    packing,
    quality,
    token_counts,
    token_files,
    toxicity,
)
from shelfcast.llm.corpus import Corpus
from shelfcast.llm.encoding import tokenizer_path
from shelfcast.runtime import create_scratch_folder

# Vocabulary files with their end-of-document token ids, and the model's context length.
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 2
BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_END_ID = 0
CONTEXT_TOKENS = 2048

TOXIC_SCORE = 0.3
# Holdout split: the labels of 25% of documents are excluded from training so they can be used for evaluation.
IS_HELD_OUT = "nvl(crc32(string(doc_id)) % 4 = 2, false)"


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    scratch_dir = create_scratch_folder(spark)
    docs = Corpus(spark, data_dir).documents()
    token_files.write_token_files(
        docs, scratch_dir, tokenizer_path(WORD_VOCABULARY), WORD_END_ID
    )
    tokens_df = token_files.read_token_files(spark, scratch_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts_df = token_counts.count_tokens(
        Corpus(spark, data_dir).documents(), tokenizer_path(WORD_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and the checksum of its token ids."""
    docs = Corpus(spark, data_dir).documents()
    pieces_df = packing.split_into_pieces(
        docs, tokenizer_path(BYTE_VOCABULARY), BYTE_END_ID, CONTEXT_TOKENS
    )
    return packing.place(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a hash of the matched item ids."""
    corpus = Corpus(spark, data_dir)
    return decontamination.find_contamination(
        corpus.documents(), corpus.benchmark()
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licence, the licence kind, and the ids of the matching sentences."""
    licences_df = licences.scan_licences(Corpus(spark, data_dir).documents())
    return licences_df.select(
        "doc_id", "licence", "licence_kind", "licences", "sentence_ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it is kept, and the probability that it is good."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    quality_df = quality.assess_quality(Corpus(spark, data_dir).documents())
    return quality_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without exact or near duplicates of earlier corpus lines, and the number of lines removed."""
    return line_dedup.deduplicate_lines(Corpus(spark, data_dir).documents())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% similarity of three-word shingles, and flag the first in each group."""
    similarity = near_dedup.DocumentSimilarity(shingle_words=3, min_percent=85)
    return near_dedup.near_duplicate_groups(
        Corpus(spark, data_dir).documents(), similarity
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted_df = extraction.extract_main_text(Corpus(spark, data_dir).pages())
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a grammar whose lexicon is learned from labels outside the holdout split."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    model = toxicity.ToxicityModel.fit(
        docs, corpus.labels().filter(f"NOT {IS_HELD_OUT}")
    )
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {TOXIC_SCORE}D) AS predicted",
        "n_clauses",
    )
