"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. A stage
consumes the full output of the previous one, and all but the last preserve their input columns. See each operator's
docstring for how it handles nulls, empty texts and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from shelfcast.llm import decontamination, line_dedup, near_dedup, packing, quality
from shelfcast.llm.corpus import Corpus
from shelfcast.llm.encoding import tokenizer_path
from shelfcast.llm.queries import BYTE_END_ID, BYTE_VOCABULARY, CONTEXT_TOKENS
from shelfcast.runtime import build_session, stage, staging


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or that the combined quality rules classify as low quality."""
    return quality.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line's first occurrence in the corpus, drop documents with no lines left, and update ``n_chars``."""
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a training sequence."""
    chunks_df = packing.split_into_pieces(
        docs, tokenizer_path(BYTE_VOCABULARY), BYTE_END_ID, CONTEXT_TOKENS
    )
    return packing.place(
        chunks_df.withColumn("ids_crc32", crc32("ids")), CONTEXT_TOKENS
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is staged as Parquet in the shared directory and read back."""
    docs = Corpus(spark, sf_dir).documents()
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with staging(spark) as materialize:
        for stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a table of documents."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the training sequences, as Parquet"
    )
    args = parser.parse_args()
    packing.build_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
