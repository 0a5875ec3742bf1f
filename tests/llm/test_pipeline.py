import textwrap

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from shelfcast.runtime import stage
from tests.llm.support import (
    BYTE_VOCABULARY,
    documents,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tests.support.compare import rows_of

# A synthetic benchmark item and a boilerplate line shared by multiple documents.
ITEM = generate_text(100, 30)
NOTICE = generate_text(101, 15)
CLEAN_DOCS = {
    1: generate_text(1, 300),
    2: f"{generate_text(2, 3000)}\n{NOTICE}",
    None: generate_text(3, 80),
}
DIRTY_DOCS = {
    10: generate_text(10, 100).replace(" ", " | ").rstrip("."),
    11: None,
    12: "",
    20: CLEAN_DOCS[1],
    21: f"{NOTICE}\n{generate_text(21, 90)}",
    30: textwrap.fill(CLEAN_DOCS[1], 70),
    40: f"{generate_text(40, 100)} {ITEM}",
}


@pytest.fixture
def folder(spark, tmp_path):
    ids, texts = zip(*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (1, CLEAN_DOCS[1]))
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    conflicting_columns = {
        name: lit("mine")
        for name in ("row", "kept", "n_lines", "length", "offset", "contaminated")
    }
    documents(spark, texts, ids).withColumns(
        extra_columns | conflicting_columns
    ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(transform(spark, docs, folder))
        assert docs.dtypes == before.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in rows_of(
                    before.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            ]
        )
    assert dropped_ids == [[10, 11, 12], [1, 20], [30], [40]]
    assert docs.filter("n_chars != length(text) OR kept != 'mine'").isEmpty()


def test_packed_sequences_contain_exactly_the_retained_documents(spark, folder):
    expected_docs = {**CLEAN_DOCS, 21: generate_text(21, 90)}
    packed = {}
    for row in corpus_pipeline.run(spark, folder).orderBy("piece").collect():
        packed.setdefault(row.doc_id, []).extend(unpack_token_ids(row.ids))
    assert packed == {
        doc_id: [*ids, 0]
        for doc_id, ids in zip(
            expected_docs, reference_token_ids(BYTE_VOCABULARY, expected_docs.values())
        )
    }
