"""Tests for toxicity scoring. All abusive sentences are synthetic test data."""

import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.llm.transducers import Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_dir,
    read_test_rows,
    generate_text,
)
from tests.support.compare import assert_tables_equal, rows_of

SCORE_CASES = {
    "What an idiot.": 1,
    "A stupid idiot, a MORON!": 3,
    "You’re an idiot.": 3,
    "An idiot like you.": 3,
    "You left. An idiot came.": 1,
    "You are not an idiot.": 3 * 0.05,
    "It is not so; idiot.": 1,
    "He said “you are an idiot”.": 3 * 0.1,
    "He said you aren't an idiot.": 3 * 0.05 * 0.1,
    "I'll kill you": 1.5 * 3,
    "I will never hurt you.": 1.5 * 3 * 0.05,
    "We will kill the process.": 1.5 * 0.05,
    "Frost can kill your plants.": 0,
    "An idiotic plan.": 0,
}


def test_compose_multiplies_path_weights_and_union_adds_them():
    def build_transducer(*transitions):
        def arcs(state, symbol):
            return [
                (0, out_symbol, weight)
                for in_symbol, out_symbol, weight in transitions
                if in_symbol == symbol
            ]

        return Transducer([0], arcs, lambda _: 1)

    first = build_transducer((0, 0, 2), (0, 1, 3))
    second = build_transducer((0, 0, 5), (1, 1, 7))
    assert first.compose(second).compile(2, marker=1).total_weight([0, 0], [1, 10]) == (
        10 + 21
    ) * (10 + 210)
    assert (
        first.union(second).compile(2, marker=9).total_weight([0, 0], [1, 1])
        == 5 * 5 + 5 * 5
    )
    assert first.compile(2, marker=1).total_weight([1], [1]) == 0


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    rows = ToxicityModel().score(documents(spark, list(SCORE_CASES))).collect()
    assert {row.text: row.evidence for row in rows} == pytest.approx(SCORE_CASES)
    assert [row.score >= 0.3 for row in rows] == [
        evidence > 1 for evidence in SCORE_CASES.values()
    ]


def test_scores_edge_case_and_long_texts_without_labels(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(1, 100_000).replace('.', '')} you idiot",
    ]
    docs_df = documents(spark, texts, [None] * len(texts)).withColumn(
        "score", lit("old")
    )
    labels_df = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    *clean, toxic = (
        row.score
        for row in ToxicityModel.fit(docs_df, labels_df).score(docs_df).collect()
    )
    assert len(set(clean)) == 1 and 0 < clean[0] < 0.05 and 0.5 < toxic < 1


def test_learns_toxic_stem_but_not_benign_words_in_near_duplicates(spark):
    toxic_texts = [
        f"{generate_text(seed, 80)} grümbl{seed} und grümbl{seed}a."
        for seed in range(12)
    ]
    near_duplicates = [f"{toxic_texts[0]} copy{i}" for i in range(4)]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(generate_text(seed, 80) for seed in range(100, 300)),
    ]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id < 16) AS toxic"
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    unseen = [
        "Grümblers here, grümbling there.",
        generate_text(0, 80),
        generate_text(999, 80),
    ]
    assert [
        row.score >= 0.3 for row in model.score(documents(spark, unseen)).collect()
    ] == [True, False, False]


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.75), ("sf0.1", 0.95)])
def test_holdout_recall_and_precision_meet_threshold(spark, scale, least):
    data_dir = get_test_data_dir().with_name(scale)
    predicted = dict(
        rows_of(
            queries.toxicity_scores(spark, str(data_dir)).filter("held_out"),
            "doc_id",
            "predicted",
        )
    )
    labels = [
        row for row in read_test_rows("labels", data_dir) if row["doc_id"] in predicted
    ]
    pairs = [(predicted[row["doc_id"]], row["toxic"]) for row in labels]
    tp = pairs.count((1, 1))
    assert (
        tp / (tp + pairs.count((0, 1))) >= least
        and tp / (tp + pairs.count((1, 0))) >= least
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    shutil.copyfile(
        get_test_data_dir() / "documents.parquet", tmp_path / "documents.parquet"
    )
    labels = read_test_rows("labels")
    for row in labels:
        row["toxic"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    assert_tables_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, str(get_test_data_dir())),
    )
