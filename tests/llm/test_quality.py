import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from shelfcast.llm import queries
from shelfcast.llm.quality import (
    LabelModel,
    LabelingRule,
    assess_quality,
    drop_low_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_test_data_dir,
    read_test_rows,
    generate_text,
    uses_python_workers,
)
from tests.support.compare import rows_of

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    unique_words = [f"w{i}" for i in range(100)]
    parts = ["a", "A", "b", "#", "<|", "é😀", " ", " ", " ", "\n", "\r\n", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(200)),
        *(
            "a a a",
            "a a a a",
            " ".join(unique_words[:49]),
            " ".join(unique_words[:50]),
            generate_text(1, 100_000),
        ),
        *(
            " ".join(unique_words[:75] + unique_words[:25]),
            " ".join(unique_words[:74] + unique_words[:25]),
        ),
    ]
    actual = rows_of(assess_quality(documents(spark, texts)), "doc_id", *BASE_COLUMNS)
    assert actual == [
        (doc_id, *brute_force_metrics(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-2:]] == [False, True]


def test_label_model_recovers_accuracies_without_labels_and_outperforms_veto_and_majority_vote(
    spark,
):
    accuracies = {"a": 0.97, "b": 0.9, "c": 0.7, "d": 0.62, "e": 0.6}
    vote_exprs = [
        f"if(rand({seed}) < 0.2, 0, if(rand({seed + 100}) < {accuracy}, truth, -truth)) AS {name}"
        for seed, (name, accuracy) in zip(range(10, 100, 10), accuracies.items())
    ]
    ground_truth = spark.range(30_000, numPartitions=1).selectExpr(
        "if(rand(1) < 0.7, 1, -1) AS truth"
    )
    votes = ground_truth.selectExpr("truth", "false AS base_failed", *vote_exprs)
    rules = [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = LabelModel.fit(votes, rules)
    assert list(model.accuracies.values()) == pytest.approx(
        list(accuracies.values()), abs=0.02
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    prediction_exprs = ["kept", "a + b + c + d + e >= 0", "least(a, b, c, d, e) >= 0"]
    accuracy_scores = (
        model.judge(votes)
        .selectExpr(*(f"avg(int(({expr}) = (truth > 0)))" for expr in prediction_exprs))
        .first()
    )
    assert accuracy_scores[0] > accuracy_scores[1] > accuracy_scores[2]


def test_drops_low_quality_but_tolerates_one_negative_signal_without_python_workers(
    spark,
):
    high_quality = [
        *(generate_text(seed, 150) for seed in range(30)),
        generate_text(40, 150).rstrip("."),
        generate_text(0, 150),
    ]
    low_quality = [
        generate_text(50, 150).replace(" ", " | ").rstrip("."),
        generate_text(51, 150).replace(" ", "### "),
        "buy now " * 80,
    ]
    low_quality += [
        generate_text(52, 150).upper().replace(" ", "!! "),
        "Too short.",
        None,
        "",
    ]
    docs = documents(
        spark, high_quality + low_quality, [None, *range(30), None, *range(30, 37)]
    )
    docs = docs.withColumns(
        {name: lit("mine") for name in ("kept", "row", "words", "n_words", "quality")}
    )
    rows = []
    assert not uses_python_workers(
        spark, lambda: rows.extend(drop_low_quality(docs).collect())
    )
    assert sorted(row.text for row in rows) == sorted(high_quality)
    assert list(rows[0].asDict()) == docs.columns and rows[0].kept == "mine"


def test_predictions_match_held_out_labels(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.document_quality(spark, str(get_test_data_dir())).collect()
    }
    for doc in read_test_rows("documents"):
        assert tuple(
            rows_by_id[doc["doc_id"]][name] for name in BASE_COLUMNS
        ) == brute_force_metrics(doc["text"])
    labeled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"]) for row in read_test_rows("labels")
    ]
    for label in (0, 1):
        matches = [
            row.kept == label
            for row, quality in labeled_rows
            if quality == label and not row.base_failed
        ]
        assert sum(matches) >= 0.97 * len(matches) > 0
