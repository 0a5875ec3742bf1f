"""Synthetic documents and simple reference implementations for testing the operators."""

import os
import random
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from shelfcast.llm.encoding import tokenizer_path

WORD_VOCABULARY, BYTE_VOCABULARY, PIECE_VOCABULARY = map(
    tokenizer_path, ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "Two words",
    "ÉCOLE école İ ΣΑΣ é ́x 語語　語 😀 a  b c\x00d\x1fe",
    "it's  <|endoftext|> 's\n\n  x<|startoftext|>y \n z.\r\n",
    "x" * 5000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 3 == 0:
            return rng.choice(["the", "of", "and", "in", "with"])
        pseudo_word = "".join(
            rng.choice("bcdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return pseudo_word + ("." if position % 12 == 11 else "")

    return " ".join(map(generate_word, range(num_words))).rstrip(".") + "."


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"w{rng.getrandbits(20)}"
    return " ".join(words)


def documents(
    spark, texts: Sequence[str | None], ids: Sequence[int | None] | None = None
):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def get_test_data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


def read_test_rows(table: str, folder: Path | None = None) -> list[dict]:
    return pq.read_table(
        (folder or get_test_data_dir()) / f"{table}.parquet"
    ).to_pylist()


def reference_token_ids(
    vocabulary_path: str, texts: Sequence[str | None]
) -> list[list[int]]:
    encodings = Tokenizer.from_file(vocabulary_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def brute_force_components(sets: Sequence[set], min_percent: int) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and sets[i]:
            intersection_size = len(sets[i] & sets[j])
            if 100 * intersection_size >= min_percent * (
                len(sets[i]) + len(sets[j]) - intersection_size
            ):
                low, high = sorted([labels[i], labels[j]])
                labels = [low if label == high else label for label in labels]
    return labels


def uses_python_workers(spark, job: Callable[[], object]) -> bool:
    """Run ``job`` and return whether any of its queries sends rows to Python workers."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    prior_executions = status_store.executionsList()
    first_id = (
        prior_executions.last().executionId() + 1 if prior_executions.nonEmpty() else 0
    )
    job()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    execution_ids = range(
        first_id, status_store.executionsList().last().executionId() + 1
    )
    plans = " ".join(
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    )
    assert plans
    return any(name in plans for name in ("EvalPython", "InArrow", "InPandas"))
