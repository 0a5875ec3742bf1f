import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfcast.llm.decontamination import (
    NgramIndex,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import rows_of

# A synthetic 20-word benchmark item.
BENCHMARK_ITEM = generate_text(100, 20)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xFF]+", (text or "").encode().lower())


def brute_force_overlap(text, items, ngram_size):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = (
            [
                item_words[start : start + size]
                for start in range(len(item_words) - size + 1)
            ]
            if item_words
            else []
        )
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 2000])
def test_contamination_matches_brute_force_with_and_without_benchmark_splitting(
    spark, broadcast_bytes
):
    rng = random.Random(1)

    def random_text(max_words):
        words = rng.choices(["a", "B", "b", "é", "É", "7"], k=rng.randint(0, max_words))
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(item_id, "a b 7 " + random_text(8)) for item_id in range(25)]
    items += [(3, "É É"), (None, "7 7 7"), (40, None), (41, "?")]
    texts = [*EDGE_CASE_TEXTS, *(random_text(60) for _ in range(150))]
    contamination_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items * 2),
        5,
        broadcast_bytes=broadcast_bytes,
    )
    rows = contamination_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        hit_positions = [
            position
            for span in row.spans
            for position in range(span.first_word, span.stop_word)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == brute_force_overlap(row.text, items, 5)
        assert row.n_hit == len(hit_positions)
        assert all(
            span.stop_word < next_span.first_word
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_hash_collision_is_not_a_match():
    index = NgramIndex.of(pa.table({"item_id": [1], "window": ["red fox"]}))
    colliding_index = index._replace(windows=pa.array([b"blue owl"], pa.large_binary()))
    texts = pa.array(["a Red fox", "red", "fox"])
    assert index.overlap(texts).field("item_ids").to_pylist() == [[1], [], []]
    assert colliding_index.overlap(texts).field("item_ids").to_pylist() == [[], [], []]


def test_drops_documents_with_at_least_five_percent_overlap_and_preserves_columns(
    spark,
):
    thirteen_words, twelve_words = (
        " ".join(BENCHMARK_ITEM.split()[:count]) for count in (13, 12)
    )
    texts = [
        f"{generate_text(1, 247)} {thirteen_words}",
        f"{generate_text(2, 248)} {thirteen_words}",
        twelve_words,
        BENCHMARK_ITEM.upper(),
        None,
    ]
    texts.append(f"{generate_text(3, 200_000)} " + f"{BENCHMARK_ITEM} " * 600)
    docs_df = documents(spark, texts).withColumns(
        {"contaminated": lit("mine"), "row": lit(1)}
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)]))
    assert clean_df.columns == docs_df.columns
    assert rows_of(clean_df, "doc_id", "contaminated") == [
        (1, "mine"),
        (2, "mine"),
        (4, "mine"),
    ]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(texts)


def test_removes_only_the_matched_spans(spark):
    texts = [f"Ünï 😀: {BENCHMARK_ITEM} Then ({BENCHMARK_ITEM}) end", None, "", "clean"]
    clean_df = remove_benchmark_spans(
        documents(spark, texts), benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert rows_of(clean_df) == [
        (0, "Ünï 😀: . Then (.) end"),
        (1, None),
        (2, ""),
        (3, "clean"),
    ]
