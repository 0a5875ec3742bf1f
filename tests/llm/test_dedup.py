import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct

from shelfcast.llm import buckets
from shelfcast.llm.line_arrays import ArrowLineSimilarity
from shelfcast.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from shelfcast.llm.line_likeness import LineSimilarity
from shelfcast.llm.near_dedup import (
    DocumentSimilarity,
    drop_near_duplicates,
    estimate_similarity,
    near_duplicate_groups,
    compute_sketches,
)
from shelfcast.runtime import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    brute_force_components,
    generate_text,
    uses_python_workers,
)
from tests.support.compare import rows_of

CONFLICTING_COLUMNS = [
    "row",
    "node",
    "kept",
    "repeat",
    "places",
    "text_hash",
    "id_order",
    "n_lines",
    "component_id",
]


@pytest.fixture
def small_blocks(monkeypatch):
    """Shrink blocks to about eight members so a few hundred rows exercise the large-bucket code path."""
    monkeypatch.setattr(buckets, "BLOCK_MEMBERS", 8)


@pytest.fixture(params=[LineSimilarity, ArrowLineSimilarity], ids=["built_in", "arrow"])
def line_likeness(request):
    return request.param


def generate_near_duplicates(
    seed: int, num_words: int, num_variants: int, max_changes: int
) -> list[str]:
    """Generate variants above and below the similarity threshold, plus an edit chain with dissimilar endpoints."""
    chain = [generate_text(seed + 1, num_words)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        *chain,
        *(
            replace_random_words(generate_text(seed, num_words), i, i % max_changes)
            for i in range(num_variants)
        ),
    ]
    random.Random(seed).shuffle(texts)
    return texts


def word_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


@pytest.mark.parametrize("likeness", [DocumentSimilarity(3, 85), DocumentSimilarity()])
def test_near_duplicate_groups_match_brute_force(spark, small_blocks, likeness):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nWORDS",
        "é",
        "É",
        *generate_near_duplicates(1, 120, 200, 7),
        *generate_near_duplicates(5, 60, 30, 4),
    ]
    shingle_sets = [word_shingles(text, likeness.shingle_words) for text in texts]
    labels = brute_force_components(shingle_sets, likeness.min_percent)
    assert 20 < len(set(labels)) < 200
    expected = [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert rows_of(near_duplicate_groups(documents(spark, texts), likeness)) == expected


def test_sketch_similarity_estimate_is_unbiased():
    pairs = [
        (
            generate_text(seed, 300),
            replace_random_words(generate_text(seed, 300), seed, seed),
        )
        for seed in range(200)
    ]
    left, right = (
        np.array(
            [
                np.frombuffer(packed, np.uint64)
                for packed in sketches.field("signature").to_pylist()
            ]
        )
        for sketches in (
            compute_sketches(pa.array(texts), DocumentSimilarity())
            for texts in zip(*pairs)
        )
    )
    shingle_sets = [[word_shingles(text, 5) for text in pair] for pair in pairs]
    errors = estimate_similarity(left, right) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert (
        left.shape[1] * 8 == 128 and abs(errors.mean()) < 0.006 and errors.std() < 0.035
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    long_text = generate_text(3, 150_000)
    rows = [
        *[(7, text), (7, text), (None, text), (9, replace_random_words(text, 1, 1))],
        *[(None, other_text), (None, other_text)],
        *[(7, "another text under one id"), (3, None), (4, None), (5, "")],
        *[(21, long_text), (20, replace_random_words(long_text, 1, 500))],
    ]
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and set(
        rows_of(deduplicated, *CONFLICTING_COLUMNS)
    ) == {("mine",) * len(CONFLICTING_COLUMNS)}
    assert rows_of(deduplicated, "doc_id", "text") == [
        rows[i] for i in (4, 7, 8, 9, 6, 0, 11)
    ]


def test_large_duplicate_bucket_uses_linear_work_and_bounded_tiles(spark):
    tile_sizes = []

    def screen(tiles):
        tile_sizes.extend(size for (size,) in tiles.select(F.size("members")).collect())
        return tiles.selectExpr("tile", "explode(members) AS member")

    roots = buckets.find_connected_components(
        spark.range(20_000).selectExpr(
            "id AS node", "1L AS weight", "array(7L) AS buckets"
        ),
        fetch=lambda nodes: nodes,
        screen=screen,
        verify=lambda tiles: tiles.selectExpr(
            "explode(members.component) AS one", "members[0].component AS other"
        ),
        keep=stage,
    )
    assert rows_of(roots.groupBy("root").count()) == [(0, 19_999)]
    assert (
        max(tile_sizes) < 1.5 * buckets.BLOCK_MEMBERS and sum(tile_sizes) < 1.2 * 20_000
    )


def test_line_dedup_matches_brute_force(spark, small_blocks, line_likeness):
    lines = [
        *generate_near_duplicates(1, 60, 150, 6),
        *generate_near_duplicates(7, 30, 20, 3),
        "short",
        "short",
        "shorts",
        "語" * 30,
        "語" * 31,
        "😀é",
    ]
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    shingle_sets = [
        {line[start : start + 10] for start in range(max(len(line) - 9, 1))}
        for line in lines
    ]
    roots = set(brute_force_components(shingle_sets, 80))
    assert 20 < len(roots) < 150
    # Use enough bands to avoid false negatives among the hundreds of pairs near the threshold.
    deduplicated = deduplicate_lines(documents(spark, texts), line_likeness(bands=22))
    expected = [
        "\n".join(lines[i] for i in sorted(roots) if i // 4 == doc_id)
        for doc_id in range(len(texts))
    ]
    assert rows_of(deduplicated, "doc_id", "text") == list(enumerate(expected))


def count_tiled_components(
    spark, similarity: LineSimilarity, tiles: list[list[str]]
) -> list[int]:
    """Return the number of connected components in each tile after linking similar lines."""
    rows = [
        (1000 * tile + i, line)
        for tile, lines in enumerate(tiles)
        for i, line in enumerate(lines)
    ]
    lines = similarity.prepared(
        spark.createDataFrame(rows, "node long, line string"), stage
    )
    members = lines.selectExpr(
        "*", "node AS component", "0 AS side", "array(node) AS buckets"
    )
    tiled = members.groupBy(expr("node div 1000")).agg(
        collect_list(struct(*members.columns)).alias("members")
    )
    labels = similarity.links(tiled).select("one", "other").collect()
    labels = {node: node for node, _ in rows} | dict(labels)
    return [
        len({labels[1000 * tile + i] for i in range(len(lines))})
        for tile, lines in enumerate(tiles)
    ]


def test_links_near_duplicates_without_building_full_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(
        LineSimilarity,
        "_shingle_set",
        lambda self, line: f"array(bigint(raise_error({line})))",
    )
    near_duplicates = [
        [
            replace_random_words(generate_text(num_words, num_words), seed, 1)
            for seed in range(40)
        ]
        for num_words in (80, 400)
    ]
    assert count_tiled_components(spark, LineSimilarity(), near_duplicates) == [1, 1]


@pytest.mark.parametrize(
    "likeness", [LineSimilarity(), LineSimilarity(3, 60), LineSimilarity(1, 100)]
)
def test_line_pair_links_match_exact_jaccard(spark, likeness):
    # The garbled lines are synthetic test data.
    rng = random.Random(0)
    width = likeness.shingle_chars
    pairs = [
        ["ab", "ab "],
        ["a b", "c a b"],
        ["語" * 30, "語" * 300],
        ["0123456789", "0123456789 "],
    ]
    for seed in range(600):
        line = generate_text(seed, rng.choice([2, 10, 40, 150, 900]))
        line = rng.choice(
            [
                line,
                line * 2,
                line + "=" * 200,
                line.replace(" ", "😀"),
                line.replace(" ", "\r  é"),
            ]
        )
        chars = list(line)
        for _ in range(1 + rng.randrange(len(line) // 40 + 1)):
            start = rng.randrange(len(chars))
            chars[start : start + rng.randrange(3)] = rng.choice(
                ["", " ", "語", "xy z"]
            )
        pairs.append([line, "".join(chars)])
    shingle_sets = [
        [
            {
                line[start : start + width]
                for start in range(max(len(line) - width + 1, 1))
            }
            for line in pair
        ]
        for pair in pairs
    ]
    expected = [
        len(set(brute_force_components(pair, likeness.min_percent)))
        for pair in shingle_sets
    ]
    assert 50 < expected.count(1) < 570
    assert count_tiled_components(spark, likeness, pairs) == expected


def test_default_bands_achieve_high_recall_without_python_workers(spark):
    lines = [generate_text(seed, 60) for seed in range(1000)]
    docs = documents(
        spark,
        [
            "\n".join(lines),
            "\n".join(replace_random_words(line, 1, 2) for line in lines),
        ],
    )
    removed = []
    assert not uses_python_workers(
        spark,
        lambda: removed.extend(rows_of(deduplicate_lines(docs), "doc_id", "n_removed")),
    )
    assert (
        removed[0] == (0, 0)
        and removed[1][1] >= 990
        and LineSimilarity().recall(0.8) > 0.99
    )


def test_band_collision_rate_matches_recall_model(spark, line_likeness):
    similarity, pairs = line_likeness(), [
        (line := generate_text(seed, 40), replace_random_words(line, seed, 2))
        for seed in range(4000)
    ]
    rows = [
        (pair, side, line)
        for pair, lines in enumerate(pairs)
        for side, line in enumerate(lines)
    ]
    signatures = similarity.signatures(
        spark.createDataFrame(rows, "pair long, side long, line string")
    )
    bands = np.array([row.buckets for row in sorted(signatures.collect())])
    collisions = bands[::2] == bands[1::2]
    shingle_sets = [
        [{line[start : start + 10] for start in range(len(line) - 9)} for line in pair]
        for pair in pairs
    ]
    jaccard_scores = np.array(
        [len(left & right) / len(left | right) for left, right in shingle_sets]
    )
    assert collisions.mean() == pytest.approx(
        (jaccard_scores**similarity.band_rows).mean(), abs=0.01
    )
    assert (
        collisions.any(axis=1).mean() > similarity.recall(jaccard_scores).mean() - 0.006
    )


def test_band_minhash_covers_all_shingles_using_only_pairwise_comparisons(spark):
    # The garbled lines are synthetic test data.
    lines = [
        generate_text(size, 60).replace("a", "é").replace("o", "😀")[:size]
        for size in range(1, 150)
    ]
    similarity = LineSimilarity(bands=1, band_rows=2)
    rng = random.Random(0)
    signatures = similarity.signatures(
        spark.createDataFrame(list(enumerate(lines)), "node long, line string")
    )

    rows = [
        (node, line[start : start + 10])
        for node, line in enumerate(lines)
        for start in range(max(len(line) - 9, 1))
    ]
    shingles = spark.createDataFrame(rows, "node long, shingle string")
    hashes = shingles.selectExpr(
        "node", "xxhash64(crc32(encode(shingle, 'UTF-32'))) AS hash"
    )
    minima = ", ".join(
        f"min(shiftleft(hash, {shift}) ^ {rng.getrandbits(64) - 2**63}L)"
        for shift in (0, 20)
    )
    assert rows_of(signatures) == rows_of(
        hashes.groupBy("node").agg(count("*"), expr(f"array(xxhash64(0, {minima}))"))
    )

    plan = signatures._jdf.queryExecution().optimizedPlan().toJSON()
    assert set(re.findall(r'\.(?:Least|Greatest)","num-children":(\d+)', plan)) == {"2"}


@pytest.mark.parametrize(
    "setting",
    [{"shingle_chars": 0}, {"bands": 0}, {"band_rows": 0}, {"min_percent": 101}],
)
def test_rejects_invalid_line_similarity_settings(line_likeness, setting):
    with pytest.raises(ValueError):
        line_likeness(**setting)


def test_line_dedup_handles_blank_lines_nulls_and_duplicate_rows(spark, line_likeness):
    long_text = generate_text(1, 30_000)
    rows = [
        (None, "a\nnew"),
        (2, "a\n\n \nb\na\n"),
        (2, "a\n\n \nb\na\n"),
        (3, None),
        (4, ""),
        (5, "b"),
        (6, long_text),
    ]
    rows.append((7, f"{replace_random_words(long_text, 1, 50)}\nend"))
    ids, texts = zip(*rows)
    docs = documents(spark, texts, ids).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS}
    )
    assert rows_of(deduplicate_lines(docs, line_likeness())) == [
        (None, "new", 2, 1),
        (2, "\n \n", 3, 3),
        (2, "a\n\n \nb\n", 3, 1),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, "", 1, 1),
        (6, long_text, 1, 0),
        (7, "end", 2, 1),
    ]
    deduplicated = drop_duplicate_lines(docs, line_likeness())
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "n_lines") == [
        (doc_id, "mine") for doc_id in (None, 2, 3, 4, 6, 7)
    ]
