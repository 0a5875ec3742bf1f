import random

import pytest

from shelfcast.feeds import SALES
from shelfcast.functions import frames
from shelfcast.plans.ingest import merge
from shelfcast.runtime import cached
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.warehouse import Warehouse
from tests.support.compare import assert_tables_equal
from tests.support.tables import create_df, write_tables
from tests.support.work import count_rows_read, measure_shuffle_bytes

HISTORY_ROWS = [
    {"date": f"2021-0{1 + n % 3}-05", "gnumber": random.Random(n).randbytes(250).hex()}
    for n in range(2000)
]
DUPLICATE_ROWS = [*HISTORY_ROWS[:20], {}, {}, {"spp": 0.0}, {"spp": -0.0}, {"spp": 1.0}]
BATCH = [*HISTORY_ROWS[10:30], {"saleid": "new"}, {"saleid": "new"}]


@pytest.fixture
def seeded(spark, tmp_path):
    return Warehouse.temporary(
        InputTables(
            spark,
            str(write_tables(tmp_path, {SALES.table: HISTORY_ROWS + DUPLICATE_ROWS})),
        )
    )


def test_first_merge_shuffles_only_candidate_duplicates(spark, seeded):
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: merge(seeded, SALES, create_df(spark, SALES, BATCH))
    )
    assert_tables_equal(
        seeded.history(SALES),
        create_df(spark, SALES, HISTORY_ROWS + DUPLICATE_ROWS + BATCH).distinct(),
    )
    assert shuffle_bytes < 2000 * 500 / 4


def test_history_is_scanned_for_duplicates_once_when_batch_is_cached(spark, seeded):
    with cached(create_df(spark, SALES, BATCH).repartition(2)) as batch_df:
        rows_read = count_rows_read(spark, lambda: merge(seeded, SALES, batch_df))
    assert_tables_equal(
        seeded.history(SALES),
        create_df(spark, SALES, HISTORY_ROWS + DUPLICATE_ROWS + BATCH).distinct(),
    )
    # Three scans: find candidate duplicates, compare them, and copy the remaining rows.
    assert rows_read // len(HISTORY_ROWS + DUPLICATE_ROWS) == 3


@pytest.mark.parametrize(
    "stored, batch",
    [
        ([], []),
        ([], [{}, {}]),
        ([{}, {}], []),
        ([{"saleid": "S1", "quantity": 1}], [{"saleid": "S1", "quantity": 2}]),
        (
            [{}, {"saleid": ""}, {"brand": "x"}],
            [{}, {"saleid": " "}, {"category": "x"}],
        ),
    ],
    ids=["nothing", "no history", "no batch", "no repeats", "nulls and blanks"],
)
def test_first_merge_drops_only_exact_duplicates_in_edge_cases(
    spark, tmp_path, stored, batch
):
    warehouse = Warehouse.temporary(
        InputTables(spark, str(write_tables(tmp_path, {SALES.table: stored})))
    )
    merge(warehouse, SALES, create_df(spark, SALES, batch))
    assert_tables_equal(
        warehouse.history(SALES), create_df(spark, SALES, stored + batch).distinct()
    )


def test_saturated_duplicate_bitmap_does_not_lose_rows(spark, seeded, monkeypatch):
    monkeypatch.setattr(frames, "BITMAP_WORDS", 1)
    merge(seeded, SALES, create_df(spark, SALES, HISTORY_ROWS[:900]))
    assert_tables_equal(
        seeded.history(SALES),
        create_df(spark, SALES, HISTORY_ROWS + DUPLICATE_ROWS).distinct(),
    )
