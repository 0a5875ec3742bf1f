import math
from collections import Counter
from itertools import permutations

import pytest

from shelfcast.functions import frames
from shelfcast.operators.associations import (
    correlation_ratios,
    uncertainty_coefficients,
)
from shelfcast.operators.report import build_profile_report
from tests.support.compare import rows_of
from tests.support.work import measure_shuffle_bytes


@pytest.mark.parametrize("bitmap_words", [1, 1024])
def test_key_column_associations_are_exact_across_batches_and_tasks(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(frames, "BITMAP_WORDS", bitmap_words)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1200, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id div 4) AS basket",
        "string(id % 1000) AS line",
        "id % 37 AS item",
        "nullif(id * id % 5, 0) AS shop",
        "double(nullif(id * id % 11, 3)) AS price",
    )
    columns = df.columns[:4]
    keys = ["line", "basket"]
    rows = df.collect()

    def entropy(*group_columns):
        counts = Counter(
            tuple(row[name] for name in group_columns) for row in rows
        ).values()
        return -sum(count / 1200 * math.log(count / 1200) for count in counts)

    actual_df = uncertainty_coefficients(df, columns, keys, cluster_by="item")
    expected = {
        (a, b): (entropy(a) + entropy(b) - entropy(a, b)) / entropy(a)
        for a, b in permutations(columns, 2)
    }
    assert {
        (a, b): coefficient for a, b, _, coefficient in rows_of(actual_df)
    } == pytest.approx(expected, abs=1e-12)

    priced_pdf = df.where("price IS NOT NULL").toPandas()
    ratios = {
        name: stats
        for name, _, *stats in rows_of(correlation_ratios(df, columns, ["price"], keys))
    }
    for name in columns:
        groups = priced_pdf.groupby(name, dropna=False).price
        ratio = groups.transform("mean").std() / priced_pdf.price.std()
        assert ratios[name] == pytest.approx(
            [len(priced_pdf), groups.ngroups, ratio], abs=1e-12
        )


def test_profile_report_does_not_shuffle_rows_per_key_column_pair(spark):
    code_exprs = [
        f"id % {cardinality} AS code_{cardinality}" for cardinality in range(2, 10)
    ]
    df = spark.range(20_000).selectExpr("sha2(string(id), 256) AS receipt", *code_exprs)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: build_profile_report(df, with_associations=True).collect()
    )
    assert shuffle_bytes < 20_000 * 64 * 4
