"""Global row numbering without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from shelfcast.functions.columns import aliased_columns
from shelfcast.runtime import checkpoint


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str = "row_no"
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and prepend a 1-based row number column.

    A checkpoint pins the sorted partitions, which are then numbered in parallel, each from its own offset.
    Only one summary row per partition is collected and broadcast.
    """
    # Break ties by source partition so that the sort can split a heavily skewed key across several partitions.
    sorted_df = (
        df.withColumn("_source", spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )
    with_ids = checkpoint(sorted_df).select(
        "*",
        *aliased_columns(
            _block="spark_partition_id()", _serial="monotonically_increasing_id()"
        ),
    )
    partition_stats = sorted(
        with_ids.groupBy("_block")
        .agg(*aliased_columns(first="min(_serial)", size="count(*)"))
        .collect()
    )
    start_row_numbers = accumulate((stats.size for stats in partition_stats), initial=1)
    offsets = pa.table(
        {
            "_block": pa.array([stats._block for stats in partition_stats], pa.int32()),
            "_shift": pa.array(
                [
                    start - stats.first
                    for stats, start in zip(partition_stats, start_row_numbers)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = with_ids.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_block"
    )
    return with_offsets.selectExpr(f"_serial + _shift AS {output_column}", "*").drop(
        "_block", "_serial", "_shift"
    )
