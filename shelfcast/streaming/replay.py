"""Replay stored rows through a streaming job to backfill its table and exercise checkpoint recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from shelfcast.period import day_literal
from shelfcast.runtime import run_concurrently, create_scratch_folder
from shelfcast.streaming.runner import read_parquet_stream

Result = TypeVar("Result")


def replay(
    job: Callable[..., Result],
    tables: Sequence[DataFrame],
    arrival_column: str,
    restart_date: date,
) -> Result:
    """Run ``job`` twice, with one stream per table, and return the second result.

    The first run processes the rows whose ``arrival_column`` is before ``restart_date``. The remaining rows
    are then written, and the second run resumes from the checkpoint.
    """
    spark = tables[0].sparkSession
    dfs_by_folder = {create_scratch_folder(spark): df for df in tables}
    before_restart = f"(date({arrival_column}) < {day_literal(restart_date)}) IS TRUE"
    for predicate in (before_restart, f"NOT ({before_restart})"):
        write_tasks = {
            folder: partial(df.filter(predicate).write.parquet, folder, mode="append")
            for folder, df in dfs_by_folder.items()
        }
        run_concurrently(spark, write_tasks)
        result = job(
            *(
                read_parquet_stream(spark, folder, df.schema.toDDL())
                for folder, df in dfs_by_folder.items()
            )
        )
    return result
