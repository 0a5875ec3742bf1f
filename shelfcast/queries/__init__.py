"""Predefined queries over a directory of raw tables: ``query(spark, data_dir)`` returns a DataFrame.

The raw tables are never modified. Queries that write data use a temporary warehouse under
``spark.checkpoint.dir``; the jobs in ``shelfcast.plans`` and ``shelfcast.streaming`` persist their results.
Each module has a companion ``<module>_sql`` with reference DuckDB SQL, which the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    explore,
    forecasting,
    ingest,
    mart,
    products,
    revenue,
    stock,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]
