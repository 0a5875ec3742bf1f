"""Row keys for joining results back to documents whose ``doc_id`` may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

# Non-null join key, equal only for rows with the same id and text. Sorts by ``doc_id``, with null ids last.
ROW_KEY = ["id_order", "text_hash"]

_MAX_ID = 2**63 - 1


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` columns and the original row, nested in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr(
        f"nvl(doc_id, {_MAX_ID}) AS id_order",
        "xxhash64(text) AS text_hash",
        "struct(*) AS row",
    )


def with_duplicate_index(keyed_docs: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based index among rows with the same key, ordered by their non-text columns."""
    window = Window.partitionBy(*ROW_KEY).orderBy(
        col("row").dropFields("text").cast("string")
    )
    return keyed_docs.withColumn("repeat", row_number().over(window) - 1)
