"""Tables stored as standard CSV with lossless round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.functions.columns import quoted
from shelfcast.sources.plain import OverwriteTable

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Keep files small: values may contain line breaks, and multiline CSV is not splittable.
_ROWS_PER_FILE = 500_000


class CsvTable(OverwriteTable):
    """A folder of CSV files with headers. Nulls are written as empty fields and empty strings as ``""``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self._schema = StructType.fromDDL(schema)

    def _save(self, df: DataFrame, path: str) -> None:
        writer = df.selectExpr(*map(quoted, self._schema.names)).write
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)

    def _scan(self) -> DataFrame:
        return read_csv(self.spark, self._schema, [self.path])


def read_csv(
    spark: SparkSession, schema: StructType | str, paths: list[str]
) -> DataFrame:
    """Read CSV files in the ``CsvTable`` format, failing on a mismatched header or a malformed value."""
    # Spark reads any string equal to nullValue as null, even when quoted, so use a random sentinel that matches no data.
    options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex, "multiLine": True}
    return (
        spark.read.schema(schema)
        .options(**options, mode="FAILFAST", enforceSchema=False)
        .csv(paths)
    )
