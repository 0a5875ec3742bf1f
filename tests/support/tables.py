"""Helpers for building small test tables and querying them with Spark and DuckDB."""

import json
from concurrent.futures import Executor, Future
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.feeds import EVENT_FEEDS, FEEDS, RESPONSE_SCHEMA, Feed, Histories
from shelfcast.queries import Query

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    "feed_responses": RESPONSE_SCHEMA,
    "field_labels": "field_name string, label string",
}


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build a typed Arrow table. Missing columns are null; temporal and decimal values may be given as strings."""

    def build_column(field: pa.Field) -> pa.Array:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.table(list(map(build_column, arrow_schema)), schema=arrow_schema)


def create_df(spark: SparkSession, schema: Feed | str, rows: list[dict]) -> DataFrame:
    ddl = schema.schema if isinstance(schema, Feed) else schema
    return spark.createDataFrame(arrow_table(ddl, rows), StructType.fromDDL(ddl))


def histories(spark: SparkSession, **rows_by_feed: list[dict]) -> Histories:
    return Histories(
        *(
            create_df(spark, feed, rows_by_feed.get(feed.name, []))
            for feed in EVENT_FEEDS
        )
    )


def body(feed: Feed, *records: dict) -> str:
    """Build a valid API response body in which every record includes all of the feed's columns."""
    return json.dumps([dict.fromkeys(feed.columns) | record for record in records])


def response_rows(
    raw_responses: list[tuple[str, str, str | None]], first_id: int = 1
) -> list[dict]:
    """Build landed response rows from ``(feed, job, body)`` tuples."""
    return [
        {
            "response_id": response_id,
            "request_id": response_id,
            "attempt": 1,
            "feed": feed,
            "job": job,
            "date_from": date(2022, 2, 7 + response_id % 8),
            "fetched_at": datetime(2022, 2, 8 + response_id % 8),
            "body": payload,
        }
        for response_id, (feed, job, payload) in enumerate(
            raw_responses, start=first_id
        )
    ]


def responses(
    spark: SparkSession, *raw_responses: tuple[str, str, str | None], first_id: int = 1
) -> DataFrame:
    return create_df(
        spark, RESPONSE_SCHEMA, response_rows(list(raw_responses), first_id)
    )


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write every raw table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


class TableFixture:
    """Run queries against a folder of raw tables. Predefined queries are cached, so each runs at most once."""

    def __init__(self, spark: SparkSession, folder: Path, pool: Executor) -> None:
        self.spark = spark
        self.folder = str(folder)
        self._pool = pool
        self._results: dict[Query, Future] = {}
        self._duckdb = duckdb.connect()
        for name in SCHEMAS:
            self._duckdb.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def start(self, query: Query) -> Future:
        if query not in self._results:
            self._results[query] = self._pool.submit(
                lambda: query(self.spark, self.folder).toArrow()
            )
        return self._results[query]

    def result(self, query: Query) -> pa.Table:
        return self.start(query).result()

    def sql(self, statement: str) -> pa.Table:
        return self._duckdb.sql(statement).to_arrow_table()
