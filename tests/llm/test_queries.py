import inspect

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfcast.llm import queries, queries_sql
from tests.llm.support import documents, get_test_data_dir, uses_python_workers
from tests.support.compare import assert_tables_equal, rows_of

TABLES = ["documents", "pages", "labels", "benchmark"]
FUNCTIONS = dict(inspect.getmembers(queries, inspect.isfunction))
QUERIES = [
    function
    for function in FUNCTIONS.values()
    if function.__module__ == queries.__name__
]
REFERENCE_SQL = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, query):
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{get_test_data_dir()}/{table}.parquet'"
        )
    assert_tables_equal(
        query(spark, str(get_test_data_dir())),
        connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(get_test_data_dir() / f"{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_lines_are_deduplicated_without_python_workers(spark, tmp_path):
    documents(spark, ["one\ntwo", "two\nthree"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    data_dir, texts = str(tmp_path), []
    assert not uses_python_workers(
        spark,
        lambda: texts.extend(
            rows_of(queries.deduplicated_lines(spark, data_dir), "text")
        ),
    )
    assert texts == [("one\ntwo",), ("three",)]
