"""Scalability tests that check Spark's physical plans for the properties needed to handle large, skewed data."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.feeds import SALES
from shelfcast.functions.frames import with_group_aggregates
from shelfcast.operators.mart import classic_subject_days, daily_mart
from shelfcast.operators.responses import with_validation_status, parse_feed_records
from shelfcast.plans.forecasting import train_article_models
from shelfcast.queries import explore, mart, products, revenue, stock
from shelfcast.queries.defaults import PERIOD
from shelfcast.runtime import stage
from shelfcast.sources.inputs import InputTables
from shelfcast.sources.warehouse import Warehouse
from tests.support.awkward import awkward_tables
from tests.support.compare import assert_tables_equal
from tests.support.tables import histories, write_tables
from tests.support.work import measure_shuffle_bytes


@pytest.fixture
def at_scale(spark):
    """Return a session that simulates large data by disabling auto-broadcast and lowering AQE partition size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    return session


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("plans"), awkward_tables()))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skewed_group_is_split_across_partitions(at_scale):
    df = at_scale.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id"
    )
    aggregated_df = with_group_aggregates(df, ["key"], size="count(*)").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    hot_key_rows = aggregated_df.toPandas().query("size > 1")
    assert len(hot_key_rows) == 100_000 and set(hot_key_rows["size"]) == {100_000}
    assert hot_key_rows.task.nunique() >= 4


def test_expensive_steps_on_small_inputs_use_all_cores(spark, data_dir):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", cores)
    history_tables = InputTables(session, data_dir).histories()
    calendar = products.product_calendar(session, data_dir)
    for df in (
        train_article_models(history_tables.sales, PERIOD),
        daily_mart(history_tables, PERIOD),
        calendar,
    ):
        assert df.rdd.getNumPartitions() == cores


def test_wide_mart_rows_are_not_shuffled(at_scale, data_dir):
    at_scale.conf.set(
        "spark.sql.shuffle.partitions", at_scale.sparkContext.defaultParallelism
    )
    plan = get_physical_plan(
        daily_mart(InputTables(at_scale, data_dir).histories(), PERIOD)
    )
    assert plan.partition("Exchange")[0].count("SortMergeJoin") == 4


@pytest.mark.parametrize("operator", [daily_mart, classic_subject_days])
def test_each_history_table_is_scanned_once(at_scale, data_dir, operator):
    with patch("shelfcast.operators.mart.stage", wraps=stage) as stage_spy:
        result = operator(InputTables(at_scale, data_dir).histories(), PERIOD)
    at_scale.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plans = " ".join(
        get_physical_plan(df)
        for df in [result, *(call.args[0] for call in stage_spy.call_args_list)]
    )
    assert sorted(re.findall(r"(\w+)_history.parquet", plans)) == [
        "order",
        "sale",
        "stock",
    ]


def test_mart_products_are_computed_once_and_not_broadcast(spark, data_dir):
    with patch("shelfcast.operators.mart.stage", wraps=stage) as stage_spy:
        plan = get_physical_plan(
            daily_mart(InputTables(spark, data_dir).histories(), PERIOD)
        )
    staged_plan = get_physical_plan(stage_spy.call_args.args[0])
    assert "described" not in plan + staged_plan
    assert re.findall(r"(\w+Join) .* Inner", plan) == ["SortMergeJoin"]


def test_barcode_join_fanout_is_spread_across_partitions(spark):
    base_row = {
        "supplierarticle": "",
        "techsize": "0",
        "date": "2021-05-05",
        "lastchangedate": "2021-05-05",
        "quantity": 1,
    }
    rows = [{**base_row, "barcode": str(i)} for i in range(15)]
    mart_df = daily_mart(histories(spark, sales=rows, orders=rows, stock=rows), PERIOD)
    partition_sizes = [
        size for _, size in mart_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 15**5 and len(partition_sizes) >= min(
        3, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("size", [1, 999])
def test_responses_are_repartitioned_and_parsed_once_without_python_udfs(spark, size):
    responses_df = spark.range(size, numPartitions=size).selectExpr(
        "string(id) AS feed", "string(id) AS body"
    )
    plan = get_physical_plan(
        parse_feed_records(with_validation_status(responses_df), SALES)
    )
    assert plan.count("from_json(") == plan.count("Exchange") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize(
    "lazy_query",
    [
        mart.subject_history,
        mart.mart_inflation_audit,
        products.product_calendar,
        stock.stock_forward_fill,
        stock.stockout_spells,
        stock.orders_with_stock,
        stock.delivery_sell_through,
        revenue.order_outcomes,
        revenue.settlement_reconciliation,
        revenue.price_elasticity,
    ],
)
def test_plan_has_no_cartesian_product_broadcast_or_single_partition(
    at_scale, data_dir, lazy_query
):
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition",
        get_physical_plan(lazy_query(at_scale, data_dir)),
    )


@pytest.mark.parametrize("ranking", [revenue.top_articles])
def test_rankings_apply_window_group_limit_before_shuffle(at_scale, data_dir, ranking):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(ranking(at_scale, data_dir))
    )


def test_scans_use_predicate_pushdown_and_column_pruning(at_scale, data_dir):
    assert "EqualTo(barcode,2900000000001)" in get_physical_plan(
        explore.sales_lookup(at_scale, data_dir)
    )
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_physical_plan(revenue.price_elasticity(at_scale, data_dir)),
    )
    assert len(scanned_columns.split(",")) == 5 < len(SALES.columns)


def test_history_import_does_not_shuffle(spark, data_dir):
    warehouse = Warehouse.temporary(InputTables(spark, data_dir))
    assert measure_shuffle_bytes(spark, lambda: warehouse.import_history(SALES)) == 0
    assert_tables_equal(
        warehouse.history_table(SALES).read(), warehouse.seed.history(SALES)
    )


def test_mart_totals_are_not_reaggregated(at_scale, data_dir):
    plan = get_physical_plan(
        daily_mart(InputTables(at_scale, data_dir).histories(), PERIOD)
    )
    assert not re.search(r"functions=\[\w", plan)
