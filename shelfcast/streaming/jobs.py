"""Streaming jobs. Each call processes the available input, checkpoints to the warehouse and returns.

Results are independent of micro-batch boundaries, input order and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.feeds import SALES
from shelfcast.functions.frames import join_null_safe, full_outer_join_all
from shelfcast.operators import daily, monitoring
from shelfcast.operators.history import find_duplicate_candidates, find_new_rows
from shelfcast.operators.orders import (
    PURCHASE_WINDOW_DAYS,
    match_purchases,
    build_order_events,
)
from shelfcast.operators.stock import STOCK_KEY, current_stock
from shelfcast.period import Period, day_literal
from shelfcast.plans.ingest import append_daily
from shelfcast.runtime import checkpoint
from shelfcast.sources.stored import (
    LoadId,
    VersionedTable,
    build_batch_day_filter,
    day_column_name,
)
from shelfcast.sources.warehouse import Warehouse
from shelfcast.streaming.runner import run_available_now


def ingest_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append each daily response's records to its feed's history exactly once, with lineage columns."""

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        append_daily(warehouse, batch_df, load_id, tagged=True).raise_failures()

    run_available_now(responses, _checkpoint_path(warehouse, "responses"), write_batch)


def merge_sales(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Append new rows to the sales history, dropping duplicates however late they arrive.

    Deduplicates against the history table, as streaming state would be a second copy of it. Duplicates share their
    sale and last-change dates, so each batch is compared only with the stored rows for its own dates.
    """
    warehouse.import_history(SALES)
    history_table = warehouse.history_table(SALES)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if history_table.exists():
            candidates_df = find_duplicate_candidates(
                batch_df,
                history_table.read(build_batch_day_filter(batch_df, SALES.times)),
            )
            history_table.append(find_new_rows(batch_df, candidates_df), load_id)
        else:
            history_table.append(batch_df.distinct(), load_id)

    run_available_now(sales, _checkpoint_path(warehouse, SALES.table), write_batch)
    return history_table.read()


def total_subject_days(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Update ``subject_day_totals``: lines, units, returns and payout per subject and day."""
    totals_df = daily.subject_totals(sales)
    table = warehouse.table(
        "subject_day_totals",
        totals_df.schema.toDDL(),
        keys=["subject", "day"],
        dated_by=["day"],
    )
    return _upsert_stream(
        table, totals_df, _checkpoint_path(warehouse, "subject_day_totals")
    )


def track_stock(warehouse: Warehouse, stock: DataFrame) -> DataFrame:
    """Update ``current_stock``: the latest snapshot per barcode and warehouse."""
    latest_df = current_stock(stock)
    table = warehouse.table(
        "current_stock",
        latest_df.schema.toDDL(),
        keys=STOCK_KEY,
        dated_by=["lastchangedate"],
    )
    return _upsert_stream(
        table, latest_df, _checkpoint_path(warehouse, "current_stock")
    )


def monitor_forecasts(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Update ``forecast_verdicts``: each stored daily forecast checked against that day's units sold so far.

    A new forecast version resets the table and reprocesses the stream from the beginning.
    """
    version = warehouse.forecasts.version()
    forecasts_df = warehouse.forecasts.read(version=version)
    table = warehouse.table(
        "forecast_verdicts", keys=monitoring.FORECAST_KEY, dated_by=["day"]
    )
    table.replace(
        monitoring.build_initial_bound_checks(forecasts_df),
        LoadId("forecasts", version.number),
    )
    first_day, last_day = forecasts_df.selectExpr("min(day)", "max(day)").first()
    if not first_day:
        return table.read()
    bound_checks_df = monitoring.check_forecast_bounds(
        forecasts_df, sales, Period(first_day, last_day)
    )
    return _upsert_stream(
        table,
        bound_checks_df,
        _checkpoint_path(warehouse, f"forecast_verdicts_{version.number}"),
    )


def match_orders(
    warehouse: Warehouse, orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Update ``order_matches``: each order with its first sale within the purchase window.

    Either side may arrive first, so both are logged in ``order_events``. Each batch re-matches only its own order
    lines, with a lookback of one purchase window from its earliest event.
    """
    events_df = build_order_events(orders, sales)
    events_table = warehouse.table(
        "order_events", events_df.schema.toDDL(), dated_by=["at"]
    )
    schema = "odid bigint, ordered_at timestamp_ntz, sold_at timestamp_ntz, wait_seconds bigint"
    matches_table = warehouse.table(
        "order_matches", schema, keys=["odid", "ordered_at"], dated_by=["ordered_at"]
    )

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        (earliest_day,) = batch_df.selectExpr("date(min(at))").first()
        if earliest_day:
            recent_df = events_table.read(
                f"{day_column_name('at')} >= {day_literal(earliest_day)} - {PURCHASE_WINDOW_DAYS}"
            )
            related_df = join_null_safe(
                recent_df, batch_df.select("odid").distinct(), ["odid"], "left_semi"
            )
            combined_df = checkpoint(
                full_outer_join_all(
                    [batch_df, related_df.selectExpr("*", "true AS logged")],
                    batch_df.columns,
                )
            )
            matches_table.upsert(match_purchases(combined_df), load_id)
            events_table.append(
                combined_df.filter("logged IS NULL").drop("logged"), load_id
            )

    run_available_now(
        events_df, _checkpoint_path(warehouse, "order_matches"), write_batch
    )
    return matches_table.read()


def _upsert_stream(
    table: VersionedTable, aggregated_df: DataFrame, checkpoint_dir: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into ``table`` and return its contents."""

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if table.holds(load_id):
            # Spark commits a batch's state only after all its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, load_id)

    run_available_now(aggregated_df, checkpoint_dir, write_batch)
    return table.read()


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"_progress/{name}")
