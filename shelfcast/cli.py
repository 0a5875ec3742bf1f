"""Command-line interface: one subcommand per job, each a thin wrapper around the library."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast import queries
from shelfcast.feeds import (
    BACKFILL_JOB,
    DAILY_JOB,
    FEED_BY_NAME,
    ORDERS,
    RESPONSE_SCHEMA,
    SALES,
    SETTLEMENT,
    STOCK,
)
from shelfcast.functions.order_search import Stepwise
from shelfcast.operators import dashboards
from shelfcast.operators.forecasts import HORIZON_DAYS
from shelfcast.operators.history import ORDERS_VERSIONING, SALES_VERSIONING
from shelfcast.operators.labels import SHORT_LABEL_LENGTH
from shelfcast.operators.mart import MartRules, aggregate_by_subject_day
from shelfcast.operators.models import summarize_models
from shelfcast.operators.report import build_profile_report
from shelfcast.operators.responses import build_outage_report
from shelfcast.operators.series import filter_by_subjects
from shelfcast.period import HISTORY_START, Period
from shelfcast.plans import database, exports, fetching, forecasting, ingest
from shelfcast.plans.current import CurrentState
from shelfcast.plans.mart import build_mart, refresh_mart
from shelfcast.plans.refresh import full_refresh
from shelfcast.runtime import JobsFailedError, build_session, raise_failures
from shelfcast.sources import service
from shelfcast.sources.database import Database
from shelfcast.sources.inputs import InputTables, read_labels, read_responses
from shelfcast.sources.stored import LoadId, MissingTableError
from shelfcast.sources.warehouse import Warehouse, read_series, series_table
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import read_parquet_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Maps each streaming job's name to its function and the schemas of its landing directories.
STREAMING_JOBS = {
    "responses": (jobs.ingest_responses, [RESPONSE_SCHEMA]),
    "merge-sales": (jobs.merge_sales, [SALES.schema]),
    "subject-totals": (jobs.total_subject_days, [SALES.schema]),
    "current-stock": (jobs.track_stock, [STOCK.schema]),
    "order-matches": (jobs.match_orders, [ORDERS.schema, SALES.schema]),
    "forecast-monitor": (jobs.monitor_forecasts, [SALES.schema]),
}
VERSIONING_BY_FEED = {
    versioning.feed.name: versioning
    for versioning in (SALES_VERSIONING, ORDERS_VERSIONING)
}

_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_DEFAULT_ON = {"action": argparse.BooleanOptionalAction, "default": True}
_FLAG_DEFAULT_OFF = {"action": "store_true"}
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the folder of stored tables"},
    "--seed": {
        "help": "a folder of <table>.parquet to read histories from until they are stored"
    },
    "--responses": {"required": True, "help": "the folder of landed responses"},
    "--run-date": {
        **_DATE_ARG,
        "default": date.today(),
        "help": "the day of the run; by default today",
    },
    "--first-day": {
        **_DATE_ARG,
        "default": HISTORY_START,
        "help": "by default %(default)s",
    },
    "--last-day": {**_DATE_ARG, "default": date.today(), "help": "by default today"},
    "--store": {**_FLAG_DEFAULT_ON, "help": "store the result in the warehouse"},
    "--train": {**_FLAG_DEFAULT_ON, "help": "fit new models"},
    "--whole-key": {
        **_FLAG_DEFAULT_OFF,
        "help": "match totals on all their product columns, which ends double counting",
    },
    "--real-deliveries": {
        **_FLAG_DEFAULT_OFF,
        "help": "take supplied units from deliveries instead of stock",
    },
    "--order-only-days": {
        **_FLAG_DEFAULT_OFF,
        "help": "keep days on which a product was only ordered",
    },
    "--incremental": {
        **_FLAG_DEFAULT_OFF,
        "help": "recompute only what appended records and new days bear on",
    },
    "--subjects": {"nargs": "+", "metavar": "SUBJECT", "help": "by default all"},
    "--series-folder": {
        "help": "where to save the series as CSV; by default in the warehouse"
    },
    "--from-csv": {
        "help": "take the series from this CSV file or folder instead of the mart"
    },
    "--season": {
        "type": int,
        "default": Stepwise.period,
        "help": "days per season; by default %(default)s",
    },
    "--max-order": {
        "type": int,
        "default": Stepwise.max_order,
        "help": "for p, q, sp and sq; by default %(default)s",
    },
    "--horizon": {
        "type": int,
        "default": HORIZON_DAYS,
        "help": "days to forecast; by default %(default)s",
    },
    "--model-set": {
        **_DATE_ARG,
        "help": "the date of the saved models; by default the latest",
    },
    "--wide": {
        "nargs": "+",
        "metavar": "SUBJECT",
        "help": "give the wide table of these subjects too",
    },
    "--urls": {
        "required": True,
        "type": Path,
        "help": "a JSON file with a URL template per feed",
    },
    "--wait": {
        "type": float,
        "default": 1.0,
        "help": "seconds between calls; by default %(default)s",
    },
    "--retries": {
        "type": int,
        "default": service.MAX_RETRIES,
        "help": "after an empty answer; by default %(default)s",
    },
    "--request-days": {
        "type": int,
        "default": 7,
        "help": "per request, where the URL takes {date_to}; by default 7",
    },
    "--page-limit": {
        "type": int,
        "default": service.PAGE_LIMIT,
        "help": "lines per page; by default %(default)s",
    },
    "--load-name": {
        "help": "a name for this load; repeating a named load adds nothing"
    },
    "--backup": {"required": True, "help": "the folder of CSV backups"},
    "--labels": {
        "required": True,
        "help": "a Parquet table or JSON file of field names and labels",
    },
    "--long-labels": {
        **_FLAG_DEFAULT_OFF,
        "help": f"also use labels of more than {SHORT_LABEL_LENGTH} characters",
    },
    "--database": {
        "required": True,
        "type": Path,
        "help": "a JSON file with kind, name, host, port, user, password",
    },
    "--table": {"help": "the database table; by default the stored table's name"},
    "--split-on": {
        "help": "an integer column by which to read in parallel; by default the article number"
    },
    "--landing": {
        "required": True,
        "nargs": "+",
        "help": "where files land; for order-matches, orders then sales",
    },
    "--files-per-batch": {"type": int, "help": "by default all that have landed"},
    "--associations": {
        **_FLAG_DEFAULT_OFF,
        "help": "also relate the columns to each other",
    },
    "--data": {
        "required": True,
        "help": "a folder with one <table>.parquet per raw table",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of printing it"
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "rows to print; by default %(default)s",
    },
    "job": {"choices": [DAILY_JOB, BACKFILL_JOB]},
    "feed": {"choices": FEED_BY_NAME},
    "revised_feed": {"choices": VERSIONING_BY_FEED},
    "stream": {"choices": STREAMING_JOBS},
    "stored_table": {
        "help": "a table in the warehouse, such as daily_mart or wide_forecasts"
    },
    "subject": {},
    "columns": {"nargs": "+", "metavar": "subject"},
    "query": {
        "choices": queries.by_name(),
        "metavar": "query",
        "help": "one of: %(choices)s",
    },
}
_WAREHOUSE_ARGS = ("--warehouse", "--seed")
_MART_RULE_ARGS = (
    "--first-day",
    "--whole-key",
    "--real-deliveries",
    "--order-only-days",
)
_SERVICE_ARGS = (
    "--urls",
    "--responses",
    "--first-day",
    "--request-days",
    "--page-limit",
)
_SEARCH_ARGS = ("--season", "--max-order")

_commands: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(), args)
    except (AnalysisException, JobsFailedError, MissingTableError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        _write_or_show(result_df, args)
    return 0


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Sales, stock and demand analytics for sellers."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _commands.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--output", "--show"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _commands[name] = (handler, arguments)
        return handler

    return register


@_register_command("fetch", "job", *_SERVICE_ARGS, "--run-date", "--wait", "--retries")
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch the five feeds from the marketplace API and land the responses. Fails if any request must be rerun."""
    endpoint = _create_service(args)
    requests = service.plan_requests(
        spark,
        args.job,
        args.run_date,
        args.first_day,
        ranged=endpoint.feeds_taking("date_to"),
        days=args.request_days,
        page_limit=args.page_limit if endpoint.feeds_taking("cursor") else None,
    )
    report = fetching.fetch_and_land(
        requests, endpoint, args.responses, args.wait, args.retries
    )
    _write_or_show(
        build_outage_report(report.results).orderBy(
            expr("n_failed + n_rejected = 0"), "feed", "date_from"
        ),
        args,
    )
    report.raise_failures()


@_register_command("fetch-settlement", *_WAREHOUSE_ARGS, *_SERVICE_ARGS, "--last-day")
def _fetch_settlement(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch a period's settlement report page by page, and replace the stored table once every page has arrived."""
    endpoint = _create_service(args)
    period = Period(args.first_day, args.last_day)
    if any(
        SETTLEMENT.name not in endpoint.feeds_taking(placeholder)
        for placeholder in ("date_to", "cursor")
    ):
        raise ValueError(
            "The settlement URL needs the placeholders {date_to} and {cursor}"
        )
    warehouse = _create_warehouse(spark, args)
    return fetching.fetch_settlement(
        warehouse, endpoint, period, args.responses, args.page_limit, args.request_days
    )


@_register_command("validate", *_WAREHOUSE_ARGS, "--responses")
def _validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate landed responses, quarantine those that cannot be loaded, and count responses by feed and status."""
    validated_df = ingest.validate(
        _create_warehouse(spark, args), read_responses(spark, args.responses)
    )
    return validated_df.groupBy("feed", "status").count().orderBy("feed", "status")


@_register_command("backfill", *_WAREHOUSE_ARGS, "--responses", "--load-name")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge a full re-fetch into the four history tables and replace the settlement table."""
    _raise_on_failures(
        ingest.backfill(
            _create_warehouse(spark, args),
            read_responses(spark, args.responses),
            _create_load(args),
        )
    )


@_register_command("append", *_WAREHOUSE_ARGS, "--responses", "--load-name")
def _append(spark: SparkSession, args: Namespace) -> None:
    """Append daily fetches to the five stored tables."""
    _raise_on_failures(
        ingest.append_daily(
            _create_warehouse(spark, args),
            read_responses(spark, args.responses),
            _create_load(args),
        )
    )


@_register_command("upsert", "revised_feed", *_WAREHOUSE_ARGS, "--responses")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert landed responses into the current-state table for sales or orders."""
    state = CurrentState(
        _create_warehouse(spark, args), VERSIONING_BY_FEED[args.revised_feed]
    )
    _raise_on_failures(state.upsert_responses(read_responses(spark, args.responses)))


@_register_command(
    "stream", "stream", *_WAREHOUSE_ARGS, "--landing", "--files-per-batch"
)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a streaming job over the files that landed since its last run, then stop."""
    job, schemas = STREAMING_JOBS[args.stream]
    if len(args.landing) != len(schemas):
        raise ValueError(
            f"{args.stream} reads {len(schemas)} landing folder(s), not {len(args.landing)}"
        )
    streams = (
        read_parquet_stream(spark, path, schema, args.files_per_batch)
        for path, schema in zip(args.landing, schemas)
    )
    return job(_create_warehouse(spark, args), *streams)


@_register_command(
    "mart", *_WAREHOUSE_ARGS, *_MART_RULE_ARGS, "--last-day", "--store", "--incremental"
)
def _build_mart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the product-by-day mart from the history tables."""
    warehouse = _create_warehouse(spark, args)
    period = Period(args.first_day, args.last_day)
    if args.incremental and args.store:
        return refresh_mart(warehouse, period, _create_mart_rules(args))
    return build_mart(warehouse, period, _create_mart_rules(args), store=args.store)


@_register_command("series", *_WAREHOUSE_ARGS, "--subjects", "--series-folder")
def _export_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Save each subject's gap-free daily units from the stored mart as CSV."""
    warehouse = _create_warehouse(spark, args)
    table = (
        series_table(spark, args.series_folder)
        if args.series_folder
        else warehouse.series
    )
    return forecasting.save_training_series(
        aggregate_by_subject_day(warehouse.mart.read()), table, args.subjects
    )


@_register_command(
    "train",
    *_WAREHOUSE_ARGS,
    *_SEARCH_ARGS,
    "--run-date",
    "--subjects",
    "--series-folder",
    "--from-csv",
    "--train",
    "--store",
)
def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit a model per subject, save the set under the run date, and list each status and fit time."""
    warehouse = _create_warehouse(spark, args)
    if args.from_csv:
        daily_df = read_series(spark, args.from_csv)
    elif args.series_folder or not args.train:
        daily_df = _export_series(spark, args)
    else:
        daily_df = filter_by_subjects(
            aggregate_by_subject_day(warehouse.mart.read()), args.subjects
        )
    if not args.train:
        return daily_df
    models_df = forecasting.train(
        warehouse,
        daily_df,
        args.run_date,
        subjects=args.subjects,
        search=_create_order_search(args),
        save=args.store,
    )
    return summarize_models(models_df)


@_register_command(
    "forecast", *_WAREHOUSE_ARGS, "--horizon", "--model-set", "--store", "--wide"
)
def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast from a saved model set and replace the stored forecasts."""
    warehouse = _create_warehouse(spark, args)
    models_df = warehouse.models.load(args.model_set)
    forecasts_df, failures_df = forecasting.make_forecasts(
        warehouse, models_df, args.horizon, store=args.store
    )
    if not args.store:
        for subject, error in failures_df.toLocalIterator():
            print(f"No forecast for {subject!r}: {error}")
    if args.wide and args.store:
        return forecasting.store_wide_forecasts(warehouse, forecasts_df, args.wide)
    return (
        dashboards.wide_forecasts(forecasts_df, args.wide)
        if args.wide
        else forecasts_df
    )


@_register_command(
    "forecast-articles", *_WAREHOUSE_ARGS, "--first-day", "--last-day", "--horizon"
)
def _forecast_articles(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and store a forecast for every article."""
    return forecasting.forecast_articles(
        _create_warehouse(spark, args),
        Period(args.first_day, args.last_day),
        args.horizon,
    )


@_register_command(
    "refresh",
    *_WAREHOUSE_ARGS,
    *_MART_RULE_ARGS,
    *_SEARCH_ARGS,
    "--responses",
    "--run-date",
    "--horizon",
    "--store",
    "--train",
    "--load-name",
)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run backfill, mart, series, train and forecast. A stopped run resumes after its last stored stage."""
    return full_refresh(
        _create_warehouse(spark, args),
        read_responses(spark, args.responses),
        args.run_date,
        first_day=args.first_day,
        rules=_create_mart_rules(args),
        search=_create_order_search(args),
        horizon=args.horizon,
        store=args.store,
        train=args.train,
        run_name=args.load_name,
    )


@_register_command("subject-matrix", "columns", *_WAREHOUSE_ARGS)
def _build_subject_matrix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pivot daily units sold from the stored mart into one column per subject."""
    return dashboards.pivot_units_by_subject(
        aggregate_by_subject_day(_create_warehouse(spark, args).mart.read()),
        args.columns,
    ).orderBy("day")


@_register_command("subject-outlook", "subject", *_WAREHOUSE_ARGS)
def _build_subject_outlook(spark: SparkSession, args: Namespace) -> DataFrame:
    """Join one subject's daily units and mean payout from the stored mart with its stored forecast."""
    warehouse = _create_warehouse(spark, args)
    history_df = aggregate_by_subject_day(warehouse.mart.read())
    forecasts_df = warehouse.forecasts.read()
    return dashboards.join_history_with_forecast(
        history_df, forecasts_df, args.subject
    ).orderBy("day")


@_register_command("profile", "feed", *_WAREHOUSE_ARGS, "--associations")
def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile every column of a feed's table."""
    df = _create_warehouse(spark, args).history(FEED_BY_NAME[args.feed])
    return build_profile_report(df, with_associations=args.associations).orderBy(
        "column_name", "statistic", "place"
    )


@_register_command("backup", *_WAREHOUSE_ARGS, "--backup")
def _backup(spark: SparkSession, args: Namespace) -> None:
    """Back up the four history tables as CSV."""
    raise_failures(exports.back_up(_create_warehouse(spark, args), args.backup))


@_register_command("restore", *_WAREHOUSE_ARGS, "--backup")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the history tables from a backup."""
    raise_failures(exports.restore(_create_warehouse(spark, args), args.backup))


@_register_command("relabel", *_WAREHOUSE_ARGS, "--labels", "--long-labels")
def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Store copies of the five raw tables under readable column names."""
    labels = exports.get_feed_labels(read_labels(spark, args.labels))
    exports.publish_labelled(
        _create_warehouse(spark, args),
        labels,
        None if args.long_labels else SHORT_LABEL_LENGTH,
    )


@_register_command(
    "import", "feed", *_WAREHOUSE_ARGS, "--database", "--table", "--split-on"
)
def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Import a database table as a feed's history table."""
    feed = FEED_BY_NAME[args.feed]
    table = args.table or feed.table
    return database.import_history(
        _create_warehouse(spark, args),
        feed,
        _create_database(args),
        table,
        args.split_on,
    )


@_register_command("publish", "stored_table", *_WAREHOUSE_ARGS, "--database", "--table")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a database table with a warehouse table."""
    database.publish_table(
        _create_warehouse(spark, args),
        args.stored_table,
        _create_database(args),
        args.table,
    )


@_register_command("compact", "feed", *_WAREHOUSE_ARGS)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a history table's monthly partitions that span several loads, and print the unused directories."""
    table = _create_warehouse(spark, args).history_table(
        FEED_BY_NAME[args.feed], tagged=True
    )
    table.compact()
    print(*table.unused_folders(), sep="\n")


@_register_command("query", "query", "--data")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a directory of raw tables."""
    return queries.by_name()[args.query](spark, args.data)


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, InputTables(spark, args.seed) if args.seed else None
    )


def _create_service(args: Namespace) -> service.UrlService:
    return service.UrlService(json.loads(args.urls.read_text()))


def _create_database(args: Namespace) -> Database:
    return Database(**json.loads(args.database.read_text()))


def _create_load(args: Namespace) -> LoadId | None:
    return LoadId(args.load_name) if args.load_name else None


def _create_mart_rules(args: Namespace) -> MartRules:
    return MartRules(args.whole_key, args.real_deliveries, args.order_only_days)


def _create_order_search(args: Namespace) -> Stepwise:
    return Stepwise(args.max_order, args.season)


def _raise_on_failures(report: ingest.LoadReport) -> None:
    print(report)
    report.raise_failures()
