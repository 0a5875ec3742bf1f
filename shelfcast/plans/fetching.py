"""Fetch and land API responses, recording every failed request."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.feeds import SETTLEMENT
from shelfcast.operators.responses import (
    NEEDS_RETRY,
    parse_feed_records,
    combine_response_parts,
    with_fetch_result,
)
from shelfcast.period import Period
from shelfcast.runtime import JobsFailedError, stage
from shelfcast.sources.service import (
    PAGE_LIMIT,
    MAX_RETRIES,
    Service,
    fetch_responses,
    land_responses,
    plan_settlement_requests,
)
from shelfcast.sources.stored import VersionedTable
from shelfcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_FAILURE_SCHEMA = """
    request_id bigint, feed string, job string, date_from date, flag int, attempt int, fetched_at timestamp_ntz,
    result string, reason string
"""


@dataclass(frozen=True)
class FetchReport:
    """The ``with_fetch_result`` output for landed responses, without bodies, and the table of requests to retry.

    ``results`` has one row per response. ``parts`` has the landed rows and their records; a large page spans several
    rows.
    """

    results: DataFrame
    n_failures: int
    failures: VersionedTable
    parts: DataFrame

    def raise_failures(self) -> None:
        if self.n_failures:
            raise JobsFailedError(
                f"{self.n_failures} requests must be made again; see {self.failures.path}"
            )


def fetch_and_land(
    requests: DataFrame,
    service: Service,
    landing_dir: str,
    wait_seconds: float = 1.0,
    max_retries: int = MAX_RETRIES,
) -> FetchReport:
    """Execute the requests once, write each final response to ``landing_dir``, and validate the responses.

    Requests whose last attempt failed or whose response was rejected are appended, with the reason, to the
    ``_failed_requests`` table in that directory. The table is hidden from readers of the landed responses.
    """
    responses = stage(fetch_responses(requests, service, wait_seconds, max_retries))
    land_responses(responses, landing_dir)
    parts = stage(with_fetch_result(responses).drop("body"))
    results = combine_response_parts(parts)
    failed_requests = results.filter(NEEDS_RETRY)
    failures_table = VersionedTable(
        requests.sparkSession, f"{landing_dir}/_failed_requests", _FAILURE_SCHEMA
    )
    if n_failures := failed_requests.count():
        failures_table.append(failed_requests)
        log.error(
            "%d requests failed or were rejected; %s has them with their reasons",
            n_failures,
            failures_table.path,
        )
    return FetchReport(results, n_failures, failures_table, parts)


def fetch_settlement(
    warehouse: Warehouse,
    service: Service,
    period: Period,
    landing_dir: str,
    limit: int = PAGE_LIMIT,
    days_per_request: int = 7,
) -> DataFrame:
    """Fetch the paginated settlement report for ``period`` in chunks of ``days_per_request``, and return the table.

    Pages are written to ``landing_dir``. The table is overwritten only after every page has been fetched and parsed:
    a failed or invalid page raises ``JobsFailedError``, and an empty report leaves the table unchanged.
    """
    report = fetch_and_land(
        plan_settlement_requests(warehouse.spark, period, limit, days_per_request),
        service,
        landing_dir,
    )
    report.raise_failures()
    records = parse_feed_records(report.parts, SETTLEMENT)
    if not records.isEmpty():
        warehouse.history_table(SETTLEMENT).replace(records)
    return warehouse.history(SETTLEMENT)
