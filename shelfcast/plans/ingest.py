"""Ingest landed responses into the history tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfcast.feeds import BACKFILL_JOB, DAILY_JOB, FEEDS, Feed
from shelfcast.functions.columns import aliased_columns, text_literal
from shelfcast.functions.frames import union_all
from shelfcast.functions.measures import money_total
from shelfcast.operators.history import (
    find_duplicate_candidates,
    merge_distinct,
    split_for_merge,
    find_new_rows,
)
from shelfcast.operators.responses import (
    IS_REJECTED,
    with_validation_status,
    parse_feed_records,
    rejected,
)
from shelfcast.runtime import try_run_concurrently, cached, raise_failures, stage
from shelfcast.sources.stored import LoadId, build_batch_day_filter, build_month_filter
from shelfcast.sources.warehouse import LINEAGE_COLUMNS, Warehouse

log = logging.getLogger(__name__)

# Metadata key for the version written by the last merge. Files up to and including that version are deduplicated.
_MERGED_AT = "merged_at"


class FeedCounts(NamedTuple):
    """Counts of a feed's valid responses, rejected responses, and records in the valid responses."""

    used: int = 0
    rejected: int = 0
    records: int = 0


@dataclass(frozen=True)
class LoadReport:
    """Counts, actions and failures of a load, keyed by feed name."""

    tallies: dict[str, FeedCounts]
    actions: dict[str, str]
    failures: dict[str, BaseException]

    def __str__(self) -> str:
        return "\n".join(
            f"{feed}: {self.actions[feed]}; {n_records} records from {n_valid} responses, {n_rejected} responses rejected"
            for feed, (n_valid, n_rejected, n_records) in self.tallies.items()
        )

    def raise_failures(self) -> None:
        raise_failures(self.failures)


def validate(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Validate responses, quarantine the rejected ones with their bodies, and return all validation results."""
    validated = stage(_validate_and_prune_bodies(responses).drop("records"))
    warehouse.rejected_responses.upsert(rejected(validated))
    return validated.drop("body")


def backfill(
    warehouse: Warehouse, responses: DataFrame, load: LoadId | None = None
) -> LoadReport:
    """Load a full re-fetch: merge each event feed into its history table and overwrite the settlement table.

    Reruns are idempotent. A rerun with the same ``load`` skips feeds that are already committed.
    """

    def write_batch(feed: Feed, batch: DataFrame) -> str:
        if feed.statement:
            warehouse.history_table(feed).replace(batch, load)
            return "replaced"
        merge(warehouse, feed, batch, load)
        return "merged"

    return load_feeds(
        warehouse, responses.filter(col("job") == BACKFILL_JOB), write_batch
    )


def merge(
    warehouse: Warehouse, feed: Feed, batch: DataFrame, load: LoadId | None = None
) -> None:
    """Merge ``batch`` into a history table and deduplicate the result. Streamed rows keep their lineage columns.

    Only month partitions written since the last merge can contain duplicates, so only those are rewritten. Other
    partitions have new rows appended; the full-row comparison is limited to existing rows on the batch's days whose
    hash matches a batch row. The first merge copies the seed data and shuffles only rows with matching hashes.
    """
    table = warehouse.history_table(feed, tagged=True)
    version = table.version()
    metadata = {_MERGED_AT: version.number + 1}
    if not version.number:
        unique_rows, duplicate_candidates = split_for_merge(
            warehouse.seed_history(feed), batch
        )
        rows = unique_rows.unionByName(
            table.gathered(merge_distinct(duplicate_candidates, batch))
        )
        warehouse.history_table(feed).replace(rows, load, metadata, gather=False)
    elif not version.holds(load):
        changed_months = table.months_written_after(version.notes.get(_MERGED_AT, 0))
        changed_filter = build_month_filter(feed.event_time, changed_months)
        duplicate_candidates = find_duplicate_candidates(
            batch,
            table.read(
                f"NOT {changed_filter} AND {build_batch_day_filter(batch, feed.times)}"
            ),
        )
        rows = find_new_rows(
            union_all([table.read(changed_filter), batch]),
            duplicate_candidates,
            list(LINEAGE_COLUMNS),
        )
        table.append(rows, load, metadata, restating=changed_months)


def append_daily(
    warehouse: Warehouse,
    responses: DataFrame,
    load: LoadId | None = None,
    *,
    tagged: bool = False,
) -> LoadReport:
    """Append the daily fetches to the history tables without deduplicating.

    A rerun appends the rows again unless it is given the same ``load``.
    """

    def write_batch(feed: Feed, batch: DataFrame) -> str:
        warehouse.import_history(feed)
        warehouse.history_table(feed, tagged=tagged).append(batch, load)
        return "appended"

    daily_responses = responses.filter(col("job") == DAILY_JOB)
    return load_feeds(
        warehouse,
        daily_responses,
        write_batch,
        tags=list(LINEAGE_COLUMNS) if tagged else [],
        if_empty="skipped",
    )


def load_feeds(
    warehouse: Warehouse,
    responses: DataFrame,
    write_batch: Callable[[Feed, DataFrame], str],
    *,
    tags: Sequence[str] = (),
    if_empty: str = "unchanged",
) -> LoadReport:
    """Parse ``responses`` once, quarantine the rejected ones, and pass each feed's records to ``write_batch``.

    Feeds are written concurrently, and ``write_batch`` returns the action it took. A feed without records is skipped
    and reported as ``if_empty``. A feed that fails is reported as 'failed' and does not stop the others.
    """
    with cached(_validate_and_prune_bodies(responses)) as validated:
        observed_counts = _count_by_feed(validated)
        feed_counts = {
            feed.name: observed_counts.get(feed.name, FeedCounts()) for feed in FEEDS
        }
        actions = {
            name: "failed" if counts.records else if_empty
            for name, counts in feed_counts.items()
        }

        def write_feed(feed: Feed) -> None:
            actions[feed.name] = write_batch(
                feed, parse_feed_records(validated, feed, *tags)
            )

        jobs = {
            feed.name: partial(write_feed, feed)
            for feed in FEEDS
            if feed_counts[feed.name].records
        }
        if n_rejected := sum(counts.rejected for counts in observed_counts.values()):
            table = warehouse.rejected_responses
            log.warning(
                "%d responses were rejected; %s has them with their reasons",
                n_rejected,
                table.path,
            )
            jobs["rejected responses"] = partial(table.upsert, rejected(validated))
        return LoadReport(
            feed_counts, actions, try_run_concurrently(warehouse.spark, jobs)
        )


def run_audited_load(warehouse: Warehouse, job: Callable[[], LoadReport]) -> DataFrame:
    """Run a load and return one audit row per feed, with control totals computed from the stored tables.

    Totals are omitted for a failed feed because its table may have caused the failure.
    """
    histories_before = {feed: warehouse.history(feed) for feed in FEEDS}
    report = job()

    def build_audit_row(feed: Feed) -> DataFrame:
        counts = report.tallies[feed.name]
        audit_columns = aliased_columns(
            feed=text_literal(feed.name),
            action=text_literal(report.actions[feed.name]),
            responses_used=f"{counts.used}L",
            rejected=f"{counts.rejected}L",
            batch_rows=f"{counts.records}L",
        )
        if feed.name in report.failures:
            return warehouse.spark.range(1).select(*audit_columns)
        before = histories_before[feed].selectExpr("1 AS before")
        after = warehouse.history(feed).selectExpr(
            "1 AS after", f"{feed.amount} AS amount"
        )
        totals = aliased_columns(
            rows_before="count(before)",
            rows_after="count(after)",
            amount_after=money_total("amount"),
        )
        return union_all([before, after]).select(*audit_columns, *totals)

    return union_all(map(build_audit_row, FEEDS))


def _count_by_feed(validated: DataFrame) -> dict[str | None, FeedCounts]:
    """Return counts for each known feed that has responses. Unknown feeds are grouped under None."""
    by_feed = validated.groupBy(
        *aliased_columns(feed="if(status = 'unknown_feed', NULL, feed)")
    ).agg(
        *aliased_columns(
            used="count_if(status = 'ok')",
            rejected=f"count_if({IS_REJECTED})",
            records="sum(if(status = 'ok', n_records, 0))",
        )
    )
    return {feed: FeedCounts(*counts) for feed, *counts in by_feed.collect()}


def _validate_and_prune_bodies(responses: DataFrame) -> DataFrame:
    """Validate responses and set ``body`` to null unless the response was rejected."""
    return with_validation_status(responses).withColumn(
        "body", expr(f"if({IS_REJECTED}, body, NULL)")
    )
