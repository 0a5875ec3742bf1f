"""Plan feed requests and send them to the marketplace API from the executors."""

from __future__ import annotations

import json
import re
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Collection, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from shelfcast.feeds import (
    BACKFILL_JOB,
    DAILY_JOB,
    FEEDS,
    ORDERS,
    RESPONSE_SCHEMA,
    SALES,
    SETTLEMENT,
)
from shelfcast.period import HISTORY_START, Period
from shelfcast.runtime import ship_modules_with_tasks, get_parallelism

# Called as service(feed, date_from, flag, attempt=n, **options); returns the response body, or None.
Service = Callable[..., str | None]

# These feeds return an empty body while the service is still preparing the data. They take a mode flag.
SLOW_FEEDS = (SALES.name, ORDERS.name)
MAX_RETRIES = 10
MODE_FLAGS = {DAILY_JOB: 1, BACKFILL_JOB: 0}

# Records per page of the settlement report. Each page starts after the last record ID received.
PAGE_LIMIT = 100_000
_CURSOR_FIELD = "rrd_id"

# A full page exceeds 100 MB and Spark reads thousands of rows per batch, so split pages into parts of about this length.
PART_CHARS = 16 << 10
_OPENING, _COMMA, _CLOSING = (
    re.compile(rf"[ \t\n\r]*{re.escape(delimiter)}[ \t\n\r]*") for delimiter in "[,]"
)

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "attempt": "int32",
        "fetched_at": "timestamp[us]",
        "body": "string",
        "error": "string",
        "part": "int32",
    }
)
# Response bodies can be megabytes long, so a task flushes its buffer once it reaches this many characters.
_CHARS_PER_BATCH = 4 << 20


def plan_requests(
    spark: SparkSession,
    job: str,
    run_date: date,
    start_date: date = HISTORY_START,
    *,
    ranged: Collection[str] = (),
    days: int = 7,
    page_limit: int | None = None,
) -> DataFrame:
    """Build requests for all feeds up to ``run_date``, from the previous day (daily job) or ``start_date`` (backfill).

    Feeds in ``ranged`` accept an end date and are split into one request per ``days`` days. Other feeds get a single
    request. If ``page_limit`` is set, settlement requests use cursor pagination to fetch every page.
    """
    period = Period(
        run_date - timedelta(days=1) if job == DAILY_JOB else start_date, run_date
    )
    feed_periods = [
        (feed.name, chunk)
        for feed in FEEDS
        for chunk in (period.cut(days) if feed.name in ranged else [period])
    ]
    return _build_requests(spark, job, feed_periods, page_limit)


def plan_settlement_requests(
    spark: SparkSession, period: Period, page_limit: int, days: int
) -> DataFrame:
    """Build paginated settlement report requests for ``period``, one per ``days`` days."""
    return _build_requests(
        spark,
        BACKFILL_JOB,
        [(SETTLEMENT.name, chunk) for chunk in period.cut(days)],
        page_limit,
    )


def fetch_responses(
    requests: DataFrame,
    service: Service,
    wait_seconds: float = 1.0,
    retries: int = MAX_RETRIES,
) -> DataFrame:
    """Execute each request and add its final response: ``attempt``, ``fetched_at`` (UTC), ``body`` and ``error``.

    Sales and orders are retried up to ``retries`` times while the body is empty; other feeds are called once. A call
    that raises produces a null body and does not fail the job. Besides ``feed``, ``date_from`` and ``flag``, a request
    may specify a lower ``max_calls``, a struct of service ``options`` and a ``page_limit``.

    With a ``page_limit``, the service also receives a ``cursor`` and a ``limit``, and the request produces one row per
    page, up to the first empty or invalid page. A large page is split into several rows, numbered by ``part`` from 0,
    each containing a JSON array of consecutive records.

    Calls within a partition are sequential, so the partitioning of ``requests`` acts as the rate limit.
    """
    ship_modules_with_tasks(__name__)
    feed_limit_expr = f"if(feed IN {SLOW_FEEDS}, {retries + 1}, 1)"
    max_calls_expr = (
        f"least(max_calls, {feed_limit_expr})"
        if "max_calls" in requests.columns
        else feed_limit_expr
    )
    passthrough_schema = requests.drop("options", "max_calls", "page_limit").schema
    response_schema = StructType.fromDDL(
        "attempt int, fetched_at timestamp_ntz, body string, error string, part int"
    )
    return requests.withColumn("max_calls", expr(max_calls_expr)).mapInArrow(
        partial(
            _fetch_response_batches,
            kept=passthrough_schema.names,
            service=service,
            wait_seconds=wait_seconds,
        ),
        StructType([*passthrough_schema, *response_schema]),
    )


def land_responses(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder, generating ``response_id`` if the column is missing."""
    if "response_id" not in responses.columns:
        responses = responses.withColumn(
            "response_id", xxhash64("request_id", "attempt", "fetched_at", "part")
        )
    responses.select(*StructType.fromDDL(RESPONSE_SCHEMA).names, "error").write.mode(
        "append"
    ).parquet(folder)


@dataclass(frozen=True)
class UrlService:
    """A service client with one URL template per feed.

    Templates may use ``{date_from}``, ``{date_to}``, ``{flag}``, ``{cursor}`` and ``{limit}``.
    """

    urls: Mapping[str, str] = field(repr=False)
    timeout_seconds: float = 120

    def feeds_taking(self, placeholder: str) -> list[str]:
        return [feed for feed, url in self.urls.items() if f"{{{placeholder}}}" in url]

    def __call__(
        self, feed: str, date_from: date, flag: int | None, **options: object
    ) -> str:
        params = {"date_from": date_from, "flag": flag, **options}
        url = self.urls[feed].format(
            **{name: urllib.parse.quote(str(value)) for name, value in params.items()}
        )
        with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
            return response.read().decode()


def _build_requests(
    spark: SparkSession,
    job: str,
    feed_periods: Sequence[tuple[str, Period]],
    page_limit: int | None,
) -> DataFrame:
    if page_limit is not None and page_limit < 1:
        raise ValueError(f"A page must hold at least 1 line, not {page_limit}")
    rows = [
        {"feed": feed, "date_from": period.first, "date_to": period.last}
        for feed, period in feed_periods
    ]
    requests = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(
        min(len(feed_periods), get_parallelism(spark))
    )
    return requests.selectExpr(
        f"xxhash64(feed, '{job}', date_from, date_to) AS request_id",
        "feed",
        f"'{job}' AS job",
        "date_from",
        f"if(feed IN {SLOW_FEEDS}, {MODE_FLAGS[job]}, NULL) AS flag",
        f"bigint(if(feed = '{SETTLEMENT.name}', {page_limit or 'NULL'}, NULL)) AS page_limit",
        "struct(date_to) AS options",
    )


def _fetch_response_batches(
    batches: Iterator[pa.RecordBatch],
    kept: list[str],
    service: Service,
    wait_seconds: float,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffered_rows, buffered_chars = [], 0
        for row_index in range(batch.num_rows):
            for response in _fetch_response_rows(
                batch.slice(row_index, 1).to_pylist()[0], service, wait_seconds
            ):
                buffered_rows.append((row_index, *response))
                buffered_chars += len(response[2] or "")
                if buffered_chars >= _CHARS_PER_BATCH:
                    yield _build_response_batch(batch.select(kept), buffered_rows)
                    buffered_rows, buffered_chars = [], 0
        if buffered_rows:
            yield _build_response_batch(batch.select(kept), buffered_rows)


def _build_response_batch(
    requests: pa.RecordBatch, response_rows: list[tuple]
) -> pa.RecordBatch:
    request_indices, *columns = zip(*response_rows)
    response_batch = requests.take(list(request_indices))
    for arrow_field, values in zip(_RESPONSE_ARROW_SCHEMA, columns):
        response_batch = response_batch.append_column(
            arrow_field, pa.array(values, arrow_field.type)
        )
    return response_batch


def _fetch_response_rows(
    request: dict, service: Service, wait_seconds: float
) -> Iterator[tuple]:
    """Yield the request's final response or, for a paginated request, the parts of each page."""
    if not request.get("page_limit"):
        yield *_fetch_with_retries(request, service, wait_seconds), 0
        return
    cursor = 0
    while cursor is not None:
        cursor = yield from _fetch_page(request, service, wait_seconds, cursor)


def _fetch_page(
    request: dict, service: Service, wait_seconds: float, cursor: int
) -> Generator[tuple, None, int | None]:
    """Yield the parts of the page after ``cursor`` and return the next cursor.

    An invalid page is split at fixed character offsets rather than at record boundaries.
    """
    paged_service = partial(service, cursor=cursor, limit=request["page_limit"])
    attempt, fetched_at, body, error = _fetch_with_retries(
        request, paged_service, wait_seconds
    )
    try:
        cursor, spans = _split_page(body or "[]", cursor)
        parts = (f"[{body[start:end]}]" for start, end in spans)
    except (ArithmeticError, AttributeError, LookupError, TypeError, ValueError) as exc:
        cursor, error = (
            None,
            f"The page after line {cursor} leads to no next one: {exc!r}",
        )
        parts = (
            body[start : start + PART_CHARS]
            for start in range(0, len(body), PART_CHARS)
        )
    for part_index, part in enumerate(
        parts if len(body or "") > PART_CHARS else [body]
    ):
        yield attempt, fetched_at, part, error, part_index
    return cursor


def _split_page(body: str, cursor: int) -> tuple[int | None, list[list[int]]]:
    """Return the page's maximum record ID (None if the page is empty) and the start and end offsets of each part."""
    record_ids, spans = [], []
    for record, start, end in _iter_json_array(body):
        record_ids.append(
            int(
                Decimal(
                    {name.lower(): value for name, value in record.items()}[
                        _CURSOR_FIELD
                    ]
                )
            )
        )
        if spans and end - spans[-1][0] <= PART_CHARS:
            spans[-1][1] = end
        else:
            spans.append([start, end])
    if record_ids and max(record_ids) <= cursor:
        raise ValueError("the line numbers do not rise")
    return max(record_ids, default=None), spans


def _iter_json_array(body: str) -> Iterator[tuple[dict, int, int]]:
    """Yield each element of a JSON array with its start and end offsets.

    Elements are decoded one at a time because the fully decoded array uses many times the memory of its text.
    """
    decode = json.JSONDecoder(parse_float=str).raw_decode
    if not (delimiter_match := _OPENING.match(body)):
        raise ValueError("the page is no JSON array")
    end = delimiter_match.end()
    while not _CLOSING.fullmatch(body, end):
        if not delimiter_match:
            raise ValueError(
                f"the array neither goes on nor ends the page at character {end}"
            )
        record, end = decode(body, delimiter_match.end())
        yield record, delimiter_match.end(), end
        delimiter_match = _COMMA.match(body, end)


def _fetch_with_retries(request: dict, service: Service, wait_seconds: float) -> tuple:
    send_request = partial(
        service,
        request["feed"],
        request["date_from"],
        request["flag"],
        **request.get("options") or {},
    )
    attempt = 1
    while True:
        try:
            body, error = send_request(attempt=attempt), None
        except Exception as exc:
            body, error = None, f"{type(exc).__name__}: {exc}"
        if body or attempt >= request["max_calls"]:
            return attempt, datetime.now(UTC).replace(tzinfo=None), body, error
        time.sleep(wait_seconds)
        attempt += 1
