"""Validate raw API responses and parse them into typed records.

Each response is parsed and validated within its own row, in the JVM. Parsing costs far more than shuffling the body,
and landing files vary widely in size, so responses are always repartitioned first to avoid skew.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from shelfcast.feeds import FEEDS, Feed
from shelfcast.functions import json_text
from shelfcast.functions.columns import (
    compute_once,
    let,
    aliased_columns,
    string_array_literal,
)
from shelfcast.period import Period
from shelfcast.runtime import repartition_for_parallelism

IS_REJECTED = "status NOT IN ('ok', 'empty')"
NEEDS_RETRY = "result IN ('failed', 'rejected')"
BOOKING_DAY = (
    "try_cast(regexp_extract(rr_dt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}', 0) AS date)"
)

# String columns accept any value, so they need no type check.
_CHECKED_TYPES = sorted(
    {sql_type for feed in FEEDS for sql_type in feed.types.values()} - {"string"}
)


def with_validation_status(responses: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``n_records`` and the ``records`` column that ``parse_feed_records`` reads.

    The status is the first that applies: ``unknown_feed``; ``empty``; ``malformed``, if the body is not a single
    complete JSON array of objects; ``missing_field``, if a column is absent from every record; ``bad_value``, if a
    value is invalid for its column type; otherwise ``ok``. Field names are matched case-insensitively, and the last
    occurrence of a duplicate field is used.
    """
    intermediate_columns = {
        "_columns": _case_by_feed_sql(lambda feed: string_array_literal(feed.columns)),
        "_text": f"if(_columns IS NULL, NULL, {json_text.quote_fractional_numbers('body')})",
        "_objects": json_text.parse_object_array("_text"),
        "_places": _field_positions_sql("_objects"),
        "_records": """
            zip_with(_objects, _places, (object, places) ->
                transform(places, place -> if(place = 0, NULL, element_at(map_values(object), -place))))
        """,
        "_missing": f"""
            filter({_case_by_feed_sql(lambda feed: string_array_literal([] if feed.statement else feed.columns))},
                (name, i) -> forall(_places, places -> places[i] = 0))
        """,
        "_misfits": f"concat({', '.join(map(_type_mismatch_columns_sql, _CHECKED_TYPES))})",
        "_status": """
            CASE WHEN _columns IS NULL THEN 'unknown_feed'
                 WHEN body IS NULL OR body = '' OR array_size(_objects) = 0 THEN 'empty'
                 WHEN _objects IS NULL THEN 'malformed'
                 WHEN size(_missing) > 0 THEN 'missing_field'
                 WHEN size(_misfits) > 0 THEN 'bad_value'
                 ELSE 'ok' END
        """,
    }
    validated = repartition_for_parallelism(responses)
    for name, sql in intermediate_columns.items():
        validated = validated.selectExpr("*", f"{sql} AS {name}")
    return compute_once(
        validated,
        status="_status",
        reason="""
            CASE _status
                WHEN 'unknown_feed' THEN 'no such feed'
                WHEN 'malformed' THEN 'not one complete JSON array of objects'
                WHEN 'missing_field' THEN concat('no record has ', array_join(_missing, ', '))
                WHEN 'bad_value' THEN concat('a value does not fit ', array_join(_misfits, ', ')) END
        """,
        n_records="bigint(if(_status = 'empty', 0, array_size(_objects)))",
        records="if(_status = 'ok', _records, NULL)",
    ).drop(*intermediate_columns)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their body, status and reason."""
    return validated.filter(IS_REJECTED).drop("records")


def with_fetch_result(responses: DataFrame) -> DataFrame:
    """Validate each request's final response and add ``result`` and ``reason``.

    The result is 'failed' if there is an ``error`` or no body, 'delivered' if the body is valid, 'quiet' if it contains
    no records, and 'rejected' otherwise.
    """
    result = """
        CASE WHEN body IS NULL OR error IS NOT NULL THEN 'failed' WHEN status = 'ok' THEN 'delivered'
             WHEN status = 'empty' THEN 'quiet' ELSE 'rejected' END
    """
    reason = "nvl(error, if(body IS NULL, 'the call ended without an answer', reason))"
    return with_validation_status(responses).withColumns(
        {"result": F.expr(result), "reason": F.expr(reason)}
    )


def combine_response_parts(parts: DataFrame) -> DataFrame:
    """Combine response parts from ``with_fetch_result`` into one row per response.

    Record counts are summed. Other columns come from the first failed or rejected part, if any, or else the first part.
    """
    response_keys = ["request_id", "attempt", "fetched_at"]
    result_struct = struct(
        *parts.drop(*response_keys, "part", "records", "n_records").columns
    )
    overall_result = min_by(
        result_struct, F.expr(f"struct(NOT ({NEEDS_RETRY}), part)")
    ).alias("_verdict")
    responses = parts.groupBy(*response_keys).agg(
        overall_result, *aliased_columns(n_records="sum(n_records)")
    )
    return responses.select(*response_keys, "_verdict.*", "n_records")


def build_outage_report(results: DataFrame) -> DataFrame:
    """Aggregate ``with_fetch_result`` output by job, feed and start date to distinguish outages from days with no data.

    The ``verdict`` is 'outage' if every request needs a retry, 'partial' if some do, 'quiet' if none returned
    records, and 'complete' otherwise.
    """
    verdict = f"""
        CASE WHEN bool_and({NEEDS_RETRY}) THEN 'outage' WHEN bool_or({NEEDS_RETRY}) THEN 'partial'
             WHEN bool_and(result = 'quiet') THEN 'quiet' ELSE 'complete' END
    """
    return results.groupBy("job", "feed", "date_from").agg(
        *aliased_columns(requests="count(*)", calls="sum(attempt)"),
        *aliased_columns(
            {
                f"n_{name}": f"count_if(result = '{name}')"
                for name in ("delivered", "quiet", "failed", "rejected")
            }
        ),
        *aliased_columns(
            records="sum(if(result = 'delivered', n_records, 0))", verdict=verdict
        ),
    )


def parse_feed_records(
    validated: DataFrame, feed: Feed, *metadata_columns: str
) -> DataFrame:
    """Explode the feed's valid responses into one typed row per record, keeping duplicates.

    ``metadata_columns`` precede the feed's columns and may include any response column or the 1-based ``record_no``.
    """
    records = validated.filter(col("feed") == feed.name).selectExpr(
        "*", "posexplode(records) AS (_at, _texts)"
    )
    typed_columns = [
        f"{json_text.cast_to_type(f'_texts[{position}]', sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(feed.types.items())
    ]
    return records.selectExpr("*", "_at + 1 AS record_no").selectExpr(
        *metadata_columns, *typed_columns
    )


def filter_by_booking_period(settlement: DataFrame, period: Period) -> DataFrame:
    """Return the settlement lines whose ``rr_dt`` starts with a valid date within ``period``."""
    return settlement.filter(period.contains(BOOKING_DAY))


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Report each feed's raw field names and JSON types, with counts and first and last seen timestamps."""
    fields = json_text.extract_field_types(json_text.parse_object_array("_text"))
    prefixed = repartition_for_parallelism(responses).selectExpr(
        "*", f"{json_text.prefix_strings('body')} AS _text"
    )
    # Emit each field once per record and once per response, so only the aggregated counts are shuffled.
    field_lists = compute_once(prefixed, _fields=fields).selectExpr(
        "feed",
        "fetched_at",
        "stack(2, true, _fields, false, array_distinct(_fields)) AS (per_record, listing)",
    )
    field_stats = (
        field_lists.selectExpr(
            "feed", "fetched_at", "per_record", "explode(listing) AS field"
        )
        .groupBy("feed", "field")
        .agg(
            *aliased_columns(
                n_records="count_if(per_record)",
                n_responses="count_if(NOT per_record)",
                first_seen="min(fetched_at)",
                last_seen="max(fetched_at)",
            )
        )
    )
    json_type, field_name = (f"split(field, ' ', 2)[{part}]" for part in range(2))
    expected_columns = _case_by_feed_sql(
        lambda feed: string_array_literal(feed.columns)
    )
    return field_stats.selectExpr(
        "feed",
        f"{field_name} AS field_name",
        f"{json_type} AS json_type",
        "* EXCEPT (feed, field)",
        f"coalesce(array_contains({expected_columns}, {_ascii_lower_sql(field_name)}), false) AS known",
    )


def _field_positions_sql(objects: str) -> str:
    """Build SQL for the last position of each feed column in each object, counted from the end, or 0 if absent.

    Most objects have the same keys as the first, so its positions are computed once and reused.
    """

    def positions_sql(keys: str) -> str:
        reversed_keys = (
            f"reverse(transform({keys}, name -> {_ascii_lower_sql('name')}))"
        )
        return let(
            "sent",
            reversed_keys,
            "transform(_columns, name -> int(array_position(sent, name)))",
        )

    first_keys = f"map_keys(get({objects}, 0))"
    object_keys = "map_keys(object)"
    return let(
        "usual",
        positions_sql(first_keys),
        f"transform({objects}, object -> if({object_keys} = {first_keys}, usual, {positions_sql(object_keys)}))",
    )


def _ascii_lower_sql(expr: str) -> str:
    """Build SQL that lowercases ASCII letters only.

    Expected column names are ASCII, and ``lower`` takes seconds to load its Unicode tables in every JVM.
    """
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _type_mismatch_columns_sql(sql_type: str) -> str:
    """Build SQL that lists the feed's ``sql_type`` columns that have an invalid value in any record."""

    def positions_sql(feed: Feed) -> str:
        positions = (
            str(position)
            for position, column_type in enumerate(feed.types.values())
            if column_type == sql_type
        )
        return f"array({', '.join(positions)})"

    is_invalid = f"record[i] IS NOT NULL AND NOT {json_text.is_valid_for_type('record[i]', sql_type)}"
    return f"transform(filter({_case_by_feed_sql(positions_sql)}, i -> exists(_records, record -> {is_invalid})), i -> _columns[i])"


def _case_by_feed_sql(build_literal: Callable[[Feed], str]) -> str:
    return (
        "CASE feed "
        + " ".join(f"WHEN '{feed.name}' THEN {build_literal(feed)}" for feed in FEEDS)
        + " END"
    )
