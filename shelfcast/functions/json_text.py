"""SQL expression builders for strict JSON parsing and for validating and casting the parsed values."""

from __future__ import annotations

from shelfcast.functions.columns import let, text_literal

_NUMBER = r"^-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?\z"
_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z?\z"
# Matches the end of a field name followed by an unquoted number that is not a plain integer.
_INEXACT_NUMBER = (
    r'"(?<=\w")(\s*:\s*)(-?(?:0|[1-9]\d*+)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+)|-0\b)'
)
_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_object_array(body: str) -> str:
    """Return SQL that parses ``body`` into string maps, or null unless it is one complete JSON array of objects.

    The maps preserve duplicate keys in order. Spark ignores trailing content after a JSON value, so a sentinel
    object holding the body's hash is appended and must be parsed immediately after the body.
    """
    sentinel = f"string(xxhash64({body}))"
    document = f"""concat('[', {body}, ',[{{"end":"', {sentinel}, '"}}]]')"""
    is_complete = f"size(parts) = 2 AND get(parts[1], 0)['end'] = {sentinel}"
    return let(
        "parts",
        f"from_json({document}, 'array<array<map<string,string>>>', {_STRICT_JSON_OPTIONS})",
        f"if({is_complete} AND forall(parts[0], object -> object IS NOT NULL), parts[0], NULL)",
    )


def quote_fractional_numbers(body: str) -> str:
    """Return SQL that quotes fractional and exponent numbers, so Spark keeps their text instead of parsing doubles."""
    return f"""regexp_replace({body}, {text_literal(_INEXACT_NUMBER)}, '"$1"$2"')"""


def prefix_strings(body: str) -> str:
    """Return SQL that prefixes every key and string with ``s``, so a value's first character identifies its type."""
    return f"""regexp_replace({body}, {text_literal(_STRING)}, '"s$1')"""


def extract_field_types(prefixed_objects: str) -> str:
    """Return SQL that lists ``<JSON type> <name>`` for each object's fields, keeping the last of any duplicate key."""
    json_type = """
        CASE coalesce(left(text, 1), 'n')
            WHEN 's' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END
    """
    keys = "map_keys(object)"
    fields = f"zip_with({keys}, map_values(object), (name, text) -> concat({json_type}, ' ', substr(name, 2)))"
    is_last = f"NOT array_contains(slice({keys}, i + 2, size(object)), {keys}[i])"
    return f"""
        flatten(transform({prefixed_objects}, object ->
            if(size(array_distinct({keys})) = size(object), {fields}, filter({fields}, (field, i) -> {is_last}))))
    """


def is_valid_for_type(text: str, sql_type: str) -> str:
    """Return SQL that validates non-null ``text`` against ``sql_type``. Stricter than a cast, which accepts 'yes'."""
    is_number = f"{text} RLIKE {text_literal(_NUMBER)}"
    in_range = f"{cast_to_type(text, sql_type)} IS NOT NULL"
    match sql_type.partition("(")[0]:
        case "boolean":
            return f"({text} IN ('true', 'false'))"
        case "int" | "bigint":
            is_plain_integer = f"string(try_cast({text} AS {sql_type})) <=> {text}"
            return f"({is_plain_integer} OR {is_number} AND {in_range} AND {_is_integer(text)})"
        case "decimal":
            return f"({is_number} AND {in_range})"
        case "double":
            return f"({is_number} AND abs({cast_to_type(text, sql_type)}) < double('Infinity'))"
        case "timestamp_ntz":
            return f"({text} RLIKE {text_literal(_TIMESTAMP)} AND {in_range})"
    raise ValueError(f"A feed cannot have a column of type {sql_type}")


def cast_to_type(text: str, sql_type: str) -> str:
    """Return SQL that casts valid ``text`` to ``sql_type``. Decimals round half up; a timestamp's Z is ignored."""
    direct_cast = f"try_cast({text} AS {sql_type})"
    if sql_type in ("int", "bigint"):
        return f"coalesce({direct_cast}, try_cast({_cast_to_decimal(text, 'decimal(38,0)')} AS {sql_type}))"
    return (
        _cast_to_decimal(text, sql_type)
        if sql_type.startswith("decimal")
        else direct_cast
    )


def _cast_to_decimal(text: str, sql_type: str) -> str:
    """Return a decimal cast that handles double overflow and underflow first, to avoid expanding huge exponents."""
    bounded_text = f"""
        CASE WHEN NOT (contains({text}, 'e') OR contains({text}, 'E')) THEN {text}
             WHEN try_cast({text} AS double) = 0 THEN '0'
             WHEN abs(try_cast({text} AS double)) < double('Infinity') THEN {text} END
    """
    return f"try_cast({bounded_text} AS {sql_type})"


def _is_integer(number: str) -> str:
    """Return SQL that checks whether the fractional part of ``number`` is zero after applying its exponent."""
    integer, fraction, exponent = (
        f"regexp_extract({number}, {text_literal(_NUMBER)}, {group})"
        for group in (1, 2, 3)
    )
    point_position = f"length({integer}) + nvl(try_cast({exponent} AS double), 0)"
    return f"length(trim(TRAILING '0' FROM {integer} || {fraction})) <= greatest({point_position}, 0)"
