"""Strict parsing of JSON payloads and string values. Spark's built-in casts are far more permissive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The string format that producers must use for each SQL type.
VALUE_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
    "boolean": r"true|false",
    "date": _DATE,
    "timestamp_ntz": _DATE
    + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
}

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*+[,}\]])"
_NEXT_JSON_NUMBER = rf'\G((?:{_JSON_STRING}|[^":,\[]++|[:,\[](?!\s*+{_JSON_NUMBER}))*+[:,\[]\s*+)({_JSON_NUMBER})'


def parse_json_members(payload: Column) -> Column:
    """Parse a JSON object into a string map, keeping duplicate keys. Return null for any other input.

    Spark ignores trailing content after the first JSON value. To detect it, the payload is wrapped in an
    array with a sentinel that it cannot forge, which must be parsed as the second and last element.
    """
    sentinel = F.md5(payload)
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))

    def unwrap_payload(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)["seal"] == sentinel),
            F.get(values, 0),
        )

    parsed_once = F.array(
        F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON)
    )
    return F.when(
        payload.rlike(r"\A\s*\{"), F.transform(parsed_once, unwrap_payload)[0]
    )


def extract_raw_values(payload: Column, members: Column) -> Column:
    """Return the values of a `parse_json_members` map, preserving the original formatting of numbers.

    The parser renders 12345678.90 as 1.23456789E7. To avoid this, payloads containing numbers are reparsed with
    each number quoted and prefixed by a marker that the payload cannot forge. Both are stripped afterwards.
    """
    marker = F.concat(F.lit("#"), F.md5(payload))
    marked_payload = F.regexp_replace(
        payload, F.lit(_NEXT_JSON_NUMBER), F.format_string('$1"%s$2"', marker)
    )
    number_pattern = F.format_string('"?%s([^"]*)"?', marker)
    marked_values = F.map_values(F.from_json(marked_payload, "map<string,string>"))
    raw_values = F.transform(
        marked_values,
        lambda value: F.regexp_replace(value, number_pattern, F.lit("$1")),
    )
    return F.when(
        members.isNotNull() & payload.rlike(_NEXT_JSON_NUMBER), raw_values
    ).otherwise(F.map_values(members))


def parse_typed_value(
    raw_value: Column, sql_type: str, max_length: int | None = None
) -> Column:
    """Parse `raw_value` as `sql_type`. Return null if it is malformed, overflows the type or is too long."""
    if sql_type == "string":
        return (
            raw_value
            if max_length is None
            else F.when(F.length(raw_value) <= max_length, raw_value)
        )
    pattern = VALUE_PATTERNS[sql_type.partition("(")[0]]
    return F.when(raw_value.rlike(rf"\A(?:{pattern})\z"), raw_value.try_cast(sql_type))
