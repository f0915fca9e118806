"""Parsers for raw text. Each returns null for malformed input and never fails a job.

Spark's casts are too lenient for feed validation: they accept `2024` as a date and `12:30` as a
timestamp on the current day. The text is therefore matched against its format before it is cast.
"""

from __future__ import annotations

from claimlake.functions import MONEY_TYPE
from claimlake.functions.clock import utc_midnight

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TO_MINUTE = _DATE + r"[T ]\d\d:\d\d"
_TO_SECOND = _TO_MINUTE + r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches a regular expression."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def _matches_padded(text: str, pattern: str) -> str:
    return matches(text, f" *{pattern} *")


def parse_date(text: str) -> str:
    """Parse a `yyyy-MM-dd` date."""
    return f"CASE WHEN {_matches_padded(text, _DATE)} THEN try_cast({text} AS date) END"


def parse_timestamp(text: str) -> str:
    """Parse an ISO timestamp, assuming UTC if it has no offset. A date-only value maps to midnight."""
    with_seconds = f"left(trim({text}), 16) || ':00' || coalesce(nullif(substr(trim({text}), 17), ''), 'Z')"
    return f"""CASE
        WHEN {_matches_padded(text, _TO_SECOND)} THEN try_cast(trim({text}) || 'Z' AS timestamp)
        WHEN {_matches_padded(text, _TO_SECOND + _OFFSET)} THEN try_cast({text} AS timestamp)
        WHEN {_matches_padded(text, _TO_MINUTE + _OFFSET + "?")} THEN try_cast({with_seconds} AS timestamp)
        ELSE {utc_midnight(parse_date(text))}
    END"""


def parse_money(text: str) -> str:
    """Parse a decimal number, rounding half away from zero to cents."""
    # Check the magnitude as a double first: the decimal cast is slow or fails on extreme exponents.
    magnitude = f"abs(try_cast({text} AS double))"
    value = f"CASE WHEN {magnitude} < 1e-3 THEN 0 WHEN {magnitude} < 1e17 THEN try_cast({text} AS {MONEY_TYPE}) END"
    return f"CASE WHEN {_matches_padded(text, _NUMBER)} THEN {value} END"


def _is_single_json_value(text: str) -> str:
    return f"json_array_length('[' || {text} || ',0]') = 2"


def parse_json_object(text: str, schema: str) -> str:
    """Parse a line that is exactly one well-formed JSON object. Keys are case-sensitive.

    `from_json` ignores text after the closing brace and may resume after an invalid escape. To limit
    cost, the syntax check for these cases only runs on lines with an escape or an early closing brace.
    """
    closes_early = (
        f"contains(substr(binary({text}), 1, octet_length({text}) - 1), binary('}}'))"
    )
    can_skip_check = rf"NOT ({closes_early} OR contains({text}, '\\'))"
    fields = f"from_json({text}, '{schema}', {_STRICT_JSON})"
    return f"if({can_skip_check} OR {_is_single_json_value(text)}, {fields}, NULL)"


def json_money(number: str, line: str, field: str) -> str:
    """Round a JSON number to cents without floating-point precision loss.

    `number` is the field parsed as a double, which distinguishes numbers from quoted strings. If the
    double may have lost significant digits, the field is reparsed from `line` as a decimal.
    """
    return f"""CASE
        WHEN abs({number}) < 1e12 AND rint({number} * 100) / 100 = {number}
            THEN CAST({number} AS {MONEY_TYPE})
        WHEN abs({number}) < 1e17 THEN from_json({line}, '{field} {MONEY_TYPE}').{field}
    END"""


def _prefix_json_strings(text: str) -> str:
    """Prefix every string value and key in JSON text with `s`.

    Parsed as strings, `"1"` and `1` are identical. With the prefix, the first character gives the type.
    """
    return rf"""regexp_replace({text}, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')"""


def json_entry_is_string(text: str, field: str, position: str) -> str:
    """Check whether an array element is a string that could be parsed as a non-empty JSON object.

    Such a string requires escapes or single quotes, so other lines are not reparsed.
    """
    entries = f"from_json({_prefix_json_strings(text)}, 's{field} array<string>', {_STRICT_JSON}).s{field}"
    has_escape_or_quote = rf"(contains({text}, '\\') OR contains({text}, '\''))"
    return f"({has_escape_or_quote} AND startswith(get({entries}, {position}), 's'))"


def json_field_types(text: str) -> str:
    """Return a JSON object's top-level `field_name` and `json_type` pairs, or null for other input."""
    fields = (
        f"from_json({_prefix_json_strings(text)}, 'map<string,string>', {_STRICT_JSON})"
    )
    json_type = """CASE coalesce(left(field.value, 1), 'n')
        WHEN 'n' THEN 'null' WHEN 's' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
    END"""
    field_struct = (
        f"struct(substr(field.key, 2) AS field_name, {json_type} AS json_type)"
    )
    return f"if({_is_single_json_value(text)}, transform(map_entries({fields}), field -> {field_struct}), NULL)"
