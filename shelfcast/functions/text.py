"""Strict string parsers and timezone-independent timestamp formatting.

Spark's casts are too permissive for validation ('4f', 'NaN', '2025-1'), so values must match a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite_or_null

_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_PATTERN = rf"{_HOUR_MINUTE_PATTERN}:[0-5][0-9]"
_ISO_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]++)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"

# Possessive quantifiers prevent deep recursion in the regex engine on long fields.
_QUOTED_BODY_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"|(?!"))[^,]*+'

# Substrings that suggest a credential has leaked into an output.
SENSITIVE_TERMS = (
    "api_key",
    "apikey",
    "password",
    "secret",
    "token",
    "bearer ",
    "aws_secret",
    "private_key",
)


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent. Returns null if invalid."""
    return finite_or_null(_cast_if_matches(text, _DECIMAL_PATTERN, "double"))


def parse_date(text: Column) -> Column:
    """Parse a calendar date in strict yyyy-MM-dd format. Returns null if invalid."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC, truncated to microseconds.

    Values without an offset are assumed to be UTC. Returns null if invalid.
    """
    local_ts = F.regexp_replace(
        text, r"Z\z|[+-]..:..\z|(?<=\.[0-9]{6})[0-9]++", ""
    ).try_cast("timestamp_ntz")
    sign = F.substring(text, -6, 1)
    minutes = 60 * F.substring(text, -5, 2).try_cast("int") + F.substring(
        text, -2, 2
    ).try_cast("int")
    offset = F.when(
        F.substring(text, -3, 1) == ":",
        F.when(sign == "+", minutes).when(sign == "-", -minutes),
    )
    return F.when(
        text.rlike(rf"\A{_ISO_TIMESTAMP_PATTERN}\z"),
        local_ts - F.make_dt_interval(mins=F.zeroifnull(offset)),
    )


def parse_value(text: Column, data_type: str) -> Column:
    """Parse like ``parse_cell``, but also accept the ISO 8601 timestamp formats that external systems export."""
    return (
        parse_iso_timestamp(text)
        if data_type == "timestamp_ntz"
        else parse_cell(text, data_type)
    )


def parse_cell(text: Column, data_type: str) -> Column:
    """Parse a CSV cell as ``data_type``, or null if invalid. Numbers may be padded, and '7.0' is a valid integer."""
    match data_type:
        case "double":
            return parse_number(F.trim(text))
        case "bigint" | "int":
            number = _cast_if_matches(F.trim(text), _DECIMAL_PATTERN, "double")
            # A double has only 53 bits of precision, so use it only as a fallback for formats like '1e3'.
            digits = F.regexp_extract(text, r"\A *+([+-]?+[0-9]++)(?:\.0*+)? *+\z", 1)
            return F.when(digits != "", digits.try_cast(data_type)).when(
                number % 1 == 0, number.try_cast(data_type)
            )
        case "date":
            return parse_date(text)
        case "timestamp_ntz":
            return _cast_if_matches(
                text, rf"{_DATE_PATTERN}(?: {_TIME_PATTERN})?", data_type
            )
        case _:
            return text.try_cast(data_type)


def csv_records(text: Column) -> Column:
    """Split CSV text into records, skipping blank lines. An unclosed quoted field extends to the end of the input."""
    field = rf'(?:"{_QUOTED_BODY_PATTERN}"?+)?+[^,\r\n]*+'
    return F.regexp_extract_all(
        text, F.lit(rf"(?:\A|[\r\n])(?=[ \t]*+[^\r\n])({field}(?:,{field})*+)"), 1
    )


def parse_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields and unquote them. A field is quoted only if it starts with a quote."""

    def unquote(field: Column) -> Column:
        content = F.regexp_replace(field, rf'\A"({_QUOTED_BODY_PATTERN})"?', "$1")
        return F.when(
            field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"(?s),({_CLOSED_FIELD_PATTERN}|.*+)"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(record: Column) -> Column:
    """Check whether a CSV record ends inside a quoted field."""
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )


def find_sensitive_terms(lowercase_text: Column) -> Column:
    """Return an array of the ``SENSITIVE_TERMS`` found anywhere in the already lowercased text."""
    matches = [
        F.when(lowercase_text.contains(term), term).otherwise("")
        for term in SENSITIVE_TERMS
    ]
    return F.array_remove(F.array(*matches), "")


def snapshot_id(snapshot_at: Column) -> Column:
    """Format a UTC timestamp like 20260328T123106Z. Avoids ``date_format``, which applies the session time zone."""
    truncated_ts = F.substring_index(snapshot_at.cast("string"), ".", 1)
    return F.concat(F.translate(truncated_ts, " -:", "T"), F.lit("Z"))
