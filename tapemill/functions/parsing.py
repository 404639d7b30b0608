"""Strict parsers for strings from vendors and services. Malformed values become null.

Spark's casts are too permissive here (accepting ``12.5d``, ``2025``, ``NaN``), so each value
is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A *+({_DAY_PATTERN})(?: |\z)"
_LOCAL_TIMESTAMP_PATTERN = rf"\A({_DAY_PATTERN} \d\d:\d\d:\d\d)(?:[+-]\d\d:\d\d)?\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Variant types for JSON integers. Values wider than 64 bits are parsed as high-precision decimals.
_JSON_INTEGER_TYPE = r"\A(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))\z"
_JSON_READ_OPTIONS = {"allowSingleQuotes": "false"}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional sign and exponent as a double."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_date(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring any space-separated suffix."""
    return F.regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def parse_wall_clock(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[+HH:MM]`` as exchange-local time. The UTC offset is dropped, not applied."""
    return F.regexp_extract(text, _LOCAL_TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def to_json_string(record: Column) -> Column:
    """Serialize a struct to JSON, keeping null fields and writing timestamps in UTC with microsecond precision."""
    return F.to_json(record, _JSON_WRITE_OPTIONS)


def extract_json_identifier(body: Column | str, *fields: str) -> Column:
    """Extract the first of the given top-level JSON fields that holds a non-empty string or a non-zero integer."""
    # Spark stops parsing after the first JSON value, so wrap the body in an envelope to reject trailing content.
    envelope = F.concat(F.lit('{"body":'), body, F.lit(',"closed":true}'))
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    parsed = F.from_json(
        envelope, f"body struct<{fields_ddl}>, closed boolean", _JSON_READ_OPTIONS
    )

    def to_identifier(value: Column) -> Column:
        variant_type = F.schema_of_variant(value)
        text = value.cast("string")
        is_valid = ((variant_type == "STRING") & (text != "")) | (
            variant_type.rlike(_JSON_INTEGER_TYPE) & (text != "0")
        )
        return F.when(is_valid, text)

    return F.when(
        parsed["closed"],
        F.coalesce(*(to_identifier(parsed["body"][field]) for field in fields)),
    )
