"""Column expressions for text and document rows, all evaluated in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# ASCII whitespace: exactly the characters that \s matches in JVM regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"\S+"


def require_integer_id(rows: DataFrame, column_name: str = "doc_id") -> Column:
    """Return the id column cast to long. Non-integer types raise ``TypeError`` up front rather than failing mid-job."""
    [field] = rows.select(column_name).schema
    if not isinstance(field.dataType, IntegralType):
        raise TypeError(
            f"{column_name} must be an integer, not {field.dataType.simpleString()}; number the rows first"
        )
    return F.col(column_name).cast("long").alias(column_name)


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 bytes with U+FFFD, so that Python can decode the text."""
    return F.make_valid_utf8(or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this does not depend on the locale or Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default splitting on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(pattern), 0)


def lines(text: Column) -> Column:
    """Split text on line feeds. Null gives a single empty line."""
    return F.split(or_empty(text), "\n")


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove_positions(items: Column, positions: Column) -> Column:
    """Remove the items at the given zero-based positions from a non-empty array in linear time."""

    def select_remaining(array: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(array) - 1), positions),
            lambda i: array[i],
        )

    return let(items, select_remaining)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def fingerprint(text: Column, scope: Column | None = None) -> Column:
    """Compute a 128-bit hash of the text, optionally combined with a ``scope`` such as its id or host."""
    content = or_empty(text)
    if scope is not None:
        content = F.concat(F.to_json(F.array(scope.cast("string"))), content)
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def nest_doc(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct and add working columns, avoiding name collisions with the input columns."""
    return docs.select(
        F.struct("*").alias("doc"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unnest_doc(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``doc`` struct and append the result columns. A result with a field's name replaces it in place."""
    with_results = rows.select(
        "doc", *(column.alias(name) for name, column in result_columns.items())
    )
    field_names = rows.schema["doc"].dataType.names
    fields = (
        (
            F.col(name.lower())
            if name.lower() in result_columns
            else F.col("doc")[name].alias(name)
        )
        for name in field_names
    )
    return with_results.select(
        *fields,
        *(name for name in result_columns if name not in map(str.lower, field_names)),
    )
