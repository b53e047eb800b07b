"""Expressions for parsing and formatting CSV fields. Malformed input yields null, not an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept padding, 'NaN', hexadecimal and type suffixes; these patterns do not.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def strip_trailing(text: Column, character: str) -> Column:
    """Strip trailing occurrences of `character`. Checking first is much cheaper than trimming."""
    return F.when(text.endswith(character), F.rtrim(text, F.lit(character))).otherwise(
        text
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return strip_trailing(line, "\r")


def split_fields(line: Column, keep_trailing: bool = True) -> Column:
    """Split on every comma, even inside quotes, optionally dropping trailing empty fields."""
    return F.split(line if keep_trailing else strip_trailing(line, ","), ",")


def get_field(line: Column, position: int) -> Column:
    """Return the field at the 1-based `position`, or null if the line has too few fields."""
    return F.get(F.split(line, ",", position + 1), position - 1)


def integer(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; null if invalid or too large."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def finite_number(text: Column) -> Column:
    """Parse a finite double, allowing a sign, decimal point, exponent and surrounding spaces."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    # Modulo infinity maps overflow to NaN and preserves finite values, evaluating `value` once.
    return F.nanvl(value % math.inf, F.lit(None).cast("double"))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def unquote(text: Column) -> Column:
    """Strip enclosing double quotes and unescape inner ones. Unquoted text is left unchanged."""
    is_quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    inner = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)


def quote(text: Column) -> Column:
    """Quote text that contains a comma or double quote, escaping inner quotes by doubling them."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.contains(",") | text.contains('"'), quoted).otherwise(text)


def join_fields(separator: str, *values: Column) -> Column:
    """Join values with `separator`. Nulls become empty fields and doubles keep full precision."""
    return F.concat_ws(
        separator, *(F.coalesce(v.cast("string"), F.lit("")) for v in values)
    )
