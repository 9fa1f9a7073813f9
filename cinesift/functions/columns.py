"""Column expressions used across the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
expressions stay inside whole-stage code generation; nothing calls Python per
row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then digits only (no spaces, no exponent).
DECIMAL_INT_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal number: digits with an optional fraction, or a bare fraction.
# NaN, Infinity, exponents and decimal commas do not match.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Stored times above this are epoch milliseconds, below it epoch seconds.
MILLIS_THRESHOLD = 100_000_000_000

# Tokens are maximal runs of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Trim leading and trailing space characters only; tabs stay."""
    return F.trim(_col(c))


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields (also trailing ones)."""
    return F.split(_col(c), re.escape(delimiter), -1)


def strict_long(c: Column | str) -> Column:
    """Parse a decimal 64-bit integer; anything else (or out of range) is null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_INT_PATTERN), c.try_cast("bigint"))


def strict_double(c: Column | str) -> Column:
    """Parse a finite decimal number; NaN, infinity and other text are null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER_PATTERN), c.try_cast("double"))


def stored_time_seconds(c: Column | str) -> Column:
    """Stored times above 10^11 are milliseconds: floor them to seconds."""
    c = _col(c)
    return F.when(c > F.lit(MILLIS_THRESHOLD), F.floor(c / F.lit(1000)).cast("bigint")).otherwise(c)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, floored; independent of the session zone."""
    return F.unix_seconds(_col(ts))


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp, floored."""
    return F.unix_millis(_col(ts))


def utc_yearmonth(seconds: Column | str) -> Column:
    """Year * 100 + month of an epoch-seconds instant in UTC, as int.

    Works on the day number, so the session time zone plays no part.
    """
    day = F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))
    return (F.year(day) * 100 + F.month(day)).cast("int")


def tokenize(c: Column | str) -> Column:
    """Lower-case, then split into maximal runs of Unicode letters and digits.

    A null input gives an empty array.
    """
    c = _col(c)
    return F.coalesce(F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def first_word(c: Column | str) -> Column:
    """Text before the first space, or all of it when there is none."""
    return F.substring_index(_col(c), " ", 1)


def java_string_hash(c: Column | str) -> Column:
    """The 32-bit Java ``String.hashCode`` of a string, as a signed bigint.

    The string is encoded as UTF-16 code units; ``h = 31 * h + unit`` is folded
    over them modulo 2^32 and the result read as a signed 32-bit integer.
    """
    units = F.regexp_extract_all(F.hex(F.encode(_col(c), "UTF-16BE")), F.lit("[0-9A-F]{4}"), 0)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(4294967296)),
    )
    return F.when(folded >= F.lit(2147483648), folded - F.lit(4294967296)).otherwise(folded).cast("bigint")
