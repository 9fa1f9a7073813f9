"""Column expressions shared by the operators."""

from cinesift.functions.columns import (
    DECIMAL_INT_PATTERN,
    DECIMAL_NUMBER_PATTERN,
    epoch_millis,
    epoch_seconds,
    first_word,
    java_string_hash,
    split_fields,
    stored_time_seconds,
    strict_double,
    strict_long,
    tokenize,
    trim_spaces,
    utc_yearmonth,
)

__all__ = [
    "DECIMAL_INT_PATTERN",
    "DECIMAL_NUMBER_PATTERN",
    "epoch_millis",
    "epoch_seconds",
    "first_word",
    "java_string_hash",
    "split_fields",
    "stored_time_seconds",
    "strict_double",
    "strict_long",
    "tokenize",
    "trim_spaces",
    "utc_yearmonth",
]
