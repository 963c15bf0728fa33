"""Column expressions shared by the operators."""

from chainlens.functions.columns import (
    ascii_digits_to_long,
    day_of,
    hash_to_hex,
    hex_hash_or_null,
    is_ascii_digits,
    minute_text,
    month_text,
    ntz_micros,
    hour_start,
    scaled,
    strip_ws,
    tx_date_text,
    zero_if_null,
)

__all__ = [
    "ascii_digits_to_long",
    "day_of",
    "hash_to_hex",
    "hex_hash_or_null",
    "is_ascii_digits",
    "minute_text",
    "month_text",
    "ntz_micros",
    "hour_start",
    "scaled",
    "strip_ws",
    "tx_date_text",
    "zero_if_null",
]
