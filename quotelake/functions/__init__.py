"""Column expressions: cleaning rules, casts, parsing and display formats."""

from quotelake.functions.display import format_currency, format_percent, format_ratio
from quotelake.functions.quotes import (
    drop_reason,
    is_incomplete,
    is_iso_instant,
    is_kept,
    is_number,
    long_range_ok,
    parse_instant,
    parse_time,
    partition_date,
    round2,
    to_long,
    upper_symbol,
    utc_date,
    utc_date_parts,
    with_utc_date_parts,
)

__all__ = [
    "drop_reason",
    "format_currency",
    "format_percent",
    "format_ratio",
    "is_incomplete",
    "is_iso_instant",
    "is_kept",
    "is_number",
    "long_range_ok",
    "parse_instant",
    "parse_time",
    "partition_date",
    "round2",
    "to_long",
    "upper_symbol",
    "utc_date",
    "utc_date_parts",
    "with_utc_date_parts",
]
