"""Column expressions for cleaning and typing quote rows.

All of them are Spark built-ins, so they stay inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions._col import ColumnOrName, to_col

# Long range as doubles: a double d fits a long exactly when
# -2^63 <= d < 2^63.
_LONG_MIN = float(-(2**63))
_LONG_END = float(2**63)

# An ISO-8601 instant: date, 'T', time, optional fraction, optional zone
# (Z or +hh:mm / -hh:mm). No zone means UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

# The same with any part after the year left out, and any way to write an offset.
ISO_TIME = r"^\d{4}(-\d{2}(-\d{2}(T\d{2}(:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?)?)?)?$"
_OFFSET = r"T[\d:.]+(Z|[+-]\d{2}(:?\d{2})?)$"
_EARLIEST = "0000-01-01T00:00:00"

_MICROS_PER_DAY = 86_400_000_000


def is_number(c: ColumnOrName) -> Column:
    """True when the double is neither null nor NaN."""
    c = to_col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_kept(price: ColumnOrName = "current_price", cap: ColumnOrName = "market_cap") -> Column:
    """The silver cleaning rule: price and cap present and not NaN, price > 0.

    Never null (a null price or cap makes the null checks false), so it can
    be negated safely; written as plain conjuncts so the null checks and
    ``price > 0`` reach the Parquet scan.
    """
    price, cap = to_col(price), to_col(cap)
    return (
        price.isNotNull()
        & cap.isNotNull()
        & ~F.isnan(price)
        & ~F.isnan(cap)
        & (price > 0)
    )


def is_incomplete(price: ColumnOrName = "current_price", cap: ColumnOrName = "market_cap") -> Column:
    """Rows the first cleaning step drops: price or cap null or NaN."""
    return ~(is_number(price) & is_number(cap))


def drop_reason(price: ColumnOrName = "current_price", cap: ColumnOrName = "market_cap") -> Column:
    """Why cleaning drops a row: 'incomplete', 'non_positive_price', or null if kept."""
    price = to_col(price)
    return (
        F.when(is_incomplete(price, cap), F.lit("incomplete"))
        .when(price <= 0, F.lit("non_positive_price"))
        .otherwise(F.lit(None).cast("string"))
    )


def to_long(c: ColumnOrName) -> Column:
    """Double to long, truncating toward zero; null for NaN, infinities and
    values outside the long range."""
    c = to_col(c)
    fits = (~F.isnan(c)) & (c >= F.lit(_LONG_MIN)) & (c < F.lit(_LONG_END))
    return F.when(fits, c.try_cast("long")).otherwise(F.lit(None).cast("long"))


def long_range_ok(c: ColumnOrName) -> Column:
    """True when the double is a number inside the long range."""
    c = to_col(c)
    return is_number(c) & (c >= F.lit(_LONG_MIN)) & (c < F.lit(_LONG_END))


def upper_symbol(c: ColumnOrName = "symbol") -> Column:
    """Unicode upper case without locale rules ('ß' -> 'SS'); no trimming."""
    return F.upper(to_col(c))


def is_iso_instant(c: ColumnOrName) -> Column:
    """True when the text looks like an ISO-8601 instant (see ``ISO_INSTANT``)."""
    return F.coalesce(to_col(c).rlike(ISO_INSTANT), F.lit(False))


def parse_instant(c: ColumnOrName) -> Column:
    """ISO-8601 instant text to timestamp; anything else (junk, a bare year,
    impossible dates) becomes null. Text without a zone is read as UTC, so the
    result does not depend on the session time zone."""
    c = to_col(c)
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(is_iso_instant(c), F.try_to_timestamp(zoned)).otherwise(
        F.lit(None).cast("timestamp")
    )


def parse_time(c: ColumnOrName) -> Column:
    """ISO-8601 text to timestamp: a year, a month, a date, or a date and time,
    with the earliest value for every part that is missing ('1970' is the start of
    that year). Junk and impossible dates become null; no zone means UTC."""
    c = to_col(c)
    offset = F.regexp_extract(c, _OFFSET, 1)
    local = F.substr(c, F.lit(1), F.length(c) - F.length(offset))
    rest = F.substr(F.lit(_EARLIEST), F.length(local) + 1)
    whole = F.concat(local, rest, F.when(offset == "", F.lit("Z")).otherwise(offset))
    return F.when(is_iso_instant(c), parse_instant(c)).when(c.rlike(ISO_TIME), F.try_to_timestamp(whole))


def round2(c: ColumnOrName) -> Column:
    """Round to 2 places, halves away from zero."""
    return F.round(to_col(c), 2)


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(to_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """``year``, ``month`` and ``day`` partition strings ('2025', '04', '01')
    of a timestamp's UTC date."""
    d = utc_date(ts)
    return {
        "year": F.lpad(F.year(d).cast("string"), 4, "0"),
        "month": F.lpad(F.month(d).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(d).cast("string"), 2, "0"),
    }


def with_utc_date_parts(df, ts: ColumnOrName = "ingestion_timestamp"):
    """Add or replace ``year``, ``month``, ``day`` from a timestamp's UTC date."""
    return df.withColumns(utc_date_parts(ts))


def partition_date(year: ColumnOrName = "year", month: ColumnOrName = "month", day: ColumnOrName = "day") -> Column:
    """The date spelled by partition strings, or null when they are not a date."""
    text = F.concat_ws("-", to_col(year), to_col(month), to_col(day))
    return F.try_to_date(text, "yyyy-MM-dd")
