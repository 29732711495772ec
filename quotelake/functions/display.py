"""Display strings for the dashboard, built with Spark's ``format_number``.

``format_number`` formats the exact binary value of a double and rounds exact
halves to even (0.125 -> '0.12'), the same as Python's format specs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions._col import ColumnOrName, to_col


def format_currency(c: ColumnOrName, decimals: int = 2) -> Column:
    """'$' + number with comma thousands separators and fixed decimals
    ('$67,096.00'); null stays null."""
    c = to_col(c)
    return F.when(c.isNotNull(), F.concat(F.lit("$"), F.format_number(c, decimals)))


def format_percent(c: ColumnOrName, decimals: int = 2) -> Column:
    """Number with fixed decimals and '%', no separators ('0.66%'); null stays null."""
    c = to_col(c)
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.when(c.isNotNull(), F.concat(F.call_function("format_number", c, F.lit(pattern)), F.lit("%")))


def format_ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """The label '<part> / <whole>'."""
    return F.concat_ws(" / ", to_col(part).cast("string"), to_col(whole).cast("string"))
