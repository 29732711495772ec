"""Market-wide statistics per snapshot.

Computed straight from bronze with conditional aggregates, so a snapshot whose
rows are all invalid still gets its ``(0, null, null, null, null)`` row without
a join back to the list of snapshots. Partial aggregation runs before the
shuffle: each task sends one small row per snapshot it saw.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.sources.schemas import SNAPSHOT_KEY

STATS_COLUMNS = ["total_coins", "total_market_cap", "avg_24h_change", "highest_price", "lowest_price"]


def stats_aggregates(kept: Column | None = None) -> list[Column]:
    """The five statistics over bronze rows, restricted to ``kept`` rows.

    total_coins counts kept rows with an id (not distinct); total_market_cap
    sums long caps and is null on overflow; avg_24h_change is the unrounded
    mean of the 24 h change."""
    kept = Q.is_kept() if kept is None else kept

    def only(c: Column) -> Column:
        return F.when(kept, c)

    return [
        F.count(only(F.col("id"))).alias("total_coins"),
        F.try_sum(only(Q.to_long("market_cap"))).alias("total_market_cap"),
        F.avg(only(F.col("price_change_percentage_24h"))).alias("avg_24h_change"),
        F.max(only(F.col("current_price"))).alias("highest_price"),
        F.min(only(F.col("current_price"))).alias("lowest_price"),
    ]


def market_stats(bronze: DataFrame, by: Sequence[str] = (SNAPSHOT_KEY,)) -> DataFrame:
    """One row per group of bronze rows with the five statistics of its
    cleaned rows. With ``by=()`` a single row for the whole input."""
    return bronze.groupBy(*by).agg(*stats_aggregates())
