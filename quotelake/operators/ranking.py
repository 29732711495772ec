"""Per-snapshot top-N by market capitalisation.

Rows are ranked by long market cap descending, then id and symbol ascending,
nulls last in each. ``row_number`` under a ``rank <= n`` filter is planned by
Spark as a partial WindowGroupLimit before the shuffle, so each task ships at
most ``n`` rows per snapshot however large (or skewed) a snapshot is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.quotes import round2
from quotelake.sources.schemas import SNAPSHOT_KEY

TOP_COLUMNS = [
    "name",
    "symbol",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
]

def market_cap_order() -> list:
    """Largest long market cap first, then id and symbol ascending; nulls
    last in each."""
    return [
        F.col("market_cap").desc_nulls_last(),
        F.col("id").asc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        # Rows that tie in all of these differ only in what follows, so any
        # partitioning gives the same table.
        *(F.col(c).asc_nulls_last() for c in TOP_COLUMNS if c not in ("symbol", "market_cap")),
    ]


def rank_by_market_cap(silver: DataFrame, n: int = 20, by: Sequence[str] = (SNAPSHOT_KEY,)) -> DataFrame:
    """Silver rows with ``rank`` (1 = largest cap) per group, ranks <= n only."""
    w = Window.partitionBy(*by).orderBy(*market_cap_order())
    return silver.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def gold_top(silver: DataFrame, n: int = 20, by: Sequence[str] = (SNAPSHOT_KEY,), extra: Sequence[str] = ()) -> DataFrame:
    """The gold top-N table: the six summary columns with price and 24 h change
    rounded to 2 places (after ranking), plus the group keys and ``rank``."""
    ranked = rank_by_market_cap(silver, n=n, by=by)
    return ranked.select(
        *by,
        F.col("rank").cast("int").alias("rank"),
        "name",
        "symbol",
        round2("current_price").alias("current_price"),
        "market_cap",
        "total_volume",
        round2("price_change_percentage_24h").alias("price_change_percentage_24h"),
        *extra,
    )


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a run report's sample rows);
    Spark plans it as a top-k without a full sort."""
    return df.orderBy(*order).limit(n)


def rank_changes(ranked: DataFrame, sequence: DataFrame) -> DataFrame:
    """Each coin's best top-N rank per snapshot next to its rank in the
    previous snapshot that has ranked rows.

    ``ranked`` holds (ingestion_timestamp, id, rank) rows; ``sequence`` maps
    each such snapshot to its 0-based position in time (``seq``). The
    previous rank comes from an equi-join on (id, seq - 1), so no group holds
    all appearances of a coin, however often it is ranked."""
    best = (
        ranked.where(F.col("id").isNotNull())
        .groupBy(SNAPSHOT_KEY, "id")
        .agg(F.min("rank").alias("rank"))
        .join(sequence, SNAPSHOT_KEY)
    )
    previous = best.select(
        "id", (F.col("seq") + 1).alias("seq"), F.col("rank").alias("previous_rank")
    )
    return best.join(previous, ["id", "seq"], "left").select(
        SNAPSHOT_KEY,
        "id",
        F.col("rank").cast("int").alias("rank"),
        F.col("previous_rank").cast("int").alias("previous_rank"),
        (F.col("previous_rank") - F.col("rank")).cast("int").alias("rank_change"),
        F.col("previous_rank").isNull().alias("entered"),
    )
