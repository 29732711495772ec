"""Bronze -> silver cleaning, its quarantine, and its per-snapshot counts.

Cleaning keeps a row when price and market cap are present and not NaN and the
price is above zero. Kept rows get typed columns: long market cap and volume,
an upper-cased symbol, a parsed ``last_updated`` and the processing time.
Cleaning itself does not shuffle: it is one filter and one projection over
the scan; only the per-snapshot and per-day counts aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.sources.schemas import BRONZE_FIELDS, SNAPSHOT_KEY

SILVER_COLUMNS = [
    "id",
    "symbol",
    "name",
    "current_price",
    "market_cap",
    "total_volume",
    "price_change_percentage_24h",
    "price_change_percentage_7d_in_currency",
    "circulating_supply",
    "last_updated",
    "image",
    "ingestion_timestamp",
    "silver_processed_at",
]


def processed_literal(processed_at: dt.datetime | str | None) -> Column:
    """The processing time as a timestamp literal; ``None`` means now.

    Passing a fixed value makes reruns reproduce the same rows."""
    if processed_at is None:
        return F.current_timestamp()
    if isinstance(processed_at, str):
        return F.to_timestamp(F.lit(processed_at))
    if processed_at.tzinfo is None:
        processed_at = processed_at.replace(tzinfo=dt.timezone.utc)
    return F.lit(processed_at)


def silver_columns(
    processed_at: dt.datetime | str | None = None, source_time: Callable[[str], Column] = Q.parse_time
) -> list[Column]:
    """Typed silver columns computed from bronze columns. ``source_time`` reads
    the text of ``last_updated``."""
    return [
        F.col("id"),
        Q.upper_symbol("symbol").alias("symbol"),
        F.col("name"),
        F.col("current_price"),
        Q.to_long("market_cap").alias("market_cap"),
        Q.to_long("total_volume").alias("total_volume"),
        F.col("price_change_percentage_24h"),
        F.col("price_change_percentage_7d_in_currency"),
        F.col("circulating_supply"),
        source_time("last_updated").alias("last_updated"),
        F.col("image"),
        F.col("ingestion_timestamp"),
        processed_literal(processed_at).alias("silver_processed_at"),
    ]


def to_silver(
    bronze: DataFrame,
    processed_at: dt.datetime | str | None = None,
    with_date_parts: bool = True,
    source_time: Callable[[str], Column] = Q.parse_time,
) -> DataFrame:
    """Clean bronze rows into silver rows. Repeated rows stay repeated.

    With ``with_date_parts`` the UTC ``year``/``month``/``day`` of the
    snapshot are appended, ready for a partitioned write. Source times may be
    dates or years; pass ``Q.parse_instant`` to take full instants only.
    """
    out = bronze.where(Q.is_kept()).select(*silver_columns(processed_at, source_time))
    if with_date_parts:
        out = Q.with_utc_date_parts(out, "ingestion_timestamp")
    return out


def quarantine(bronze: DataFrame) -> DataFrame:
    """Bronze rows that cleaning drops, unchanged, with the rule that dropped
    them. Together with ``to_silver`` it accounts for every row once."""
    cols = [*BRONZE_FIELDS, SNAPSHOT_KEY]
    return bronze.where(~Q.is_kept()).select(*cols, Q.drop_reason().alias("reason"))


def layer_row_counts(bronze: DataFrame, by: Sequence[str] = (SNAPSHOT_KEY,)) -> DataFrame:
    """Rows fetched and rows surviving cleaning, per group, in one pass.

    ``bronze_rows = silver_rows + dropped_incomplete + dropped_price``.
    """
    incomplete = Q.is_incomplete()
    kept = Q.is_kept()
    return bronze.groupBy(*by).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(kept).alias("silver_rows"),
        F.count_if(incomplete).alias("dropped_incomplete"),
        F.count_if(~incomplete & ~kept).alias("dropped_price"),
    )


def quarantine_summary(bronze: DataFrame) -> DataFrame:
    """Per stored day and drop rule, the rows cleaning removes, the snapshots
    they come from, and their share of the day's rows, to trend cleaning
    losses. One pass: the day totals come from the same aggregation."""
    reason = Q.drop_reason()
    per_reason = bronze.groupBy("year", "month", "day", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(SNAPSHOT_KEY).alias("snapshots"),
    )
    day_total = F.sum("rows").over(Window.partitionBy("year", "month", "day"))
    return (
        per_reason.withColumn("share", F.col("rows") / day_total)
        .where(F.col("reason").isNotNull())
        .select("year", "month", "day", "reason", "rows", "snapshots", "share")
    )
