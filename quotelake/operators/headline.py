"""Dashboard views over a top-20 table: headline figures, chart series and the
formatted table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.display import format_currency, format_percent, format_ratio


def symbol_price(symbol: str, price: str = "current_price", rank: str = "rank") -> Column:
    """Price of the lowest-rank row whose symbol equals ``symbol`` exactly;
    null when there is none (``min_by`` skips rows with a null ordering)."""
    return F.min_by(F.col(price), F.when(F.col("symbol") == F.lit(symbol), F.col(rank)))


def headline_aggregates(first: str = "BTC", second: str = "ETH") -> list[Column]:
    """BTC price, ETH price, gainers (change > 0; null and NaN are not gainers),
    coins (all rows) and mean change (nulls skipped) of a top-20 table."""
    change = F.col("price_change_percentage_24h")
    return [
        symbol_price(first).alias("btc_price"),
        symbol_price(second).alias("eth_price"),
        F.count_if(F.coalesce((change > 0) & ~F.isnan(change), F.lit(False))).alias("gainers"),
        F.count(F.lit(1)).alias("coins"),
        F.avg(change).alias("avg_change"),
    ]


def headline_metrics(top: DataFrame, by: Sequence[str], first: str = "BTC", second: str = "ETH") -> DataFrame:
    """One row of headline figures per group of top-20 rows."""
    return top.groupBy(*by).agg(*headline_aggregates(first, second))


def headline_texts(metrics: DataFrame) -> DataFrame:
    """Add the display strings of the four headline figures."""
    return metrics.withColumns(
        {
            "btc_text": format_currency("btc_price", 2),
            "eth_text": format_currency("eth_price", 2),
            "gainers_text": format_ratio("gainers", "coins"),
            "avg_change_text": format_percent("avg_change", 2),
        }
    )


def display_table(top: DataFrame) -> DataFrame:
    """The formatted table: prices with 4 decimals, caps with none, the 24 h
    change as a percentage; volume is not shown."""
    return top.select(
        "rank",
        F.col("name").alias("Name"),
        F.col("symbol").alias("Symbol"),
        format_currency("current_price", 4).alias("Price (USD)"),
        format_currency("market_cap", 0).alias("Market Cap"),
        format_percent("price_change_percentage_24h", 2).alias("24h Change %"),
    )


def top10_market_cap(top: DataFrame, n: int = 10) -> DataFrame:
    """Bar-chart data: the first ``n`` ranks with market cap in billions."""
    return top.where(F.col("rank") <= n).select(
        "rank", "name", (F.col("market_cap") / F.lit(1e9)).alias("market_cap_billions")
    )


def change_series(top: DataFrame) -> DataFrame:
    """Bar-chart data: each row's 24 h change labelled by symbol."""
    return top.select("rank", "symbol", "price_change_percentage_24h")
