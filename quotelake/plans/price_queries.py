"""Named queries over the price series of each coin in the bronze history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import prices
from quotelake.plans import summaries
from quotelake.session import configure, new_run_dir
from quotelake.sources.tables import Lake, read_source

LEADING_COIN = "bitvault"
ONE_DAY = 86_400
WHOLE_HISTORY = (dt.date(2025, 4, 1), dt.date(2025, 6, 30))
#: A month, a span across two of them, and the whole history.
RANGES = [(dt.date(2025, 4, 1), dt.date(2025, 4, 30)), (dt.date(2025, 5, 15), dt.date(2025, 6, 14)), WHOLE_HISTORY]


def _bronze(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_source(spark, folder, "coin_quotes")


def daily_candles_per_coin(spark: SparkSession, folder: str) -> DataFrame:
    """Open, high, low and close of every coin and UTC day, the base of price
    charts and returns."""
    return prices.daily_candles(_bronze(spark, folder))


def coin_risk_profile(spark: SparkSession, folder: str, benchmark_id: str = LEADING_COIN) -> DataFrame:
    """Volatility, deepest fall and correlation with the leading coin, per coin."""
    return prices.risk_profile(prices.daily_candles(_bronze(spark, folder)), benchmark_id)


def price_at(spark: SparkSession, folder: str, lag_seconds: int = ONE_DAY) -> DataFrame:
    """For every quote the price its coin had a day before, to check the 24 h
    change that came with the quote."""
    return prices.reported_and_actual_changes(_bronze(spark, folder), lag_seconds)


def change_quantiles_over_range(
    spark: SparkSession, folder: str, ranges: Sequence[tuple[dt.date, dt.date]] = RANGES
) -> DataFrame:
    """Approximate percentiles of the 24 h change over ranges of days, from
    stored daily summaries."""
    return summaries.change_quantiles(_summarised(spark, folder), ranges)


def frequent_gainers(
    spark: SparkSession, folder: str, days: tuple[dt.date, dt.date] = WHOLE_HISTORY, k: int = 10
) -> DataFrame:
    """The coins most often among the top-20 gainers, from stored daily summaries."""
    return summaries.frequent_gainers(_summarised(spark, folder), *days, k)


def _summarised(spark: SparkSession, folder: str) -> DataFrame:
    lake = Lake(new_run_dir(spark, "summaries"))
    summaries.renew(spark, _bronze(spark, folder), lake)
    return summaries.read(spark, lake)
