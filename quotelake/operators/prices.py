"""Price series per coin: one quote per instant, daily candles, risk figures and
the last known price at any instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators.ordered import last_before
from quotelake.sources.schemas import SNAPSHOT_KEY

CHANGE = "price_change_percentage_24h"


def coin_quotes_per_instant(bronze: DataFrame) -> DataFrame:
    """(id, ingestion_timestamp, current_price, market_cap, 24 h change, high,
    low): each coin's cleaned quote at each instant; of several the one with the
    greatest market cap, then price, then change. ``high`` and ``low`` span all
    of them. A change that isn't a number counts as null.

    The rows of a coin are dealt by instant, so one that is polled all the time
    is spread over tasks. The quote is chosen in steps, one column at a time,
    each a hash aggregation on plain numbers that needs no further shuffle. As
    their tables are much larger than the rows they read, the rows are dealt to
    all shuffle partitions, which a given number keeps from being merged.
    """
    partitions = int(bronze.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = ["id", SNAPSHOT_KEY]
    change = F.when(~F.isnan(CHANGE), F.col(CHANGE)).alias(CHANGE)
    rows = bronze.where(Q.is_kept() & F.col("id").isNotNull()).select(*at, "current_price", "market_cap", change)
    rows = rows.repartition(partitions, *at).groupBy(*at, "market_cap", "current_price").agg(F.max(CHANGE).alias(CHANGE))
    rows = rows.groupBy(*at, "market_cap").agg(
        F.max_by(CHANGE, "current_price").alias(CHANGE), F.max("current_price").alias("high"), F.min("current_price").alias("low")
    )
    return rows.groupBy(*at).agg(
        F.max_by("high", "market_cap").alias("current_price"),
        F.max("market_cap").alias("market_cap"),
        F.max_by(CHANGE, "market_cap").alias(CHANGE),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )


def daily_candles(bronze: DataFrame) -> DataFrame:
    """Open, high, low and close price of each coin on each UTC day with a
    cleaned quote, and the change since its last close, however long ago. The
    window over a coin's days is as long as the calendar at most."""
    quotes = coin_quotes_per_instant(bronze).withColumn("date", Q.utc_date(SNAPSHOT_KEY))
    days = quotes.groupBy("id", "date").agg(
        F.min_by("current_price", SNAPSHOT_KEY).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("current_price", SNAPSHOT_KEY).alias("close"),
        F.count("*").alias("quotes"),
        Q.to_long(F.max_by("market_cap", SNAPSHOT_KEY)).alias("close_market_cap"),
    )
    before = F.lag("close").over(Window.partitionBy("id").orderBy("date"))
    return days.withColumn("change_pct", 100 * (F.col("close") / before - 1))


def risk_profile(candles: DataFrame, benchmark_id: str) -> DataFrame:
    """Per coin: days with a close, daily returns and their volatility, the
    deepest fall from an earlier close, and how closely its returns follow those
    of ``benchmark_id``. A return needs a close on the calendar day before."""
    so_far = Window.partitionBy("id").orderBy("date")
    follows = F.datediff("date", F.lag("date").over(so_far)) == 1
    daily = candles.select(
        "id",
        "date",
        F.when(follows, F.col("close") / F.lag("close").over(so_far) - 1).alias("return"),
        (1 - F.col("close") / F.max("close").over(so_far)).alias("drawdown"),
    )
    # One row per day of a single coin, however many coins there are.
    benchmark = daily.where((F.col("id") == benchmark_id) & F.col("return").isNotNull())
    benchmark = benchmark.select("date", F.col("return").alias("benchmark"))
    both = daily.join(F.broadcast(benchmark), "date", "left")
    own = F.when(F.col("benchmark").isNotNull(), F.col("return"))
    other = F.when(F.col("return").isNotNull(), F.col("benchmark"))
    varied = (F.count(own) >= 3) & (F.min(own) < F.max(own)) & (F.min(other) < F.max(other))
    # ``corr`` would divide by zero where a side is constant.
    correlation = F.try_divide(F.covar_pop(own, other), F.stddev_pop(own) * F.stddev_pop(other))
    return both.groupBy("id").agg(
        F.count("*").alias("days"),
        F.count("return").alias("returns"),
        F.when(F.count("return") >= 2, F.stddev_samp("return")).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
        F.when(varied, correlation).alias("benchmark_correlation"),
    )


def last_known_prices(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """``requests`` with ``quoted_at`` and ``price``: the latest of ``quotes``
    (``coin_quotes_per_instant``) of their coin at or before ``requested_at``,
    however old, or null.

    ``requests`` has ``id``, ``requested_at`` and any other columns, and no two
    rows with the same id and time. Quotes and requests are put in one order per
    coin, where each request looks back to the last quote, so no pairs are formed.
    """
    others = [name for name in requests.columns if name not in ("id", "requested_at")]
    quoted = F.struct(F.col(SNAPSHOT_KEY).alias("quoted_at"), F.col("current_price").alias("price"))
    known = quotes.select("id", F.col(SNAPSHOT_KEY).alias("at"), F.lit(0).alias("asks"), quoted.alias("quote"))
    asked = requests.select("id", F.col("requested_at").alias("at"), F.lit(1).alias("asks"), F.struct(F.lit(0).alias("_"), *others).alias("request"))
    line = known.unionByName(asked, allowMissingColumns=True)
    found = last_before(line, "quote", "last_quote", ["at", "asks"], ["id"]).where("asks = 1")
    return found.select(
        "id",
        F.col("at").alias("requested_at"),
        F.col("last_quote.quoted_at").alias("quoted_at"),
        F.col("last_quote.price").alias("price"),
        *(F.col(f"request.{name}").alias(name) for name in others),
    )


def reported_and_actual_changes(bronze: DataFrame, lag_seconds: int) -> DataFrame:
    """Each quote's reported 24 h change next to the change since the coin's last
    known price ``lag_seconds`` earlier."""
    quotes = coin_quotes_per_instant(bronze)
    before = F.timestamp_micros(F.unix_micros(SNAPSHOT_KEY) - F.lit(lag_seconds * 1_000_000))
    requests = quotes.select("id", before.alias("requested_at"), F.col("current_price").alias("now"), F.col(CHANGE).alias("reported_change"))
    actual = 100 * (F.col("now") / F.col("price") - 1)
    found = last_known_prices(quotes, requests)
    return found.select("id", "requested_at", "quoted_at", "price", actual.alias("actual_change"), "reported_change")
