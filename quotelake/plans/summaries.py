"""Daily summaries of limited size that answer questions about any range of days
without reading its quotes again.

Each UTC day keeps a quantile sketch of its 24 h changes and a sketch of the
coins that gained most often. Sketches merge, and the error of a merged one is
that of a single one, however many days it spans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning, ranking
from quotelake.plans.transform import DEFAULT_TOP_N, Day, day_rows
from quotelake.sources.schemas import DAILY_SUMMARIES, DATE_PARTITIONS, SNAPSHOT_KEY
from quotelake.sources.tables import Lake, overwrite_days, read_layer

CHANGE = "price_change_percentage_24h"

#: Ranks of a sketch of this size are off by less than half a percent of all
#: values, in 99 of 100 cases; it takes about 25 KB at most.
QUANTILE_SIZE = 1000
#: Coins that a day's sketch can tell apart. Counts are off by less than a
#: thousandth of all gains; up to three quarters of so many coins they are exact.
COINS_TRACKED = 4096


def renew(spark: SparkSession, bronze: DataFrame, lake: Lake) -> list[Day]:
    """Bring the stored summaries up to date with ``bronze`` and return the days
    that were summed up anew: those whose quotes changed, by their number and
    checksum. Days without quotes any more are cleared."""
    current = _sources(bronze)
    stored = {tuple(row[1:]): row[0] for row in read(spark, lake).select("source", *DATE_PARTITIONS).collect()}
    changed = sorted(day for day in current.keys() | stored.keys() if current.get(day) != stored.get(day))
    if changed:
        known = [(*day, source) for day, source in current.items() if day in set(changed)]
        sources = spark.createDataFrame(known, "year string, month string, day string, source string")
        summed = _summed_up(day_rows(bronze, changed), sources)
        overwrite_days(summed.select(*DAILY_SUMMARIES.fieldNames()), lake.daily_summaries, changed)
    return changed


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_layer(spark, lake.daily_summaries, DAILY_SUMMARIES)


def _sources(bronze: DataFrame) -> dict[Day, str]:
    """Number and checksum of the quotes of each UTC day, in whatever order they
    are. One small row per day reaches the driver."""
    checksum = F.sum(F.xxhash64(SNAPSHOT_KEY, "id", "symbol", "current_price", "market_cap", CHANGE).cast("decimal(20, 0)"))
    days = Q.with_utc_date_parts(bronze, SNAPSHOT_KEY).groupBy(*DATE_PARTITIONS)
    return {tuple(row[:3]): row[3] for row in days.agg(F.concat_ws(":", F.count("*"), checksum)).collect()}


def _summed_up(rows: DataFrame, sources: DataFrame) -> DataFrame:
    values = Q.with_utc_date_parts(rows.where(Q.is_kept() & Q.is_number(CHANGE)), SNAPSHOT_KEY)
    changes = values.groupBy(*DATE_PARTITIONS).agg(
        F.count("*").alias("changes"), F.kll_sketch_agg_double(CHANGE, QUANTILE_SIZE).alias("change_sketch")
    )
    ranked = ranking.rank_by_market_cap(cleaning.to_silver(rows), DEFAULT_TOP_N)
    complete = F.max("rank").over(Window.partitionBy(SNAPSHOT_KEY)) == DEFAULT_TOP_N
    gained = F.col("id").isNotNull() & Q.is_number(CHANGE) & (Q.round2(CHANGE) > 0)
    gains = ranked.withColumn("complete", complete).where(F.col("complete") & gained).groupBy(*DATE_PARTITIONS)
    gains = gains.agg(F.count("*").alias("gains"), F.expr(f"approx_top_k_accumulate(id, {COINS_TRACKED})").alias("gainers"))
    summed = sources.join(changes, DATE_PARTITIONS, "left").join(gains, DATE_PARTITIONS, "left")
    return summed.na.fill(0, ["changes", "gains"])


def change_quantiles(summaries: DataFrame, ranges: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """(first_day, last_day, n, p10, p50, p90) for each distinct range of days,
    both ends included, that holds a 24 h change. Percentiles are values of the
    range."""
    wanted = summaries.sparkSession.createDataFrame(sorted(set(ranges)), "first_day date, last_day date")
    within = Q.partition_date().between(F.col("first_day"), F.col("last_day"))
    merged = (
        summaries.where("changes > 0")
        .join(F.broadcast(wanted), within)
        .groupBy("first_day", "last_day")
        .agg(F.sum("changes").alias("n"), F.kll_merge_agg_double("change_sketch").alias("sketch"))
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.select("first_day", "last_day", "n", *found)


def frequent_gainers(summaries: DataFrame, first_day: dt.date, last_day: dt.date, k: int) -> DataFrame:
    """(rank, id, gains, all_gains): the ``k`` coins that were most often in a
    complete top 20 with a rise, from ``first_day`` to ``last_day``. ``gains`` is an
    estimate, ``all_gains`` exact."""
    within = summaries.where((F.col("gains") > 0) & Q.partition_date().between(F.lit(first_day), F.lit(last_day)))
    # Sketches can't be combined over tasks without rows, which a group doesn't have.
    merged = within.groupBy(F.lit("range")).agg(
        F.sum("gains").alias("all_gains"), F.expr(f"approx_top_k_combine(gainers, {COINS_TRACKED})").alias("gainers")
    )
    coins = merged.select("all_gains", F.expr(f"inline(approx_top_k_estimate(gainers, {COINS_TRACKED}))").alias("id", "gains"))
    # A sketch holds a few thousand coins at most, so one task can rank them.
    order = Window.orderBy(F.desc("gains"), "id")
    ranked = coins.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("rank", "id", "gains", "all_gains")
