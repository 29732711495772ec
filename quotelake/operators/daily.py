"""Per-day rollups of the bronze history: coverage, approximate distinct coins
and approximate change percentiles.

Days are the stored ``year``/``month``/``day`` strings. Distinct counts are
done as two-level aggregations (day+key, then day) instead of several
``count(distinct)`` in one aggregate, which Spark would plan with an Expand
that multiplies every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.sources.schemas import DATE_PARTITIONS, SNAPSHOT_KEY

# HLL sketch size for distinct coins: 2^14 buckets, about 0.8 % relative
# standard error; small days stay exact in the sketch's list mode.
DISTINCT_LG_K = 14

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def snapshot_coverage(bronze: DataFrame) -> DataFrame:
    """Per day: snapshots, bronze rows, rows surviving cleaning, distinct
    cleaned coins, and the first and last snapshot time."""
    per_snapshot = bronze.groupBy(*DATE_PARTITIONS, SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(Q.is_kept()).alias("_silver")
    )
    per_day = per_snapshot.groupBy(*DATE_PARTITIONS).agg(
        F.count(SNAPSHOT_KEY).alias("snapshots"),
        F.sum("_rows").alias("bronze_rows"),
        F.sum("_silver").alias("silver_rows"),
        F.min(SNAPSHOT_KEY).alias("first_snapshot"),
        F.max(SNAPSHOT_KEY).alias("last_snapshot"),
    )
    coins = (
        bronze.where(Q.is_kept() & F.col("id").isNotNull())
        .groupBy(*DATE_PARTITIONS, "id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*DATE_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("coins"))
    )
    return per_day.join(coins, DATE_PARTITIONS, "left").select(
        *DATE_PARTITIONS,
        "snapshots",
        "bronze_rows",
        "silver_rows",
        F.coalesce("coins", F.lit(0)).cast("long").alias("coins"),
        "first_snapshot",
        "last_snapshot",
    )


def approx_distinct_coins(bronze: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per day, an HLL estimate of distinct coin ids among valid quotes, and
    the exact number of valid rows. A sketch ignores empty strings, so every id
    is given a prefix. Sketches are mergeable, so days can be
    rolled up further without rescanning."""
    valid = bronze.where(Q.is_kept() & F.col("id").isNotNull())
    return (
        valid.groupBy(*DATE_PARTITIONS)
        .agg(
            F.hll_sketch_agg(F.concat(F.lit("="), "id"), lg_k).alias("_sketch"),
            F.count(F.lit(1)).alias("valid_rows"),
        )
        .select(
            *DATE_PARTITIONS,
            F.hll_sketch_estimate("_sketch").cast("long").alias("distinct_coins"),
            "valid_rows",
        )
    )


def approx_change_quantiles(bronze: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per day, approximate 10th, 50th and 90th percentiles of the 24 h change
    over valid quotes (values taken from the data), with the exact count."""
    change = F.col("price_change_percentage_24h")
    values = bronze.where(Q.is_kept() & Q.is_number(change))
    q = F.percentile_approx(change, [0.1, 0.5, 0.9], accuracy)
    return (
        values.groupBy(*DATE_PARTITIONS)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            *DATE_PARTITIONS,
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )
