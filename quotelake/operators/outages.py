"""Stretches of failed fetches in the landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ordered import last_before
from quotelake.sources import responses as R


def fetches(responses: DataFrame) -> DataFrame:
    """(fetched_at, good, throttled): one row per fetch, whatever was delivered
    again. One accepted response makes a fetch good."""
    return responses.groupBy("fetched_at").agg(
        F.max(R.is_accepted()).alias("good"),
        F.max(F.coalesce(F.col("status") == 429, F.lit(False))).alias("throttled"),
    )


def outages(responses: DataFrame) -> DataFrame:
    """One row per run of consecutive failed fetches: when it began and ended,
    how many fetches failed and how many of them were throttled, and how long
    market data was missing between the good fetches around it.

    All fetches between the same two good ones form an outage, so an outage is
    known by the good fetch before it, however long it lasts.
    """
    seen = fetches(responses).withColumn("good_at", F.when(F.col("good"), F.col("fetched_at")))
    seen = last_before(seen, "good_at", "last_good_at", ["fetched_at"])
    failed = (
        seen.where("not good")
        .groupBy("last_good_at")
        .agg(
            F.min("fetched_at").alias("first_failed_at"),
            F.max("fetched_at").alias("last_failed_at"),
            F.count("*").alias("failed_fetches"),
            F.count_if(F.col("throttled")).alias("throttled"),
        )
    )
    following = seen.where("good").select(F.col("last_good_at").alias("after"), F.col("good_at").alias("next_good_at"))
    gap = F.floor((F.unix_micros("next_good_at") - F.unix_micros("last_good_at")) / F.lit(1_000_000))
    return failed.join(following, F.col("last_good_at").eqNullSafe(F.col("after")), "left").select(
        "first_failed_at",
        "last_failed_at",
        "failed_fetches",
        "throttled",
        "last_good_at",
        "next_good_at",
        gap.cast("long").alias("gap_seconds"),
    )
