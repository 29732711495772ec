"""Streaming gold: per-snapshot statistics, per-snapshot top 20 and the live
headline, kept current as bronze rows stream in (late and replayed snapshots
included).

- Statistics are a streaming aggregation keyed by snapshot in update mode:
  Spark keeps one small partial aggregate per snapshot as state, and each
  micro-batch upserts the snapshots it changed.
- Top 20 re-ranks, in each micro-batch, only the snapshots that batch
  touched, from all of their cleaned rows so far. Cleaned rows are stored per
  (day, stream, micro-batch), so a replayed batch overwrites its own rows and the
  ranking is the same batch operator as in the batch jobs.
- The live headline follows the newest snapshot seen so far; an older
  snapshot landing late never replaces it.

Every write of a micro-batch replaces whole snapshots or its own batch
partition, so a batch replayed after a failure leaves the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning, headline, ranking, stats
from quotelake.operators.joins import join_small
from quotelake.operators.snapshots import newest_micros, ts_literal
from quotelake.plans.transform import in_days, replace_snapshots, touched_days
from quotelake.session import shared_dir
from quotelake.sources import schemas
from quotelake.sources.schemas import DATE_PARTITIONS, SNAPSHOT_KEY
from quotelake.sources.tables import Lake, clustered_by_day, read_layer

STREAM_COLUMN = "stream_id"
BATCH_COLUMN = "batch_id"


def _start(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_snapshot_stats(
    bronze_stream: DataFrame, lake: Lake, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the five market statistics of every snapshot in the gold
    statistics table, snapshots without valid rows included."""
    per_snapshot = bronze_stream.groupBy(SNAPSHOT_KEY).agg(*stats.stats_aggregates())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        changed = batch.checkpoint(eager=True)
        keys = changed.select(SNAPSHOT_KEY)
        days = touched_days(keys)
        if days:
            rows = Q.with_utc_date_parts(changed, SNAPSHOT_KEY)
            replace_snapshots(spark, lake.read_gold_market_stats, lake.gold_market_stats, rows, keys, days)

    return _start(per_snapshot, upsert, checkpoint, "update", available_now)


def stream_silver_path(lake: Lake) -> str:
    return f"{lake.root.rstrip('/')}/stream/silver_by_batch"


# Cleaned rows stored per (day, stream, micro-batch): silver columns and both ids.
STREAM_SILVER = StructType(
    schemas.SILVER.fields
    + [StructField(STREAM_COLUMN, StringType(), True), StructField(BATCH_COLUMN, LongType(), True)]
)


def start_snapshot_top20(
    bronze_stream: DataFrame,
    lake: Lake,
    checkpoint: str,
    top_n: int = 20,
    live_headline: bool = False,
    available_now: bool = True,
    stream_id: str | None = None,
) -> StreamingQuery:
    """Keep each snapshot's top ``top_n`` in the gold top-20 table, and with
    ``live_headline`` the headline figures of the newest snapshot.

    Streams over different sources can fill one lake: each stores its cleaned
    rows under its ``stream_id``, by default a digest of its checkpoint's path.
    Name it to start a stream over with a new checkpoint in place of the old."""
    silver_path = stream_silver_path(lake)
    stream_id = stream_id or "s" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        keys = batch.select(SNAPSHOT_KEY).distinct().checkpoint(eager=True)
        days = touched_days(keys)
        if days:
            cleaned = cleaning.to_silver(batch, processed_at=None).withColumns(
                {STREAM_COLUMN: F.lit(stream_id), BATCH_COLUMN: F.lit(batch_id).cast("long")}
            )
            (
                clustered_by_day(cleaned)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*DATE_PARTITIONS, STREAM_COLUMN, BATCH_COLUMN)
                .parquet(silver_path)
            )
            stored = in_days(read_layer(spark, silver_path, STREAM_SILVER), days)
            silver = of_snapshots(stored, keys)
            top = ranking.gold_top(silver, n=top_n, by=(SNAPSHOT_KEY,), extra=DATE_PARTITIONS)
            replace_snapshots(spark, lake.read_gold_top20, lake.gold_top20, top, keys, days)
        if live_headline:
            refresh_live_headline(spark, lake, batch)

    return _start(bronze_stream, upsert, checkpoint, "append", available_now)


# Most snapshots a micro-batch may touch for them to be filtered as constants.
LITERAL_KEY_LIMIT = 10_000


def of_snapshots(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows of the snapshots in ``keys``. A micro-batch touches a
    bounded number of snapshots, so their times are applied as constants,
    which Parquet footer statistics use to skip files of other snapshots;
    past ``LITERAL_KEY_LIMIT`` a semi join is used instead."""
    micros = keys.select(F.unix_micros(SNAPSHOT_KEY).alias("m")).limit(LITERAL_KEY_LIMIT + 1).collect()
    if len(micros) > LITERAL_KEY_LIMIT:
        return join_small(stored, keys, SNAPSHOT_KEY, "left_semi")
    return stored.where(F.col(SNAPSHOT_KEY).isin(*[ts_literal(r["m"]) for r in micros]))


def live_path(lake: Lake) -> str:
    return f"{lake.root.rstrip('/')}/gold/live_headline"


LIVE_SCHEMA = (
    "ingestion_timestamp timestamp, btc_price double, eth_price double, "
    "gainers bigint, coins bigint, avg_change double"
)


def read_live_headline(spark: SparkSession, lake: Lake) -> DataFrame:
    """The live headline row (none when the newest snapshot has no valid row)."""
    newest = _read_newest(spark, lake)
    if newest is None:
        return spark.createDataFrame([], LIVE_SCHEMA)
    rows = read_layer(spark, f"{live_path(lake)}/headline", StructType.fromDDL(LIVE_SCHEMA))
    return rows.where(F.col(SNAPSHOT_KEY) == ts_literal(newest))


def _read_newest(spark: SparkSession, lake: Lake) -> int | None:
    """Microseconds of the newest snapshot seen so far, if any."""
    marker = read_layer(spark, f"{live_path(lake)}/newest", StructType.fromDDL("newest_micros bigint"))
    return marker.agg(F.max("newest_micros")).first()[0]


def refresh_live_headline(spark: SparkSession, lake: Lake, batch: DataFrame) -> None:
    """Advance the newest snapshot to the greatest one seen so far and store
    its headline figures (no row when it has no valid row)."""
    previous = _read_newest(spark, lake)
    seen = newest_micros(batch, SNAPSHOT_KEY)
    candidates = [t for t in (previous, seen) if t is not None]
    if not candidates:
        return
    newest = max(candidates)
    top = lake.read_gold_top20(spark).where(F.col(SNAPSHOT_KEY) == ts_literal(newest))
    figures = headline.headline_metrics(top, by=(SNAPSHOT_KEY,)).checkpoint(eager=True)
    figures.write.mode("overwrite").parquet(f"{live_path(lake)}/headline")
    spark.createDataFrame([(newest,)], "newest_micros bigint").write.mode("overwrite").parquet(
        f"{live_path(lake)}/newest"
    )
