"""Declared schemas of every table the pipeline reads or writes.

Reading with a declared schema skips inference and pins types, so files that
disagree (an all-null column stored as int in one file and double in another)
still load as one table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eleven fields kept from each coin object of a markets response, in
# stored order. Anything else in the payload is dropped.
BRONZE_FIELDS = [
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
]

TEXT_FIELDS = ["id", "symbol", "name", "last_updated", "image"]
NUMBER_FIELDS = [f for f in BRONZE_FIELDS if f not in TEXT_FIELDS]

DATE_PARTITIONS = ["year", "month", "day"]

SNAPSHOT_KEY = "ingestion_timestamp"


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


BRONZE = _struct(
    *[(f, StringType() if f in TEXT_FIELDS else DoubleType()) for f in BRONZE_FIELDS],
    ("ingestion_timestamp", TimestampType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

SILVER = _struct(
    ("id", StringType()),
    ("symbol", StringType()),
    ("name", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", LongType()),
    ("total_volume", LongType()),
    ("price_change_percentage_24h", DoubleType()),
    ("price_change_percentage_7d_in_currency", DoubleType()),
    ("circulating_supply", DoubleType()),
    ("last_updated", TimestampType()),
    ("image", StringType()),
    ("ingestion_timestamp", TimestampType()),
    ("silver_processed_at", TimestampType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

# Gold top-N rows: the six display columns plus the snapshot and its rank.
GOLD_TOP = _struct(
    ("ingestion_timestamp", TimestampType()),
    ("rank", IntegerType()),
    ("name", StringType()),
    ("symbol", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", LongType()),
    ("total_volume", LongType()),
    ("price_change_percentage_24h", DoubleType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

MARKET_STATS = _struct(
    ("ingestion_timestamp", TimestampType()),
    ("total_coins", LongType()),
    ("total_market_cap", LongType()),
    ("avg_24h_change", DoubleType()),
    ("highest_price", DoubleType()),
    ("lowest_price", DoubleType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

RESPONSES = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("status", IntegerType()),
    ("request", StringType()),
    ("body", StringType()),
)

# Archived gold top-20 rows written by earlier transform runs.
GOLD_RUNS = _struct(
    ("run_id", LongType()),
    ("run_at", TimestampType()),
    ("snapshot_at", TimestampType()),
    ("rank", IntegerType()),
    ("name", StringType()),
    ("symbol", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", LongType()),
    ("total_volume", LongType()),
    ("price_change_percentage_24h", DoubleType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

TRANSFORM_RUNS = _struct(
    ("run_id", LongType()),
    ("snapshot_at", TimestampType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("status", StringType()),
    ("error", StringType()),
)

REJECTED_RESPONSES = StructType(
    RESPONSES.fields
    + [
        StructField("reason", StringType(), True),
        StructField("year", StringType(), True),
        StructField("month", StringType(), True),
        StructField("day", StringType(), True),
    ]
)

QUARANTINE = StructType(
    [f for f in BRONZE.fields if f.name not in DATE_PARTITIONS]
    + [
        StructField("reason", StringType(), True),
        StructField("year", StringType(), True),
        StructField("month", StringType(), True),
        StructField("day", StringType(), True),
    ]
)

RUN_LOG = _struct(
    ("run_id", StringType()),
    ("snapshot_at", TimestampType()),
    ("started_at", TimestampType()),
    ("finished_at", TimestampType()),
    ("status", StringType()),
    ("error", StringType()),
    ("bronze_rows", LongType()),
    ("silver_rows", LongType()),
)

# What is kept of a day so that any range of days can be summed up from it.
DAILY_SUMMARIES = _struct(
    ("source", StringType()),
    ("changes", LongType()),
    ("change_sketch", BinaryType()),
    ("gains", LongType()),
    (
        "gainers",
        _struct(
            ("sketch", BinaryType()),
            ("maxItemsTracked", IntegerType()),
            ("itemDataType", StringType()),
            ("itemDataTypeDDL", StringType()),
        ),
    ),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

# When a batch job last made the silver of a day anew.
REBUILT_DAYS = _struct(
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
    ("rebuilt_at", TimestampType()),
)

MERGED_GOLD = _struct(
    ("snapshot_at", TimestampType()),
    ("rank", IntegerType()),
    ("name", StringType()),
    ("symbol", StringType()),
    ("current_price", DoubleType()),
    ("market_cap", LongType()),
    ("total_volume", LongType()),
    ("price_change_percentage_24h", DoubleType()),
    ("from_bronze", BooleanType()),
    ("year", StringType()),
    ("month", StringType()),
    ("day", StringType()),
)

# Source tables of a landing folder: table name -> schema.
SOURCE_TABLES = {
    "coin_quotes": BRONZE,
    "market_responses": RESPONSES,
    "gold_top20_runs": GOLD_RUNS,
    "transform_runs": TRANSFORM_RUNS,
}
