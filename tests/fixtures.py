"""Small bronze inputs built in the tests.

All quotes below are sample values made up for the tests; they are not
market data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quotelake.sources.schemas import BRONZE

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 30, 2, 55, tzinfo=UTC)


def bronze_rows(spark: SparkSession, rows: list[dict], ts: dt.datetime = T0) -> DataFrame:
    """Bronze DataFrame from partial dicts; missing fields are null and the
    date partitions follow ``ts`` unless given."""
    full = []
    for r in rows:
        stamp = r.get("ingestion_timestamp", ts)
        u = stamp.astimezone(UTC)
        base = {f.name: None for f in BRONZE.fields}
        base.update(
            {
                "ingestion_timestamp": stamp,
                "year": f"{u.year:04d}",
                "month": f"{u.month:02d}",
                "day": f"{u.day:02d}",
                "last_updated": "2026-03-30T02:50:00.000Z",
            }
        )
        base.update(r)
        full.append(tuple(base[f.name] for f in BRONZE.fields))
    return spark.createDataFrame(full, BRONZE)


def logged_sample(spark: SparkSession) -> DataFrame:
    """Five quotes shaped like one page of the markets feed."""
    rows = [
        ("bitcoin", "btc", "Bitcoin", 67096.0, 1342837377877.0, 27645133857.0, 0.54022, 20008943.0),
        ("ethereum", "eth", "Ethereum", 2031.33, 245227521365.0, 11809599848.0, 1.19707, 120691443.6586336),
        ("tether", "usdt", "Tether", 0.999179, 184062727906.0, 42518887829.0, -0.00311, 184216554250.0974),
        ("binancecoin", "bnb", "BNB", 616.82, 84200829263.0, 773415454.0, 0.62359, 136357217.16),
        ("ripple", "xrp", "XRP", 1.35, 82742430683.0, 1578642455.0, 0.92052, 61344583754.0),
    ]
    keys = ["id", "symbol", "name", "current_price", "market_cap", "total_volume",
            "price_change_percentage_24h", "circulating_supply"]
    return bronze_rows(spark, [dict(zip(keys, r)) for r in rows])


def edge_rows(spark: SparkSession) -> DataFrame:
    """One snapshot exercising ties, nulls, NaN, zero and negative prices."""
    nan = float("nan")
    spec = [
        ("a", "btc", 100.0, 1000.0, 10.9, 2.675, None),
        ("b", "eth", 50.0, 900.0, None, -1.005, None),
        ("c", "btc", 7.0, 800.0, 1.0, 0.004, None),
        ("d", "tie", 2.0, 700.0, 1.0, None, "junk"),
        ("e", "tie2", 1.0, 700.0, 1.0, 0.0, "null"),
        (None, "anon", 3.0, 600.0, 1.0, 1.0, None),
        ("g", "dust", 0.00001, 0.0, 1.0, -3.0, None),
        ("h", "nop", None, 500.0, 1.0, 1.0, None),
        ("i", "nan", nan, 500.0, 1.0, 1.0, None),
        ("j", "nocap", 1.0, None, 1.0, 1.0, None),
        ("k", "zero", 0.0, 500.0, 1.0, 1.0, None),
        ("l", "neg", -1.0, 500.0, 1.0, 1.0, None),
    ]
    rows = []
    for id_, sym, price, cap, vol, pct, lu in spec:
        r = {"id": id_, "symbol": sym, "name": sym, "current_price": price, "market_cap": cap,
             "total_volume": vol, "price_change_percentage_24h": pct}
        if lu == "junk":
            r["last_updated"] = "junk"
        elif lu == "null":
            r["last_updated"] = None
        rows.append(r)
    return bronze_rows(spark, rows)
