"""Price series, outages and looking back, on rows made up here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from quotelake.operators import outages, prices
from quotelake.operators.ordered import last_before
from quotelake.session import configure
from quotelake.sources import schemas
from tests.fixtures import UTC, bronze_rows


@pytest.fixture(autouse=True)
def _utc(spark):
    configure(spark)


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 4, day, hour, minute, tzinfo=UTC)


def quote(id_, when, price, cap=1.0, change=None):
    return {"id": id_, "ingestion_timestamp": when, "current_price": price, "market_cap": cap, "price_change_percentage_24h": change}


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_looking_back_crosses_ranges(spark, keys):
    """One key holds most rows, so it spans several ranges."""
    draw = random.Random(len(keys))
    rows = [(draw.choice("aaaaaaab") if i else None, i, draw.choice([None, None, None, i])) for i in range(400)]
    given = spark.createDataFrame(rows, "k string, at int, v int")
    found = {r["at"]: r["back"] for r in last_before(given, "v", "back", ["at"], keys).collect()}
    last, expected = {}, {}
    for key, i, value in rows:
        key = key if keys else ""
        expected[i] = last.get(key)
        last[key] = last.get(key) if value is None else value
    assert found == expected


def test_quotes_are_spread_over_all_shuffle_partitions(spark):
    """Few rows too, so that a task's tables stay small with many."""
    rows = [("x", 1.0, 1.0, at(1 + n // 24, n % 24)) for n in range(200)]
    quotes = spark.createDataFrame(rows, "id string, current_price double, market_cap double, ingestion_timestamp timestamp")
    found = prices.coin_quotes_per_instant(quotes.withColumn(prices.CHANGE, F.lit(1.0)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert found.select(F.spark_partition_id().alias("n")).distinct().count() == partitions


def response(id_, when, status, body="[]"):
    return (id_, when, when, status, "", body)


def test_outages_between_good_fetches(spark):
    rows = [
        response(1, at(1, 0), 500),
        response(2, at(1, 1), 200, "[] x"),
        response(3, at(1, 2), 200),
        response(4, at(1, 3), 429),
        response(5, at(1, 3), 200),
        response(6, at(1, 4), 429),
        response(7, at(1, 5), 200, "{}"),
        response(8, at(1, 5), 429),
        response(9, at(1, 6, 30), 200, "[1]"),
        response(10, at(1, 7), None, None),
    ]
    given = spark.createDataFrame(rows, schemas.RESPONSES)
    found = sorted(tuple(row) for row in outages.outages(given.unionByName(given)).collect())
    naive = [tuple(v.astimezone(UTC).hour if isinstance(v, dt.datetime) else v for v in row) for row in found]
    assert naive == [(0, 1, 2, 0, None, 2, None), (4, 5, 2, 2, 3, 6, 12_600), (7, 7, 1, 0, 6, None, None)]
    assert outages.outages(given.limit(0)).count() == 0
    assert [row["next_good_at"] for row in outages.outages(given.where("response_id = 1")).collect()] == [None]


def candle_rows(spark):
    rows = [
        quote("a", at(1, 9), 10.0),
        quote("a", at(1, 12), 30.0, cap=5.0),
        quote("a", at(1, 12), 5.0, cap=6.9),
        quote("a", at(1, 12), 4.0, cap=6.9),
        quote("a", at(1, 13), float("nan")),
        quote("a", at(1, 14), -1.0),
        quote("a", at(4), 20.0, cap=1e30),
        quote(None, at(4), 1.0),
    ]
    return bronze_rows(spark, rows + rows[:4])


def test_candles_choose_ties_and_look_back_over_gaps(spark):
    found = sorted(tuple(row) for row in prices.daily_candles(candle_rows(spark)).collect())
    assert found == [
        ("a", dt.date(2025, 4, 1), 10.0, 30.0, 4.0, 5.0, 2, 6, None),
        ("a", dt.date(2025, 4, 4), 20.0, 20.0, 20.0, 20.0, 1, None, 300.0),
    ]


def test_risk_of_coins_that_follow_gaps_and_stand_still(spark):
    closes = {
        "lead": {1: 100.0, 2: 110.0, 3: 99.0, 4: 99.0, 5: 120.0},
        "same": {1: 10.0, 2: 11.0, 3: 9.9, 4: 9.9, 5: 12.0},
        "gap": {1: 8.0, 3: 2.0, 5: 4.0},
        "flat": {1: 3.0, 2: 3.0, 3: 3.0, 4: 3.0},
    }
    bronze = bronze_rows(spark, [quote(id_, at(day), price) for id_, days in closes.items() for day, price in days.items()])
    found = {row["id"]: row for row in prices.risk_profile(prices.daily_candles(bronze), "lead").collect()}
    assert {id_: (row["days"], row["returns"]) for id_, row in found.items()} == {"lead": (5, 4), "same": (5, 4), "gap": (3, 0), "flat": (4, 3)}
    assert math.isclose(found["same"]["benchmark_correlation"], 1.0)
    assert math.isclose(found["lead"]["max_drawdown"], 0.1) and found["gap"]["max_drawdown"] == 0.75
    returns = [0.1, -0.1, 0.0, 120 / 99 - 1]
    mean = sum(returns) / 4
    assert math.isclose(found["lead"]["volatility"], math.sqrt(sum((r - mean) ** 2 for r in returns) / 3))
    assert found["gap"]["volatility"] is None and found["flat"]["volatility"] == 0.0
    assert found["gap"]["benchmark_correlation"] is None and found["flat"]["benchmark_correlation"] is None


def test_price_of_any_instant_forms_no_pairs(spark):
    """A request at the time of a quote takes it; one before the first has no price."""
    bronze = bronze_rows(spark, [quote("a", at(1), 1.0), quote("a", at(3), 3.0), quote("b", at(2), 2.0)])
    asked = [("a", at(1), "x"), ("a", at(2, 23), "y"), ("a", at(9), "z"), ("b", at(1), "early"), ("c", at(5), "unknown")]
    requests = spark.createDataFrame(asked, "id string, requested_at timestamp, quote string")
    found = prices.last_known_prices(prices.coin_quotes_per_instant(bronze), requests)
    assert {row["quote"]: row["price"] for row in found.collect()} == {"x": 1.0, "y": 1.0, "z": 3.0, "early": None, "unknown": None}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_reported_changes_next_to_actual_ones(spark):
    bronze = bronze_rows(spark, [quote("a", at(1), 4.0, change=float("nan")), quote("a", at(2), 5.0, change=24.0)])
    found = prices.reported_and_actual_changes(bronze, 86_400).orderBy("requested_at").collect()
    assert [(row["price"], row["actual_change"], row["reported_change"]) for row in found] == [(None, None, None), (4.0, 25.0, 24.0)]
    assert prices.reported_and_actual_changes(bronze.where(F.lit(False)), 1).count() == 0
