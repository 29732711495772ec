"""Properties of the cleaning rules on generated values."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning
from quotelake.operators.snapshots import latest_snapshot
from quotelake.session import configure
from tests.fixtures import UTC, bronze_rows

LONG_MIN, LONG_END = -(2**63), 2**63

doubles = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True),
    st.floats(min_value=-1e20, max_value=1e20),
    st.sampled_from([0.0, -0.0, 2.0**63, -(2.0**63), 9.2e18, 1.5, -1.5]),
    st.none(),
)


def python_to_long(v):
    if v is None or math.isnan(v) or math.isinf(v):
        return None
    if not (LONG_MIN <= v < LONG_END):
        return None
    return int(v)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(doubles, min_size=1, max_size=40))
def test_to_long_matches_truncation_with_range_check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(Q.to_long("v")).collect()]
    assert got == [python_to_long(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(doubles, doubles), min_size=1, max_size=30))
def test_cleaning_sorts_every_row_once(spark, pairs):
    configure(spark)
    bronze = bronze_rows(
        spark, [{"id": str(i), "current_price": p, "market_cap": c} for i, (p, c) in enumerate(pairs)]
    )
    kept = {r["id"] for r in cleaning.to_silver(bronze, "2025-07-01T00:00:00Z").collect()}
    dropped = {r["id"]: r["reason"] for r in cleaning.quarantine(bronze).collect()}
    assert kept.isdisjoint(dropped) and kept | set(dropped) == {str(i) for i in range(len(pairs))}
    for i, (p, c) in enumerate(pairs):
        incomplete = p is None or c is None or math.isnan(p) or math.isnan(c)
        if incomplete:
            assert dropped[str(i)] == "incomplete"
        elif p <= 0:
            assert dropped[str(i)] == "non_positive_price"
        else:
            assert str(i) in kept


def test_two_snapshots_on_one_day_latest_is_the_later(spark):
    configure(spark)
    early = dt.datetime(2025, 7, 1, 1, 0, tzinfo=UTC)
    late = dt.datetime(2025, 7, 1, 23, 0, tzinfo=UTC)
    bronze = bronze_rows(spark, [
        {"id": "a", "current_price": 1.0, "market_cap": 5.0, "ingestion_timestamp": early},
        {"id": "b", "current_price": 1.0, "market_cap": 5.0, "ingestion_timestamp": late},
    ])
    rows = latest_snapshot(bronze).select("id", F.unix_micros("ingestion_timestamp").alias("t")).collect()
    assert [(r["id"], r["t"]) for r in rows] == [("b", int(late.timestamp() * 1_000_000))]
