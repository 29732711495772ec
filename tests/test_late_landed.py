"""The dominance count behind late_landed_responses against brute force."""

from __future__ import annotations

import datetime as dt
import random

from quotelake.operators.quality import late_landed
from quotelake.session import configure
from quotelake.sources.schemas import RESPONSES


def brute_force(rows):
    out = {}
    for rid, f, l in rows:
        n = sum(1 for _, f2, l2 in rows if f2 > f and l2 < l)
        if n:
            out[rid] = n
    return out


def test_matches_brute_force_with_ties_and_clock_skew(spark):
    configure(spark)
    rng = random.Random(11)
    base = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = []
    # Made-up fetch and landing times: many equal fetch times, long and
    # negative delays (a response "landing" before its fetch).
    for rid in range(300):
        f = base + dt.timedelta(seconds=rng.choice(range(0, 4000, 7)))
        l = f + dt.timedelta(seconds=rng.randint(-300, 20000))
        rows.append((rid, f, l))
    df = spark.createDataFrame([(r, f, l, 200, "/m", "[]") for r, f, l in rows], RESPONSES)
    got = {r["response_id"]: r["overtaken_by"] for r in late_landed(df).collect()}
    assert got == brute_force(rows)
    delays = {r["response_id"]: r["delay_seconds"] for r in late_landed(df).collect()}
    for rid, f, l in rows:
        if rid in delays:
            assert delays[rid] == (l - f) // dt.timedelta(seconds=1)
