"""Answers from stored daily summaries against those from all quotes."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning, ranking
from quotelake.plans import price_queries, summaries
from quotelake.plans.quote_queries import PROCESSED_AT
from quotelake.session import configure
from quotelake.sources.tables import Lake, read_source
from tests.conftest import data_root
from tests.fixtures import UTC, bronze_rows

CHANGE = summaries.CHANGE


@pytest.fixture(autouse=True)
def _utc(spark):
    configure(spark)


@pytest.mark.parametrize("size", [summaries.QUANTILE_SIZE, 400])
def test_quantiles_of_ranges_are_within_one_percent(spark, monkeypatch, size):
    monkeypatch.setattr(summaries, "QUANTILE_SIZE", size)
    folder = str(data_root() / "sf0.01")
    kept = read_source(spark, folder, "coin_quotes").where(Q.is_kept() & Q.is_number(CHANGE))
    values = kept.select(Q.utc_date("ingestion_timestamp").alias("day"), CHANGE).collect()
    nothing = (dt.date(2030, 1, 1), dt.date(2030, 1, 2))
    found = price_queries.change_quantiles_over_range(spark, folder, [*price_queries.RANGES, price_queries.RANGES[0], nothing]).collect()
    assert {(row["first_day"], row["last_day"]) for row in found} == set(price_queries.RANGES) and len(found) == 3
    for row in found:
        ordered = sorted(change for day, change in values if row["first_day"] <= day <= row["last_day"])
        assert row["n"] == len(ordered)
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            low, high = (int(len(ordered) * (q + off)) for off in (-0.01, 0.01))
            assert row[name] in ordered and ordered[low - 1] <= row[name] <= ordered[high]


def test_gainers_match_a_count_of_all_top_lists(spark):
    folder = str(data_root() / "sf0.01")
    silver = cleaning.to_silver(read_source(spark, folder, "coin_quotes"), PROCESSED_AT)
    ranked = ranking.rank_by_market_cap(silver).select("ingestion_timestamp", "id", "rank", Q.round2(CHANGE).alias("change")).collect()
    complete = {row["ingestion_timestamp"] for row in ranked if row["rank"] == 20}
    gains = Counter(row["id"] for row in ranked if row["ingestion_timestamp"] in complete and row["id"] and row["change"] and row["change"] > 0)
    expected = sorted(gains.items(), key=lambda item: (-item[1], item[0]))[:10]
    found = price_queries.frequent_gainers(spark, folder).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(i, id_, n, sum(gains.values())) for i, (id_, n) in enumerate(expected, 1)]


def test_only_changed_days_are_summed_up_anew(spark, scratch_dir):
    valid = {"current_price": 2.0, "market_cap": 5.0, CHANGE: 1.0}
    rows = [{"id": str(day), "ingestion_timestamp": dt.datetime(2025, 4, day, tzinfo=UTC), **valid} for day in (1, 2, 3)]
    lake, days = Lake(scratch_dir), [("2025", "04", f"0{day}") for day in (1, 2, 3)]
    assert summaries.renew(spark, bronze_rows(spark, rows), lake) == days
    assert summaries.renew(spark, bronze_rows(spark, rows[::-1]), lake) == []
    corrected = bronze_rows(spark, [rows[0], {**rows[1], CHANGE: 7.0}])
    assert summaries.renew(spark, corrected, lake) == days[1:]
    found = summaries.change_quantiles(summaries.read(spark, lake), [(dt.date(2025, 4, 1), dt.date(2025, 4, 9))]).first()
    assert (found["n"], found["p10"], found["p90"]) == (2, 1.0, 7.0)
    assert summaries.frequent_gainers(summaries.read(spark, lake), dt.date(2025, 4, 1), dt.date(2025, 4, 9), 10).count() == 0
    assert summaries.renew(spark, corrected.where(F.lit(False)), lake) == days[:2]
    assert summaries.read(spark, lake).count() == 0
