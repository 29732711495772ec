"""Physical-plan properties and the accuracy of approximate results."""

from __future__ import annotations

import contextlib
import io
import math

import pytest

from quotelake.operators import cleaning, ranking
from quotelake.plans import quote_queries, response_queries
from quotelake.session import configure
from quotelake.sources.tables import read_source
from tests.conftest import data_root
from tests.helpers import duckdb_frame


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The text ``explain("formatted")`` prints, untruncated."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(autouse=True)
def _utc(spark):
    configure(spark)


@pytest.fixture()
def bronze(spark):
    return read_source(spark, str(data_root() / "sf0.001"), "coin_quotes")


def test_silver_is_one_scan_without_shuffle(bronze):
    plan = plan_text(cleaning.to_silver(bronze, "2025-07-01T00:00:00Z", with_date_parts=False))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(current_price), IsNotNull(market_cap), GreaterThan(current_price,0.0)" in plan


def test_top20_limits_rows_before_the_shuffle(bronze):
    silver = cleaning.to_silver(bronze, "2025-07-01T00:00:00Z", with_date_parts=False)
    plan = plan_text(ranking.gold_top(silver))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["market_stats_per_snapshot", "headline_metrics_per_snapshot", "bronze_validation_report",
     "replayed_snapshots", "coin_top20_presence", "stale_quotes"],
)
def test_no_python_in_plans(spark, name):
    plan = plan_text(getattr(quote_queries, name)(spark, str(data_root() / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_response_parsing_has_no_python(spark):
    plan = plan_text(response_queries.parse_payloads(spark, str(data_root() / "sf0.001")))
    assert "Python" not in plan


def test_coin_filter_reaches_the_scan(spark):
    plan = plan_text(quote_queries.price_history_per_coin(spark, str(data_root() / "sf0.001")))
    assert "EqualTo(id,bitvault)" in plan


def test_newest_snapshot_filter_reaches_the_scan(spark):
    plan = plan_text(quote_queries.latest_bronze_snapshot(spark, str(data_root() / "sf0.001")))
    assert "EqualTo(ingestion_timestamp," in plan


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_quantiles_within_one_percent_of_rank(spark, folder):
    path = data_root() / folder
    got = quote_queries.approx_change_quantiles_per_day(spark, str(path)).collect()
    values = duckdb_frame(
        path,
        """
        SELECT year, month, day, list_sort(list(price_change_percentage_24h)) AS v
        FROM coin_quotes
        WHERE current_price IS NOT NULL AND NOT isnan(current_price)
          AND market_cap IS NOT NULL AND NOT isnan(market_cap) AND current_price > 0
          AND price_change_percentage_24h IS NOT NULL AND NOT isnan(price_change_percentage_24h)
        GROUP BY ALL
        """,
    )
    exact = {(r.year, r.month, r.day): list(r.v) for r in values.itertuples()}
    assert len(got) == len(exact)
    for row in got:
        v = exact[(row["year"], row["month"], row["day"])]
        n = len(v)
        assert row["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == row[col]]
            assert ranks, f"{col} is not a value of the day"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_date_range_prunes_day_folders(spark, scratch_dir):
    import datetime as dt

    from quotelake.operators.snapshots import between_days
    from quotelake.plans.transform import write_silver
    from quotelake.sources.tables import Lake

    lake = Lake(scratch_dir)
    write_silver(read_source(spark, str(data_root() / "sf0.001"), "coin_quotes"), lake, "2025-07-01T00:00:00Z")
    chosen = between_days(lake.read_silver(spark), dt.date(2025, 5, 1), dt.date(2025, 5, 3))
    lines = [l for l in formatted_plan(chosen).splitlines() if l.startswith("PartitionFilters: [")]
    assert lines and "try_to_date" in lines[0] and "2025-05-01" in lines[0]
    days = {(r["year"], r["month"], r["day"]) for r in chosen.select("year", "month", "day").distinct().collect()}
    assert days and days <= {("2025", "05", "01"), ("2025", "05", "02"), ("2025", "05", "03")}
