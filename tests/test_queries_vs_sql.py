"""Every named query with reference SQL returns the same rows as DuckDB
running that SQL over the same landing tables."""

from __future__ import annotations

import pytest

from quotelake.plans import dashboard, layer_queries, price_queries, quote_queries, response_queries
from quotelake.plans.oracles import reference_sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duckdb_frame, spark_frame

QUERIES = {}
for module in (dashboard, layer_queries, price_queries, quote_queries, response_queries):
    for name in reference_sql():
        if hasattr(module, name):
            QUERIES[name] = getattr(module, name)

# Results compared with an estimate's tolerance instead of exactly.
APPROXIMATE = {"approx_distinct_coins_per_day"}

# Ranked results where rows tying on market cap, id and symbol may take their
# ranks in either order: rows are compared without the rank, and the ranks
# present per snapshot separately.
TIED_RANKS = {
    "backfill_gold_history": "ingestion_timestamp",
    "silver_day_rebuild": "ingestion_timestamp",
    "transform_latest_snapshot": "ingestion_timestamp",
    "merge_gold_history": "snapshot_at",
}

FOLDERS = ["sf0.001", "odd"]


def test_every_reference_sql_has_a_query():
    assert set(reference_sql()) == set(QUERIES)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(set(QUERIES) - APPROXIMATE))
def test_query_matches_reference_sql(spark, name, folder):
    path = data_root() / folder
    actual = spark_frame(QUERIES[name](spark, str(path)))
    expected = duckdb_frame(path, reference_sql()[name])
    assert list(actual.columns) == list(expected.columns)
    if name in TIED_RANKS:
        key = TIED_RANKS[name]
        assert_same_rows(actual, expected, ignore=("rank",))
        assert_same_rows(actual[[key, "rank"]], expected[[key, "rank"]])
    else:
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_tolerance(spark, folder):
    path = data_root() / folder
    actual = spark_frame(quote_queries.approx_distinct_coins_per_day(spark, str(path)))
    expected = duckdb_frame(path, reference_sql()["approx_distinct_coins_per_day"])
    key = ["year", "month", "day"]
    merged = actual.merge(expected, on=key, suffixes=("", "_exact"), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["valid_rows"] == merged["valid_rows_exact"]).all()
    for est, exact in zip(merged["distinct_coins"], merged["distinct_coins_exact"]):
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= 0.05 * exact
