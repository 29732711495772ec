"""Operators on small hand-built snapshots: cleaning, ranking, statistics,
headline figures and display strings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.functions import quotes as Q
from quotelake.operators import cleaning, headline, ranking, stats
from quotelake.operators.snapshots import NoSnapshotError, latest_snapshot
from quotelake.session import configure
from tests.fixtures import UTC, bronze_rows, edge_rows, logged_sample

PROCESSED = "2026-03-30T03:00:00Z"


@pytest.fixture(autouse=True, params=["true", "false"], ids=["ansi", "legacy"])
def _utc(spark, request):
    """Every test runs with ANSI SQL mode on and off: the operators use
    ``try_`` casts and explicit range checks, so both give the same rows."""
    configure(spark)
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", previous)


def top_of(bronze):
    return ranking.gold_top(cleaning.to_silver(bronze, PROCESSED, with_date_parts=False))


def test_logged_sample_display_table(spark):
    table = headline.display_table(top_of(logged_sample(spark))).orderBy("rank").collect()
    got = [(r["Name"], r["Symbol"], r["Price (USD)"], r["Market Cap"], r["24h Change %"]) for r in table]
    assert got == [
        ("Bitcoin", "BTC", "$67,096.0000", "$1,342,837,377,877", "0.54%"),
        ("Ethereum", "ETH", "$2,031.3300", "$245,227,521,365", "1.20%"),
        ("Tether", "USDT", "$1.0000", "$184,062,727,906", "0.00%"),
        ("BNB", "BNB", "$616.8200", "$84,200,829,263", "0.62%"),
        ("XRP", "XRP", "$1.3500", "$82,742,430,683", "0.92%"),
    ]


def test_logged_sample_statistics_and_headline(spark):
    bronze = logged_sample(spark)
    s = stats.market_stats(bronze, by=()).first()
    assert s["total_coins"] == 5
    assert s["total_market_cap"] == 1939070887094
    assert s["avg_24h_change"] == pytest.approx(0.655658, abs=1e-6)
    assert (s["highest_price"], s["lowest_price"]) == (67096.0, 0.999179)
    h = headline.headline_texts(headline.headline_metrics(top_of(bronze), by=())).first()
    assert (h["btc_price"], h["eth_price"], h["gainers"], h["coins"]) == (67096.0, 2031.33, 4, 5)
    assert h["avg_change"] == pytest.approx(0.656, abs=1e-9)
    assert (h["btc_text"], h["eth_text"], h["gainers_text"], h["avg_change_text"]) == (
        "$67,096.00", "$2,031.33", "4 / 5", "0.66%"
    )


def test_edge_rows_cleaning(spark):
    silver = cleaning.to_silver(edge_rows(spark), PROCESSED).collect()
    by_id = {r["id"]: r for r in silver}
    assert len(silver) == 7
    assert set(by_id) == {"a", "b", "c", "d", "e", None, "g"}
    assert by_id["a"]["total_volume"] == 10
    assert by_id["b"]["total_volume"] is None
    assert by_id["d"]["last_updated"] is None and by_id["e"]["last_updated"] is None
    assert by_id["g"]["market_cap"] == 0
    assert by_id["a"]["symbol"] == "BTC"
    quarantined = {r["id"]: r["reason"] for r in cleaning.quarantine(edge_rows(spark)).collect()}
    assert quarantined == {
        "h": "incomplete", "i": "incomplete", "j": "incomplete",
        "k": "non_positive_price", "l": "non_positive_price",
    }


def test_edge_rows_ranking_and_rounding(spark):
    top = top_of(edge_rows(spark)).orderBy("rank").collect()
    assert [(r["rank"], r["name"]) for r in top] == [
        (1, "btc"), (2, "eth"), (3, "btc"), (4, "tie"), (5, "tie2"), (6, "anon"), (7, "dust")
    ]
    assert [r["price_change_percentage_24h"] for r in top] == [2.68, -1.01, 0.0, None, 0.0, 1.0, -3.0]
    assert top[6]["current_price"] == 0.0


def test_edge_rows_statistics_and_headline(spark):
    s = stats.market_stats(edge_rows(spark), by=()).first()
    assert (s["total_coins"], s["total_market_cap"]) == (6, 4700)
    assert s["avg_24h_change"] == pytest.approx(-0.0543333333, abs=1e-9)
    assert (s["highest_price"], s["lowest_price"]) == (100.0, 0.00001)
    h = headline.headline_metrics(top_of(edge_rows(spark)), by=()).first()
    assert (h["btc_price"], h["eth_price"], h["gainers"], h["coins"]) == (100.0, 50.0, 2, 7)
    assert h["avg_change"] == pytest.approx(-0.055, abs=1e-12)


def test_missing_symbol_gives_null_price(spark):
    bronze = bronze_rows(spark, [{"id": "x", "symbol": "abc", "current_price": 1.0, "market_cap": 5.0}])
    h = headline.headline_texts(headline.headline_metrics(top_of(bronze), by=())).first()
    assert h["btc_price"] is None and h["btc_text"] is None


def test_empty_input_statistics(spark):
    bronze = edge_rows(spark).where(F.lit(False))
    s = stats.market_stats(bronze, by=()).first()
    assert tuple(s) == (0, None, None, None, None)


def test_invalid_newest_snapshot_never_falls_back(spark):
    older = dt.datetime(2026, 3, 29, tzinfo=UTC)
    bronze = bronze_rows(spark, [
        {"id": "ok", "current_price": 1.0, "market_cap": 10.0, "ingestion_timestamp": older},
        {"id": "bad", "current_price": -1.0, "market_cap": 10.0},
    ])
    newest = latest_snapshot(bronze)
    assert newest.count() == 1
    assert top_of(newest).count() == 0
    per = stats.market_stats(newest).first()
    assert (per["total_coins"], per["total_market_cap"], per["highest_price"]) == (0, None, None)


def test_empty_bronze_raises(spark):
    with pytest.raises(NoSnapshotError):
        latest_snapshot(edge_rows(spark).where(F.lit(False)))


def test_long_casts_and_overflow(spark):
    df = spark.createDataFrame(
        [(1.9,), (-1.9,), (float("nan"),), (2.5e19,), (-9.3e18,), (float("inf"),), (9.2e18,)], "v double"
    )
    got = [r[0] for r in df.select(Q.to_long("v")).collect()]
    assert got == [1, -1, None, None, None, None, 9200000000000000000]
    big = bronze_rows(spark, [
        {"id": "x", "current_price": 1.0, "market_cap": 9.0e18},
        {"id": "y", "current_price": 1.0, "market_cap": 9.0e18},
    ])
    assert stats.market_stats(big, by=()).first()["total_market_cap"] is None


def test_iso_instants(spark):
    texts = [
        "2025-04-01T05:06:38.983Z", "2025-04-01T05:06:38+00:00", "2025-04-01T05:06:38",
        "1970", "not-a-date", "", "2025-13-45T99:99:99Z", None, "pending",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(Q.parse_instant("t")).collect()]
    assert got[0] is not None and got[1] is not None and got[2] is not None
    assert got[3:] == [None] * 6
    micros = df.select(F.unix_micros(Q.parse_instant("t"))).collect()
    assert micros[1][0] == micros[2][0]


def test_unicode_upper_case(spark):
    df = spark.createDataFrame([("ß",), ("π",), (" abc ",)], "s string")
    assert [r[0] for r in df.select(Q.upper_symbol("s")).collect()] == ["SS", "Π", " ABC "]


def test_utc_date_parts_ignore_session_zone(spark):
    ts = dt.datetime(2025, 12, 31, 23, 30, tzinfo=UTC)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.createDataFrame([(ts,)], "ts timestamp").select(*Q.utc_date_parts("ts").values()).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2025", "12", "31")


def test_grouped_results_equal_single_snapshot_results(spark):
    later = dt.datetime(2026, 3, 31, tzinfo=UTC)
    a = edge_rows(spark)
    b = logged_sample(spark).withColumn("ingestion_timestamp", F.lit(later))
    both = a.unionByName(b)
    grouped = {r["ingestion_timestamp"]: r for r in stats.market_stats(both).collect()}
    for part in (a, b):
        single = stats.market_stats(part, by=()).first()
        ts = part.select("ingestion_timestamp").first()[0]
        assert tuple(grouped[ts])[1:] == pytest.approx(tuple(single), nan_ok=True)


def test_results_do_not_depend_on_partitioning(spark):
    bronze = edge_rows(spark).unionByName(logged_sample(spark))
    one = sorted(map(tuple, top_of(bronze.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, top_of(bronze.repartition(7)).collect()), key=str)
    assert one == many


def test_top10_is_prefix_of_top20(spark):
    top20 = top_of(logged_sample(spark))
    top10 = headline.top10_market_cap(top20).orderBy("rank").collect()
    ranks = [r["rank"] for r in top20.orderBy("rank").collect()][:10]
    assert [r["rank"] for r in top10] == ranks
    assert top10[0]["market_cap_billions"] == pytest.approx(1342.837377877)


def test_conform_handles_drifting_and_missing_columns(spark, scratch_dir):
    from quotelake.sources.schemas import BRONZE
    from quotelake.sources.tables import read_drifting_files

    # Two made-up bronze files: one with an integer market cap and no 7-day
    # change, one with a double market cap, an extra column and a junk price.
    a = spark.createDataFrame([("x", 10, 1.5)], "id string, market_cap long, current_price double")
    b = spark.createDataFrame([("y", 2.5e10, "n/a", 3)], "id string, market_cap double, current_price string, market_cap_rank int")
    a.write.parquet(f"{scratch_dir}/a")
    b.write.parquet(f"{scratch_dir}/b")
    df = read_drifting_files(spark, [f"{scratch_dir}/a", f"{scratch_dir}/b"])
    assert df.schema == BRONZE
    rows = {r["id"]: r for r in df.collect()}
    assert rows["x"]["market_cap"] == 10.0 and rows["x"]["current_price"] == 1.5
    assert rows["y"]["market_cap"] == 2.5e10 and rows["y"]["current_price"] is None
    assert rows["x"]["price_change_percentage_7d_in_currency"] is None


def test_preview_is_first_rows_in_order(spark):
    from quotelake.operators.ranking import preview

    top = top_of(logged_sample(spark))
    assert [r["rank"] for r in preview(top, ["rank"], 3).collect()] == [1, 2, 3]


def test_row_digest_equality(spark):
    from quotelake.operators.quality import row_digest

    df = spark.createDataFrame(
        [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", None, float("nan")), ("a", None, float("nan"))],
        "x string, y string, z double",
    )
    d = [r[0] for r in df.select(row_digest(df)).collect()]
    assert d[0] != d[1]
    assert d[0] == d[2]
    assert d[3] == d[4] != d[0]


def test_source_times_with_missing_parts(spark):
    expected = {
        "1970": "1970-01-01T00:00:00",
        "2025-04": "2025-04-01T00:00:00",
        "2025-04-30": "2025-04-30T00:00:00",
        "2025-04-30T05": "2025-04-30T05:00:00",
        "2025-04-30T05:06+02:00": "2025-04-30T03:06:00",
        "2025-04-30T05:06:07.5-0130": "2025-04-30T06:36:07.500000",
        "2025-04-30T05:06:07+14": "2025-04-29T15:06:07",
        "2025-04-30T05:06:07Z": "2025-04-30T05:06:07",
        **dict.fromkeys(["2025-02-30", "2025-13", "2025-04-01T25", "197", "19700", "1970Z", " 1970", "2025-4-1", "", "pending"]),
    }
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    rows = df.select("t", F.unix_micros(Q.parse_time("t")).alias("at")).collect()
    epoch = dt.datetime(1970, 1, 1)
    found = {r["t"]: None if r["at"] is None else (epoch + dt.timedelta(microseconds=r["at"])).isoformat() for r in rows}
    assert found == expected
