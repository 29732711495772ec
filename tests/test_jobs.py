"""Jobs that write layers: reruns, partial days, resume, merge and missing
tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quotelake.operators import gold_versions
from quotelake.operators.snapshots import NoSnapshotError
from quotelake.plans import catch_up, dashboard, files, gold_history, ingest, layer_queries, resume, transform
from quotelake.plans.quote_queries import top20_per_snapshot
from quotelake.session import configure
from quotelake.sources import schemas
from quotelake.sources.responses import is_accepted
from quotelake.sources.tables import Lake, read_drifting_files, read_source, stored_forms
from quotelake.streaming.ingest import start_responses_to_bronze
from quotelake.streaming.silver import start_bronze_to_silver
from quotelake.streaming.sources import file_stream
from tests.conftest import data_root
from tests.fixtures import UTC, bronze_rows, edge_rows, logged_sample
from tests.helpers import assert_same_rows, spark_frame

PROCESSED = "2026-03-30T03:00:00Z"


@pytest.fixture(autouse=True)
def _utc(spark):
    configure(spark)


def layer_frames(spark, lake):
    return {
        "silver": spark_frame(lake.read_silver(spark)),
        "quarantine": spark_frame(lake.read_quarantine(spark)),
        "top": spark_frame(lake.read_gold_top20(spark)),
        "stats": spark_frame(lake.read_gold_market_stats(spark)),
    }


def test_backfill_rerun_leaves_tables_unchanged(spark, scratch_dir):
    bronze = read_source(spark, str(data_root() / "odd"), "coin_quotes")
    lake = Lake(scratch_dir)
    transform.backfill(spark, bronze, lake, PROCESSED)
    first = layer_frames(spark, lake)
    transform.backfill(spark, bronze, lake, PROCESSED)
    second = layer_frames(spark, lake)
    for name in first:
        assert_same_rows(second[name], first[name])


def test_transform_latest_rewrites_only_its_day(spark, scratch_dir):
    day1 = dt.datetime(2025, 12, 31, 23, 0, tzinfo=UTC)
    day2 = dt.datetime(2026, 1, 1, 1, 0, tzinfo=UTC)
    bronze = edge_rows(spark).withColumn("ingestion_timestamp", F.lit(day1)).unionByName(
        logged_sample(spark).withColumn("ingestion_timestamp", F.lit(day2))
    )
    lake = Lake(scratch_dir)
    transform.backfill(spark, bronze, lake, PROCESSED)
    result = transform.transform_latest(spark, bronze, lake, "2026-01-02T00:00:00Z")
    assert result.report.days == [("2026", "01", "01")]
    silver = lake.read_silver(spark)
    stamps = {(r["day"], r["silver_processed_at"].isoformat()[:10]) for r in silver.collect()}
    assert stamps == {("31", "2026-03-30"), ("01", "2026-01-02")}
    days = {(r["year"], r["month"], r["day"]) for r in lake.read_gold_top20(spark).collect()}
    assert days == {("2025", "12", "31"), ("2026", "01", "01")}
    assert result.report.bronze_rows == 5 and result.report.silver_rows == 5


def test_transform_latest_on_empty_bronze_raises(spark, scratch_dir):
    with pytest.raises(NoSnapshotError):
        transform.transform_latest(spark, edge_rows(spark).where(F.lit(False)), Lake(scratch_dir))


def test_resume_twice_gives_no_rows(spark, scratch_dir):
    folder = str(data_root() / "sf0.001")
    bronze = read_source(spark, folder, "coin_quotes")
    runs = read_source(spark, folder, "transform_runs")
    lake = Lake(scratch_dir)
    first = resume.resume(spark, bronze, runs, lake)
    assert first.count() > 0
    assert resume.resume(spark, bronze, runs, lake).count() == 0
    logged = lake.read_run_log(spark)
    assert logged.where(F.col("status") != "succeeded").count() == 0


def test_resume_leaves_finished_snapshots_untouched(spark, scratch_dir):
    t1 = dt.datetime(2026, 3, 30, 1, 0, tzinfo=UTC)
    t2 = dt.datetime(2026, 3, 30, 2, 0, tzinfo=UTC)
    bronze = logged_sample(spark).withColumn("ingestion_timestamp", F.lit(t1)).unionByName(
        edge_rows(spark).withColumn("ingestion_timestamp", F.lit(t2))
    )
    lake = Lake(scratch_dir)
    transform.backfill(spark, bronze, lake, "2026-03-30T05:00:00Z")
    runs = spark.createDataFrame(
        [(1, t1, t1, t1, "succeeded", None), (2, t2, t2, None, "running", None)], schemas.TRANSFORM_RUNS
    )
    out = resume.resume(spark, bronze, runs, lake, processed_at="2026-03-31T00:00:00Z")
    assert [r["total_coins"] for r in out.collect()] == [6]
    stamps = {
        (r["ingestion_timestamp"].hour, r["silver_processed_at"].day)
        for r in lake.read_silver(spark).collect()
    }
    assert stamps == {(1, 30), (2, 31)}


def test_failed_resume_is_recorded_and_tried_again(spark, scratch_dir, monkeypatch):
    bronze = edge_rows(spark)
    no_runs = spark.createDataFrame([], schemas.TRANSFORM_RUNS)
    lake = Lake(scratch_dir)

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(transform, "refresh_snapshots", fail)
        with pytest.raises(OSError):
            resume.resume(spark, bronze, no_runs, lake)
    logged = lake.read_run_log(spark).select("status", "error").distinct().collect()
    assert [tuple(r) for r in logged] == [("failed", "no space left")]
    assert resume.resume(spark, bronze, no_runs, lake).count() > 0


def test_refresh_stores_statistics_of_an_empty_fetch(spark, scratch_dir):
    responses = read_source(spark, str(data_root() / "odd"), "market_responses")
    newest = responses.where(is_accepted()).limit(1).withColumn("body", F.lit("[]"))
    newest.write.parquet(f"{scratch_dir}/market_responses.parquet")
    stored = layer_queries.end_to_end_refresh(spark, scratch_dir).collect()
    assert [(r["total_coins"], r["highest_price"]) for r in stored] == [(0, None)]


def test_ingest_twice_changes_nothing(spark, scratch_dir):
    responses = read_source(spark, str(data_root() / "odd"), "market_responses")
    lake = Lake(scratch_dir)
    first = ingest.ingest(spark, responses, lake)
    bronze1 = spark_frame(lake.read_bronze(spark))
    rejected1 = spark_frame(lake.read_rejected(spark))
    second = ingest.ingest(spark, responses, lake)
    assert first.appended_rows > 0 and first.rejected > 0
    assert second.appended_rows == 0 and second.rejected == 0
    assert_same_rows(spark_frame(lake.read_bronze(spark)), bronze1)
    assert_same_rows(spark_frame(lake.read_rejected(spark)), rejected1)


def test_merge_twice_changes_nothing(spark, scratch_dir):
    folder = str(data_root() / "odd")
    bronze = read_source(spark, folder, "coin_quotes")
    archive = read_source(spark, folder, "gold_top20_runs")
    lake = Lake(scratch_dir)
    gold_history.seed_gold_history(spark, archive, lake)
    new_top = top20_per_snapshot(bronze).withColumnRenamed("ingestion_timestamp", "snapshot_at")
    gold_history.merge_into_history(spark, new_top, lake)
    once = spark_frame(gold_history.read_gold_history(spark, lake))
    files_once = gold_history.read_gold_history(spark, lake).inputFiles()
    gold_history.merge_into_history(spark, new_top, lake)
    twice = spark_frame(gold_history.read_gold_history(spark, lake))
    assert_same_rows(twice, once)
    assert sorted(gold_history.read_gold_history(spark, lake).inputFiles()) == sorted(files_once)


def test_missing_gold_gives_empty_dashboard(spark, scratch_dir):
    empty = spark.createDataFrame([], schemas.GOLD_RUNS)
    board = dashboard.build_dashboard(empty)
    assert board.headline.count() == 0 and board.table.count() == 0
    assert board.headline.columns[0] == "run_id"
    assert gold_versions.latest_version(empty).count() == 0


def test_missing_layer_reads_empty(spark, scratch_dir):
    lake = Lake(os.path.join(scratch_dir, "never-written"))
    assert lake.read_gold_top20(spark).count() == 0
    assert lake.read_gold_top20(spark).schema == schemas.GOLD_TOP


def test_latest_written_file_is_the_newest_file(spark, scratch_dir):
    responses = read_source(spark, str(data_root() / "sf0.001"), "market_responses")
    lake = Lake(scratch_dir)
    ingest.ingest(spark, responses, lake)
    rows = files.latest_written_file(lake.read_bronze(spark)).collect()
    assert rows
    paths = {r["file_path"] for r in rows}
    assert len(paths) == 1
    written = [
        os.path.join(d, f)
        for d, _, names in os.walk(lake.bronze)
        for f in names
        if f.endswith(".parquet")
    ]
    newest = max(os.path.getmtime(f) for f in written)
    chosen = paths.pop().replace("file:", "")
    assert abs(os.path.getmtime(chosen) - newest) < 1e-3
    expected = spark.read.parquet(chosen).count()
    assert len(rows) == expected


def test_newest_snapshot_by_day_matches_full_scan(spark, scratch_dir):
    responses = read_source(spark, str(data_root() / "odd"), "market_responses")
    lake = Lake(scratch_dir)
    ingest.ingest(spark, responses, lake)
    bronze = lake.read_bronze(spark)
    assert transform.newest_snapshot_micros(bronze, by_day=True) == transform.newest_snapshot_micros(bronze)
    empty = Lake(os.path.join(scratch_dir, "empty")).read_bronze(spark)
    with pytest.raises(NoSnapshotError):
        transform.newest_snapshot_micros(empty, by_day=True)


def test_run_together_waits_for_all_then_raises(spark):
    finished = []

    def ok():
        finished.append(spark.range(10).count())
        return "done"

    def broken():
        raise ValueError("layer failed")

    assert transform.run_together(ok, ok) == ["done", "done"]
    finished.clear()
    with pytest.raises(ValueError, match="layer failed"):
        transform.run_together(broken, ok)
    assert finished == [10]


def test_day_left_without_valid_rows_is_cleared(spark, scratch_dir):
    """A correction makes a day's only price invalid: the day is rebuilt empty,
    other days stay, and every bronze row is counted once."""
    day1, day2 = (dt.datetime(2025, 4, day, 10, tzinfo=UTC) for day in (1, 2))
    valid = {"current_price": 2.0, "market_cap": 5.0}
    rows = [{"id": "a", "ingestion_timestamp": day1, **valid}, {"id": "b", "ingestion_timestamp": day2, **valid}]
    lake = Lake(scratch_dir)
    transform.backfill(spark, bronze_rows(spark, rows), lake)
    corrected = bronze_rows(spark, [{**rows[0], "current_price": -1.0}])
    report = transform.backfill(spark, corrected, lake)
    assert (report.bronze_rows, report.silver_rows) == (1, 0)
    assert [r["id"] for r in lake.read_silver(spark).collect()] == ["b"]
    assert lake.read_gold_top20(spark).count() == 1


def test_failed_cleaning_leaves_gold_as_it_was(spark, scratch_dir, monkeypatch):
    bronze = logged_sample(spark)
    lake = Lake(scratch_dir)
    transform.backfill(spark, bronze, lake, PROCESSED)
    before = layer_frames(spark, lake)

    def broken(*_):
        raise RuntimeError("cleaning failed")

    monkeypatch.setattr(transform, "silver_of", broken)
    with pytest.raises(RuntimeError, match="cleaning failed"):
        transform.backfill(spark, bronze.withColumn("current_price", F.lit(1.0)), lake, PROCESSED)
    after = layer_frames(spark, lake)
    for name in ("top", "stats"):
        assert_same_rows(after[name], before[name])


@pytest.mark.parametrize("batch_first", [True, False])
def test_batch_and_stream_share_a_lake(spark, scratch_dir, batch_first):
    """Whichever ingests first, readers find every bronze row once."""
    source = str(data_root() / "sf0.001")
    responses = read_source(spark, source, "market_responses")
    lake = Lake(f"{scratch_dir}/lake")

    def batch():
        ingest.ingest(spark, responses, lake)

    def stream():
        landed = file_stream(spark, f"{source}/market_responses.parque[t]", schemas.RESPONSES)
        for query in start_responses_to_bronze(landed, lake, f"{scratch_dir}/checkpoints"):
            query.awaitTermination()

    for job in (batch, stream) if batch_first else (stream, batch):
        job()
    alone = Lake(f"{scratch_dir}/alone")
    ingest.ingest(spark, responses, alone)
    assert_same_rows(spark_frame(lake.read_bronze(spark)), spark_frame(alone.read_bronze(spark)))
    assert lake.read_rejected(spark).count() == alone.read_rejected(spark).count()


def test_rebuilt_day_forgets_streamed_rows_that_bronze_no_longer_gives(spark, scratch_dir):
    """One streamed price turns out invalid and one snapshot is withdrawn; rows
    that stream in after the rebuild count."""
    first, second, third = (dt.datetime(2025, 4, 1, hour, tzinfo=UTC) for hour in (1, 2, 3))
    valid = {"current_price": 2.0, "market_cap": 5.0}
    lake = Lake(f"{scratch_dir}/lake")

    def stream(rows):
        bronze_rows(spark, rows).write.mode("append").parquet(f"{scratch_dir}/landed")
        landed = file_stream(spark, f"{scratch_dir}/landed", schemas.BRONZE)
        start_bronze_to_silver(landed, lake, f"{scratch_dir}/checkpoint").awaitTermination()

    stream([{"id": "a", "ingestion_timestamp": first, **valid}, {"id": "b", "ingestion_timestamp": second, **valid}])
    assert lake.read_silver(spark).count() == 2
    corrected = bronze_rows(spark, [{"id": "a", "ingestion_timestamp": first, **valid, "current_price": -1.0}])
    report = transform.rebuild_days(spark, corrected, lake, [dt.date(2025, 4, 1)])
    assert (report.bronze_rows, report.silver_rows) == (1, 0)
    assert lake.read_silver(spark).count() == 0 and lake.read_gold_top20(spark).count() == 0
    stream([{"id": "c", "ingestion_timestamp": third, **valid}])
    assert [r["id"] for r in lake.read_silver(spark).collect()] == ["c"]


def test_rebuild_replaces_chosen_days_only(spark, scratch_dir):
    """Rows count for the date of their fetch, whatever folder they lie under."""
    days = [dt.date(2025, 4, day) for day in (1, 2, 3)]
    valid = {"current_price": 2.0, "market_cap": 5.0}
    rows = [{"id": str(d), "ingestion_timestamp": dt.datetime(d.year, d.month, d.day, 5, tzinfo=UTC), **valid} for d in days]
    lake = Lake(scratch_dir)
    transform.backfill(spark, bronze_rows(spark, rows), lake, PROCESSED)
    misplaced = bronze_rows(spark, [{**rows[0], "name": "new", "day": "03"}, {**rows[2], "name": "new"}])
    for _ in range(2):
        report = transform.rebuild_days(spark, misplaced, lake, [days[1], days[0], days[0]], PROCESSED)
        assert report.per_day == {("2025", "04", "01"): (1, 1), ("2025", "04", "02"): (0, 0)}
        for layer in (lake.read_silver(spark), lake.read_gold_top20(spark)):
            assert sorted((r["day"], r["name"]) for r in layer.collect()) == [("01", "new"), ("03", None)]
        assert lake.read_gold_market_stats(spark).count() == 2


def test_catching_up_handles_every_fetch_once(spark, scratch_dir, monkeypatch):
    hours = [dt.datetime(2025, 7, 1, hour, tzinfo=UTC) for hour in range(4)]
    coin = '{"id": "a", "symbol": "btc", "current_price": "2.5", "market_cap": 7.9, "price_change_percentage_24h": 1}'
    landed = [
        (1, hours[0], hours[3], 200, "", f"[{coin}, {{}}]"),
        (2, hours[0], hours[3], 200, "", f"[{coin}, {{}}]"),
        (3, hours[1], hours[3], 200, "", "[]"),
        (4, hours[2], hours[3], 503, "", None),
        (5, hours[2], hours[3], 200, "", "["),
    ]
    responses = spark.createDataFrame(landed, schemas.RESPONSES)
    lake = Lake(scratch_dir)

    def fail(*_):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(transform, "refresh_snapshots", fail)
        with pytest.raises(OSError):
            catch_up.catch_up(spark, responses, lake)
    assert lake.read_silver(spark).count() == 0 and lake.read_gold_top20(spark).count() == 0

    report = catch_up.catch_up(spark, responses, lake)
    assert [row["id"] for row in report.bronze_preview] == [None, "a"]
    assert [row["symbol"] for row in report.top_preview] == ["BTC"]
    expected = [("succeeded", None, 2, 1, 7, 1.0), ("succeeded", None, 0, 0, None, None), ("failed", "status", 0, 0, None, None)]
    for _ in range(2):
        found = catch_up.fetch_report(spark, lake).orderBy("fetched_at").collect()
        assert [tuple(row)[1:] for row in found] == expected
        layers, runs_logged = layer_frames(spark, lake), lake.read_run_log(spark).count()
        catch_up.catch_up(spark, responses, lake)
        assert lake.read_run_log(spark).count() == runs_logged
        for name, frame in layer_frames(spark, lake).items():
            assert_same_rows(frame, layers[name])


def test_ingest_reports_an_accepted_empty_fetch(spark, scratch_dir):
    when = dt.datetime(2025, 7, 1, tzinfo=UTC)
    responses = spark.createDataFrame([(1, when, when, 200, "", "[]")], schemas.RESPONSES)
    report = ingest.ingest(spark, responses, Lake(scratch_dir))
    assert report.appended_rows == 0 and [r["rows"] for r in report.rows_per_snapshot.collect()] == [0]


def test_files_of_one_form_are_one_scan(spark, scratch_dir):
    paths = []
    for i, (name, value) in enumerate([("market_cap", 1), ("market_cap", 2.5), ("market_cap", 3), ("extra", "x")]):
        spark.createDataFrame([(str(i), value)], ["id", name]).coalesce(1).write.parquet(f"{scratch_dir}/{i}")
        paths += spark.read.parquet(f"{scratch_dir}/{i}").inputFiles()
    assert sorted(len(files) for _, files in stored_forms(spark, paths)) == [1, 1, 2]
    found = read_drifting_files(spark, paths)
    assert found.schema == schemas.BRONZE
    assert {r["id"]: r["market_cap"] for r in found.collect()} == {"0": 1.0, "1": 2.5, "2": 3.0, "3": None}
    assert read_drifting_files(spark, []).count() == 0
