"""Reading and writing the pipeline's tables.

Source tables live in a landing folder as ``<folder>/<name>.parquet``. The
pipeline's own layers live under a lake root (see ``Lake``), partitioned by the
UTC date of the snapshot as ``year=YYYY/month=MM/day=DD``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.sources import schemas
from quotelake.sources.schemas import DATE_PARTITIONS, SNAPSHOT_KEY

FOOTERS_AT_ONCE = 16


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landing table with its declared schema."""
    schema = schemas.SOURCE_TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = True) -> DataFrame:
    """Read a stored table with its declared schema; one that was never written
    reads as an empty DataFrame of the same schema when ``missing_ok``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if missing_ok and "PATH_NOT_FOUND" in str(err.getCondition() or err):
            return spark.createDataFrame([], schema)
        raise


def read_layer(spark: SparkSession, path: str, schema: StructType, missing_ok: bool = True) -> DataFrame:
    """Read a layer partitioned by day; partition strings stay strings ('04')."""
    return read_table(spark, path, schema, missing_ok)


def clustered_by_day(df: DataFrame) -> DataFrame:
    """Rebalance rows by day before a partitioned write.

    Rows of a day meet in few tasks, so a day becomes a few large files
    instead of one small file per input task. Adaptive execution splits a day
    holding a large share of the rows across several tasks and merges small
    days, so neither skew nor tiny files follow from the data.
    """
    return df.hint("rebalance", *DATE_PARTITIONS)


def append_by_day(df: DataFrame, path: str) -> None:
    """Append rows to a layer under their ``year/month/day`` partitions."""
    clustered_by_day(df).write.mode("append").partitionBy(*DATE_PARTITIONS).parquet(path)


def overwrite_days(df: DataFrame, path: str, days: Sequence[tuple[str, str, str]] = ()) -> None:
    """Replace the days present in ``df``, and clear those of ``days`` that have
    no rows there; other days stay as they are.

    Dynamic partition overwrite stages the new files and swaps whole partition
    folders at commit, so a failed job leaves no half-written day visible. It
    passes over days without rows; these get an empty file in place of theirs.
    """
    before = _stored_files(df, path) if days else set()
    (
        clustered_by_day(df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DATE_PARTITIONS)
        .parquet(path)
    )
    left = {file.rsplit("/", 1)[0] for file in before & _stored_files(df, path)} if before else set()
    nothing = df.sparkSession.createDataFrame([], df.drop(*DATE_PARTITIONS).schema)
    for year, month, day in sorted(set(days)):
        folder = f"year={year}/month={month}/day={day}"
        if any(stored.endswith(folder) for stored in left):
            nothing.write.mode("overwrite").parquet(f"{path}/{folder}")


def _stored_files(df: DataFrame, path: str) -> set[str]:
    """Names of a layer's files, from its listing."""
    return set(read_layer(df.sparkSession, path, df.schema).inputFiles())


def with_streamed(stored: DataFrame, streamed: DataFrame) -> DataFrame:
    """A layer's rows from batch jobs and streams together. Snapshots that a
    batch job has stored count as it left them."""
    if streamed.isEmpty():
        return stored
    return stored.unionByName(streamed.join(stored.select(SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "left_anti"))


@dataclass(frozen=True)
class Lake:
    """Paths of the pipeline's stored layers under one root folder."""

    root: str

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def bronze(self) -> str:
        return self._p("bronze")

    @property
    def rejected_responses(self) -> str:
        return self._p("bronze_rejected")

    @property
    def silver(self) -> str:
        return self._p("silver")

    @property
    def quarantine(self) -> str:
        return self._p("silver_quarantine")

    @property
    def gold_top20(self) -> str:
        return self._p("gold/top20")

    @property
    def gold_market_stats(self) -> str:
        return self._p("gold/market_stats")

    @property
    def run_log(self) -> str:
        return self._p("runs/transform")

    @property
    def daily_summaries(self) -> str:
        return self._p("gold/daily_summaries")

    @property
    def rebuilt_days(self) -> str:
        return self._p("runs/rebuilt_days")

    @property
    def gold_history(self) -> str:
        return self._p("gold/top20_history")

    def streamed(self, layer: str) -> str:
        """Where streams store their rows of a layer. A stream's file log hides
        all other files of its folder, so batch jobs write elsewhere."""
        return layer.replace(self.root.rstrip("/"), self._p("stream"), 1)

    def read_bronze(self, spark: SparkSession) -> DataFrame:
        streamed = read_layer(spark, self.streamed(self.bronze), schemas.BRONZE)
        return with_streamed(read_layer(spark, self.bronze, schemas.BRONZE), streamed)

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """Silver rows of batch jobs and streams. What a stream cleaned before its
        day was rebuilt is gone, and of a snapshot that a batch job has cleaned
        counts what that left, which may be nothing but quarantined rows."""
        stored = read_layer(spark, self.silver, schemas.SILVER)
        streamed = read_layer(spark, self.streamed(self.silver), schemas.SILVER)
        if streamed.isEmpty():
            return stored
        rebuilt = read_table(spark, self.rebuilt_days, schemas.REBUILT_DAYS)
        rebuilt = rebuilt.groupBy(*DATE_PARTITIONS).agg(F.max("rebuilt_at").alias("rebuilt_at"))
        # One row per day of the calendar at most.
        streamed = streamed.join(F.broadcast(rebuilt), DATE_PARTITIONS, "left")
        streamed = streamed.where("rebuilt_at is null or silver_processed_at >= rebuilt_at").drop("rebuilt_at")
        dropped = self.read_quarantine(spark).select(SNAPSHOT_KEY).distinct()
        return with_streamed(stored, streamed.join(dropped, SNAPSHOT_KEY, "left_anti"))

    def record_rebuilt(self, spark: SparkSession, days: Sequence[tuple[str, str, str]], started: dt.datetime) -> None:
        """Note that silver of ``days`` was made anew from the bronze of ``started``."""
        rows = [(*day, started) for day in sorted(set(days))]
        spark.createDataFrame(rows, schemas.REBUILT_DAYS).coalesce(1).write.mode("append").parquet(self.rebuilt_days)

    def read_quarantine(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.quarantine, schemas.QUARANTINE)

    def read_gold_top20(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.gold_top20, schemas.GOLD_TOP)

    def read_gold_market_stats(self, spark: SparkSession) -> DataFrame:
        return read_layer(spark, self.gold_market_stats, schemas.MARKET_STATS)

    def read_rejected(self, spark: SparkSession) -> DataFrame:
        stored = read_layer(spark, self.rejected_responses, schemas.REJECTED_RESPONSES)
        streamed = read_layer(spark, self.streamed(self.rejected_responses), schemas.REJECTED_RESPONSES)
        if streamed.isEmpty():
            return stored
        return stored.unionByName(streamed.join(stored.select("response_id"), "response_id", "left_anti"))

    def read_run_log(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.run_log, schemas.RUN_LOG)


def conform(df: DataFrame, schema: StructType = schemas.BRONZE) -> DataFrame:
    """Project ``df`` onto ``schema``: columns in schema order, each present
    one converted with ``try_cast`` (so an integer column of one file and a
    double column of another agree, and junk text becomes null), absent ones
    as typed nulls, extra columns dropped."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def stored_forms(spark: SparkSession, paths: Sequence[str]) -> list[tuple[StructType, list[str]]]:
    """The schemas that Parquet files were written with, and the files of each.
    Footers are read by several small jobs at a time."""
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    forms: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(paths, found):
        forms.setdefault(schema.json(), (schema, []))[1].append(path)
    return list(forms.values())


def read_drifting_files(spark: SparkSession, paths: Sequence[str], schema: StructType = schemas.BRONZE) -> DataFrame:
    """Read Parquet files whose column sets or types differ as one table. Files of
    the same form are one scan, so the plan grows with the forms, not the files;
    each form is conformed to ``schema``. Repeated rows stay repeated."""
    frames = [conform(spark.read.schema(form).parquet(*files), schema) for form, files in stored_forms(spark, paths)]
    return reduce(DataFrame.unionByName, frames, spark.createDataFrame([], schema))
