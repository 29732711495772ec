"""Looking back along an order that is too long for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import shared_dir


def last_before(rows: DataFrame, column: str, out: str, order: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """``rows`` with, as ``out``, the last value of ``column`` that isn't null
    among the rows before each one in ``order``; with ``keys``, among those that
    share them. Rows must differ in ``keys`` and ``order``.

    Rows are dealt into ranges of keys and order, so that a key with very many
    rows, or a whole table without keys, is spread over tasks. Each range looks
    back within itself; what it finds at its end is carried into the next ones.
    A range continues at most one key of an earlier range, so what is carried
    has two rows per range at most.
    """
    shared_dir(rows.sparkSession)
    key, line = F.struct(F.lit(0), *keys), F.struct(*order)
    ranged = rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    ends = ranged.groupBy("_range", key.alias("_key")).agg(
        F.max(F.when(F.col(column).isNotNull(), F.struct(line.alias("at"), F.col(column).alias("value")))).alias("_end")
    )
    several = Window.partitionBy("_key")
    ends = ends.withColumn("_ranges", F.count("*").over(several)).where("_ranges > 1")
    earlier = several.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_range", "_key", F.last("_end.value", ignorenulls=True).over(earlier).alias("_carried"))

    back = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumns({"_within": F.last(column, ignorenulls=True).over(back), "_key": key})
    found = within.join(F.broadcast(carried.where("_carried is not null")), ["_range", "_key"], "left")
    return found.select(*(F.col(f"`{name}`") for name in rows.columns), F.coalesce("_within", "_carried").alias(out))
