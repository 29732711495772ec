"""Joins against small, aggregated sides.

A side is broadcast only after its row count has been checked against a
limit; beyond it the join falls back to a shuffle join, so the plan never
ships an unbounded table to every executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import shared_dir

# Largest small side (rows) that is broadcast. Small sides here are one row per
# snapshot or per day, a few dozen bytes each.
BROADCAST_ROW_LIMIT = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
    materialized: bool = False,
) -> DataFrame:
    """Join ``big`` with an aggregated ``small`` side, broadcasting it only
    when its checked size is within ``row_limit``.

    The small side is checkpointed to the shared folder first, so the
    aggregation behind it runs once for both the size check and the join;
    pass ``materialized`` when it already is a checkpoint."""
    if not materialized:
        shared_dir(small.sparkSession)
        small = small.checkpoint(eager=True)
    n = small.count()
    side = F.broadcast(small) if n <= row_limit else small
    return big.join(side, on, how)
