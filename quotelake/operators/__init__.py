"""DataFrame -> DataFrame operators of the pipeline."""

from quotelake.operators import (
    cleaning,
    daily,
    gold_versions,
    headline,
    joins,
    quality,
    ranking,
    runs,
    snapshots,
    stats,
)

__all__ = [
    "cleaning",
    "daily",
    "gold_versions",
    "headline",
    "joins",
    "quality",
    "ranking",
    "runs",
    "snapshots",
    "stats",
]
