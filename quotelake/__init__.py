"""quotelake: a Spark-native medallion pipeline for crypto market snapshots.

Raw market API responses become date-partitioned bronze quote rows; bronze is
cleaned into silver; silver is ranked and summarised into gold (per-snapshot
top 20 and market statistics); gold feeds dashboard views (headline figures,
chart series, a formatted table). Every step is a DataFrame -> DataFrame
function built from Spark built-ins, so one job can process either the newest
snapshot or the whole history.

Subpackages:

- ``functions``: column expressions (cleaning predicates, casts, parsing,
  display formatting, JSON field extraction).
- ``sources``: declared schemas, table readers and writers, response parsing.
- ``operators``: DataFrame transformations (cleaning, ranking, statistics,
  headline metrics, data-quality reports, gold version selection).
- ``plans``: jobs that read tables, run operators and write layers, plus the
  named queries that expose them.
- ``streaming``: Structured Streaming versions of ingest, cleaning and the
  per-snapshot gold tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
