"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each ``sql/<query>.sql`` file is a plain SQL statement over the landing
tables registered as views under their table names (``coin_quotes``,
``market_responses``, ``gold_top20_runs``, ``transform_runs``). They are used
as independent checks of the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
