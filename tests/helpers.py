"""Running reference SQL in DuckDB and comparing results with Spark's."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ["coin_quotes", "market_responses", "gold_top20_runs", "transform_runs"]


def duckdb_frame(folder: str | Path, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the landing tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def spark_frame(df: DataFrame) -> pd.DataFrame:
    """Collect a Spark result as plain Python values (timestamps as UTC)."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return _norm_value(v.tolist(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(frame: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    """Rows as tuples of plain values, sorted on values rounded to ``digits``
    significant digits (so float noise does not change the order)."""
    rows = [tuple(_norm_value(v, 17) for v in rec) for rec in frame[columns].itertuples(index=False, name=None)]

    def key(row):
        return tuple((x is None, str(_norm_value(x, digits) if isinstance(x, float) else x)) for x in row)

    return sorted(rows, key=key)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ignore: tuple = ()):
    """Multiset equality of rows over the expected columns; doubles compared
    with relative tolerance ``rel`` (sums and means depend on summation
    order)."""
    columns = [c for c in expected.columns if c not in ignore]
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    a = normalized_rows(actual, columns)
    e = normalized_rows(expected, columns)
    differ = [(x, y) for x, y in zip(a, e) if not all(_same(p, q, rel) for p, q in zip(x, y))]
    if len(a) != len(e) or differ:
        raise AssertionError(
            f"rows differ: {len(a)} actual vs {len(e)} expected\n"
            f"first differing pairs (actual, expected): {differ[:5]}"
        )
