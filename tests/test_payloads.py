"""Acceptance and parsing of landed responses.

Every body below is made up for the test; some are deliberately broken."""

from __future__ import annotations

import datetime as dt

import pytest

from quotelake.session import configure
from quotelake.sources import responses as R
from quotelake.sources.schemas import RESPONSES

UTC = dt.timezone.utc
T = dt.datetime(2025, 7, 1, 12, 0, tzinfo=UTC)

GOOD = (
    '[{"id":"a","symbol":"abc","name":"Alpha \\u00e9","current_price":1.5,"market_cap":"2.5e10",'
    '"total_volume":7,"roi":{"times":2},"market_cap_rank":1,"last_updated":"2025-07-01T11:59:00.000Z"},'
    '{"id":"b","current_price":"n/a","market_cap":1.2e10,"symbol":5,"name":null},'
    '42]'
)


@pytest.fixture()
def responses(spark):
    configure(spark)
    rows = [
        (1, T, T, 200, "/markets", GOOD),
        (2, T, T + dt.timedelta(hours=3), 200, "/markets", GOOD),
        (3, T + dt.timedelta(minutes=5), T, 200, "/markets", "[]"),
        (4, T, T, 429, "/markets", '{"status": {"error_code": 429}}'),
        (5, T, T, 500, "/markets", "<html><body>down</body></html>"),
        (6, T, T, None, "/markets", None),
        (7, T, T, 200, "/markets", "   "),
        (8, T, T, 200, "/markets", '[{"id":"x","current_price":1'),
        (9, T, T, 200, "/markets", '{"error": "upstream timeout", "data": null}'),
    ]
    return spark.createDataFrame(rows, RESPONSES)


def test_acceptance_and_reasons(responses):
    got = {r["response_id"]: (r["accepted"], r["reason"], r["elements"]) for r in R.classify(responses).collect()}
    assert got == {
        1: (True, None, 3),
        2: (True, None, 3),
        3: (True, None, 0),
        4: (False, "status", None),
        5: (False, "status", None),
        6: (False, "status", None),
        7: (False, "empty", None),
        8: (False, "malformed", None),
        9: (False, "not_array", None),
    }


def test_payload_fields(responses):
    rows = R.parse_payloads(R.accepted(responses)).where("response_id = 1").orderBy("position").collect()
    assert [r["position"] for r in rows] == [0, 1, 2]
    first, second, third = rows
    assert first["name"] == "Alpha é"
    assert first["market_cap"] == 25000000000.0
    assert first["total_volume"] == 7.0
    assert first["last_updated"] == "2025-07-01T11:59:00.000Z"
    assert second["current_price"] is None
    assert second["market_cap"] == 1.2e10
    assert second["symbol"] is None and second["name"] is None
    assert all(third[c] is None for c in ("id", "symbol", "current_price", "market_cap"))


def test_bronze_rows_once_per_delivery(responses):
    bronze = R.to_bronze(R.accepted(responses)).collect()
    assert len(bronze) == 3
    assert len({r["ingestion_timestamp"] for r in bronze}) == 1
    assert {(r["year"], r["month"], r["day"]) for r in bronze} == {("2025", "07", "01")}


@pytest.mark.parametrize(
    ("body", "reason", "ids"),
    [
        ('[{"id":"a","id":"b"}]', None, ["b"]),
        ('["{\\"id\\":1}", {"id":"c"}]', None, [None, "c"]),
        ('[{"id":"a"}] trailing', "malformed", []),
        ('[{"id":"a"}]]', "malformed", []),
        ("[1],[2]", "malformed", []),
        ("[{'id':'a'}]", "malformed", []),
        ('{"id":"a"}', "not_array", []),
    ],
)
def test_bodies_at_the_edge_of_json(spark, body, reason, ids):
    """Made-up bodies: each is accepted with all its elements or rejected."""
    configure(spark)
    row = spark.createDataFrame([(1, 200, body)], "response_id long, status int, body string")
    assert row.select(R.reject_reason()).first()[0] == reason
    assert row.select(R.is_accepted()).first()[0] == (reason is None)
    found = R.elements(R.accepted(row), ["response_id"]).orderBy("position")
    assert [r[0] for r in found.selectExpr("try_variant_get(element, '$.id', 'string')").collect()] == ids
