"""Landed market API responses: acceptance, payload parsing, bronze rows.

A response is accepted when its HTTP status is 200 and its body is a JSON
array (an empty array counts). Every other response is rejected with a reason
and yields no rows. The elements of accepted bodies become Spark VARIANT
values, one row per coin object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions import json_fields as J
from quotelake.functions.quotes import utc_date_parts
from quotelake.sources.schemas import BRONZE_FIELDS, NUMBER_FIELDS, TEXT_FIELDS

_BLANK = r"^\s*$"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_body(body: str | Column, kind: str) -> Column:
    """The body as a value of SQL type ``kind``; null when it is not valid JSON
    or of another type.

    It is read as the only field of an object, so that text after the value is
    an error too. Elements of an ``array<variant>`` are parsed one by one, so
    the size limit of a VARIANT holds for an element, not for the body.
    """
    body = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    field = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), f"body {kind}", _STRICT)["body"]
    return F.when(alone, field)


def array_length(body: str | Column = "body") -> Column:
    """Length of a JSON-array body; null when the body is not valid JSON or
    not an array."""
    return F.size(parsed_body(body, "array<variant>"))


def is_accepted(status: str = "status", body: str = "body") -> Column:
    """Status 200 and a JSON-array body. Never null."""
    return F.coalesce(
        F.col(status).eqNullSafe(200) & array_length(body).isNotNull(), F.lit(False)
    )


def reject_reason(status: str = "status", body: str = "body") -> Column:
    """First failing rule: 'status', 'empty', 'malformed', 'not_array';
    null when accepted."""
    s, b = F.col(status), F.col(body)
    return (
        F.when(~F.coalesce(s.eqNullSafe(200), F.lit(False)), F.lit("status"))
        .when(b.isNull() | b.rlike(_BLANK), F.lit("empty"))
        .when(array_length(b).isNotNull(), F.lit(None).cast("string"))
        .when(parsed_body(b, "variant").isNull(), F.lit("malformed"))
        .otherwise(F.lit("not_array"))
    )


def classify(responses: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``elements`` (array length when
    accepted) to every response row."""
    return responses.withColumns(
        {
            "accepted": is_accepted(),
            "reason": reject_reason(),
        }
    ).withColumn("elements", F.when(F.col("accepted"), array_length("body")).cast("int"))


def accepted(responses: DataFrame) -> DataFrame:
    """Accepted responses only (the filter runs before any parsing)."""
    return responses.where(is_accepted())


def rejected(responses: DataFrame) -> DataFrame:
    """Rejected responses, unchanged, with their ``reason``."""
    return responses.where(~is_accepted()).withColumn("reason", reject_reason())


def first_deliveries(accepted_responses: DataFrame) -> DataFrame:
    """One response per distinct (fetched_at, body): the smallest response_id.

    Only a narrow key table (id, fetch time, body digest) is aggregated; the
    bodies themselves are then kept by a semi join on the id, which adaptive
    execution turns into a broadcast when the key table is small.
    """
    keys = (
        accepted_responses.select(
            "response_id", "fetched_at", F.sha2(F.col("body"), 256).alias("body_sha")
        )
        .groupBy("fetched_at", "body_sha")
        .agg(F.min("response_id").alias("response_id"))
        .select("response_id")
    )
    return accepted_responses.join(keys, "response_id", "left_semi")


def elements(accepted_responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per array element with its 0-based ``position`` and the element
    as a VARIANT ``element``. An empty array gives no rows."""
    keep = keep if keep is not None else ["response_id", "fetched_at"]
    return accepted_responses.select(
        *keep, F.posexplode(parsed_body("body", "array<variant>")).alias("position", "element")
    ).withColumn("position", F.col("position").cast("int"))


def coin_fields(element_rows: DataFrame, keep: list[str], element: str = "element") -> DataFrame:
    """``keep`` columns plus the eleven bronze fields read from each coin
    object by exact key name.

    Staged in three projections (raw values, their JSON types, typed values)
    so each value is looked up and typed once."""
    raw = element_rows.select(*keep, *[J.field(F.col(element), f).alias(f) for f in BRONZE_FIELDS])
    kinds = raw.select(
        *keep, *BRONZE_FIELDS, *[J.kind(F.col(f)).alias(f"_kind_{f}") for f in BRONZE_FIELDS]
    )
    typed = [
        (J.text_of(f, f"_kind_{f}") if f in TEXT_FIELDS else J.number_of(f, f"_kind_{f}")).alias(f)
        for f in BRONZE_FIELDS
    ]
    return kinds.select(*keep, *typed)


def parse_payloads(accepted_responses: DataFrame) -> DataFrame:
    """One row per coin object of every accepted response (re-deliveries
    included), keyed by ``response_id`` and ``position``."""
    wanted = ["id", "symbol", "name", *PAYLOAD_NUMBER_FIELDS, "last_updated", "image"]
    keys = ["response_id", "position"]
    return coin_fields(elements(accepted_responses), keys).select(*keys, *wanted)


# Number fields reported per payload element (the 7-day change is kept in
# bronze only).
PAYLOAD_NUMBER_FIELDS = [f for f in NUMBER_FIELDS if f != "price_change_percentage_7d_in_currency"]


def to_bronze(accepted_responses: DataFrame, dedupe: bool = True) -> DataFrame:
    """Bronze rows of accepted responses, each re-delivered fetch once (pass
    ``dedupe=False`` when the responses were already chosen): the eleven
    fields, ``ingestion_timestamp`` = ``fetched_at`` and the UTC
    ``year``/``month``/``day`` strings."""
    chosen = first_deliveries(accepted_responses) if dedupe else accepted_responses
    rows = coin_fields(elements(chosen, keep=["fetched_at"]), ["fetched_at"]).select(
        *BRONZE_FIELDS, F.col("fetched_at").alias("ingestion_timestamp")
    )
    return rows.withColumns(utc_date_parts("ingestion_timestamp"))
