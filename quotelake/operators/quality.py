"""Data-quality reports over bronze quotes and landed responses.

Each report is a grouped aggregation; where a report needs "distinct rows",
rows are first grouped on a digest of all their columns (map-side combined),
and only the small per-row-group counts move on to the per-snapshot
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import json_fields as J
from quotelake.functions import quotes as Q
from quotelake.session import shared_dir
from quotelake.sources import responses as R
from quotelake.sources.schemas import DATE_PARTITIONS, SNAPSHOT_KEY

_NUMBER_GAP_FIELDS = {
    "missing_price": "current_price",
    "missing_cap": "market_cap",
    "missing_volume": "total_volume",
    "missing_change": "price_change_percentage_24h",
}


def _bad_number(c: Column) -> Column:
    return ~Q.is_number(c)


def validation_report(bronze: DataFrame) -> DataFrame:
    """Per snapshot, the number of rows with each kind of defect."""
    price, cap, vol = F.col("current_price"), F.col("market_cap"), F.col("total_volume")
    return bronze.groupBy(SNAPSHOT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("id").isNull()).alias("null_id"),
        F.count_if(_bad_number(price) | F.coalesce(price <= 0, F.lit(False))).alias("bad_price"),
        F.count_if(~Q.long_range_ok(cap) | F.coalesce(cap < 0, F.lit(False))).alias("bad_cap"),
        F.count_if(F.coalesce(cap == 0, F.lit(False))).alias("zero_cap"),
        F.count_if(_bad_number(vol) | F.coalesce(vol < 0, F.lit(False))).alias("bad_volume"),
        F.count_if(_bad_number(F.col("price_change_percentage_24h"))).alias("null_change"),
        F.count_if(Q.parse_instant("last_updated").isNull()).alias("bad_last_updated"),
    )


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row's JSON form: equal rows (nulls equal, NaN equal to
    NaN, -0.0 equal to 0.0) get equal digests, and different rows collide
    with negligible probability. Grouping on (snapshot, digest) shuffles a
    few dozen bytes per row instead of the whole row."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        cols.append(c.alias(field.name))
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def _row_groups(df: DataFrame, keep: list[str], extra: list[Column] = ()) -> DataFrame:
    """Distinct rows with their multiplicity, as (keep columns, digest,
    copies, extra aggregates)."""
    return df.groupBy(*keep, row_digest(df).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_copies"), *extra
    )


def replayed_snapshots(bronze: DataFrame) -> DataFrame:
    """Snapshots holding at least one row stored two or more times."""
    return (
        _row_groups(bronze, [SNAPSHOT_KEY])
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.sum("_copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.max("_copies").alias("_max_copies"),
        )
        .where(F.col("_max_copies") >= 2)
        .select(
            SNAPSHOT_KEY,
            "rows",
            "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        )
    )


def duplicate_coins(bronze: DataFrame) -> DataFrame:
    """Coins present in one snapshot with two or more differing rows."""
    cap = F.col("market_cap")
    number = F.when(~F.isnan(cap), cap)
    return (
        _row_groups(
            bronze.where(F.col("id").isNotNull()),
            [SNAPSHOT_KEY, "id"],
            [F.min(number).alias("_min"), F.max(number).alias("_max")],
        )
        .groupBy(SNAPSHOT_KEY, "id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").alias("rows"),
            F.min("_min").alias("min_market_cap"),
            F.max("_max").alias("max_market_cap"),
        )
        .where(F.col("versions") >= 2)
    )


def symbol_collisions(bronze: DataFrame) -> DataFrame:
    """Upper-cased symbols used by more than one coin id, with the ids."""
    per_id = (
        bronze.where(F.col("id").isNotNull() & F.col("symbol").isNotNull())
        .groupBy(Q.upper_symbol("symbol").alias("symbol_key"), "id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_id.groupBy("symbol_key")
        .agg(
            F.count(F.lit(1)).alias("ids"),
            F.sum("_rows").alias("rows"),
            F.sort_array(F.collect_list("id")).alias("ids_list"),
        )
        .where(F.col("ids") >= 2)
    )


def partition_mismatch(bronze: DataFrame) -> DataFrame:
    """Bronze rows stored under a date partition other than the UTC date of
    their own ingestion time, counted per (snapshot, stored partition)."""
    expected = Q.utc_date_parts(SNAPSHOT_KEY)
    differs = F.lit(False)
    for part in DATE_PARTITIONS:
        differs = differs | ~F.col(part).eqNullSafe(expected[part])
    return (
        bronze.where(differs)
        .groupBy(
            SNAPSHOT_KEY,
            *DATE_PARTITIONS,
            *[expected[p].alias(f"expected_{p}") for p in DATE_PARTITIONS],
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def stale_quotes(silver: DataFrame, max_age_seconds: int = 3600) -> DataFrame:
    """Cleaned quotes whose source time lags the fetch by more than
    ``max_age_seconds`` ('stale') or lies after it ('future')."""
    lag_micros = F.unix_micros(SNAPSHOT_KEY) - F.unix_micros("last_updated")
    lag = F.floor(lag_micros / F.lit(1_000_000)).cast("long")
    return (
        silver.where(F.col("last_updated").isNotNull())
        .select(SNAPSHOT_KEY, "id", "symbol", "last_updated", lag.alias("lag_seconds"))
        .where((F.col("lag_seconds") > max_age_seconds) | (F.col("lag_seconds") < 0))
        .withColumn(
            "kind", F.when(F.col("lag_seconds") < 0, F.lit("future")).otherwise(F.lit("stale"))
        )
    )


def response_field_gaps(accepted_responses: DataFrame) -> DataFrame:
    """Per accepted response, how many coin objects lack a usable value for
    each number field, and how many carry market cap as numeric text.

    Each element's fields are typed once (JSON type and string form) with an
    array transform, then counted with array filters: no explode and no
    shuffle."""
    fields = list(_NUMBER_GAP_FIELDS.values())
    arr = R.parsed_body("body", "array<variant>")

    def typed(e: Column) -> Column:
        return F.struct(
            *[
                F.struct(
                    J.kind(J.field(e, f)).alias("k"),
                    F.try_variant_get(J.field(e, f), "$", "string").alias("t"),
                ).alias(f)
                for f in fields
            ]
        )

    parsed = accepted_responses.select(
        "response_id",
        "fetched_at",
        R.array_length("body").cast("int").alias("elements"),
        F.transform(arr, typed).alias("_typed"),
    )

    def count_where(pred) -> Column:
        return F.coalesce(F.size(F.filter(F.col("_typed"), pred)), F.lit(0)).cast("long")

    def lacks(field: str):
        return lambda x: ~J.usable_of(x[field]["k"], x[field]["t"])

    cols = {out: count_where(lacks(field)) for out, field in _NUMBER_GAP_FIELDS.items()}
    cols["text_numbers"] = count_where(
        lambda x: J.numeric_text_of(x["market_cap"]["k"], x["market_cap"]["t"])
    )
    return parsed.select("response_id", "fetched_at", "elements", *[c.alias(n) for n, c in cols.items()])


def dense_rank(df: DataFrame, column: str, out: str) -> DataFrame:
    """Distinct values of ``column`` with their 0-based dense rank ``out``.

    A distributed sort orders the values; each value's rank is the number of
    values in earlier sort partitions (a table of one row per partition) plus
    its position within its own partition. The sorted values are
    checkpointed so both uses see the same partitioning.
    """
    shared_dir(df.sparkSession)
    values = (
        df.select(F.col(column).alias("_v"))
        .where(F.col("_v").isNotNull())
        .distinct()
        .orderBy("_v")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = values.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    first_id = F.shiftleft(F.col("_pid").cast("long"), 33)
    return values.join(F.broadcast(offsets), "_pid").select(
        F.col("_v").alias(column), (F.col("_off") + F.col("_mid") - first_id).alias(out)
    )


def _shr(c: Column, k: Column) -> Column:
    """``c >> k`` with a per-row shift."""
    return F.call_function("shiftright", c, k)


def _levels(n: int) -> int:
    return max(1, int(n - 1).bit_length()) if n > 1 else 1


def late_landed(responses: DataFrame) -> DataFrame:
    """Responses overtaken by at least one response fetched after them but
    landed before them, with the number of such responses and their delay.

    Counting, for every response r, the responses s with a greater fetch time
    and a smaller landing time is a two-dimensional dominance count. With
    fetch and landing times replaced by dense ranks a and b, the set
    {a_s > a_r} is a disjoint union of at most L dyadic blocks of a (one per
    bit of a_r that is 0), and {b_s < b_r} likewise of b (one per bit that is
    1). Each response is emitted once per (a-block, b-block) level pair as a
    point, points are counted per block key, and each response's query keys
    are equi-joined with those counts and summed. The work is n * L^2 rows
    with L = log2(n): no pairs of responses are formed and no group grows
    with the data, whatever the delivery delays."""
    base = responses.select("response_id", "fetched_at", "landed_at").where(
        F.col("fetched_at").isNotNull() & F.col("landed_at").isNotNull()
    )
    fetch_rank = dense_rank(base, "fetched_at", "a")
    land_rank = dense_rank(base, "landed_at", "b")
    levels = _levels(max(fetch_rank.count(), land_rank.count()))
    ranked = base.join(fetch_rank, "fetched_at").join(land_rank, "landed_at")
    ranked = ranked.checkpoint(eager=True)

    lv = F.sequence(F.lit(0), F.lit(levels - 1))
    a, b = F.col("a"), F.col("b")
    blocks = ranked.select(a, b, F.explode(lv).alias("j")).select(
        "a", "b", "j", F.explode(lv).alias("i")
    )
    points = blocks.groupBy(
        "j", "i",
        _shr(a, F.col("j")).alias("ka"),
        _shr(b, F.col("i")).alias("kb"),
    ).agg(F.count(F.lit(1)).alias("n"))

    def bit(c, k):
        return _shr(c, k).bitwiseAND(F.lit(1))

    queries = (
        ranked.select("response_id", a, b, F.explode(lv).alias("j"))
        .where(bit(a, F.col("j")) == 0)
        .select("response_id", "a", "b", "j", F.explode(lv).alias("i"))
        .where(bit(b, F.col("i")) == 1)
        .select(
            "response_id", "j", "i",
            _shr(a, F.col("j")).bitwiseOR(F.lit(1)).alias("ka"),
            _shr(b, F.col("i")).bitwiseXOR(F.lit(1)).alias("kb"),
        )
    )
    counts = (
        queries.join(points, ["j", "i", "ka", "kb"])
        .groupBy("response_id")
        .agg(F.sum("n").alias("overtaken_by"))
    )
    delay = F.floor(
        (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)
    ).cast("long")
    return base.join(counts, "response_id").select(
        "response_id", "fetched_at", "landed_at",
        F.col("overtaken_by").cast("long").alias("overtaken_by"),
        delay.alias("delay_seconds"),
    )
