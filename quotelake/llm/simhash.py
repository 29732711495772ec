"""Near-duplicate documents by SimHash and signatures of some of its bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.session import shared_dir

HASH_SEED = 42
BITS = 64
#: Shingles whose bits are unpacked at once; longer texts take several turns.
BLOCK = 1 << 17
#: A signature shared by more fingerprints than this is linked through common
#: neighbours instead of pair by pair.
PAIRED_UP_TO = 32


def simhash(text: bytes | None, words: int) -> int:
    """SimHash of a UTF-8 text, as an unsigned integer.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle of ``words`` words counts, repeats included. A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    parts = text.lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(parts) - words + 1, 1)
    starts, ends = starts[:last].tolist(), ends[-last:].tolist()
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, last, BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<u8")[0])


def simhash_column(text: Column, words: int) -> Column:
    """The SimHash of a text column as a signed long; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, words) for text in texts], dtype="<u8").view("<i8"))

    return fingerprint(text.cast("binary"))


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` of
    64 bits; ``component_id`` is the smallest doc_id reachable over links.
    Null and empty texts have fingerprint zero and link like any other.
    Repeated doc_ids keep their rows; a null doc_id keeps its row and gets the
    component of its fingerprint. An empty table gives an empty result.
    """
    return _grouped(docs, words, max_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``near_duplicates`` and the smallest fingerprint of each row's group.
    Fingerprints are linked, not doc_ids, which may stand for several texts."""
    shared_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash_column(F.col("text"), words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    links = fingerprint_links(distinct.select("fingerprint", F.col("fingerprint").alias("first_id")), max_bits)
    components = connected_components(links)
    grouped = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("group")
    )
    named = grouped.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return prints.join(grouped.join(named, "group").drop("least_id"), "fingerprint")


def signature_masks(max_bits: int) -> list[int]:
    """The bits of each signature: fingerprints that differ in at most ``max_bits``
    have one of them in common, by the pigeonhole principle.

    The fingerprint is cut into more segments than bits may differ, and a signature
    is some of them together: half, up to three differing bits."""
    equal = min(max(max_bits, 1), 3)
    segments = max_bits + equal
    edges = [BITS * i // segments for i in range(segments + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, equal)]


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the first_ids of distinct fingerprints at most
    ``max_bits`` apart, enough of them to join each connected group. A link may
    be repeated.

    Such a pair meets in an equality join of signatures, where all its bits are
    compared. Signatures that very many fingerprints share would give pairs
    without end there; ``_links_by_neighbour`` links those exactly.
    """
    masks = F.array(
        *(F.struct(F.lit(i).alias("kind"), F.lit(_signed(mask)).alias("kept")) for i, mask in enumerate(signature_masks(max_bits)))
    )
    index = distinct.select("fingerprint", "first_id", F.explode(masks).alias("m")).select(
        "fingerprint",
        "first_id",
        F.xxhash64("m.kind", F.col("fingerprint").bitwiseAND(F.col("m.kept"))).alias("signature"),
    )
    shared = index.groupBy("signature").agg(F.count("*").alias("members")).where("members > 1")
    index = index.join(shared, "signature").checkpoint()

    few = index.where(F.col("members") <= PAIRED_UP_TO)
    a, b = few.alias("a"), few.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    pairs = a.join(
        b,
        (F.col("a.signature") == F.col("b.signature"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (F.bit_count(apart) <= max_bits),
    ).select(F.col("a.first_id").alias("a"), F.col("b.first_id").alias("b"))
    many = index.where(F.col("members") > PAIRED_UP_TO).select("fingerprint", "first_id").distinct()
    return pairs.unionByName(_links_by_neighbour(many, max_bits))


def _links_by_neighbour(crowded: DataFrame, max_bits: int) -> DataFrame:
    """The same links without pairs: two fingerprints are within ``max_bits``
    if and only if some 64-bit value lies within half of that of one and
    within the rest of the other. Each fingerprint names those values, and all
    that name one are linked to the first that is within the smaller half."""
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [(n, sum(1 << bit for bit in bits)) for n in range(far + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(_signed(mask)).alias("mask")) for n, mask in flips))
    named = crowded.select("fingerprint", "first_id", F.explode(masks).alias("m")).select(
        "first_id", F.col("fingerprint").bitwiseXOR(F.col("m.mask")).alias("value"), F.col("m.n").alias("n")
    )
    centres = named.groupBy("value").agg(
        F.min(F.when(F.col("n") <= near, F.col("first_id"))).alias("b"), F.count("*").alias("members")
    )
    return named.join(centres.where("members > 1 and b is not null"), "value").where("first_id != b").select(
        F.col("first_id").alias("a"), "b"
    )


def _signed(bits: int) -> int:
    """A 64-bit pattern as the signed long that Spark stores."""
    return bits - (1 << 64) if bits >> 63 else bits


def one_of_each(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group, one row with
    the smallest doc_id stays, unchanged. Rows that share a doc_id are judged by
    their own texts. Rows without a doc_id stay. Very long texts are hashed whole,
    other columns may have any name, and an empty table gives an empty result."""
    found = _grouped(docs, words, max_bits).where("doc_id is not null")
    kept = found.groupBy("group").agg(F.min(F.struct("doc_id", "fingerprint")).alias("kept")).select("kept.*")
    rows = docs.select(F.struct("*").alias("doc"), "doc_id", simhash_column(F.col("text"), words).alias("fingerprint"))
    one = rows.join(kept, ["doc_id", "fingerprint"]).dropDuplicates(["doc_id", "fingerprint"])
    return one.select("doc.*").unionByName(docs.where("doc_id is null"))
