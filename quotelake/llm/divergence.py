"""How far apart the sources of a language are in the words they use."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.session import shared_dir

#: A term counts for a language if so many of its documents hold it.
LEAST_DOCUMENTS = 30
#: Shares of all terms add up to about this; ``EXTRA`` occurrences are added to each term.
SCALE, EXTRA = 10**9, 5
#: Terms that a source most overuses.
TOP_TERMS = 50
#: Groups are compared in blocks of about so many terms of a language.
TERMS_PER_BLOCK = 50_000
#: A task passes its counts on once it holds so many.
HELD_COUNTS = 300_000

#: A-Z become a-z, other ASCII characters than letters separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, lower-cased, and of all
    characters beyond ASCII."""
    return text.translate(_TERM_BYTES).split() if text else []


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, documents): occurrences of every term per
    group, and the documents that hold it. Each group also has a row without a
    term. Tasks add up their own documents first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)

        def held() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                terms, size = [None, *found], len(found) + 1
                columns = [
                    pa.array([lang] * size, pa.string()),
                    pa.array([source] * size, pa.string()),
                    pa.array(terms, pa.binary()),
                    pa.array([0, *found.values()], pa.int64()),
                    pa.array([0, *map(documents[lang, source].__getitem__, found)], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])
            counts.clear()
            documents.clear()

        for batch in batches:
            for group_and_text in zip(*(column.to_pylist() for column in batch.columns)):
                group, terms = group_and_text[:2], terms_of(group_and_text[2])
                counts[group].update(terms)
                documents[group].update(set(terms))
            if sum(map(len, counts.values())) > HELD_COUNTS:
                yield from held()
        yield from held()

    named = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")]
    rows = docs.select(*named, F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(count, "lang string, source string, term binary, count long, documents long")
    summed = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    return summed.withColumn("term", F.col("term").cast("string"))


def meeting_places(few: np.ndarray, many: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the equal ids of two sorted arrays lie in each. For every run of
    ``few`` the search gallops on in ``many``, in steps that double, and then
    looks only at the stretch that it stepped over last."""
    run, low = 64, 0
    places = np.empty(len(few), np.int64)
    for start in range(0, len(few), run):
        wanted = few[start : start + run]
        low += int(np.searchsorted(many[low : low + run], wanted[0]))
        step = run
        while low + step < len(many) and many[low + step] < wanted[-1]:
            step *= 2
        places[start : start + run] = low + np.searchsorted(many[low : low + step + 1], wanted)
    inside = np.flatnonzero(places < len(many))
    inside = inside[many[places[inside]] == few[inside]]
    return inside, places[inside]


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SCALE * (count + EXTRA) / total), by long division in thousands,
    so that no step leaves 64 bits."""
    found, left = np.zeros(len(counts), np.int64), counts.astype(np.int64) + EXTRA
    for _ in range(3):
        digit, left = np.divmod(left * 1000, total)
        found = found * 1000 + digit
    return found + 1


def _apart(a: tuple, b: tuple) -> tuple[int, int]:
    """Sum of the differences in share over the terms that occur in either of two
    groups, each (ids, counts, total), and the number of those terms."""
    a, b = sorted((a, b), key=lambda group: len(group[0]))
    at_a, at_b = meeting_places(a[0], b[0])
    share_a, share_b = shares(a[1], a[2]), shares(b[1], b[2])
    none_a, none_b = (int(shares(np.zeros(1), group[2])[0]) for group in (a, b))
    met = np.abs(share_a[at_a] - share_b[at_b]).sum()
    only_a = np.abs(np.delete(share_a, at_a) - none_b).sum()
    only_b = np.abs(np.delete(share_b, at_b) - none_a).sum()
    return int(met + only_a + only_b), len(a[0]) + len(b[0]) - len(at_a)


def _compared(
    ids_a: pd.Series, counts_a: pd.Series, total_a: pd.Series, ids_b: pd.Series, counts_b: pd.Series, total_b: pd.Series
) -> pd.DataFrame:
    none = np.zeros(0, np.int64)

    def group(ids, counts, total):
        return (none if ids is None else ids, none if counts is None else counts, total)

    rows = zip(ids_a, counts_a, total_a, ids_b, counts_b, total_b)
    found = [_apart(group(*row[:3]), group(*row[3:])) for row in rows]
    return pd.DataFrame(found, columns=["apart", "terms"], dtype="int64")


def _share(count: Column | str, total: str) -> Column:
    """``shares`` as a column, in decimals of 38 digits."""
    raised = (F.col(count) if isinstance(count, str) else count).cast("decimal(19, 0)") + EXTRA
    return F.call_function("div", raised * F.lit(SCALE).cast("decimal(10, 0)"), F.col(total).cast("decimal(19, 0)")) + 1


def audit(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): how the sources of each language
    differ from each other and from the language as a whole.

    Part ``pair`` gives every other source of the language with the sum, over
    all terms, of the difference between the two sources' shares, largest
    first. Part ``term`` gives the terms that a source uses more than its
    language does, by how much, at most ``top_terms`` of them. Ties go to the
    smaller item.

    Terms are those in at least ``least_documents`` documents of a language.
    Null lang and source count as empty names and null texts as empty; every
    row is a document, repeated ones too. Sources without such terms are
    compared as well; a language without them has differences of 0. An empty
    table gives an empty result.

    Each two sources of a language meet block by block, as sorted arrays of term
    ids and counts, so a task never holds more of a source than a block.
    """
    shared_dir(docs.sparkSession)
    counts = term_counts(docs).checkpoint()
    kept = counts.where("term is not null").groupBy("lang", "term")
    kept = kept.agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= least_documents).drop("documents").checkpoint()
    blocks = kept.count() // TERMS_PER_BLOCK + 1
    kept = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    kept = kept.withColumn("id", F.row_number().over(Window.partitionBy("lang", "block").orderBy("term")))

    used = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count", "block", "id").checkpoint()
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.na.fill(0).withColumns({name: F.col(name) + EXTRA * F.col("terms") for name in ("total", "lang_total")})
    groups = groups.checkpoint()
    return _pairs(groups, used, blocks).unionByName(_overused(groups, used, top_terms))


def _pairs(groups: DataFrame, used: DataFrame, blocks: int) -> DataFrame:
    sorted_terms = F.sort_array(F.collect_list(F.struct("id", "count")))
    arrays = used.groupBy("lang", "source", "block").agg(sorted_terms.alias("found"))
    arrays = arrays.select("lang", "source", "block", F.col("found.id").alias("ids"), F.col("found.count").alias("counts"))

    def side(name: str, frame: DataFrame, columns: list[str]) -> DataFrame:
        return frame.select("lang", *(F.col(c).alias(f"{c}_{name}") for c in columns))

    both = side("a", groups.where("terms > 0"), ["source", "total", "terms"]).join(side("b", groups, ["source", "total"]), "lang")
    both = both.where("source_a < source_b")
    tasks = both.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    for name in "ab":
        ends = side(name, arrays, ["source", "block", "ids", "counts"]).withColumnRenamed(f"block_{name}", "block")
        tasks = tasks.join(ends, ["lang", f"source_{name}", "block"], "left")
    compared = F.pandas_udf(_compared, "apart long, terms long")("ids_a", "counts_a", "total_a", "ids_b", "counts_b", "total_b")
    tasks = tasks.select("lang", "source_a", "source_b", compared.alias("found"))
    apart = tasks.groupBy("lang", "source_a", "source_b").agg(F.sum("found.apart").alias("apart"), F.sum("found.terms").alias("met"))
    absent = (F.col("terms_a") - F.col("met")) * F.abs(_share(F.lit(0), "total_a") - _share(F.lit(0), "total_b"))
    valued = both.join(apart, ["lang", "source_a", "source_b"]).withColumn("value", F.col("apart") + absent)
    without = side("a", groups.where("terms = 0"), ["source"]).join(side("b", groups, ["source"]), "lang").where("source_a < source_b")
    valued = valued.select("lang", "source_a", "source_b", "value").unionByName(without.withColumn("value", F.lit(0).cast("long")))
    one, other = valued.toDF("lang", "source", "item", "value"), valued.toDF("lang", "item", "source", "value")
    return _ranked(one.unionByName(other), "pair")


def _overused(groups: DataFrame, used: DataFrame, top_terms: int) -> DataFrame:
    priced = used.join(groups, ["lang", "source"])
    over = _share("count", "total") - _share("lang_count", "lang_total")
    terms = priced.select("lang", "source", F.col("term").alias("item"), over.alias("value")).where("value > 0")
    return _ranked(terms, "term").where(F.col("rank") <= top_terms)


def _ranked(items: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return items.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
