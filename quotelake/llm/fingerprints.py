"""Bottom-k sketches of documents: mergeable, comparable, made of built-ins.

A sketch holds the k smallest distinct hashes of a text's five-word shingles,
ascending. Sketches of the parts of a text or of a collection merge into that
of the whole, and two of them tell how much two texts share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def sketch(text: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of a text's lower-cased words, which are runs of letters and
    digits. Fewer than five words are one shingle. A null, empty or wordless
    text has an empty sketch."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (SHINGLE_WORDS - 1), F.lit(1)))
        found = F.transform(starts, lambda at: F.xxhash64(F.slice(hashes, at, SHINGLE_WORDS)))
        return F.when(F.size(hashes) > 0, found).otherwise(F.array().cast("array<bigint>"))

    return _smallest(_let(F.transform(words, lambda word: F.xxhash64(word)), shingles), size)


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of two texts together, from theirs."""
    return _smallest(F.concat(a, b), size)


def merge_all(sketches: Column, size: int = SKETCH_SIZE) -> Column:
    """Sketch of a whole from an array of the sketches of its parts."""
    return _smallest(F.flatten(sketches), size)


def distinct_shingles(of: Column, size: int = SKETCH_SIZE) -> Column:
    """About how many distinct shingles were sketched; exact below ``size``."""
    share = (F.element_at(of, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(of) < size, F.size(of).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """About which share of all their distinct shingles two texts have in
    common, 0 to 1. Two texts without words are alike."""
    both = _let(merge(a, b, size), lambda union: F.size(F.array_intersect(F.array_intersect(union, a), b)) / F.size(union))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(both)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """About which share of the first text's shingles the second has too."""
    alike = resemblance(a, b, size)
    common = alike / (1 + alike) * (distinct_shingles(a, size) + distinct_shingles(b, size))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, size)))


def as_text(of: Column) -> Column:
    """A sketch as a string: its hashes in lower-case hex digits."""
    return F.lower(F.array_join(F.transform(of, lambda value: F.hex(value)), "-"))
