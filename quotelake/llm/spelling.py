"""Grouping the spelling variants of a vocabulary under their commonest form."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.session import shared_dir

SHORTEST, LEAST_COUNT = 6, 5
#: A near word is the form of another if it is so many times as common.
TIMES_AS_COMMON = 5
#: A task passes its counts on once it holds so many words.
HELD_WORDS = 300_000
#: Words are looked up in filters of at most 32 MB, which hold so many. A larger
#: vocabulary takes several turns.
WORDS_PER_TURN = 12_000_000
BITS_PER_WORD = 20

#: Words are runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.
#: In Latin-1, each of these characters is one byte.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(WORD_BYTES).split()


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for all words of at least ``shortest`` letters that occur at
    least ``least_count`` times in the whole of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def held() -> pa.RecordBatch:
            words = {word: n for word, n in counts.items() if len(word) >= shortest}
            counts.clear()
            spelled = pa.array([word.decode("latin-1") for word in words], pa.string())
            return pa.RecordBatch.from_arrays([spelled, pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(words_of(text))
            if len(counts) > HELD_WORDS:
                yield held()
        yield held()

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _mixed(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(factor)
    return values ^ values >> np.uint64(31)


#: A word's hash is the sum of its letters' values, each times a power of the base,
#: so that of an edited word follows from it.
_LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(size: int) -> np.ndarray:
    factors = np.full(size + 1, _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _bits(hashes: np.ndarray) -> np.ndarray:
    """Four of the 64 bits of a filter's block, set for a word."""
    found = np.zeros_like(hashes)
    for shift in (0, 6, 12, 18):
        found |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return found


def _block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return (hashes >> np.uint64(24)) % np.uint64(blocks)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, their indices, a row of Latin-1 bytes each) for the words of each length."""
    sizes = np.array([len(word) for word in words])
    for size in np.unique(sizes).tolist():
        chosen = np.flatnonzero(sizes == size)
        spelled = "".join([words[i] for i in chosen]).encode("latin-1")
        yield size, chosen, np.frombuffer(spelled, np.uint8).reshape(-1, size)


def _filters(words: DataFrame, turns: int, turn: int) -> dict[int, np.ndarray]:
    """A blocked Bloom filter per word length, for the words of one turn."""
    counts = {row[0]: row[1] for row in words.groupBy(F.length("word")).count().collect()}
    blocks = {size: n * BITS_PER_WORD // turns // 64 + 1 for size, n in counts.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, _, letters in _by_length(batch.column("word").to_pylist()):
                hashes = _mixed((_LETTERS[letters] * _powers(size)[:size]).sum(axis=1, dtype=np.uint64))
                hashes = hashes[hashes % np.uint64(turns) == turn]
                at, bits = _block(hashes, blocks[size]), _bits(hashes)
                columns = [pa.array(np.full(len(hashes), size, np.int32)), pa.array(at.astype(np.int32)), pa.array(bits.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["size", "block", "bits"])

    filled = words.select("word").mapInArrow(fill, "size int, block int, bits long")
    filled = filled.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    sizes, at, bits = (column.to_numpy() for column in filled.columns)
    filters = {size: np.zeros(n, np.uint64) for size, n in blocks.items()}
    for size, found in filters.items():
        found[at[sizes == size]] = bits[sizes == size].view(np.uint64)
    return filters


def _edits(words: DataFrame, filters: Broadcast, letters: str, turns: int, turn: int) -> DataFrame:
    """(word, n, edited): words with a letter taken out, or replaced by a later one
    of ``letters``, that a filter holds. Each near pair comes up from one side, and
    besides them a few edited words that don't exist."""
    alphabet = np.frombuffer(letters.encode("latin-1"), np.uint8)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = filters.value

        def is_held(hashes: np.ndarray, size: int) -> np.ndarray:
            hashes = _mixed(hashes)
            bits = _bits(hashes)
            return (held[size][_block(hashes, len(held[size]))] & bits == bits) & (hashes % np.uint64(turns) == turn)

        for batch in batches:
            words, found = batch.column("word").to_pylist(), []
            for size, chosen, rows in _by_length(words):
                powers = _powers(size)
                values = _LETTERS[rows] * powers[:size]
                whole, before = values.sum(axis=1, dtype=np.uint64), np.zeros(len(rows), np.uint64)
                for at in range(size):
                    here = rows[:, at]
                    if size - 1 in held:
                        # Of equal letters in a row, the last stands for all.
                        differs = here != rows[:, at + 1] if at + 1 < size else np.ones(len(rows), bool)
                        after = (whole - before - values[:, at]) * np.uint64(_INVERSE)
                        for i in chosen[differs & is_held(before + after, size - 1)]:
                            found.append((i, words[i][:at] + words[i][at + 1 :]))
                    replaced = (whole - values[:, at])[:, None] + _LETTERS[alphabet] * powers[at]
                    rows_hit, letters_hit = np.nonzero((alphabet > here[:, None]) & is_held(replaced, size))
                    for i, letter in zip(chosen[rows_hit], letters_hit):
                        found.append((i, words[i][:at] + letters[letter] + words[i][at + 1 :]))
                    before = before + values[:, at]
            index = pa.array([i for i, _ in found], pa.int64())
            columns = [batch.column("word").take(index), batch.column("n").take(index), pa.array([edited for _, edited in found], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "edited"])

    return words.select("word", "n").mapInArrow(probe, "word string, n long, edited string")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): for every word of a checkpointed vocabulary
    (word, n) those that differ from it by one inserted, deleted or replaced letter.

    All edits of a word are looked up in Bloom filters, one per length, which
    every task holds whole. Only the few that a filter knows are joined with the
    vocabulary, which leaves the words that exist.
    """
    spark = words.sparkSession
    turns = words.count() // WORDS_PER_TURN + 1
    letters = "".join(sorted(row[0] for row in words.select(F.explode(F.split("word", ""))).distinct().collect()))
    found = None
    for turn in range(turns):
        filters = spark.sparkContext.broadcast(_filters(words, turns, turn))
        edits = _edits(words, filters, letters, turns, turn)
        found = edits if found is None else found.unionByName(edits)
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = found.withColumnRenamed("edited", "near").join(known, "near").select("word", "n", "near", "near_n")
    return pairs.unionByName(pairs.toDF("near", "near_n", "word", "n"))


def variant_groups(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of at least 6 letters
    that occurs at least 5 times in ``text``.

    ``n_near`` counts the words that differ by exactly one letter. The commonest
    of them (ties: the first in code-point order) is the word's ``form`` if it is
    at least 5 times as common as the word, else it has none; ``root`` is where
    following forms ends, the word itself if it has no form. Null and empty texts
    have no words, texts of any length count whole, repeated rows count each time,
    and an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    words = vocabulary(docs).checkpoint()
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    grouped = words.join(nearest, "word", "left").withColumn("form_n", -F.col("best.less"))
    is_form = F.col("form_n") >= TIMES_AS_COMMON * F.col("n")
    grouped = grouped.select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    ).checkpoint()

    # Counts rise so much from form to form that a few doublings reach every root.
    roots = grouped.where("form is not null").select("word", F.col("form").alias("root"))
    most, reached = words.agg(F.max("n")).first()[0] or 0, 1
    while LEAST_COUNT * TIMES_AS_COMMON ** (reached + 1) <= most:
        onward = roots.toDF("root", "further")
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        reached *= 2
    return grouped.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
