"""Byte-level BPE as a transducer: a text is read slice by slice, tokens leave as
soon as nothing that follows can change them, and ids turn back into text one
block at a time. What is kept in between doesn't grow with the text."""

from __future__ import annotations

import json
from codecs import getincrementaldecoder
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from quotelake.llm.bpe import WordIds, byte_characters, small_batches, token_bytes
from quotelake.llm.features import Remembered

#: Characters read and ids decoded at a time.
SLICE = 1 << 16
#: A run without white space is held back whole up to this length.
LONGEST_OPEN = 1 << 12
#: Words, and neighbouring tokens, that a Python worker remembers, and first words of
#: lines and pieces of words likewise. Together they take some 450 MB.
REMEMBERED, REMEMBERED_FEW = 600_000, 200_000
#: Longer pieces are rarely met again and aren't remembered.
LONGEST_REMEMBERED = 48

#: No merge crosses from a word into white space. Where white space stands alone,
#: each space opens a piece and each line end is one; longer runs are looked at apart.
_LONGER_SPACE = regex.compile(r"(\p{White_Space}{2,})")
#: How a text is split into pieces, for characters whose kind is the same in every
#: version of Unicode; the tokenizers library splits all others.
_COMMON = regex.compile(r"[\x00-\u024F]*+")
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WORD_AND_MARKS = regex.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@\[-`{-~]*)")
_WORD_END = regex.compile(r"(?r)\P{White_Space}(?=\p{White_Space})")


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes before the end of a text its tokens may still change when
    the text goes on; all tokens that end earlier are final.

    Merges come in order of priority. What follows can change a token only by
    merging its right neighbour: (u, v) then moves the first difference back by
    the length of u. A further merge can move it on only if it comes later in
    the list and its right part starts with that u. The longest such chain,
    measured in bytes of its left parts, is the answer.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:size], 0) for size in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class Transducer:
    """Turns slices of a text into little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer: str):
        described = json.loads(tokenizer)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in described["model"]["merges"]]
        added = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.vocabulary = described["model"]["vocab"]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.longest: dict[str, int] = {}
        for token in self.vocabulary:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.lookahead = sufficient_lookahead(merges)
        self.added = {token: pack("<I", i) for token, i in added.items()}
        self.any_added = regex.compile("|".join(map(regex.escape, added))) if added else None
        # The end of a run may still become an added token or an English ending such as 'll.
        self.undecided = max(map(len, added), default=0) + 2
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.characters = dict(enumerate(byte_characters()))
        self.common = WordIds(self._ids_of_common, REMEMBERED_FEW)
        self.words = WordIds(self._ids_of_run, REMEMBERED_FEW)
        self.spaced = WordIds(self._ids_after_space, REMEMBERED)
        self.line_end = self._ids_of_run("\n")
        self.neighbours = Remembered(lambda pair: self._merged(pair[0] + pair[1]) == list(pair), REMEMBERED)

    def encode(self, slices: Iterable[str]) -> Iterator[bytes]:
        """The ids of the text that the slices make up, as they become final."""
        text = ""
        for part in slices:
            text += part
            if end := _WORD_END.search(text):
                yield self._ids_of_closed(text[: end.end()])
                text = text[end.end() :]
            while len(text) > LONGEST_OPEN:
                ids, left = self._ids_of_open(text)
                if len(left) == len(text):
                    break
                yield ids
                text = left
        yield self._ids_of_closed(text)

    def _ids_of_closed(self, text: str) -> bytes:
        """Ids of a text that ends where a piece ends."""
        if found := self.any_added and self.any_added.search(text):
            before, after = text[: found.start()], text[found.end() :]
            return self._ids_of_closed(before) + self.added[found[0]] + self._ids_of_closed(after)
        first, *others = _LONGER_SPACE.split(text)
        ids = [self._ids_of_lines(first)]
        for space, words in zip(others[::2], others[1::2]):
            # The last of it stands alone before a word, or opens its piece.
            ids.append(self._ids_of_run(space[:-1] if words else space))
            ids.append(self._ids_of_lines(space[-1] + words if words else ""))
        return b"".join(ids)

    def _ids_of_lines(self, text: str) -> bytes:
        """Ids of a text whose white space stands alone."""
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(self.words[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return self.line_end.join(lines)

    def _ids_of_run(self, text: str) -> bytes:
        if len(text) <= LONGEST_REMEMBERED and _COMMON.fullmatch(text):
            return b"".join(map(self.common.__getitem__, _PIECE.findall(text)))
        return b"".join([self._ids_of_piece(piece) for piece, _ in self.split(text)])

    def _ids_after_space(self, word: str) -> bytes:
        """A word and the marks after it are a piece each, and known for themselves."""
        found = _WORD_AND_MARKS.fullmatch(word)
        if not found:
            return self._ids_of_run(" " + word)
        return self.spaced[found[1]] + self.common[found[2]] if found[2] else self._ids_of_common(" " + word)

    def _ids_of_common(self, piece: str) -> bytes:
        return self._ids_of_piece(piece.encode().decode("latin-1").translate(self.characters))

    def _ids_of_piece(self, piece: str) -> bytes:
        return self._packed(self._merged(piece) if len(piece) > LONGEST_REMEMBERED else self._matched(piece))

    def _ids_of_open(self, text: str) -> tuple[bytes, str]:
        """Final ids at the start of a text that goes on, and the text after them."""
        if found := self.any_added and self.any_added.search(text):
            return self._ids_of_closed(text[: found.start()]) + self.added[found[0]], text[found.end() :]
        decided = len(text) - self.undecided
        ids, at = [], 0
        for piece, (_, end) in self.split(text):
            if end > decided:
                break
            ids.append(self._ids_of_piece(piece))
            at = end
        # This piece is still open, so only its tokens beyond the lookahead are final.
        data = text[at:decided].encode()
        last, taken, whole, tokens = len(data) - self.lookahead, 0, 0, []
        for token in self._merged(piece[: len(data)]):
            taken += len(token)
            if taken > last:
                break
            tokens.append(token)
            if data[taken] & 0xC0 != 0x80:  # not within a character
                ids.append(self._packed(tokens))
                whole, tokens = taken, []
        return b"".join(ids), data[whole:].decode() + text[max(decided, at) :]

    def _matched(self, piece: str) -> list[str]:
        """The tokens of a piece, by looking for the longest that fits each time.

        Tokens are right if each two neighbours stay apart when merged on their
        own. The start of a piece up to some place has one such division only,
        so a place from which none leads to the end isn't tried again."""
        size, blocked = len(piece), set()
        tokens, at, end = [], 0, size
        while at < size:
            end = min(end, at + self.longest.get(piece[at : at + 2], 1))
            while end > at:
                token = piece[at:end]
                if token in self.vocabulary and end not in blocked and (not tokens or self.neighbours[tokens[-1], token]):
                    break
                end -= 1
            if end > at:
                tokens.append(token)
                at, end = end, size
            else:
                blocked.add(at)
                at, end = at - len(tokens.pop()), at - 1
        return tokens

    def _packed(self, tokens: list[str]) -> bytes:
        return pack(f"<{len(tokens)}I", *map(self.vocabulary.__getitem__, tokens))

    def _merged(self, piece: str) -> list[str]:
        """The tokens of a piece: the merge of highest priority first, from the left."""
        tokens = list(piece)
        ranks, size = self.ranks, len(tokens)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = [(ranks[pair], at) for at, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]
        heapify(waiting)
        while waiting:
            rank, at = heappop(waiting)
            right = after[at]
            if right >= size or not tokens[at] or ranks.get((tokens[at], tokens[right])) != rank:
                continue
            tokens[at] += tokens[right]
            tokens[right] = ""
            after[at] = beyond = after[right]
            if beyond < size:
                before[beyond] = at
            for left, other in ((before[at], at), (at, beyond)):
                if left >= 0 and other < size and (rank := ranks.get((tokens[left], tokens[other]))) is not None:
                    heappush(waiting, (rank, left))
        return [token for token in tokens if token]


@lru_cache(maxsize=1)
def transducer(tokenizer: str) -> Transducer:
    """One transducer per Python worker, kept from task to task."""
    return Transducer(tokenizer)


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    return (text[at : at + size] for at in range(0, len(text), size))


def encode_documents(docs: DataFrame, tokenizer: str, decoded_too: bool = False) -> DataFrame:
    """(doc_id, ids) for every row: the tokens of the whole text as little-endian
    unsigned 32-bit integers, as the tokenizer file gives them without the special
    tokens that it would put around a text.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer (``bpe.from_json``).
    With ``decoded_too``, the column ``decoded`` has the text that the ids stand
    for, made in the same pass over the documents.
    Null and empty texts have no tokens, texts of any length take the same
    memory beside the text and its ids, rows with repeated or null doc_ids are
    encoded each for itself, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 256):
            texts = (text.decode("utf-8", "replace") if text else "" for text in batch.column("text").to_pylist())
            ids = [b"".join(transducer(tokenizer).encode(slices(text))) for text in texts]
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decoded_too:
                columns["decoded"] = pa.array([decoded_text(row, tokenizer) for row in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(encode, "doc_id long, ids binary" + ", decoded string" * decoded_too)


def decode(blocks: Iterable[bytes], tokenizer: str) -> Iterator[str]:
    """The text of ids that come in blocks. Bytes of a character that is still
    incomplete wait for the next block; those that make up none become U+FFFD."""
    table, decoder = token_bytes(tokenizer), getincrementaldecoder("utf-8")("replace")
    for block in blocks:
        yield decoder.decode(b"".join(map(table.__getitem__, np.frombuffer(block, "<u4").tolist())))
    yield decoder.decode(b"", final=True)


def decoded_text(ids: bytes, tokenizer: str) -> str:
    """The whole text of ids, worked out block by block."""
    return "".join(decode((ids[at : at + 4 * SLICE] for at in range(0, len(ids), 4 * SLICE)), tokenizer))


def decoded(ids: Column, tokenizer: str) -> Column:
    """The text that a column of ids stands for; null ids give null."""

    @F.pandas_udf("string")
    def decode_column(column: pd.Series) -> pd.Series:
        return pd.Series([None if row is None else decoded_text(row, tokenizer) for row in column], dtype=object)

    return decode_column(ids)
