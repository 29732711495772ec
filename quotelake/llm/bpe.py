"""Byte-level BPE over Arrow batches: encoding, offsets and decoding."""

from __future__ import annotations

import base64
import re
from codecs import getincrementaldecoder
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

#: Words whose ids a Python worker remembers, beside as many older ones, and runs
#: of marks likewise. Together they take some 150 MB.
REMEMBERED, REMEMBERED_FEW = 300_000, 50_000
#: Longer runs without a space are rarely met again and aren't remembered.
LONGEST_REMEMBERED = 64

WHITE_SPACE = "\t-\r\x1c-\x20\x85\xa0  -     　"
_RUN = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_ALL_WHITE = [character for character in map(chr, range(0x3001)) if re.fullmatch(f"[{WHITE_SPACE}]", character)]
#: A space or line end next to more white space; texts without such a pair can
#: be split at every space and line end.
_LONGER_RUNS = sorted({pair for a in _ALL_WHITE for b in " \n" for pair in (a + b, b + a)})
#: Those that a text without any other white space can have.
_USUAL_RUNS, _OTHER_WHITE = ("  ", " \n", "\n ", "\n\n"), [character for character in _ALL_WHITE if character not in " \n"]
#: Put between the pieces of texts that don't have it.
_CUT = "\x1f"
#: Words of Latin letters are a piece each in every byte-level vocabulary.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_WORD_AND_MARKS = re.compile(r"( ?[^\W_]+)([!-&(-/:-@\[-`{-~]+)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: Latin-1's printable ones for themselves, the rest from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


def from_ranks(path: str) -> str:
    """A tokenizer, as JSON, from a file of base64 tokens and their ranks.

    Two tokens may merge when they make up another; merges that make a token
    of lower rank come first, and text that is a token as a whole stays one.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    stands_for = byte_characters()
    name = {token: "".join(stands_for[byte] for byte in token) for token in ranks}
    merges = [
        (name[token[:cut]], name[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = models.BPE({name[token]: rank for token, rank in ranks.items()}, merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer.to_str()


def from_json(path: str) -> str:
    """A tokenizer file's JSON, which travels to the executors with the code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _has_longer_runs(text: str) -> bool:
    """Whether a text can't be split at every space and line end, or has a
    separator. Single characters are found many times faster than pairs, and
    most texts have no other white space than spaces and line ends."""
    runs = [_CUT, *_LONGER_RUNS] if any(map(text.__contains__, _OTHER_WHITE)) else _USUAL_RUNS
    return any(map(text.__contains__, runs))


class WordIds(dict):
    """The ids of words, encoded when first looked up.

    When it is full, it starts afresh but still knows what it held, so words
    that are met again and again stay and rare ones go.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


class WordEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids.

    Byte-level BPE never merges across the start of a run of white space, so a
    text's ids are those of its words, each with the space before it. Words
    repeat, so their ids are remembered.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merges = self.tokenizer.model
        self.characters = dict(enumerate(byte_characters()))
        self.space = self.characters[ord(" ")]
        self.words = WordIds(self._ids_of_word, REMEMBERED)
        self.marks = WordIds(self._encode, REMEMBERED_FEW)

    def encode(self, text: str | None) -> bytes:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text. A word is looked up once for all of them."""
        found = [b""] * len(texts)
        usual = []
        for i, text in enumerate(texts):
            if text and _has_longer_runs(text):
                found[i] = b"".join(map(self._ids_of_word, _RUN.findall(text)))
            elif text:
                usual.append(i)
        if usual:
            cut = [texts[i].replace(" ", _CUT + " ").replace("\n", f"{_CUT}\n{_CUT}") for i in usual]
            pieces = pc.split_pattern(pa.array(cut, pa.large_string()), _CUT)
            words = pieces.flatten().dictionary_encode()
            distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = pa.array(list(map(self.words.__getitem__, distinct)), pa.large_binary()).take(words.indices)
            _, offsets, data = ids.buffers()
            ends = np.frombuffer(offsets, np.int64)[pieces.offsets.to_numpy()].tolist()
            for i, start, end in zip(usual, ends, ends[1:]):
                if start < end:
                    found[i] = data[start:end].to_pybytes()
        return found

    def _ids_of_word(self, word: str) -> bytes:
        """Marks after a word are a piece of their own, and the word without
        them is likelier to be known."""
        if _LATIN_WORD.fullmatch(word):
            return self._merge(word)
        if parts := _WORD_AND_MARKS.fullmatch(word):
            return self.words[parts[1]] + self.marks[parts[2]]
        return self._encode(word)

    def _merge(self, piece: str) -> bytes:
        """Whole pieces need no splitting, so the merges alone give their ids."""
        if piece.isascii():
            piece = piece.replace(" ", self.space)
        else:
            piece = piece.encode().decode("latin-1").translate(self.characters)
        tokens = self.merges.tokenize(piece)
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(tokenizer)


@lru_cache(maxsize=2)
def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes of every id, by the reversed byte table. Added tokens such as
    end-of-text aren't spelled in it and give their UTF-8 bytes."""
    loaded = Tokenizer.from_str(tokenizer)
    byte = {character: value for value, character in enumerate(byte_characters())}
    added = loaded.get_added_tokens_decoder()
    table = [b""] * (max(loaded.get_vocab().values(), default=-1) + 1)
    for token, i in loaded.get_vocab().items():
        table[i] = token.encode() if i in added else bytes(byte[character] for character in token)
    return table


def encode_documents(docs: DataFrame, tokenizer: str, offsets: bool = False, decoded_too: bool = False) -> DataFrame:
    """(doc_id, ids) for every row: ``ids`` holds the whole text's tokens as
    little-endian unsigned 32-bit integers, without special tokens.

    With ``offsets``, the columns ``starts`` and ``ends`` give the characters
    of the text that each token covers; tokens that share a character's bytes
    all cover it. With ``decoded_too``, the column ``decoded`` has the bytes that the
    ids stand for, made in the same pass over the documents. Null and empty texts have no tokens, rows with repeated or
    null doc_ids stay as they are, and an empty table gives an empty result.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column("text").to_pylist()
            ids = word_encoder(tokenizer).encode_all(texts)
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if offsets:
                spans = [character_offsets(text or "", i, tokenizer) for text, i in zip(texts, ids)]
                for name, side in (("starts", 0), ("ends", 1)):
                    columns[name] = pa.array([span[side] for span in spans], pa.list_(pa.int32()))
            if decoded_too:
                columns["decoded"] = pa.array([decode(row, tokenizer) for row in ids], pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, ids binary" + ", starts array<int>, ends array<int>" * offsets + ", decoded binary" * decoded_too
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)


def character_offsets(text: str, ids: bytes, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and the one after the last, for each of a text's tokens."""
    table = token_bytes(tokenizer)
    ends = np.cumsum([len(table[i]) for i in np.frombuffer(ids, "<u4")], dtype=np.int64)
    starts = np.concatenate(([0], ends))[:-1]
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
    return character[starts], character[ends - 1] + 1


def decode(ids: bytes | None, tokenizer: str) -> bytes | None:
    """The bytes that ids stand for. A character may be split over tokens, so
    only whole sequences are sure to be UTF-8."""
    if ids is None:
        return None
    return b"".join(map(token_bytes(tokenizer).__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode_tokens(ids: bytes, tokenizer: str) -> list[str]:
    """The text of each token; a character split over tokens comes with the
    last of them. Bytes that make up no character become U+FFFD."""
    decoder = getincrementaldecoder("utf-8")("replace")
    table = token_bytes(tokenizer)
    texts = [decoder.decode(table[i]) for i in np.frombuffer(ids, "<u4").tolist()]
    if texts:
        texts[-1] += decoder.decode(b"", final=True)
    return texts


def decoded(ids: Column, tokenizer: str) -> Column:
    """A column of decoded bytes; cast it to string for the text."""

    @F.pandas_udf("binary")
    def decode_column(column):
        return column.map(lambda i: decode(i, tokenizer))

    return decode_column(ids)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller steps, so that what is made of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
