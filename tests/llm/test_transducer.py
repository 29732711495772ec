"""The streaming encoder against the tokenizers library. Texts are made up."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from struct import pack

import pytest
from tokenizers import Tokenizer

from quotelake.llm import bpe, queries, transducer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PARTS = [
    "'s", "'ll", "'", "''''", "don't", "I'LL", "<|endoftext|>", "<|endof", "text|>", "aaaaaaa", "é", "漢字", "🙂", "12", "½", "Ⅷ",
    "ि", "́", "Hello", "!?", "----", "\x00", "Ᲊ", " ", "  ", "\n", "\n\n", "\t", "\x1c", "\x85", "\xa0", "　", "​",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.from_json(PATH)


def library_ids(text):
    ids = Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids
    return pack(f"<{len(ids)}I", *ids)


def test_slices_of_any_size_give_the_librarys_ids(tokenizer):
    draw, encoder, library = random.Random(1), transducer.transducer(tokenizer), Tokenizer.from_file(PATH)
    for _ in range(4000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 12)))
        ids = b"".join(encoder.encode(transducer.slices(text, draw.choice([1, 2, 3, 7, 1000]))))
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids == pack(f"<{len(expected)}I", *expected), repr(text)


@pytest.mark.parametrize("run", ["ab", "=-", "etaoin", "漢字仮名", "'", "  ", "\n ", "x<|endoftext|>", "१२"])
def test_long_runs_leave_before_they_end(tokenizer, monkeypatch, run):
    monkeypatch.setattr(transducer, "LONGEST_OPEN", 500)
    draw = random.Random(run)
    text = run * 900 + "".join(draw.choice(run) for _ in range(2000)) + "'s end"
    emitted = list(transducer.transducer(tokenizer).encode(transducer.slices(text, 300)))
    assert b"".join(emitted) == library_ids(text)
    assert max(map(len, emitted)) < len(b"".join(emitted)) / 3


def test_lookahead_covers_every_change_by_what_follows(tokenizer):
    """Merges of a small alphabet, where chains of changes are easy to find."""
    merges = [("b", "c"), ("a", "b"), ("c", "a"), ("ab", "ca"), ("bc", "bc"), ("c", "ab")]
    assert transducer.sufficient_lookahead([]) == 0
    assert transducer.sufficient_lookahead([("b", "c"), ("a", "b")]) == 2
    reach, ranks = transducer.sufficient_lookahead(merges), {pair: i for i, pair in enumerate(merges)}

    def merged(text):
        tokens = list(text)
        while pairs := [(ranks[pair], i) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in ranks]:
            _, i = min(pairs)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tokens

    draw = random.Random(0)
    for _ in range(3000):
        text, more = ("".join(draw.choice("abc") for _ in range(draw.randint(1, 14))) for _ in range(2))
        taken, whole = 0, merged(text + more)
        for i, token in enumerate(merged(text)):
            taken += len(token)
            if taken <= len(text) - reach:
                assert whole[i] == token


def test_documents_round_trip(spark, tokenizer):
    texts = [None, "", " ", "one", "one", "ß 漢字 🙂", "a  b\n\nc ", "word " * 40_000, "y" * 70_000, "<|endoftext|>"]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, ids long")
    encoded = transducer.encode_documents(docs, tokenizer)
    found = encoded.select("doc_id", "ids", transducer.decoded(encoded["ids"], tokenizer).alias("text")).collect()
    assert sorted((row["ids"], row["text"]) for row in found) == sorted((library_ids(text), text or "") for text in texts)
    assert transducer.encode_documents(docs.limit(0), tokenizer).count() == 0


def test_decoding_joins_characters_split_over_blocks(tokenizer):
    ids = library_ids("🙂漢")
    blocks = [ids[at : at + 4] for at in range(0, len(ids), 4)]
    assert "".join(transducer.decode(blocks, tokenizer)) == "🙂漢"
    assert "".join(transducer.decode(blocks[:1], tokenizer)) == "�"


def test_registered_round_trips_match_the_library(spark, scratch_dir):
    """Both queries over a small folder, against digests made with the libraries."""
    texts = [None, "", "one  two\n\nthree, é 漢字 🙂", "word " * 9000]
    rows = [(i, text) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {row["doc_id"]: tuple(row)[1:] for row in queries.streamed_round_trip(spark, scratch_dir).collect()}
    for i, text in rows:
        ids = library_ids(text)
        assert found[i] == (len(ids) // 4, sha256(ids).hexdigest(), sha256((text or "").encode()).hexdigest())
    decoded = {row["doc_id"]: row["decoded_sha256"] for row in queries.token_round_trip(spark, scratch_dir).collect()}
    assert decoded == {i: sha256((text or "").encode()).hexdigest() for i, text in rows}
