"""What is remembered of words stays small, and saves looking them up again."""

import os
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from quotelake.llm import bpe, quality


def test_many_distinct_words_take_little_memory():
    hashes = quality.word_hashes()
    tracemalloc.start()
    try:
        for start in range(0, 450_000, 50):
            quality.indicators(" ".join(f"word{n}" for n in range(start, start + 50)), hashes)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 60 << 20


def test_a_word_is_looked_up_once_for_many_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = bpe.WordEncoder(bpe.from_json(path)), Tokenizer.from_file(path)
    looked_up = []

    class Counted(bpe.WordIds):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder.words = Counted(encoder.words.encode, 1000)
    texts = ["a quiet inlet\na quiet bay", None, "", " été,\n", "two  spaces", "cut\x1fhere", "\n", "a\tquiet\u3000bay"]
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    found = encoder.encode_all(texts + ["a quiet inlet"] * 500)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found[: len(texts)]] == expected
    assert looked_up.count(" quiet") == 1
