"""Spelling variants against a search through all words. Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotelake.llm import spelling


def brute_force(texts):
    counts = Counter(
        "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)
        for text in texts
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}

    def one_apart(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    near = {word: sorted((-n, other) for other, n in counts.items() if one_apart(word, other)) for word in counts}
    form = {word: found[0][1] for word, found in near.items() if found and -found[0][0] >= 5 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def texts_with_variants():
    draw = random.Random(3)
    words = ["harbour", "HARBOUR", "Éclairé", "éclairé", "lanterns", "aaaaaaa", "mississippi"]
    found = []
    for word in words:
        for changes, times in ((0, 200), (1, 30), (2, 6)):
            edited = word
            for _ in range(changes):
                at = draw.randrange(len(edited))
                edited = edited[:at] + draw.choice(["", "e", "é", "ÿ", edited[at] * 2]) + edited[at + 1 :]
            found += [edited] * times
    draw.shuffle(found)
    lines = [" ".join(found[i : i + 40]) for i in range(0, len(found), 40)]
    return [*lines, lines[0], None, "", " 12 漢字 ", "wordāharbour× " * 7, "harbours " * 20_000, "x" * 100_000]


@pytest.mark.parametrize("words_per_turn", [spelling.WORDS_PER_TURN, 5])
def test_variants_match_a_search_through_all_words(spark, monkeypatch, words_per_turn):
    """Also where the vocabulary takes several turns."""
    monkeypatch.setattr(spelling, "WORDS_PER_TURN", words_per_turn)
    texts = texts_with_variants()
    docs = spark.createDataFrame([(i % 9, text, "w", 1) for i, text in enumerate(texts)], "doc_id long, text string, word string, n long")
    found = [tuple(row) for row in spelling.variant_groups(docs.repartition(3)).collect()]
    expected = brute_force(texts)
    assert len(found) == len(expected) and set(found) == expected
    assert any(form != root for _, form, root, *_ in found if form)


def test_no_documents_have_no_variants(spark):
    docs = spark.createDataFrame([(1, "too few words")], "doc_id long, text string")
    assert spelling.variant_groups(docs).count() == 0
    assert spelling.variant_groups(docs.where(F.lit(False))).count() == 0
