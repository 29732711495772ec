"""The divergence of sources against a plain version in whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotelake.llm import divergence

WORDS = "amber Basin cedar Delta ember fjord été ÉTÉ 漢字 haven inlet jetty".split()


def brute_force(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word) for word in words]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    found = set()
    for lang in documents:
        kept = {word for word, n in documents[lang].items() if n >= least}
        groups = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n):
            total = sum(n[word] for word in kept) + 5 * len(kept)
            return {word: 1 + 10**9 * (n[word] + 5) // total for word in kept}

        own, whole = {source: shares(n) for source, n in groups.items()}, shares(sum(groups.values(), Counter()))
        for source, n in groups.items():
            pairs = [(-sum(abs(own[source][w] - own[other][w]) for w in kept), other) for other in groups if other != source]
            terms = [(whole[w] - own[source][w], w) for w in kept if n[w] and own[source][w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, source, part, item, -less, rank) for rank, (less, item) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("terms_per_block", [divergence.TERMS_PER_BLOCK, 2])
def test_audit_matches_a_plain_version(spark, monkeypatch, terms_per_block):
    """Also where the terms are dealt into several blocks."""
    monkeypatch.setattr(divergence, "TERMS_PER_BLOCK", terms_per_block)
    monkeypatch.setattr(divergence, "HELD_COUNTS", 20)
    draw = random.Random(7)
    rows = [
        (draw.choice(["en", "fr", None]), draw.choice(["a", "b", "c", "", None]), " ".join(draw.choices(WORDS, range(1, 13), k=draw.randint(0, 9))))
        for _ in range(150)
    ]
    rows += [("de", "a", None), ("de", "b", "few words"), ("it", "a", ""), ("en", "huge", "amber " * 100_000), ("en", "none", "...")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, source string, text string, term string, count long")
    found = [tuple(row) for row in divergence.audit(docs.repartition(3), least_documents=8, top_terms=3).collect()]
    expected = brute_force(rows, 8, 3)
    assert len(found) == len(expected) and set(found) == expected
    assert divergence.audit(docs.limit(0)).count() == 0


def test_galloping_finds_all_that_two_arrays_share():
    draw = np.random.default_rng(0)
    for few, many in ((0, 5), (3, 0), (1, 1), (5, 4000), (700, 900), (2000, 100_000)):
        a, b = (np.unique(draw.integers(0, 3 * max(many, few), size)) for size in (few, many))
        at_a, at_b = divergence.meeting_places(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_shares_are_exact_for_great_counts():
    counts, total = np.array([0, 1, 10**13, 999_999_999_999_937]), 10**15 + 37
    assert divergence.shares(counts, total).tolist() == [1 + 10**9 * (int(n) + 5) // total for n in counts]
