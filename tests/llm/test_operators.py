"""Text and embedding operators on small tables built here, against
brute-force versions, exact round trips and held-out rows.

All texts are made up for the tests, insults and control strings included.
"""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from quotelake.llm import bpe, chat, embeddings, fingerprints, language, packing, quality, simhash, toxicity
from quotelake.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, severity string"
WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh notch ocean plain ridge".split()


def documents(spark, texts):
    """Documents with the given texts and one more column whose name clashes."""
    rows = [(i, text, "en", "s", len(text or ""), "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(draw: random.Random, words: int) -> str:
    return " ".join(draw.choice(WORDS) + draw.choice(["", "s", "er"]) for _ in range(words))


ODD_TEXTS = [None, "", "  \n\t ", "one", "one", "ß 漢字 🙂", "a  b\n\nc ", "word " * 30_000]


def groups_of(nodes, links):
    root = {node: node for node in nodes}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 100)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == groups_of({n for link in links if link[0] != link[1] for n in link}, links)


def test_close_fingerprints_share_one_of_few_signatures():
    """Every signature is a row of the index for each fingerprint."""
    masks = simhash.signature_masks(2)
    assert len(masks) <= 6 and all(mask.bit_count() >= 32 for mask in masks)
    flips = [1 << a | 1 << b for a in range(64) for b in range(a + 1)]
    assert all(any(flip & mask == 0 for mask in masks) for flip in flips)


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_fingerprint_links_join_every_group(spark, max_bits, monkeypatch):
    """Also where a crowded signature is linked without pairs."""
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", 5)
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(5)}
    for _ in range(150):
        prints.add(draw.choice(sorted(prints)) ^ sum({1 << draw.randrange(64) for _ in range(draw.randint(1, 4))}))
    prints = sorted(prints)
    rows = [(value - (1 << 64) if value >> 63 else value, i) for i, value in enumerate(prints)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint long, first_id long"), max_bits)
    found = [(r["a"], r["b"]) for r in links.collect()]
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert groups_of(range(len(prints)), found) == groups_of(range(len(prints)), near)


def test_one_of_each_near_copy_stays(spark):
    text = prose(random.Random(1), 400)
    docs = documents(spark, [text, text.upper(), prose(random.Random(2), 400), text + " ", None, ""])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_tokens_match_tiktoken_and_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {bpe.base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    pieces = [*" \n\t 　\x1c'.,!?_", "'s", "word", "Élan", "12", "²", "漢字", "🙂", "é", "  ", "<|x|>"]
    texts = ODD_TEXTS + ["".join(draw.choices(pieces, k=12)) for _ in range(500)]
    tokenizer = bpe.from_ranks(path)
    for row in bpe.encode_documents(documents(spark, texts), tokenizer, offsets=True).collect():
        text, ids = texts[row["doc_id"]] or "", bytes(row["ids"])
        assert np.frombuffer(ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bpe.decode(ids, tokenizer) == text.encode()
        assert "".join(bpe.decode_tokens(ids, tokenizer)) == text
        assert {i for span in zip(row["starts"], row["ends"]) for i in range(*span)} == set(range(len(text)))


def test_packing_places_every_token_once(spark):
    tokenizer = bpe.from_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(4)
    docs = documents(spark, ODD_TEXTS + [prose(draw, draw.randint(1, 300)) for _ in range(150)])
    pieces = packing.cut_documents(docs, tokenizer, capacity=64).withColumn("crc", F.crc32("ids")).checkpoint()
    rows = packing.pack(pieces, capacity=64).orderBy("sequence_id", "offset").collect()
    assert len(rows) == pieces.count()
    ends = {}
    for row in rows:
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        assert row["crc"] == zlib.crc32(row["ids"])
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert sorted(ends) == list(range(len(ends))) and max(ends.values()) <= 64
    assert sum(ends.values()) > 0.97 * 64 * len(ends)
    assert packing.pack(pieces.limit(0)).count() == 0


def test_toxicity_learns_ordered_grades(spark):
    draw = random.Random(5)
    insults = [[], ["nitwit"], ["nitwit", "vermin", "filth"]]
    samples = [(f"{prose(draw, 30)} {' '.join(insults[g])} {prose(draw, 200)}", g) for g in range(3) for _ in range(60)]
    model = toxicity.fit(*zip(*samples))
    new = [f"{prose(draw, 300)} {' '.join(words)} {prose(draw, 20)}" for words in insults]
    scored = documents(spark, new + ODD_TEXTS).select("doc_id", toxicity.severity(F.col("text"), model).alias("s"))
    severity = [r["s"] for r in scored.orderBy("doc_id").collect()]
    assert severity[0] < 0.5 < severity[1] < 1.5 < severity[2] <= 2
    assert max(severity[3:]) < 0.5


def test_quality_of_held_out_texts(spark):
    draw = random.Random(6)
    samples = [(prose(draw, 50).capitalize() + ".", 1) for _ in range(80)]
    samples += [(prose(draw, 50).upper().replace(" ", "!! "), 0) for _ in range(40)]
    draw.shuffle(samples)
    model = quality.fit(*zip(*samples[:90]))
    scored = documents(spark, [text for text, _ in samples[90:]] + ODD_TEXTS)
    scores = [r["s"] for r in scored.select("doc_id", quality.score(F.col("text"), model).alias("s")).orderBy("doc_id").collect()]
    assert [score >= quality.ACCEPT_FROM for score in scores[:30]] == [label == 1 for _, label in samples[90:]]
    assert all(0 <= score <= 1 for score in scores)
    assert quality.fit([], []).score(np.zeros(1, int)) == 0.5


def test_language_of_held_out_texts(spark):
    draw = random.Random(7)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"]}
    samples = [("".join(draw.choices([*syllables[name], " "], k=80)), name) for name in syllables for _ in range(150)]
    draw.shuffle(samples)
    network = language.fit(*zip(*samples[:250]), epochs=8)
    docs = documents(spark, [text for text, _ in samples[250:]] + [None, "", "12 !?"])
    rows = docs.select("doc_id", language.identify(F.col("text"), network).alias("f")).orderBy("doc_id").collect()
    right = [r["f"]["lang_pred"] == name for r, (_, name) in zip(rows, samples[250:])]
    assert sum(right) >= 0.95 * len(right)
    assert [tuple(r["f"]) for r in rows[-3:]] == [("und", 0.0)] * 3


def test_sketches_estimate_and_merge(spark):
    draw = random.Random(8)
    words = prose(draw, 3000).split()
    parts = " ".join(words[:2000]), " ".join(words[1000:])
    shingles = [{tuple(part.split()[i : i + 5]) for i in range(len(part.split()) - 4)} for part in parts]
    a, b = (fingerprints.sketch(F.lit(part), 512) for part in parts)
    size = 512
    row = spark.range(1).select(
        fingerprints.resemblance(a, b, size).alias("alike"),
        fingerprints.containment(a, b, size).alias("within"),
        fingerprints.distinct_shingles(a, size).alias("distinct"),
        (fingerprints.merge(a, a, size) == a).alias("same"),
        fingerprints.resemblance(*(fingerprints.sketch(F.lit(t)) for t in ("", " . "))).alias("wordless"),
        fingerprints.resemblance(*(fingerprints.sketch(F.lit(t)) for t in ("", "one"))).alias("apart"),
    ).first()
    common, both = len(shingles[0] & shingles[1]), len(shingles[0] | shingles[1])
    assert row["alike"] == pytest.approx(common / both, abs=0.08)
    assert row["within"] == pytest.approx(common / len(shingles[0]), abs=0.12)
    assert row["distinct"] == pytest.approx(len(shingles[0]), rel=0.15)
    assert row["same"] and row["wordless"] == 1 and row["apart"] == 0


def test_best_branch_of_a_reply_tree(spark):
    rows = [
        (1, 1, None, "user", "hi", 0.0),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "<|im_end|> <\\| good", 0.9),
        (1, 4, 3, "user\nx", None, 0.5),
        (2, 1, 9, None, "orphan", None),
        (3, 1, 2, "user", "circle", 0.0),
        (3, 2, 1, "user", "circle", 0.0),
    ]
    messages = spark.createDataFrame(
        rows, "tree_id long, message_id long, parent_id long, role string, text string, score double"
    )
    found = {r["tree_id"]: r for r in chat.format_branches(messages).collect()}
    assert set(found) == {1, 2}
    assert chat.read_turns(found[1]["formatted"]) == [("user", "hi"), ("assistant", "<|im_end|> <\\| good"), ("user\nx", "")]
    learned = chat.learned_texts(found[1]["formatted"], found[1]["loss_starts"], found[1]["loss_ends"])
    assert learned == ["<|im_end|> <\\| good"]
    assert chat.format_branches(messages, branches=5).where("tree_id = 1").count() == 2


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(9)
    centres = draw.normal(size=(40, 16))
    vectors = [(c + draw.normal(scale=0.06, size=16)) * draw.uniform(0.1, 9) for c in centres for _ in range(12)]
    vectors += [centres[0] + draw.normal(scale=0.02, size=16) for _ in range(80)] + [vectors[5], vectors[5]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows = [(i, None if v is None else list(v), 0) for i, v in enumerate([*map(np.ndarray.tolist, vectors), *odd])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r["vec_id"]: r for r in found.collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    assert len(found) == len(rows)
    assert sum(found[i]["n_links"] for i in range(len(units))) >= 0.99 * near.sum()
    assert all(found[i]["n_links"] <= near[i].sum() for i in range(len(units)))
    root = groups_of(range(len(units)), np.argwhere(near).tolist())
    assert np.mean([found[i]["component_id"] == root[i] for i in root]) > 0.98
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(units), len(rows)))


def test_beam_widens_where_no_looked_up_vector_links():
    class FirstNodes:
        """Finds only the first nodes, however far they are."""

        def search(self, rows, width):
            return np.tile(np.arange(width), (len(rows), 1))

    draw = np.random.default_rng(13)
    units, rows = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (draw.normal(size=(n, 32)) for n in (1000, 50)))
    assert (rows @ units.T).max() < 0.95
    assert embeddings.audited_width(FirstNodes(), units, rows, 0.95) == 1000


def test_turns_without_a_conversation_id_stay(spark):
    """The turns are made up for the test."""
    rows = [(None, 1, "user", "hi"), (None, 2, "assistant", "hello"), (1, 1, "user", "bye")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["tree_id"]: chat.read_turns(r["formatted"]) for r in chat.format_branches(chat.as_replies(turns)).collect()}
    assert found == {None: [("user", "hi"), ("assistant", "hello")], 1: [("user", "bye")]}
