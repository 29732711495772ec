"""Near-duplicate embeddings found in navigable small-world graphs per shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.components import connected_components
from quotelake.llm.hnsw import BATCH, Graph
from quotelake.session import shared_dir

#: Vectors of a shard at most, about; there are at least LEAST_SHARDS.
SHARD_VECTORS = 20_000
LEAST_SHARDS = 6
#: Vectors that one task looks up in one shard, about.
QUERY_BLOCK = 20_000
FIRST_BEAM = 32
AUDITED = 128
AUDIT_RECALL = 0.99


def near_duplicates(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link when their cosine, in double precision, is at least
    ``threshold``. ``n_links`` counts the others that a vector links with,
    ``component_id`` is the smallest vec_id reachable, and ``kept`` marks it.
    Null, empty and zero vectors and those with null or non-finite components
    link with nothing, and vectors of different lengths don't link.

    Equal vectors are looked up once and counted as often as they occur. The
    others are dealt into shards with a graph each, and every vector is looked
    up in every shard. Needs vec_id and embedding, and unique vec_ids.
    """
    shared_dir(vectors.sparkSession)
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"), F.coalesce(sound, F.lit(False)).alias("sound"))
    sound_rows = rows.where("sound and exists(embedding, x -> x != 0)")
    distinct = (
        sound_rows.groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding"))
        .checkpoint()
    )
    found = _look_up(distinct, threshold).checkpoint()
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("first_id != linked_to").select("first_id", "linked_to"))
    summary = (
        distinct.join(links, "first_id", "left")
        .join(components, F.col("first_id") == F.col("node"), "left")
        .select("embedding", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "first_id").alias("component"), "copies")
    )
    linked = sound_rows.join(summary, "embedding").select(
        "vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id")
    )
    alone = rows.where("not (sound and exists(embedding, x -> x != 0)) or embedding is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _look_up(distinct: DataFrame, threshold: float) -> DataFrame:
    """(first_id, links, linked_to): per vector and shard, the vectors it links
    with there, and a vector of its component; no more rows than vectors
    looked up or found, however many pairs there are."""
    total = distinct.count()
    shards, blocks = LEAST_SHARDS + total // SHARD_VECTORS, 1 + total // QUERY_BLOCK
    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("first_id"), F.lit(shards)).cast("int"))
    graphs = dealt.groupBy("dims", "shard").applyInPandas(_build, "dims int, shard int, ids binary, copies binary, graph binary")
    graphs = graphs.checkpoint().withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = distinct.select(
        "first_id",
        "embedding",
        "dims",
        F.pmod(F.xxhash64("first_id", F.lit("block")), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
    )
    key = ["dims", "shard", "block"]
    return (
        queries.groupBy(*key)
        .cogroup(graphs.groupBy(*key))
        .applyInPandas(_linker(threshold), "first_id long, links long, linked_to long")
    )


def _unit(embeddings: pd.Series) -> np.ndarray:
    """Unit vectors in double precision; scaled first, so that nothing overflows."""
    values = np.stack(embeddings.to_list()).astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("first_id")
    row = [shard["dims"].iloc[0], shard["shard"].iloc[0], shard["first_id"].to_numpy("<i8").tobytes()]
    units = _unit(shard["embedding"])
    row += [np.column_stack([shard["copies"].to_numpy("<f8"), units]).tobytes(), Graph.build(units).to_bytes()]
    return pd.DataFrame([row], columns=["dims", "shard", "ids", "copies", "graph"])


def _linker(threshold: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def link(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"first_id": [], "links": [], "linked_to": []}, dtype="int64")
        ids = np.frombuffer(shard["ids"].iloc[0], "<i8")
        stored = np.frombuffer(shard["copies"].iloc[0], "<f8").reshape(len(ids), -1)
        copies, units, graph = stored[:, 0], stored[:, 1:], Graph.from_bytes(shard["graph"].iloc[0])
        names, rows = queries["first_id"].to_numpy(), _unit(queries["embedding"])
        width = audited_width(graph, units, rows, threshold)
        links, forest = np.zeros(len(names), np.int64), _Forest(np.union1d(names, ids))
        for at in range(0, len(names), BATCH):
            own = slice(at, at + BATCH)
            query, node = linked_pairs(graph, units, rows[own], width, threshold)
            other = names[own][query] != ids[node]
            query, node = query[other], node[other]
            links[own] += np.bincount(query, copies[node], len(names[own])).astype(np.int64)
            forest.link(names[own][query], ids[node])
        nodes, roots = forest.members()
        counted = pd.DataFrame({"first_id": names, "links": links, "linked_to": names})
        return pd.concat([counted[links > 0], pd.DataFrame({"first_id": nodes, "links": 0, "linked_to": roots})])

    return link


def linked_pairs(
    graph: Graph, units: np.ndarray, rows: np.ndarray, width: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """(row, node) of the pairs found whose cosine is high enough. Where a
    whole beam links, more may, so that row is compared with the whole shard."""
    found = graph.search(rows, width)
    cosines = np.where(found >= 0, np.einsum("qd,qkd->qk", rows, units[found]), -np.inf)
    full = (cosines >= threshold).all(axis=1)
    query, place = np.nonzero((cosines >= threshold) & ~full[:, None])
    crowded, node = np.nonzero(rows[full] @ units.T >= threshold)
    return np.concatenate([query, np.flatnonzero(full)[crowded]]), np.concatenate([found[query, place], node])


def audited_width(graph: Graph, units: np.ndarray, rows: np.ndarray, threshold: float) -> int:
    """The beam width at which a sample of the rows, and one of vectors near the
    shard's own, find nearly all their links, by comparison with the whole
    shard. Few rows may link here, but each vector of the second sample does."""
    width = min(FIRST_BEAM, len(units))
    for sample in (_spread(rows), _moved(_spread(units), threshold)):
        true = int((sample @ units.T >= threshold).sum())
        while width < len(units) and len(linked_pairs(graph, units, sample, width, threshold)[0]) < AUDIT_RECALL * true:
            width = min(2 * width, len(units))
    return width


def _spread(rows: np.ndarray) -> np.ndarray:
    return rows[np.linspace(0, len(rows) - 1, min(AUDITED, len(rows))).astype(int)]


def _moved(units: np.ndarray, threshold: float) -> np.ndarray:
    """The unit vectors, each turned nearly as far as a linked one can be away."""
    aside = np.random.default_rng(0).normal(size=units.shape)
    aside -= (aside * units).sum(axis=1, keepdims=True) * units
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    angle = 0.9 * np.arccos(np.clip(threshold, -1, 1))
    moved = np.cos(angle) * units + np.sin(angle) * aside
    return moved / np.linalg.norm(moved, axis=1, keepdims=True)


class _Forest:
    """Which ids hang together, by the smallest id of each group."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.root = ids, np.arange(len(ids))

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        a, b = np.searchsorted(self.ids, a), np.searchsorted(self.ids, b)
        while (apart := self.root[a] != self.root[b]).any():
            a, b = a[apart], b[apart]
            one, other = self.root[a], self.root[b]
            np.minimum.at(self.root, np.maximum(one, other), np.minimum(one, other))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def members(self) -> tuple[np.ndarray, np.ndarray]:
        moved = np.flatnonzero(self.root != np.arange(len(self.root)))
        return self.ids[moved], self.ids[self.root[moved]]
