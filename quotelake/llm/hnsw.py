"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Many queries are searched at once: every step follows the best open nodes of
all beams together.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 16
BUILD_BEAM = 48
#: Open nodes that each beam follows in one step.
FOLLOWED = 4
BATCH = 512


@dataclass
class Graph:
    """``links[level][node]`` are the node's neighbours there, filled up with -1.
    Nodes of a level are those with at least that ``level``; node 0 is on all."""

    vectors: np.ndarray
    level: np.ndarray
    links: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        """Insert the vectors in growing batches, each linked to what the graph
        holds so far and to one another."""
        vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        draw = np.random.default_rng(seed)
        level = np.minimum(-np.log(1 - draw.random(len(vectors))) / np.log(NEIGHBOURS), 8).astype(int)
        level[:1] = level.max(initial=0)
        links = [
            np.full((len(vectors), NEIGHBOURS * (2 if at == 0 else 1)), -1, np.int32)
            for at in range(level.max(initial=0) + 1)
        ]
        graph, done = cls(vectors, level, links), 1
        while done < len(vectors):
            batch = np.arange(done, min(len(vectors), done + min(done, BATCH)))
            graph._insert(batch)
            done = batch[-1] + 1
        return graph

    def _insert(self, batch: np.ndarray) -> None:
        entry = np.zeros(len(batch), np.int64)
        for at in range(len(self.links) - 1, -1, -1):
            found, alike = self.beams(self.vectors[batch], entry, at, BUILD_BEAM)
            entry = found[:, 0]
            here = np.flatnonzero(self.level[batch] >= at)
            if not len(here):
                continue
            new = batch[here]
            among = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(among, -np.inf)
            close = np.argsort(-among, axis=1)[:, :NEIGHBOURS]
            close_alike = np.take_along_axis(among, close, axis=1)
            near = np.where(np.isfinite(close_alike), new[close], -1)
            chosen = self._spread(np.hstack([found[here], near]), np.hstack([alike[here], close_alike]), NEIGHBOURS)
            self.links[at][new, :NEIGHBOURS] = chosen
            self._link_back(at, np.repeat(new, NEIGHBOURS), chosen.ravel())

    def _link_back(self, at: int, sources: np.ndarray, targets: np.ndarray) -> None:
        """Give targets a link to their sources; full ones keep a spread choice."""
        sources, targets = sources[targets >= 0], targets[targets >= 0]
        order = np.argsort(targets, kind="stable")
        nodes, starts, counts = np.unique(targets[order], return_index=True, return_counts=True)
        place = np.arange(len(order)) - np.repeat(starts, counts)
        new = np.full((len(nodes), counts.max(initial=0)), -1, np.int64)
        new[np.repeat(np.arange(len(nodes)), counts), place] = sources[order]
        both = np.hstack([self.links[at][nodes], new])
        alike = np.einsum("nd,nkd->nk", self.vectors[nodes], self.vectors[both])
        self.links[at][nodes] = self._spread(both, np.where(both >= 0, alike, -np.inf), self.links[at].shape[1])

    def _spread(self, nodes: np.ndarray, alike: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` of each row's nodes, closest first, preferring those
        that are closer to the row's own vector than to one chosen before, so
        that links also lead out of a dense group. Others fill the places left."""
        order = np.argsort(-alike, axis=1, kind="stable")
        nodes, alike = np.take_along_axis(nodes, order, axis=1), np.take_along_axis(alike, order, axis=1)
        repeated = (nodes[:, :, None] == nodes[:, None, :]) & np.tri(nodes.shape[1], k=-1, dtype=bool)
        usable = (nodes >= 0) & np.isfinite(alike) & ~repeated.any(axis=2)
        vectors = self.vectors[nodes]
        among = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(nodes.shape, bool)
        for i in range(nodes.shape[1]):
            covered = np.where(chosen, among[:, i], -np.inf).max(axis=1) >= alike[:, i]
            chosen[:, i] = usable[:, i] & ~covered
        rank = np.where(chosen, 0, np.where(usable, 1, 2)) * nodes.shape[1] + np.arange(nodes.shape[1])
        best = np.argsort(rank, axis=1)[:, :keep]
        kept = np.where(np.take_along_axis(usable, best, axis=1), np.take_along_axis(nodes, best, axis=1), -1)
        return np.pad(kept, ((0, 0), (0, keep - kept.shape[1])), constant_values=-1)

    def beams(self, queries: np.ndarray, entry: np.ndarray, at: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` closest nodes found from ``entry`` on one level, and
        their cosines, best first; places without a node hold -1."""
        rows = np.arange(len(queries))[:, None]
        nodes = np.full((len(queries), width), -1, np.int64)
        alike = np.full((len(queries), width), -np.inf, np.float32)
        nodes[:, 0], alike[:, 0] = entry, np.einsum("qd,qd->q", queries, self.vectors[entry])
        open_ = nodes >= 0
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)
        seen[:, -1] = True
        seen[rows[:, 0], entry] = True
        active = rows[:, 0]
        while len(active):
            first = np.argsort(~open_[active], axis=1, kind="stable")[:, :FOLLOWED]
            follow = np.where(np.take_along_axis(open_[active], first, axis=1), np.take_along_axis(nodes[active], first, axis=1), -1)
            open_[active[:, None], first] = False
            reached = np.where(follow[:, :, None] >= 0, self.links[at][follow], -1).reshape(len(active), -1)
            reached = np.sort(reached, axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = -1
            fresh = ~seen[active[:, None], reached]
            seen[active[:, None], reached] = True
            reached = np.where(fresh, reached, -1)
            new = np.einsum("qd,qkd->qk", queries[active], self.vectors[reached])
            new = np.where(fresh, new, -np.inf)
            all_alike = np.hstack([alike[active], new])
            best = np.argsort(-all_alike, axis=1, kind="stable")[:, :width]
            alike[active] = np.take_along_axis(all_alike, best, axis=1)
            nodes[active] = np.take_along_axis(np.hstack([nodes[active], reached]), best, axis=1)
            open_[active] = np.take_along_axis(np.hstack([open_[active], fresh]), best, axis=1)
            active = active[open_[active].any(axis=1)]
        return nodes, alike

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` close nodes for each query, filled up with -1."""
        found = []
        for at in range(0, len(queries), BATCH):
            part = queries[at : at + BATCH].astype(np.float32)
            entry = np.zeros(len(part), np.int64)
            for level in range(len(self.links) - 1, 0, -1):
                entry = self.beams(part, entry, level, 4)[0][:, 0]
            found.append(self.beams(part, entry, 0, width)[0])
        return np.concatenate(found) if found else np.zeros((0, width), np.int64)

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, self.vectors, self.level, *self.links)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Graph:
        vectors, level, *links = np.load(io.BytesIO(data), allow_pickle=False).values()
        return cls(vectors, level, links)
