"""Hierarchical navigable small-world graphs over unit vectors, built and searched many vectors at a time."""

from __future__ import annotations

import numpy as np

LINKS = 16
BUILD_BEAM = 48


class Graph:
    """One table of neighbours for each layer, the lowest first; -1 fills up a row.

    Every vector is in the lowest layer, and each layer above holds about one in ``LINKS`` of the one below.
    """

    def __init__(self, vectors: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM, seed: int = 0):
        self.vectors = vectors
        n = len(vectors)
        draw = np.random.default_rng(seed).random(n)
        height = np.minimum((-np.log(np.maximum(draw, 1e-12)) / np.log(links)).astype(int), 8)
        order = np.argsort(draw, kind="stable")  # the members of higher layers come first
        self.start = order[:1]
        self.layers: list[np.ndarray] = []
        for level in range(int(height.max(initial=0)), -1, -1):
            self.layers.insert(0, self._layer(order[height[order] >= level], links * (1 if level else 2), beam))

    def _layer(self, members: np.ndarray, links: int, beam: int) -> np.ndarray:
        """Insert members in batches that grow with the layer; those of a batch are also linked with one another."""
        table = np.full((len(self.vectors), links), -1, np.int32)
        self.layers.insert(0, table)  # searched while it grows
        done = 0
        while done < len(members):
            batch = members[done: done + max(links, done // 4)]
            own = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(own, -np.inf)
            k = min(beam, len(batch))
            near = np.argpartition(-own, k - 1, axis=1)[:, :k]
            ids, likeness = batch[near], np.take_along_axis(own, near, axis=1)
            ids = np.where(np.isfinite(likeness), ids, -1)
            if done:
                old, same = self.search(self.vectors[batch], beam)
                ids, likeness = np.hstack([ids, old]), np.hstack([likeness, same])
            table[batch] = self._spread(ids, likeness, links)
            self._link_back(table, batch)
            done += len(batch)
        return self.layers.pop(0)

    def _link_back(self, table: np.ndarray, batch: np.ndarray) -> None:
        """Give the new members' neighbours links back, and choose anew among their old and new ones."""
        to, new = table[batch].ravel(), np.repeat(batch, table.shape[1])
        to, new = to[to >= 0], new[to >= 0]
        order = np.argsort(to, kind="stable")
        to, new = to[order], new[order]
        owners, first, n = np.unique(to, return_index=True, return_counts=True)
        nth = np.arange(len(to)) - np.repeat(first, n)
        room = 4 * table.shape[1]
        more = np.full((len(owners), min(int(n.max(initial=1)), room)), -1, np.int64)
        fits = nth < room
        more[np.repeat(np.arange(len(owners)), n)[fits], nth[fits]] = new[fits]
        ids = np.hstack([table[owners], more])
        likeness = np.einsum("qd,qkd->qk", self.vectors[owners], self.vectors[ids])
        table[owners] = self._spread(ids, np.where(ids >= 0, likeness, -np.inf), table.shape[1])

    def _spread(self, ids: np.ndarray, likeness: np.ndarray, links: int) -> np.ndarray:
        """For each row, near vectors in different directions: each is nearer to the row's own than to any chosen before.

        What room is left goes to the nearest of the others, so that close groups hold together.
        """
        order = np.argsort(-likeness, axis=1, kind="stable")[:, : 3 * links]
        ids, likeness = np.take_along_axis(ids, order, axis=1), np.take_along_axis(likeness, order, axis=1)
        again = np.zeros(ids.shape, bool)
        by_id = np.argsort(ids, axis=1, kind="stable")
        ranked = np.take_along_axis(ids, by_id, axis=1)
        np.put_along_axis(again, by_id[:, 1:], ranked[:, 1:] == ranked[:, :-1], axis=1)
        usable = (ids >= 0) & np.isfinite(likeness) & ~again
        around = self.vectors[ids]
        each = np.einsum("qid,qjd->qij", around, around)
        chosen = np.zeros(ids.shape, bool)
        for k in range(ids.shape[1]):
            far = (np.where(chosen, each[:, k], -np.inf) < likeness[:, k, None]).all(axis=1)
            chosen[:, k] = usable[:, k] & far & (chosen.sum(axis=1) < links)
        rank = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :links]
        out = np.where(np.take_along_axis(usable, rank, axis=1), np.take_along_axis(ids, rank, axis=1), -1)
        return np.pad(out, ((0, 0), (0, links - out.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ids and likeness of about the ``beam`` nearest vectors; -1 where there are fewer."""
        at = np.repeat(self.start[None], len(queries), axis=0)
        for table in self.layers[:0:-1]:
            at = self._walk(table, queries, at, 4)[0]
        return self._walk(self.layers[0], queries, at, beam)

    def _walk(self, table: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        found = [self._walk_some(table, queries[i: i + 1024], start[i: i + 1024], beam) for i in range(0, len(queries), 1024)]
        return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])

    def _walk_some(self, table: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Expand the best vector of each beam that isn't expanded yet, until there is none."""
        rows = np.arange(len(queries))
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        seen[rows[:, None], start] = True
        ids = np.full((len(queries), max(beam, start.shape[1])), -1, np.int64)
        ids[:, : start.shape[1]] = start
        likeness = np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[ids]), -np.inf)
        expanded = ids < 0
        while len(rows):
            best = np.where(expanded[rows], -np.inf, likeness[rows]).argmax(axis=1)
            rows, best = (x[~expanded[rows, best]] for x in (rows, best))
            if not len(rows):
                break
            expanded[rows, best] = True
            near = table[ids[rows, best]]
            new = ~seen[rows[:, None], near]
            seen[rows[:, None], near] = True
            same = np.where(new, np.einsum("qd,qkd->qk", queries[rows], self.vectors[near]), -np.inf)
            all_ids, all_same = np.hstack([ids[rows], np.where(new, near, -1)]), np.hstack([likeness[rows], same])
            all_done = np.hstack([expanded[rows], ~new])
            top = np.argpartition(-all_same, ids.shape[1] - 1, axis=1)[:, : ids.shape[1]]
            ids[rows], likeness[rows] = np.take_along_axis(all_ids, top, axis=1), np.take_along_axis(all_same, top, axis=1)
            expanded[rows] = np.take_along_axis(all_done, top, axis=1)
        return ids, likeness

    def within(self, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, vector) of at least this likeness.

        Where a beam ends on such vectors, it goes on from them to their neighbours until no more are found,
        so large close groups need no large beam.
        """
        ids, likeness = self.search(queries, beam)
        hits = likeness >= least
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for row in np.flatnonzero(hits.any(axis=1)).tolist():
            front = ids[row, hits[row]]
            seen = np.zeros(len(self.vectors) + 1, bool)
            seen[-1] = seen[front] = True
            found = [front]
            while len(front):
                front = np.unique(self.layers[0][front])
                front = front[~seen[front]]
                seen[front] = True
                front = front[self.vectors[front] @ queries[row] >= least]
                found.append(front)
            b.append(np.concatenate(found))
            a.append(np.full(len(b[-1]), row))
        return np.concatenate(a), np.concatenate(b)
