"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) over one shard's unit vectors.

Inserts and queries are processed in batches of hundreds so that every step is vectorised.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from shardfit.llm.arrays import ranges, label_components

# Edges created per new node (M in the paper). The maximum degree is 2M, and each layer is M times smaller going up.
MAX_NEIGHBOURS = 16
BUILD_BEAM_WIDTH = 32
DESCENT_BEAM_WIDTH = 4
EXPANSIONS_PER_STEP = 4
MAX_BATCH_SIZE = 512
# Maximum number of elements in the temporary arrays of one batch.
BATCH_CELLS = 2**22

_SENTINEL_COSINE = np.float32(-2)


@dataclass
class HnswIndex:
    """HNSW graph with ``layers`` ordered top down, each an adjacency list for a prefix of the nodes, padded with -1."""

    vectors: np.ndarray
    layers: list[np.ndarray] = field(default_factory=list)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` nearest nodes found and their cosines, best first, padded with -1 and -2."""
        batch_size = self._batch_size(beam_width)
        results = [
            self._descend(queries[i : i + batch_size], beam_width)
            for i in range(0, len(queries), batch_size)
        ]
        nodes, cosines = zip(*results)
        return np.concatenate(nodes), np.concatenate(cosines)

    def _batch_size(self, beam_width: int) -> int:
        cells_per_query = max(
            EXPANSIONS_PER_STEP * 2 * MAX_NEIGHBOURS * self.vectors.shape[1],
            len(self.vectors) // 4,
            4 * beam_width,
        )
        return max(1, min(MAX_BATCH_SIZE, BATCH_CELLS // cells_per_query))

    def _descend(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        nodes = np.zeros((len(queries), 1), np.int32)
        cosines = queries @ self.vectors[:1].T
        for layer in self.layers:
            width = beam_width if layer is self.layers[-1] else DESCENT_BEAM_WIDTH
            nodes, cosines = self._explore(layer, queries, nodes, cosines, width)
        return nodes, cosines

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        nodes: np.ndarray,
        cosines: np.ndarray,
        beam_width: int,
    ):
        """Run a best-first search on one layer until every node in every beam has been expanded."""
        padding = ((0, 0), (0, max(beam_width - nodes.shape[1], 0)))
        nodes = np.pad(nodes[:, :beam_width], padding, constant_values=-1)
        cosines = np.pad(
            cosines[:, :beam_width], padding, constant_values=_SENTINEL_COSINE
        )
        is_open = nodes >= 0
        # Each query's row of visited flags starts with a slot for the padding id (-1), so padding counts as visited.
        visited = np.zeros(len(queries) * (len(layer) + 1), np.uint8)
        row_offsets = 1 + (len(layer) + 1) * np.arange(len(queries))[:, None]
        visited[row_offsets - 1] = visited[row_offsets + nodes] = 1

        while len(rows := np.flatnonzero(is_open.any(axis=1))):
            to_expand = (
                rows[:, None],
                np.argsort(~is_open[rows], axis=1, kind="stable")[
                    :, :EXPANSIONS_PER_STEP
                ],
            )
            neighbours = np.where(
                is_open[to_expand][:, :, None], layer[nodes[to_expand]], -1
            ).reshape(len(rows), -1)
            is_open[to_expand] = False
            # Deduplicate neighbours: if a node is reached twice in this step, only one of its markers is stored.
            slots = row_offsets[rows] + neighbours
            markers = np.arange(1, neighbours.shape[1] + 1, dtype=np.uint8)
            is_new = visited[slots] == 0
            visited[slots] = markers
            is_new &= visited[slots] == markers
            similarities = np.where(
                is_new,
                _cosine_similarities(self.vectors, neighbours, queries[rows]),
                _SENTINEL_COSINE,
            )

            merged = np.hstack([cosines[rows], similarities])
            top_k = np.argsort(-merged, axis=1)[:, :beam_width]
            cosines[rows] = np.take_along_axis(merged, top_k, 1)
            nodes[rows] = np.take_along_axis(
                np.hstack([nodes[rows], np.where(is_new, neighbours, -1)]), top_k, 1
            )
            is_open[rows] = np.take_along_axis(
                np.hstack([is_open[rows], is_new]), top_k, 1
            )
        return nodes, cosines

    def _insert(
        self, new_nodes: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert nodes into the bottom layer and return the candidate pairs whose cosine is at least ``threshold``."""
        layer = self.layers[-1]
        new_vectors = self.vectors[new_nodes]
        nodes, cosines = self._descend(new_vectors, BUILD_BEAM_WIDTH)
        batch_cosines = new_vectors @ new_vectors.T
        np.fill_diagonal(batch_cosines, _SENTINEL_COSINE)
        candidates = np.hstack([nodes, np.tile(new_nodes, (len(new_nodes), 1))])
        nodes, cosines = _top_k_neighbours(
            candidates, np.hstack([cosines, batch_cosines]), BUILD_BEAM_WIDTH
        )
        layer[new_nodes, :MAX_NEIGHBOURS] = selected = self._diverse(
            nodes, cosines, MAX_NEIGHBOURS, threshold
        )

        source = np.repeat(new_nodes, MAX_NEIGHBOURS)[selected.ravel() >= 0]
        target = selected[selected >= 0]
        is_missing = (layer[target] != source[:, None]).all(axis=1)
        order = np.argsort(target[is_missing], kind="stable")
        targets, counts = np.unique(target[is_missing], return_counts=True)
        incoming = np.full((len(targets), MAX_NEIGHBOURS), -1, np.int32)
        incoming[
            np.repeat(np.arange(len(targets)), counts),
            ranges(0, counts) % MAX_NEIGHBOURS,
        ] = source[is_missing][order]
        merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)
        layer[targets] = merged[:, : 2 * MAX_NEIGHBOURS]
        overfull = np.flatnonzero(merged[:, 2 * MAX_NEIGHBOURS] >= 0)
        for chunk in (
            overfull[i : i + len(new_nodes)]
            for i in range(0, len(overfull), len(new_nodes))
        ):
            similarities = _cosine_similarities(
                self.vectors, merged[chunk], self.vectors[targets[chunk]]
            )
            similarities[merged[chunk] < 0] = _SENTINEL_COSINE
            layer[targets[chunk]] = self._diverse(
                *_top_k_neighbours(merged[chunk], similarities, 3 * MAX_NEIGHBOURS),
                2 * MAX_NEIGHBOURS,
                threshold,
            )
        return (
            new_nodes[np.nonzero(cosines >= threshold)[0]],
            nodes[cosines >= threshold],
        )

    def _diverse(
        self, nodes: np.ndarray, cosines: np.ndarray, k: int, threshold: float
    ) -> np.ndarray:
        """Select ``k`` neighbours with the HNSW diversity heuristic, backfilling with pruned candidates.

        A candidate is pruned if it is closer to an already selected neighbour than to the base node, or is a near
        duplicate of one. The second rule stops a large group of near duplicates from using all its edges internally.
        """
        candidates = self.vectors[nodes]
        dominates = (
            candidates @ candidates.transpose(0, 2, 1)
            > np.minimum(cosines, threshold)[:, None, :]
        )
        is_pruned = nodes < 0
        for rank in range(nodes.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            nodes, np.argsort(is_pruned, axis=1, kind="stable")[:, :k], 1
        )


def build_hnsw_index(
    vectors: np.ndarray, threshold: float
) -> tuple[HnswIndex, np.ndarray]:
    """Index one or more unit vectors. They must be in random order, which replaces random level assignment.

    Also returns each node's cluster label: the smallest node in its connected component, based on the pairs
    found during construction with a cosine of at least ``threshold``.
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[0] > 2 * MAX_NEIGHBOURS:
        layer_sizes.insert(0, layer_sizes[0] // MAX_NEIGHBOURS)
    index = HnswIndex(vectors)
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    n_inserted = 1
    for size in layer_sizes:
        layer = np.full((size, 2 * MAX_NEIGHBOURS), -1, np.int32)
        if index.layers:
            layer[:n_inserted] = index.layers[-1]
        index.layers.append(layer)
        while n_inserted < size:
            new_nodes = np.arange(
                n_inserted,
                min(
                    size,
                    2 * n_inserted,
                    n_inserted + index._batch_size(BUILD_BEAM_WIDTH),
                ),
                dtype=np.int32,
            )
            pairs.append(index._insert(new_nodes, threshold))
            n_inserted += len(new_nodes)
    return index, label_components(
        np.arange(len(vectors)), *map(np.concatenate, zip(*pairs))
    )


def _cosine_similarities(
    vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _top_k_neighbours(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    cosines = np.take_along_axis(cosines, order, 1)
    return (
        np.where(cosines > _SENTINEL_COSINE, np.take_along_axis(nodes, order, 1), -1),
        cosines,
    )
