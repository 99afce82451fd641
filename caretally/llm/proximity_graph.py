"""Batched construction and search of one shard's robust-pruned proximity graph (Subramanya et al., 2019)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BATCH_SIZE = 256

# A beam entry is packed into one sortable int64: the cost in the high 32 bits, then the node id, then an expanded flag.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph build parameters. Pruning keeps `degree` edges per node, with room for `slack` reverse edges until the next.

    An edge is pruned if a selected neighbour is `alpha` times closer to its target than the source node is.
    """

    degree: int = 32
    slack: int = 16
    build_beam: int = 64
    alpha: float = 1.2
    entry_points: int = 32


@dataclass
class ProximityGraph:
    """A directed graph. `edges` holds each point's out-neighbours, padded with -1. Searches start from all `entries`."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int, offset: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, returning each query's top `beam_width` nodes and all expanded nodes, both padded with -1.

        Nodes are ranked by inner product minus `offset`. Pass half the squared norms to rank by Euclidean distance.
        """
        offset = np.zeros(len(self.points), np.float32) if offset is None else offset
        visited = np.zeros((len(queries), len(self.points) + 1), bool)
        visited[:, self.entries] = visited[:, -1] = True
        initial_entries = _encode_entry(
            offset[self.entries] - queries @ self.points[self.entries].T, self.entries
        )
        beam = np.sort(
            np.hstack(
                [initial_entries, np.full((len(queries), beam_width), _EMPTY_ENTRY)]
            )
        )[:, :beam_width]
        expanded = []
        while len(
            active := np.flatnonzero((is_unexpanded := beam & 1 == 0).any(axis=1))
        ):
            beam_idx = is_unexpanded[active].argmax(axis=1)
            expanded.append(np.full(len(queries), -1))
            expanded[-1][active] = node = _decode_node(beam[active, beam_idx])
            beam[active, beam_idx] |= 1
            neighbours = self.edges[node]
            cost = (
                offset[neighbours]
                - (self.points.take(neighbours, axis=0) @ queries[active, :, None])[
                    :, :, 0
                ]
            )
            candidates = np.where(
                visited[active[:, None], neighbours],
                _EMPTY_ENTRY,
                _encode_entry(cost, neighbours),
            )
            visited[active[:, None], neighbours] = True
            beam[active] = np.sort(np.hstack([beam[active], candidates]))[
                :, :beam_width
            ]
        return _decode_node(beam), np.column_stack(expanded)


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> ProximityGraph:
    """Insert distinct vectors in input order, which should be random. Every node is reachable from the entry points."""
    points = _invert_vectors(vectors)
    graph = ProximityGraph(
        points,
        np.full((len(points), settings.degree + settings.slack), -1),
        np.arange(1),
    )
    half_squared_norms = (points**2).sum(axis=1) / 2
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4 + 1, BATCH_SIZE), len(points)),
        )
        candidates = graph.search(
            points[new_nodes], settings.build_beam, half_squared_norms
        )[1]
        graph.edges[new_nodes] = robust_prune(points, new_nodes, candidates, settings)
        _add_reverse_edges(graph, new_nodes, settings)
        num_inserted += len(new_nodes)
        graph.entries = np.arange(min(num_inserted, settings.entry_points))
    graph.entries = np.union1d(graph.entries, _find_unreachable_nodes(graph))
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """For each node, repeatedly select the nearest candidate neighbour and prune the candidates it occludes.

    A strict pass runs before the `alpha`-relaxed pass so that edges within a dense cluster cannot displace edges leaving it.
    """
    displacements = points[candidates] - points[nodes, None]
    sq_distances = (displacements**2).sum(axis=2)
    dot_products = displacements @ displacements.transpose(0, 2, 1)
    occlusion = np.where(candidates < 0, np.inf, 0).astype(np.float32)
    selected = np.full((len(nodes), settings.degree + settings.slack), -1)
    degrees = np.zeros(len(nodes), int)
    for threshold in (1, settings.alpha**2):
        while len(
            rows := np.flatnonzero(
                (occlusion < threshold).any(axis=1) & (degrees < settings.degree)
            )
        ):
            nearest_idx = np.where(
                occlusion[rows] < threshold, sq_distances[rows], np.inf
            ).argmin(axis=1)
            selected[rows, degrees[rows]] = candidates[rows, nearest_idx]
            degrees[rows] += 1
            sq_dist_to_node = sq_distances[rows]
            sq_dist_to_nearest = (
                sq_dist_to_node
                + sq_distances[rows, nearest_idx, None]
                - 2 * dot_products[rows, nearest_idx]
            )
            occlusion[rows] = np.maximum(
                occlusion[rows],
                sq_dist_to_node
                / np.maximum(sq_dist_to_nearest, 1e-6 * sq_dist_to_node + 1e-30),
            )
            occlusion[rows, nearest_idx] = np.inf
    return selected


def _add_reverse_edges(
    graph: ProximityGraph, new_nodes: np.ndarray, settings: GraphSettings
) -> None:
    row_idx, col_idx = np.nonzero(graph.edges[new_nodes] >= 0)
    targets = graph.edges[new_nodes[row_idx], col_idx]
    order = np.argsort(targets, kind="stable")
    nodes, first_idx, counts = np.unique(
        targets[order], return_index=True, return_counts=True
    )
    incoming = np.full((len(nodes), counts.max()), -1)
    incoming[
        np.repeat(np.arange(len(nodes)), counts),
        np.arange(len(targets)) - np.repeat(first_idx, counts),
    ] = new_nodes[row_idx[order]]
    merged_edges = -np.sort(-np.hstack([graph.edges[nodes], incoming]))
    max_degree = graph.edges.shape[1]
    graph.edges[nodes] = merged_edges[:, :max_degree]
    overflow_rows = np.flatnonzero(merged_edges[:, max_degree] >= 0)
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        rows = overflow_rows[start : start + BATCH_SIZE]
        candidates = merged_edges[rows][:, (merged_edges[rows] >= 0).any(axis=0)]
        graph.edges[nodes[rows]] = robust_prune(
            graph.points, nodes[rows], candidates, settings
        )


def _find_unreachable_nodes(graph: ProximityGraph) -> np.ndarray:
    unvisited = np.append(np.ones(len(graph.points), bool), False)
    frontier = graph.entries
    while len(frontier):
        unvisited[frontier] = False
        neighbours = graph.edges[frontier].ravel()
        frontier = np.unique(neighbours[unvisited[neighbours]])
    return np.flatnonzero(unvisited)


def _invert_vectors(vectors: np.ndarray) -> np.ndarray:
    """Divide each vector by its squared norm (Zhou et al., 2019). This is only a rescaling if all norms are equal.

    High-norm vectors dominate inner product search. Inversion clusters them near the origin, where edges converge.
    """
    scaled = vectors / np.abs(vectors).max()
    return (scaled / (scaled**2).sum(axis=1, keepdims=True).clip(min=1e-24)).astype(
        np.float32
    )


def _encode_entry(cost: np.ndarray, node: np.ndarray) -> np.ndarray:
    bits = cost.view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(
        np.int64
    ) << 32 | node << 1 & 0xFFFFFFFF


def _decode_node(entry: np.ndarray) -> np.ndarray:
    return entry.astype(np.int32) >> 1
