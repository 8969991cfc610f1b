"""Sampling of lattice paths without replacement, using A* search with Gumbel noise.

A path's key is its log probability plus Gumbel noise. Taking the top ``k`` keys samples ``k`` paths
without replacement. The noise is generated top-down (Maddison et al., "A* Sampling", 2014; Kool et
al., "Stochastic Beams and Where to Find Them", 2019): the search keeps a priority queue of path
sets, ordered by the maximum key in each set, and only splits the best one.
"""

from collections.abc import Sequence
from heapq import heappop, heappush
from math import exp, expm1, inf, log
from random import Random
from typing import NamedTuple

import numpy as np

from dimtide.llm.lattice import SampledPaths, Lattice

_NEGLIGIBLE_LOG_MARGIN = 36


class Segmentation(NamedTuple):
    """A sampled sequence of piece ids, with its log probability and log inclusion probability."""

    ids: np.ndarray
    log_prob: float
    log_inclusion: float


class _Path(NamedTuple):
    """A path's edges, with the cumulative cost before each edge and after the last."""

    edges: np.ndarray
    costs: np.ndarray


class _SearchRegion(NamedTuple):
    """The paths that share their first ``depth`` edges with a sampled path and then take ``edge``.

    If ``edge`` is -1, the region holds all paths that diverge from it at ``depth`` or later.
    """

    path: int
    depth: int
    edge: int
    log_mass: float


def _log_inclusion_prob(margin: float) -> float:
    """Return ``log P(key > threshold)`` for a path, given ``margin = log_prob - threshold``."""
    return (
        margin
        if margin < -_NEGLIGIBLE_LOG_MARGIN
        else log(-expm1(-exp(min(margin, _NEGLIGIBLE_LOG_MARGIN))))
    )


class GumbelSearch:
    """Samples distinct segmentations of a single text in a lattice."""

    def __init__(self, lattice: Lattice, text_idx: int, seed: int):
        self._lattice = lattice
        self._random = Random(seed)
        self._first_unit, self._end_unit = lattice.first_units[
            text_idx : text_idx + 2
        ].tolist()
        self._paths: list[_Path] = []
        self._queue: list[tuple[float, _SearchRegion]] = []

    def sample(self, draws: Sequence[SampledPaths]) -> list[Segmentation]:
        """Return one path per independent draw, by descending key, or all paths if fewer exist."""
        self._accept([], self._first_unit, draws[0], self._gumbel(0.0), 0)
        while self._queue and len(self._paths) < len(draws):
            priority, region = heappop(self._queue)
            if region.edge < 0:
                self._split(region, -priority)
            else:
                self._dive(region, -priority, draws[len(self._paths)])
        threshold = -self._queue[0][0] if self._queue else -inf
        log_probs = [0.0 - path.costs.item(-1) for path in self._paths]
        return [
            Segmentation(
                self._lattice.piece.take(edges),
                log_prob,
                _log_inclusion_prob(log_prob - threshold),
            )
            for (edges, _), log_prob in zip(self._paths, log_probs)
        ]

    def _gumbel(self, location: float) -> float:
        return location - log(self._random.expovariate() or 2.0**-54)

    def _later(self, path_idx: int, depth: int) -> list[_SearchRegion]:
        """Return the region, if any, that diverges from a sampled path at ``depth`` or later."""
        costs = self._paths[path_idx].costs
        prefix_cost = costs.item(depth)
        total_cost = costs.item(-1)
        if prefix_cost == total_cost:
            return []
        if costs.item(depth + 1) == prefix_cost:
            depth = int(costs.searchsorted(prefix_cost, "right")) - 1
        return [
            _SearchRegion(
                path_idx, depth, -1, log(-expm1(prefix_cost - total_cost)) - prefix_cost
            )
        ]

    def _split(self, region: _SearchRegion, key: float) -> None:
        """Split a region on its next edge, conditioning the maximum subregion key to be ``key``."""
        path_idx, depth = region[:2]
        edges, costs = self._paths[path_idx]
        subregions = self._later(path_idx, depth + 1) + [
            _SearchRegion(
                path_idx,
                depth,
                edge,
                -costs.item(depth) - self._lattice.cost.item(edge),
            )
            for edge in self._lattice.siblings(edges.item(depth))
        ]
        raw_keys = [self._gumbel(subregion.log_mass) for subregion in subregions]
        exp_neg_max = exp(-max(raw_keys))
        for subregion, raw_key in zip(subregions, raw_keys):
            heappush(
                self._queue, (log(exp(-raw_key) - exp_neg_max + exp(-key)), subregion)
            )

    def _dive(self, region: _SearchRegion, key: float, draw: SampledPaths) -> None:
        """Sample an unexplored region's max-key path, which amounts to an ordinary draw from it."""
        lattice, branch = self._lattice, [region.edge]
        prefix = self._paths[region.path].edges[: region.depth]
        while lattice.target.item(branch[-1]) >= 0:
            branch.append(lattice.next_edge(branch[-1], self._random.random()))
        unit = self._first_unit + np.count_nonzero(lattice.target.take(prefix) < 0) + 1
        self._accept([prefix, branch], unit, draw, key, region.depth + 1)

    def _accept(
        self, prefix_parts: list, unit: int, draw: SampledPaths, key: float, depth: int
    ) -> None:
        """Complete a path from ``unit`` and enqueue the others sharing its first ``depth`` edges."""
        edges = np.concatenate(
            [*prefix_parts, draw.edges[draw.firsts[unit] : draw.firsts[self._end_unit]]]
        )
        costs = np.zeros(len(edges) + 1)
        self._lattice.cost.take(edges).cumsum(out=costs[1:])
        self._paths.append(_Path(edges, costs))
        for region in self._later(len(self._paths) - 1, depth):
            heappush(
                self._queue,
                (log(exp(-self._gumbel(region.log_mass)) + exp(-key)), region),
            )
