"""Gumbel top-k sampling of a text's segmentations, using A* search with perturbed scores.

Adding Gumbel noise to each segmentation's log-probability and taking the top k is equivalent to
sampling without replacement (Kool et al., 2019). Noise is generated top-down (Maddison et al.,
2014): a priority queue holds disjoint sets of segmentations, ordered by maximum perturbed score.
That maximum follows a Gumbel distribution located at the set's log-mass and truncated at its parent
set's score. The argmax is distributed as an ordinary sample from the set, so the search never
backtracks.
"""

import heapq
import math
from collections.abc import Sequence
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np

from salesnest.llm.pieces.lattice import WORD_END, Lattice

# A random path through a batch's words, and the offsets of this text's words within that path.
Walk = tuple[np.ndarray, np.ndarray]


class Sample(NamedTuple):
    path: np.ndarray
    log_probability: float
    log_inclusion: float


class PathDeviations(NamedTuple):
    """The segmentations that first deviate from ``path`` at a step in ``[low, high)``.

    ``spent[i]`` is the cumulative cost of the path's first i edges.
    """

    path: np.ndarray
    spent: np.ndarray
    low: int
    high: int


class SegmentationSearch:
    """Best-first search over the segmentations of one text.

    Each queue entry holds either a ``PathDeviations`` or a prefix representing all its completions.
    """

    def __init__(self, lattice: Lattice, seed: int):
        self._lattice = lattice
        self._random = Random(seed)
        self._agenda, self._order = [], count()
        self._push(np.empty(0, np.int32), 0.0, math.inf)

    def sample(self, walks: Sequence[Walk]) -> list[Sample]:
        """Sample one distinct segmentation per independent walk, stopping early if none remain."""
        samples = []
        for walk in walks:
            if not self._agenda:
                break
            neg_score, _, region = heapq.heappop(self._agenda)
            prefix = (
                self._split(region, -neg_score)
                if isinstance(region, PathDeviations)
                else region
            )
            path = self._complete(prefix, walk)
            prefix_costs = np.zeros(len(path) + 1)
            self._lattice.cost.take(path).cumsum(out=prefix_costs[1:])
            self._push_detours(
                PathDeviations(path, prefix_costs, len(prefix), len(path)), -neg_score
            )
            samples.append((path, 0.0 - prefix_costs[-1]))
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            Sample(path, log_p, _log_inclusion_probability(log_p - threshold))
            for path, log_p in samples
        ]

    def _push(
        self, region: PathDeviations | np.ndarray, log_mass: float, upper_bound: float
    ) -> None:
        neg_gumbel = math.log(self._random.expovariate(1) or math.ulp(0)) - log_mass
        neg_score = max(neg_gumbel, -upper_bound) + math.log1p(
            math.exp(-abs(neg_gumbel + upper_bound))
        )
        heapq.heappush(self._agenda, (neg_score, next(self._order), region))

    def _push_detours(self, deviations: PathDeviations, upper_bound: float) -> None:
        start_cost = deviations.spent[deviations.low]
        end_cost = deviations.spent[deviations.high]
        if end_cost > start_cost:
            self._push(
                deviations,
                math.log(-math.expm1(start_cost - end_cost)) - start_cost,
                upper_bound,
            )

    def _split(self, deviations: PathDeviations, score: float) -> np.ndarray:
        """Sample the prefix that attains ``score``, and enqueue the rest of the set."""
        lattice, (path, prefix_costs, low, high) = self._lattice, deviations
        neg_deviation_mass = self._random.random() * math.expm1(
            prefix_costs[low] - prefix_costs[high]
        )
        sampled_cost = min(
            prefix_costs[low] - math.log1p(neg_deviation_mass),
            math.nextafter(prefix_costs[high], 0),
        )
        step = prefix_costs.searchsorted(sampled_cost, "right") - 1
        self._push_detours(PathDeviations(path, prefix_costs, low, step), score)
        self._push_detours(PathDeviations(path, prefix_costs, step + 1, high), score)
        node = lattice.first.searchsorted(path[step], "right") - 1
        other_edges = [
            edge
            for edge in range(*lattice.first[node : node + 2])
            if edge != path[step]
        ]
        costs = lattice.cost[other_edges]
        sampled_edge = self._random.choices(
            other_edges, np.exp(costs.min() - costs).tolist()
        )[0]
        prefixes = {
            edge: np.concatenate([path[:step], [edge]], dtype=np.int32)
            for edge in other_edges
        }
        for edge, cost in zip(other_edges, costs):
            if edge != sampled_edge:
                self._push(prefixes[edge], -prefix_costs[step] - cost, score)
        return prefixes[sampled_edge]

    def _complete(self, prefix: np.ndarray, walk: Walk) -> np.ndarray:
        """Sample the rest of the prefix's last word, then reuse ``walk`` for all later words."""
        lattice, (edges, word_offsets), suffix = self._lattice, walk, []
        node = lattice.target[prefix[-1]] if len(prefix) else WORD_END
        while node != WORD_END:
            edge = lattice.first[node]
            residual = self._random.random()
            while (residual := residual - lattice.chance[edge]) >= 0:
                edge += 1
            suffix.append(edge)
            node = lattice.target[edge]
        head = np.concatenate([prefix, np.array(suffix, np.int32)])
        num_words = np.count_nonzero(lattice.target[head] == WORD_END)
        return np.concatenate([head, edges[word_offsets[num_words] : word_offsets[-1]]])


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that a Gumbel variable with location ``margin`` exceeds 0."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
