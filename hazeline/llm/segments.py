"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """An inclusive range of positions, with the cumulative scores before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        """The sum of the scores in the segment."""
        return self.after - self.before


def find_maximal_segments(
    gains: Iterable[tuple[int, float]], penalty: float
) -> list[Segment]:
    """Find all maximal scoring segments, in order, in linear time (Ruzzo and Tompa, ISMB 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. ``gains``
    holds the positive scores as ``(position, score)`` pairs sorted by position. Every other
    position scores ``-penalty``.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest earlier one starting at a lower cumulative score.
    predecessors: list[int] = []
    total, next_position = 0.0, 0
    for position, gain in gains:
        total -= penalty * (position - next_position)
        current = Segment(position, position, total, total + gain)
        total, next_position = current.after, position + 1
        index = len(segments) - 1
        while index >= 0:
            candidate = segments[index]
            predecessor = predecessors[index]
            if candidate.before < current.before:
                if candidate.after >= current.after:
                    break
                current = Segment(
                    candidate.first, position, candidate.before, current.after
                )
                del segments[index:], predecessors[index:]
            index = predecessor
        segments.append(current)
        predecessors.append(index)
    return segments


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null distribution of segment scores (Karlin and Altschul, PNAS 1990).

    A random sequence of ``n`` tokens is expected to contain ``k * n * exp(-decay * s)`` segments
    scoring at least ``s``, so the maximum score follows a Gumbel distribution.
    """

    k: float
    decay: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, num_tokens: int, threshold: float
    ) -> ExtremeValueDistribution:
        """Fit to the segment scores of at least ``threshold`` in ``num_tokens`` background tokens.

        The decay rate is shrunk toward 1, the rate for exact log-odds, with a prior weight of
        20 segments.
        """
        decay = (len(scores) + 20) / (float(np.sum(scores - threshold)) + 20)
        return cls(
            (len(scores) + 1) / (num_tokens + 1) * math.exp(decay * threshold), decay
        )

    def surprise(self, score: float, num_tokens: int) -> float:
        """Return the negative log E-value (expected count of chance segments scoring this high)."""
        return self.decay * score - math.log(self.k * max(num_tokens, 1))

    def p_value(self, score: float, num_tokens: int) -> float:
        """Return the probability of a score at least this high in background text of this length."""
        return -math.expm1(-math.exp(-self.surprise(score, num_tokens)))
