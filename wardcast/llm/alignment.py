"""Smith-Waterman local alignment of two sequences of words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span in the passage; ``end`` is exclusive."""

    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``query`` to ``passage``, using O(len(passage)) memory.

    Each cell is encoded as ``score * score_scale + start``, so a single maximum selects both values.
    Horizontal gaps are resolved with a cumulative maximum, so the only loop is over the query's words.
    """
    score_scale = len(passage) + 1
    positions = np.arange(score_scale)
    gap_penalties = positions * -GAP * score_scale
    row, column_max = positions, positions.copy()
    for word in query:
        candidates = np.maximum(positions, row + GAP * score_scale)
        np.maximum(
            candidates[1:],
            row[:-1]
            + np.where(passage == word, MATCH * score_scale, MISMATCH * score_scale),
            out=candidates[1:],
        )
        row = np.maximum.accumulate(candidates + gap_penalties) - gap_penalties
        np.maximum(column_max, row, out=column_max)
    end = int(np.argmax(column_max // score_scale))
    return Alignment(*divmod(int(column_max[end]), score_scale), end)
