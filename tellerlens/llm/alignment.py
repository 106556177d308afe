"""Smith-Waterman local alignment of two sequences of word ids."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def find_best_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's score and its exclusive end index in `passage`.

    The scoring matrix is filled row by row. Gap penalties propagate left to right within a row,
    which is vectorized as a running maximum after subtracting each column's cumulative penalty.
    """
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best_score, end = 0, 0
    for word_id in query:
        diagonal = row[:-1] + np.where(passage == word_id, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        column = int(row.argmax())
        if row[column] > best_score:
            best_score, end = int(row[column]), column
    return best_score, end


def find_alignment_start(query: np.ndarray, passage: np.ndarray, end: int) -> int:
    """Find the start index of the best alignment in `passage[:end]` by aligning in reverse."""
    return end - find_best_alignment(query[::-1], passage[:end][::-1])[1]
