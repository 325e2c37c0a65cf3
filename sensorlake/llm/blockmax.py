"""Exact search over impact-scored inverted lists that skips blocks by their largest impacts."""

from __future__ import annotations

import numpy as np

from sensorlake.llm.rows import ranges


class BlockMaxIndex:
    """Inverted lists over numbered rows, with each term's largest impact in each block of rows.

    A row's score is the sum of weight x impact over the query's terms. A block is
    scored only if its bound, that sum over the block's largest impacts, can still
    reach the wanted score, so the results are those of scoring every row.
    """

    def __init__(self, rows, terms, impacts, n_rows: int, n_terms: int, width: int = 64):
        order = np.lexsort((rows, terms))
        self.rows, self.impacts = np.asarray(rows)[order], np.asarray(impacts, np.float64)[order]
        self.width, self.blocks = width, max(1, -(-n_rows // width))
        cells = np.asarray(terms)[order] * self.blocks + self.rows // width
        self.first = np.searchsorted(cells, np.arange(n_terms * self.blocks + 1))
        most = np.zeros(n_terms * self.blocks)
        np.maximum.at(most, cells, self.impacts)
        self.most = most.reshape(n_terms, self.blocks).astype(np.float32)

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No row of a block scores more than this."""
        return weights @ self.most[terms] * (1 + 1e-5)  # more than single precision can lose

    def scores(self, terms: np.ndarray, weights: np.ndarray, block: int) -> np.ndarray:
        cells = terms * self.blocks + block
        lengths = self.first[cells + 1] - self.first[cells]
        at = ranges(self.first[cells], lengths)
        return np.bincount(
            self.rows[at] - block * self.width, np.repeat(weights, lengths) * self.impacts[at], self.width
        )

    def above(self, terms: np.ndarray, weights: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All rows with a score of ``least`` or more."""
        found = []
        for block in np.flatnonzero(self.bounds(terms, weights) >= least):
            scores = self.scores(terms, weights, int(block))
            found += [(int(block) * self.width + int(i), float(scores[i])) for i in np.flatnonzero(scores >= least)]
        return found

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` rows with the highest scores over 0 and those scores; ties go to the smaller row."""
        bounds = self.bounds(terms, weights)
        rows, best = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < best[-1]:
                break
            scores = self.scores(terms, weights, int(block))
            hits = np.flatnonzero(scores > 0)
            rows, best = np.append(rows, hits + block * self.width), np.append(best, scores[hits])
            order = np.lexsort((rows, -best))[:k]
            rows, best = rows[order], best[order]
        return rows, best
