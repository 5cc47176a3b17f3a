"""Regression trees on binned features: the sums a split is chosen from, the choice, and a row's way down.

Gradients are whole multiples of 1 / ``UNIT``, so their sums are exact and a tree is the same however its rows
are dealt over tasks and in whatever order they are added. Splits are chosen from coarser multiples, of 1 / ``SPLIT_UNIT``:
a slope and a curvature then fit into one number, so that a row is added once for both.
"""

from __future__ import annotations

from collections.abc import Generator
from dataclasses import dataclass

import numpy as np

UNIT = 2.0 ** 16
SPLIT_UNIT = 2.0 ** 12
ADDED = 2 ** 14  # rows whose coarse curvatures add up to less than SHIFT, and whose slopes times SHIFT stay exact
SHIFT = 2.0 ** 26
LEAF = -1


@dataclass
class Tree:
    """A tree as a heap: the children of node i are 2 i + 1 and 2 i + 2. Rows up to the cut go left."""

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(depth, np.full(n, LEAF, np.int32), np.zeros(n, np.uint8), np.zeros(n), np.zeros(n))

    @property
    def toDebugString(self) -> str:
        return "\n".join(f"node {i}: feature {self.feature[i]} <= {self.threshold[i]}" for i in np.flatnonzero(self.feature != LEAF))

    def nodes(self, x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The node where each row of ``x`` ends; ``cuts`` are the tree's cuts or thresholds, as ``x`` holds bins or values."""
        rows, node = np.arange(x.shape[0]), np.zeros(x.shape[0], np.int64)
        for level in range(self.depth):
            if (self.feature[2 ** level - 1:2 ** (level + 1) - 1] == LEAF).all():
                break
            feature = self.feature[node]
            node = np.where(feature == LEAF, node, 2 * node + 1 + (x[rows, feature] > cuts[node]))
        return node


def prefix_margins(trees: list[Tree], rate: float, x: np.ndarray, start: np.ndarray):
    """The margins after each further tree. The order of the additions is fixed, so equal prefixes give equal margins."""
    margin = start
    for tree in trees:
        cuts = tree.cut if x.dtype == np.uint8 else tree.threshold
        margin = margin + rate * tree.value[tree.nodes(x, cuts)]
        yield margin


def last_margin(trees: list[Tree], rate: float, x: np.ndarray, start: np.ndarray) -> np.ndarray:
    for start in prefix_margins(trees, rate, x, start):
        pass
    return start


def gradients(y: np.ndarray, margin: np.ndarray, unit: float) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log loss, in whole units; the curvature is never 0."""
    p = 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))
    return np.rint((y - p) * unit), np.maximum(np.rint(p * (1 - p) * unit), 1.0)


def bin_sums(codes: np.ndarray, slot: np.ndarray, row: np.ndarray, slope: np.ndarray, curvature: np.ndarray, slots: int, bins: int,
             count: bool) -> np.ndarray:
    """Sums of slope and curvature, and if asked the number of rows, by feature, slot and bin.

    ``codes`` holds one row a feature; ``row`` says which of its columns each slope belongs to, at most once a slot."""
    out = np.zeros((2 + count, len(codes), slots * bins), np.int64 if codes.shape[1] * SPLIT_UNIT >= 2 ** 31 else np.int32)
    base, both = slot * bins, slope * SHIFT + curvature
    for first in range(0, len(row), ADDED):
        part = slice(first, first + ADDED)
        for f, code in enumerate(codes):
            key = code.take(row[part]) + base[part]
            total = np.bincount(key, both[part], slots * bins)
            slopes = np.floor(total / SHIFT)
            out[0, f] += slopes.astype(out.dtype)
            out[1, f] += (total - slopes * SHIFT).astype(out.dtype)
            if count:
                out[2, f] += np.bincount(key, minlength=slots * bins).astype(out.dtype)
    return out.reshape(len(out), len(codes), slots, bins)


def narrowed(sums: np.ndarray) -> np.ndarray:
    """The same whole numbers in half the space if they fit."""
    return sums.astype(np.int16) if max(sums.max(initial=0), -sums.min(initial=0)) < 2 ** 15 else sums


def best_splits(sums: np.ndarray, l2: float, min_rows: int) -> tuple[np.ndarray, ...]:
    """Per slot: whether a split helps, its feature and bin, and the sums of its left side and of all its rows.

    Works through a few features at a time, so that the numbers at hand stay in the processor's cache."""
    slots, total = np.arange(sums.shape[2]), sums[:, 0].sum(-1)
    best, feature, cut = (np.full(len(slots), x) for x in (-np.inf, 0, 0))
    step = max(1, 2 ** 15 // (len(slots) * sums.shape[3]))
    for first in range(0, sums.shape[1], step):
        left = sums[:, first:first + step].cumsum(-1)[..., :-1]
        right = total[:, None, :, None] - left
        # Every row has a curvature, so a side without any has no rows.
        short = np.minimum(left[-1], right[-1]) < (min_rows if len(sums) > 2 else 1)
        score = _gain(left, l2)
        score += _gain(right, l2)
        score[short] = -np.inf
        cuts = score.argmax(-1)
        scores = np.take_along_axis(score, cuts[..., None], -1)[..., 0]
        at = scores.argmax(0)
        better = scores[at, slots] > best
        best, feature, cut = (np.where(better, new, old) for new, old in (
            (scores[at, slots], best), (at + first, feature), (cuts[at, slots], cut)))
    left = np.where(np.arange(sums.shape[3]) <= cut[:, None], sums[:, feature, slots], 0).sum(-1)
    return best - _gain(total, l2) > 1e-6 * SPLIT_UNIT, feature, cut, left, total


def _gain(sums: np.ndarray, l2: float) -> np.ndarray:
    slope = sums[0].astype(float)
    return slope * slope / (sums[1] + l2 * SPLIT_UNIT)


def grow(depth: int, features: np.ndarray, l2: float, min_rows: int) -> Generator[tuple[Tree, np.ndarray], np.ndarray, None]:
    """Choose the splits of a tree level by level. Yields the tree so far with some of its nodes, and is sent the
    :func:`bin_sums` of the rows in them.

    Of two siblings only the lighter is summed; the other is what remains of their parent."""
    tree, nodes = Tree.empty(depth), np.zeros(1, np.int64)
    found = yield tree, nodes
    for level in range(depth):
        helps, feature, cut, left, total = best_splits(found, l2, min_rows)
        at, left, right = nodes[helps], left[:, helps], (total - left)[:, helps]
        tree.feature[at], tree.cut[at] = features[feature[helps]], cut[helps]
        if not len(at) or level == depth - 1:
            return
        lighter = 2 * at + 1 + (left[1] > right[1])
        part = yield tree, lighter
        found = np.concatenate([part, found[:, :, helps] - part], axis=2)
        nodes = np.concatenate([lighter, 4 * at + 3 - lighter])


def quantiles(values: np.ndarray, weights: np.ndarray, points: int) -> np.ndarray:
    """Evenly spaced quantiles of each column, the least value first; every one is a value of the column."""
    order = values.argsort(axis=0, kind="stable")
    below = weights[order].cumsum(axis=0)
    wanted = np.linspace(0, 1, points) * below[-1, 0] * (1 - 1e-12)
    return np.stack([values[order[np.searchsorted(below[:, j], wanted), j], j] for j in range(values.shape[1])], axis=1)


def bin_codes(x: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value: how many of its feature's edges lie below it."""
    return np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1).astype(np.uint8)
