"""Gradient-boosted regression trees (Friedman, 2001) for a single series, with exact greedy split finding.

MLlib distributes one model across a cluster and runs several jobs per tree. This workload has many small
models that each fit in one task, so it is parallelized across series instead.
"""

from dataclasses import dataclass

import numpy as np

# Hyperparameters for each series' ensemble.
TREES = 100
LEARNING_RATE = 0.05
MAX_DEPTH = 5
MIN_ROWS_TO_SPLIT = 10

# Split gains below this fraction of the residual sum of squares are treated as rounding noise.
_MIN_RELATIVE_GAIN = 1e-12

_MAX_LEAVES = 2**MAX_DEPTH


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as arrays, one row per tree. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    A sample goes right if feature ``split_inputs[n]`` exceeds ``thresholds[n]``, which is infinite for unsplit
    nodes. A prediction is the sum of one leaf value per tree.
    """

    split_inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        rows, trees = np.ogrid[: len(inputs), : len(self.leaves)]
        nodes = np.ones((len(inputs), len(self.leaves)), np.intp)
        for _ in range(MAX_DEPTH):
            nodes = 2 * nodes + (
                inputs[rows, self.split_inputs[trees, nodes]]
                > self.thresholds[trees, nodes]
            )
        return self.leaves[trees, nodes - _MAX_LEAVES].sum(axis=1)


def fit_trees(
    inputs: np.ndarray, target: np.ndarray
) -> tuple[TreeEnsemble, np.ndarray]:
    """Fit a deterministic ensemble with squared loss, and return it with its feature importances (normalized gain)."""
    builder = _TreeBuilder(inputs)
    ensemble = TreeEnsemble(
        np.zeros((TREES, _MAX_LEAVES), np.intp),
        np.full((TREES, _MAX_LEAVES), np.inf),
        np.zeros((TREES, _MAX_LEAVES)),
    )
    residuals = target - target.mean()
    feature_gains = np.zeros(inputs.shape[1])
    for split_inputs, thresholds, leaves in zip(
        ensemble.split_inputs, ensemble.thresholds, ensemble.leaves
    ):
        leaf_indices, tree_gains = builder.grow(residuals, split_inputs, thresholds)
        leaves[:] = (
            LEARNING_RATE * _compute_node_stats(leaf_indices, residuals, _MAX_LEAVES)[1]
        )
        residuals = residuals - leaves[leaf_indices]
        feature_gains += tree_gains
    ensemble.leaves[0] += target.mean()
    return ensemble, (
        feature_gains / feature_gains.sum() if feature_gains.any() else feature_gains
    )


def fit_predict_trees(
    inputs: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the first ``len(target)`` rows, and return predictions for all rows and the feature importances."""
    ensemble, importances = fit_trees(inputs[: len(target)], target)
    return ensemble.predict(inputs), importances


class _TreeBuilder:
    """Grows successive trees level-wise on the same rows, splitting all nodes at a given depth in one step.

    For each feature, a row's node, value rank and row index are packed into one integer sort key. Sorting the keys
    orders rows by node and then by value, so one cumulative sum gives the gain of every candidate split. The large
    buffers are reused, since allocating them takes longer than filling them.
    """

    def __init__(self, inputs: np.ndarray):
        self._columns = np.ascontiguousarray(inputs.T)
        self._rows = np.arange(len(inputs))
        self._row_bits = len(inputs).bit_length()
        ranks = np.array(
            [np.unique(column, return_inverse=True)[1] for column in self._columns]
        )
        key_dtype = np.int32 if 2 * self._row_bits + MAX_DEPTH < 32 else np.int64
        self._keys_at_root = (ranks << self._row_bits | self._rows).astype(key_dtype)
        self._keys, self._order, self._gain = (
            np.empty(ranks.shape, dtype) for dtype in (key_dtype, np.intp, float)
        )

    def grow(
        self, residuals: np.ndarray, split_inputs: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write one tree's splits in place, and return each row's leaf index and the total gain per feature."""
        min_gain = _MIN_RELATIVE_GAIN * (residuals @ residuals)
        nodes = np.zeros_like(self._rows)
        feature_gains = np.zeros(len(self._columns))
        for depth in range(MAX_DEPTH):
            sizes, means = _compute_node_stats(nodes, residuals, 2**depth)
            starts = sizes.cumsum() - sizes
            order, gain = self._price_splits(
                nodes, residuals - means[nodes], starts, sizes
            )
            best_gains = gain.max(axis=0)
            if best_gains.max() <= min_gain:
                return nodes << (MAX_DEPTH - depth), feature_gains
            for node, (start, size) in enumerate(
                zip(starts.tolist(), sizes.tolist()), 2**depth
            ):
                if (
                    size
                    and best_gains[
                        split_pos := start + best_gains[start : start + size].argmax()
                    ]
                    > min_gain
                ):
                    feature = split_inputs[node] = gain[:, split_pos].argmax()
                    lower, upper = (
                        self._columns[feature]
                        .take(order[feature, split_pos : split_pos + 2])
                        .tolist()
                    )
                    thresholds[node] = (
                        midpoint if (midpoint := (lower + upper) / 2) < upper else lower
                    )
                    feature_gains[feature] += best_gains[split_pos]
            node_ids = 2**depth + nodes
            nodes = 2 * nodes + (
                self._columns[split_inputs[node_ids], self._rows] > thresholds[node_ids]
            )
        return nodes, feature_gains

    def _price_splits(
        self,
        nodes: np.ndarray,
        centered_residuals: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, per feature, the sorted row indices and the gain from splitting after each row.

        The gain is left_sum^2 * rows / (left rows * right rows), where left_sum is the sum of ``centered_residuals``
        (residuals minus the node mean) in the left child. Both arrays are overwritten by the next call.
        """
        keys = self._keys
        order = self._order
        gain = self._gain
        np.bitwise_or(
            self._keys_at_root,
            (nodes << 2 * self._row_bits).astype(keys.dtype),
            out=keys,
        )
        keys.sort(axis=1)
        np.bitwise_and(keys, 2**self._row_bits - 1, out=order)

        size = sizes.repeat(sizes)
        n_left = self._rows + 1 - starts.repeat(sizes)
        centered_residuals.take(order, out=gain, mode="wrap")
        np.add.accumulate(gain, axis=1, out=gain)
        gain *= gain
        gain *= (
            size
            * ((n_left < size) & (size >= MIN_ROWS_TO_SPLIT))
            / np.maximum(n_left * (size - n_left), 1)
        )

        node_rank_keys = np.right_shift(keys, self._row_bits, out=keys).ravel()
        np.putmask(gain.ravel()[:-1], node_rank_keys[:-1] == node_rank_keys[1:], 0)
        return order, gain


def _compute_node_stats(
    nodes: np.ndarray, residuals: np.ndarray, node_count: int
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.bincount(nodes, minlength=node_count)
    return sizes, np.bincount(nodes, residuals, node_count) / np.maximum(sizes, 1)
