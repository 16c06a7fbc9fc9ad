"""Task-level decision tree training: bin rows, build label histograms and find the best splits.

Nodes are numbered in level order: the root is 0, and the children of ``i`` are ``2i + 1`` and ``2i + 2``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from clickloom.models.tuning import FeatureRows

# Leaves have feature -1. For a node grown as part of a subtree, ``branch`` is the id of that subtree's root.
NODES_SCHEMA = "id INT, feature INT, threshold DOUBLE, left INT, right INT, prediction DOUBLE, branch INT"
# A split on a binned column, with the row counts of the node and its left child. Leaves have column -1.
SPLIT_DTYPE = np.dtype(
    [
        *((name, np.int64) for name in ("id", "column", "bin", "rows", "left_rows")),
        ("prediction", float),
    ]
)

# Sparse histogram of one column: the sorted non-empty cells (``node * num_bins + bin``) and their label statistics.
type Histogram = tuple[np.ndarray, np.ndarray]


def compute_quantile_thresholds(
    values: np.ndarray, counts: np.ndarray, num_rows: float, num_bins: int
) -> np.ndarray:
    """Return midpoints that split the values into roughly equal-frequency bins.

    Any of the ``num_rows`` rows not covered by ``counts`` are treated as zeros.
    """
    if num_rows - counts.sum() > 1e-9:
        values = np.append(values, 0.0)
        counts = np.append(counts, num_rows - counts.sum())
    order = np.argsort(values)
    midpoints = (values[order[:-1]] + values[order[1:]]) / 2
    cumulative_counts = counts[order].cumsum().tolist()
    if len(midpoints) < num_bins:
        return midpoints
    selected, target = [], num_rows / num_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            selected.append(i)
            target += num_rows / num_bins
    return midpoints[selected]


@dataclass(frozen=True)
class Splitter:
    """Binning and split finding for one tree.

    Label statistics are class counts or, if ``classes`` is None, the count, sum and sum of squares.

    Column 0 of a binned row is the indicator position plus 1, or 0 if the indicator value does not exceed its
    threshold. The other columns are the dense features. ``thresholds`` has an entry for every bin of every column.
    """

    impurity: str
    classes: int | None
    depth: int
    thresholds: Sequence[np.ndarray]

    @property
    def row_type(self) -> np.dtype:
        bin_dtype = np.min_scalar_type(max(map(len, self.thresholds[1:]), default=1))
        return np.dtype(
            [
                ("label", float),
                ("indicator", np.int32),
                ("dense", bin_dtype, (len(self.thresholds) - 1,)),
            ]
        )

    def binned(self, features: FeatureRows, labels: np.ndarray) -> np.ndarray:
        if not (np.isfinite(features.dense).all() and np.isfinite(labels).all()):
            raise ValueError("features and labels must be finite")
        if self.classes and not np.isin(labels, np.arange(self.classes)).all():
            raise ValueError(
                f"labels must be whole numbers from 0 to {self.classes - 1}"
            )
        rows = np.zeros(len(labels), self.row_type)
        rows["label"] = labels
        if features.indicators:
            rows["indicator"] = (features.positions + 1) * (
                features.values > self.thresholds[0][features.positions + 1]
            )
        for i, thresholds in enumerate(self.thresholds[1:]):
            rows["dense"][:, i] = np.searchsorted(thresholds, features.dense[:, i])
        return rows

    def histograms(
        self, rows: np.ndarray, node_idx: np.ndarray, num_nodes: int
    ) -> Iterator[Histogram]:
        """Yield one histogram per column. ``node_idx`` holds each row's node index in ``range(num_nodes)``."""
        labels = rows["label"].astype(np.intp if self.classes else float)
        if self.classes:
            group_idx = node_idx * self.classes + labels
            totals = np.bincount(group_idx, minlength=num_nodes * self.classes).reshape(
                num_nodes, self.classes
            )
        for thresholds, bin_idx in zip(
            self.thresholds, [rows["indicator"], *np.ascontiguousarray(rows["dense"].T)]
        ):
            if self.classes and num_nodes * len(thresholds) <= len(rows):
                yield _build_class_histogram(
                    bin_idx, len(thresholds), group_idx, totals
                )
                continue
            cells, cell_idx = _factorize_cells(
                node_idx * len(thresholds) + bin_idx, num_nodes * len(thresholds)
            )
            if self.classes:
                counts = np.bincount(
                    cell_idx * self.classes + labels,
                    minlength=len(cells) * self.classes,
                )
                yield cells, counts.reshape(-1, self.classes).astype(float)
            else:
                yield cells, np.stack(
                    [
                        np.bincount(cell_idx, weights)
                        for weights in (None, labels, labels * labels)
                    ],
                    1,
                )

    def best_splits(
        self, node_ids: np.ndarray, histograms: Iterable[Histogram]
    ) -> np.ndarray:
        """Return each node's split with the highest positive gain, if any. Ties go to the first column and bin."""
        splits = np.zeros(len(node_ids), SPLIT_DTYPE)
        best_gains = np.zeros(len(node_ids))
        splits["id"], splits["column"] = node_ids, -1
        for column, (cells, stats) in enumerate(histograms):
            node_idx, bin_idx = np.divmod(cells, len(self.thresholds[column]))
            if column == 0:
                totals = np.add.reduceat(
                    stats, np.searchsorted(node_idx, np.arange(len(node_ids)))
                )
                sizes = self._sizes(totals)
                impurities = self._impurities(totals)
                offsets = totals.cumsum(0) - totals
                splits["rows"], splits["prediction"] = sizes, (
                    totals.argmax(1) if self.classes else totals[:, 1] / sizes
                )
                can_split = (np.abs(impurities) >= np.finfo(float).eps) & (
                    node_ids < 2**self.depth - 1
                )
            left_stats = (
                stats.cumsum(0) - offsets[node_idx]
                if column
                else totals[node_idx] - stats
            )
            left_sizes = self._sizes(left_stats)
            is_valid = (
                (left_sizes > 0)
                & (left_sizes < sizes[node_idx])
                & np.isfinite(self.thresholds[column][bin_idx])
            )
            valid = np.flatnonzero(is_valid & can_split[node_idx])
            if not len(valid):
                continue
            node_idx = node_idx[valid]
            bin_idx = bin_idx[valid]
            left_stats = left_stats[valid]
            left_sizes = left_sizes[valid]
            gain = impurities[node_idx] - left_sizes / sizes[
                node_idx
            ] * self._impurities(left_stats)
            gain -= (
                (sizes[node_idx] - left_sizes)
                / sizes[node_idx]
                * self._impurities(totals[node_idx] - left_stats)
            )
            improved = np.flatnonzero(gain > best_gains[node_idx])
            np.maximum.at(best_gains, node_idx[improved], gain[improved])
            best = improved[gain[improved] == best_gains[node_idx[improved]]]
            best = best[np.diff(node_idx[best], prepend=-1) > 0]
            for name, value in (
                ("column", column),
                ("bin", bin_idx[best]),
                ("left_rows", left_sizes[best]),
            ):
                splits[name][node_idx[best]] = value
        return splits

    def branch(self, root_id: int, rows: np.ndarray) -> np.ndarray:
        """Grow the subtree at ``root_id`` and return its splits. ``rows`` must hold every row that reaches it."""
        levels = []
        node_ids = np.array([root_id])
        node_idx = np.zeros(len(rows), np.intp)
        while len(rows):
            splits = self.best_splits(
                node_ids, self.histograms(rows, node_idx, len(node_ids))
            )
            levels.append(splits)
            is_internal = splits["column"] >= 0
            rows = rows.compress(is_internal[node_idx])
            node_idx = node_idx[is_internal[node_idx]]
            node_ids = (2 * node_ids[is_internal, None] + [1, 2]).ravel()
            node_idx = 2 * (is_internal.cumsum() - 1)[node_idx] + _goes_right(
                rows, np.arange(len(rows)), splits, node_idx
            )
        return np.concatenate(levels)

    def nodes(self, splits: np.ndarray, subtree_id: int | None = None) -> pa.Table:
        """Convert binned splits to a node table of feature indices and threshold values."""
        node_ids = splits["id"]
        column = splits["column"]
        bin_idx = splits["bin"]
        offsets = np.cumsum([0, *map(len, self.thresholds[:-1])])
        features = np.where(
            column == 0, bin_idx - 1, len(self.thresholds[0]) + column - 2
        )
        feature, left, right = (
            np.int32(np.where(column < 0, -1, x))
            for x in (features, 2 * node_ids + 1, 2 * node_ids + 2)
        )
        return pa.table(
            {
                "id": np.int32(node_ids),
                "feature": feature,
                "threshold": np.where(
                    column < 0,
                    0,
                    np.concatenate(self.thresholds)[offsets[column] + bin_idx],
                ),
                "left": left,
                "right": right,
                "prediction": splits["prediction"].copy(),
                "branch": pa.repeat(pa.scalar(subtree_id, pa.int32()), len(node_ids)),
            }
        )

    def _sizes(self, stats: np.ndarray) -> np.ndarray:
        return np.einsum("ij->i", stats) if self.classes else stats[:, 0]

    def _impurities(self, stats: np.ndarray) -> np.ndarray:
        sizes = self._sizes(stats)
        if not self.classes:
            return (stats[:, 2] - stats[:, 1] * stats[:, 1] / sizes) / sizes
        impurities = np.full(len(stats), float(self.impurity == "gini"))
        for counts in stats.T:
            probs = counts / sizes
            impurities -= probs * (
                probs
                if self.impurity == "gini"
                else np.log(probs + (counts == 0)) / np.log(2)
            )
        return impurities


def route_to_nodes(rows: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Return the id of the deepest node that each binned row reaches. ``splits`` must be sorted by id."""
    node_ids = np.zeros(len(rows), np.int64)
    rows_by_node = {0: np.arange(len(rows))}
    for node_id, column, split_bin in splits[splits["column"] >= 0][
        ["id", "column", "bin"]
    ].tolist():
        if len(row_idx := rows_by_node.pop(node_id, ())):
            is_right = (
                rows["dense"][:, column - 1][row_idx] > split_bin
                if column
                else rows["indicator"][row_idx] == split_bin
            )
            rows_by_node[2 * node_id + 1], rows_by_node[2 * node_id + 2] = (
                row_idx.compress(~is_right),
                row_idx.compress(is_right),
            )
    for node_id, row_idx in rows_by_node.items():
        node_ids[row_idx] = node_id
    return node_ids


def _goes_right(
    rows: np.ndarray, row_idx: np.ndarray, splits: np.ndarray, node_idx: np.ndarray
) -> np.ndarray:
    column = splits["column"][node_idx]
    split_bins = splits["bin"][node_idx]
    is_right = rows["indicator"][row_idx] == split_bins
    is_dense = column > 0
    is_right[is_dense] = (
        rows["dense"][row_idx[is_dense], column[is_dense] - 1] > split_bins[is_dense]
    )
    return is_right


def _build_class_histogram(
    bin_idx: np.ndarray, num_bins: int, group_idx: np.ndarray, totals: np.ndarray
) -> Histogram:
    """Build the class-count histogram of a column with few cells.

    ``group_idx`` is each row's flat index into ``totals``, the counts by node and class. Bin 0 is derived by
    subtracting the other bins from the totals, so a sparse column only needs its nonzero rows counted.
    """
    if 2 * np.count_nonzero(bin_idx) < len(bin_idx):
        nonzero = np.flatnonzero(bin_idx != 0)
        bin_idx = bin_idx[nonzero]
        group_idx = group_idx[nonzero]
    counts = np.bincount(
        bin_idx * np.intp(totals.size) + group_idx, minlength=num_bins * totals.size
    ).reshape(-1, *totals.shape)
    counts[0] = totals - counts[1:].sum(0)
    counts = counts.swapaxes(0, 1).reshape(-1, totals.shape[1])
    cells = np.flatnonzero(np.einsum("ij->i", counts))
    return cells, counts.take(cells, 0).astype(float)


def _factorize_cells(
    cells: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique cells and the inverse indices. A densely populated range avoids the sort."""
    if num_cells > 16 * len(cells):
        return np.unique(cells, return_inverse=True)
    seen = np.zeros(num_cells, bool)
    index_by_cell = np.empty(num_cells, np.intp)
    seen[cells] = True
    unique_cells = np.flatnonzero(seen)
    index_by_cell[unique_cells] = np.arange(len(unique_cells))
    return unique_cells, index_by_cell[cells]
