"""Regression forest for one task, grown with NumPy.

Defaults follow the usual random-forest regressor: 100 bootstrapped trees,
every feature considered at each split, squared-error splits at midpoints
between adjacent values, leaves of at least one sample, depth bounded only
by ``max_depth``.  The random generator is seeded from the task key, so a
task always gives the same forest.

All trees of a task grow together, level by level: the rows of every tree
are kept sorted by (node, feature value) per feature, so each level costs a
few vectorized passes over ``n_trees x n_rows`` entries instead of one
Python call per node.
"""

from __future__ import annotations

import io
import zlib

import numpy as np

DEFAULT_TREES = 100
DEFAULT_MAX_DEPTH = 200


def seed_of(*parts: object) -> int:
    return zlib.crc32("\x1f".join("" if p is None else str(p) for p in parts).encode("utf-8"))


class Forest:
    """Fitted trees as flat arrays; node ``i`` of the forest is a leaf when ``feature[i] < 0``."""

    def __init__(self, feature, threshold, left, right, value, roots):
        self.feature = feature
        self.threshold = threshold
        self.left = left
        self.right = right
        self.value = value
        self.roots = roots

    def predict(self, X: np.ndarray) -> np.ndarray:
        X = np.asarray(X, dtype="float64")
        m = X.shape[0]
        if m == 0:
            return np.zeros(0)
        node = np.repeat(self.roots[:, None], m, axis=1)
        rows = np.broadcast_to(np.arange(m), node.shape)
        while True:
            f = self.feature[node]
            inner = f >= 0
            if not inner.any():
                break
            go_left = X[rows[inner], f[inner]] <= self.threshold[node[inner]]
            node[inner] = np.where(go_left, self.left[node[inner]], self.right[node[inner]])
        return self.value[node].mean(axis=0)

    def parts(self) -> dict[str, np.ndarray]:
        """The forest as plain arrays, one element for each node, and the positions of the roots.

        A leaf has a value only and an inner node has everything else; what a node lacks
        is -1 among whole numbers and NaN among others.
        """
        inner = self.feature >= 0
        nodes = {name: getattr(self, name).astype("int32") for name in ("feature", "left", "right", "roots")}
        return nodes | {"threshold": np.where(inner, self.threshold, np.nan), "value": np.where(inner, np.nan, self.value)}

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        # Node indices fit 32 bits and feature numbers 16 bits; thresholds and
        # leaf values stay 64-bit so stored forests predict exactly as fitted.
        np.savez_compressed(
            buf,
            feature=self.feature.astype(np.int16),
            threshold=self.threshold,
            left=self.left.astype(np.int32),
            right=self.right.astype(np.int32),
            value=self.value,
            roots=self.roots.astype(np.int32),
        )
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        z = np.load(io.BytesIO(data))
        idx = np.int64
        return cls(z["feature"].astype(idx), z["threshold"], z["left"].astype(idx), z["right"].astype(idx), z["value"], z["roots"].astype(idx))


def _small(numbers: np.ndarray, most: int) -> np.ndarray:
    """The numbers, none above ``most``, in 8 or 16 bits if they fit."""
    for kind in (np.uint8, np.uint16):
        if most <= np.iinfo(kind).max:
            return numbers.astype(kind)
    return numbers


def _at(numbers: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The numbers at valid places; clipping spares the copy that NumPy makes to check them."""
    return numbers.take(places, mode="clip")


def _run_starts(changes: np.ndarray) -> np.ndarray:
    """Where runs of equal elements start, given for each element but the first whether it differs from the one before."""
    return np.flatnonzero(np.concatenate(([True], changes)))


def fit_forest(
    X: np.ndarray,
    y: np.ndarray,
    n_trees: int = DEFAULT_TREES,
    max_depth: int = DEFAULT_MAX_DEPTH,
    min_samples_leaf: int = 1,
    seed: int = 0,
    counts: np.ndarray | None = None,
) -> Forest:
    """Grow the forest; ``counts`` gives how many identical copies each row of ``X`` stands for.

    With counts, each bootstrap draws ``sum(counts)`` samples in proportion
    to them, which is the same bootstrap as over the expanded rows.
    """
    X = np.asarray(X, dtype="float64")
    y = np.asarray(y, dtype="float64")
    n, n_feat = X.shape
    rng = np.random.default_rng(seed)
    # Bootstrap as integer weights per (tree, row); rows drawn zero times drop out.
    if counts is None:
        draws = rng.integers(0, n, size=(n_trees, n))
        w = np.zeros((n_trees, n))
        np.add.at(w, (np.repeat(np.arange(n_trees), n), draws.ravel()), 1.0)
    else:
        counts = np.asarray(counts, dtype="float64")
        total = int(counts.sum())
        w = rng.multinomial(total, counts / counts.sum(), size=n_trees).astype("float64")
    tree_of, row_of = np.nonzero(w)
    wts = w[tree_of, row_of]
    ys = y[row_of]
    m = len(row_of)

    node = tree_of.astype(np.int64)  # node of each entry

    # Per feature, entries sorted by (node, value).  Every tree lists the rows in the
    # order of their values, so the rows are sorted once and not for each tree.
    # Features constant over the task can never split, but one order must be there.
    split_features = [f for f in range(n_feat) if n and np.ptp(X[:, f]) > 0]
    kept_orders = split_features or [0]
    # Weight and weighted label of an entry as one number, so that both are added up in one pass.
    pair = wts + 1j * (ys * wts)
    entry_of = np.full((n_trees, n), -1, dtype=np.int64)
    entry_of[tree_of, row_of] = np.arange(m)
    values, ranks, orders = {}, {}, {}
    for f in kept_orders:
        values[f], rank = np.unique(X[:, f], return_inverse=True)
        ranks[f] = _small(rank, len(values[f]))[row_of]
        listed = entry_of[:, np.argsort(X[:, f], kind="stable")].ravel()
        orders[f] = listed[listed >= 0]
    any_order = kept_orders[0]
    cells, first_cell = X.ravel(), row_of * n_feat

    # Nodes are numbered level by level, the roots first.  A level adds the features, thresholds
    # and left children of its nodes; a right child follows the left one.
    levels = []
    first, n_here = 0, n_trees
    sizes = np.bincount(node, minlength=n_here)
    depth = 0
    while depth < max_depth and len(orders[any_order]) > 1:
        # Every order lists the same entries grouped by node in ascending
        # node order, so the node segments are shared by all features.
        seg = np.repeat(np.arange(n_here), sizes)
        starts = np.cumsum(sizes) - sizes
        same_node_next = seg[1:] == seg[:-1]
        total = np.add.reduceat(_at(pair, orders[any_order]), starts)
        tot_w, tot_y = total.real, total.imag
        base = tot_y * tot_y / tot_w
        most_gain = np.full(n_here, -np.inf)
        best_feat = np.full(n_here, -1, dtype=np.int64)
        tried = {}
        for f in split_features:
            o = orders[f]
            rank = _at(ranks[f], o)
            # Only places where the value changes within a node can split it.
            changes = rank[1:] != rank[:-1]
            changes &= same_node_next
            at = changes.nonzero()[0]
            if len(at) == 0:
                continue
            pairs = _at(pair, o)
            sums = np.cumsum(pairs)
            s = _at(seg, at)
            below = _at(sums, at)
            below -= _at(_at(sums, starts) - _at(pairs, starts), s)
            above = _at(total, s)
            above -= below
            lw, ly, rw, ry = below.real, below.imag, above.real, above.imag
            gain = ly * ly / lw + ry * ry / rw
            if min_samples_leaf > 1:
                gain[(lw < min_samples_leaf) | (rw < min_samples_leaf)] = -np.inf
            runs = _run_starts(s[1:] != s[:-1])
            most = np.maximum.reduceat(gain, runs)
            segs = _at(s, runs)
            better = (most > -np.inf) & (most > _at(most_gain, segs) + 1e-12 * np.abs(most))
            most_gain[segs[better]] = most[better]
            best_feat[segs[better]] = f
            tried[f] = rank, at, gain, runs, most, segs
        # The place of a split is looked up for the feature that won its node only.
        threshold = np.zeros(n_here)
        for f, (rank, at, gain, runs, most, segs) in tried.items():
            won = (_at(best_feat, segs) == f).nonzero()[0]
            if len(won) == 0:
                continue
            begins = _at(runs, won)
            lengths = _at(np.concatenate((runs[1:], [len(at)])), won) - begins
            ends = np.cumsum(lengths)
            run = np.repeat(np.arange(len(won)), lengths)
            places = np.arange(ends[-1]) + _at(begins - ends + lengths, run)
            hit = (_at(gain, places) == _at(_at(most, won), run)).nonzero()[0]
            # Places are ordered by run, so the first hit of each run starts a new one.
            hit_run = _at(run, hit)
            hit = _at(hit, _run_starts(hit_run[1:] != hit_run[:-1]))
            p = _at(at, _at(places, hit))
            low, high = _at(values[f], _at(rank, p)), _at(values[f], _at(rank, p + 1))
            # The midpoint of neighbouring doubles can round up to the larger one.
            middle = (low + high) / 2.0
            threshold[_at(segs, won)] = np.where(middle < high, middle, low)
        # Gains above are sum^2/count of both sides; subtracting the node's own
        # term gives the reduction of squared error.
        best_gain = most_gain - base
        # Split nodes whose best gain is positive; pure or unsplittable nodes become leaves.
        splits = np.isfinite(best_gain) & (best_gain > 1e-12 * np.abs(base))
        k = int(splits.sum())
        if k == 0:
            break
        first_child = first + n_here
        left = np.full(n_here, -1, dtype=np.int64)
        left[splits] = first_child + 2 * np.arange(k)
        feature = np.where(splits, best_feat, -1)
        threshold[~splits] = 0.0
        levels.append((feature, threshold, left))

        # The orders list only entries whose node may still split.
        stays = _at(splits, seg).nonzero()[0]
        idx, seg = _at(orders[any_order], stays), _at(seg, stays)
        right_side = _at(cells, _at(first_cell, idx) + _at(feature, seg)) > _at(threshold, seg)
        child = _at(left, seg) + right_side
        node[idx] = child
        first, n_here = first_child, 2 * k
        # Children are numbered in parent order, left before right, and every order lists
        # the same entries of a node.  So the places of left and right children are the same
        # in all orders, and each side fills its places in the order that it had.
        side = np.full(m, 2, dtype=np.uint8)
        side[idx] = right_side
        sizes = np.bincount(child - first, minlength=n_here)
        is_right = np.repeat(np.arange(n_here) % 2 == 1, sizes)
        left_places, right_places = (~is_right).nonzero()[0], is_right.nonzero()[0]
        for f in kept_orders:
            o = orders[f]
            sides = _at(side, o)
            orders[f] = moved = np.empty(len(idx), dtype=np.int64)
            moved[left_places] = _at(o, (sides == 0).nonzero()[0])
            moved[right_places] = _at(o, (sides == 1).nonzero()[0])
        depth += 1

    # The nodes of the last level are leaves.
    levels.append((np.full(n_here, -1, dtype=np.int64), np.zeros(n_here), np.full(n_here, -1, dtype=np.int64)))
    n_nodes = first + n_here
    feature_a, threshold_a, left_a = (np.concatenate(parts) for parts in zip(*levels))
    right_a = np.where(left_a >= 0, left_a + 1, -1)
    sums = np.bincount(node, weights=ys * wts, minlength=n_nodes)
    cnts = np.bincount(node, weights=wts, minlength=n_nodes)
    # Inner nodes keep the mean of their subtree so a cut-off traversal stays sensible.
    value = np.zeros(n_nodes)
    leaf = cnts > 0
    value[leaf] = sums[leaf] / cnts[leaf]
    return Forest(feature_a, threshold_a, left_a, right_a, value, np.arange(n_trees, dtype=np.int64))
