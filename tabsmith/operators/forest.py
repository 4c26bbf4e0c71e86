"""Class-balanced random forests grown on binned blocks, all trees in the same passes."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np

from tabsmith.operators import blocks as B
from tabsmith.operators.boosting import BINS, Tree, route

PASS_BYTES = 128 << 20  # histograms that one pass may add up
UNIT_BYTES = 8 << 20  # and those that are searched at a time


@dataclass
class ForestConfig:
    trees: int = 100
    max_features: int = 10
    min_samples_split: int = 10
    depth: int = 10
    seed: int = 1
    fold: int | None = None  # rows of this fold are left out


@dataclass
class ForestModel:
    cuts: list
    trees: list

    def proba(self, X: np.ndarray | None, bins: np.ndarray | None = None) -> np.ndarray:
        """Mean over the trees of the weighted class-1 share in the reached leaf."""
        if bins is None:
            bins = B.bin_matrix(X, self.cuts)
        total = np.zeros(len(bins))
        for tree in self.trees:
            arrays = tree.arrays()
            total += arrays[4][route(bins, arrays, len(arrays[0]))]
        return total / len(self.trees)

    def to_json(self) -> str:
        return json.dumps({"cuts": [c.tolist() for c in self.cuts], "trees": [t.to_dict() for t in self.trees]})

    @staticmethod
    def from_json(text: str) -> "ForestModel":
        o = json.loads(text)
        return ForestModel([np.asarray(c) for c in o["cuts"]], [Tree(**t).packed() for t in o["trees"]])


class _Growing:
    """A tree with the nodes that may still be split and, for each, the features to try next."""

    def __init__(self, cfg: ForestConfig, number: int, d: int, balance: np.ndarray):
        self.cfg, self.number, self.d, self.balance = cfg, number, d, balance
        self.tree = Tree()
        self.tree.add_node()
        self.depth, self.tried, self.open = {0: 0}, {0: 0}, [0]

    def features(self) -> np.ndarray:
        """For each open node the next max_features of its random order of features; a node whose
        features can't split it gets the ones that follow."""
        k = min(self.cfg.max_features, self.d)
        order = [np.random.default_rng([self.cfg.seed, self.number, n]).permutation(self.d) for n in self.open]
        return np.stack([np.resize(o[self.tried[n]:], self.d)[:k] for o, n in zip(order, self.open)])

    def grow(self, features: np.ndarray, splits: np.ndarray) -> None:
        """Split the open nodes, given what ``best_splits`` found for each."""
        tree, following = self.tree, []
        for s, (node, (g, h, n, gain, f, t, *sums)) in enumerate(zip(self.open, splits.tolist())):
            tree.value[node] = g / h if h else 0.5
            if n < self.cfg.min_samples_split or self.depth[node] >= self.cfg.depth or not 1e-12 < tree.value[node] < 1 - 1e-12:
                continue
            if gain <= 1e-12 * h:
                self.tried[node] += features.shape[1]
                following += [node] if self.tried[node] < self.d else []
                continue
            below = [tree.add_node(), tree.add_node()]
            tree.feat[node], tree.thr[node], tree.gain[node] = int(features[s, int(f)]), int(t), gain
            tree.left[node], tree.right[node] = below
            for child, (positive, weight, rows) in zip(below, (sums[:3], sums[3:])):
                self.depth[child], self.tried[child] = self.depth[node] + 1, 0
                tree.value[child] = positive / weight
                if rows >= self.cfg.min_samples_split and self.depth[child] < self.cfg.depth:
                    following.append(child)
        self.open = following

    def finish(self) -> None:
        self.tree, self.depth, self.tried = self.tree.packed(), {}, {}


def best_splits(G: np.ndarray, H: np.ndarray, C: np.ndarray) -> np.ndarray:
    """For each node its weighted positives, weight and rows, the Gini gain, feature and bin of its
    best split, and the sums on both sides, given those in each (node, feature, bin)."""
    left = [np.cumsum(a, axis=2)[:, :, :-1] for a in (G, H, C)]
    whole = [a.sum(axis=2, keepdims=True) for a in (G, H, C)]
    right = [w - a for w, a in zip(whole, left)]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0]**2 / left[1] + right[0]**2 / right[1] - whole[0]**2 / whole[1]
    gain = np.where((left[2] > 0) & (right[2] > 0), gain, -np.inf)
    node = np.arange(len(gain))
    f, t = np.divmod(gain.reshape(len(gain), -1).argmax(axis=1), gain.shape[2])
    return np.column_stack([*[w[:, 0, 0] for w in whole], gain[node, f, t], f, t, *[a[node, f, t] for a in (*left, *right)]])


def _search_pass(blocks, trees: list[_Growing], features: list[np.ndarray]) -> list[np.ndarray]:
    """The best splits of all open nodes. Each task searches some of the nodes, so histograms stay
    off the driver."""
    plan = [(t.cfg.seed, t.number, t.cfg.fold, t.balance, t.tree.arrays(), np.asarray(t.open)) for t in trees]
    units = []
    for i, f in enumerate(features):
        step = max(1, UNIT_BYTES // (f.shape[1] * BINS * 24))
        units += [(i, at, min(at + step, len(f))) for at in range(0, len(f), step)]

    def rows(blk, seed, number, fold, balance, arrays, open_):
        # How often a bootstrap sample of the rows holds each: close to a Poisson law.
        times = np.searchsorted(_POISSON, B.uniform(blk["key"], seed, number))
        slot_of = np.full(len(arrays[0]), -1)
        slot_of[open_] = np.arange(len(open_))
        slot = slot_of[route(blk["bins"], arrays, len(arrays[0]))]
        use = np.flatnonzero((slot >= 0) & (times > 0) & B.training_rows(blk, fold))
        y = blk["y"][use].astype(int)
        return use, slot[use], y, times[use] * balance[y]

    def sums(held):
        of, found = None, []
        for unit, (i, a, b) in enumerate(units):
            if i != of:
                of, found = i, [rows(blk, *plan[i]) for blk in held]
            if held:
                yield unit, sum(_node_sums(blk["bins"], features[i][a:b], a, *part) for blk, part in zip(held, found))

    got = B.add_up(blocks, sums, lambda _, total: best_splits(*total))
    return [np.concatenate([got[u] for u, (of, _, _) in enumerate(units) if of == i]) for i in range(len(trees))]


def _node_sums(bins, features: np.ndarray, first: int, use, slot, y, weight) -> np.ndarray:
    mine = np.flatnonzero((slot >= first) & (slot < first + len(features)))
    weight = weight[mine]
    return B.histograms(bins, use[mine], slot[mine] - first, features, len(features), (weight * y[mine], weight, None))


_POISSON = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))


def train_forests(blocks, cuts: list, configs: list[ForestConfig], d: int) -> list[ForestModel]:
    """Grow the forests of all configs together, one level of every tree in a pass.

    Rows weigh n / (2 n_y), so both classes weigh the same. A node is split only if at least
    ``min_samples_split`` rows of its tree's bootstrap sample reach it. When the histograms of all
    open nodes exceed PASS_BYTES, a level takes several passes."""
    balance = B.class_balance(blocks, [c.fold for c in configs])
    forests = [[_Growing(c, i, d, w) for i in range(c.trees)] for c, w in zip(configs, balance)]
    while todo := [t for forest in forests for t in forest if t.open]:
        while todo:
            size, part = 0, []
            while todo and (not part or size < PASS_BYTES):
                part.append(todo.pop())
                size += len(part[-1].open) * min(part[-1].cfg.max_features, d) * BINS * 24
            features = [t.features() for t in part]
            for tree, f, splits in zip(part, features, _search_pass(blocks, part, features)):
                tree.grow(f, splits)
                if not tree.open:
                    tree.finish()
    return [ForestModel(cuts, [t.tree for t in forest]) for forest in forests]
