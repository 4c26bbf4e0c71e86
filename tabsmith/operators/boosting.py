"""Second-order histogram boosting (level-wise, leaf-wise, symmetric) and AdaBoost stumps.

Features are binned once into at most 32 quantile bins. Every tree level (or
leaf step) is one distributed pass: each block adds its rows' gradient g = p - y,
hessian h = p (1 - p) and count into histograms indexed by (model, node, feature,
bin). The tasks share the features out and find the splits with the largest gain
1/2 [G_L^2/(H_L+l) + G_R^2/(H_R+l) - G^2/(H+l)] - gamma; only these reach the driver,
which sets leaf values -rate G / (H + l). Several models (search candidates times folds) train in
lockstep over the same pass, so a whole search costs as many passes as one model.
"""

from __future__ import annotations

import json
import math
from array import array
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.operators import blocks as B
from tabsmith.session import ship_package

MAX_DEPTH = 12
BINS = B.BINS
UNIT_BYTES = 16 << 20  # histograms that are searched at a time
CELLS_AT_ONCE = 1 << 16  # of these, the cells whose gains are worked out together, in the processor's cache
MIN_REUSE_ROWS = 4000  # with fewer rows in the open nodes, summing them all is as fast
HISTOGRAM_BUDGET_BYTES = 256 << 20


@dataclass
class BoostConfig:
    policy: str = "depthwise"  # depthwise | leafwise | oblivious
    rounds: int = 50
    rate: float = 0.3
    depth: int = 6
    lam: float = 1.0
    gamma: float = 0.0
    min_child_weight: float = 1.0
    min_data_in_leaf: int = 0
    subsample: float = 1.0
    colsample: float = 1.0
    num_leaves: int = 31
    random_strength: float = 0.0
    bagging_temperature: float = 0.0
    od_wait: int = 0
    seed: int = 0
    fold: int | None = None  # rows of this fold are held out (validation)
    early_stopping: bool = False
    from_odds: bool = False  # margins start at the training rows' log-odds, not at 0

    def used_depth(self) -> int:
        return int(max(1, min(self.depth, MAX_DEPTH)))

    def counts_rows(self) -> bool:
        """Whether a split's validity depends on the number of rows. Otherwise the hessians tell that
        both sides have some."""
        return self.min_data_in_leaf > 1 or self.min_child_weight <= 0


@dataclass
class Tree:
    feat: list = field(default_factory=list)
    thr: list = field(default_factory=list)
    left: list = field(default_factory=list)
    right: list = field(default_factory=list)
    value: list = field(default_factory=list)
    gain: list = field(default_factory=list)

    def add_node(self) -> int:
        for a in (self.feat, self.thr, self.left, self.right):
            a.append(-1)
        self.value.append(0.0)
        self.gain.append(0.0)
        return len(self.value) - 1

    def packed(self) -> "Tree":
        """The same finished tree in typed arrays, which take a sixth of the memory of lists."""
        return Tree(*(array("i", a) for a in (self.feat, self.thr, self.left, self.right)), array("d", self.value), array("d", self.gain))

    def to_dict(self) -> dict:
        return {name: list(values) for name, values in self.__dict__.items()}

    def arrays(self):
        return (np.asarray(self.feat, np.int32), np.asarray(self.thr, np.int32), np.asarray(self.left, np.int32),
                np.asarray(self.right, np.int32), np.asarray(self.value, np.float64))


def route(bins: np.ndarray, arrays, steps: int, start: np.ndarray | None = None) -> np.ndarray:
    """Node index of every row after ``steps`` levels of the tree, from the root or the nodes of ``start``."""
    feat, thr, left, right, _ = arrays
    node = np.zeros(bins.shape[0], dtype=np.int32) if start is None else start.copy()
    rows = np.arange(bins.shape[0])
    for _ in range(steps):
        f = feat[node[rows]]
        split = f >= 0
        if not split.all():
            rows, f = rows[split], f[split]
        if not len(rows):
            break
        at = node[rows]
        node[rows] = np.where(bins[rows, f] <= thr[at], left[at], right[at])
    return node


def tree_output(bins: np.ndarray, tree: Tree, depth: int) -> np.ndarray:
    arrays = tree.arrays()
    return arrays[4][route(bins, arrays, depth + 1)]


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def _logloss(y, p):
    p = np.clip(p, 1e-15, 1 - 1e-15)
    return -(y * np.log(p) + (1 - y) * np.log(1 - p))


def _row_weights(blk, cfg: BoostConfig, r: int) -> np.ndarray:
    w = np.ones(blk["y"].shape[0])
    if cfg.fold is not None:
        w = w * (blk["fold"] != cfg.fold)
    if cfg.subsample < 1.0:
        w = w * (B.uniform(blk["key"], cfg.seed, r) < cfg.subsample)
    if cfg.bagging_temperature > 0:
        u = B.uniform(blk["key"], cfg.seed + 7919, r)
        w = w * np.power(-np.log(u), cfg.bagging_temperature)
    return w


def _split_gain(G, H, C, lam, gamma, mcw, min_data):
    """Gain of every (slot, feature, threshold); invalid splits get -inf. ``C`` may be missing where
    the hessians suffice."""

    def sides(A):
        left = np.cumsum(A, axis=2)[:, :, :-1]
        total = A.sum(axis=2, keepdims=True)
        return left, total - left, total

    (GL, GR, Gt), (HL, HR, Ht) = sides(G), sides(H)
    ok = (HL >= mcw) & (HR >= mcw)
    if C is not None:
        CL, CR, _ = sides(C)
        ok &= (CL >= max(min_data, 1)) & (CR >= max(min_data, 1))
    with np.errstate(divide="ignore", invalid="ignore"):
        for g, h in ((GL, HL), (GR, HR)):
            h += lam
            g *= g
            g /= h
        GL += GR
        GL -= Gt**2 / (Ht + lam)
        GL *= 0.5
        GL -= gamma
    ok &= np.isfinite(GL)
    GL[~ok] = -np.inf
    return GL


class _Job:
    """One model being trained inside a lockstep group."""

    def __init__(self, cfg: BoostConfig, d: int):
        self.cfg = cfg
        self.trees: list[Tree] = []
        self.train_loss: list[float] = []
        self.valid_loss: list[float] = []
        self.best_round = None
        self.done = False
        self.rng = np.random.default_rng(cfg.seed + 1)
        self.d = d
        # What passes over rows at hand keep for the next one: histograms of nodes, and each row's
        # gradient, hessian, use and node.
        self.known: dict[int, np.ndarray] = {}
        self.rows = None

    def start_tree(self):
        cfg = self.cfg
        k = max(1, int(round(cfg.colsample * self.d)))
        self.cols = np.sort(self.rng.choice(self.d, size=k, replace=False)) if k < self.d else np.arange(self.d)
        self.tree = Tree()
        self.tree.add_node()
        self.open = [0]  # nodes whose histograms the next pass computes
        self.level = 0
        self.leaves = 1
        self.known = {}
        self.rows = None


def _best_splits(cfg: BoostConfig, G: np.ndarray, H: np.ndarray, C: np.ndarray | None = None) -> np.ndarray:
    """For each node the gain, column and bin of its best split, and G, H and C on both sides (H again
    where rows weren't counted). Symmetric trees split all nodes alike, so they get the gain of each
    (column, bin) summed over the nodes."""
    step, found = max(1, CELLS_AT_ONCE // G[0].size), []
    for a in range(0, len(G), step):
        g, h, c = (x if x is None else x[a:a + step] for x in (G, H, C))
        gain = _split_gain(g, h, c, cfg.lam, cfg.gamma, cfg.min_child_weight, cfg.min_data_in_leaf)
        if cfg.policy == "oblivious":
            ok = np.isfinite(gain)
            gain[~ok] = 0.0
            found = [np.concatenate([*found, gain]).sum(axis=0, keepdims=True)]
            valid = ok.any(axis=0) if a == 0 else valid | ok.any(axis=0)
            continue
        node, best = np.arange(len(gain)), gain.reshape(len(gain), -1).argmax(axis=1)
        f, t = np.divmod(best, gain.shape[2])
        left = np.arange(BINS) <= t[:, None]
        sides = [np.where(side, x[node, f], 0.0).sum(axis=1) for side in (left, ~left) for x in (g, h, h if c is None else c)]
        found.append(np.column_stack([gain[node, f, t], f, t, *sides]))
    return np.where(valid, found[0][0], -np.inf) if cfg.policy == "oblivious" else np.concatenate(found)


def _node_histograms(jb: _Job, blk, rows, columns: np.ndarray, part: slice, slots: int, keep: bool) -> np.ndarray:
    """Histograms of a job's open nodes over ``columns``, which are the given part of the tree's columns.

    Of two children only the one with fewer rows is summed: the other has what is left of their
    parent's histogram, if that is known."""
    use, slot, g, h = rows
    weights = (g, h, None) if jb.cfg.counts_rows() else (g, h)
    at = {node: i for i, node in enumerate(jb.open)}
    n = np.bincount(slot, minlength=slots)
    rest = []  # slots of larger children, those of their siblings, and the parents
    for parent in jb.known if len(use) >= MIN_REUSE_ROWS else ():
        pair = at.get(jb.tree.left[parent]), at.get(jb.tree.right[parent])
        if None not in pair:
            rest.append((*sorted(pair, key=lambda i: -n[i]), parent))
    if not rest:
        total = B.histograms(blk["bins"], use, slot, columns, slots, weights)
    else:
        larger, smaller, parents = zip(*rest)
        own = np.setdiff1d(np.arange(slots), larger)
        place = np.full(slots, -1)
        place[own] = np.arange(len(own))
        mine = np.flatnonzero(place[slot] >= 0)
        total = np.empty((len(weights), slots, len(columns), BINS))
        total[:, own] = B.histograms(blk["bins"], use[mine], place[slot[mine]], columns, len(own), [w if w is None else w[mine] for w in weights])
        for i, j, parent in zip(larger, smaller, parents):
            np.subtract(jb.known[parent][:, part], total[:, j], out=total[:, i])
    if keep:
        found = {node: total[:, i] for node, i in at.items()}
        jb.known = jb.known | found if jb.cfg.policy == "leafwise" else found
    return total


def _search_pass(state: B.RoundState, jobs: list[_Job], first: bool):
    """One pass: per growing job, G/H/C of its open nodes and their best splits; on the first
    level of a round also the train/validation log loss of every live job.

    The tasks share out the columns, and each finds the best split of its own, so histograms stay
    off the driver."""
    pairs = state.zipped()
    live = [m for m, jb in enumerate(jobs) if not jb.done and (first or jb.open)]
    held = isinstance(pairs, B.HeldBlocks)
    growing = jobs if held else None  # not sent to other tasks
    spread = 1 if held else math.ceil(pairs.getNumPartitions() / len(live))
    plan, units = {}, []
    for m in live:
        jb = jobs[m]
        leafwise = jb.cfg.policy == "leafwise"
        plan[m] = (jb.cfg, jb.tree.arrays() if jb.open else None, 64 if leafwise else jb.level, np.asarray(jb.open, np.int32),
                   len(jb.trees), jb.cols if jb.open else None)
        units.append((m, 0, 0))  # the losses and the nodes' totals
        if jb.open and (leafwise or jb.level < jb.cfg.used_depth()):
            k = len(jb.cols)
            parts = min(k, max(spread, math.ceil(len(jb.open) * k * BINS * 24 / UNIT_BYTES)))
            cuts = [k * i // parts for i in range(parts + 1)]
            units += [(m, a, b) for a, b in zip(cuts, cuts[1:])]

    def rows(m, blk, st):
        """The rows in open nodes with their node, gradient and hessian; and the sums over them."""
        cfg, arrays, steps, nodes, r, _ = plan[m]
        losses, kept = np.zeros(4), growing[m].rows if held else None
        if first or kept is None:
            y, prob = blk["y"], _sigmoid(st["F"][:, m])
        if first:
            out = ~B.training_rows(blk, cfg.fold)
            loss = _logloss(y, prob)
            losses[:] = loss[~out].sum(), (~out).sum(), loss[out].sum(), out.sum()
        if arrays is None:
            return None, losses
        if kept is None:
            w = _row_weights(blk, cfg, r)
            kept = (prob - y) * w, prob * (1 - prob) * w, w > 0, None
        g, h, used, node = kept
        node = route(blk["bins"], arrays, steps, node)
        if held:
            growing[m].rows = g, h, used, node
        slot_of = np.full(len(arrays[0]), -1, np.int32)
        slot_of[nodes] = np.arange(len(nodes), dtype=np.int32)
        slot = slot_of[node]
        use = np.flatnonzero((slot >= 0) & used)
        slot, g, h = slot[use], g[use], h[use]
        return (use, slot, g, h), np.concatenate([losses, *[np.bincount(slot, x, len(nodes)) for x in (g, h, None)]])

    def sums(blocks):
        for m in live:
            found = [rows(m, blk, st) for blk, st in blocks]
            counted = plan[m][0].counts_rows()
            for i, (of, a, b) in enumerate(units):
                if of != m or not found:
                    continue
                if a == b:
                    yield i, sum(total for _, total in found)
                elif held:  # one block
                    yield i, _node_histograms(growing[m], blocks[0][0], found[0][0], plan[m][5][a:b], slice(a, b), len(plan[m][3]), b - a == len(plan[m][5]))
                else:
                    yield i, sum(B.histograms(blk["bins"], use, slot, plan[m][5][a:b], len(plan[m][3]), (g, h, None) if counted else (g, h))
                                 for (blk, _), ((use, slot, g, h), _) in zip(blocks, found))

    got = B.add_up(pairs, sums, lambda i, total: total if units[i][1] == units[i][2] else _best_splits(plan[units[i][0]][0], *total))
    found, losses = [None] * len(jobs), np.zeros((len(jobs), 4))
    for m in live:
        mine = [(a, got[i]) for i, (of, a, b) in enumerate(units) if of == m and a < b]
        totals = got[units.index((m, 0, 0))]
        losses[m] = totals[:4]
        if not jobs[m].open:
            continue
        best = None
        if mine and jobs[m].cfg.policy == "oblivious":
            best = np.concatenate([splits for _, splits in mine])
        elif mine:
            each = np.stack([splits + a * (np.arange(splits.shape[1]) == 1) for a, splits in mine])
            best = each[each[:, :, 0].argmax(axis=0), np.arange(each.shape[1])]
        found[m] = totals[4:].reshape(3, -1), best
    return found, losses


def _grow_step(jb: _Job, found, max_depth: int):
    """Apply the splits found in one pass to the job's tree; updates open nodes.

    The sums on both sides of a split are the children's sums, so leaves need no pass. Only symmetric
    trees, whose split is chosen here, get their leaves' sums from the next pass."""
    cfg, tree = jb.cfg, jb.tree
    totals, best = found
    if jb.level == 0 or cfg.policy == "oblivious":
        for node, g, h in zip(jb.open, *totals[:2]):
            tree.value[node] = _leaf_value(cfg, g, h)

    def split(node: int, f: int, t: int, worth: float, sums) -> list[int]:
        """Split an open node; returns its children that have rows."""
        _split(tree, node, f, t, worth)
        below = (tree.left[node], tree.right[node])
        for child, (g, h, _) in zip(below, sums):
            tree.value[child] = _leaf_value(cfg, g, h)
        # A node too light for two children stays a leaf, so no pass looks for its split.
        weight, rows = 2 * cfg.min_child_weight * (1 - 1e-9), 2 * cfg.min_data_in_leaf if cfg.counts_rows() else 0
        return [child for child, (_, h, n) in zip(below, sums) if n and h >= weight and n >= rows]

    new_open = []
    if cfg.policy == "oblivious":
        jb.open = [node for node, n in zip(jb.open, totals[2]) if n]
        if best is None or not jb.open:
            jb.open = []
            return
        if cfg.random_strength > 0 and np.isfinite(best).any():
            scale = cfg.random_strength * 1e-3 * np.nanmax(np.abs(np.where(np.isfinite(best), best, 0.0)))
            best = best + jb.rng.normal(0.0, max(scale, 1e-12), size=best.shape)
        f, t = np.unravel_index(np.argmax(best), best.shape)
        if not np.isfinite(best[f, t]):
            jb.open = []
            return
        for node in jb.open:
            _split(tree, node, int(jb.cols[f]), int(t), float(best[f, t]) / len(jb.open))
            new_open += [tree.left[node], tree.right[node]]
        jb.level += 1
        jb.open = new_open
        return
    splits = [(float(gain), int(jb.cols[int(f)]), int(t), np.reshape(sums, (2, 3))) for gain, f, t, *sums in best]
    if cfg.policy == "leafwise":
        for node, (gain, f, t, sums) in zip(jb.open, splits):
            jb.pending[node] = (gain, f, t, _depth_of(tree, node), sums)
        cands = [(g, n) for n, (g, _, _, depth, _) in jb.pending.items() if np.isfinite(g) and g > 0 and depth < max_depth]
        if not cands:
            jb.open = []
            return
        g, node = max(cands)
        _, f, t, _, sums = jb.pending.pop(node)
        split(node, f, t, g, sums)
        jb.leaves += 1
        new_open = [tree.left[node], tree.right[node]] if jb.leaves < cfg.num_leaves else []
    else:
        for node, (gain, f, t, sums) in zip(jb.open, splits):
            if np.isfinite(gain) and gain > 0:
                new_open += split(node, f, t, gain, sums)
    jb.level += 1
    jb.open = [] if jb.level >= max_depth and cfg.policy != "leafwise" else new_open


def _leaf_value(cfg: BoostConfig, g: float, h: float) -> float:
    return float(-cfg.rate * g / (h + cfg.lam)) if h + cfg.lam > 0 else 0.0


def _depth_of(tree: Tree, node: int) -> int:
    parents = {c: i for i, (l, r) in enumerate(zip(tree.left, tree.right)) for c in (l, r) if c >= 0}
    d = 0
    while node in parents:
        node = parents[node]
        d += 1
    return d


def _split(tree: Tree, node: int, f: int, t: int, gain: float):
    lft, rgt = tree.add_node(), tree.add_node()
    tree.feat[node], tree.thr[node], tree.left[node], tree.right[node], tree.gain[node] = f, t, lft, rgt, gain


@dataclass
class BoostModel:
    cfg: BoostConfig
    cuts: list
    trees: list
    train_loss: list
    valid_loss: list
    start: float = 0.0

    def margin(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(bins.shape[0], self.start)
        depth = 64 if self.cfg.policy == "leafwise" else self.cfg.used_depth()
        for t in self.trees:
            out += tree_output(bins, t, depth)
        return out

    def split_gains(self) -> list[tuple[int, float]]:
        # The stored gain has the cost of a split taken off; the report wants the loss reduction.
        return [(f, g + self.cfg.gamma) for t in self.trees for f, g in zip(t.feat, t.gain) if f >= 0]

    def to_json(self) -> str:
        return json.dumps({
            "config": self.cfg.__dict__, "cuts": [c.tolist() for c in self.cuts],
            "trees": [t.to_dict() for t in self.trees], "train_loss": self.train_loss, "valid_loss": self.valid_loss,
            "start": self.start,
        })

    @staticmethod
    def from_json(text: str) -> "BoostModel":
        o = json.loads(text)
        return BoostModel(BoostConfig(**o["config"]), [np.asarray(c) for c in o["cuts"]],
                          [Tree(**t).packed() for t in o["trees"]], o["train_loss"], o["valid_loss"], o.get("start", 0.0))


def _start_margins(blocks, configs: list[BoostConfig]) -> np.ndarray:
    """The margin each model starts from."""
    if not any(c.from_odds for c in configs):
        return np.zeros(len(configs))

    def count(blk):
        used = [np.ones(len(blk["y"]), bool) if c.fold is None else blk["fold"] != c.fold for c in configs]
        return np.array([[blk["y"][u].sum(), u.sum()] for u in used], float)

    positive, n = B.tree_sum(blocks, count).T
    share = (positive + 1e-9) / (n + 2e-9)
    return np.where([c.from_odds for c in configs], np.log(share) - np.log1p(-share), 0.0)


def train_many(blocks, cuts, configs: list[BoostConfig], d: int) -> list[BoostModel]:
    """Train several boosted models in lockstep over one cached set of blocks."""
    jobs, blocks = [_Job(c, d) for c in configs], B.merged(blocks)
    starts = _start_margins(blocks, configs)
    state = B.RoundState(blocks, lambda blk: {"F": np.tile(starts, (blk["y"].shape[0], 1))})
    while any(not jb.done for jb in jobs):
        for jb in jobs:
            if jb.done:
                continue
            jb.growing = len(jb.trees) < jb.cfg.rounds
            if jb.growing:
                jb.start_tree()
                jb.pending = {}
            else:
                jb.open = []
        found, losses = _search_pass(state, jobs, first=True)
        for m, jb in enumerate(jobs):
            if jb.done:
                continue
            tl, tn, vl, vn = losses[m]
            jb.train_loss.append(float(tl / tn) if tn else float("nan"))
            if vn:
                jb.valid_loss.append(float(vl / vn))
            stop = not jb.growing
            if jb.cfg.early_stopping and jb.cfg.od_wait and jb.valid_loss:
                best = int(np.argmin(jb.valid_loss))
                jb.best_round = best
                stop = stop or (len(jb.valid_loss) - 1 - best >= jb.cfg.od_wait)
            if stop:
                jb.done, jb.growing, jb.open = True, False, []
                found[m] = None
        while True:
            progressed = False
            for m, jb in enumerate(jobs):
                if jb.done or not jb.growing or found[m] is None:
                    continue
                _grow_step(jb, found[m], jb.cfg.used_depth())
                progressed = progressed or bool(jb.open)
            if not progressed:
                break
            found, _ = _search_pass(state, jobs, first=False)
        finished = [(m, jb) for m, jb in enumerate(jobs) if not jb.done and jb.growing]
        if not finished:
            continue
        for _, jb in finished:
            jb.trees.append(jb.tree.packed())
        updates = [(m, jb.tree, 64 if jb.cfg.policy == "leafwise" else jb.cfg.used_depth()) for m, jb in finished]

        def update(blk, st, updates=updates):
            F_new = st["F"].copy()
            for m, tree, depth in updates:
                F_new[:, m] += tree_output(blk["bins"], tree, depth)
            return {"F": F_new}

        state.advance(update)
    state.release()
    models = []
    for jb, start in zip(jobs, starts.tolist()):
        trees = jb.trees
        if jb.cfg.early_stopping and jb.best_round is not None:
            trees = trees[: jb.best_round]
        models.append(BoostModel(jb.cfg, cuts, trees, jb.train_loss, jb.valid_loss, start))
    return models


def histogram_chunks(configs: list, n_rows: int, d: int) -> list[list]:
    """Group lockstep models so one pass's histograms stay within a fixed byte budget.

    A model's open nodes per level are bounded by 2^depth, by its leaf cap and by
    the rows available, so its worst case is known before training.
    """
    chunks, cur, used = [], [], 0
    for c in configs:
        if c.policy == "oblivious":
            nodes = 2 ** c.used_depth()
        elif c.policy == "leafwise":
            nodes = min(c.num_leaves, max(1, n_rows // max(1, c.min_data_in_leaf)))
        else:
            # Children need H >= min_child_weight and h <= 1/4 per unit-weight row.
            nodes = min(2 ** c.used_depth(), max(1, math.ceil(n_rows / (4 * max(c.min_child_weight, 0.25)))))
        size = nodes * d * BINS * 3 * 8
        if cur and used + size > HISTOGRAM_BUDGET_BYTES:
            chunks.append(cur)
            cur, used = [], 0
        cur.append(c)
        used += size
    if cur:
        chunks.append(cur)
    return chunks


def probabilities(model: BoostModel, X: np.ndarray | None, bins: np.ndarray | None = None) -> np.ndarray:
    """Positive-class probabilities of a matrix of raw feature rows, or of their ``bins``."""
    return _sigmoid(model.margin(B.bin_matrix(X, model.cuts) if bins is None else bins))


def predict_boost(model: BoostModel, df: DataFrame, id_col: str) -> DataFrame:
    """(id, probability, prediction) for rows with an ``x`` array, scored in Arrow batches."""
    ship_package(df.sparkSession)

    @F.pandas_udf(T.DoubleType())
    def prob(xs: pd.Series) -> pd.Series:
        if len(xs) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(probabilities(model, np.stack(xs.to_numpy()).astype(np.float64)))

    return df.select(id_col, prob("x").alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


# ------------------------------------------------------------------ AdaBoost stumps


@dataclass
class Stump:
    feat: int
    thr: int
    share_left: float  # weighted class-1 share in the left leaf
    share_right: float
    alpha: float


def train_adaboost(blocks, cuts, d: int, rounds: int = 50, algorithm: str = "SAMME", fold: int | None = None) -> list[Stump]:
    """AdaBoost with depth-1 trees on the rows outside ``fold``; one weighted histogram pass per round."""
    state = B.RoundState(blocks, lambda blk: {"w": B.training_rows(blk, fold).astype(float)})
    stumps: list[Stump] = []
    total_rows = None
    for r in range(rounds):
        def fn(bs):
            blk, st = bs
            w, y = st["w"], blk["y"]
            n = len(y)
            sums = B.histograms(blk["bins"], np.arange(n), np.zeros(n, int), np.arange(d), 1, (w * (y == 0), w * (y == 1)))
            return np.concatenate([sums.ravel(), [w.sum(), n]])

        res = B.tree_sum(state.zipped(), fn)
        size = d * BINS
        W0, W1 = res[:size].reshape(d, BINS), res[size:2 * size].reshape(d, BINS)
        total, total_rows = res[-2], res[-1]
        L0, L1 = np.cumsum(W0, axis=1)[:, :-1], np.cumsum(W1, axis=1)[:, :-1]
        R0, R1 = W0.sum(axis=1, keepdims=True) - L0, W1.sum(axis=1, keepdims=True) - L1
        err = (np.minimum(L0, L1) + np.minimum(R0, R1)) / total
        f, t = np.unravel_index(np.argmin(err), err.shape)
        e = float(err[f, t])
        sl = float(L1[f, t] / (L0[f, t] + L1[f, t])) if L0[f, t] + L1[f, t] > 0 else 0.5
        sr = float(R1[f, t] / (R0[f, t] + R1[f, t])) if R0[f, t] + R1[f, t] > 0 else 0.5
        if algorithm == "SAMME":
            if e >= 0.5:
                break
            if e <= 0:
                stumps.append(Stump(int(f), int(t), sl, sr, 1.0))
                break
            alpha = math.log((1 - e) / e)
        else:
            alpha = 1.0
        stump = Stump(int(f), int(t), sl, sr, alpha)
        stumps.append(stump)

        def update(blk, st, s=stump, algo=algorithm):
            left = blk["bins"][:, s.feat] <= s.thr
            share = np.where(left, s.share_left, s.share_right)
            y = blk["y"]
            if algo == "SAMME":
                wrong = (share > 0.5).astype(float) != y
                w = st["w"] * np.exp(s.alpha * wrong)
            else:
                p = np.clip(share, 1e-10, 1 - 1e-10)
                f_ = 0.5 * np.log(p / (1 - p))
                w = st["w"] * np.exp(-(2 * y - 1) * f_)
            return {"w": w}

        state.advance(update)
        # Normalise through the next pass: weights are rescaled by their total there.
    state.release()
    return stumps


def adaboost_proba(stumps: list[Stump], bins: np.ndarray, algorithm: str) -> tuple[np.ndarray, np.ndarray]:
    if not stumps:
        return np.full(bins.shape[0], 0.5), np.zeros(bins.shape[0], dtype=int)
    if algorithm == "SAMME":
        v1 = np.zeros(bins.shape[0])
        v0 = np.zeros(bins.shape[0])
        q1 = np.zeros(bins.shape[0])
        q0 = np.zeros(bins.shape[0])
        asum = sum(s.alpha for s in stumps)
        for s in stumps:
            share = np.where(bins[:, s.feat] <= s.thr, s.share_left, s.share_right)
            v1 += s.alpha * (share > 0.5)
            v0 += s.alpha * (share <= 0.5)
            q1 += s.alpha * share
            q0 += s.alpha * (1 - share)
        q1, q0 = q1 / asum, q0 / asum
        prob = np.exp(q1) / (np.exp(q0) + np.exp(q1))
        return prob, (v1 > v0).astype(int)
    fsum = np.zeros(bins.shape[0])
    for s in stumps:
        share = np.where(bins[:, s.feat] <= s.thr, s.share_left, s.share_right)
        p = np.clip(share, 1e-10, 1 - 1e-10)
        fsum += 0.5 * np.log(p / (1 - p))
    prob = _sigmoid(2 * fsum / len(stumps))
    return prob, (prob > 0.5).astype(int)


def predict_adaboost(stumps, cuts, algorithm, df: DataFrame, id_col: str) -> DataFrame:
    ship_package(df.sparkSession)

    @F.pandas_udf(T.StructType([T.StructField("p", T.DoubleType()), T.StructField("c", T.IntegerType())]))
    def score(xs: pd.Series) -> pd.DataFrame:
        if len(xs) == 0:
            return pd.DataFrame({"p": pd.Series([], dtype=float), "c": pd.Series([], dtype="int32")})
        X = np.stack(xs.to_numpy()).astype(np.float64)
        p, c = adaboost_proba(stumps, B.bin_matrix(X, cuts), algorithm)
        return pd.DataFrame({"p": p, "c": c.astype("int32")})

    return df.select(id_col, score("x").alias("_s")).select(
        id_col, F.col("_s.p").alias("probability"), F.col("_s.c").alias("prediction")
    )
