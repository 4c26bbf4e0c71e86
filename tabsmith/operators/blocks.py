"""Binned feature blocks for iterative trainers.

Iterative learners (histogram boosting, AdaBoost stumps, gradient-trained nets)
read the same training rows many times. The rows are converted once, batch by
batch inside ``mapInArrow``, to compact numpy blocks (uint8 bin ids or float32
features plus labels, fold ids and a seeded row key) and cached. Each training
step is then one distributed pass that returns model-sized partial sums
(histograms, gradients), combined with ``treeReduce``; only those sums reach the
driver, never training rows.

Per-row state that changes every round (margins, AdaBoost weights) lives in a
separate RDD zipped with the static blocks, cached per round and checkpointed to
the shared checkpoint folder every few rounds so lineage stays short and a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

import math
import pickle
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.functions.hashing import seeded_hash
from tabsmith.session import ship_package

ROW_KEY_SEED = 90210
CHECKPOINT_EVERY = 20
TARGET_BLOCK_BYTES = 64 << 20
MIN_BLOCK_CELLS = 4_000_000  # a pass over fewer values takes less time than starting a job
BINS = 32


def quantile_cuts(df: DataFrame, n_features: int, bins: int = 32, accuracy: int = 10000) -> list[np.ndarray]:
    """Per feature, sorted distinct approximate quantile cut points (at most bins - 1)."""
    probs = [i / bins for i in range(1, bins)]
    long = df.select(F.posexplode("x").alias("j", "v"))
    rows = long.groupBy("j").agg(F.percentile_approx("v", probs, accuracy).alias("q")).collect()
    cuts = [np.zeros(0) for _ in range(n_features)]
    for r in rows:
        cuts[r.j] = np.unique(np.asarray(r.q, dtype=np.float64))
    return cuts


def bin_matrix(X: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    out = np.empty(X.shape, dtype=np.uint8, order="F")  # columns are read one at a time
    for j, c in enumerate(cuts):
        out[:, j] = np.searchsorted(c, X[:, j], side="right")
    return out


def make_blocks(df: DataFrame, cuts: list[np.ndarray] | None, fold_col: str | None = None, dense: bool = False, models: int = 1):
    """Cached RDD of dict blocks from a frame with columns id, label, x (array<double>).

    Each block holds ``bins`` (uint8, when ``cuts`` is given) and/or ``X`` (float64,
    when ``dense``), ``y``, ``fold`` (or -1) and ``key`` (a seeded 60-bit row hash
    used for reproducible per-row sampling). ``models`` is how many models will be trained on
    them: with enough to keep all cores busy, the rows stay in one block if memory allows it.
    """
    cols = [F.col("label").cast("double").alias("y"), F.col("x"), seeded_hash(ROW_KEY_SEED, F.col(df.columns[0])).alias("key")]
    cols.append(F.col(fold_col).cast("int").alias("fold") if fold_col else F.lit(-1).alias("fold"))
    src = df.select(*cols)
    # Size partitions for the blocks, not for the upstream shuffle: at most TARGET_BLOCK_BYTES
    # of features, and all cores busy as long as each has MIN_BLOCK_CELLS values to work on. Rows
    # are placed and sorted by their key, so a block that is rebuilt after a lost executor has
    # the same rows in the same order as the state that belongs to it.
    n_rows = src.count()
    width = len(df.select("x").first()[0]) if n_rows else 1
    parts = max(1, math.ceil(n_rows * width * (9 if dense else 1) / TARGET_BLOCK_BYTES))
    cores = df.sparkSession.sparkContext.defaultParallelism
    if parts == 1:
        cores //= models  # each model can be trained in a task of its own
    parts = max(parts, min(cores, n_rows * width // MIN_BLOCK_CELLS))
    src = src.repartition(parts, "key").sortWithinPartitions("key", "y")
    ship_package(df.sparkSession)

    def convert(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            y = b.column("y").to_numpy(zero_copy_only=False).astype(np.float64)
            X = b.column("x").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(b.num_rows, -1)
            blk = {"y": y, "key": b.column("key").to_numpy(zero_copy_only=False).astype(np.int64),
                   "fold": b.column("fold").to_numpy(zero_copy_only=False).astype(np.int32)}
            if cuts is not None:
                blk["bins"] = bin_matrix(X, cuts)
            if dense:
                blk["X"] = X
            yield pa.RecordBatch.from_pydict({"payload": [pickle.dumps(blk, protocol=5)]})

    rdd = src.mapInArrow(convert, "payload binary").rdd.map(lambda r: pickle.loads(r.payload))
    return rdd.persist(StorageLevel.MEMORY_AND_DISK)


def uniform(key: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Reproducible uniforms in (0, 1) per row from its key, a seed and a step (splitmix64)."""
    x = key.astype(np.uint64) ^ np.uint64((seed * 0x9E3779B97F4A7C15 + step * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF)
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


class HeldBlocks(list):
    """Blocks inside one task, with the methods of an RDD that the trainers use."""

    def map(self, fn):
        return HeldBlocks(fn(b) for b in self)

    def zip(self, other):
        return HeldBlocks(zip(self, other))

    def treeReduce(self, fn, depth=2):
        return reduce(fn, self)

    def persist(self, level=None):
        return self

    unpersist = checkpoint = persist


def _train_dealt(blocks, trainer, configs: list, apart: bool, use):
    """Models trained on the one partition of ``blocks``, dealt out over tasks: an RDD of what
    ``use(i, model, block)`` gives for the i-th config and each block."""
    sc = blocks.context
    tasks = max(1, len(configs) if apart else min(len(configs), sc.defaultParallelism))
    dealt = sc.parallelize([list(range(t, len(configs), tasks)) for t in range(tasks)], tasks)

    def run(pairs):
        chosen, held = None, HeldBlocks()
        for chosen, block in pairs:
            held.append(block)
        if chosen is not None:
            for i, model in zip(chosen, trainer(held, [configs[i] for i in chosen])):
                yield from use(i, model, held)

    return dealt.cartesian(blocks).mapPartitions(run)


def train_and_apply(blocks, trainer, configs: list, apply, apart: bool = False):
    """Train like ``train``, but return an RDD of ``apply(i, model, block)`` for each config and block.

    Where models train in tasks of their own, they are applied there and never reach the driver:
    together they can be many times as large as one of them."""
    if blocks.getNumPartitions() == 1:
        return _train_dealt(blocks, trainer, configs, apart, lambda i, model, held: (apply(i, model, b) for b in held))
    shared = blocks.context.broadcast(trainer(blocks, configs))  # fitted state, not rows
    return blocks.flatMap(lambda b: (apply(i, model, b) for i, model in enumerate(shared.value)))


def train(blocks, trainer, configs: list, apart: bool = False) -> list:
    """Results of ``trainer(blocks, configs)``, one for each config.

    A trainer reads the blocks once for each of its steps, which may be thousands. A table of one
    partition needs no other task's sums, so all steps run in a single task there, and the
    configs are dealt out over tasks that each read the one partition. On a larger table all
    configs share the passes, each of which is a job over all partitions. Both give the same
    models. Models that gain nothing from company train ``apart``, each in its own task: some take
    many times as long as others, and no core waits for a task with several of those."""
    if blocks.getNumPartitions() > 1:
        return trainer(blocks, configs)
    found = dict(_train_dealt(blocks, trainer, configs, apart, lambda i, model, held: [(i, model)]).collect())
    return [found[i] for i in range(len(configs))]


class RoundState:
    """Per-row state RDD zipped with static blocks, replaced every round."""

    def __init__(self, blocks, init):
        self.blocks = blocks
        self.rounds = 0
        self.state = blocks.map(init).persist(StorageLevel.MEMORY_AND_DISK)

    def zipped(self):
        return self.blocks.zip(self.state)

    def advance(self, update):
        """Replace the state by ``update(block, state)``; it is materialised by the next pass.

        The previous state stays cached until the new one has been computed from it.
        """
        new = self.zipped().map(lambda bs: update(bs[0], bs[1])).persist(StorageLevel.MEMORY_AND_DISK)
        self.rounds += 1
        if self.rounds % CHECKPOINT_EVERY == 0:
            new.checkpoint()
        if getattr(self, "_retired", None) is not None:
            self._retired.unpersist()
        self._retired = self.state
        self.state = new

    def release(self):
        self.state.unpersist()
        if getattr(self, "_retired", None) is not None:
            self._retired.unpersist()


def tree_sum(rdd, fn):
    """Sum of fn(block, state) arrays over all blocks, by a tree of partial sums."""
    return rdd.map(fn).treeReduce(lambda a, b: a + b, depth=2)


def add_up(rdd, sums, finish) -> dict:
    """``finish(key, total)`` for each key of the (key, array) pairs that ``sums`` makes of a list of
    blocks, where total adds up the arrays of all partitions.

    The totals may be large. They are made and finished by the tasks, and only what ``finish``
    returns reaches the driver."""
    if isinstance(rdd, HeldBlocks):
        return {key: finish(key, total) for key, total in sums(rdd)}
    totals = rdd.mapPartitions(lambda blocks: sums(list(blocks))).reduceByKey(add, rdd.getNumPartitions())
    return dict(totals.map(lambda item: (item[0], finish(*item))).collect())


def merged(blocks):
    """Blocks inside one task as a single block, so that a pass makes its sums once; others as they are."""
    if not isinstance(blocks, HeldBlocks) or len(blocks) < 2:
        return blocks
    return HeldBlocks([{name: np.concatenate([b[name] for b in blocks]) for name in blocks[0]}])


def histograms(bins: np.ndarray, rows: np.ndarray, slot: np.ndarray, columns: np.ndarray, slots: int, weights) -> np.ndarray:
    """Sums of each of the ``weights`` (None counts rows) by slot, column and bin, over the given rows.

    ``columns`` are the same for all slots or, with two dimensions, those of each slot. They are
    taken one by one, so the work needs little memory beside the result. With many rows for each
    slot they are taken in pairs: one pass counts both columns' bins together."""
    k, base = columns.shape[-1], slot.astype(np.int64) * BINS
    out = np.empty((len(weights), slots, k, BINS))
    paired = 0
    if columns.ndim == 1 and len(rows) >= 2 * slots * BINS**2:
        paired = k - k % 2
        for j in range(0, paired, 2):
            cell = base * BINS + (bins[:, columns[j]].astype(np.uint16) * np.uint16(BINS) + bins[:, columns[j + 1]])[rows]
            for total, w in zip(out, weights):
                both = np.bincount(cell, w, slots * BINS**2).reshape(slots, BINS, BINS)
                total[:, j], total[:, j + 1] = both.sum(axis=2), both.sum(axis=1)
    for j in range(paired, k):
        cell = base + (bins[rows, columns[slot, j]] if columns.ndim > 1 else bins[:, columns[j]][rows])
        for total, w in zip(out, weights):
            total[:, j] = np.bincount(cell, w, slots * BINS).reshape(slots, BINS)
    return out


def training_rows(blk: dict, fold: int | None) -> np.ndarray:
    """Mask of the block's rows that aren't in the held-out fold."""
    return np.ones(len(blk["y"]), bool) if fold is None else blk["fold"] != fold


def class_balance(blocks, folds: list) -> np.ndarray:
    """For each held-out fold, the weights n / (2 n_y) of both classes in the other rows."""
    counts = tree_sum(blocks, lambda blk: np.stack([np.bincount(blk["y"][training_rows(blk, f)].astype(int), minlength=2) for f in folds]))
    return counts.sum(axis=1, keepdims=True) / (2 * np.maximum(counts, 1))
