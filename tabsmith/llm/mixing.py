"""Mixing of corpus sources to target weights, dealt out over output shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from tabsmith.session import workspace
from tabsmith.sources.tables import read_table

BLOCKS = 1024
SHARDS = 64
SEED = 1
MAX_BROADCAST_SOURCES = 500


def target_sizes(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Divide ``share`` times all words by weight. No source gets over ``most`` times its own
    words; what is cut there goes to the others by weight, until none is above its limit."""
    rest, limits = share * sum(sizes), [most * s for s in sizes]
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        whole = sum(weights[i] for i in open_)
        full = {i for i in open_ if whole == 0 or rest * weights[i] / whole >= limits[i]}
        if not full:
            for i in open_:
                targets[i] = rest * weights[i] / whole
            break
        for i in full:
            targets[i] = limits[i] if whole else 0.0
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's block quota out to shards, as (shard, source) counts.

    The shards are halved again and again; each time the left half draws its part of the
    blocks without replacement, so the counts follow the multivariate hypergeometric
    distribution. All shards get equal numbers of blocks, give or take one, and the counts of
    each source sum to its quota."""
    out = np.zeros((shards, len(quotas)), np.int64)
    todo = [(0, shards, np.asarray(quotas, np.int64))]
    while todo:
        low, high, have = todo.pop()
        if high - low == 1:
            out[low] = have
            continue
        middle = (low + high) // 2
        total = int(have.sum())
        draws = total * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(have, draws, method="marginals") if total else have
        todo += [(low, middle, left), (middle, high, have - left)]
    return out


def plan_mixture(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source", shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Decide how often and into which shards each document goes, so that sources meet targets.

    A text's size is its number of words between ASCII white space. Sources, ordered by code
    point with null last, take ``weights`` in turn, repeating. The mix holds ``share`` times
    all words, and no source more than ``most`` (up to 2) times its own.

    Each source's documents fall into BLOCKS blocks by a seeded hash of the id. A target of
    1.4 times the source takes all blocks once, and then blocks in a random order until the
    words suffice; in the last one documents are taken up to a cut, and one document fills
    the gap that is left. Blocks are dealt out to shards by a splitting tree.

    Returns all rows and columns of ``docs`` with a struct ``mix``: ``size``, ``source_size``,
    ``target`` and ``copies``, an array with the ``shard`` and ``place`` of each copy taken; it
    is empty for a document left out. A column named ``mix`` is replaced. Null and empty texts
    have size 0. The same rows and seed give the same mix. An empty table gives no rows.

    Only totals by source and by source and shard pass through the driver."""
    if not 0 < most <= 2:
        raise ValueError("most must be above 0 and at most 2")
    spark = docs.sparkSession
    path = workspace(spark, "mixture")
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), id_col)
    docs.select(F.col(source_col).cast("string").alias("source"), order.alias("order"), F.pmod(order, F.lit(BLOCKS)).alias("block"),
                size.alias("size")).write.parquet(f"{path}/sizes")
    rows = spark.read.parquet(f"{path}/sizes")

    totals = sorted(((r[0], r[1]) for r in rows.groupBy("source").agg(F.sum("size")).collect()), key=lambda x: (x[0] is None, x[0]))
    targets = target_sizes([n for _, n in totals], [weights[i % len(weights)] for i in range(len(totals))], share, most)
    plan = []
    for k, ((source, n), target) in enumerate(zip(totals, targets)):
        passes = int(target // n) if n else 0
        plan.append((source, k, n, target, passes, target - passes * n))
    sources = spark.createDataFrame(plan, "source string, k int, source_size long, target double, passes int, rest double")

    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words"))
    turns = blocks.join(sources, blocks["source"].eqNullSafe(sources["source"])).select(
        "k", "block", "words", "passes", "rest", F.explode(F.sequence(F.lit(0), F.col("passes"))).alias("turn"))
    shuffled = W.partitionBy("k", "turn").orderBy(F.xxhash64(F.lit(seed), "turn", "block"), "block")
    before = F.sum("words").over(shuffled) - F.col("words")
    draws = turns.withColumn("before", before).where("turn < passes or before < rest").withColumn(
        "rank", F.row_number().over(W.partitionBy("k").orderBy("turn", "before", F.xxhash64(F.lit(seed), "turn", "block"), "block")) - 1)
    draws = draws.withColumn("room", F.expr("if(turn = passes and before + words > rest, rest - before, null)"))
    draws.write.parquet(f"{path}/draws")
    draws = spark.read.parquet(f"{path}/draws")

    counts = dict(draws.groupBy("k").count().collect())
    quotas = split_quotas(np.array([counts.get(k, 0) for k in range(len(totals))], np.int64), shards, seed)
    ends = quotas.cumsum(axis=0)
    ranges = [(k, s, int(ends[s, k] - quotas[s, k]), int(ends[s, k])) for s, k in zip(*np.nonzero(quotas))]
    dealt = spark.createDataFrame([(int(k), int(s), a, b) for k, s, a, b in ranges], "k int, shard int, low int, high int").select(
        "k", "shard", F.explode(F.sequence("low", F.col("high") - 1)).alias("rank"))

    # Each source has one block at most that is taken in part: documents up to a cut. One more
    # document of those left, the nearest in size, fills the gap that remains. There is a cut for
    # each source, as many rows as passed through the driver before.
    last = draws.where("turn = passes").select("k", "block", "room", F.lit(True).alias("drawn"))
    sized = rows.join(sources.select("source", "k"), rows["source"].eqNullSafe(sources["source"])).select("k", "block", "order", "size")
    so_far = F.sum("size").over(W.partitionBy("k").orderBy("order").rowsBetween(W.unboundedPreceding, W.currentRow))
    inside = sized.join(last.where("room is not null"), ["k", "block"]).withColumn("so_far", so_far)
    cuts = inside.groupBy("k").agg(F.max(F.expr("if(so_far <= room, order, null)")).alias("cut"),
                                   (F.max("room") - F.coalesce(F.max(F.expr("if(so_far <= room, so_far, null)")), F.lit(0))).alias("gap"))
    spare = sized.join(last, ["k", "block"], "left").join(F.broadcast(cuts), "k").where(
        "(drawn is null or room is not null and (cut is null or order > cut)) and abs(size - gap) < gap")
    fillers = spare.groupBy("k").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "order")).alias("best")).select("k", F.col("best.order").alias("filler"))
    home = draws.join(dealt, ["k", "rank"]).where("room is not null").select("k", "shard").join(fillers, "k")
    taken = draws.join(dealt, ["k", "rank"]).join(cuts, "k", "left").groupBy("k", "block").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "shard", F.expr("case when room is null then 9223372036854775807 else coalesce(cut, -9223372036854775808) end").alias("cut")))).alias("draws"))

    sources = sources.join(home, "k", "left")
    # Both tables have at most BLOCKS rows a source; sent to every task, they leave texts where they are.
    small = F.broadcast if len(totals) <= MAX_BROADCAST_SOURCES else lambda df: df
    held = F.struct("source_size", "target", "k", "passes", "filler", "shard", F.col("source").alias("name")).alias("__source")
    known = docs.drop("mix").withColumn("__order", order).join(small(sources.select(held)), F.col(source_col).cast("string").eqNullSafe(F.col("__source.name")))
    known = known.join(small(taken.select(F.struct("k", "block", "draws").alias("__taken"))),
                       (F.col("__source.k") == F.col("__taken.k")) & (F.pmod("__order", F.lit(BLOCKS)) == F.col("__taken.block")), "left")
    drawn = F.filter(F.coalesce("__taken.draws", F.array()), lambda d: F.col("__order") <= d["cut"])
    filler = F.struct(F.col("__source.passes").alias("turn"), F.col("__source.shard").alias("shard"), F.lit(0).cast("long").alias("cut"))
    drawn = F.concat(drawn, F.when(F.col("__order") == F.col("__source.filler"), F.array(filler)).otherwise(F.array()))
    copies = F.transform(drawn, lambda d: F.struct(
        d["shard"].alias("shard"), F.xxhash64(F.lit(seed), d["shard"], d["turn"], F.col("__order")).alias("place")))
    return known.withColumn("mix", F.struct(size.alias("size"), F.col("__source.source_size").alias("source_size"),
                                            F.col("__source.target").alias("target"), copies.alias("copies"))).drop("__order", "__source", "__taken")


def draw_mixture(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its ``shard``, and in
    random order within each shard. Takes the options of ``plan_mixture``."""
    planned = plan_mixture(docs, weights, **options).withColumn("__copy", F.explode("mix.copies"))
    return (planned.withColumn("shard", F.col("__copy.shard")).repartition("shard")
            .sortWithinPartitions("shard", "__copy.place").drop("mix", "__copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    planned = plan_mixture(read_table(spark, data_dir, "documents"), (3, 1, 2), share=1.5)
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                          (F.col("mix.size") * F.size("mix.copies")).alias("taken"))
