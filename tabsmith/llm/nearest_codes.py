"""Exact nearest neighbours of binary codes by multi-index hashing."""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F, types as T

from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

SEGMENTS, SEGMENT_BITS = 4, 16
INDEX_CELL = 200_000
QUERY_CELL = 256


@F.arrow_udf(T.LongType())
def sign_codes(vectors: pa.Array) -> pa.Array:
    """64 bits for each vector: whether each of its first 64 numbers is above zero. Missing
    numbers count as zero; a null vector has no code."""
    out = np.zeros((len(vectors), 64), bool)
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(valid, lengths, 0)
    rows = np.repeat(np.arange(len(vectors)), lengths)
    places = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    use = places < 64
    with np.errstate(invalid="ignore"):
        out[rows[use], places[use]] = np.nan_to_num(values.astype(float))[use] > 0
    codes = np.packbits(out, axis=1, bitorder="little").view("<i8").ravel()
    return pa.array(codes, mask=~valid)


@lru_cache(maxsize=SEGMENT_BITS + 1)
def _flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` set bits."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


class SegmentIndex:
    """Codes sorted by the value of each of their four segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order, self.ends = [], []
        for s in range(SEGMENTS):
            values = self.segment(codes, s)
            self.order.append(np.argsort(values, kind="stable"))
            self.ends.append(np.concatenate([[0], np.cumsum(np.bincount(values, minlength=1 << SEGMENT_BITS))]))

    @staticmethod
    def segment(codes: np.ndarray, s: int) -> np.ndarray:
        return ((codes >> np.uint64(s * SEGMENT_BITS)) & np.uint64((1 << SEGMENT_BITS) - 1)).astype(np.int64)

    def nearest(self, query: np.uint64, k: int, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest codes, ties in the order of ``tie``.

        After radius r, every code within 4 (r + 1) - 1 bits has been seen, as one of its
        segments must be within r bits. The radius grows until that covers the kth distance."""
        seen = np.zeros(len(self.codes), bool)
        places, distances = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            for s in range(SEGMENTS):
                probes = int(self.segment(np.array([query]), s)[0]) ^ _flips(radius)
                low, high = self.ends[s][probes], self.ends[s][probes + 1]
                n = high - low
                at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                found = self.order[s][at]
                found = found[~seen[found]]
                seen[found] = True
                places = np.append(places, found)
                distances = np.append(distances, np.bitwise_count(self.codes[found] ^ query))
            if len(places) >= k and np.partition(distances, k - 1)[k - 1] < SEGMENTS * (radius + 1):
                break
        best = np.lexsort((tie[places], distances))[:k]
        return places[best], distances[best]


def _search(k: int):
    def run(queries: pa.Table, index: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 4]
        if queries.num_rows and index.num_rows:
            codes, first = index.column("code").to_numpy(), index.column("first").to_numpy()
            found = SegmentIndex(codes.view(np.uint64))
            for q in queries.column("query").to_numpy():
                at, distance = found.nearest(np.int64(q).view(np.uint64), k, first)
                out.append((np.full(len(at), q), codes[at], first[at], distance.astype(np.int64)))
        return pa.table({name: np.concatenate([x[i] for x in out]) for i, name in enumerate(("query", "code", "first", "distance"))})

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", code_col: str = "code") -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries`` in differing bits.

    Both have an id and a 64-bit code (a long). Ties go to the smaller id, and a row isn't its
    own neighbour. Returns the query's id, ``neighbour``, ``distance`` and ``rank``. Rows with a
    null id or code are left out; of rows that repeat an id and code, one counts. Other columns
    are ignored. With fewer than ``k`` other rows, all are returned.

    Equal codes are searched once. Codes and queries are compared in cells of bounded size,
    each with a multi-index of its own, and only the best of each cell leave it."""
    spark = codes.sparkSession
    ship_package(spark)
    path = workspace(spark, "nearest")
    rows = codes.select(F.col(id_col).alias("id"), F.col(code_col).alias("code")).dropna().distinct()
    by_code = W.partitionBy("code").orderBy("id")
    rows.withColumn("n", F.row_number().over(by_code)).where(F.col("n") <= k + 1).groupBy("code").agg(
        F.min("id").alias("first"), F.sort_array(F.collect_list("id")).alias("ids")).write.parquet(f"{path}/index")
    queries.select(F.col(id_col).alias("id"), F.col(code_col).alias("query")).dropna().distinct().write.parquet(f"{path}/queries")
    index, asked = spark.read.parquet(f"{path}/index"), spark.read.parquet(f"{path}/queries")
    wanted = asked.select("query").distinct()
    n_index, n_wanted = (max(1, -(-df.count() // size)) for df, size in ((index, INDEX_CELL), (wanted, QUERY_CELL)))

    own = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = wanted.select("query", own("query", n_wanted).alias("q"), every(n_index).alias("x"))
    right = index.select("code", "first", own("code", n_index).alias("x"), every(n_wanted).alias("q"))
    found = left.groupBy("q", "x").cogroup(right.groupBy("q", "x")).applyInArrow(_search(k + 1), "query bigint, code bigint, first bigint, distance bigint")

    best = found.withColumn("n", F.row_number().over(W.partitionBy("query").orderBy("distance", "first"))).where(F.col("n") <= k + 1)
    near = best.join(index.select("code", "ids"), "code").select("query", "distance", F.explode("ids").alias("neighbour"))
    near = near.withColumn("n", F.row_number().over(W.partitionBy("query").orderBy("distance", "neighbour"))).where(F.col("n") <= k + 1)
    lists = near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["neighbour"] != F.col("id")), 1, k)
    return asked.join(lists, "query").select(F.col("id").alias(id_col), F.posexplode(others).alias("rank", "x")).select(
        id_col, "x.neighbour", "x.distance", (F.col("rank") + 1).alias("rank"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding, among all embeddings."""
    codes = read_table(spark, data_dir, "embeddings").select("vec_id", sign_codes(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where("vec_id % 100 = 0"))
