"""Near-duplicate documents by SimHash, compared around the anchors of a covering code."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tabsmith.llm.components import connected_components
from tabsmith.llm.textblocks import majority_bits
from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

HASH_SEED = 42


def fingerprints(shingle_words: int):
    """Column function: the 64-bit SimHash of a text, as a signed long.

    Texts are lower-cased (A-Z) and split on ASCII white space; each run of
    ``shingle_words`` words is hashed with XXH64. A shorter text is one shingle; a null text
    or one without words gives 0."""

    def hashes(text: bytes) -> np.ndarray:
        words = text.lower().split()
        if len(words) <= shingle_words:
            runs = [b" ".join(words)] if words else []
        else:
            runs = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
        digest = xxhash.xxh64_intdigest
        return np.fromiter((digest(run, HASH_SEED) for run in runs), np.uint64)

    @F.arrow_udf(T.LongType())
    def simhash(texts: pa.Array) -> pa.Array:
        out, held, count = [], [], 0

        def flush() -> None:
            if held:
                first = np.concatenate([[0], np.cumsum([len(h) for h in held])])
                out.append(majority_bits(np.concatenate(held), first))

        for text in texts.cast(pa.binary()):
            held.append(hashes(text.as_py() or b""))
            count += len(held[-1])
            if count > 200_000:
                flush()
                held, count = [], 0
        flush()
        return pa.array(np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64))

    return simhash


def near_anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within distance 2 of each fingerprint, as (fingerprint's index, anchor).

    The anchors are the code words of the Hamming code on bits 1 to 63: the words whose set
    bits' positions have an exclusive or of zero. Every word of 63 bits has an anchor within
    distance 1. For a fingerprint with position sum s, the anchors within distance 2 are
    reached by flipping bits i and i ^ s, where 0 stands for no flip; there are 32 of them, or
    one if the fingerprint is itself an anchor."""
    word = prints & ~np.uint64(1)
    total = np.zeros(len(word), np.uint64)
    for i in range(1, 64):
        total ^= ((word >> np.uint64(i)) & np.uint64(1)) * np.uint64(i)
    i = np.arange(64, dtype=np.uint64)[None, :]
    j = i ^ total[:, None]
    one = np.uint64(1)
    anchors = (word[:, None] ^ (one << i) ^ (one << j)) & ~one
    use = (i < j) | ((total[:, None] == 0) & (i == 0))
    return np.nonzero(use)[0], anchors[use]


@F.arrow_udf(T.ArrayType(T.LongType()))
def anchors_of(prints: pa.Array) -> pa.Array:
    at, anchors = near_anchors(prints.to_numpy(zero_copy_only=False).view(np.uint64))
    ends = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(prints)))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(anchors.view(np.int64)))


def links_of(max_distance: int):
    """Column function: for the distinct fingerprints around one anchor, enough (u, v) links
    to join all that are connected by pairs within ``max_distance`` bits."""

    @F.arrow_udf("array<struct<u:bigint,v:bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            left = np.sort(np.asarray(group.values.to_numpy(zero_copy_only=False)))
            found = []
            while len(left):  # take one component after the other, breadth first
                reached, left = [left[0]], left[1:]
                while reached and len(left):
                    x = reached.pop()
                    near = np.bitwise_count((left ^ x).view(np.uint64)) <= max_distance
                    found += [{"u": int(x), "v": int(y)} for y in left[near]]
                    reached += list(left[near])
                    left = left[~near]
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("u", pa.int64()), ("v", pa.int64())])))

    return links


def fingerprint_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Link the distinct long values in column ``fp`` that differ in up to ``max_distance`` bits.

    Two fingerprints at distance 2 have a midpoint at distance 1 of both, and the midpoint has
    an anchor at distance 1, so both lie within distance 2 of a common anchor. Sending each
    fingerprint to all anchors within that distance therefore misses no pair. No more than
    4034 distinct fingerprints fit around an anchor, however large the corpus is, so no group
    can outgrow a task. Returns links ``u``, ``v`` that connect the same groups as all pairs."""
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    spark = prints.sparkSession
    ship_package(spark)
    # Few bytes, much work: keep tasks from being merged. Dealing by "fp" itself would be dropped
    # as needless where the rows are already grouped by it.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        prints.repartition(tasks, F.xxhash64("fp")).select("fp", F.explode(anchors_of("fp")).alias("anchor"))
        .groupBy("anchor").agg(F.collect_list("fp").alias("group")).where(F.size("group") > 1)
        .select(F.explode(links_of(max_distance)("group")).alias("e")).select("e.u", "e.v").distinct()
    )


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by small bit distances.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links of up to ``max_distance`` differing
    bits. Null, empty and blank texts have fingerprint zero and are linked like any other.
    Repeated rows stay repeated. A null id gets the smallest id of its group, or null if the
    group has no other. Other columns of ``docs`` are ignored. An empty table gives no rows.

    Equal fingerprints are collapsed before any comparison, so a group of exact copies costs
    one row, whatever its size."""
    spark = docs.sparkSession
    ship_package(spark)
    path = workspace(spark, "fingerprints")
    docs.select(F.col(id_col).alias("id"), fingerprints(shingle_words)(F.col(text_col)).alias("fp")).write.parquet(path)
    rows = spark.read.parquet(path)
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(groups, "root").select("fp", "component_id")
    return rows.join(labels, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
