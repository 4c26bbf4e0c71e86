"""Benchmark decontamination: find benchmark passages in documents by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabsmith.llm.textblocks import ALNUM, LOWER, blocks, find_words, hash_sequences, hash_spans
from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 25  # the membership filter takes 2**25 bits, 4 MB, for a benchmark of any size
SALTS = 16

HITS = "array<struct<gram:int,hash:bigint,at:int,before:int,words:array<string>>>"
_HIT = pa.struct([("gram", pa.int32()), ("hash", pa.int64()), ("at", pa.int32()), ("before", pa.int32()),
                  ("words", pa.list_(pa.string()))])


def _grams(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``size`` words that stay within one text."""
    starts = np.arange(max(0, len(words) - size + 1))
    inside = np.ones(len(starts), bool)
    for k in range(1, size):  # no text may begin at one of the run's later words
        cuts = first[1:-1] - k
        inside[cuts[(cuts >= 0) & (cuts < len(starts))]] = False
    starts = starts[inside]
    return starts, hash_sequences(words, starts, starts + size)


def _select(words: np.ndarray, first: np.ndarray, gram: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed runs of ``gram`` words of each text: their positions and hashes."""
    starts, hashes = _grams(words, first, gram)
    if width == 1 or not len(starts):
        return starts, hashes
    # Neighbours count only within a text: a window is whole if it spans width - 1 positions.
    n = len(starts) - width + 1
    if n <= 0:
        return starts[:0], hashes[:0]
    whole = starts[width - 1:] - starts[:n] == width - 1
    best = np.arange(n)
    for k in range(1, width):
        rival = np.arange(k, n + k)
        best = np.where(hashes[rival] <= hashes[best], rival, best)
    chosen = np.zeros(len(starts), bool)
    chosen[best[whole]] = True
    return starts[chosen], hashes[chosen]


def scan_texts(texts: pa.Array, window: int, gram: int, short: list[int], member: np.ndarray | None,
               items: bool) -> Iterator[tuple[int, list[dict]]]:
    """Yield each text's word count and fingerprints, with the words around them.

    ``short`` lists the word counts of items below ``window``: such an item is one run of all
    its words. With ``member`` (a bit map of hashes) only fingerprints in it are kept."""
    for _, _, data, offs in blocks(texts):
        starts, ends, first = find_words(data, offs, ALNUM)
        words = hash_spans(data, starts, ends)
        counts = np.diff(first)
        hits: list[list[dict]] = [[] for _ in counts]
        for size, width in [(gram, window - gram + 1), *((n, 1) for n in short)]:
            at, hashes = _select(words, first, size, width)
            if member is not None:
                slot = hashes >> np.uint64(64 - FILTER_BITS)
                keep = (member[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
                at, hashes = at[keep], hashes[keep]
            rows = np.searchsorted(first, at, side="right") - 1
            if items:
                fits = counts[rows] == size if width == 1 else counts[rows] >= window
                at, hashes, rows = at[fits], hashes[fits], rows[fits]
            reach = window - size if width > 1 else 0
            low, high = np.maximum(at - reach, first[rows]), np.minimum(at + size + reach, first[rows + 1])
            for row, p, h, a, b in zip(rows.tolist(), at.tolist(), hashes.view(np.int64).tolist(), low.tolist(), high.tolist()):
                text = [LOWER[data[starts[w]:ends[w]]].tobytes().decode("utf-8", "replace") for w in range(a, b)]
                hits[row].append({"gram": size, "hash": h, "at": p - int(first[row]), "before": p - a, "words": text})
        yield from zip(counts.tolist(), hits)


def _scanner(window: int, gram: int, short: list[int], member: np.ndarray | None, items: bool):
    @F.arrow_udf(f"struct<n_words:bigint,hits:{HITS}>")
    def scan(texts: pa.Array) -> pa.Array:
        n, hits = [], []
        for count, found in scan_texts(texts, window, gram, short, member, items):
            n.append(count)
            hits.append(found)
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(hits, pa.list_(_HIT))], ["n_words", "hits"])

    return scan


def _membership(prints: DataFrame) -> np.ndarray:
    """A bit map, of fixed size, of the top bits of all fingerprint hashes."""
    slot = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    # Buckets of 32768 values are numbered from 1 if values start at 1.
    parts = prints.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    member = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, bits in parts.toLocalIterator():
        member[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    return member


def _reach(side: str, limit: int) -> Column:
    """How many words beyond a shared run, on one side of it, also agree."""
    step = {
        "left": "i <= d.before and i <= b.before and slice(d.words, d.before - i + 1, i) = slice(b.words, b.before - i + 1, i)",
        "right": "d.before + d.gram + i <= size(d.words) and b.before + d.gram + i <= size(b.words)"
                 " and slice(d.words, d.before + d.gram + 1, i) = slice(b.words, b.before + d.gram + 1, i)",
    }[side]
    return F.expr(f"size(filter(sequence(1, {limit}), i -> {step}))")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Find every passage of ``window`` consecutive words that documents share with a benchmark.

    Words are runs of letters, digits and non-ASCII characters, without regard to the case of
    A-Z. An item with fewer words than ``window`` counts as one passage of all its words; one
    without words never matches. Both sides keep the smallest hash of ``gram`` words in every
    ``window``, so a shared passage always yields a shared fingerprint; each match is then
    extended word by word, on the words themselves.

    Returns one row per document row: the id, ``n_words``, ``n_hit`` (words inside shared
    passages), ``item_ids`` (sorted, as strings) and ``spans`` (first and end word of each
    matching stretch). Null and empty texts have no words. Repeated documents each get a row,
    repeated items each count, and items without an id match but aren't listed. Other columns
    are ignored. An empty benchmark leaves every document clean."""
    if not 2 <= gram < window:
        raise ValueError("gram must be at least 2 and smaller than window")
    spark = docs.sparkSession
    ship_package(spark)
    base = workspace(spark, "decontamination")
    item_text = F.coalesce(F.col(item_text_col), F.lit(""))
    scan_items = _scanner(window, gram, list(range(1, window)), None, True)
    benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), scan_items(item_text).alias("s")).select(
        "item_id", F.explode("s.hits").alias("b")).select("item_id", "b.*").write.parquet(f"{base}/items")
    items = spark.read.parquet(f"{base}/items")
    short = sorted(r[0] for r in items.where("size(words) < before + gram + 1 and before = 0").select("gram").distinct().collect())
    short = [n for n in short if n < window]

    scan = _scanner(window, gram, short, _membership(items), False)
    docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                scan(F.col(text_col)).alias("s")).select("id", "row", "s.*").write.parquet(f"{base}/documents")
    rows = spark.read.parquet(f"{base}/documents")

    # A passage may sit in a third of all documents, so its hash is spread over several keys.
    hits = rows.where("size(hits) > 0").select("row", F.explode("hits").alias("d")).select(
        "row", "d", F.col("d.hash").alias("hash"), F.pmod("row", F.lit(SALTS)).alias("salt"))
    keys = items.select("item_id", F.struct("gram", "before", "words").alias("b"), "hash",
                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    core = "d.gram = b.gram and slice(d.words, d.before + 1, d.gram) = slice(b.words, b.before + 1, d.gram)"
    matched = (
        hits.join(keys, ["hash", "salt"]).where(core)
        .select("row", "item_id", "d.at", "d.gram", _reach("left", window - 1).alias("l"), _reach("right", window - 1).alias("r"),
                F.expr(f"if(d.gram = {gram} and size(b.words) > d.gram, {window}, d.gram)").alias("least"))
        .where("l + gram + r >= least")
        .select("row", "item_id", F.struct((F.col("at") - F.col("l")).alias("start"), (F.col("at") + F.col("gram") + F.col("r")).alias("end")).alias("span"))
    )
    found = matched.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                       F.sort_array(F.collect_set("span")).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(F.greatest(a["end"], s["end"]).alias("end"),
                              (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n")),
        lambda a: a["n"])
    return rows.select("id", "row", "n_words").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit words and matching benchmark items of every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
