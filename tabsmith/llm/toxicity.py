"""Toxicity categories by a classifier chain over the words of a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tabsmith.llm.linear import fit_logistic, predict_logistic
from tabsmith.llm.textblocks import ALNUM, blocks, find_words, hash_spans
from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

BUCKET_BITS = 18
STEM_BYTES = 4
FEATURES = 256
FIT_ROWS = 20_000
FOLDS = 5
CATEGORIES = ("junk", "toxic")


def _word_buckets(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each word and of its first letters, with their rows."""
    starts, ends, first = find_words(data, offs, ALNUM)
    rows = np.repeat(np.arange(len(offs) - 1), np.diff(first))
    stems = hash_spans(data, starts, np.minimum(ends, starts + STEM_BYTES)) ^ np.uint64(0x5555555555555555)
    both = np.concatenate([hash_spans(data, starts, ends), stems])
    return np.concatenate([rows, rows]), (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def word_buckets(texts: pa.Array) -> pa.Array:
    """The distinct buckets of each text."""
    out, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for _, _, data, offs in blocks(texts):
        rows, buckets = _word_buckets(data, offs)
        both = np.unique(rows << BUCKET_BITS | buckets)
        out.append(both & ((1 << BUCKET_BITS) - 1))
        sizes.append(np.bincount(both >> BUCKET_BITS, minlength=len(offs) - 1))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(out), pa.int32()))


@dataclass
class Chain:
    """Fitted models, one for each category in order; each takes the word features and the
    probabilities of all earlier categories."""

    categories: list[str]
    features: np.ndarray
    models: list[np.ndarray]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        for w in self.models:
            x = np.column_stack([x, predict_logistic(x, w)])
        return x[:, len(self.features):]

    def score(self, text: str | Column) -> Column:
        """A struct with the probability of each category, for a text column."""
        slot = np.full(1 << BUCKET_BITS, -1, np.int32)
        slot[self.features] = np.arange(len(self.features))
        names = self.categories

        @F.arrow_udf("struct<" + ",".join(f"`{c}`:double" for c in names) + ">")
        def run(texts: pa.Array) -> pa.Array:
            out = [np.zeros((0, len(names)))]
            for _, _, data, offs in blocks(texts):
                rows, buckets = _word_buckets(data, offs)
                found = slot[buckets]
                x = np.zeros((len(offs) - 1, len(self.features)), np.float32)
                x[rows[found >= 0], found[found >= 0]] = 1
                out.append(self.probabilities(x))
            p = np.concatenate(out)
            return pa.StructArray.from_arrays([pa.array(p[:, k].astype(float)) for k in range(len(names))], names)

        return run(F.col(text) if isinstance(text, str) else text)


def fit_chain(labelled: DataFrame, categories: Sequence[str] = CATEGORIES, text_col: str = "text",
              fit_rows: int = FIT_ROWS, features: int = FEATURES, folds: int = FOLDS) -> Chain:
    """Fit a chain on about ``fit_rows`` labelled texts at most, chosen by a hash of the row.

    ``labelled`` has a 0/1 column for each category, and an id that tells copies of a text apart; rows with a null there are left out. The
    ``features`` words and word beginnings whose presence differs most between the classes are
    kept, an equal number for each category. Each model gets the earlier categories'
    probabilities, as predicted for rows that the earlier model wasn't fitted on. With no rows,
    or one class only, the probability is the share of that class."""
    spark = labelled.sparkSession
    ship_package(spark)
    path = workspace(spark, "toxicity")
    known = labelled.dropna(subset=list(categories)).select(text_col, *categories, F.xxhash64(*labelled.columns).alias("pick"))
    share = fit_rows / max(fit_rows, known.count())
    sample = known.where(F.pmod("pick", F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    sample.select(F.monotonically_increasing_id().alias("row"), *[F.col(c).cast("int").alias(f"y{k}") for k, c in enumerate(categories)],
                  word_buckets(F.col(text_col)).alias("buckets")).write.parquet(path)
    rows = spark.read.parquet(path)
    labels = [f"y{k}" for k in range(len(categories))]
    total = rows.agg(F.count("*"), *[F.coalesce(F.sum(y), F.lit(0)) for y in labels]).first()
    counts = rows.select(F.explode("buckets").alias("bucket"), *labels).groupBy("bucket").agg(F.count("*").alias("n"), *[F.sum(y).alias(y) for y in labels])
    chosen: list[int] = []
    for y, positive in zip(labels, total[1:]):
        n, rest = total[0], total[0] - positive
        if positive and rest:
            # The chi-square statistic of presence against class.
            gap = F.col(y) * F.lit(float(n)) - F.col("n") * F.lit(float(positive))
            score = gap * gap / (F.col("n") * (F.lit(float(n) + 1) - F.col("n")))
            best = counts.where(~F.col("bucket").isin(chosen) if chosen else F.lit(True)).orderBy(score.desc(), "bucket").limit(features // len(labels))
            chosen += [r[0] for r in best.select("bucket").collect()]
    kept = np.array(sorted(chosen), np.int64)
    data = rows.select(*labels, F.array_intersect("buckets", F.lit([int(b) for b in kept]).cast("array<int>")).alias("b")).orderBy("row").collect()
    y = np.array([r[:len(labels)] for r in data], float).reshape(len(data), len(labels))
    x = np.zeros((len(data), len(kept)), np.float32)
    for i, r in enumerate(data):
        x[i, np.searchsorted(kept, r[-1])] = 1
    fold, models = np.arange(len(x)) % folds, []
    for k in range(len(labels)):
        if len(np.unique(y[:, k])) < 2:
            share = y[:, k].mean() if len(y) else 0.0
            w = np.append(np.zeros(x.shape[1]), 20 * (2 * share - 1))
            unseen = np.full(len(x), share)
        else:
            w = fit_logistic(x, y[:, k])
            unseen = np.zeros(len(x))
            for f in range(folds if k + 1 < len(labels) else 0):
                unseen[fold == f] = predict_logistic(x[fold == f], fit_logistic(x[fold != f], y[fold != f, k]))
        models.append(w)
        x = np.column_stack([x, unseen.astype(np.float32)])
    return Chain(list(categories), kept, models)


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts with a mark for junk (low quality) and one for toxic content, for about ``rows`` labels
    at most, chosen by a hash of the id.

    So many labels fit in every task, and the texts needn't be shuffled to join them."""
    marks = labels.select("doc_id", (F.col("quality") == 0).cast("int").alias("junk"), F.col("toxic").cast("int").alias("toxic")).dropna(subset=["junk", "toxic"])
    share = rows / max(rows, marks.count())
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its category probabilities; ``toxic`` is 1 from one half on."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_chain(labelled_texts(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", chain.score("text").alias("p"))
    return scored.select("doc_id", F.col("p.toxic").alias("score"), (F.col("p.toxic") >= 0.5).cast("int").alias("toxic"),
                         F.col("p.junk").alias("junk_score"))
