"""Quality scores by learning from trusted and unlabelled texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tabsmith.llm.linear import sigmoid
from tabsmith.llm.textblocks import ALNUM, blocks, find_words, hash_sequences, hash_spans
from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

FIT_POSITIVES = 20_000
FIT_UNLABELLED = 40_000
HIDDEN = 24
STEPS = 500

# Each class of bytes gives one feature: its share of the text.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:'\"-()", b"!?", b"#$%&*@^~+=", b"|<>{}[]\\/_", b"0123456789", b" ", b"\n\r\t", bytes(range(128, 256))]
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _k, _bytes in enumerate(_CLASSES):
    _CLASS[list(_bytes)] = _k
N_FEATURES = len(_CLASSES) + 8


def _distinct_share(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=n) / np.maximum(np.bincount(rows, minlength=n), 1)


def text_features(data: np.ndarray, offs: np.ndarray) -> np.ndarray:
    """Form and repetition of each text: no feature depends on its language's vocabulary."""
    n = len(offs) - 1
    rows = np.repeat(np.arange(n), np.diff(offs))
    shares = np.bincount(rows * (len(_CLASSES) + 1) + _CLASS[data], minlength=n * (len(_CLASSES) + 1)).reshape(n, -1)[:, :-1]
    starts, ends, first = find_words(data, offs, ALNUM)
    count = np.diff(first)
    row = np.repeat(np.arange(n), count)
    words = hash_spans(data, starts, ends)
    some = np.maximum(count, 1)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    pairs = np.flatnonzero(row[1:] == row[:-1]) if len(row) else np.zeros(0, np.int64)
    length = ends - starts
    out = np.column_stack([
        shares / np.maximum(np.diff(offs), 1)[:, None],
        np.log1p(count),
        np.bincount(row, length, n) / some,
        np.bincount(row[length <= 3], minlength=n) / some,
        np.bincount(row[length >= 12], minlength=n) / some,
        np.bincount(row[same], minlength=n) / some,
        _distinct_share(words, row, n),
        _distinct_share(hash_sequences(words, pairs, pairs + 2), row[pairs], n),
        count > 0,
    ])
    return out.astype(np.float32)


@F.arrow_udf(T.ArrayType(T.FloatType()))
def features_of(texts: pa.Array) -> pa.Array:
    x = np.concatenate([np.zeros((0, N_FEATURES), np.float32), *(text_features(d, o) for _, _, d, o in blocks(texts))])
    return pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, N_FEATURES), pa.int32()), pa.array(x.ravel()))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES).astype(float)


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


@dataclass
class QualityModel:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logit(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d

    def score(self, features: str | Column) -> Column:
        """The probability, 0 to 1, that a text with these ``text_features`` is good."""

        @F.arrow_udf("double")
        def run(x: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.logit(_matrix(x))))

        return run(F.col(features) if isinstance(features, str) else features)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS, seed: int = 7) -> QualityModel:
    """Minimise the non-negative risk of learning from positive and unlabelled rows.

    The unlabelled rows' loss as negatives also counts the positives among them; ``prior``
    times the positives' loss as negatives takes that part away. Where the difference falls
    below zero the model has begun to fit single rows, and the step goes back instead."""
    everything = np.concatenate([positive, unlabelled])
    mean, scale = everything.mean(axis=0), everything.std(axis=0) + 1e-3
    rng = np.random.default_rng(seed)
    w = [rng.normal(0, 0.3, (positive.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.array(np.log(prior / (1 - prior)))]
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    x = np.concatenate([p, u])
    first, second = [np.zeros_like(v) for v in w], [np.zeros_like(v) for v in w]
    for step in range(1, steps + 1):
        h = np.tanh(x @ w[0] + w[1])
        z = h @ w[2] + w[3]
        zp, zu = z[:len(p)], z[len(p):]
        negative = softplus(zu).mean() - prior * softplus(zp).mean()
        good = -prior * sigmoid(-zp) / len(p)
        bad = np.concatenate([-prior * sigmoid(zp) / len(p), sigmoid(zu) / len(u)])
        g = np.concatenate([good, np.zeros(len(u))]) + bad if negative >= 0 else -bad
        back = g[:, None] * w[2] * (1 - h * h)
        grads = [x.T @ back + 1e-4 * w[0], back.sum(axis=0), h.T @ g + 1e-4 * w[2], g.sum()]
        for k, slope in enumerate(grads):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope * slope
            w[k] = w[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w)


def fit_quality(trusted: DataFrame, unlabelled: DataFrame, prior: float,
                positives: int = FIT_POSITIVES, background: int = FIT_UNLABELLED) -> QualityModel:
    """Fit on up to ``positives`` trusted and ``background`` unlabelled rows of ``text_features``
    (column ``x``), chosen by a hash of the row, so that copies of a text with ids of their own
    count in proportion. ``prior`` is the estimated share of good texts among the
    unlabelled ones. If either side has no rows, every text scores ``prior``."""
    prior = min(max(prior, 0.01), 0.99)
    samples = []
    for rows, most in ((trusted, positives), (unlabelled, background)):
        sample = rows.orderBy(F.xxhash64(*rows.columns)).limit(most).select("x").toArrow()
        samples.append(_matrix(sample.column(0).combine_chunks()))
    if not len(samples[0]) or not len(samples[1]):
        zero = np.zeros((N_FEATURES, 1))
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), [zero, np.zeros(1), np.zeros(1), np.array(np.log(prior / (1 - prior)))])
    return fit_positive_unlabelled(*samples, prior)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by what is known of some of them.

    ``labels`` has the ids of judged texts with ``quality`` 1 (good) or 0; null ids and
    qualities are ignored. Good ones are the trusted texts, all of ``docs`` is the unlabelled
    side, and the share of good ones among the judged estimates the prior. Returns the id and
    ``score`` for each row of ``docs``, repeated rows included. Null and empty texts are scored
    by their features like any other. With no labels every score is one half; an empty table
    gives no rows. Other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    path = workspace(spark, "quality")
    docs.select(F.col(id_col).alias("id"), features_of(F.col(text_col)).alias("x")).write.parquet(path)
    rows = spark.read.parquet(path)
    known = labels.where(F.col("quality").isNotNull()).select(F.col(id_col).alias("id"), "quality")
    prior = known.agg(F.avg("quality")).first()[0]
    trusted = rows.join(known.where("quality = 1"), "id", "left_semi")
    model = fit_quality(trusted, rows, 0.5 if prior is None else prior)
    return rows.select(F.col("id").alias(id_col), model.score("x").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document. A third of the ids is held out: their labels are never read
    by the fit, so that ``held_out`` rows measure the scores."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
