"""Spelling variants: rare words that are one edit away from a much more frequent one."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tabsmith.session import ship_package, workspace

LEVELS = 16  # groups of letters whose counts lead through the trie
BUCKET_WORDS = 20_000  # words that one task searches, on average
STEPS = 100_000  # search states that are followed at once
_MOST = 250  # counts above this are taken as equal


def word_occurrences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_letters: int = 7) -> DataFrame:
    """Each run of at least ``min_letters`` Latin letters in a text, as often as it occurs, with the
    document's id. A-Z become lower case. Null texts have none."""
    run = F.explode(F.regexp_extract_all(text_col, F.lit(f"([A-Za-zÀ-ÿ]{{{min_letters},}})")))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(id_col, run.alias("word")).withColumn("word", F.translate("word", capitals, capitals.lower()))


def letter_counts(words: list[str]) -> np.ndarray:
    """How many letters of each of LEVELS groups a word has; a letter's code point tells its group."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    counts = np.bincount(row * LEVELS + codes % LEVELS, minlength=len(words) * LEVELS)
    return np.minimum(counts, _MOST).reshape(-1, LEVELS).astype(np.int64)


def word_ends(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and the last characters of each word, up to three, as numbers, and its length. An
    edit leaves at least one half of a word as it is, so near words agree in one of the two."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    size = np.array([len(w) for w in words], np.int64)
    end = np.cumsum(size)
    heads, tails = np.zeros((2, len(words)), np.int64)
    for k in range(min(3, size.min() // 2) if len(size) else 0):
        heads = heads << 21 | codes[end - size + k]
        tails = tails << 21 | codes[end - 1 - k]
    return heads, tails, size


def branches(counts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a search for each word can be after the first ``depth`` levels of the trie: the word's
    row, the counts passed, and what is spent: 0 nothing, 1 a surplus, 2 a surplus and a deficit."""
    rows, paths, spent = [np.arange(len(counts))], [counts], [np.zeros(len(counts), np.int64)]
    for i in range(depth):
        more = counts.copy()
        more[:, i] += 1
        rows.append(rows[0])
        paths.append(more)
        spent.append(np.ones(len(counts), np.int64))
        for j in range(i + 1, depth):
            has = np.flatnonzero(counts[:, j])
            swapped = more[has]
            swapped[:, j] -= 1
            rows.append(has)
            paths.append(swapped)
            spent.append(np.full(len(has), 2))
    return np.concatenate(rows), np.concatenate(paths), np.concatenate(spent)


def _scatter(depth: int, buckets: int):
    """Batch function: send each word to the buckets of all branches that its search can reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radix = np.uint64(_MOST + 2) ** np.arange(depth, dtype=np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 10_000):
                part = batch.slice(at, 10_000)
                rows, paths, spent = branches(letter_counts(part.column("word").to_pylist()), depth)
                prefix = (paths[:, :depth].astype(np.uint64) * radix).sum(axis=1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                bucket = (prefix >> np.uint64(33)) % np.uint64(buckets)
                found = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket.astype(np.int64)), found.column("word"), found.column("n"), pa.array(spent.astype(np.int8)),
                    pa.FixedSizeListArray.from_arrays(pa.array(paths[:, :depth].ravel().astype(np.int16)), depth).cast(pa.list_(pa.int16()))],
                    ["bucket", "word", "n", "spent", "path"])

    return run


def one_edit(a: str, b: str) -> bool:
    """Whether ``b`` is ``a`` with exactly one character replaced or inserted."""
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return at < len(a) and a[at + 1:] == b[at + 1:]
    return len(b) == len(a) + 1 and a[at:] == b[at + 1:]


class CountTrie:
    """Words arranged by their letter counts, one level for each group of letters."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort(counts.T[::-1])
        node, self.keys = np.zeros(len(counts), np.int64), []
        for level in range(LEVELS):
            keys, node = np.unique(node << 8 | counts[self.order, level], return_inverse=True)
            self.keys.append(keys)
        self.first = np.searchsorted(node, np.arange(node[-1] + 2 if len(node) else 1))

    def search(self, counts: np.ndarray, spent: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth first, follow each row of ``counts`` to all leaves that differ by one surplus and
        then one deficit at most; the first ``depth`` levels must agree. Yields pairs of a row
        and a word of the trie. Rows of equal counts meet each other twice."""
        todo = [(0, np.arange(a, min(a + STEPS, len(counts))), np.zeros(min(STEPS, len(counts) - a), np.int64), spent[a:a + STEPS])
                for a in range(0, len(counts), STEPS)]
        while todo:
            level, row, node, used = todo.pop()
            if level == LEVELS:
                size = self.first[node + 1] - self.first[node]
                at = np.repeat(self.first[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
                yield np.repeat(row, size), self.order[at]
                continue
            found = []
            for change, before in ((0, None), (1, 0), (-1, 1)):
                if change and level < depth:
                    continue
                count = counts[row, level] + change
                take = np.flatnonzero((count >= 0) & (True if before is None else used == before))
                key = node[take] << 8 | count[take]
                child = np.searchsorted(self.keys[level], key)
                hit = self.keys[level][np.minimum(child, len(self.keys[level]) - 1)] == key
                found.append((row[take][hit], child[hit], used[take][hit] + (change != 0)))
            row, node, used = (np.concatenate(c) for c in zip(*found))
            todo += [(level + 1, row[a:a + STEPS], node[a:a + STEPS], used[a:a + STEPS]) for a in range(0, len(row), STEPS)]


def _matcher(depth: int):
    """Group function: the pairs of words in one bucket that are one edit apart."""

    def run(table: pa.Table) -> pa.Table:
        words, n = table.column("word").to_pylist(), table.column("n").to_pylist()
        spent = table.column("spent").to_numpy().astype(np.int64)
        counts = letter_counts(words)
        counts[:, :depth] = table.column("path").combine_chunks().flatten().to_numpy().reshape(-1, depth)
        own = np.flatnonzero(spent == 0)  # each word comes once with nothing spent
        heads, tails, size = word_ends(words)
        pairs = []
        for seeker, found in CountTrie(counts[own]).search(counts, spent, depth) if len(own) else ():
            found = own[found]
            close = np.flatnonzero((heads[seeker] == heads[found]) | (tails[seeker] == tails[found]))
            seeker, found = seeker[close], found[close]
            twice = (spent[seeker] == 0) & (size[seeker] == size[found]) & (counts[seeker] == counts[found]).all(axis=1)
            once = ~twice | (seeker < found)
            pairs += [(words[i], n[i], words[j], n[j]) for i, j in zip(seeker[once].tolist(), found[once].tolist()) if one_edit(words[i], words[j])]
        columns = list(zip(*pairs)) or [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))],
                        ["a", "a_n", "b", "b_n"])

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) that differ by one inserted, deleted or replaced
    character, each once, as ``a``, ``a_n``, ``b`` and ``b_n``.

    Such words' letter counts differ by at most one letter too many in one group and one too few
    in another. The top of the trie of counts is dealt out over tasks: every word is sent to
    each branch its search can reach there, and goes on inside the task. The more words there
    are, the more levels are dealt out, so that a task's share stays the same."""
    buckets = max(1, math.ceil(words.count() / BUCKET_WORDS))
    depth = min(LEVELS, math.ceil(math.log(4 * buckets, 2.5)))
    ship_package(words.sparkSession)
    sent = words.select("word", "n").mapInArrow(_scatter(depth, buckets), "bucket long, word string, n long, spent byte, path array<short>")
    return sent.groupBy("bucket").applyInArrow(_matcher(depth), "a string, a_n long, b string, b_n long")


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the last form, ``root``. Chains must have an end. Each pass
    doubles the steps taken at once."""
    spark, base, step = links.sparkSession, workspace(links.sparkSession, "forms"), 0
    now = links.select("word", F.col("form").alias("root"))
    while True:
        now.write.parquet(f"{base}/{step}")
        now = spark.read.parquet(f"{base}/{step}")
        following = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(following, "root", "left_semi").isEmpty():
            return now
        now = now.join(following, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        step += 1


def group_spellings(occurrences: DataFrame, word_col: str = "word", min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Find the usual form of each word that is rare beside a near word.

    ``occurrences`` holds one row for each time a word occurs. Words count if they have at least
    ``min_letters`` characters and occur ``min_count`` times or more. Two words are near if one
    inserted, deleted or replaced character makes them equal. A word's ``form`` is its most
    frequent near word (of equals, the first by code point) if that occurs at least ``ratio``
    times as often, else null; ``root`` is the end of the chain of forms, or the word itself.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (near words) and ``form_n``
    (the form's occurrences). Null words and other columns are ignored. An empty table gives no
    rows."""
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms could go round in circles")
    spark, base = occurrences.sparkSession, workspace(occurrences.sparkSession, "spelling")
    occurrences.where(F.length(word_col) >= min_letters).groupBy(F.col(word_col).alias("word")).agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count).write.parquet(f"{base}/words")
    words = spark.read.parquet(f"{base}/words")
    near_words(words).write.parquet(f"{base}/near")
    pairs = spark.read.parquet(f"{base}/near")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("rank"), F.col("b").alias("form")).alias("near")).union(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("rank"), F.col("a").alias("form")).alias("near")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    known = words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("near.rank") >= ratio * F.col("n"), -F.col("near.rank")))
    known.select("word", F.when(F.col("form_n").isNotNull(), F.col("near.form")).alias("form"), "n",
                 F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n").write.parquet(f"{base}/forms")
    forms = spark.read.parquet(f"{base}/forms")
    roots = last_forms(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
