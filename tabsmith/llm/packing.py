"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F, types as T

from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

WINDOW = 2048
END_TOKEN = 1
WORDS_HELD = 600_000  # words whose ids a worker remembers; beyond that it starts afresh
TEXT_BYTES = 1 << 20  # longer texts are split into words bit by bit
RANK_BITS = 48
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_MARK = re.compile(rb"(?<=[A-Za-z])([.,;:!?])(?=[ \n]|$)")
# Byte-level tokenizers write the bytes that aren't visible in Latin-1 as the characters from 256 on.
_VISIBLE = {byte: 256 + k for k, byte in enumerate([*range(33), *range(127, 161), 173])}
_SPACE = re.compile(rb"[ \t\n\v\f\r]")


class WordIds(dict):
    """Numbers the words of texts and knows the token ids of each.

    The tokenizer must not join characters across white space. The ids of a text are then those
    of its words, one after the other, and each word needs to be encoded only once."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Some tokenizers do nothing to a word of Latin letters but lower its case and write its bytes
        # as visible characters, and cut off marks behind it. Their model can be asked directly, which
        # takes a third of the time, and a word is the same with and without a mark.
        self.direct = all(self._whole(w + mark) == self._letters(w) + self._whole(mark)
                          for w in ("Tokens", "incomprehensibly", "Éàßcole") for mark in ("", *".,;:!?"))
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids, self.ends = array("I"), array("q", [0])

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        visible = word.lower().encode().decode("latin-1").translate(_VISIBLE)
        return [token.id for token in self.tokenizer.model.tokenize(visible)]

    def __missing__(self, word: bytes) -> int:
        if self.direct and word.isalpha():  # true of A-Z and a-z only
            ids = [token.id for token in self.tokenizer.model.tokenize(word.lower().decode())]
        else:
            text = word.decode()
            ids = self._letters(text) if self.direct and _LETTERS.fullmatch(text) else self._whole(text)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self[word] = number = len(self)
        return number

    def encode(self, text: bytes) -> np.ndarray:
        """All token ids of a text."""
        out, at = [], 0
        while at < len(text):
            space = _SPACE.search(text, at + TEXT_BYTES)
            end = space.start() if space else len(text)
            if len(self) > WORDS_HELD:
                self.forget()
            part = text[at:end]
            words = (_MARK.sub(rb" \1", part) if self.direct else part).split()
            numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            ends = np.frombuffer(self.ends, np.int64)
            size = ends[numbers + 1] - ends[numbers]
            inside = np.arange(size.sum()) + np.repeat(ends[numbers] - np.cumsum(size) + size, size)
            out.append(np.frombuffer(self.ids, np.uint32)[inside] if len(inside) else np.zeros(0, np.uint32))
            at = end
        return np.concatenate(out) if out else np.zeros(0, np.uint32)


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The words a Python worker knows; they serve all tasks that it runs."""
    return WordIds(tokenizer_file)


_PIECE = "part int, start long, length int, rank long, doc_tokens long, ids array<int>"


def _cutter(tokenizer_name: str, tokenizer_dir: str | None, window: int, end_token: int):
    """Batch function: tokenise texts and cut each into full windows and a rest. Pieces of equal
    length are numbered within the task, in ``rank``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        words = word_ids(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer_name))
        part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)

        def table(doc: pa.Array, held: list[tuple]) -> pa.RecordBatch:
            row, start, length, rank, total = (np.array([h[k] for h in held], np.int64) for k in range(5))
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            ids = pa.array(np.concatenate([h[5] for h in held]).astype(np.int32))
            return pa.RecordBatch.from_arrays([
                doc.take(pa.array(row)), pa.array(np.full(len(row), part, np.int32)), pa.array(start), pa.array(length.astype(np.int32)),
                pa.array(rank), pa.array(total), pa.ListArray.from_arrays(pa.array(ends), ids)],
                ["id", "part", "start", "length", "rank", "doc_tokens", "ids"])

        for batch in batches:
            held, size = [], 0
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                ids = np.append(words.encode(text.as_py() or b""), np.uint32(end_token))
                for at in range(0, len(ids), window):
                    piece = ids[at:at + window]
                    held.append((row, at, len(piece), seen[len(piece)], len(ids), piece))
                    seen[len(piece)] += 1
                    size += len(piece)
                    if size > 1 << 20:
                        yield table(batch.column("id"), held)
                        held, size = [], 0
            if held:
                yield table(batch.column("id"), held)

    return run


class Capacities:
    """A segment tree over the room left in open windows; finds the tightest one that fits."""

    def __init__(self, most: int):
        self.size = 1 << int(most).bit_length()
        self.open = [False] * (2 * self.size)

    def mark(self, room: int, is_open: bool) -> None:
        at = room + self.size
        self.open[at] = is_open
        while at > 1:
            at //= 2
            self.open[at] = self.open[2 * at] or self.open[2 * at + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest room of an open window that is at least ``need``."""
        at = need + self.size
        if self.open[at]:
            return need
        while at > 1:
            if at % 2 == 0 and self.open[at + 1]:
                at += 1
                while at < self.size:
                    at = 2 * at if self.open[2 * at] else 2 * at + 1
                return at - self.size
            at //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length into windows, longest pieces first, each into
    the open window with the least room that holds it.

    Windows with equal contents are kept as one range of sequence numbers, and pieces of equal
    length fill them together. The work therefore depends on the number of lengths and not on
    that of the pieces: whenever a range takes pieces, its room at least halves.

    Returns runs (length, first, each, sequence, offset): the pieces of that length ranked
    from ``first`` on lie ``each`` to a window, from ``offset`` on, in sequences from
    ``sequence`` on."""
    runs, ranges, tree, last = [], {}, Capacities(window), 0

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            ranges.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, first = window, last
                n = -(-left // (window // length))
                last += n
            else:
                first, n = ranges[room].pop()
                if not ranges[room]:
                    tree.mark(room, False)
            each = room // length
            full = min(n, left // each)
            rest = left - full * each if full < n else 0  # these fill one more window in part
            if full:
                runs.append((length, rank, each, first, window - room))
                keep(room - each * length, first, full)
            if rest:
                runs.append((length, rank + full * each, rest, first + full, window - room))
                keep(room - rest * length, first + full, 1)
            keep(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + full * each + rest, left - full * each - rest
    return runs


def _placer(runs: list[tuple[int, int, int, int, int]]):
    """Column function: the sequence and the offset of the piece with a given length and rank."""
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    keys = table[:, 0] << RANK_BITS | table[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (length, rank))
        run = table[np.searchsorted(keys, size << RANK_BITS | rank, side="right") - 1]
        turn = rank - run[:, 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + turn // run[:, 2]), pa.array(run[:, 4] + turn % run[:, 2] * size)],
                                          names=["sequence_id", "offset"])

    return place


def pack_documents(docs: DataFrame, tokenizer_name: str, tokenizer_dir: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", window: int = WINDOW, end_token: int = END_TOKEN) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``window`` tokens.

    Each document's ids end with ``end_token``. A document longer than a window is first cut
    into full windows and a rest; all rests are packed by best-fit decreasing, so no other
    document is cut. ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR of the
    executors.

    Returns one row per piece: the document's id, ``start`` (tokens of the document before the
    piece), ``length``, ``ids``, ``doc_tokens`` (tokens of the whole document), ``sequence_id``
    and ``offset`` in that sequence. Offsets leave no gaps. Other columns of ``docs`` are ignored.
    A null or empty text is a document of one token. Null ids stay null, and repeated rows are
    packed as often as they occur. An empty table gives no rows.

    Only the number of pieces of each length and the runs made from them pass through the driver;
    both are bounded by the window, not by the number of documents."""
    spark = docs.sparkSession
    ship_package(spark)
    path = workspace(spark, "packing")
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType)] + T.StructType.fromDDL(_PIECE).fields)
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _cutter(tokenizer_name, tokenizer_dir, window, end_token), schema).write.parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = counts.select("length", "part", before.alias("before"))
    totals = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    place = _placer(best_fit_decreasing(totals, window))
    placed = pieces.join(offsets, ["length", "part"]).withColumn("at", place("length", F.col("before") + F.col("rank")))
    return placed.select(
        F.col("id").alias(id_col), "start", F.col("length").cast("long").alias("length"), "ids", "doc_tokens", "at.sequence_id", "at.offset")


@F.arrow_udf(T.LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """CRC-32 of token ids, each as four little-endian bytes."""
    import zlib

    flat = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
    ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))])
    return pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])], pa.int64())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), "word_bpe_49k.json")
    return pieces.select("doc_id", "start", "length", ids_crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
