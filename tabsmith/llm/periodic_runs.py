"""Word sequences that repeat themselves back to back, such as looping or templated text."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tabsmith.llm.textblocks import blocks, find_words, hash_spans, prefix_sums
from tabsmith.session import ship_package

TILE_WORDS = 4096
MIN_WORDS = 6
MIN_REPEATS = 4

_EXACT = np.arange(256, dtype=np.uint8)
_WORD = np.ones(256, bool)
_WORD[9:14] = _WORD[32] = False


def tiles(low: np.ndarray, high: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the stretches [low, high) into overlapping tiles for periods from ``octave`` to twice
    that. Returns the tiles' ends and the stretch of each. Neighbours share 6 * octave words."""
    size, shared = max(TILE_WORDS, 16 * octave), 6 * octave
    n = 1 + np.maximum(0, -(-(high - low - size) // (size - shared)))
    of = np.repeat(np.arange(len(low)), n)
    start = low[of] + (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)) * (size - shared)
    return start, np.minimum(start + size, high[of]), of


def tile_runs(words: np.ndarray, start: np.ndarray, end: np.ndarray, octave: int) -> tuple[np.ndarray, ...]:
    """Find the stretches in each tile in which words ``period`` apart are equal, for periods from
    ``octave`` to twice that, if they hold at least four periods.

    Boundaries stand every 2 * octave words. Such a stretch reaches at least ``octave`` words
    beyond the first boundary that has a whole period of it on its left. So each boundary is
    compared with the words one period before it: the Z-values of the boundary, how far the two
    agree to the right and to the left, give the ends of the stretch. Returns the tile, the
    period, and the ends of each."""
    gap = 2 * octave
    n = np.maximum(0, (end - start - octave) // gap)
    tile = np.repeat(np.arange(len(start)), n)
    at = start[tile] + gap * (1 + np.arange(len(tile)) - np.repeat(np.cumsum(n) - n, n))
    periods = np.arange(octave, gap)
    k, p = np.nonzero(words[at][:, None] == words[at[:, None] - periods])
    tile, at, period = tile[k], at[k], periods[p]
    total, scale = prefix_sums(words)

    def same(a: np.ndarray, size: np.ndarray | int, period: np.ndarray) -> np.ndarray:
        b = a - period
        return (total[a + size] - total[a]) * scale[a] == (total[b + size] - total[b]) * scale[b]

    def reach(most: np.ndarray, side: int) -> np.ndarray:
        """Longest agreement of up to ``most`` words to the right (1) or left (-1)."""
        far = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            more = far + (1 << bit)
            fits = np.flatnonzero(more <= most)
            begin = at[fits] if side > 0 else at[fits] - more[fits]
            good = fits[same(begin, more[fits], period[fits])]
            far[good] = more[good]
        return far

    near = same(at, octave, period)
    tile, at, period = tile[near], at[near], period[near]
    left = reach(np.minimum(gap, at - period - start[tile]), -1)
    first = left < gap  # otherwise an earlier boundary finds it
    tile, at, period, left = tile[first], at[first], period[first], left[first]
    right = reach(end[tile] - at, 1)
    return tile, period, at - period - left, at + right


def stitch(text: np.ndarray, period: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join the stretches of one text and period that continue each other, and keep those that are
    long enough, each with its smallest period. Ordered by text, start and period."""
    order = np.lexsort((end, start, period, text))
    text, period, start, end = (a[order] for a in (text, period, start, end))
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (period[1:] != period[:-1])
    far = np.cumsum(new) * (end.max(initial=0) + 1)
    reached = np.maximum.accumulate(end + far) - far
    new[1:] |= start[1:] > reached[:-1] - period[1:]
    head = np.flatnonzero(new)
    text, period, start, end = text[head], period[head], start[head], np.maximum.reduceat(end, head) if len(head) else end
    length = end - start
    keep = np.flatnonzero(length >= np.maximum(MIN_WORDS, MIN_REPEATS * period))
    keep = keep[np.lexsort((period[keep], length[keep], start[keep], text[keep]))]
    same = np.zeros(len(keep), bool)
    same[1:] = (text[keep][1:] == text[keep][:-1]) & (start[keep][1:] == start[keep][:-1]) & (length[keep][1:] == length[keep][:-1])
    keep = keep[~same]
    keep = keep[np.lexsort((length[keep], period[keep], start[keep], text[keep]))]
    return text[keep], start[keep], period[keep], length[keep]


def _stretches(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repeating stretches within the tiles of each text; those cut off by a tile's end too."""
    starts, ends, first = find_words(data, offs, _WORD)
    words = hash_spans(data, starts, ends, _EXACT)
    octave, found = 1, [np.zeros((4, 0), np.int64)]
    while len(rows := np.flatnonzero(np.diff(first) >= max(MIN_WORDS, MIN_REPEATS * octave))):
        low, high = first[rows], first[rows + 1]
        start, end, of = tiles(low, high, octave)
        tile, period, a, b = tile_runs(words, start, end, octave)
        text = of[tile]
        cut = ((a == start[tile]) & (a > low[text])) | ((b == end[tile]) & (b < high[text]))
        keep = (b - a >= np.maximum(MIN_WORDS, MIN_REPEATS * period)) | (cut & (b - a >= 6 * octave))
        text, period, a, b = text[keep], period[keep], a[keep], b[keep]
        found.append(np.stack([rows[text], period, a - low[text], b - low[text]]))
        octave *= 2
    return tuple(np.concatenate(found, axis=1))


_RUN = pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())])
_RUN_TYPE = T.StructType().add("start", T.LongType()).add("period", T.LongType()).add("length", T.LongType())


@F.arrow_udf(T.StructType().add("runs", T.ArrayType(_RUN_TYPE)).add("collapsed", T.StringType()))
def _collapse(texts: pa.Array) -> pa.Array:
    """The runs of each text, and its words without the later repetitions."""
    runs, sizes = [pa.array([], _RUN)], [np.zeros(1, np.int64)]
    for _, _, data, offs in blocks(texts):
        text, *run = stitch(*_stretches(data, offs))
        runs.append(pa.StructArray.from_arrays([pa.array(a) for a in run], fields=list(_RUN)))
        sizes.append(np.bincount(text, minlength=len(offs) - 1))
    ends = np.cumsum(np.concatenate(sizes))
    found, out = pa.concat_arrays(runs), []
    start, period, length = (a.to_numpy() for a in found.flatten())
    for text, a, b in zip(texts.cast(pa.binary()), ends.tolist(), ends[1:].tolist()):
        words = (text.as_py() or b"").split()
        if b > a:
            keep = np.ones(len(words), bool)
            for i in range(a, b):
                keep[start[i] + period[i]:start[i] + length[i]] = False
            words = compress(words, keep)
        out.append(b" ".join(words).decode() if text.is_valid else None)
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), pa.array(out, pa.string())], ["runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All stretches of a text that repeat the same words at least four times in a row, a row each;
    see ``collapse_periodic_runs``.

    Returns ``id``, ``text_hash`` (XXH64 of the text, as documents may share an id), ``start``
    (number of its first word, from 0), ``length`` and ``period``. Repeated rows give each run once,
    and other columns are ignored."""
    found = collapse_periodic_runs(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text")
    return found.select("id", F.xxhash64("text").alias("text_hash"), F.explode("runs").alias("run")).select(
        "id", "text_hash", "run.start", "run.length", "run.period").distinct()


def collapse_periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep one repetition of each periodic run.

    A run is a stretch of words, between ASCII white space, in which words ``period`` apart are
    equal, and which can't be extended. It has at least six words and four periods; the last
    repetition may be cut short. Of all periods of a stretch only the smallest counts.

    For each octave of periods a text is cut into overlapping tiles, long enough to hold
    several repetitions, and each tile is solved on its own. Stretches that continue each other
    are then joined, by text and period. All this happens where the text lies; nothing is shuffled.

    Returns all rows and columns of ``docs``, with ``runs``, an array of structs ``start``,
    ``period`` and ``length`` ordered by start and period (empty if there are none), and
    ``collapsed``, the words left when each run is cut down to its first period, with one space
    between them. Columns of these names are replaced. A null text stays null; null, empty and
    short texts have no runs. Words are compared by 64-bit hashes."""
    ship_package(docs.sparkSession)
    found = docs.drop("runs", "collapsed").withColumn("__found", _collapse(F.col(text_col)))
    return found.withColumn("runs", F.col("__found.runs")).withColumn("collapsed", F.col("__found.collapsed")).drop("__found")
