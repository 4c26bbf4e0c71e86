"""Removal of repeated and nearly repeated lines across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from tabsmith.llm.components import connected_components
from tabsmith.llm.textblocks import ALNUM, blocks, find_words, hash_sequences, hash_spans, majority_bits, mix
from tabsmith.session import ship_package, workspace
from tabsmith.sources.tables import read_table

MIN_WORDS = 3
PAIR_KEYS = 10
SIMILARITY = 0.8
# Lines with an edit similarity of 0.8 have SimHashes about 13 bits apart, others about 30. Where one
# word is exchanged for another all through a long line, they can be further apart and are missed, but
# only in groups that are compared as a whole.
MAX_BITS = 26
LARGE_GROUP = 64  # groups of at least this size are compared later, in cells
CELL_LINES = 2000  # more lines than this under one key are compared in several tasks

_LINE = pa.struct([("pos", pa.int32()), ("hash", pa.int64()), ("sim", pa.int64()), ("words", pa.binary())])
_LINE_TYPE = T.StructType().add("pos", T.IntegerType()).add("hash", T.LongType()).add("sim", T.LongType()).add("words", T.BinaryType())


@F.arrow_udf(T.ArrayType(_LINE_TYPE))
def scan_lines(texts: pa.Array) -> pa.Array:
    """Each text's lines that have words, with a hash of the normalised line, its SimHash and 16
    bits for each word."""
    parts, sizes = [], []
    for _, _, data, offs in blocks(texts):
        starts, ends, first = find_words(data, offs, ALNUM)
        words = hash_spans(data, starts, ends)
        breaks = np.flatnonzero(data == 10)
        cuts = np.union1d(offs[:-1][np.diff(offs) > 0], breaks + 1)  # where lines start
        cuts = cuts[cuts < len(data)]
        head = np.searchsorted(starts, np.append(cuts, len(data)))
        row = np.searchsorted(offs, cuts, side="right") - 1
        pos = np.searchsorted(breaks, cuts) - np.searchsorted(breaks, offs[row])
        use = np.flatnonzero(np.diff(head))
        low, high = head[use], head[use + 1]
        hashes = hash_sequences(words, low, high)
        sims = majority_bits(words, head)[use]
        short = (words & np.uint64(0xFFFF)).astype("<u2")
        raw = short.tobytes()
        codes = pa.array([raw[2 * a:2 * b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())
        parts.append(pa.StructArray.from_arrays(
            [pa.array(pos[use], pa.int32()), pa.array(hashes.view(np.int64)), pa.array(sims.view(np.int64)), codes], fields=list(_LINE)))
        sizes.append(np.bincount(row[use], minlength=len(offs) - 1))
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
    values = pa.concat_arrays(parts) if parts else pa.array([], _LINE)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def edit_distance(a: list[int], b: list[int]) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``; one column of the
    usual table is held in the bits of an integer."""
    if not a or not b:
        return len(a) + len(b)
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    up, down = full, 0
    for y in b:
        same = where.get(y, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right = (down | ~(diagonal | up)) << 1 | 1
        up, down = ((up & diagonal) << 1 | ~(diagonal | right)) & full, right & diagonal
    return len(b) + up.bit_count() - (down & full).bit_count()


def similar(a: bytes, b: bytes, least: float) -> bool:
    """Whether two lines' edit similarity over words, 1 - edits / longer length, is ``least``."""
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    most = (1 - least) * max(len(x), len(y)) + 1e-9
    if abs(len(x) - len(y)) > most:
        return False
    if len(x) > len(y):
        x, y = y, x
    # Replacements and one gap are enough for most pairs: up to some word the lines are compared
    # from their starts, and after it from their ends.
    gap = len(y) - len(x)
    head, tail = x != y[:len(x)], x != y[gap:]
    edits = np.cumsum(head) - np.cumsum(tail)
    if min(0, edits.min(initial=0)) + np.count_nonzero(tail) + gap <= most:
        return True
    start = int(head.argmax())  # equal words at both ends cost nothing
    end = min(int(tail[::-1].argmax()), len(x) - start)
    return edit_distance(x[start:len(x) - end].tolist(), y[start:len(y) - end].tolist()) <= most


def _groups(batches: Iterator[pa.RecordBatch], column: str, most: int | None = None) -> Iterator[pa.Table]:
    """Cut sorted batches into runs of whole groups of equal ``column``. A group of over
    ``most`` rows comes in several tables, each of which repeats the last rows before it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif held and held[-1].column(column)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
        if most and sum(b.num_rows for b in held) > most:
            yield pa.Table.from_batches(held)
            held = [held[-1].slice(max(0, held[-1].num_rows - LARGE_GROUP))]
    if held:
        yield pa.Table.from_batches(held)


def _codes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit word codes of all lines in one array, and where each line starts."""
    _, offsets, data = words.buffers()
    offs = np.frombuffer(offsets, np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[offs[0]:offs[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw.view("<u2"), (offs - offs[0]) // 2


def _code_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        total += np.bincount(_codes(batch.column("words"))[0], minlength=1 << 16)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["code", "n"])


def code_weights(lines: DataFrame) -> np.ndarray:
    """How common each 16-bit word code is in ``lines``: the bits of its count, less half those of
    the count of all words. The weights of two words thus add up to the bits of how often they
    would stand side by side by chance."""
    counts = lines.select("words").mapInArrow(_code_counts, "code int, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    weights, n = np.zeros(1 << 16), counts["n"].to_numpy()
    weights[counts["code"].to_numpy()] = np.log2(n) - np.log2(max(n.sum(), 1)) / 2
    return weights


def line_keys(words: pa.Array, sims: np.ndarray, weights: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which each line meets similar ones, and the row of each key.

    The two halves of the SimHash are keys: of lines whose SimHashes differ in one bit, one half is
    equal. Most similar lines of usual length lie further apart. These meet under pairs of
    adjacent words, in a random order that is the same for all lines; only pairs of words so common
    that they often meet by chance come last, the commonest at the end. An edit breaks
    two pairs at most, so of n words 2 * (1 - least) * n pairs can be missing in a similar line,
    and one more than that always holds a common one. Long lines take no more than PAIR_KEYS. At a
    similarity of 0.8 half of all pairs are common, and each of these keys with that
    probability, so that about one pair of lines in 500 shares none."""
    codes, offs = _codes(words)
    size = np.diff(offs)
    row = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    inner = np.flatnonzero(row[1:] == row[:-1])
    one, two = codes[inner], codes[inner + 1]
    rank = np.clip(weights[one] + weights[two], 0, 63).astype(np.uint64)
    pair = mix(one.astype(np.uint64) << np.uint64(16) | two) >> np.uint64(32)
    order = np.sort(row[inner] << np.uint64(38) | rank << np.uint64(32) | pair)
    row = (order >> np.uint64(38)).astype(np.int64)
    place = np.arange(len(row)) - np.searchsorted(row, np.arange(len(size)))[row]
    use = place < np.minimum(PAIR_KEYS, np.floor(2 * (1 - least) * size + 1e-9) + 1)[row]
    use[1:] &= order[1:] != order[:-1]
    halves = [mix(half + np.uint64(k << 32)) >> np.uint64(32) for k, half in enumerate((sims >> np.uint64(32), sims & np.uint64(0xFFFFFFFF)), 1)]
    keys = np.concatenate([order[use] & np.uint64(0xFFFFFFFF), *halves])
    return keys.astype(np.uint32).view(np.int32), np.concatenate([row[use], *[np.arange(len(size))] * 2])


def _keyed(weights: np.ndarray, least: float, min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.array(np.unique(batch.column("hash").to_numpy(), return_index=True)[1]))
            size = np.diff(_codes(batch.column("words"))[1])
            batch = batch.take(pa.array(np.flatnonzero(size >= min_words)))
            keys, row = line_keys(batch.column("words"), batch.column("sim").to_numpy().view(np.uint64), weights, least)
            odd, size = odd_words(batch.column("words"))
            hashes = batch.column("hash").to_numpy()[row]
            # The key and half of the line's hash in one number: sorting by one is much faster than by two.
            # The other half goes with the size, as these rows are most of what is shuffled.
            place = keys.astype(np.int64) << 32 | hashes & 0xFFFFFFFF
            rest = hashes >> 32 << 32 | size[row]
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(odd.view(np.int64)[row]), pa.array(rest)], ["place", "odd", "rest"])

    return run


def odd_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each line 64 bits, each set if an odd number of its words fall to it, and its number of words."""
    codes, offs = _codes(words)
    bits = np.uint64(1) << (codes & np.uint16(63)).astype(np.uint64)
    return np.bitwise_xor.reduceat(bits, offs[:-1]) if len(bits) else np.zeros(len(words), np.uint64), np.diff(offs)


def _collisions(least: float):
    """Lines to compare with each other, under a new key for each such group.

    Of the lines under one key, those that may be similar are paired; each pair gets
    the same key wherever it is met, so it is compared once. Where nearly all are alike, the group
    stays whole, as pairs would outnumber the lines. Rows come sorted by ``place``, so by key and line;
    repeated ones count once."""

    def keyed(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column("key", pa.array((batch.column("place").to_numpy() >> 32).astype(np.int32)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(map(keyed, batches), "key", 100_000):
            keys, place, odd, rest = (table.column(c).to_numpy() for c in ("key", "place", "odd", "rest"))
            hashes, words = rest >> 32 << 32 | place & 0xFFFFFFFF, rest & 0xFFFFFFFF
            new = np.append(True, (keys[1:] != keys[:-1]) | (hashes[1:] != hashes[:-1]))
            keys, hashes, odd, words = keys[new], hashes[new], odd[new].view(np.uint64), words[new]
            runs = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            size = np.diff(np.append(runs, len(keys)))
            group = np.repeat(np.arange(len(runs)), size)
            small = size < LARGE_GROUP
            first, second = _close_pairs(odd, words, np.where(small[group], group, -1 - np.arange(len(group))), int(size[small].max(initial=1)), least)
            alike = ~small | (np.bincount(group[first], minlength=len(runs)) > 2 * size)
            single = ~alike[group[first]]
            pairs = np.sort(np.stack([hashes[first[single]], hashes[second[single]]], axis=1), axis=1)
            pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
            pair_key = mix(mix(pairs[:, 0].astype(np.uint64)) + pairs[:, 1].astype(np.uint64))
            whole = np.where(small, np.add.reduceat(mix(hashes.view(np.uint64)), runs), mix(keys[runs].astype(np.uint64)))  # a large group may come in several tables
            kept = alike[group]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.repeat(pair_key, 2), whole[group[kept]]]).view(np.int64)),
                                              pa.array(np.concatenate([pairs.ravel(), hashes[kept]]))], ["key", "hash"])

    return run


def _close_pairs(odd: np.ndarray, size: np.ndarray, group: np.ndarray, largest: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows of one group that may be similar, by their ``odd_words``.

    An inserted or deleted word changes the length by one and one bit, a replaced word up to two
    bits. So no pair is lost whose edits are few enough."""
    found = [np.zeros((2, 0), np.int64)]
    for gap in range(1, largest):
        at = np.flatnonzero(group[gap:] == group[:-gap])
        most = np.floor((1 - least) * np.maximum(size[at], size[at + gap]) + 1e-9)
        longer = np.abs(size[at] - size[at + gap])
        at = at[(longer <= most) & (np.bitwise_count(odd[at + gap] ^ odd[at]) <= 2 * most - longer)]
        found.append(np.stack([at, at + gap]))
    return tuple(np.concatenate(found, axis=1))


def _array(column: pa.ChunkedArray) -> pa.Array:
    whole = column.combine_chunks()
    return whole if isinstance(whole, pa.Array) else pa.concat_arrays(whole.chunks)


def _pair_links(table: pa.Table, first: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links of the cells of two lines that start at the rows ``first``. Most of these lines
    share too few words, which is found for all cells at once."""
    hashes, words = table.column("hash").to_numpy(), _array(table.column("words"))
    flat, offs = _codes(words)
    size = np.diff(offs)

    def tagged(rows: np.ndarray) -> np.ndarray:
        n = size[rows]
        at = np.repeat(offs[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(np.arange(len(rows)), n) << 16 | flat[at]

    x, y = np.sort(tagged(first)), np.sort(tagged(first + 1))
    at = np.searchsorted(x, y)
    shared = np.bincount(y[np.append(x, -1)[at] == y] >> 16, minlength=len(first))
    near = first[shared >= least * np.maximum(size[first], size[first + 1]) - 1e-9].tolist()
    return [(int(hashes[a]), int(hashes[a + 1])) for a in near if similar(words[a].as_py(), words[a + 1].as_py(), least)]


def _verifier(least: float):
    """Links between the lines of each cell, enough to join all that verified pairs connect."""

    def links(table: pa.Table) -> list[tuple[int, int]]:
        hashes, sims = (table.column(c).to_numpy() for c in ("hash", "sim"))
        words = _array(table.column("words"))
        flat, offs = _codes(words)
        codes, sims, size = words.to_pylist(), sims.view(np.uint64), np.diff(offs)
        left, found, known, rest = np.arange(len(hashes)), [], np.zeros(1 << 16, np.int32), flat
        while len(left):
            reached, left, rest = [left[0]], left[1:], rest[size[left[0]]:]  # rest: the words of the lines left
            while reached and len(left):
                x = reached.pop()
                near = np.bitwise_count(sims[left] ^ sims[x]) <= MAX_BITS
                if not near.any():
                    continue
                own = flat[offs[x]:offs[x + 1]]
                known[own] = 1
                shared = np.add.reduceat(known[rest], np.cumsum(size[left]) - size[left])  # each word that x lacks costs an edit
                known[own] = 0
                near &= shared >= least * np.maximum(size[left], size[x]) - 1e-9
                if not near.any():
                    continue
                near[near] = [similar(codes[x], codes[y], least) for y in left[near]]
                found += [(int(hashes[x]), int(hashes[y])) for y in left[near]]
                reached += list(left[near])
                left, rest = left[~near], rest[np.repeat(~near, size[left])]
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, cells[1:] != cells[:-1])), len(cells))
            found = _pair_links(table, cuts[:-1][np.diff(cuts) == 2], least)
            found += [e for a, b in zip(cuts.tolist(), cuts[1:].tolist()) if b - a > 2 for e in links(table.slice(a, b - a))]
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return run


def similar_line_links(lines: DataFrame, least: float = SIMILARITY, min_words: int = MIN_WORDS) -> DataFrame:
    """Link lines (``hash``, ``sim``, ``words``; repeats allowed) whose edit similarity is at least
    ``least``, if they have ``min_words`` words or more.

    Lines meet under the keys of ``line_keys``. Lines that share a key with no partner of
    about the same length and words are dropped before the words are fetched. A key with more than CELL_LINES
    lines left is cut into parts, and each pair of parts is compared in a cell of its own, so
    tasks stay small and no pair is lost. Returns links ``u``, ``v`` (line hashes)."""
    if not 0.75 <= least <= 1:
        raise ValueError("least must be between 0.75 and 1")
    spark = lines.sparkSession
    path = workspace(spark, "line-candidates")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # few bytes, much work: don't merge tasks
    keyed = lines.select("hash", "sim", "words").mapInArrow(_keyed(code_weights(lines), least, min_words), "place bigint, odd bigint, rest bigint")
    keyed.repartition(tasks, F.shiftright("place", 32)).sortWithinPartitions("place").mapInArrow(
        _collisions(least), "key bigint, hash bigint").distinct().write.parquet(path)
    close = spark.read.parquet(path)
    parts = close.groupBy("key").agg(F.ceil(F.count("*") / CELL_LINES).alias("parts"))
    own = F.pmod("hash", "parts")
    celled = close.join(parts, "key").select("hash", F.explode(F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1),
        lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))).alias("cell"))
    met = lines.join(close.select("hash").distinct(), "hash", "left_semi").groupBy("hash").agg(F.first("sim").alias("sim"), F.first("words").alias("words"))
    return (celled.join(met, "hash").select("cell", "hash", "sim", "words")
            .repartition(tasks, "cell").sortWithinPartitions("cell")
            .mapInArrow(_verifier(least), "u bigint, v bigint").distinct())


def cut_lines(texts: pa.Array, drop: pa.Array) -> pa.Array:
    """The texts without the lines at the given positions. Python's copies of them are made for about
    a megabyte at a time."""
    parts = [pa.array([], pa.string())]
    for at, end, _, _ in blocks(texts):
        out = []
        for text, positions in zip(texts[at:end], drop[at:end]):
            text = text.as_py()
            if positions.is_valid and text is not None:
                gone = set(positions.as_py())
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            out.append(text)
        parts.append(pa.array(out, pa.string()))
    return pa.concat_arrays(parts)


@F.arrow_udf(T.StringType())
def without_lines(texts: pa.Array, drop: pa.Array) -> pa.Array:
    return cut_lines(texts, drop)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                          least: float = SIMILARITY) -> DataFrame:
    """Keep one occurrence of each group of equal or similar lines in the whole corpus.

    Lines end at a line feed and are compared by their words: runs of letters, digits and
    non-ASCII characters, without regard to the case of A-Z, spacing or punctuation. Lines
    without words always stay, and those with fewer than ``min_words`` must be equal. Of each
    connected group of lines, the occurrence in the document with the smallest id (null last),
    and there the first, stays.

    Returns all rows and columns of ``docs`` with the text shortened, and ``removed_lines``,
    the number of lines taken out (it replaces a column of that name). Null and empty texts
    stay as they are. Rows that repeat both id and text count as one document. An empty table
    gives no rows."""
    spark = docs.sparkSession
    ship_package(spark)
    base = workspace(spark, "lines")
    docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), scan_lines(F.col(text_col)).alias("l")).select(
        "id", "text_hash", F.posexplode("l").alias("k", "l")).select("id", "text_hash", "l.*").write.parquet(f"{base}/all")
    lines = spark.read.parquet(f"{base}/all")
    place: Column = F.struct(F.col("id").isNull().alias("last"), "id", "text_hash", "pos")
    lines.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("n")).write.parquet(f"{base}/distinct")
    distinct = spark.read.parquet(f"{base}/distinct")
    roots = connected_components(similar_line_links(lines, least, min_words))
    rooted = distinct.select("hash", "kept", "n").join(roots.withColumnRenamed("node", "hash"), "hash", "left").withColumn("root", F.coalesce("root", "hash"))
    kept = rooted.groupBy("root").agg(F.min("kept").alias("kept"), F.sum("n").alias("n")).where("n > 1")
    repeated = rooted.select("hash", "root").join(kept, "root").select("hash", "kept")
    gone = lines.select("hash", place.alias("place")).join(repeated, "hash").where(~F.col("place").eqNullSafe(F.col("kept")))
    drop = gone.groupBy(F.col("place.id").alias("__id"), F.col("place.text_hash").alias("__hash")).agg(F.collect_set("place.pos").alias("__drop"))
    out = docs.drop("removed_lines").withColumn("__text_hash", F.xxhash64(text_col))
    joined = out.join(drop, out[id_col].eqNullSafe(drop["__id"]) & (out["__text_hash"] == drop["__hash"]), "left")
    return joined.withColumn(text_col, without_lines(F.col(text_col), F.col("__drop"))).withColumn(
        "removed_lines", F.coalesce(F.size("__drop"), F.lit(0))).drop("__text_hash", "__id", "__hash", "__drop")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with repeated and nearly repeated lines taken out."""
    out = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "text", "removed_lines")
