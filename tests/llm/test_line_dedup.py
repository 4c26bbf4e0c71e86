import random
import tracemalloc

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from tabsmith.llm import line_dedup
from tabsmith.llm.line_dedup import edit_distance, remove_repeated_lines

SCHEMA = "doc_id long, text string, hash string, removed_lines int"


def clean(spark, texts):
    docs = spark.createDataFrame([(i, t, "h", 5) for i, t in texts], SCHEMA)
    return {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=12))
def test_edit_distance_matches_the_table(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    assert edit_distance(a, b) == row[-1]


def test_equal_lines_stay_once(spark):
    got = clean(spark, [
        (4, "First line of text\n\nshort one\nShared  LINE, with spacing"), (2, "shared line with spacing!\nown words stand here"),
        (9, None), (8, ""), (7, "short ones\nfirst line of text\nshort One\nfirst line of text"), (6, "\n\n")])
    assert got == {4: ("First line of text\n\nshort one", 1), 2: ("shared line with spacing!\nown words stand here", 0), 9: (None, 0),
                   8: ("", 0), 7: ("short ones", 3), 6: ("\n\n", 0)}


def test_near_copies_of_long_lines_go_and_others_stay(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(5000)}" for _ in range(400)]
    other = [f"w{rng.randrange(5000)}" for _ in range(400)]
    near = base.copy()
    near[50] = "changed"
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(other)), (4, " ".join(sorted(base)))]
    got = clean(spark, texts)
    assert got[1][1] == 0 and got[3][1] == 0
    assert got[2] == ("", 1)
    assert got[4][1] == 0  # the same words in another order: equal SimHash, far in edits


def test_large_family_of_similar_lines_keeps_one(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(900)]
    texts = [(i, " ".join([*base[:i], f"v{i}", *base[i + 1:]])) for i in range(150)]
    got = clean(spark, texts)
    assert sum(not removed for _, removed in got.values()) <= 15 and got[0][1] == 0


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert sorted(r.text for r in remove_repeated_lines(docs).collect()) == ["", "a b c d", "a b c d"]
    assert remove_repeated_lines(docs.limit(0)).count() == 0

def test_similar_lines_of_any_length_are_found(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(3000)]
    lines = []
    for size in list(range(8, 101, 4)) * 12:  # made-up lines, each with a copy that has up to a fifth of its words changed
        base = [vocabulary[int(3000 * rng.random() ** 3)] for _ in range(size)]
        copy = base.copy()
        for _ in range(rng.randint(1, size // 5)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], [rng.choice(vocabulary)], [copy[at], rng.choice(vocabulary)]])
        lines += [base, copy]
    similar = [1 - edit_distance(a, b) / max(len(a), len(b)) >= 0.8 for a, b in zip(lines[::2], lines[1::2])]
    got = clean(spark, [(i, " ".join(words)) for i, words in enumerate(lines)])
    assert sum(similar) > 200
    assert [got[2 * i + 1][1] for i in range(len(similar))] == [int(s) for s in similar]
    assert not any(got[2 * i][1] for i in range(len(similar)))


def test_most_pairs_that_are_just_similar_enough_are_linked(spark):
    rng = random.Random(6)
    lines = []
    for size in [*range(3, 100, 2)] * 12:  # made-up lines, each with a copy at the limit of similarity
        base = [f"w{rng.randrange(2000)}" for _ in range(size)]
        copy = base.copy()
        for at in rng.sample(range(size), size // 5):
            copy[at] = f"x{rng.randrange(2000)}"
        lines += [(2 * len(lines), " ".join(base)), (2 * len(lines) + 1, " ".join(copy))]
    got = clean(spark, lines)
    found = [got[i][1] for i, _ in lines[1::2]]
    assert sum(found) >= 0.95 * len(found)
    assert not any(got[i][1] for i, _ in lines[::2])


def test_lines_with_one_word_exchanged_throughout_are_linked(spark):
    rng = random.Random(7)
    lines = []
    for i in range(60):  # made-up lines in which every sixth word is the same, and copies with another word there
        words = [f"w{rng.randrange(3000)}" for _ in range(72)]
        lines += [" ".join(f"{own}{i}" if k % 6 == 0 else w for k, w in enumerate(words)) for own in "ab"]
    got = clean(spark, list(enumerate(lines)))
    assert [removed for _, removed in got.values()].count(1) >= 58
    assert not any(got[i][1] for i in range(0, 120, 2))


def test_lines_with_replacements_and_one_gap_need_no_edit_table(monkeypatch):
    def never(a, b):
        raise AssertionError("compared in full")

    monkeypatch.setattr(line_dedup, "edit_distance", never)
    line = np.arange(100, dtype="<u2")
    copy = np.delete(line, [40, 41, 42])
    copy[[5, 70]] = 999
    assert line_dedup.similar(line.tobytes(), copy.tobytes(), 0.95) and line_dedup.similar(copy.tobytes(), line.tobytes(), 0.95)


def test_cutting_lines_copies_few_texts_at_a_time():
    texts = pa.array([f"{i}\n" + "word " * 2000 + "\nlast" for i in range(1000)] + [None])
    drop = pa.array([[0, 2], None] * 500 + [[0]], pa.list_(pa.int32()))
    tracemalloc.start()
    got = line_dedup.cut_lines(texts, drop)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got.to_pylist() == ["word " * 2000 if i % 2 == 0 else t for i, t in enumerate(texts.to_pylist()[:-1])] + [None]
    assert peak < 4_000_000 < texts.nbytes
