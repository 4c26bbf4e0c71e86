import os
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tabsmith.llm.packing import Capacities, WordIds, best_fit_decreasing, pack_documents

FILE = "word_bpe_49k.json"


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 40), max_size=12))
def test_runs_pack_like_best_fit_one_by_one(counts):
    rooms = []  # the plain method: every piece looks through all windows
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            at = min(fits, key=lambda i: rooms[i]) if fits else len(rooms)
            if not fits:
                rooms.append(20)
            rooms[at] -= length
    filled = {}
    for length, first, each, sequence, offset in (runs := sorted(best_fit_decreasing(counts, 20))):
        later = [r[1] for r in runs if r[0] == length and r[1] > first]
        for rank in range(first, min(later, default=counts[length])):
            turn = rank - first
            filled.setdefault(sequence + turn // each, []).append((offset + turn % each * length, length))
    assert len(filled) == len(rooms)
    assert sorted(20 - sum(n for _, n in pieces) for pieces in filled.values()) == sorted(rooms)
    for pieces in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [at for at, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 20


def test_tightest_capacity():
    tree = Capacities(100)
    for room in (7, 30, 100):
        tree.mark(room, True)
    assert [tree.tightest(n) for n in (1, 7, 8, 31, 100)] == [7, 7, 30, 100, 100]
    tree.mark(100, False)
    assert tree.tightest(31) is None


def test_words_give_the_ids_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILE)
    whole = Tokenizer.from_file(path)
    words = WordIds(path)
    texts = ["It's  a test, isn't it?\tYES\n\nÀ l'École 12345 ΣΑΣ", "a b c \x1c d é", "<|endoftext|> x<|startoftext|>y", "", " \n"]
    rng = random.Random(1)
    texts += [" ".join("".join(rng.choices("aeintXÉß×.,'-é7s", [9, 9, 9, 9, 9, 2, 2, 1, 1, 2, 2, 1, 1, 1, 1, 5], k=rng.randint(1, 12))) for _ in range(500))
              for _ in range(20)]
    assert words.direct
    for text in [*texts, *texts]:
        assert words.encode(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "be", "x1", "Grün"], k=rng.choice([1, 5, 60, 300]))) for _ in range(80)]
    rows = [*enumerate(texts), (3, texts[3]), (None, None), (200, ""), (201, " ")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id int, text string, ids int").repartition(5)
    got = pack_documents(docs, FILE, window=64).collect()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], FILE))
    want = sorted((-1 if i is None else i, [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows)
    found = []
    pieces = sorted(got, key=lambda r: (-1 if r.doc_id is None else r.doc_id, r.start))
    assert all(len(r.ids) == r.length for r in pieces)
    single = [r for r in pieces if r.doc_id != 3]
    for r in single:
        if r.start == 0:
            found.append((-1 if r.doc_id is None else r.doc_id, []))
        assert len(found[-1][1]) == r.start
        found[-1][1].extend(r.ids)
    assert found == [w for w in want if w[0] != 3]
    assert sum(r.length for r in pieces) == sum(len(ids) for _, ids in want)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)])]
        assert [at for at, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 64 + 1


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id string, text string"), FILE).collect() == []


def test_missing_tokenizer_fails(spark):
    docs = spark.createDataFrame([("a", "b")], "doc_id string, text string")
    with pytest.raises(Exception, match="none.json|No such file"):
        pack_documents(docs, "none.json").collect()
