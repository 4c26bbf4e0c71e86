import random
from collections import Counter

import pytest

from tabsmith.llm import spelling
from tabsmith.llm.spelling import group_spellings, one_edit, word_occurrences


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_counts():
    """Invented words, many of them a letter or two apart, with how often they occur."""
    rng = random.Random(12)
    words = {}
    for _ in range(400):
        word = "".join(rng.choices("aeqlrsté", k=rng.choice([6, 7, 8, 9, 30])))
        for _ in range(rng.randint(1, 5)):
            words[word] = rng.choice([1, 2, 3, 30, 400])
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice("aeqlu"), word[at] + "b"]) + word[at + 1:]
    return words


@pytest.mark.parametrize("bucket_words", [20_000, 50])
def test_forms_match_comparing_all_pairs(spark, monkeypatch, bucket_words):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", bucket_words)
    counts = made_up_counts()
    rows = spark.createDataFrame(list(counts.items()), "word string, k int").selectExpr("explode(array_repeat(word, k)) word", "k n")
    got = {r.word: tuple(r)[1:] for r in group_spellings(rows).collect()}
    known = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    assert set(got) == set(known)
    forms, hits = {}, {}
    for word, n in known.items():
        found = sorted((-m, other) for other, m in known.items() if near(word, other))
        hits[word] = len(found)
        forms[word] = found[0][1] if found and -found[0][0] >= 10 * n else None
    for word, n in known.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        assert got[word] == (form, root, n, hits[word], known[form] if form else None)
    assert any(forms[f] for f in forms.values() if f) and max(hits.values()) > 2


def test_one_edit():
    assert [one_edit(a, b) for a, b in [("abc", "abd"), ("abc", "abcd"), ("abc", "xabc"), ("aab", "aaab"), ("abc", "abc"), ("abc", "acb"), ("abcd", "abc")]] == [
        True, True, True, True, False, False, False]


def test_word_occurrences_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "ÉCOLIERS, ecoliers ECOLIERS short x" + "y" * 300), (2, None), (3, ""), (None, "Notebook's notebook")], "doc_id int, text string")
    words = word_occurrences(docs)
    assert Counter(r.word for r in words.collect()) == {"Écoliers": 1, "ecoliers": 2, "x" + "y" * 300: 1, "notebook": 2}
    assert {tuple(r) for r in group_spellings(words).collect()} == {("ecoliers", None, "ecoliers", 2, 0, None), ("notebook", None, "notebook", 2, 0, None)}
    long = spark.createDataFrame([("z" * 400,), ("z" * 401,), (None,)] * 2, "word string")
    assert sorted((len(r.word), r.n_near) for r in group_spellings(long).collect()) == [(400, 1), (401, 1)]
    assert group_spellings(words.limit(0)).count() == 0
