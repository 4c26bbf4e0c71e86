import random
import re

from tabsmith.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(texts, items, window=10):
    out = []
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for key, item in items:
            have = words_of(item)
            n = min(window, len(have))
            wanted = {tuple(have[i:i + n]) for i in range(len(have) - n + 1)} if n else set()
            at = [i for i in range(len(words) - n + 1) if tuple(words[i:i + n]) in wanted] if n else []
            hit |= {j for i in at for j in range(i, i + n)}
            if at and key is not None:
                found.add(str(key))
        out.append((len(words), len(hit), sorted(found)))
    return out


def check(spark, texts, items):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hash string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(find_contamination(docs, bench).collect())
    assert [(r.n_words, r.n_hit, r.item_ids) for r in got] == plain(texts, items)
    return got


def test_matches_plain_search(spark):
    rng = random.Random(11)
    vocabulary = ["the", "Of", "ñandú", "ß", "n1", "a", "b", "c", "ing", "it's"]
    speak = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, speak(rng.choice([1, 2, 4, 5, 6, 9, 10, 11, 14, 40]))) for k in range(1, 25)]
    items += [(30, items[3][1]), (31, ""), (32, None), (None, speak(12)), (33, "...")]
    texts = [None, "", "!!!", "one"]
    for _ in range(40):
        key, passage = rng.choice(items)
        part = (passage or "").split()
        cut = part[rng.randrange(3):len(part) - rng.randrange(3)]
        texts.append(speak(rng.randrange(30)) + "\n" + " -- ".join(cut).upper() + ". " + speak(rng.randrange(30)))
    got = check(spark, texts, items)
    assert any(r.n_hit for r in got)


def test_passages_at_the_edges_and_repeats(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    texts = [passage, passage + " " + passage, "x " + passage, passage + " x", passage[3:], " ".join(f"w{i}" for i in range(9))]
    got = check(spark, texts, [(5, passage), (12, "before " + passage + " after"), (7, passage)])
    assert [r.n_hit for r in got] == [10, 20, 10, 10, 0, 0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    row = find_contamination(docs, none).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.spans) == (3, 0, [], [])
    assert find_contamination(docs.limit(0), none).count() == 0
