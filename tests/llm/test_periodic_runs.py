import random

from tabsmith.llm import periodic_runs
from tabsmith.llm.periodic_runs import collapse_periodic_runs


def plain_runs(words):
    """Every stretch, found by trying each period at each word."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, period, length) for (start, length), period in found.items())


def looping_texts():
    rng = random.Random(4)
    for k in range(150):
        words = []
        while len(words) < rng.choice([5, 40, 200, 900]):
            unit = rng.choices("ab" if k % 3 else ["x", "y", "Y", "é", "zz"], k=rng.choice([1, 2, 3, 5, 17, 60]))
            words += unit * rng.choice([1, 1, 3, 4, 9]) + unit[:rng.randrange(len(unit))]
        yield words


def check(spark, texts):
    docs = spark.createDataFrame([(i, " ".join(t), 7) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    for row in collapse_periodic_runs(docs).collect():
        words = texts[row.doc_id]
        assert [tuple(r) for r in row.runs] == plain_runs(words)
        gone = {i for start, period, length in row.runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_match_trying_every_period(spark):
    check(spark, list(looping_texts()))


def test_runs_longer_than_a_tile_are_stitched(spark):
    rng = random.Random(9)
    noise = [f"w{rng.randrange(300)}" for _ in range(9000)]
    unit = noise[:1200]
    texts = [["a"] * 9000, noise, noise[:3000] + ["p", "q", "r"] * 2500 + noise[:500], noise[5000:7000] + unit * 5 + unit[:77] + ["end"],
             (["a"] * 50 + ["b"]) * 130]
    assert all(len(t) > periodic_runs.TILE_WORDS for t in texts)
    check(spark, texts)


def test_odd_rows(spark):
    loop = "go on " * 5
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, loop), (4, loop), (4, loop), (4, "a\tb\n a"), (5, "No no No no No no No no")],
                                 "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.collapsed or "", len(r.runs)) for r in collapse_periodic_runs(docs).collect())
    assert got == [(0, "go on", 1), (1, "", 0), (2, "", 0), (3, "", 0), (4, "a b a", 0), (4, "go on", 1), (4, "go on", 1), (5, "No no", 1)]
    assert collapse_periodic_runs(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled(spark):
    docs = spark.createDataFrame([(1, "go on " * 9)], "doc_id long, text string")
    assert "Exchange" not in collapse_periodic_runs(docs)._jdf.queryExecution().executedPlan().toString()
