import random

import pytest
import xxhash
from pyspark.sql import types as T

from tabsmith.llm.components import connected_components
from tabsmith.llm.near_duplicates import fingerprint_links, group_near_duplicates

WHITE = " \t\n\r\x0b\x0c"


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(" " if c in WHITE else c for c in lowered).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    runs = [words[i:i + 3] for i in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_and_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = ["Alpha", "béta", "gamma", "delta", "x", "Öl", "9", "e-f", "zeta eta"]
    texts = [None, "", " \n\t ", "one", "One two", "ONE  two\nthree", " wide space stays in a word"]
    for _ in range(12):
        base = [rng.choice(words) + str(rng.randrange(40)) for _ in range(rng.choice([5, 60, 400, 900]))]
        texts += [" ".join(base), "\n".join(base).upper()]
        for _ in range(3):
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base))
    schema = T.StructType().add("doc_id", "long").add("text", "string").add("anchor", "string").add("fp", "string")
    docs = spark.createDataFrame([(i * 7, t, "a", None) for i, t in enumerate(texts)], schema)
    got = {r.doc_id: r for r in group_near_duplicates(docs).collect()}
    prints = {i * 7: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: int(r.fingerprint, 16) for k, r in got.items()} == prints
    want = smallest_reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r.component_id for k, r in got.items()} == want
    assert len(set(want.values())) < len(want)


def test_every_close_pair_is_linked(spark):
    rng = random.Random(3)
    values = set()
    for _ in range(60):
        x = rng.getrandbits(64)
        values.add(x)
        for _ in range(6):
            x ^= (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
            values.add(x)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    pairs = [(r.u, r.v) for r in links.collect()]
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in pairs)
    got = {r.node: r.root for r in connected_components(links).collect()}
    want = smallest_reachable(sorted(signed), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: got.get(v, v) for v in signed} == want


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}, 201: 200}


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_duplicates(none).collect() == []
    odd = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "z"), (1, None)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id) for r in group_near_duplicates(odd).collect()), key=str)
    assert got == sorted([(3, 3), (3, 3), (None, 3), (None, None), (1, 1)], key=str)
    with pytest.raises(ValueError):
        fingerprint_links(none.selectExpr("doc_id as fp"), 3)
