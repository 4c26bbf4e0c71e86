"""Searches and formatting against plain versions; texts, turns and numbers are made up."""

import random
import re

import pytest

from tabsmith.llm.licences import find_licences
from tabsmith.llm.nearest_codes import nearest_codes, sign_codes
from tabsmith.llm.personal_data import FEATURES, find_personal_data, fit_candidates, redact
from tabsmith.llm.preferences import format_preferences


def test_nearest_codes_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(i, rng.getrandbits(64) - (1 << 63)) for i in range(500)]
    rows += [(600 + i, rows[0][1]) for i in range(40)] + [(700 + i, rows[i][1] ^ (1 << i)) for i in range(30)]
    extra = [(None, 5), (999, None), rows[3]]
    codes = spark.createDataFrame(rows + extra, "vec_id long, code long")
    got = {}
    for r in nearest_codes(codes, codes.where("vec_id % 50 = 0"), k=7).orderBy("vec_id", "rank").collect():
        got.setdefault(r.vec_id, []).append((r.distance, r.neighbour))
    bits = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert got == {q: sorted((bits(c, x), i) for i, x in rows if i != q)[:7] for q, c in rows if q % 50 == 0}
    assert nearest_codes(codes.limit(0), codes).count() == 0
    assert nearest_codes(codes.where("vec_id < 3"), codes.where("vec_id = 0")).count() == 2


def test_sign_codes_of_odd_vectors(spark):
    df = spark.createDataFrame([([1.0, -1.0, 2.0],), (None,), ([],), ([float("nan"), 1.0],)], "v array<double>")
    assert [r[0] for r in df.select(sign_codes("v")).collect()] == [5, None, 0, 2]


def test_licences_inside_texts(spark):
    grant = "you may use copy change and share this made up work for any purpose provided that this notice stays in all copies of it"
    words = ("lorem ipsum dolor sit amet " * 30).split()
    near = grant.replace("purpose", "reason")
    rows = [(i, " ".join([*words[:i * 7], grant.upper(), *words])) for i in range(12)]
    rows += [(20, near), (21, " ".join(grant.split()[:12])), (22, None), (23, ""), (24, "Released under, the MIT -- license"), (25, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.licence, r.start, r.end) for r in find_licences(docs, {"made up": grant, "MIT": "Released under the MIT License."}, least=0.7).collect()}
    n = len(grant.split())
    assert got == {**{i: ("made up", i * 7, i * 7 + n) for i in range(12)}, 20: ("made up", 0, n), 24: ("MIT", 0, 5)}
    with pytest.raises(ValueError):
        find_licences(docs, {"short": "too few words"})


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for n, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m.group() if c in "0123456789"]
            double = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m.group().split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and sum(double) % 10 == 0 or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), n, kind, m.end()))
    return sorted(out)


def test_exact_spans_match_plain_patterns(spark):
    rng = random.Random(9)
    bits = ["a@b.c", "_d@e.f", "x.y@z", "@", ".", "1.2.3.4", "256.1.1.1", "007.8.9.10", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199", "+", "é", "𝄞", " ", "-", "12", "\n", "0" * 25]
    texts = [None, "", "a" * 30000, "1" * 30000, "1 " * 20000, "a@b.c_x@y.z1.2.3.4.5.6.7.8"] + ["".join(rng.choice(bits) for _ in range(14)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    found = find_personal_data(docs).join(docs.drop("row"), "doc_id")
    for r in found.collect():
        assert [tuple(s) for s in r.base] == plain_spans(texts[r.doc_id]), texts[r.doc_id]
    clear = spark.createDataFrame([(1, "é to a@b.c now")], "doc_id long, text string")
    spans = find_personal_data(clear).join(clear, "doc_id")
    assert spans.select(redact(spans.text, spans.base)).first()[0] == "é to <email> now"
    assert find_personal_data(docs.limit(0)).count() == 0


def test_other_forms_of_personal_data_are_added(spark):
    # All addresses and numbers are made up.
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    plain = ["write to {n}@{n}.org today", "call +{2} {3} {7} now", "host {2}.{2}.{2}.{2} is down"]
    other = ["write to {n}[at]{n}.org today", "write to {n} (at) {n}.org today", "call {2} {3} {7} now", "call 00{2} {3} {7} now"]
    decoys = ["on 2025-{2}-{2} it ended", "it cost {4}.{2}{3} units", "see parts {1}.{1}{1}.{1}{1}{1} and on", "item #{8}", "x={12};", "user@localhost said"]

    def fill(form):
        return re.sub(r"\{(.)\}", lambda m: name() if m[1] == "n" else digits(int(m[1])), form)

    kinds = ["plain"] * 1500 + ["other"] * 100 + ["decoys"] * 900
    forms = {"plain": plain, "other": other, "decoys": decoys}
    docs = spark.createDataFrame([(i, fill(rng.choice(forms[k]))) for i, k in enumerate(kinds)], "doc_id long, text string")
    added = {r.doc_id: r.added for r in find_personal_data(docs).collect() if r.added}
    right = [i for i in added if kinds[i] == "other"]
    assert len(right) >= 0.95 * len(added) and len(right) >= 80


def test_places_stay_exact_after_thousands_of_matches(spark):
    docs = spark.createDataFrame([(1, "a@b.c 10.0.0.1 " * 3_000)], "doc_id long, text string")
    [row] = find_personal_data(docs).collect()
    assert [(s.start, s.end) for s in row.base] == [span for i in range(0, 45_000, 15) for span in ((i, i + 5), (i + 6, i + 14))]


def test_preferences_share_one_prompt(spark):
    turn = "array<struct<role:string,text:string>>"
    same = [("user", "hi"), ("assistant", "hello"), ("user", None)]
    rows = [(1, [*same, ("assistant", "yes")], [*same, ("assistant", "no"), ("user", "oh")]), (2, same, same), (3, None, [("user", "a")]), (4, [("user", "a")], [(None, "a")]), (5, [], [])]
    got = {r.k: r for r in format_preferences(spark.createDataFrame(rows, f"k int, chosen {turn}, rejected {turn}")).collect()}
    one = got[1]
    assert one.prompt == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n"
    assert (one.chosen, one.rejected) == ("<|assistant|>\nyes<|end|>\n", "<|assistant|>\nno<|end|>\n<|user|>\noh<|end|>\n")
    learned = lambda text, mask: [text[s.start:s.end] for s in mask]
    assert learned(one.chosen, one.chosen_mask) == ["yes<|end|>\n"] and learned(one.rejected, one.rejected_mask) == ["no<|end|>\n"]
    assert [got[k].shared_turns for k in (1, 2, 3, 4, 5)] == [3, 3, 0, 0, 0] and got[2].chosen == got[2].rejected == ""


def test_trees_learn_from_all_finds(spark):
    # Made-up finds: those that come last in the order of their hashes are the only personal data.
    finds = spark.range(30_000).selectExpr("'x' found", "id row", "0 start").selectExpr("*", "int(xxhash64(found, row, start) > 9e18) label")
    finds = finds.selectExpr("*", *[f"{'5 + 9 * label' if f == 'length' else '0'} {f}" for f in FEATURES])
    model, threshold = fit_candidates(finds)
    assert model is not None and 0.5 < threshold <= 1
