"""Classifiers, on texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tabsmith.llm.quality import fit_positive_unlabelled, score_quality
from tabsmith.llm.toxicity import fit_chain, labelled_texts


def test_chain_finds_words_of_each_category(spark):
    rng = random.Random(6)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in ("ra", "se", "ti", "po", "du")]
    rows = []
    for _ in range(600):
        words = [rng.choice(plain) for _ in range(40)]
        junk, rude = rng.random() < 0.3, rng.random() < 0.3
        words[3:3] = ["buynow"] * junk
        words[9:9] = ["Grob" + rng.choice(plain)] * rude  # only the beginning is common to all
        rows.append((" ".join(words), int(junk), int(rude)))
    df = spark.createDataFrame(rows + [(None, 0, 0), ("", 0, 0), ("ra", None, 1)], "text string, junk int, toxic int")
    chain = fit_chain(df.limit(400))
    got = df.dropna(subset=["junk"]).select("junk", "toxic", chain.score("text").alias("p")).toPandas()
    p = np.array([(r["junk"], r["toxic"]) for r in got.p])
    assert ((p > 0.5) == got[["junk", "toxic"]].to_numpy().astype(bool)).mean() > 0.98


def test_chain_without_rows_or_with_one_class(spark):
    none = spark.createDataFrame([], "text string, junk int, toxic int")
    one = spark.createDataFrame([("a", 0, 1), ("b", 0, 1)], "text string, junk int, toxic int")
    for df, toxic in ((none, False), (one, True)):
        row = one.select(fit_chain(df).score("text").alias("p")).first().p
        assert row.junk < 0.5 and (row.toxic > 0.5) == toxic


def test_positive_unlabelled_learning_separates_held_out_rows():
    rng = np.random.default_rng(1)
    make = lambda n, at: rng.normal(at, 1, (n, 2))
    model = fit_positive_unlabelled(make(400, 2), np.concatenate([make(700, 2), make(300, -2)]), 0.7, steps=200)
    assert (model.logit(make(500, 2)) > 0).mean() > 0.95 and (model.logit(make(500, -2)) < 0).mean() > 0.95


def test_quality_scores_cover_odd_rows(spark):
    rng = random.Random(3)
    good = [" ".join(rng.choice(["the", "river", "went", "on", "past", "old", "mills"]) + "," * (rng.random() < 0.1) for _ in range(60)) for _ in range(200)]
    bad = [" ".join([rng.choice(["WIN", "CASH"]) + "!!!"] * 60) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(good + bad)] + [(900, None, "x"), (901, "", "x"), (None, "the river", "x"), (0, good[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, x string")
    labels = docs.where("doc_id % 2 = 0 and doc_id < 260").select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    got = score_quality(docs, labels).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    odd = got[(got.doc_id % 2 == 1) & (got.doc_id < 260)]
    assert ((odd.score >= 0.5) == (odd.doc_id < 200)).mean() > 0.95
    assert score_quality(docs, labels.limit(0)).where("abs(score - 0.5) > 1e-6").count() == 0
    assert score_quality(docs.limit(0), labels).count() == 0


def test_labels_are_chosen_before_they_meet_the_texts(spark):
    docs = spark.range(5000).selectExpr("id doc_id", "concat('text ', id) text")
    labels = spark.range(4000).selectExpr("id doc_id", "if(id < 1000, null, int(id % 2)) quality", "0 toxic")
    found = labelled_texts(docs, labels, 500)
    assert 400 < found.count() < 600 and found.where("doc_id < 1000").isEmpty()
    assert labelled_texts(docs, labels).count() == 3000
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
