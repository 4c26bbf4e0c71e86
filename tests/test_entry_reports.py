import pytest

from tabsmith.jobs import entries as E

from conftest import assert_same

CASES = [
    (E.accuracy, E.ACCURACY_SQL),
    (E.precision, E.PRECISION_SQL),
    (E.recall, E.RECALL_SQL),
    (E.f1_score, E.F1_SQL),
    (E.roc_auc_hard, E.HARD_AUC_SQL),
    (E.confusion_matrix, E.CONFUSION_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.normalized_gini, E.GINI_SQL),
    (E.entry_leaderboard, E.LEADERBOARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data = request.getfixturevalue(which)
    assert_same(job(spark, data), data, sql)


def test_metric_vectors(spark):
    from tabsmith.operators import metrics as M

    # Rebuilt from the four counts of a published comparison: TN 260, FP 6, FN 28, TP 124.
    rows = [(0, 0)] * 260 + [(0, 1)] * 6 + [(1, 0)] * 28 + [(1, 1)] * 124
    df = spark.createDataFrame([(1, y, p) for y, p in rows], "g long, label int, predicted int")
    got = {m: M.count_metric(df, ["g"], m).collect()[0].value for m in M.COUNT_METRICS}
    assert round(got["accuracy"], 6) == 0.918660
    assert round(got["precision"], 6) == 0.953846
    assert round(got["recall"], 6) == 0.815789
    assert round(got["f1"], 6) == 0.879433
    assert round(got["roc_auc_hard"], 6) == 0.896617


def test_auc_edge_cases(spark):
    from tabsmith.operators import metrics as M

    df = spark.createDataFrame(
        [(1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.5), (2, 1, 0.3), (2, 1, 0.9), (3, 1, 0.1), (3, 0, 0.9), (3, 1, None)],
        "g long, label int, score double",
    )
    got = {r.g: r.value for r in M.roc_auc(df, ["g"]).collect()}
    assert got[1] == 0.5  # all scores equal
    assert got[2] is None  # one class only
    assert got[3] == 0.0


def test_submission_files(spark, sf001, tmp_path):
    out = str(tmp_path / "subs")
    back = E.write_entry_submissions(spark, E.entry_rows(spark, sf001), out, "20260110")
    import os

    names = os.listdir(out)
    names = [n for n in names if not n.startswith(".")]
    assert names and all(n.endswith("_20260110.csv") for n in names)
    first = sorted(names)[0]
    with open(os.path.join(out, first)) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,target"
    ids = [ln.split(",")[0] for ln in lines[1:]]
    assert ids == sorted(ids)
    assert back.count() == E.entry_rows(spark, sf001).count()


def test_entry_scores_stream_resumes(spark, sf001):
    from tabsmith.jobs import streams

    assert_same(streams.entry_scores_stream(spark, sf001), sf001, streams.ENTRY_SCORES_SQL)
