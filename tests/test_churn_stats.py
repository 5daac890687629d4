import pytest

from quarry.operators import churn
from quarry.plans import churn as plans
from tests.helpers import assert_matches_sql

NAMES = ["churn_profile", "churn_by_tenure", "balanced_weights"]


@pytest.mark.parametrize("name", NAMES)
def test_churn_stats_match_sql(spark, tables_dir, name):
    assert_matches_sql(getattr(plans, name)(spark, tables_dir), getattr(plans, name.upper() + "_SQL"),
                       tables_dir, ["churn_customers"], rel=1e-9, abs_tol=1e-12)


def test_reports_on_hand_made_predictions(spark):
    rows = [(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 1.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    rep = {r.class_label: r for r in churn.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(0.5) and rep["1"].recall == pytest.approx(0.5)
    assert rep["0"].recall == pytest.approx(2 / 3) and rep["accuracy"].f1_score == pytest.approx(0.6)
    assert rep["weighted avg"].support == 5
    cm = {(r.actual, r.predicted): (r["count"], r.share_of_actual) for r in churn.confusion_matrix(df).collect()}
    assert cm[(1, 1)] == (1, 0.5) and cm[(0, 0)][0] == 2 and len(cm) == 4


def test_roc_auc_example(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.4), (1.0, 0.35), (1.0, 0.8)], "label double, score double")
    assert churn.roc_auc(df).collect()[0].auc == pytest.approx(0.75)
    pts = sorted((r.threshold, r.fpr, r.tpr) for r in churn.roc_curve(df).collect())
    assert pts[0][1:] == (1.0, 1.0)


def test_encode_features_brute_force(spark, tables_dir):
    pdf = plans._customers(spark, tables_dir).toPandas()
    got = plans.encode_features(spark, tables_dir).collect()
    levels = {c: sorted(v for v in pdf[c].dropna().unique()) for c in churn.CATEGORICAL}
    want = []
    for _, r in pdf.iterrows():
        tc = str(r.total_charges).strip()
        try:
            tcv = float(tc)
        except ValueError:
            tcv = 0.0
        vec = [float(r.senior_citizen), float(r.tenure), float(r.monthly_charges), tcv]
        for c in churn.CATEGORICAL:
            vec += [1.0 if r[c] == v else 0.0 for v in levels[c][1:]]
        lab = {"Yes": 1.0, "No": 0.0}.get(r.churn)
        want.append((r.customer_id, lab, tuple(vec)))
    assert sorted(want, key=str) == sorted(((g.customer_id, g.label, tuple(g.features)) for g in got), key=str)


def test_stratified_split_quota_and_determinism(spark, tables_dir):
    a = plans.stratified_split(spark, tables_dir)
    rows = a.collect()
    src = plans._customers(spark, tables_dir).where("churn IN ('Yes','No')")
    assert len(rows) == src.count()
    for cls in ("Yes", "No"):
        n = sum(1 for r in rows if r.churn == cls)
        t = sum(1 for r in rows if r.churn == cls and r.split == "test")
        assert t == int(n * 0.1 + 0.5)
    again = sorted(tuple(r) for r in plans.stratified_split(spark, tables_dir).collect())
    assert again == sorted(tuple(r) for r in rows)
