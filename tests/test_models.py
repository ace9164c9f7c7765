"""Model invariants: isolation forest, quantiles, split, weights, risk forest."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from txmon.functions import quantiles
from txmon.operators import anomaly, features, risk
from txmon.sources.tables import read_payments


def _planted(spark, n=3000, outliers=12, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 4))
    x[:outliers] += 25.0
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "txn_id long, features array<double>")


def test_forest_finds_planted_outliers_and_flags_one_percent(spark):
    # Made-up points for the test: Gaussian noise with 12 far outliers.
    data = _planted(spark)
    forest = anomaly.fit_isolation_forest(data, n_trees=50, max_samples=256, contamination=0.01, seed=7)
    scored = anomaly.anomaly_scores(data, forest).toPandas().set_index("txn_id")
    lowest = set(scored.sort_values("anomaly_score").index[:12])
    assert set(range(12)) <= lowest
    flagged = (scored["ai_prediction"] == -1).sum()
    assert 0 < flagged <= 0.01 * len(scored)
    assert ((scored["ai_prediction"] == -1) == (scored["ai_flag"] == "SUSPICIOUS")).all()
    raw = scored["anomaly_score"] + forest.offset
    assert raw.between(-1, 0).all()


def test_forest_is_reproducible_and_row_wise(spark):
    data = _planted(spark, n=800)
    a = anomaly.fit_isolation_forest(data, n_trees=20, seed=11)
    b = anomaly.fit_isolation_forest(data.repartition(5), n_trees=20, seed=11)
    assert a.offset == b.offset and a.nodes.equals(b.nodes)
    full = anomaly.anomaly_scores(data, a).toPandas().set_index("txn_id")["anomaly_score"]
    part = anomaly.anomaly_scores(data.where("txn_id % 3 = 0"), a).toPandas().set_index("txn_id")["anomaly_score"]
    assert (full.loc[part.index] == part).all()


def test_forest_save_and_load(spark, tmp_path):
    data = _planted(spark, n=500)
    forest = anomaly.fit_isolation_forest(data, n_trees=10, seed=1)
    forest.save(spark, str(tmp_path / "m"))
    back = anomaly.IsolationForest.load(spark, str(tmp_path / "m"))
    assert back.offset == forest.offset and back.psi == forest.psi
    a = anomaly.anomaly_scores(data, forest).orderBy("txn_id").collect()
    b = anomaly.anomaly_scores(data, back).orderBy("txn_id").collect()
    assert a == b


def test_tree_depth_and_size_limits():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(256, 3))
    nodes = anomaly.grow_tree(x, np.random.default_rng(1), max_depth=8)
    assert len(nodes) <= 511 and max(n[6] for n in nodes) <= 8
    leaves = [n for n in nodes if n[1] == -1]
    assert sum(n[5] for n in leaves) == 256
    same = anomaly.grow_tree(np.ones((10, 2)), np.random.default_rng(1), max_depth=8)
    assert len(same) == 1


@pytest.mark.parametrize("q", [0.0, 0.01, 0.5, 0.999, 1.0])
def test_exact_percentile_matches_numpy(spark, monkeypatch, q):
    monkeypatch.setattr(quantiles, "DIRECT_LIMIT", 50)
    rng = np.random.default_rng(5)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 5, 400).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    assert quantiles.exact_percentile(df, "v", q) == pytest.approx(float(np.percentile(values, q * 100)), abs=1e-12)


def test_stratified_split_keeps_class_sizes(spark):
    profiles = features.account_profiles(read_payments(spark, data_dir("sf0.01")))
    split = risk.stratified_split(profiles).toPandas()
    for _, group in split.groupby("is_fraud"):
        n = len(group)
        assert (group["split"] == "test").sum() == int(np.floor(0.2 * n + 0.5))
    again = risk.stratified_split(profiles.repartition(7)).toPandas()
    merged = split.merge(again, on="from_account")
    assert (merged["split_x"] == merged["split_y"]).all() and len(merged) == len(split)
    weights = risk.balanced_class_weights(risk.stratified_split(profiles).where("split = 'train'")).collect()
    total = sum(w.train_accounts for w in weights)
    for w in weights:
        assert w.weight * w.train_accounts == pytest.approx(total / len(weights))


def test_risk_categories_thresholds(spark):
    scores = spark.createDataFrame([(s,) for s in (19.9, 20.0, 39.9, 40.0, 69.9, 70.0, None)], "risk_score double")
    got = [r.risk_category for r in risk.risk_categories(scores).collect()]
    assert got == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "LOW"]


def test_confusion_edge_cases(spark):
    flags = spark.createDataFrame([(1, 1), (1, 0)], "ai_prediction int, is_laundering int")
    row = anomaly.anomaly_confusion(flags).collect()[0]
    assert (row.tp, row.fn, row.precision_pct, row.recall_pct) == (0, 1, 0.0, 0.0)
    none = spark.createDataFrame([(1, 0), (-1, 0)], "ai_prediction int, is_laundering int")
    row = anomaly.anomaly_confusion(none).collect()[0]
    assert row.recall_pct is None and row.precision_pct is None


def test_risk_model_invariants(spark, tmp_path):
    from txmon.plans import models

    scored = models.account_risk_scoring(spark, data_dir("sf0.01"), str(tmp_path / "risk")).toPandas()
    assert scored["risk_score"].between(0, 100).all()
    expected = np.select([scored.risk_score >= 70, scored.risk_score >= 40, scored.risk_score >= 20],
                         ["CRITICAL", "HIGH", "MEDIUM"], "LOW")
    assert (scored["risk_category"] == expected).all()
    importance = spark.read.parquet(str(tmp_path / "risk" / "feature_importance")).toPandas()
    assert len(importance) == 10 and abs(importance["importance"].sum() - 1) < 1e-9
    assert (importance["importance"] >= 0).all()
    report = spark.read.parquet(str(tmp_path / "risk" / "classification_report")).toPandas().set_index("row_name")
    assert list(report.index) == ["Legitimate", "Fraud", "accuracy", "macro avg", "weighted avg"]


def test_risk_model_finds_fraud_that_it_was_not_trained_on(spark):
    from txmon.plans import models

    scored = models.account_risk_scoring(spark, data_dir("sf0.01")).toPandas()
    unseen_fraud = scored[(scored["split"] == "test") & (scored["is_fraud"] == 1)]
    assert len(unseen_fraud) and (unseen_fraud["risk_score"] > 50).any()


def test_risk_model_does_not_depend_on_partitions(spark):
    from txmon.operators import risk
    from txmon.plans import models

    inputs = risk.model_inputs(models._profiles(spark, data_dir("sf0.001")))
    weights = risk.balanced_class_weights(inputs)
    fits = [risk.fit_risk_model(rows, weights).featureImportances.toArray().tolist() for rows in (inputs, inputs.repartition(7))]
    assert fits[0] == fits[1]


def test_rows_walk_the_trees_to_their_leaves():
    """Scores of many rows together equal those of one row at a time. The points
    are made up for the test."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 3)).round(1)
    trees = [anomaly.grow_tree(x[rng.choice(600, 64, replace=False)], rng, 6) for _ in range(7)]
    names = ["tree_id", "node_id", "feature", "threshold", "left", "right", "size", "depth"]
    nodes = pd.DataFrame([(i, *n) for i, tree in enumerate(trees) for n in tree], columns=names)
    x[3, 1] = np.nan
    got = anomaly.walk(anomaly.walk_tables(anomaly.IsolationForest(nodes, 64, 0.0, 7, 1, 0.01)), x)
    for row, score in zip(x, got, strict=True):
        paths = []
        for tree in trees:
            node = tree[0]
            while node[1] >= 0:
                node = tree[node[3] if row[node[1]] <= node[2] else node[4]]
            paths.append(node[6] + float(anomaly.average_path_length([node[5]])[0]))
        assert np.isclose(score, -(2 ** (-np.mean(paths) / float(anomaly.average_path_length([64])[0]))), rtol=1e-12)
