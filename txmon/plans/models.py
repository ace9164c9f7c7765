"""Model jobs: the isolation-forest anomaly scan and account risk scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.operators import anomaly, features
from txmon.sources.tables import new_run_dir, read_payments, stored

FOREST_PARAMS = {"n_trees": 100, "max_samples": 256, "contamination": 0.01, "seed": 42}


#: What the scan's result and reports show of a payment.
DETAILS = ["from_account", "from_bank", "to_bank", "amount_paid", "payment_format", "currency_mismatch", "is_laundering"]


def fit_save_and_score(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Fit the isolation forest on every payment's features and save it with
    its offset and category codes. Returns the flagged scores that fixed the
    offset, with the payment details."""
    tx = read_payments(spark, tables_dir)
    codes_path = os.path.join(model_dir, "codes")
    features.category_codes(tx).write.mode("overwrite").parquet(codes_path)
    rows = features.feature_matrix(
        features.transaction_features(tx, spark.read.parquet(codes_path)), features.ANOMALY_FEATURES)
    forest, raw = anomaly.fit_and_score(rows.select("txn_id", "features", *DETAILS), **FOREST_PARAMS)
    forest.save(spark, model_dir)
    return anomaly.flag_anomalies(raw.withColumn("anomaly_score", F.col("raw_score") - F.lit(forest.offset)))


def fit_and_save_forest(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> str:
    """Fit and save the forest; returns the model folder."""
    model_dir = model_dir or new_run_dir(spark, "isolation_forest")
    fit_save_and_score(spark, tables_dir, model_dir)
    return model_dir


def saved_codes(spark: SparkSession, model_dir: str) -> DataFrame:
    """The category-code dictionary saved with a forest."""
    return spark.read.parquet(os.path.join(model_dir, "codes"))


def fit_isolation_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the forest; returns its saved node table with the offset
    and sample size of the model."""
    model_dir = fit_and_save_forest(spark, tables_dir)
    forest = anomaly.IsolationForest.load(spark, model_dir)
    nodes = spark.read.parquet(os.path.join(model_dir, "nodes"))
    return nodes.withColumn("offset", F.lit(forest.offset)).withColumn("psi", F.lit(forest.psi))


def score_payments(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Score every payment with a saved forest."""
    forest = anomaly.IsolationForest.load(spark, model_dir)
    matrix = features.anomaly_feature_matrix(read_payments(spark, tables_dir), saved_codes(spark, model_dir))
    return anomaly.anomaly_scores(matrix, forest)


def anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a forest, then score every payment with the saved model."""
    return score_payments(spark, tables_dir, fit_and_save_forest(spark, tables_dir))


def anomaly_detection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every payment and flag the most isolated one percent.

    Saves the forest and writes the scan's reports under ``out_dir``:
    summary, confusion counts, the 10 lowest scores, flagged rows per
    format and the flagged rows that are known fraud."""
    out_dir = out_dir or new_run_dir(spark, "anomaly_detection")
    detailed = fit_save_and_score(spark, tables_dir, os.path.join(out_dir, "model"))
    scored = detailed.select("txn_id", "anomaly_score", "ai_prediction", "ai_flag")
    reports = {
        "summary": anomaly.anomaly_summary(detailed),
        "confusion": anomaly.anomaly_confusion(detailed),
        "top_anomalies": anomaly.top_anomalies(detailed),
        "by_format": anomaly.anomalies_by_format(detailed),
        "caught_fraud": anomaly.caught_fraud(detailed),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return scored


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.account_profiles(read_payments(spark, tables_dir))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.operators import risk

    return risk.stratified_split(_profiles(spark, tables_dir))


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.operators import risk

    split = risk.stratified_split(_profiles(spark, tables_dir))
    return risk.balanced_class_weights(split.where(F.col("split") == "train"))


def train_risk_model(spark: SparkSession, tables_dir: str, out_dir: str):
    """Profile accounts, split them, fit the weighted forest on the training
    accounts and save it under ``out_dir``. Returns the profiles, the model
    inputs with their split, and the model; both tables are stored."""
    from txmon.operators import risk

    profiles = stored(_profiles(spark, tables_dir), "risk_profiles")
    split = risk.stratified_split(profiles).select("from_account", "split")
    inputs = stored(risk.model_inputs(profiles).join(split, "from_account"), "risk_inputs")
    train = inputs.where(F.col("split") == "train")
    model = risk.fit_risk_model(train, risk.balanced_class_weights(train))
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    return profiles, inputs, model


def account_risk_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every profiled account with a class-balanced random forest
    trained on a stratified 80/20 split.

    Saves the model and writes, under ``out_dir``: the scores, accounts and
    share per category, the 15 highest-risk accounts, the classification
    report on the test split and the feature importances."""
    from txmon.operators import risk

    out_dir = out_dir or new_run_dir(spark, "account_risk_scoring")
    profiles, inputs, model = train_risk_model(spark, tables_dir, out_dir)
    scored = risk.risk_categories(risk.risk_scores(inputs, model))
    result = scored.select("from_account", F.col("is_fraud").cast("int").alias("is_fraud"), "split", "risk_score",
                           "risk_category")
    scores_path = os.path.join(out_dir, "scores")
    result.write.mode("overwrite").parquet(scores_path)
    result = spark.read.parquet(scores_path)
    test = model.transform(inputs.where(F.col("split") == "test")).select(
        "is_fraud", (vector_prob_fraud() > 0.5).cast("int").alias("prediction")
    )
    reports = {
        "distribution": risk.risk_distribution(result),
        "top_accounts": risk.top_risk_accounts(result, profiles),
        "classification_report": risk.classification_report(test),
        "feature_importance": risk.feature_importance(model, spark),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))
    return result


def laundering_payment_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from the earlier four fifths of the payments which ones are probably
    laundering, and score every payment.

    Saves the forest (none when the training payments hold one label only), the
    scores and the quality of the highest-scored 1% under ``out_dir``."""
    from txmon.operators import review

    out_dir = out_dir or new_run_dir(spark, "laundering_payment_scores")
    inputs = stored(review.payment_inputs(review.split_by_time(read_payments(spark, tables_dir))), "payment_inputs")
    model = review.fit_payment_model(inputs)
    if model is not None:
        model.write().overwrite().save(os.path.join(out_dir, "model"))
    scores_path = os.path.join(out_dir, "scores")
    review.laundering_probability(inputs, model).write.mode("overwrite").parquet(scores_path)
    scored = spark.read.parquet(scores_path)
    review.review_quality(scored).write.mode("overwrite").parquet(os.path.join(out_dir, "quality"))
    return scored.select("txn_id", "split", "laundering_probability")


def vector_prob_fraud():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array("probability")[1]


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the risk forest, then score every profiled account with
    the saved model."""
    from pyspark.ml.classification import RandomForestClassificationModel

    from txmon.operators import risk

    out_dir = new_run_dir(spark, "risk_scores")
    _, inputs, _ = train_risk_model(spark, tables_dir, out_dir)
    model = RandomForestClassificationModel.load(os.path.join(out_dir, "model"))
    return risk.risk_categories(risk.risk_scores(inputs, model)).select("from_account", "risk_score", "risk_category")


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from txmon.operators import risk

    _, _, model = train_risk_model(spark, tables_dir, new_run_dir(spark, "feature_importance"))
    return risk.feature_importance(model, spark)
