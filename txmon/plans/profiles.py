"""Jobs that build model features and account profiles from payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txmon.operators import features
from txmon.sources.tables import read_payments, write_side_outputs


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.category_codes(read_payments(spark, tables_dir))


def transaction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.transaction_feature_columns(read_payments(spark, tables_dir))


def account_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.account_statistics(read_payments(spark, tables_dir))


def account_mismatch_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.account_mismatch_rate(read_payments(spark, tables_dir))


def account_common_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.account_common_format(read_payments(spark, tables_dir))


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account profiles; how many accounts and fraud accounts they hold is
    written beside as a report."""
    profiles = features.account_profiles(read_payments(spark, tables_dir))
    write_side_outputs(spark, "account_profiles", {"counts": features.profile_counts(profiles)})
    return profiles


def anomaly_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.anomaly_feature_matrix(read_payments(spark, tables_dir))


def risk_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.risk_feature_matrix(features.account_profiles(read_payments(spark, tables_dir)))
