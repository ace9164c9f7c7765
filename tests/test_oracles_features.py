"""Feature and profile queries against their DuckDB reference SQL."""

import pytest

from tests.helpers import assert_frames_match, data_dir, duck
from txmon.operators import features
from txmon.plans import profiles

CASES = [
    (profiles.category_codes, features.CATEGORY_CODES_SQL),
    (profiles.transaction_features, features.TRANSACTION_FEATURES_SQL),
    (profiles.account_statistics, features.ACCOUNT_STATISTICS_SQL),
    (profiles.account_mismatch_rate, features.ACCOUNT_MISMATCH_RATE_SQL),
    (profiles.account_common_format, features.ACCOUNT_COMMON_FORMAT_SQL),
    (profiles.account_profiles, features.ACCOUNT_PROFILES_SQL),
    (profiles.anomaly_feature_matrix, features.ANOMALY_FEATURE_MATRIX_SQL),
    (profiles.risk_feature_matrix, features.RISK_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    d = data_dir(scale)
    actual = job(spark, d).toPandas()
    expected = duck(d, sql)
    assert len(actual) > 0
    assert_frames_match(actual, expected)
