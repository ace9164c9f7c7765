"""Small made-up corpora shared by the tests."""

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, finds string, value string"


@pytest.fixture
def docs(spark):
    """Builds a documents table, with further columns whose names operators use."""

    def make(texts, first_id=1):
        rows = [(i, t, "en", f"owner{i % 3}", None if t is None else len(t), 0.5, "x", "y") for i, t in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, DOC_SCHEMA)

    return make
