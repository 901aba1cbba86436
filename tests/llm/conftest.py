import os

import pytest

DOCS = "doc_id long, text string, lang string, id string, score string"


@pytest.fixture
def docs_of(spark):
    """Documents from (id, text) pairs, with further columns whose names operators use themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], DOCS)
    return make


@pytest.fixture
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
