import os

import pytest

from barrelcast.llm.shipping import share_code


@pytest.fixture(autouse=True)
def code_on_workers(spark):
    share_code(spark)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Documents from (doc_id, text) pairs, with a column whose name operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, score string")

    return make
