"""Fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import DOCUMENTS, EDGE_CASE_ROWS
from tickloom.llm import bpe
from tickloom.llm.frames import BROADCAST_ROWS_CONF_KEY
from tickloom.llm.queries import TOKENIZER_FILE


@pytest.fixture
def documents(frame):
    """Return a factory that builds a documents DataFrame from row tuples, or from texts with ids assigned from 0."""

    def build_documents(rows):
        return frame(
            DOCUMENTS,
            [
                row if isinstance(row, tuple) else (i, row, "en", "web")
                for i, row in enumerate(rows)
            ],
        )

    return build_documents


@pytest.fixture
def odd_documents(documents):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: once with broadcast lookups and once with broadcasting disabled."""
    settings = {
        BROADCAST_ROWS_CONF_KEY: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items() if request.param == "shuffle" else ():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def vocabulary(spark, tokenizer_path):
    return bpe.broadcast_vocabulary(spark, tokenizer_path)
