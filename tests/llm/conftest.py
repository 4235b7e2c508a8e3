import os

import pytest

from patchrank.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from patchrank.llm.word_cache import resolve_tokenizer_path
from tests.support.tables import settings_of


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def model_path(tokenizer_path):
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables keep multiple partitions."""
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
