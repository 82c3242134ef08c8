import os

import pytest

from orderwire.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from orderwire.llm.tokenizing import resolve_tokenizer_path


def _get_tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the tokenizer files")
    return resolve_tokenizer_path(name)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return _get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return _get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(autouse=True)
def shuffles_kept_again(spark):
    """Reset shuffle file cleanup after each test, because the pipeline leaves it enabled on the shared session."""
    yield
    spark.conf.unset("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
