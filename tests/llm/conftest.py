import pytest

from hiretally.llm.tokenizer import tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def byte_tokenizer():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer():
    return tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def piece_tokenizer():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return create_documents_df(spark, [])
