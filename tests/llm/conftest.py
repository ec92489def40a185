"""Shared DataFrame and tokenizer fixtures for the corpus operator tests."""

import pytest

from packflow.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from packflow.llm.segments import tokenizer_path


@pytest.fixture
def documents(spark):
    """Return a DataFrame factory that accepts texts (numbered from 0) or (doc_id, text) pairs."""

    def make_documents_df(texts):
        rows = [
            text if isinstance(text, tuple) else (n, text)
            for n, text in enumerate(texts)
        ]
        return spark.createDataFrame(rows, "doc_id long, text string")

    return make_documents_df


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer_file(request) -> str:
    return str(tokenizer_path(request.param))
