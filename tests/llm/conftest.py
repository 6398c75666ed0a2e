"""Shared fixtures for small test corpora and the tokenizer model."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import write_documents
from tillwatch.llm.corpus import read_corpus
from tillwatch.llm.piece_model import PieceModel, load_model


@pytest.fixture
def make_docs(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a function that builds a corpus from `(doc_id, text)` rows.

    The corpus has extra columns whose names conflict with the operators' internal columns.
    """
    return lambda rows: read_corpus(
        spark, write_documents(tmp_path_factory.mktemp("docs"), rows)
    )


@pytest.fixture(scope="session")
def piece_model(spark) -> PieceModel:
    return load_model(spark)
