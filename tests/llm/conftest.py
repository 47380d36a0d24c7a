import pytest

from airtally.llm.corpus import BYTE_TOKENIZER, tokenizer_path
from airtally.llm.tokenizer import TokenizerFile
from airtally.session import temporary_settings
from tests.llm.samples import documents, make_edge_case_documents


@pytest.fixture(scope="session")
def tokenizer():
    return TokenizerFile.read(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_documents())


@pytest.fixture
def tiny_batches(spark):
    """Use small Arrow batches so groups of rows span batch boundaries."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        yield
