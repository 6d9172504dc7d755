import pytest
from pyspark.sql import DataFrame

from tests.llm.support import EDGE_CASE_DOCUMENTS, table, with_conflicting_columns


@pytest.fixture
def odd_documents(spark) -> DataFrame:
    """Return edge cases: null, empty and very long texts, null ids, duplicate ids and rows, and conflicting columns."""
    return with_conflicting_columns(table(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture
def no_documents(spark) -> DataFrame:
    """Return an empty documents DataFrame."""
    return table(spark, [], "doc_id long, text string, source string")
