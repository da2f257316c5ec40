import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import create_documents_df, build_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    return create_documents_df(spark, build_edge_case_documents())


@pytest.fixture(scope="session")
def no_documents(spark) -> DataFrame:
    return create_documents_df(spark, [])
