import pytest

from tests.llm.rows import SCHEMA, corpus, with_clashing_columns


@pytest.fixture(scope="session")
def rows():
    return corpus()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
