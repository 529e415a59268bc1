"""Fixtures that exercise the large-scale code paths on small corpora."""

import pytest

from tests.llm.corpora import LARGE_SCALE_SETTINGS, generate_edge_case_documents, table


@pytest.fixture(scope="session")
def large(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def rows():
    return generate_edge_case_documents()


@pytest.fixture(scope="session")
def docs(large, rows):
    return table(large, rows)


@pytest.fixture(scope="session")
def no_docs(large):
    return table(large, [])
