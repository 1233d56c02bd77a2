import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

import corpus


@pytest.fixture(scope="session")
def rows():
    return corpus.documents()


@pytest.fixture(scope="session")
def documents(spark, rows):
    return corpus.frame(spark, rows).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus.frame(spark, [])
