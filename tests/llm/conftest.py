import os
import random

import pytest

from urbanflow.sources.tables import read_table


@pytest.fixture(scope="session")
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls and repeated rows."""
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents")


@pytest.fixture(scope="session")
def small_documents(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")
