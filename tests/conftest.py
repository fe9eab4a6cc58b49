import os

import pytest

from abiloom.sources.tables import Tables
from tests.support.sample import make_sample_tables, write_tables
from tests.support.session import start_session
from tests.support.world import ReferenceDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR isn't set")


@pytest.fixture(scope="session")
def world(tmp_path_factory):
    """Handwritten sample tables, loaded for the brute-force reference implementations."""
    return ReferenceDataset(
        write_tables(tmp_path_factory.mktemp("sample"), make_sample_tables())
    )


@pytest.fixture(scope="session")
def sample(spark, world):
    """The same sample tables as ``world``, read through Spark."""
    return Tables(spark, world.folder)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out put")
