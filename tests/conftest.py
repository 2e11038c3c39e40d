from __future__ import annotations

import pytest

from coursehouse.storage.lakehouse import Lakehouse
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.helpers import sample_folder, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a directory containing the smallest sample tables plus edge-case rows."""
    return write_edge_case_tables(
        sample_folder("sf0.001"), tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
