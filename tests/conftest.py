"""Session-scoped fixtures: a Spark session and three test datasets."""

import pytest

from tests import made_up
from tests.support import create_local_session, get_sample_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    """Small edge-case tables with many ties, duplicates, nulls and unparseable values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """A dataset in which every table is empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def all_data(awkward_data, empty_data):
    return [get_sample_data_dir("sf0.001"), awkward_data, empty_data]
