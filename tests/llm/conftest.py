"""Shared dataset fixtures for the corpus tests."""

import pytest
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def sample_corpus():
    return get_data_dir("sf0.01")
