"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import pytest

from civitas.session import local_session
from support import data_dir


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def tables():
    return data_dir
