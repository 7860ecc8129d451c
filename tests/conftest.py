"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
given by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from assetlens.session import local_session

    return local_session(cores=8, shuffle_partitions=8, app="assetlens-tests")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_root(), "sf0.001")
