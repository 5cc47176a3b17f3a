"""Shared fixtures: one local Spark session and the folder of test tables.

The tables live in the folder named by ``TEST_DATA_DIR`` (holding sf0.001, sf0.01
and sf0.1). The session gets a private checkpoint folder, since none is configured.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from stresslab.session import CHECKPOINT_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4)
    if not session.conf.get(CHECKPOINT_CONF, None):
        folder = tempfile.mkdtemp(prefix="stresslab-test-ckpt-")
        session.conf.set(CHECKPOINT_CONF, folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")
