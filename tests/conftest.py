"""Shared fixtures: one local Spark session and the landed test data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from govlake.session import build_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="govlake-test-")
    session = build_session("local[*]", app_name="govlake-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": checkpoints})
    yield session
    session.stop()


def landed_dirs() -> list[str]:
    """The smallest data set, plus the copy with nulls and repeated rows when it is there."""
    dirs = [data_root() / "sf0.001", data_root() / "odd"]
    return [str(d) for d in dirs if d.is_dir()]
