"""Shared fixtures: one local Spark session and the test data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from churnlens.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    # Stored outputs go to the session's checkpoint folder; only when none
    # is configured does the suite provide its own scratch folder.
    if not os.environ.get("SPARK_CHECKPOINT_DIR_SET"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="churnlens-tests-")
    session = build_session("local[8]", app_name="churnlens-tests", shuffle_partitions=8,
                            extra_conf=extra)
    yield session


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, Decimal):
        return (2, round(float(v), 6))
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (date, datetime)):
        return (4, v.isoformat())
    return (5, str(v))


def normalise(rows) -> list[tuple]:
    """Order-insensitive comparable form of result rows."""
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for (ka, va), (kb, vb) in zip(ra, rb):
            if ka != kb:
                return False
            if isinstance(va, float) and isinstance(vb, float):
                if not math.isclose(va, vb, rel_tol=rel, abs_tol=abs_):
                    return False
            elif va != vb:
                return False
    return True
