from __future__ import annotations

import os
import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "Set TOKENIZER_DIR to the folder of tokenizer files."
    )


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch):
    """Fail the test if a broadcast value references a class from this package.

    Unlike tasks, broadcasts are serialized without code, so executors without the package could not unpickle them.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        if b"fairstop." in pickle.dumps(value):
            pytest.fail("A broadcast value names a class of this package.")
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
