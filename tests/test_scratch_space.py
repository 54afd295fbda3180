"""Test that batched jobs retain checkpoint files for only a few batches at a time."""

import time
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from faultcast import runtime
from faultcast.models.naive_bayes import NaiveBayes
from tests.support import examples, collect_sorted_tuples


def test_materialize_cleans_up_unreferenced_checkpoints(spark, monkeypatch):
    checkpoint_dir = Path(urlparse(runtime.get_checkpoint_dir(spark)).path)
    referenced_df = runtime.materialize(spark.range(5))
    existing_paths = set(checkpoint_dir.iterdir())
    runtime.materialize(spark.range(7))
    (unreferenced_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    deadline = time.monotonic() + 30
    while unreferenced_path.exists() and time.monotonic() < deadline:
        monkeypatch.setattr(runtime, "_next_collection", 0)
        runtime.materialize(spark.range(1))
        time.sleep(0.5)
    assert not unreferenced_path.exists() and referenced_df.count() == 5
