"""Run a script in a Spark session whose Python workers cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

_SCRIPT_PRELUDE = """
import sys
from importlib.util import find_spec
from pyspark.sql import SparkSession

few = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local[*]").config(map=few).getOrCreate()
assert spark.sparkContext.parallelize(["faultcast"], 1).map(find_spec).collect() == [None]
package_root, data_dir = sys.argv[1:]
sys.path.insert(0, package_root)
"""


def run_with_plain_workers(script, data_dir, empty_dir):
    """Run ``script`` in a subprocess, with ``spark`` and ``data_dir`` set, and assert success."""
    command = [
        sys.executable,
        "-c",
        _SCRIPT_PRELUDE + script,
        Path(__file__).parents[1],
        data_dir,
    ]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        command, cwd=empty_dir, env=env, capture_output=True, text=True
    )
    assert result.returncode == 0, result.stderr[-3000:]
