"""Test that the operators run on workers that cannot import this package."""

import os
import subprocess
import sys
from pathlib import Path

import ledgerloom

SCRIPT = """
import sys

sys.path.insert(0, sys.argv[1])
from ledgerloom.llm import queries
from ledgerloom.session import build_session

spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
finds_package = spark.sparkContext.range(1).map(lambda _: __import__("importlib.util").util.find_spec("ledgerloom"))
assert finds_package.collect() == [None]
for query in (queries.language_model_scores, queries.byte_pair_encoding, queries.main_text):
    assert query(spark, sys.argv[2]).collect()
"""


def test_queries_run_without_package_installed_on_workers(sample_dir, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(ledgerloom.__file__).parents[1]),
        sample_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert result.returncode == 0, result.stderr[-3_000:]
