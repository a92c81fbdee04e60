"""Trained models must reach Python workers that don't have this package."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import rollwise

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # of this process only: workers start without it
from rollwise.llm import jobs
from rollwise.session import build_session
spark = build_session("workers", "local[4]", {"spark.sql.shuffle.partitions": "4"})
for job in (jobs.quality_scores_job, jobs.languages_job):
    assert job(spark, sys.argv[2]).count() > 0
    job(spark, sys.argv[2]).write.format("noop").mode("overwrite").save()
spark.stop()
"""


def test_models_reach_workers_without_the_package(sf0001):
    folder = tempfile.mkdtemp(prefix="rollwise-worker-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(rollwise.__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, sf0001], cwd=folder, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
