"""Test checkpoint directory resolution and failure handling for concurrent jobs."""

import time
from types import SimpleNamespace

import pytest

from nightledger.runtime import run_concurrently, materialize, get_checkpoint_dir, stage


def session(master: str, conf: dict):
    """Return a minimal SparkSession stub for resolving the checkpoint directory."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    cluster_session = session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert get_checkpoint_dir(cluster_session) == "hdfs:///scratch"
    assert get_checkpoint_dir(session("local[2]", {}))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session("yarn", {}))


def test_failure_is_raised_only_after_other_jobs_finish(spark):
    completed = []

    def run_slow_job() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_job])
    assert completed
