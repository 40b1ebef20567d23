"""The shared checkpoint folder and per-run folders."""

from __future__ import annotations

from txwait.workspace import run_dir, scratch_root


def test_scratch_root_uses_the_session_setting(spark):
    root = scratch_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and "/txwait-runs/job-" in a
