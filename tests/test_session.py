"""Jobs write inside the shared folder the session names, in a fresh folder per run."""

from __future__ import annotations

from filingflow.session import run_dir, shared_dir


def test_run_folders_live_in_the_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    base = shared_dir(spark)
    assert configured.rstrip("/").split("/")[-1] in base
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))
