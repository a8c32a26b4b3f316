"""Shared working folders for job outputs.

Jobs write their intermediate and published tables under the shared folder
the cluster names in ``spark.checkpoint.dir``. Every run takes a new
sub-folder, so a run never touches the files of another.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session running in local mode with no such setting gets a fresh
    temporary folder, registered as its checkpoint folder; on a cluster the
    setting is required, since a machine-local folder is not shared.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at storage all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/vitalstats/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
