"""Where jobs keep the tables they write: models, standing tables, sinks.

Everything lives under the session's checkpoint directory, the shared folder
a cluster names in ``spark.checkpoint.dir``, so written tables and checkpoints
survive the loss of any executor.  Only a local-mode session with no setting
gets a private temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from placewise.sources import files


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative and streaming jobs need a "
            "shared folder for checkpoints and written tables"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="placewise-checkpoints-"))
    return sc.getCheckpointDir()


def _as_path(uri: str) -> str:
    return uri[len("file:") :] if uri.startswith("file:") else uri


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one job run."""
    base = _as_path(checkpoint_dir(spark))
    return os.path.join(base, "placewise", purpose, uuid.uuid4().hex)


class Steps:
    """Intermediate tables of one job, written as Parquet and read back.

    Parquet takes a fraction of the disk of a checkpoint, which keeps rows uncompressed,
    and cuts the lineage just the same.  Tables that are no longer read can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.folder = spark, new_folder(spark, purpose)
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_before_last(self) -> None:
        """Remove all tables saved here but the last one."""
        for k in range(1, self.count):
            files.remove(self.spark, f"{self.folder}/{k}")
