"""Where jobs put the tables and files they write when the caller names no folder.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``
(the same place lineage-cutting checkpoints go), so every executor can read what
another one wrote.  Only a local-mode session without that setting gets a fresh
temporary folder, which is then set as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating one only in local mode."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; point it at a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="moodflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/moodflow/{job}-{uuid.uuid4().hex[:12]}"
