"""Where jobs keep checkpoints and intermediate tables: a folder that all executors share.

It is the session's ``spark.checkpoint.dir``. Without that setting it lies in the session's warehouse folder, which
executors have to reach in any case.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which is set if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or os.path.join(warehouse, "_scratch"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder, for one run of one job."""
    return os.path.join(ensure_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
