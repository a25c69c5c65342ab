"""Where jobs write intermediate and output files.

Jobs that must write (exports, partitioned tables, stream checkpoints, ledgers) put their files
under the folder the session names in ``spark.checkpoint.dir``. On a cluster it must be on storage
that all executors and the driver share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder of the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"start the session with {CHECKPOINT_CONF} set to a folder that all executors share")
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call, under the shared folder."""
    return f"{shared_root(spark).rstrip('/')}/quillon/{label}-{uuid.uuid4().hex[:12]}"
