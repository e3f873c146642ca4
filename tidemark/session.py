"""Session settings and the shared working folder.

Jobs that store tables, control state or streaming checkpoints keep them
under the folder named by ``spark.checkpoint.dir`` (the cluster's shared
checkpoint location).  Only a local-mode session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should give the session: adaptive execution re-plans
# joins at run time (broadcast only when a side is measured small, split
# skewed partitions), coalesces small shuffle partitions and keeps shuffle
# partitions near the advisory size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set a private one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running stateful jobs"
        )
    root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tidemark", f"{purpose}-{uuid.uuid4().hex[:12]}")
