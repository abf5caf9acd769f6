"""Session settings and shared working folders.

Jobs that write intermediate or output tables put them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), so that every executor
and a restarted driver can see them.  A local session without that setting
gets a private temporary folder; a cluster session without it is refused,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs are tuned for on a large cluster: adaptive
# execution re-plans joins from measured sizes, merges small shuffle
# partitions and splits skewed ones; 256 MB input splits and 256 MB shuffle
# targets keep task counts moderate at many terabytes.  Results never depend
# on them (all time arithmetic is zone-free), only speed does.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply ``RECOMMENDED_CONF`` (and ``overrides``) to a session's runtime settings."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="marketbars-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of job ``name`` under the shared root; its first writer creates it."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/marketbars/{name}-{uuid.uuid4().hex[:12]}"
