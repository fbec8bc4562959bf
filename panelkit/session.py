"""Session settings and the shared scratch folder.

Jobs that cut lineage or stage a table before publishing it need a folder every executor
can reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``; jobs read
it from the session and never pick a machine-local folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry.  AQE coalesces small shuffle partitions and picks
# broadcast joins from measured sizes; the UI stays off for batch jobs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "panelkit", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with a private checkpoint folder."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    scratch_root(spark)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory set with ``setCheckpointDir``).  Only a
    local-mode session without one gets a fresh private folder; a cluster session without
    one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        current = tempfile.mkdtemp(prefix="panelkit-checkpoint-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared scratch folder (not created yet)."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
