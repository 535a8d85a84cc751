"""Session construction and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder, created here for the lifetime of the process.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "urbanflow") -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC clock, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    master is local, a private folder is made once and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="urbanflow-")
        sc.setCheckpointDir(_LOCAL_DIRS[key] + "/checkpoints")
    return _LOCAL_DIRS[key]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of one job under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the shared work root's checkpoint folder.

    Unlike a local checkpoint, the data survives the loss of the executor that
    computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
