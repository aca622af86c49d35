"""Session helpers: building a local session and finding the shared working folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "grimoire", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and UTC time; extra settings via keyword arguments.

    Keyword names use '__' for '.', e.g. spark__sql__shuffle__partitions="64".
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    for key, value in defaults.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir (or the context's checkpoint dir).

    Jobs write intermediate tables and cut lineage there; a machine-local folder would be lost
    with its executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh sub-folder of the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/grimoire-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD checkpoints at the shared folder when the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
