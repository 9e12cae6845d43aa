"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every plume job relies on: UTC for the text-time arithmetic,
# adaptive execution for runtime join choice, partition coalescing and skew
# splitting of hot runs in joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_DRIVER_MEMORY = "16g"


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "plume", conf: dict | None = None) -> SparkSession:
    """Return the active session or build one with plume's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        # In local mode the driver JVM is the only executor.
        settings["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path; the setting is read
    from the session. A local session without it gets a private folder,
    registered as the checkpoint directory; on a cluster the job fails.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="plume-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    else:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path below the shared folder; ``fresh`` adds a unique leaf."""
    path = "/".join([checkpoint_root(spark), "plume", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


# Rows that go to Python at once when they hold long texts. Spark's default of 10,000 takes about 100 MB in every task.
TEXT_BATCH_ROWS = 1_000


def limit_text_batches(spark: SparkSession) -> None:
    """Send at most TEXT_BATCH_ROWS rows to Python at once from now on; a smaller setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXT_BATCH_ROWS:
        spark.conf.set(key, str(TEXT_BATCH_ROWS))


def materialize(df, spark: SparkSession | None = None):
    """Compute ``df`` once and cut its lineage through a table in the shared folder.

    The rows are written as Parquet below ``spark.checkpoint.dir`` and read
    back, so later stages (and retries after a lost executor) read the stored
    table instead of recomputing the upstream plan.
    """
    spark = spark or df.sparkSession
    path = work_path(spark, "stage", fresh=True)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
