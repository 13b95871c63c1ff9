"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for window bounds and keys,
# adaptive execution for runtime re-planning (coalescing, skew splits and
# size-checked broadcast conversion), and dynamic partition overwrite so a
# refresh rewrites only the date partitions it touched.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A JSON object or label set naming a key twice keeps the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tickwise", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


JOB_CONF_KEYS = ("spark.sql.session.timeZone", "spark.sql.variant.allowDuplicateKeys",
                 "spark.sql.mapKeyDedupPolicy")


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs' results depend on to an existing session.

    Window bounds, trade dates and keys are UTC wall-clock values, so the
    session time zone must be UTC whichever session runs the job.
    """
    for key in JOB_CONF_KEYS:
        if spark.conf.get(key, None) != DEFAULT_CONF[key]:
            spark.conf.set(key, DEFAULT_CONF[key])


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and staging tables live here so that they
    survive the loss of an executor. The setting must be present; sessions built
    for tests set it to a folder of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/tickwise/{name}-{uuid.uuid4().hex}"
