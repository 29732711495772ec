"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings applied by ``configure``. UTC is needed because timestamps are
# compared and formatted as instants; the rest let Catalyst and AQE size the
# plan at runtime instead of relying on fixed partition counts.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition columns stay strings ('04', not 4).
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # An object with a repeated key is valid JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job in this package assumes."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local session without one gets a fresh folder of its own; on a
    cluster a machine-local folder would not survive the loss of an executor,
    so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current and spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
        current = sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder (for example on HDFS or an "
                "object store): jobs checkpoint small key tables there and write run outputs under it"
            )
        current = tempfile.mkdtemp(prefix="quotelake-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one job run's tables."""
    return f"{shared_dir(spark)}/quotelake-runs/{label}-{uuid.uuid4().hex}"


@contextmanager
def removed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run within lose their shuffle files as soon as they end.

    Otherwise the files stay until Spark's driver collects garbage, which can be
    long after the job. Meant for steps that are checkpointed.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
