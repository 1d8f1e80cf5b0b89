"""Session settings the jobs depend on, and where they keep durable output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times are UTC instants; render and bucket them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: UTC time, and JSON objects with a
    repeated key parse to its last value (as JSON readers usually do) when
    features are read as VARIANT, instead of failing the whole document."""
    use_utc(spark)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# Target bytes per task when a job chooses its own partition count.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Spark's size estimate of a plan, or None where it has none."""
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None
    return size if 0 < size < 2**62 else None


def partition_count(df: DataFrame, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """How many partitions to cut `df` into: Spark's size estimate of its plan
    divided by `target_bytes`, never fewer than spark.sql.shuffle.partitions.

    Used where a job picks a count itself (range partitions of running
    aggregates and partitioned writes), so that those stages grow with the
    data instead of staying at a fixed setting.  Unknown sizes fall back to
    the setting.
    """
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = estimated_bytes(df)
    return base if size is None else max(base, size // target_bytes + 1)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Durable tables, streaming checkpoints and lineage cuts go here, so that
    every executor sees them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, object store or a shared mount) before running this job"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared root."""
    return f"{shared_root(spark)}/tremor/{job}/run-{uuid.uuid4().hex}"
