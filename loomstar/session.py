"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions and splits skewed join partitions (one customer can hold a large
# share of all orders); broadcast joins stay under Spark's size threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "loomstar", extra: dict[str, str] | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and staged tables.

    Taken from the session's checkpoint directory (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); jobs never fall back to a machine-local
    temporary folder, which executors on other hosts could not read.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running jobs that stage tables"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark delete a finished step's shuffle files, so that long jobs don't pile them up."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python some at a time, so that its memory doesn't grow with the rows of a partition."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1024")


# Shuffles start with more, smaller partitions, which adaptive execution unites up to its advisory size. Joins hash the
# smaller side where its partitions are small, instead of sorting both, and split partitions that one key makes large.
BOUNDED_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def bound_tasks(spark: SparkSession) -> None:
    """Keep the memory of one task steady as tables grow, also where one customer has a large share of the orders."""
    for key, value in BOUNDED_TASKS_CONF.items():
        spark.conf.set(key, value)
