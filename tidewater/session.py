"""Session helpers: settings the operators rely on and the shared storage folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job of this library expects.  UTC keeps day, hour and text
# renderings of event time independent of the machine; AQE re-plans joins and
# coalesces partitions at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, sink tables and lineage cuts live below it, so they
    survive the loss of any executor.  The setting is read from the session and
    never invented here: a job without it fails early with a clear message.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` use the shared folder named by the session.

    The setting is read from the session; a context started before it was set gets
    the same folder, and nothing is invented when it is missing.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tidewater/{job}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package's code usable by Python workers that cannot import it.

    Operators that run pandas code on executors call this first.  Functions and
    classes of the package are then serialized with their code (by value) instead of
    by module name, so workers need neither an installed copy nor a shipped archive.
    Where the package is installed on every node this changes nothing.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def python_partitions(spark: SparkSession) -> int:
    """Partition count for stages that run pandas code on executors.

    Adaptive execution sizes partitions by bytes and would merge the small
    pre-aggregated inputs of such stages into a few tasks; their cost is per row
    of Python work, so they are spread over every core instead.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism)
