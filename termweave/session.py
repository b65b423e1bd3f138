"""SparkSession helpers and the recommended Spark configuration for this library."""

import atexit
import os
import shutil
import tempfile
from threading import Lock

from pyspark.sql import SparkSession

# These settings only affect performance. A search is a chain of short, CPU-heavy stages that share
# much of their generated code, so cache that code and keep small shuffles parallel.
RECOMMENDED_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On small tables in local mode, query planning and memory allocation cost more than processing the rows.
_LOCAL_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.lightweightPlanChangeValidation": "false",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_checkpoint_dir_lock = Lock()


def get_local_session(cores: int | str = "*", memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session for experimentation and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("termweave")
        .config(map=RECOMMENDED_SETTINGS | _LOCAL_SETTINGS)
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8" if cores == "*" else str(cores))
        .getOrCreate()
    )


def get_cli_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local session when run as plain Python."""
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        SparkSession.builder.config(map=RECOMMENDED_SETTINGS).getOrCreate()
        if is_spark_submit
        else get_local_session()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    On a cluster, set it with ``spark.checkpoint.dir``. In local mode it defaults to a temporary
    directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="termweave-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")
