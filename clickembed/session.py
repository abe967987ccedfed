"""SparkSession builder with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Delete checkpoint files once they are no longer referenced; long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Logs compress to about 9 bytes per row, so 1 MB is enough data to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # By default, hash aggregation of lists and sketches falls back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Recording the Python call site of every expression slows down jobs that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Over loopback TCP, each Python task waits about 40 ms for an ACK, which adds up during training.
    "spark.python.unix.domain.socket.enabled": "true",
    # Iterative jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "clickembed", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Master, memory and ``spark.checkpoint.dir`` are left to the cluster or to ``overrides``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
