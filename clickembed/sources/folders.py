"""Helpers for managing directories on the cluster's shared file system."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Directories created by this process. No other directory is ever deleted.
_claimed_folders: set[str] = set()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may go without one. It gets a temporary folder, removed at exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="clickembed-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, grouped by application ID to simplify cleanup."""
    app_id = spark.sparkContext.applicationId
    return claim_folder(
        spark,
        f"{get_shared_root(spark)}/clickembed/{app_id}/{prefix}-{uuid.uuid4().hex}",
    )


def claim_folder(spark: SparkSession, path: str) -> str:
    """Register a directory as owned by this process, unless it already exists, and return its path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        _claimed_folders.add(path)
    return path


def release_folder(spark: SparkSession, path: str) -> None:
    """Delete a directory if this process has claimed it; otherwise do nothing."""
    if path in _claimed_folders:
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _claimed_folders.remove(path)


def list_committed_versions(
    spark: SparkSession, base_dir: str, prefix: str
) -> dict[int, str]:
    """Return the committed ``<prefix>-<version>`` subdirectories, keyed by version. Incomplete writes are ignored."""
    fs, pattern = _resolve_hadoop_path(spark, f"{base_dir}/{prefix}-*/_SUCCESS")
    paths = [
        marker.getPath().getParent().toString()
        for marker in fs.globStatus(pattern) or []
    ]
    return {int(path.rpartition("-")[2]): path for path in paths}


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
