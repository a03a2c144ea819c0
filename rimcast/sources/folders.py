"""Hadoop FileSystem helpers and management of output, working and checkpoint directories."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names directly under ``path``, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an optionally compressed UTF-8 file, or None if it is empty."""
    (fs, hadoop_path), io = _get_fs_and_path(spark, path), spark._jvm.java.io
    codecs = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    with closing(fs.open(hadoop_path)) as stream:
        codec = codecs.getCodec(hadoop_path)
        decompressed = codec.createInputStream(stream) if codec else stream
        return io.BufferedReader(io.InputStreamReader(decompressed, "UTF-8")).readLine()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def claim_output_dir(spark: SparkSession, path: str) -> str:
    """Ensure that the directory ``path`` is safe to overwrite, and return it.

    Ownership is recorded in a hidden sibling marker file, created only if the directory does not
    exist yet. A rerun can overwrite its own output, but a mistyped path cannot destroy other data.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, marker = _get_fs_and_path(
        spark, f"{hadoop_path.getParent()}/.{hadoop_path.getName()}.rimcast"
    )
    if not fs.exists(marker):
        if fs.exists(hadoop_path):
            raise FileExistsError(
                f"{path} was not written by rimcast and is left as it is"
            )
        fs.create(marker).close()
    return path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    Falls back to the context's checkpoint directory or, in local mode only, a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rimcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
