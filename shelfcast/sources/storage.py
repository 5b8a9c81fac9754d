"""Shared file system utilities, and materialization of DataFrames to truncate lineage.

Paths are resolved through the Hadoop FileSystem API, so any store that Spark can write to works.
"""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset.

    Spark's own checkpoints, which long model fits depend on, are directed there as well.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not checkpoint_dir and not LOCAL_MASTER.fullmatch(sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="shelfcast-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None, job: str) -> str:
    """Return a job's output directory: ``output_dir`` if given, else a new shared directory."""
    resolved_dir = (
        str(output_dir).rstrip("/") if output_dir else _new_scratch_path(spark, job)
    )
    log.info("%s writes to %s", job, resolved_dir)
    return resolved_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and read it back.

    The result survives executor loss and gives Spark accurate size statistics for planning
    broadcast joins. The scratch table is deleted when the application exits.
    """
    return _write_scratch(df, _new_scratch_path(df.sparkSession, "scratch"))


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table when the block exits."""
    with scratch_folder(df.sparkSession) as scratch_dir:
        yield _write_scratch(df, scratch_dir)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory on shared storage and delete it when the block exits."""
    scratch_dir = _new_scratch_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves identically on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match the glob ``pattern``."""
    escaped_dir = re.sub(r"[][*?{}\\]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        entry.getPath().toString() for entry in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame, max_sampled_files: int = 200) -> float:
    """Estimate the total size of the input files of ``df``, sampling evenly if there are many."""
    files = sorted(df.inputFiles())
    sampled_files = files[:: len(files) // max_sampled_files + 1]
    n_bytes = sum(
        size_in_bytes(df.sparkSession, unquote(file)) for file in sampled_files
    )
    return n_bytes * len(files) / max(len(sampled_files), 1)


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when the file or directory is rewritten or appended to."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath()}:{status.getModificationTime()}:{size_in_bytes(spark, path)}"


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. An existing file is never overwritten."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def _write_scratch(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(folder)


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{get_checkpoint_dir(spark)}/shelfcast/{label}-{uuid.uuid4().hex}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
