"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is not a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in ascending order."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or ())


def max_numbered_entry(spark: SparkSession, folder: str) -> int:
    """Return the highest numeric entry name in a folder, or 0 if there is none."""
    names = (path.rpartition("/")[2] for path in find(spark, f"{folder}/[0-9]*"))
    return max((int(name) for name in names if name.isdigit()), default=0)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    file_system, source_path = _resolve_path(spark, source)
    if not file_system.rename(source_path, _resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.draft"
    file_system, hadoop_path = _resolve_path(spark, temp_path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    move_file(spark, temp_path, path)


def write_json(spark: SparkSession, path: str, note: dict) -> None:
    """Atomically write a small dict to a JSON file."""
    write_file_atomically(spark, path, json.dumps(note).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a file written by :func:`write_json`, or return an empty dict if it doesn't exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    if (
        folder := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or context.getCheckpointDir()
    ):
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_folder = Path(tempfile.mkdtemp(prefix="canvass-")).as_uri()
    file_system, hadoop_path = _resolve_path(spark, temp_folder)
    file_system.deleteOnExit(hadoop_path)
    context.setCheckpointDir(temp_folder)
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder under the shared folder. It is deleted when the application exits."""
    path = f"{shared_folder(spark).rstrip('/')}/canvass-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


class ScratchFolder:
    """A scratch folder that the caller can delete before the application exits."""

    def __init__(self, spark: SparkSession):
        self.path = create_scratch_folder(spark)
        self._file_system, self._location = _resolve_path(spark, self.path)

    def release(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder that is deleted when the ``with`` block exits."""
    folder = ScratchFolder(spark)
    try:
        yield folder.path
    finally:
        folder.release()
