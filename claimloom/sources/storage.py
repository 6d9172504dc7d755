"""Folders on the cluster's shared file system.

Stored data is never deleted. It is replaced by publishing a new version alongside the old one, so
readers never see a partial write and a failed job leaves the last good version in place.
"""

import atexit
import logging
import os
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)


class Folder:
    """A path on any file system that Spark can write to. The ``path`` attribute is fully qualified."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._to_hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_hadoop_path(str(path))
        self._file_system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def create(self) -> "Folder":
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._to_hadoop_path(self.path))
        return self

    def find(self, pattern: str = "*") -> list[str]:
        """Return the entries that match a glob pattern, sorted and relative to this folder."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        matches = (
            self._file_system.globStatus(
                self._to_hadoop_path(f"{escaped_path}/{pattern}")
            )
            or []
        )
        return sorted(
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        )

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total bytes from the file system's content summary."""
        summary = self._file_system.getContentSummary(self._to_hadoop_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def touch(self, name: str) -> None:
        """Create an empty marker file."""
        self._file_system.createNewFile(self._to_hadoop_path(self.path, name))

    def write(self, name: str, content: bytes) -> str:
        """Write a small file and return its path. Fail if the file already exists."""
        stream = self._file_system.create(self._to_hadoop_path(self.path, name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{name}"

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path for executor tasks, which cannot access Hadoop's file systems."""
        scheme, _, location = self.path.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), os.path.normpath(location)
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder."""
        source = self._to_hadoop_path(self.path, name)
        target = self._to_hadoop_path(self.path, new_name)
        if not self._file_system.rename(source, target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")


class VersionedFolder:
    """A dataset whose versions are stored as numbered subfolders of ``root``."""

    MARKER = "_PUBLISHED"

    def __init__(self, root: Folder):
        self.root = root

    @contextmanager
    def publish(self) -> Iterator[Folder]:
        """Yield a new folder to write to, and publish it as the current version if the block succeeds."""
        next_version = 1 + max(
            (int(name.split("-")[1]) for name in self._published()), default=0
        )
        folder = self.root / f"version-{next_version:08d}-{uuid.uuid4().hex[:8]}"
        yield folder
        folder.touch(self.MARKER)
        _log.info("Published %s", folder.path)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._published())

    def current(self) -> Folder:
        """Return the latest published version."""
        published_versions = self._published()
        if not published_versions:
            raise FileNotFoundError(f"Nothing has been published in {self.root.path}")
        return self.root / published_versions[-1]

    def superseded(self) -> list[str]:
        """Return the paths of older published versions, for a retention policy to expire."""
        return [f"{self.root.path}/{name}" for name in self._published()[:-1]]

    def _published(self) -> list[str]:
        return [
            posixpath.dirname(marker)
            for marker in self.root.find(f"version-*/{self.MARKER}")
        ]


def latest(folder: Folder) -> Folder:
    """Return the latest published version in ``folder``, or the folder itself if there is none."""
    versions = VersionedFolder(folder)
    return versions.current() if versions.exists() else folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session, whose executors all share one machine, may go without that setting. It gets a
    temporary folder of its own, which lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="claimloom-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, destination: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``destination`` if set, otherwise a unique path under the shared folder."""
    return Folder(
        spark,
        destination
        or f"{get_shared_folder(spark)}/claimloom/{job_name}-{uuid.uuid4().hex}",
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream joins get size statistics and column pruning."""
    folder = resolve_output_folder(rows.sparkSession, None, "intermediate")
    rows.write.options(**parquet_options).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
