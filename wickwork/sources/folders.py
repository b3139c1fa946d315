"""Folder utilities for any Hadoop file system, and scratch space that survives executor loss."""

from __future__ import annotations

import hashlib
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wickwork.session import CODE_SIZE_LIMIT

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for large datasets.
ZSTD_OPTIONS = {"compression": "zstd"}

_WRITE_SETTINGS = {
    # The default encoding has no statistics, so time filters would prune nothing.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Write a few partitions concurrently instead of sorting the rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    **CODE_SIZE_LIMIT,
}

_scoped_scratch: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_scratch", default=None
)

# Maps (session ID, setting name) to the original value, followed by the overrides from active
# ``session_settings`` blocks.
_setting_values: dict[tuple[str, str], list[str]] = {}
_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A path on the file system identified by its URI scheme. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_complete(self) -> bool:
        """Return whether this folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def create(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def children(self, prefix: str) -> list[Folder]:
        """List the entries whose name starts with ``prefix``, sorted by name."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        # Fetch the listing as a single string to avoid three Py4J calls per entry.
        jvm = self.spark.sparkContext._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        names = sorted(
            entry.rpartition("/")[2] for entry in re.split(r",(?=\w+:/)", listing)
        )
        return [self / name for name in names if name.startswith(prefix)]

    def stamp(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or replaced."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return ""
        modified_at = file_system.getFileStatus(path).getModificationTime()
        size = file_system.getContentSummary(path).getLength()
        metadata = modified_at, size, [child.path for child in self.children("")]
        return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]

    def move_to(self, target: Folder) -> None:
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Read the small text file at this path."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **options: object
    ) -> None:
        """Write ``rows`` here as Parquet. The folder must not exist, as it is never overwritten."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with session_settings(rows.sparkSession, _WRITE_SETTINGS):
            writer.options(**options).parquet(self.path, partitionBy=list(partition_by))

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def delta_encoding_options(columns: Sequence[str]) -> dict[str, str]:
    """Return ``ZSTD_OPTIONS`` plus delta encoding for the given ID and timestamp columns."""
    if not columns:
        return ZSTD_OPTIONS
    no_dictionary = {
        f"parquet.enable.dictionary#{column}": "false" for column in columns
    }
    return ZSTD_OPTIONS | {"parquet.writer.version": "v2"} | no_dictionary


def create_scratch_folder(
    spark: SparkSession, label: str, lasting: bool = False
) -> Folder:
    """Create a temporary folder accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits. If ``lasting`` is set or there is no
    scope, it is deleted when the application exits.
    """
    folder = _get_shared_folder(spark) / f"wickwork-{label}-{uuid.uuid4().hex}"
    file_system, path = folder._resolve()
    file_system.mkdirs(path)
    scoped_folders = _scoped_scratch.get()
    if lasting or scoped_folders is None:
        file_system.deleteOnExit(path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Use for steps that persist all their results to tables, such as a streaming micro-batch.
    """
    scoped_folders: list[Folder] = []
    token = _scoped_scratch.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scoped_folders:
            file_system, path = folder._resolve()
            file_system.delete(path, True)


def materialize(rows: DataFrame, lasting: bool = False, **options: object) -> DataFrame:
    """Write ``rows`` to scratch space and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size.
    If ``lasting`` is set, the data outlives the enclosing ``scratch_scope``.
    """
    folder = create_scratch_folder(rows.sparkSession, "rows", lasting) / "data"
    folder.write(rows, **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of the block.

    Blocks in different threads may overlap; the last to exit restores the original values.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        for name, value in settings.items():
            _setting_values.setdefault(
                (session_id, name), [spark.conf.get(name)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name, value in settings.items():
                original, *overrides = _setting_values.pop((session_id, name))
                overrides.remove(value)
                spark.conf.set(name, overrides[-1] if overrides else original)
                if overrides:
                    _setting_values[session_id, name] = [original, *overrides]


def _get_shared_folder(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickwork-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)
