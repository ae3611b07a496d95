"""Small marker files and scratch folders on any file system that Spark can reach."""

import functools
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Beside a replaced folder: its unfinished and its superseded versions.
BACKUP_DIR = "_aside"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def exists(spark: SparkSession, path: str) -> bool:
    system, location = _get_fs_and_path(spark, path)
    return system.exists(location)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names of a folder's entries; none if there is no such folder."""
    system, location = _get_fs_and_path(spark, folder)
    entries = system.listStatus(location) if system.exists(location) else []
    return sorted(entry.getPath().getName() for entry in entries)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small file, or None if there is none."""
    system, location = _get_fs_and_path(spark, path)
    if not system.exists(location):
        return None
    stream = system.open(location)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that appears with all its content or not at all."""
    draft = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    system, location = _get_fs_and_path(spark, draft)
    stream = system.create(location)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, draft, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    system, location = _get_fs_and_path(spark, path)
    if not system.rename(location, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def claim_output_dir(spark: SparkSession, folder: str) -> None:
    """Reserve a folder for output that later runs may replace; refuse one made by anything else."""
    parent, name = posixpath.split(folder.rstrip("/"))
    marker = posixpath.join(parent, f"_{name}.owned")
    if not exists(spark, marker):
        if exists(spark, folder):
            raise FileExistsError(
                f"{folder} was not written by epitide and will not be replaced"
            )
        write_text(spark, marker, "")


class WorkFolder:
    """A folder under a fresh name, which only the run that named it can discard."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def fill(self, write: Callable[[str], None]) -> None:
        """Call ``write`` with the folder's path, and discard what it leaves if it fails."""
        try:
            write(self.path)
        except Exception:
            self.discard()
            raise

    def store(self, frame: DataFrame) -> DataFrame:
        """Write a frame to the folder and return it as stored."""
        frame.write.parquet(self.path)
        return self._spark.read.schema(frame.schema).parquet(self.path)

    def discard(self) -> None:
        system, location = _get_fs_and_path(self._spark, self.path)
        system.delete(location, True)


def replace_dir(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Have ``write`` fill a fresh folder, which takes the place of ``path`` once it is whole.

    The folder that was there is kept under ``ASIDE``, so a stop at any point loses nothing.
    """
    claim_output_dir(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    draft = WorkFolder(spark, posixpath.join(parent, BACKUP_DIR), name)
    draft.fill(write)
    if exists(spark, path):
        rename(spark, path, f"{draft.path}-superseded")
    rename(spark, draft.path, path)


class ScratchScope:
    """The scratch folders made inside a ``scratch_scope`` block."""

    def __init__(self, outer: "ScratchScope | None"):
        self._outer = outer
        self.folders: list[WorkFolder] = []

    def keep(self, frame: DataFrame, label: str) -> DataFrame:
        """Store a result so that it outlives this block and goes with the one around it."""
        folder = create_scratch_dir(frame.sparkSession, label)
        stored = folder.store(frame)
        self.folders.remove(folder)
        if self._outer is not None:
            self._outer.folders.append(folder)
        return stored


_current_scope: ContextVar[ScratchScope | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Remove the scratch folders that a block makes when it ends."""
    scope = ScratchScope(_current_scope.get())
    token = _current_scope.set(scope)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in scope.folders:
            folder.discard()


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Stands in for the shared folder under a local master, until the process ends."""
    return tempfile.TemporaryDirectory(prefix="epitide-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The application's part of the folder that the cluster names in ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    shared = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not shared:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared = _get_local_scratch_dir().name
    return f"{shared.rstrip('/')}/epitide-{context.applicationId}"


def create_scratch_dir(spark: SparkSession, label: str) -> WorkFolder:
    """A fresh folder under ``scratch_root``, which goes with the enclosing ``scratch_scope``."""
    folder = WorkFolder(spark, get_scratch_root(spark), label)
    if (scope := _current_scope.get()) is not None:
        scope.folders.append(folder)
    return folder


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Compute a frame once into a scratch table, which outlives any executor."""
    return create_scratch_dir(frame.sparkSession, label).store(frame)


@contextmanager
def materialized(frame: DataFrame, label: str) -> Iterator[DataFrame]:
    """``materialize`` for the length of a block, after which the table is removed."""
    folder = create_scratch_dir(frame.sparkSession, label)
    try:
        yield folder.store(frame)
    finally:
        folder.discard()


def stores_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make an operator store its result, and release the scratch tables it needed on the way."""

    @functools.wraps(operator)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as scope:
            return scope.keep(operator(*args, **kwargs), operator.__name__)

    return run
