"""Helpers for injecting faults into jobs and inspecting the files they write."""

import itertools
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter


@contextmanager
def stops_at(
    owner: object, name: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject an error before or after a function's nth call and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with mock.patch.object(owner, name, inject_failure):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


class SimulatedCrash(BaseException):
    """Bypasses ``except Exception`` handlers to skip cleanup, as if the process were killed."""


@contextmanager
def killed_after_a_task(folder: str) -> Iterator[None]:
    """Inject and expect a crash after one task of a write under ``folder`` has committed.

    The output is reset to the state Spark's committer would leave at that point: the task's file
    remains in ``_temporary``, where any later job writing to the same directory would publish it.
    """
    original = DataFrameWriter.parquet

    def write_then_crash(writer, path, *args, **kwargs):
        existing_files = set(Path(path).glob("part-*"))
        original(writer, path, *args, **kwargs)
        if path.startswith(folder):
            committed, *uncommitted = sorted(
                set(Path(path).glob("part-*")) - existing_files
            )
            task_dir = Path(path, "_temporary", "0", "task_202301010000_0001_m_000000")
            task_dir.mkdir(parents=True)
            shutil.copy(committed, task_dir)
            for file in committed, *uncommitted, Path(path, "_SUCCESS"):
                file.unlink()
            raise SimulatedCrash

    with mock.patch.object(DataFrameWriter, "parquet", write_then_crash), pytest.raises(
        SimulatedCrash
    ):
        yield


def count_rows_on_disk(folder: str) -> int:
    """Count all rows ever written under ``folder``; writes never delete earlier files."""
    return sum(
        pq.read_metadata(Path(folder, file)).num_rows
        for file in list_data_files(folder)
    )


def list_data_files(folder: str) -> set[Path]:
    """List the Parquet files under ``folder``. Spark gives every file it writes a unique name."""
    return {path.relative_to(folder) for path in Path(folder).rglob("*.parquet")}
