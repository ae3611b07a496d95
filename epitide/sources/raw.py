"""Read-only access and schema validation for the raw source tables."""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from epitide import files
from epitide.session import run_concurrently
from epitide.sources.schemas import SOURCES


class SourceError(ValueError):
    """Raised when a source is missing, is unreadable or does not match its declared schema."""


@dataclass(frozen=True)
class RawSources:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per source.

    If ``loaded_before`` is set, only case reports loaded before the start of that day are read.
    """

    spark: SparkSession
    folder: str
    loaded_before: datetime.date | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a source using its declared schema."""
        df = self.spark.read.schema(SOURCES[name]).parquet(self.path(name))
        if name == "case_reports" and self.loaded_before is not None:
            df = df.filter(col("loaded_at") < self.loaded_before)
        return df

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a source using the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name))

    def check(self, *names: str) -> None:
        """Raise ``SourceError`` listing any unavailable sources and missing or mistyped columns.

        Missing Parquet columns are read as nulls, so jobs validate their sources before writing.
        """
        results = run_concurrently(
            self.spark, *(partial(self._problems, name) for name in names)
        )
        errors = [
            f"{name}: {error}"
            for name, source_errors in zip(names, results)
            for error in source_errors
        ]
        if errors:
            raise SourceError("; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if not files.exists(self.spark, self.path(name)):
            return [f"not found at {self.path(name)}"]
        try:
            actual_types = {
                column.lower(): data_type
                for column, data_type in self.read_as_stored(name).dtypes
            }
        except AnalysisException as error:
            return [f"cannot be read ({error.getCondition()})"]
        return [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in self.read(name).dtypes
            if actual_types.get(column) != expected_type
        ]
