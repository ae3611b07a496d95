"""The warehouse of derived tables and their storage layouts."""

import datetime
import json
import zlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc

from epitide import files
from epitide.model import CASE_TYPES, COUNTRY_KEY, NATIONAL_KEY
from epitide.operators.enrichment import combine_enriched, latest_indicators
from epitide.operators.quality import combine_counters
from epitide.operators.rollup import combine_national
from epitide.sources import schemas
from epitide.sources.tables import Collection, Table, TableNotReady

PERIODS = ("week", "month", "quarter", "year")

_LOOKUP_SORT_COLUMNS = ("case_type", "country_region", "date")


@dataclass(frozen=True)
class Layout:
    """Partition granularity: the date ``period`` and the number of hash ``buckets`` for areas.

    A lookup lists only one bucket, but too many partitions produce small files.
    """

    period: str = "year"
    buckets: int = 4

    def __post_init__(self) -> None:
        if self.period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}: {self.period!r}"
            )
        if self.buckets < 1:
            raise ValueError(f"buckets must be positive: {self.buckets!r}")


@dataclass(frozen=True)
class Warehouse:
    """A root directory with one subdirectory per derived table."""

    spark: SparkSession
    root: str
    layout: Layout = Layout()

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, if_new: Layout | None = None
    ) -> "Warehouse":
        """Open a warehouse with its stored layout; pass ``if_new`` to create it if missing."""
        settings_path = f"{root}/_warehouse.json"
        if not files.exists(spark, settings_path):
            if if_new is None:
                raise TableNotReady(f"there is no warehouse at {root}")
            files.write_text(spark, settings_path, json.dumps(asdict(if_new)))
        return cls(
            spark, root, Layout(**json.loads(files.read_text(spark, settings_path)))
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's checkpoint directory."""
        return cls(spark, files.create_scratch_dir(spark, "warehouse").path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned result table and return the stored data."""
        return Table(
            self.spark, self.path(name), df.schema.toNullable().toDDL()
        ).replace(df)

    def result(self, name: str) -> Table:
        """Return a result table written by ``save``."""
        return Table(self.spark, self.path(name))

    def updatable_tables(self) -> list[Table]:
        """Return the incrementally updated tables, including those that do not exist yet."""
        return [
            self.national_daily,
            self.arrived_reports,
            self.corrections,
            self.enriched_cases,
            self.trend_flags,
            self.waves,
            self.forecasts,
            self.skipped_forecasts,
            self.quality_counters,
            self.latest_indicators,
            self.rejected_posts,
            self.documents("annotations"),
            self.documents("external_sources"),
        ]

    def unused_folders(self, prefix: str = "") -> list[str]:
        """List orphaned directories that no table references. The library never deletes them."""
        names = files.list_dir(self.spark, self.path(prefix))
        if "_layout.json" in names:
            return Table(self.spark, self.path(prefix.rstrip("/"))).unused_folders()
        subdirs = [name for name in names if name[0].isalpha() and name.isidentifier()]
        unused = [
            path for name in subdirs for path in self.unused_folders(f"{prefix}{name}/")
        ]
        backup_dir = self.path(prefix + files.BACKUP_DIR)
        return unused + [
            f"{backup_dir}/{name}" for name in files.list_dir(self.spark, backup_dir)
        ]

    @property
    def national_daily(self) -> Table:
        return Table(
            self.spark,
            self.path("national_daily"),
            schemas.NATIONAL_DAILY,
            partitions=self._by_series(),
            sort_by=_LOOKUP_SORT_COLUMNS,
            key=NATIONAL_KEY,
            combine=combine_national,
        )

    @property
    def source_reports(self) -> Table:
        """An optional copy of the source reports, with the same layout as the national table."""
        return self._reports("source_reports")

    @property
    def arrived_reports(self) -> Table:
        """Reports ingested after the initial load, kept to recompute totals after corrections."""
        return self._reports("arrived_reports")

    def national_partitions(
        self,
        case_type: str,
        country: str | None = None,
        start: datetime.date | None = None,
        end: datetime.date | None = None,
    ) -> DataFrame:
        """Read the national table with partition pruning; pruned partitions are never listed."""
        prefix = [case_type if case_type in CASE_TYPES else "other"]
        if country is not None:
            prefix.append(str(zlib.crc32(country.encode()) % self.layout.buckets))
        predicate = lit(True)
        if start is not None:
            predicate &= col("period") >= trunc(lit(start), self.layout.period).cast(
                "string"
            )
        if end is not None:
            predicate &= col("period") <= end.isoformat()
        return self.national_daily.read(prefix, predicate)

    @property
    def enriched_cases(self) -> Table:
        return Table(
            self.spark,
            self.path("enriched_cases"),
            schemas.ENRICHED_CASES,
            partitions=self._by_period(),
            key=(*COUNTRY_KEY, "date"),
            combine=combine_enriched,
        )

    @property
    def trend_flags(self) -> Table:
        return self._bucketed("trend_flags", schemas.TREND_FLAGS, COUNTRY_KEY)

    @property
    def waves(self) -> Table:
        return self._bucketed("waves", schemas.WAVES, COUNTRY_KEY)

    @property
    def forecasts(self) -> Table:
        return Table(
            self.spark, self.path("forecasts"), schemas.FORECASTS, key=COUNTRY_KEY
        )

    @property
    def skipped_forecasts(self) -> Table:
        path = self.path("findings/skipped_forecasts")
        return Table(self.spark, path, schemas.SKIPPED_FORECASTS, key=COUNTRY_KEY)

    @property
    def quality_counters(self) -> Table:
        schema = schemas.QUALITY_COUNTERS
        return self._bucketed("quality_counters", schema, COUNTRY_KEY, combine_counters)

    @property
    def latest_indicators(self) -> Table:
        schema = schemas.SOURCES["indicators"]
        key = ("geo_id", "variable")
        return self._bucketed("latest_indicators", schema, key, latest_indicators)

    @property
    def corrections(self) -> Collection:
        """The corrections applied so far. Raw reports are never modified."""
        path = self.path("corrections")
        schema = schemas.SOURCES["report_changes"]
        return Collection(self.spark, path, schema, sort_by=["date"], key=["change_id"])

    @property
    def rejected_posts(self) -> Collection:
        path = self.path("rejected_posts")
        return Collection(self.spark, path, schemas.REJECTED_POSTS, key=["request_id"])

    def documents(self, collection: str) -> Collection:
        """Return the 'annotations' or 'external_sources' collection."""
        id_column = {"annotations": "annotation_id", "external_sources": "source_id"}[
            collection
        ]
        schema = f"{schemas.SOURCES[collection]}, {schemas.ORIGIN}"
        return Collection(self.spark, self.path(collection), schema, key=[id_column])

    def _reports(self, name: str) -> Table:
        schema = schemas.SOURCES["case_reports"]
        return Table(
            self.spark, self.path(name), schema, self._by_series(), _LOOKUP_SORT_COLUMNS
        )

    def _by_series(self) -> dict[str, str]:
        known_types = ", ".join(f"'{case_type}'" for case_type in CASE_TYPES)
        by_type = {
            "case_group": f"if(case_type IN ({known_types}), case_type, 'other')"
        }
        return by_type | self._by_bucket("country_region") | self._by_period()

    def _by_period(self) -> dict[str, str]:
        return {
            "period": f"coalesce(string(trunc(date, '{self.layout.period}')), 'undated')"
        }

    def _by_bucket(self, key: str) -> dict[str, str]:
        return {"bucket": f"string(crc32(coalesce({key}, '')) % {self.layout.buckets})"}

    def _bucketed(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        combine: Callable | None = None,
    ) -> Table:
        partitions = self._by_bucket(key[0])
        return Table(
            self.spark, self.path(name), schema, partitions, key=key, combine=combine
        )
