"""Read-only access to an input directory holding a snapshot of the source tables and subsequent extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.schemas import (
    BILLING,
    CUSTOMERS,
    EXTRACT_SCHEMA,
    RATES_SCHEMA,
    SESSIONS,
    SOURCES,
    Source,
)
from airtally.sources import files
from airtally.sources.tables import Database
from airtally.sources.targets import open_database, source_table

_STREAM_OPTIONS = {
    # By default the file source ignores late-arriving files over a week older than the newest it has seen.
    "maxFileAge": "36500d",
    # Split a large backlog into micro-batches so that an interruption doesn't lose all progress.
    "maxFilesPerTrigger": "10000",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored at ``<folder>/<name>.parquet``, each a single file or a directory.

    For batch reads of the source tables, ``folder`` may also be a database populated by imports.
    """

    spark: SparkSession
    folder: str

    @property
    def customers(self) -> DataFrame:
        return self.stored(CUSTOMERS)

    @property
    def billing(self) -> DataFrame:
        return self.stored(BILLING)

    @property
    def sessions(self) -> DataFrame:
        return self.stored(SESSIONS)

    @property
    def exchange_rates(self) -> DataFrame:
        return self.spark.read.schema(RATES_SCHEMA).parquet(
            self._path("exchange_rates")
        )

    def stored(self, source: Source) -> DataFrame:
        """Read a source table."""
        if not files.glob_paths(self.spark, self._path(source.table)):
            return (
                Database(self.spark, self.folder)
                .table(source.table)
                .read()
                .select(*source.columns)
            )
        return self.spark.read.schema(source.schema).parquet(self._path(source.table))

    def all_stored(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return customers, billing and sessions, in the argument order that downstream functions expect."""
        return self.customers, self.billing, self.sessions

    def extract(self, source: Source) -> DataFrame:
        """Read the raw CSV lines delivered for a source."""
        return self.spark.read.schema(EXTRACT_SCHEMA).parquet(
            self._path(source.extract)
        )

    def extracts(self) -> dict[str, DataFrame]:
        """Read the raw CSV lines delivered for all sources, keyed by source name."""
        return {source.name: self.extract(source) for source in SOURCES}

    def stored_stream(self, source: Source, **options: str) -> DataFrame:
        """Read a source table as a file stream. ``options`` are passed to Spark's file source."""
        return self._stream(source.table, source.schema, options)

    def extract_stream(self, source: Source, **options: str) -> DataFrame:
        """Read an extract as a file stream. ``options`` are passed to Spark's file source."""
        return self._stream(source.extract, EXTRACT_SCHEMA, options)

    def as_database(self, *sources: Source) -> Database:
        """Open the source database, seeding the given tables from the snapshot and any files later added to it."""
        database = open_database(self.spark)
        for source in sources:
            source_table(database, source).start_from(self._path(source.table))
        return database

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _stream(
        self, name: str, schema: StructType | str, options: dict[str, str]
    ) -> DataFrame:
        path = self._path(name)
        if files.is_file(self.spark, path):
            # The file source requires a directory or glob, so match a single file with a glob pattern.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(schema)
            .options(**_STREAM_OPTIONS | options)
            .parquet(path)
        )
