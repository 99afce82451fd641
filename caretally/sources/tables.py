"""Read the Parquet tables in a data directory using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caretally.schema import CAREGIVERS, CARELOGS, TABLES, Table
from caretally.sources.store import Snapshot, Store

UPLOADS_SCHEMA = "file_id bigint, kind string, content string"


@dataclass(frozen=True)
class DataFolder:
    """A directory containing the stored tables and the raw input that has not been loaded yet.

    It contains `caregivers.parquet` and `carelogs.parquet` (typed), `caregivers_raw.parquet` and
    `carelogs_raw.parquet` (exported records, as strings) and `csv_uploads.parquet` (whole files). If the
    directory is a `Store` instead, both typed tables are read from the same snapshot.
    """

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def stored(self, table: Table) -> DataFrame:
        if self._snapshot.version:
            return self._snapshot.read(table.name).select(*table.columns)
        return self._read(table.name, table.schema)

    def exported(self, table: Table) -> DataFrame:
        return self._read(f"{table.name}_raw", table.export_schema)

    @property
    def caregivers(self) -> DataFrame:
        return self.stored(CAREGIVERS)

    @property
    def visits(self) -> DataFrame:
        return self.stored(CARELOGS)

    @property
    def exports(self) -> dict[Table, DataFrame]:
        return {table: self.exported(table) for table in TABLES}

    @property
    def uploads(self) -> DataFrame:
        return self._read("csv_uploads", UPLOADS_SCHEMA)

    @cached_property
    def _snapshot(self) -> Snapshot:
        return Store(self.spark, self.path).snapshot()

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))
