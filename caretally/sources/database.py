"""Read and write the caregivers and carelogs tables in a relational database over JDBC.

Spark's JDBC writer commits each partition separately and cannot skip existing keys. The executors therefore
load a staging table in parallel batches, and a single INSERT copies the new rows into the target table.
The database enforces its constraints on that statement, which succeeds or fails atomically.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import (
    AbstractContextManager,
    closing,
    contextmanager,
    nullcontext,
    suppress,
)
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from caretally.schema import TABLES, Table
from caretally.sources.dialects import Dialect, dialect_for
from caretally.workspace import materialize

BATCH_ROWS = 1_000
MAX_CONNECTIONS = 20

_SETTING_PREFIX = "spark.caretally.database."
_DATA_ERROR_CLASSES = ("22", "23")


class LoadRejectedError(ValueError):
    """The database rejected a load because a row violates a constraint. The table is unchanged."""


class DatabaseConfigError(LookupError):
    """The configuration does not specify a usable database."""


@dataclass(frozen=True)
class Database:
    """A PostgreSQL or Derby database. Its JDBC driver JAR must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    max_connections: int = MAX_CONNECTIONS

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """The database named by `spark.caretally.database.url`, `.user` and `.password`, if there is one."""
        url, user, password = (
            spark.conf.get(_SETTING_PREFIX + name, None)
            for name in ("url", "user", "password")
        )
        return cls(spark, url, user, password) if url else None

    @classmethod
    def from_environment(cls, spark: SparkSession) -> Database:
        """Return the PostgreSQL database configured by DATABASE_HOST, _PORT, _NAME, _USER and _PASSWORD."""
        if missing_vars := [
            name
            for name in ("DATABASE_HOST", "DATABASE_NAME")
            if name not in os.environ
        ]:
            raise DatabaseConfigError(
                f"Set {' and '.join(missing_vars)}, or {_SETTING_PREFIX}url."
            )
        address = (
            f"{os.environ['DATABASE_HOST']}:{os.environ.get('DATABASE_PORT', '5432')}"
        )
        url = f"jdbc:postgresql://{address}/{os.environ['DATABASE_NAME']}?reWriteBatchedInserts=true"
        return cls(
            spark,
            url,
            os.environ.get("DATABASE_USER"),
            os.environ.get("DATABASE_PASSWORD"),
        )

    def create_tables(self) -> None:
        """Create both tables if they do not exist, with primary key, unique, not-null and foreign key constraints."""
        for table in TABLES:
            try:
                self._execute(self._dialect.create_table(table))
            except Py4JJavaError as error:
                if _get_sql_state(error) != self._dialect.table_exists_state:
                    raise

    def insert(self, table: Table, df: DataFrame) -> int:
        """Atomically insert the typed rows whose keys are not already in the table, and return the inserted count.

        Keys must be unique within `df`.
        """
        staging_table = f"{table.name}_staging_{uuid.uuid4().hex}"
        self._execute(self._dialect.create_staging(table, staging_table))
        try:
            writer = (
                df.select(*table.columns)
                .repartition(self._connections, table.key)
                .write
            )
            writer.options(
                batchsize=BATCH_ROWS,
                numPartitions=self._connections,
                **self._credentials,
            ).jdbc(self.url, staging_table, mode="append")
            return self._move_new_rows(table, staging_table)
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def fetch(self, table: Table) -> DataFrame:
        """Read the table over parallel connections and return a copy materialized in scratch storage.

        Spark runs a plan's scans concurrently, so lazy JDBC scans could open an unbounded number of
        connections. Materializing the tables one at a time never uses more than `max_connections`.
        """
        reader = self.spark.read.options(
            fetchsize=BATCH_ROWS, preferTimestampNTZ=True, **self._credentials
        )
        scan_df = reader.jdbc(
            self.url,
            table.name,
            predicates=self._dialect.read_shares(table, self._connections),
        )
        return materialize(
            scan_df.select(*table.columns).toDF(*table.columns), f"{table.name}-fetched"
        )

    def count(self, table_name: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, **self._credentials
        )
        return (
            reader.option("query", f"SELECT count(*) AS stored FROM {table_name}")
            .load()
            .first()[0]
        )

    @property
    def _dialect(self) -> Dialect:
        return dialect_for(self.url)

    @property
    def _connections(self) -> int:
        return min(self.max_connections, self.spark.sparkContext.defaultParallelism)

    @property
    def _credentials(self) -> dict[str, str]:
        return {
            name: value
            for name, value in (("user", self.user), ("password", self.password))
            if value
        }

    def _move_new_rows(self, table: Table, staging_table: str) -> int:
        try:
            return self._execute(self._dialect.insert_new(table, staging_table))
        except Py4JJavaError as error:
            if _get_sql_state(error).startswith(_DATA_ERROR_CLASSES):
                raise LoadRejectedError(
                    f"{table.name}: {error.java_exception.getMessage()}"
                ) from None
            raise

    def _execute(self, statement: str) -> int:
        """Execute a statement in its own transaction and return the number of affected rows."""
        with closing(_connect(self.spark, self.url, self._credentials)) as connection:
            return connection.createStatement().executeLargeUpdate(statement)


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary embedded Derby database for trial loads. Requires a single-process (local) session."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise DatabaseConfigError(
            f"Executors cannot reach an embedded database. Set {_SETTING_PREFIX}url."
        )
    # Derby requires local disk, and the shared scratch storage may be remote.
    with tempfile.TemporaryDirectory(prefix="caretally-database-") as temp_dir:
        spark._jvm.System.setProperty(
            "derby.stream.error.file", f"{temp_dir}/derby.log"
        )
        url = f"jdbc:derby:{temp_dir}/tables"
        _connect(spark, f"{url};create=true", {}).close()
        try:
            yield Database(spark, url)
        finally:
            # Derby signals a successful shutdown by raising an exception.
            with suppress(Py4JJavaError):
                _connect(spark, f"{url};shutdown=true", {})


def open_configured_or_embedded_database(
    spark: SparkSession,
) -> AbstractContextManager[Database]:
    configured_db = Database.configured(spark)
    return nullcontext(configured_db) if configured_db else trial_database(spark)


def _connect(spark: SparkSession, url: str, credentials: dict[str, str]):
    properties = spark._jvm.java.util.Properties()
    for name, value in credentials.items():
        properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)


def _get_sql_state(error: Py4JJavaError) -> str:
    cause = error.java_exception
    return ("getSQLState" in dir(cause) and cause.getSQLState()) or ""
