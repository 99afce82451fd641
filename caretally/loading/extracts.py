"""Export each franchisor's caregivers and their visits as CSV files in the load job's input format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    initcap,
    lit,
    rpad,
    split_part,
    struct,
    substring_index,
)

from caretally.loading.common import for_each_table
from caretally.loading.quarantine import set_orphans_aside
from caretally.operators.rows import create_small_df
from caretally.schema import CAREGIVERS, CARELOGS, TABLES, Field, Table
from caretally.sources.csv_files import read_csv, write_csv
from caretally.sources.files import Location, to_safe_name
from caretally.sources.store import Store, Transaction
from caretally.workspace import map_concurrently, scratch_scope

EXTRACTS_TABLE = "extracts"

_VERSION_KEY = f"{EXTRACTS_TABLE}/edition"
_EXTRACTS_SCHEMA = "franchisor_id string, folder string"


@scratch_scope()
def write_extracts(visits: DataFrame, caregivers: DataFrame, target: Store) -> int:
    """Write one folder per franchisor, and return the number of visits quarantined for an unknown caregiver.

    A visit is assigned to its caregiver's franchisor, regardless of who booked it. The target's `extracts`
    table maps each franchisor to its `folder`. A new version atomically replaces the previous one in that
    table, and the old files are retained for readers still using them.
    """
    version_dir = Location(target.spark, f"{target.path}/editions").new_folder()
    caregiver_rows = caregivers.withColumn(
        "extract", to_safe_name(col("franchisor_id"))
    )
    assigned = visits.filter(col("caregiver_id").isNotNull())
    rows = {
        CAREGIVERS: caregiver_rows,
        CARELOGS: assigned.join(
            caregiver_rows.select("caregiver_id", "extract"), "caregiver_id", "left"
        ),
    }
    # Observe the metrics needed for publishing during the write, to avoid rescanning either table.
    has_extract = col("extract").isNotNull()
    observations = {table: Observation() for table in TABLES}
    metrics = {
        CAREGIVERS: collect_set(struct("franchisor_id", "extract")).alias(
            "franchisors"
        ),
        CARELOGS: bool_or(~has_extract).alias("any_orphans"),
    }

    def write_table(table: Table) -> set[str]:
        # Rebalancing gives a small franchisor one file and spreads a large one over many tasks.
        records = (
            rows[table]
            .select("extract", *map(_format_for_export, table.fields))
            .hint("rebalance", "extract")
        )
        records = records.observe(observations[table], metrics[table]).filter(
            has_extract
        )
        write_csv(
            records, (version_dir / f"_{table.name}").path, partition_by="extract"
        )
        return {
            name.partition("=")[2]
            for name in (version_dir / f"_{table.name}").children()
            if "=" in name
        }

    def assemble_extract(extract: str) -> None:
        (version_dir / extract).make_folder()
        for table in TABLES:
            destination = version_dir / extract / f"{table.name}.csv"
            if extract not in written_extracts[table]:
                (destination / "header.csv").create(",".join(table.columns) + "\n")
            elif not (version_dir / f"_{table.name}/extract={extract}").rename(
                destination
            ):
                raise OSError(f"Could not move an extract to {destination.path}.")

    def publish(transaction: Transaction) -> int:
        folders = [
            (franchisor_id, f"{version_dir.path}/{extract}")
            for franchisor_id, extract in observations[CAREGIVERS].get["franchisors"]
        ]
        transaction.create(EXTRACTS_TABLE, _EXTRACTS_SCHEMA)
        transaction.replace(
            EXTRACTS_TABLE,
            create_small_df(target.spark, folders, _EXTRACTS_SCHEMA).coalesce(1),
        )
        transaction.mark(_VERSION_KEY, version_dir.path)
        orphan_candidates = (
            visits if observations[CARELOGS].get["any_orphans"] else visits.limit(0)
        )
        return set_orphans_aside(transaction, orphan_candidates, caregivers)

    written_extracts = for_each_table(target.spark, write_table)
    map_concurrently(target.spark, assemble_extract, written_extracts[CAREGIVERS])
    return target.transact(publish)


def read_extracts(target: Store, table: Table) -> DataFrame:
    """Read one table's raw string records from all current extracts, with the franchisor id in `extracted_for`."""
    snapshot = target.snapshot()
    folder_name = substring_index("folder", "/", -1)
    extracts = snapshot.read(EXTRACTS_TABLE).select(
        col("franchisor_id").alias("extracted_for"), folder_name.alias("extract")
    )
    if extracts.isEmpty():
        return extracts.drop("extract").withColumns(
            dict.fromkeys(table.columns, lit(""))
        )
    records = read_csv(
        target.spark, f"{snapshot.marks[_VERSION_KEY]}/*/{table.name}.csv", table
    )
    records_with_extract = records.withColumn(
        "extract", split_part("file", lit("/"), lit(-3))
    )
    return records_with_extract.join(extracts, "extract").select(
        "extracted_for", *table.columns
    )


def _format_for_export(field: Field) -> Column:
    """Format a typed column for export. Timestamps are sliced as strings, since formatting would apply a time zone."""
    text = col(field.name).cast("string")
    if field.type == "boolean":
        text = initcap(text)
    elif field.type == "timestamp_ntz":
        milliseconds = rpad(text.substr(21, 3), 3, "0")
        text = concat(
            text.substr(1, 10),
            lit("T"),
            text.substr(12, 8),
            lit("."),
            milliseconds,
            lit("Z"),
        )
    return text.alias(field.name)
