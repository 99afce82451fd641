"""Plans that load or reorganize tables. Each runs against a scratch store and returns the resulting state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    length,
    lit,
    zeroifnull,
)

from caretally.functions.visits import START, visit_month
from caretally.loading import (
    by_agency,
    database_job,
    extracts,
    history,
    layout,
    strict,
    tolerant,
    uploads,
    upsert,
    weekly_hours,
)
from caretally.loading.common import (
    archive_table_name,
    create_tables,
    for_each_table,
    create_scratch_store,
)
from caretally.loading.offers import prepare_batch
from caretally.loading.quarantine import set_orphans_aside
from caretally.loading.replica import refresh_replica
from caretally.operators.cleaning import LENIENT_RULES, clean_records
from caretally.operators.rows import create_small_df, union_all
from caretally.quality.exports import select_new_rows
from caretally.reports.publishing import load_and_publish
from caretally.schema import CAREGIVERS, CARELOGS, EXPORT_ORDER, TABLES, Table
from caretally.sources.database import open_configured_or_embedded_database
from caretally.sources.store import Snapshot, Store
from caretally.sources.tables import DataFolder
from caretally.workspace import keeps_only_result, scratch_scope


def load_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each caregiver export atomically and return the caregivers table."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    strict.load_exports(store, {CAREGIVERS: data.exported(CAREGIVERS)})
    return store.read(CAREGIVERS.name)


def load_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each export atomically, caregivers first, and return the visits table."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    strict.load_exports(store, data.exports)
    return store.read(CARELOGS.name)


@scratch_scope()
def export_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict load and return the outcome per export and table, with the reason for each rejection."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    strict.load_exports(store, data.exports)
    return strict.read_export_receipts(store.snapshot())


@scratch_scope()
def etl_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest export into an empty store twice and return the load receipts for both runs."""
    data = DataFolder(spark, data_dir)
    is_earliest = (
        col("export_date")
        == _get_export_dates(data).agg(F.min("export_date")).first()[0]
    )
    batches = for_each_table(
        spark,
        lambda table: prepare_batch(
            data.exported(table).filter(is_earliest), table, EXPORT_ORDER
        ),
    )
    store, rows = create_scratch_store(spark), []
    for run_no in (1, 2):
        create_tables(store)
        for receipt in strict.load_batches(store, batches):
            metrics = receipt.rows_offered, receipt.outcome, receipt.rows_inserted
            rows.append(
                (
                    run_no,
                    receipt.table_name,
                    *metrics,
                    store.read(receipt.table_name).count(),
                )
            )
    metrics_schema = (
        "rows_offered bigint, outcome string, rows_inserted bigint, rows_stored bigint"
    )
    return create_small_df(
        spark, rows, f"run_no int, table_name string, {metrics_schema}"
    )


@keeps_only_result
def etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure before the last visit load commits, then resume and return row counts per agency."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    last_export_date = _get_export_dates(data).agg(F.max("export_date")).first()[0]
    for load in strict.iter_pending_loads(store, data.exports):
        if load.label == strict.export_label(CARELOGS, last_export_date):
            break
        load.commit()

    reopened = Store(spark, store.path)
    strict.load_exports(reopened, data.exports)
    return union_all(
        _count_growth_by_agency(reopened.read(table.name), data.stored(table), table)
        for table in TABLES
    )


def etl_run_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports, quarantining invalid records, and return the outcome for every record."""
    data = DataFolder(spark, data_dir)
    return tolerant.load_with_quarantine(
        create_scratch_store(spark, data), data.exports, EXPORT_ORDER
    ).drop("export_date")


def retry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a tolerant load, retry its quarantined records with the lenient rules, and return their new outcomes."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    tolerant.load_with_quarantine(store, data.exports, EXPORT_ORDER)
    return tolerant.retry_quarantined(store, LENIENT_RULES)


def csv_upload_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded CSV files and return a load receipt for each."""
    data = DataFolder(spark, data_dir)
    return uploads.load_uploads(create_scratch_store(spark, data), data.uploads)


def concurrent_agency_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-agency loads concurrently and return a load receipt per export, agency and table."""
    data = DataFolder(spark, data_dir)
    return by_agency.load_agencies(create_scratch_store(spark, data), data.exports)


def load_and_publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export, publish the nine standard reports, and return each report's row count."""
    data = DataFolder(spark, data_dir)
    return load_and_publish(
        spark,
        data_dir,
        create_scratch_store(spark, data).path,
        create_scratch_store(spark).path,
    )


def database_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a database with the stored rows, load the new rows twice, and return a digest of its contents.

    Uses the configured database if there is one, otherwise an embedded database, which requires a local session.
    """
    with open_configured_or_embedded_database(spark) as database:
        for caregivers, visits in _build_database_batches(DataFolder(spark, data_dir)):
            database_job.load_database(database, caregivers, visits)
        return database_job.database_digest(database)


def replicate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a replica after each `database_load` batch and return its row counts per refresh and agency."""
    replica = create_scratch_store(spark)
    summaries = []
    create_tables(replica)
    with open_configured_or_embedded_database(spark) as database:
        for refresh_no, (caregivers, visits) in enumerate(
            _build_database_batches(DataFolder(spark, data_dir)), 1
        ):
            database_job.load_database(database, caregivers, visits)
            before = replica.snapshot()
            refresh_replica(database, replica)
            summaries += [
                _summarize_replica_by_agency(
                    replica.snapshot(), before, table, refresh_no
                )
                for table in TABLES
            ]
    return union_all(summaries)


def franchisor_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each franchisor's CSV extract and return all records as read back from the files."""
    data = DataFolder(spark, data_dir)
    target = create_scratch_store(spark)
    extracts.write_extracts(data.visits, data.caregivers, target)

    @keeps_only_result
    def read_table_extracts(table: Table) -> DataFrame:
        return extracts.read_extracts(target, table).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("record_key"),
            col("extracted_for").alias("franchisor_id"),
            concat_ws("|", *table.columns).alias("field_values"),
        )

    return union_all(for_each_table(spark, read_table_extracts).values())


def upsert_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exports, keeping the latest version of each visit, and return the visits table."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark, data)
    tolerant.load_with_quarantine(
        store, {CAREGIVERS: data.exported(CAREGIVERS)}, EXPORT_ORDER
    )
    upsert.upsert_visits(store, data.exported(CARELOGS))
    return store.read(CARELOGS.name).drop("source_export")


def caregiver_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each profile's agency, status and hiring stage."""
    store = create_scratch_store(spark)
    history.record_history(store, DataFolder(spark, data_dir).exported(CAREGIVERS))
    return store.read(history.HISTORY_TABLE)


def refresh_weekly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge newly exported visits into the weekly hours summary and return it."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    weekly_hours.build_summary(store, data.visits)
    cleaned = clean_records(data.exported(CARELOGS), CARELOGS).select(
        *EXPORT_ORDER, *weekly_hours.VISIT_COLUMNS
    )
    weekly_hours.add_visits(store, select_new_rows(cleaned, data.visits, CARELOGS))
    return weekly_hours.read_summary(store)


def partition_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the tables by agency, reload the agency with the most visits, and return row counts per agency."""
    data = DataFolder(spark, data_dir)
    store = create_scratch_store(spark)
    layout.write_by_agency(store, {table: data.stored(table) for table in TABLES})
    top_agency = (
        data.visits.groupBy("agency_id")
        .count()
        .orderBy(desc("count"), "agency_id")
        .first()
    )
    if top_agency:
        agency_dfs = {
            table: data.stored(table).filter(col("agency_id") == top_agency.agency_id)
            for table in TABLES
        }
        layout.reload_agency(store, top_agency.agency_id, agency_dfs)
    profile_counts = (
        store.read(CAREGIVERS.name)
        .groupBy("agency_id")
        .agg(count("*").alias("profiles"))
    )
    visit_stats = _summarize_visit_ranges(store.read(CARELOGS.name), "agency_id")
    return profile_counts.join(visit_stats, "agency_id", "full").fillna(
        0, ["profiles", "visits"]
    )


def archive_old_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the archival job twice and return monthly visit counts for the archive and current tables."""
    store = create_scratch_store(spark, DataFolder(spark, data_dir))
    for _ in range(2):
        layout.archive_old_visits(store)
    tiers = {"archive": archive_table_name(CARELOGS), "current": CARELOGS.name}
    visits = union_all(
        store.read(name).withColumn("tier", lit(tier)) for tier, name in tiers.items()
    )
    return _summarize_visit_ranges(
        visits.withColumn("visit_month", visit_month()), "tier", "visit_month"
    )


def _build_database_batches(data: DataFolder) -> list[tuple[DataFrame, DataFrame]]:
    """Build three (caregivers, visits) batches: the stored rows, then the rows a tolerant load would insert, twice.

    To satisfy the foreign key, a stored visit is deferred to the batch that contains its caregiver. If the
    caregiver never arrives, the visit is quarantined.
    """
    store = create_scratch_store(data.spark, data)
    before = store.snapshot()
    with scratch_scope():
        tolerant.load_with_quarantine(store, data.exports, EXPORT_ORDER)
        store.transact(
            lambda snapshot: set_orphans_aside(
                snapshot, data.visits, snapshot.read(CAREGIVERS.name)
            )
        )
    new_caregivers, new_visits = (
        store.snapshot().written_since(before, table.name) for table in TABLES
    )
    matched_visits = data.visits.join(data.caregivers, "caregiver_id", "left_semi")
    deferred_visits = data.visits.join(new_caregivers, "caregiver_id", "left_semi")
    return [
        (data.caregivers, matched_visits),
        *[(new_caregivers, new_visits.unionByName(deferred_visits))] * 2,
    ]


def _summarize_replica_by_agency(
    after: Snapshot, before: Snapshot, table: Table, refresh_no: int
) -> DataFrame:
    note_length = (
        length("documentation") if "documentation" in table.columns else lit(0)
    )
    stored = after.read(table.name).select(
        "agency_id", note_length.alias("note"), lit(True).alias("is_stored")
    )
    added = after.written_since(before, table.name).select(
        "agency_id", lit(0), lit(False)
    )
    label_cols = lit(refresh_no).alias("refresh_no"), lit(table.name).alias(
        "table_name"
    )
    return (
        stored.union(added)
        .groupBy(*label_cols, "agency_id")
        .agg(
            count_if("is_stored").alias("rows_stored"),
            zeroifnull(F.sum("note")).alias("note_characters"),
            count_if(~col("is_stored")).alias("rows_added"),
        )
    )


def _get_export_dates(data: DataFolder) -> DataFrame:
    return union_all(records.select("export_date") for records in data.exports.values())


def _summarize_visit_ranges(visits: DataFrame, *group_cols: str) -> DataFrame:
    return visits.groupBy(*group_cols).agg(
        count("*").alias("visits"),
        F.min(START).alias("first_start"),
        F.max(START).alias("last_start"),
    )


def _count_growth_by_agency(
    after: DataFrame, before: DataFrame, table: Table
) -> DataFrame:
    return (
        after.join(
            before.select(table.key, lit(True).alias("was_stored")), table.key, "left"
        )
        .groupBy(lit(table.name).alias("table_name"), "agency_id")
        .agg(
            count("*").alias("rows_stored"),
            count_distinct(table.key).alias("distinct_keys"),
            count_if(col("was_stored").isNull()).alias("rows_added"),
        )
    )
