"""Load agencies concurrently, so that one agency's bad export does not block the others."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from caretally.loading.common import commit_insert, create_tables, for_each_table
from caretally.loading.offers import (
    LOADED,
    REFUSED,
    SKIPPED,
    StoredIds,
    batch_count_aggregates,
    validate_batches,
)
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules
from caretally.operators.integrity import (
    describe_key_violation,
    is_key_violation,
    with_stored_flag,
)
from caretally.operators.keys import first_per_key
from caretally.operators.rows import create_small_df, union_all
from caretally.schema import EXPORT_ORDER, Table
from caretally.sources.store import Store, Transaction
from caretally.workspace import (
    map_concurrently,
    keeps_only_result,
    materialize,
    materialize_with_metric,
    run_concurrently,
)

_LOAD_KEY = ["export_date", "agency_id"]
_RECEIPT_SCHEMA = (
    "export_date date, agency_id string, table_name string, rows_offered bigint, outcome string, cause string, "
    "rows_inserted bigint"
)


@dataclass(frozen=True)
class _TableLoads:
    """All loads of one table: cleaned `records`, `ids` deduplicated by key within each load, and per-load counts."""

    table: Table
    records: DataFrame
    ids: DataFrame
    loads: DataFrame
    stored: StoredIds


@dataclass(frozen=True)
class _StagedLoads:
    """One writer's loads of a table, written but not committed. Loads in `waiting` must be revalidated."""

    transaction: Transaction
    inserted: DataFrame | None
    receipts: DataFrame
    waiting: DataFrame | None


@keeps_only_result
def load_agencies(
    store: Store,
    exports: Mapping[Table, DataFrame],
    writers: int = 2,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Load each agency's part of each export atomically, and return one receipt per load and table.

    Exports are processed in date order, caregivers before visits. Agencies are hash-partitioned across
    `writers`, which validate and write concurrently, each batching all its loads into the same Spark jobs.
    Commits are optimistic: a writer revalidates if another writer, in any application, has inserted one
    of its keys in the meantime. The result is equivalent to running the standard load for each agency in
    some serial order: a load is rejected only because of its own data or the data already stored.
    """
    create_tables(store)
    loads_by_table = for_each_table(
        store.spark, lambda table: _prepare_table_loads(exports[table], table, rules)
    )
    days = (
        union_all(
            prepared.loads.select("export_date") for prepared in loads_by_table.values()
        )
        .distinct()
        .collect()
    )
    assigned_writer = pmod(xxhash64("agency_id"), lit(writers))
    receipts = [create_small_df(store.spark, [], _RECEIPT_SCHEMA)]
    for (day,) in sorted(days):
        for table, prepared in loads_by_table.items():
            loads = _with_skip_flag(
                prepared.loads.filter(col("export_date") == day),
                receipts[-1] if table.parent else None,
            )
            shards = [
                loads.filter(assigned_writer == writer) for writer in range(writers)
            ]
            receipts.append(
                union_all(
                    _load_concurrently(
                        store, prepared, col("export_date") == day, shards
                    )
                )
            )
    return union_all(receipts)


def _prepare_table_loads(
    records: DataFrame, table: Table, rules: CleaningRules
) -> _TableLoads:
    validated = validate_batches(records, table, EXPORT_ORDER, "export_date", rules)
    ids = validated.filter("survives").select(
        *_LOAD_KEY, "position", table.key, "caregiver_id"
    )
    ids, loads = run_concurrently(
        records.sparkSession,
        lambda: materialize(
            first_per_key(ids, [*_LOAD_KEY, table.key], ["position"]),
            "agency-ids",
            "export_date",
        ),
        lambda: materialize(
            validated.groupBy(*_LOAD_KEY).agg(*batch_count_aggregates()),
            "agency-accounts",
        ),
    )
    return _TableLoads(table, validated, ids, loads, StoredIds(table, ids))


def _with_skip_flag(loads: DataFrame, parent_receipts: DataFrame | None) -> DataFrame:
    """Add `is_skipped`, which is true if the agency's caregiver load was rejected."""
    if parent_receipts is None:
        return loads.withColumn("is_skipped", lit(False))
    # Wrap agency_id in a struct to make the join null-safe.
    rejected = parent_receipts.filter(col("outcome") == REFUSED).select(
        struct("agency_id").alias("parent")
    )
    joined = loads.join(rejected, struct("agency_id") == col("parent"), "left")
    return joined.withColumn("is_skipped", col("parent").isNotNull()).drop("parent")


def _load_concurrently(
    store: Store,
    prepared: _TableLoads,
    export_filter: Column,
    shards: Sequence[DataFrame],
) -> Iterator[DataFrame]:
    """Process all loads in the shards and yield their receipts. Each iteration resolves at least one load."""
    while shards:
        staged_shards = map_concurrently(
            store.spark,
            lambda loads: _check(store.begin(), prepared, export_filter, loads),
            shards,
        )
        pending = []
        # Commits are fast, so run them in a fixed order to resolve conflicts the same way on a rerun.
        for loads, staged in zip(shards, staged_shards):
            if staged.inserted is None or commit_insert(
                staged.transaction, prepared.table, staged.inserted
            ):
                yield staged.receipts
                loads = staged.waiting
            if loads is not None:
                pending.append(loads)
        shards = pending


def _check(
    transaction: Transaction,
    prepared: _TableLoads,
    export_filter: Column,
    loads: DataFrame,
) -> _StagedLoads:
    """Determine each load's outcome from the ids alone, and stage the new rows of the accepted loads."""
    table, (stored_keys, stored_caregivers) = prepared.table, prepared.stored.find(
        transaction
    )
    valid_loads = loads.filter(~col("is_skipped") & (col("rows_invalid") == 0))
    new_ids = (
        prepared.ids.filter(export_filter)
        .join(stored_keys, table.key, "left_anti")
        .join(valid_loads, "agency_id", "left_semi")
    )
    new_ids = materialize(
        new_ids.withColumn("turn", struct(xxhash64("agency_id"), "agency_id")),
        "new-agency-ids",
    )

    cause = when(~col("is_skipped"), coalesce("example_violation", "offence"))
    outcome = when(col("is_skipped"), SKIPPED).when(cause.isNotNull(), REFUSED)
    outcomes = loads.join(
        _check_key_constraints(new_ids, table, stored_caregivers), "agency_id", "left"
    ).select(
        *loads.columns,
        outcome.when(~col("waits").eqNullSafe(True), LOADED).alias("outcome"),
        cause.alias("cause"),
    )
    outcome_flags = array(
        bool_or(col("outcome") == LOADED), bool_or(col("outcome").isNull())
    )
    outcomes, (any_loaded, any_deferred) = materialize_with_metric(
        outcomes, "agency-verdicts", outcome_flags
    )

    accepted = new_ids.join(
        outcomes.filter(col("outcome") == LOADED), "agency_id", "left_semi"
    )
    first_positions = accepted.groupBy(table.key).agg(
        min_by("position", "turn").alias("position")
    )
    new_rows = prepared.records.filter(export_filter).join(
        first_positions, "position", "left_semi"
    )
    inserted = transaction.append(table.name, new_rows) if any_loaded else None
    counts = (
        (new_rows.filter(lit(False)) if inserted is None else inserted)
        .groupBy("agency_id")
        .count()
    )
    receipts = (
        outcomes.filter(col("outcome").isNotNull())
        .join(counts, "agency_id", "left")
        .select(
            *_LOAD_KEY,
            lit(table.name).alias("table_name"),
            (col("rows_read") - col("rows_dropped")).alias("rows_offered"),
            "outcome",
            "cause",
            zeroifnull("count").alias("rows_inserted"),
        )
    )
    deferred = (
        outcomes.filter(col("outcome").isNull()).select(*loads.columns)
        if any_deferred
        else None
    )
    return _StagedLoads(transaction, inserted, receipts, deferred)


def _check_key_constraints(
    new_ids: DataFrame, table: Table, stored_caregivers: DataFrame
) -> DataFrame:
    """Return, per agency, an example unique or foreign key violation (`offence`) and a deferral flag (`waits`).

    A load is deferred if an earlier load, ordered by `turn`, uses one of its caregiver_ids for another profile.
    Whether they really conflict is only known once the earlier load has been resolved.
    """
    id_usage = new_ids.groupBy("agency_id", "caregiver_id").agg(
        count("*").alias("claims"),
        F.min(struct("turn", col(table.key).alias("key"))).alias("claimant"),
    )
    is_deferred = lit(False)
    if table.unique:
        id_usage = id_usage.join(
            id_usage.groupBy("caregiver_id").agg(F.min("claimant").alias("earliest")),
            "caregiver_id",
        )
        is_deferred = col("claimant.key") != col("earliest.key")
    id_usage = with_stored_flag(id_usage, stored_caregivers)
    example_id = F.min(when(is_key_violation(table), col("caregiver_id")))
    violation = concat(
        lit(f"new row(s) {describe_key_violation(table)}, such as '"),
        example_id,
        lit("'"),
    )
    return id_usage.groupBy("agency_id").agg(
        violation.alias("offence"), bool_or(is_deferred).alias("waits")
    )
