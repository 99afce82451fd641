"""What a load would drop, skip or be refused for, found before anything is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from caretally.functions.visits import visit_day
from caretally.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_records,
    annotate_records,
    filter_valid_records,
    raw_value,
)
from caretally.operators.keys import first_per_key, latest_per_key, filter_to_batch_keys
from caretally.operators.rows import concat_matching_labels, filter_without_pushdown
from caretally.schema import CAREGIVERS, CARELOGS, EXPORT_ORDER, Table
from caretally.workspace import materialize


def dropped_rows(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """The records that cleaning drops, each with the reason and the field to blame."""
    dropped = filter_without_pushdown(
        annotate_records(records, table, rules), col("dropped").isNotNull()
    )
    blamed = raw_value(table, col("dropped.column_name"))
    return dropped.select(
        "row_no",
        col(table.key).alias("record_key"),
        "dropped.*",
        blamed.alias("raw_value"),
    )


def column_violations(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Every value of a surviving record that breaks a not-null, length or integer constraint."""
    blamed = raw_value(table, col("found.column_name"))
    return (
        annotate_records(records, table, rules)
        .withColumn("found", explode(when(col("dropped").isNull(), col("violations"))))
        .select(
            "row_no",
            "found.column_name",
            col("found.reason").alias("violation"),
            blamed.alias("raw_value"),
        )
    )


def duplicate_keys(
    records: DataFrame, table: Table, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keys that one export holds more than once: which record wins, and how many versions there are.

    The keys are counted first, so only the records of repeated ones are cleaned and compared.
    """
    key = ["export_date", table.key]
    repeated = materialize(
        records.groupBy(*key).count().filter(col("count") > 1), "repeated-keys"
    )
    return (
        filter_valid_records(
            annotate_records(filter_to_batch_keys(records, repeated, key), table, rules)
        )
        .select(*EXPORT_ORDER, "raw.*")
        .groupBy("export_date", *table.columns)
        .agg(count("*").alias("copies"), F.min("row_no").alias("row_no"))
        .groupBy("export_date", col(table.key).alias("record_key"))
        .agg(
            F.sum("copies").alias("copies"),
            F.min("row_no").alias("winning_row_no"),
            count("*").alias("versions"),
        )
        .filter(col("copies") > 1)
    )


def select_new_rows(cleaned: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """The earliest cleaned row of every key that is not stored: what an insert-only load would add."""
    keyed = cleaned.filter(col(table.key).isNotNull())
    return (
        first_per_key(keyed, [table.key], EXPORT_ORDER)
        .join(stored, table.key, "left_anti")
        .select(*cleaned.columns)
    )


def select_rows_to_insert(
    records: DataFrame,
    stored: DataFrame,
    table: Table,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """`new_rows` with all their columns. They are chosen by key and position, so no losing record's text is sorted."""
    winners = select_new_rows(
        clean_records(records, table, rules).select(table.key, *EXPORT_ORDER),
        stored,
        table,
    )
    chosen = filter_to_batch_keys(
        records, materialize(winners.drop(table.key), "winning-records"), EXPORT_ORDER
    )
    return annotate_records(chosen, table, rules).select("row_no", *table.columns)


def caregiver_id_clashes(
    records: DataFrame, caregivers: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """New profiles whose caregiver_id belongs to a stored profile or is claimed by another new one."""
    cleaned = clean_records(records, CAREGIVERS, rules).select(
        "profile_id", "caregiver_id", *EXPORT_ORDER
    )
    new_profiles = materialize(
        select_new_rows(cleaned, caregivers, CAREGIVERS), "new-profiles"
    )
    contested = (
        new_profiles.groupBy("caregiver_id")
        .agg(count("*").alias("new_claims"))
        .join(
            caregivers.select(
                "caregiver_id", col("profile_id").alias("stored_profile_id")
            ),
            "caregiver_id",
            "left",
        )
        .filter((col("new_claims") > 1) | col("stored_profile_id").isNotNull())
    )
    return new_profiles.join(
        materialize(contested, "contested-ids"), "caregiver_id"
    ).select("profile_id", "row_no", "caregiver_id", "stored_profile_id", "new_claims")


def orphan_visits(
    visit_records: DataFrame,
    caregiver_records: DataFrame,
    visits: DataFrame,
    caregivers: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """New visits whose caregiver is unknown when they arrive, and when that caregiver comes, if ever."""
    cleaned = clean_records(visit_records, CARELOGS, rules).select(
        "carelog_id", "caregiver_id", *EXPORT_ORDER
    )
    sent = clean_records(caregiver_records, CAREGIVERS, rules).select(
        "caregiver_id", "export_date"
    )
    known_from = (
        sent.unionByName(caregivers.select("caregiver_id"), allowMissingColumns=True)
        .groupBy("caregiver_id")
        .agg(
            F.min("export_date").alias("caregiver_arrives"),
            bool_or(isnull("export_date")).alias("is_stored"),
        )
    )
    is_known = col("is_stored") | (col("caregiver_arrives") <= col("export_date"))
    return (
        select_new_rows(cleaned, visits, CARELOGS)
        .filter(col("caregiver_id").isNotNull())
        .join(materialize(known_from, "known-caregivers"), "caregiver_id", "left")
        .filter(~is_known.eqNullSafe(True))
        .select(
            "carelog_id", "row_no", "export_date", "caregiver_id", "caregiver_arrives"
        )
    )


def skipped_corrections(
    records: DataFrame,
    stored: DataFrame,
    table: Table,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Stored rows whose latest re-sent version differs, with the names of the columns that changed.

    The keys are matched first, so only the re-sent records are cleaned and only their rows are fetched.
    """
    key = [table.key]
    resent = materialize(
        filter_to_batch_keys(stored.select(key), records.select(key).distinct(), key),
        "resent-keys",
    )
    latest = latest_per_key(
        clean_records(filter_to_batch_keys(records, resent, key), table, rules),
        key,
        EXPORT_ORDER,
    )
    differs = {
        name: ~col(f"sent.{name}").eqNullSafe(col(f"stored.{name}"))
        for name in sorted(table.columns)
        if name != table.key
    }
    return (
        latest.alias("sent")
        .join(filter_to_batch_keys(stored, resent, key).alias("stored"), key)
        .select(
            table.key,
            "row_no",
            concat_matching_labels(differs).alias("changed_columns"),
        )
        .filter(col("changed_columns") != "")
    )


def export_quality(
    records: DataFrame,
    late_after_days: int = 14,
    alert_percent: int = 5,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Per export and agency: its unusable and its late visit records, with an alert if too many are unusable."""
    survives = col("dropped").isNull()
    is_late = datediff("export_date", visit_day()) > late_after_days
    unusable = col("rows_dropped") + col("rows_invalid")
    return (
        annotate_records(records, CARELOGS, rules)
        .groupBy("export_date", coalesce("agency_id", lit("")).alias("agency_id"))
        .agg(
            count("*").alias("rows_read"),
            count("dropped").alias("rows_dropped"),
            count_if(survives & col("violations").isNotNull()).alias("rows_invalid"),
            count_if(survives & is_late).alias("rows_late"),
        )
        .withColumn("alert", unusable * 100 > col("rows_read") * alert_percent)
    )
