"""Publish the nine standard reports in a single atomic commit."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from caretally.functions.visits import issue_counts
from caretally.loading.strict import load_exports
from caretally.operators.rows import union_all
from caretally.reports import attendance, documentation, durations, overtime
from caretally.reports.common import (
    aggregate_by_caregiver,
    aggregate_by_caregiver_week,
    select_referenced_caregivers,
)
from caretally.schema import CAREGIVERS, CARELOGS
from caretally.sources.store import Snapshot, Store
from caretally.sources.tables import DataFolder
from caretally.workspace import (
    map_concurrently,
    materialize,
    scratch_scope,
    run_concurrently,
)

STANDARD_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "visit_completion": attendance.visit_completion,
    "reliability_issues": attendance.reliability_issues,
    "visit_duration": durations.visit_duration,
    "duration_outliers": durations.duration_outliers,
    "documentation_grades": documentation.documentation_grades,
    "documentation_audit": lambda visits, _, **options: documentation.documentation_audit(
        visits, **options
    ),
    "weekly_overtime": overtime.weekly_overtime,
    "agency_overtime": overtime.agency_overtime,
    "schedule_profile": durations.schedule_profile,
}


def load_and_publish(
    spark: SparkSession, input_folder: str, store_path: str, report_path: str
) -> DataFrame:
    """Run the scheduled job: load a data folder's pending exports, then publish reports from the resulting snapshot."""
    store = Store(spark, store_path)
    load_exports(store, DataFolder(spark, input_folder).exports)
    return publish_reports(store.snapshot(), Store(spark, report_path))


@scratch_scope()
def publish_reports(source: Snapshot, target: Store) -> DataFrame:
    """Write each standard report for a snapshot to its own table and return the row counts.

    All tables are replaced in a single commit, so readers never see a mix of old and new reports.
    Shared inputs are computed once: per-caregiver totals, weekly aggregates and the caregivers with visits.
    """
    visits = source.read(CARELOGS.name)
    caregivers = source.read(CAREGIVERS.name)
    transaction = target.begin()
    totals, weeks = run_concurrently(
        target.spark,
        lambda: materialize(_compute_standard_totals(visits), "caregiver-totals"),
        lambda: materialize(aggregate_by_caregiver_week(visits), "caregiver-weeks"),
    )
    working_caregivers = materialize(
        select_referenced_caregivers(totals, caregivers), "working-caregivers"
    )
    report_kwargs = {
        "visit_completion": {"totals": totals},
        "reliability_issues": {"totals": totals},
        "visit_duration": {"totals": totals},
        "documentation_grades": {"totals": totals},
        "documentation_audit": {"totals": totals},
        "weekly_overtime": {"weeks": weeks},
        "agency_overtime": {"weeks": weeks},
        "schedule_profile": {"totals": totals},
    }

    def write_report(name: str) -> None:
        report = STANDARD_REPORTS[name](
            visits, working_caregivers, **report_kwargs.get(name, {})
        )
        transaction.create(name, report.schema.toNullable().toDDL())
        transaction.replace(name, report)

    map_concurrently(target.spark, write_report, STANDARD_REPORTS)
    transaction.mark("source_version", source.version)
    published_snapshot = transaction.commit()
    return union_all(
        published_snapshot.read(name).agg(
            lit(name).alias("report"), count("*").alias("row_count")
        )
        for name in STANDARD_REPORTS
    )


def _compute_standard_totals(visits: DataFrame) -> DataFrame:
    """Compute all per-caregiver aggregates for the standard reports in a single pass over the visits."""
    return aggregate_by_caregiver(
        documentation.with_trimmed_length(durations.with_valid_duration(visits)),
        *durations.duration_aggregates(),
        *issue_counts(),
        *documentation.note_aggregates(),
        *documentation.audit_aggregates(),
    )
