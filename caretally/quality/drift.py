"""Detect drift between each agency's exports and its stored history: partial deliveries, new codes and time shifts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    hour,
    least,
    lit,
    when,
    zeroifnull,
)

from caretally.functions.visits import START, visit_day
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_records
from caretally.operators.keys import first_per_key
from caretally.schema import CARELOGS
from caretally.workspace import keeps_only_result, materialize, run_concurrently

_MEASURES = ("status", "method", "hour")
_EXPORT_KEYS = ["export_date", "agency_id"]


@keeps_only_result
def export_drift(
    records: DataFrame,
    visits: DataFrame,
    usual_days: int = 14,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the `volume` category and distribution drift per export and agency, including agencies that sent nothing.

    Volume is compared with the agency's stored visits from the last `usual_days`. Each shift column is the
    total variation distance (0 to 1) between the export's visits and all of the agency's stored visits, for
    status, clock-in method or start hour. It is null if either side has no visits.
    """
    agency_id = coalesce("agency_id", lit("")).alias("agency_id")
    cleaned = clean_records(records, CARELOGS, rules).filter(
        col(CARELOGS.key).isNotNull()
    )
    cleaned = cleaned.select(
        "export_date", "row_no", CARELOGS.key, agency_id, *_measure_columns()
    )
    is_recent = (
        datediff(lit(visits.agg(F.max(visit_day())).first()[0]), visit_day())
        < usual_days
    )
    stored = visits.select(
        "agency_id", is_recent.alias("is_recent"), *_measure_columns()
    )
    export_histograms, stored_histograms, export_dates = run_concurrently(
        records.sparkSession,
        lambda: _build_histograms(
            first_per_key(cleaned, ["export_date", CARELOGS.key], ["row_no"]),
            _EXPORT_KEYS,
            "visits",
        ),
        lambda: _build_histograms(
            stored, ["agency_id"], "stored", count_if("is_recent").alias("recent")
        ),
        lambda: [day for (day,) in records.select("export_date").distinct().collect()],
    )

    # Total variation distance is 1 minus the histogram overlap. Cross-multiplying the counts keeps the overlap exact.
    bin_overlap = least(
        _multiply_as_decimal("with_value_visits", "stored"),
        _multiply_as_decimal("with_value_stored", "visits"),
    )
    overlaps = (
        export_histograms.join(
            stored_histograms, ["agency_id", "measure", "value"], "left"
        )
        .groupBy(*_EXPORT_KEYS, "visits")
        .agg(
            *[
                zeroifnull(F.sum(when(col("measure") == name, bin_overlap))).alias(name)
                for name in _MEASURES
            ]
        )
    )
    baseline = (
        stored_histograms.filter(col("measure") == _MEASURES[0])
        .groupBy("agency_id", "stored")
        .agg(F.sum("recent").alias("usual_visits"))
        .withColumn("export_date", explode(lit(export_dates).cast("array<date>")))
    )
    count = zeroifnull("visits")
    expected = zeroifnull("usual_visits")
    denominator = _multiply_as_decimal("visits", "stored")
    volume = (
        when((count == 0) & (expected > 0), "silent")
        .when(2 * count < expected, "low")
        .when(count > 2 * expected, "high")
    )
    return baseline.join(overlaps, _EXPORT_KEYS, "full").select(
        *_EXPORT_KEYS,
        count.alias("visits"),
        expected.alias("usual_visits"),
        volume.otherwise("normal").alias("volume"),
        *[
            (
                (denominator - col(name)).cast("double") / denominator.cast("double")
            ).alias(f"{name}_shift")
            for name in _MEASURES
        ],
    )


def _measure_columns() -> list[Column]:
    """Return the drift measures as strings, with nulls replaced by '' so that they join like any other value."""
    values = col("status"), col("clock_in_method"), hour(START)
    return [
        coalesce(value.cast("string"), lit("")).alias(name)
        for name, value in zip(_MEASURES, values)
    ]


def _build_histograms(
    df: DataFrame, keys: list[str], total_column: str, *aggregates: Column
) -> DataFrame:
    """Count rows per group, `measure` and `value`, and add the group's total row count as `total_column`."""
    unpivoted = df.unpivot(
        [name for name in df.columns if name not in _MEASURES],
        _MEASURES,
        "measure",
        "value",
    )
    group_total = F.sum(F.count("*")).over(Window.partitionBy(*keys, "measure"))
    agg_exprs = [
        F.count("*").alias(f"with_value_{total_column}"),
        group_total.alias(total_column),
        *aggregates,
    ]
    return materialize(
        unpivoted.groupBy(*keys, "measure", "value").agg(*agg_exprs), "value-counts"
    )


def _multiply_as_decimal(left: str, right: str) -> Column:
    return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")
