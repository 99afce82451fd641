"""Load manually created CSV uploads and report the result for each file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from caretally.functions import csv
from caretally.loading.tolerant import (
    ALREADY_STORED,
    DUPLICATE,
    INSERTED,
    load_with_quarantine,
)
from caretally.operators.cleaning import DEFAULT_RULES, CleaningRules
from caretally.schema import TABLES, Table
from caretally.sources.csv_uploads import (
    UPLOAD_ORDER,
    filter_malformed_files,
    parse_uploads,
    extract_upload_records,
)
from caretally.sources.store import Store, Transaction
from caretally.workspace import keeps_only_result, materialize_with_metric

MALFORMED_UPLOADS_TABLE = "malformed_uploads"

log = logging.getLogger(__name__)


def read_uploads(store: Store, uploads: DataFrame, table: Table) -> DataFrame:
    """Return the raw string records of the uploads for `table`. Malformed files are quarantined in the store."""
    return extract_upload_records(
        _parse_and_quarantine(store, uploads.filter(col("kind") == table.name)), table
    )


@keeps_only_result
def load_uploads(
    store: Store, uploads: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Load all uploads as one tolerant batch, earlier files first, and return a receipt per file.

    Files of an unknown kind are ignored. A malformed file yields no records and is quarantined in full.
    """
    parsed = _parse_and_quarantine(
        store, uploads.filter(col("kind").isin([table.name for table in TABLES]))
    )
    outcomes = load_with_quarantine(
        store,
        {table: extract_upload_records(parsed, table) for table in TABLES},
        UPLOAD_ORDER,
        rules,
    )
    outcome = col("fate")
    counts = outcomes.groupBy("file_id").agg(
        count("*").alias("rows_read"),
        count_if(outcome == INSERTED).alias("rows_inserted"),
        count_if(outcome.isin(ALREADY_STORED, DUPLICATE)).alias("rows_skipped"),
        count_if(~outcome.isin(INSERTED, ALREADY_STORED, DUPLICATE)).alias(
            "rows_quarantined"
        ),
    )
    return (
        parsed.select("file_id", "kind", "verdict")
        .join(counts, "file_id", "left")
        .fillna(0)
    )


def _parse_and_quarantine(store: Store, uploads: DataFrame) -> DataFrame:
    """Parse the uploads and write malformed files, with their verdict and full content, to `malformed_uploads`."""
    parsed, malformed_count = materialize_with_metric(
        parse_uploads(uploads), "uploads", count_if(col("verdict") != csv.OK)
    )

    def quarantine_malformed(transaction: Transaction) -> None:
        transaction.create(
            MALFORMED_UPLOADS_TABLE,
            "file_id bigint, kind string, verdict string, content string",
        )
        new_malformed = filter_malformed_files(parsed).join(
            transaction.read(MALFORMED_UPLOADS_TABLE), "file_id", "left_anti"
        )
        transaction.append(MALFORMED_UPLOADS_TABLE, new_malformed)

    store.transact(quarantine_malformed)
    if malformed_count:
        log.warning(
            "%d malformed file(s) set aside in table %s of %s",
            malformed_count,
            MALFORMED_UPLOADS_TABLE,
            store.path,
        )
    return parsed
