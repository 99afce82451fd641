"""Tests for load guarantees: batch rejection, idempotency, restart recovery and concurrency."""

from __future__ import annotations
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from caretally.loading import history, layout, strict, weekly_hours
from caretally.loading.by_agency import load_agencies
from caretally.loading.common import create_tables, create_scratch_store
from caretally.loading.offers import prepare_batch
from caretally.loading.uploads import load_uploads, read_uploads
from caretally.loading.upsert import upsert_visits
from caretally.operators.cleaning import clean_records, truncate_to_limits
from caretally.operators.rows import create_small_df
from caretally.quality.stored import store_integrity
from caretally.schema import CAREGIVERS, CARELOGS, EXPORT_ORDER
from caretally.sources.store import Store, Transaction
from caretally.sources.tables import UPLOADS_SCHEMA, DataFolder
from caretally.workspace import run_concurrently
from tests.support import (
    EXPORT_DATES,
    MONDAY,
    caregiver,
    caregiver_record,
    exported,
    create_df,
    rows_of,
    make_visit,
    visit_record,
    write_data_folder,
)


@pytest.fixture(autouse=True)
def starting_rows(spark, store, tmp_path):
    """Seed the store with caregiver 'old' (profile p-old) and their visit v-old."""
    folder = write_data_folder(
        tmp_path / "data",
        caregivers=[caregiver("old")],
        carelogs=[make_visit("v-old", "old")],
    )
    create_tables(store, DataFolder(spark, folder))


@pytest.fixture
def inputs(spark):
    def build(caregivers=(), visits=()):
        return {
            CAREGIVERS: exported(spark, CAREGIVERS, caregivers),
            CARELOGS: exported(spark, CARELOGS, visits),
        }

    return build


def with_export_date(date_index: int, *records: dict) -> list[dict]:
    return [record | {"export_date": EXPORT_DATES[date_index]} for record in records]


def keys(store: Store, table) -> list[str]:
    return [key for (key,) in rows_of(store.read(table.name), table.key)]


def test_each_export_loads_atomically(store, inputs):
    caregivers = [
        *with_export_date(
            0,
            caregiver_record("p1", "lost", birthday_date="?"),
            caregiver_record("p1", "c1"),
        ),
        *with_export_date(0, caregiver_record("p1", "old")),
        *with_export_date(
            1,
            caregiver_record("p2", "c2"),
            caregiver_record("p-old", "old", gender="x" * 51),
        ),
        *with_export_date(
            2, caregiver_record("p3", "c3"), caregiver_record("p4", "c1")
        ),
        *with_export_date(
            3, caregiver_record("p5", "twin"), caregiver_record("p6", "twin")
        ),
        *with_export_date(4, caregiver_record("", "")),
    ]
    visits = [
        *with_export_date(
            0,
            visit_record("v1", "c1"),
            visit_record("v1", "nobody"),
            visit_record("v-old", "nobody"),
        ),
        *with_export_date(1, visit_record("v2", "old")),
        *with_export_date(4, visit_record("v3", "old"), visit_record("v4", "c2")),
    ]
    receipts = strict.load_exports(store, inputs(caregivers, visits))
    expected_outcomes = (
        ["loaded"] * 2 + ["refused", "skipped"] * 3 + ["loaded", "refused"]
    )
    assert [receipt.outcome for receipt in receipts] == expected_outcomes
    assert rows_of(
        strict.read_export_receipts(store.snapshot()),
        "export_date",
        "table_name",
        "outcome",
        "cause",
    ) == [
        (EXPORT_DATES[i // 2], receipt.table_name, receipt.outcome, receipt.cause)
        for i, receipt in enumerate(receipts)
    ]
    for i, cause in {
        2: "too_long in gender",
        4: "'c1'",
        6: "'twin'",
        9: "unknown caregiver, such as 'c2'",
    }.items():
        assert cause in receipts[i].cause
    assert (
        receipts[0].rows_read,
        receipts[0].rows_offered,
        receipts[0].rows_inserted,
    ) == (3, 2, 1)
    assert rows_of(store.read("caregivers"), "profile_id", "caregiver_id") == [
        ("", ""),
        ("p-old", "old"),
        ("p1", "c1"),
    ]
    assert keys(store, CARELOGS) == ["v-old", "v1"]
    assert store.unused_folders() == []


def test_ids_do_not_collide_across_columns(spark, tmp_path, inputs):
    existing_caregivers = [
        caregiver("old"),
        caregiver(None, profile_id="p-unnamed"),
        caregiver("keyless", profile_id=None),
    ]
    store = create_scratch_store(
        spark,
        DataFolder(
            spark, write_data_folder(tmp_path / "odd", caregivers=existing_caregivers)
        ),
    )
    caregivers = [
        *with_export_date(
            0,
            *[caregiver_record("old", "p-old")] * 2,
            caregiver_record("p-unnamed", "skipped"),
        ),
        *with_export_date(2, caregiver_record(None, "c2")),
    ]
    visits = [
        *with_export_date(
            0, visit_record("old", "p-old"), visit_record("v1", "keyless")
        ),
        *with_export_date(1, visit_record("v2", "p-unnamed")),
        *with_export_date(3, visit_record("v3", "old"), visit_record("v3", None)),
        *with_export_date(4, visit_record("v3", "old"), visit_record("v3", "nobody")),
    ]
    receipts = strict.load_exports(store, inputs(caregivers, visits))
    assert [receipt.outcome for receipt in receipts[::2]] == [
        "loaded",
        "loaded",
        "refused",
        "loaded",
        "loaded",
    ]
    assert [receipt.outcome for receipt in receipts[1::2]] == [
        "loaded",
        "refused",
        "skipped",
        "refused",
        "loaded",
    ]
    assert keys(store, CAREGIVERS) == [None, "old", "p-old", "p-unnamed"]
    assert keys(store, CARELOGS) == ["old", "v1", "v3"]


def test_restart_resumes_without_retrying_processed_exports(spark, store, inputs):
    exports = inputs(
        with_export_date(1, caregiver_record("p1", "late")),
        [
            *with_export_date(0, visit_record("too-early", "late")),
            *with_export_date(1, visit_record("v1", "late")),
        ],
    )
    pending_loads = strict.iter_pending_loads(store, exports)
    assert [next(pending_loads).commit().outcome for _ in range(3)] == [
        "loaded",
        "refused",
        "loaded",
    ]
    assert next(pending_loads).receipt.rows_inserted == 1
    reopened_store = Store(spark, store.path)
    assert keys(reopened_store, CARELOGS) == ["v-old"]

    assert [
        receipt.table_name for receipt in strict.load_exports(reopened_store, exports)
    ] == ["carelogs"]
    assert keys(reopened_store, CARELOGS) == ["v-old", "v1"]
    assert strict.load_exports(reopened_store, exports) == []


def test_concurrent_loads_keep_keys_unique(spark, store):
    batches = [
        [caregiver_record("shared", "s"), caregiver_record("a", "a")],
        [caregiver_record("shared", "s"), caregiver_record("b", "b")],
        [caregiver_record("c1", "contested"), caregiver_record("with-c1", "x")],
        [caregiver_record("c2", "contested"), caregiver_record("with-c2", "y")],
    ]

    def prepare_load(records):
        batch = prepare_batch(
            exported(spark, CAREGIVERS, records), CAREGIVERS, EXPORT_ORDER
        )
        return strict.PendingLoad(Store(spark, store.path), batch)

    with ThreadPoolExecutor(len(batches)) as pool:
        receipts = list(
            pool.map(strict.PendingLoad.commit, list(pool.map(prepare_load, batches)))
        )
    assert sorted(receipt.rows_inserted for receipt in receipts[:2]) == [1, 2]
    assert sorted(receipt.outcome for receipt in receipts[2:]) == ["loaded", "refused"]
    winner = "c1" if receipts[2].outcome == "loaded" else "c2"
    assert keys(store, CAREGIVERS) == [
        "a",
        "b",
        winner,
        "p-old",
        "shared",
        f"with-{winner}",
    ]


@pytest.mark.parametrize("writers", [1, 3])
def test_agencies_load_independently(store, inputs, writers):
    def make_agency_records(agency_id, make_record, *id_pairs):
        return [make_record(*pair, agency_id=agency_id) for pair in id_pairs]

    caregivers = [
        *make_agency_records("good", caregiver_record, ("p1", "c1"), ("shared", "s")),
        *make_agency_records("", caregiver_record, ("p2", "c2"), ("shared", "s")),
        *make_agency_records("clash", caregiver_record, ("p3", "c3"), ("p4", "old")),
        *make_agency_records(None, caregiver_record, ("p5", "c5")),
        *make_agency_records("rival-1", caregiver_record, ("r1", "contested")),
        *make_agency_records("rival-2", caregiver_record, ("r2", "contested")),
    ]
    visits = [
        *make_agency_records("", visit_record, ("v1", "c2"), ("v2", "c3")),
        *make_agency_records("good", visit_record, ("v1", "c1"), ("v-old", "nobody")),
        *make_agency_records("clash", visit_record, ("v3", "old")),
    ]
    receipts = load_agencies(store, inputs(caregivers, visits), writers).collect()
    outcomes = {
        (receipt.table_name, receipt.agency_id): receipt.outcome for receipt in receipts
    }
    assert sorted(
        outcomes.pop(("caregivers", agency_id)) for agency_id in ("rival-1", "rival-2")
    ) == ["loaded", "refused"]
    assert outcomes == {
        ("caregivers", "good"): "loaded",
        ("caregivers", ""): "loaded",
        ("caregivers", "clash"): "refused",
        ("caregivers", None): "refused",
        ("carelogs", "good"): "loaded",
        ("carelogs", ""): "refused",
        ("carelogs", "clash"): "skipped",
    }
    assert rows_of(store.read("caregivers"), "caregiver_id") == [
        ("c1",),
        ("c2",),
        ("contested",),
        ("old",),
        ("s",),
    ]
    assert rows_of(store.read("carelogs"), "carelog_id", "caregiver_id") == [
        ("v-old", "old"),
        ("v1", "c1"),
    ]
    assert sum(receipt.rows_inserted for receipt in receipts) == 5


def test_single_agency_bulk_and_incremental_loads_match_strict_load(
    spark, store, tmp_path, inputs
):
    exports = inputs(
        [
            *with_export_date(
                0, caregiver_record("refused", "x"), caregiver_record("clash", "old")
            ),
            *with_export_date(1, caregiver_record("p1", "x")),
            *with_export_date(4, caregiver_record("p2", "late")),
        ],
        [
            *with_export_date(1, visit_record("v1", "x")),
            *with_export_date(2, visit_record("v1", "nobody"), visit_record("v2", "x")),
            *with_export_date(3, visit_record("too-early", "late")),
        ],
    )
    expected = [
        (EXPORT_DATES[0], "caregivers", "refused", 0),
        # The rejected load does not reserve caregiver ID x.
        (EXPORT_DATES[1], "caregivers", "loaded", 1),
        (EXPORT_DATES[1], "carelogs", "loaded", 1),
        # An existing visit is skipped before its caregiver foreign key is checked.
        (EXPORT_DATES[2], "carelogs", "loaded", 1),
        # A caregiver from a later export does not satisfy the foreign key.
        (EXPORT_DATES[3], "carelogs", "refused", 0),
        (EXPORT_DATES[4], "caregivers", "loaded", 1),
    ]
    columns = "export_date", "table_name", "outcome", "rows_inserted"
    incremental_store, strict_store = (
        create_scratch_store(spark, DataFolder(spark, str(tmp_path / "data")))
        for _ in range(2)
    )

    def load_single_export(export_date) -> list[tuple]:
        single_export = {
            table: df.filter(df.export_date == export_date)
            for table, df in exports.items()
        }
        return rows_of(
            load_agencies(incremental_store, single_export, writers=1), *columns
        )

    bulk_receipts, incremental_receipts, _ = run_concurrently(
        spark,
        lambda: rows_of(load_agencies(store, exports), *columns),
        lambda: [
            receipt
            for export_date in EXPORT_DATES
            for receipt in load_single_export(export_date)
        ],
        lambda: strict.load_exports(strict_store, exports),
    )
    assert bulk_receipts == incremental_receipts == expected
    assert (
        rows_of(
            strict.read_export_receipts(strict_store.snapshot()).filter(
                "rows_read > 0"
            ),
            *columns,
        )
        == expected
    )
    for loaded_store in (store, incremental_store, strict_store):
        assert (keys(loaded_store, CAREGIVERS), keys(loaded_store, CARELOGS)) == (
            ["p-old", "p1", "p2"],
            ["v-old", "v1", "v2"],
        )


def test_rejected_agency_does_not_reserve_keys_within_export(store, inputs):
    # Regardless of processing order, some valid loads run after the rejected one.
    rejected_records = [
        caregiver_record(f"r{name}", name, agency_id="refused")
        for name in ["old", *"abcdefgh"]
    ]
    valid_records = [
        caregiver_record(name, name, agency_id=name) for name in "abcdefgh"
    ]
    receipts_df = load_agencies(
        store, inputs(rejected_records + valid_records), writers=1
    )
    assert rows_of(receipts_df.filter("outcome != 'loaded'"), "agency_id") == [
        ("refused",)
    ]
    assert keys(store, CAREGIVERS) == [*"abcdefgh", "p-old"]


def test_each_agency_export_loads_atomically(spark, store, odd_folder):
    data = DataFolder(spark, odd_folder)
    receipts = load_agencies(store, data.exports).collect()
    assert (
        store_integrity(store.read("carelogs"), store.read("caregivers"))
        .filter("violations > 0")
        .isEmpty()
    )
    assert {receipt.outcome for receipt in receipts if receipt.agency_id == "a"} == {
        "loaded",
        "refused",
        "skipped",
    }
    for table, records_df in data.exports.items():
        table_receipts = [
            receipt for receipt in receipts if receipt.table_name == table.name
        ]
        loaded_batches = {
            (receipt.export_date, receipt.agency_id)
            for receipt in table_receipts
            if receipt.outcome == "loaded"
        }
        candidate_rows = rows_of(
            truncate_to_limits(clean_records(records_df, table), table),
            "export_date",
            "agency_id",
            table.key,
        )
        expected_keys = {
            key
            for export_date, agency_id, key in candidate_rows
            if (export_date, agency_id) in loaded_batches
        }
        assert set(keys(store, table)) - {"p-old", "v-old"} == expected_keys
        assert (
            sum(receipt.rows_inserted for receipt in table_receipts)
            == len(expected_keys)
            > 0
        )
        assert sum(receipt.rows_offered for receipt in table_receipts) == len(
            candidate_rows
        )


def test_store_integrity_counts_constraint_violations(spark):
    caregivers = [
        caregiver("c"),
        caregiver("c", profile_id="twin", gender="x" * 51),
        caregiver("d", agency_id=None),
    ]
    visits = [
        make_visit("v", "c"),
        make_visit("v", "C"),
        make_visit("w", None, end_datetime=None),
    ]
    integrity_df = store_integrity(
        create_df(spark, CARELOGS.schema, visits),
        create_df(spark, CAREGIVERS.schema, caregivers),
    )
    assert rows_of(integrity_df.filter("violations > 0")) == [
        ("caregivers", "length", "gender", 1),
        ("caregivers", "not_null", "agency_id", 1),
        ("caregivers", "unique", "caregiver_id", 2),
        ("carelogs", "known", "caregiver_id", 1),
        ("carelogs", "not_null", "caregiver_id", 1),
        ("carelogs", "not_null", "end_datetime", 1),
        ("carelogs", "unique", "carelog_id", 2),
    ]


def test_malformed_uploads_are_quarantined_and_duplicate_uploads_insert_nothing(
    spark, store
):
    well_formed_csv = (
        "franchisor_id,agency_id,profile_id,caregiver_id\nf,a,p1,c1\nf,a,,c2\n"
    )
    files = [
        (1, "caregivers", well_formed_csv),
        (2, "caregivers", well_formed_csv),
        (3, "carelogs", 'a\n"cut'),
        (4, "invoices", ""),
    ]
    assert rows_of(
        load_uploads(store, create_small_df(spark, files, UPLOADS_SCHEMA))
    ) == [
        (1, "caregivers", "ok", 2, 1, 0, 1),
        (2, "caregivers", "ok", 2, 0, 1, 1),
        (3, "carelogs", "bad_quote", 0, 0, 0, 0),
    ]
    assert rows_of(store.read("malformed_uploads")) == [
        (3, "carelogs", "bad_quote", 'a\n"cut')
    ]
    assert rows_of(store.read("caregivers_quarantine"), "source", "position") == [
        ("1", 2),
        ("2", 2),
    ]


def test_read_uploads_reports_every_malformed_file(spark, store, caplog):
    # These files are intentionally malformed.
    malformed_csvs = {
        "bad_quote": 'a\n"cut',
        "duplicate_header": "a,a\n",
        "extra_fields": "a\n1,2\n",
    }
    files = [
        (i, "carelogs", content)
        for i, content in enumerate(
            [*malformed_csvs.values()] * 3 + ["carelog_id\nv\n"]
        )
    ]
    records_df = read_uploads(
        store,
        create_small_df(spark, [*files, (99, "caregivers", '"')], UPLOADS_SCHEMA),
        CARELOGS,
    )
    assert rows_of(records_df, "file_id", "carelog_id") == [(9, "v")]
    assert rows_of(store.read("malformed_uploads"), "file_id", "verdict") == list(
        enumerate([*malformed_csvs] * 3)
    )
    assert (
        f"9 malformed file(s) set aside in table malformed_uploads of {store.path}"
        in caplog.text
    )


@pytest.mark.parametrize("order", [(0, 1, 0), (1, 0)])
def test_stale_export_does_not_overwrite_newer_record(spark, store, order):
    versions = [
        visit_record("v", "old", documentation="open", row_no=9),
        visit_record(
            "v",
            "old",
            documentation="closed",
            start_datetime="2025-03-03",
            export_date=EXPORT_DATES[1],
        ),
    ]
    untouched_partition_paths = set()
    for i in order:
        upsert_visits(store, exported(spark, CARELOGS, [versions[i]]))
        untouched_partition_paths.update(
            store.snapshot().tables["carelogs"].partitions[MONDAY.date().isoformat()]
        )
    assert rows_of(store.read("carelogs"), "carelog_id", "documentation") == [
        ("v", "closed"),
        ("v-old", None),
    ]
    assert len(untouched_partition_paths) == 1


def test_upsert_is_idempotent_and_compatible_with_strict_load(spark, store, inputs):
    records = [
        *[visit_record("v-old", "old", status=status) for status in "12"],
        visit_record("v-old", "?"),
    ]
    for _ in range(2):
        upsert_visits(store, exported(spark, CARELOGS, records))
        assert rows_of(
            store.read("carelogs"),
            "status",
            "clock_in_actual_datetime",
            "source_row_no",
        ) == [(2, None, 2)]
        assert rows_of(store.read("carelogs_quarantine"), "position", "reason") == [
            (3, "orphan")
        ]
    strict.load_exports(
        store, inputs(visits=[visit_record("v-old", "old"), visit_record("v1", "old")])
    )
    assert rows_of(store.read("carelogs"), "carelog_id", "source_row_no") == [
        ("v-old", 2),
        ("v1", None),
    ]


def test_history_updates_incrementally_and_ignores_duplicates(spark, store):
    def make_exports(*statuses):
        records = [
            caregiver_record("p", "c", status=status, export_date=EXPORT_DATES[i])
            for i, status in statuses
        ]
        return exported(spark, CAREGIVERS, records)

    history.record_history(store, make_exports((1, "active"), (2, None)))
    history.record_history(
        store, make_exports((1, "active"), (2, None), (3, None), (4, "active"))
    )
    assert rows_of(
        store.read(history.HISTORY_TABLE), "valid_from", "valid_to", "status"
    ) == [
        (EXPORT_DATES[1], EXPORT_DATES[2], "active"),
        (EXPORT_DATES[2], EXPORT_DATES[4], None),
        (EXPORT_DATES[4], None, "active"),
    ]
    with pytest.raises(ValueError, match="older than the history"):
        history.record_history(store, make_exports((0, "on_leave")))


def test_weekly_summary_counts_each_visit_once(spark, store):
    weekly_hours.build_summary(store, store.read("carelogs"))
    late_visit = make_visit("late", "old", hours=2)
    next_week_visit = make_visit("later", "old", MONDAY + timedelta(weeks=1), None)
    for batch in (
        [late_visit],
        [late_visit, next_week_visit],
        [late_visit, next_week_visit],
    ):
        weekly_hours.add_visits(store, create_df(spark, CARELOGS.schema, batch))
    assert rows_of(
        weekly_hours.read_summary(store), "visits", "added_visits", "hours"
    ) == [(1, 1, 0.0), (2, 1, 3.0)]


def test_interrupted_archival_loses_no_rows_and_archived_keys_are_not_reinserted(
    store, inputs, monkeypatch
):
    strict.load_exports(store, inputs(visits=[visit_record("recent", "old")]))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Transaction, "replace", raise_interrupt)
        layout.archive_old_visits(store)
    assert keys(store, CARELOGS) == ["recent", "v-old"]

    layout.archive_old_visits(store)
    version = store.snapshot().version
    layout.archive_old_visits(store)
    assert store.snapshot().version == version
    strict.load_exports(
        store, inputs(visits=with_export_date(1, visit_record("v-old", "old")))
    )
    assert keys(store, CARELOGS) == ["recent"]
    assert rows_of(
        store.snapshot().read_partition("carelogs_archive", MONDAY.date()), "carelog_id"
    ) == [("v-old",)]
