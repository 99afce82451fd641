"""Test extracts of tables with null, duplicate and unmatched IDs."""

from __future__ import annotations

import pytest

from caretally.loading.extracts import EXTRACTS_TABLE, read_extracts, write_extracts
from caretally.sources.tables import DataFolder
from tests.support import caregiver, make_visit, write_data_folder


@pytest.mark.parametrize("staff", [[], [caregiver("idle")]])
@pytest.mark.parametrize("visits", [[], [make_visit("v", "unknown")]])
def test_orphans_are_counted_when_no_visit_is_extracted(
    spark, store, tmp_path, staff, visits
):
    source = DataFolder(
        spark, write_data_folder(tmp_path / "data", caregivers=staff, carelogs=visits)
    )
    assert write_extracts(source.visits, source.caregivers, store) == len(visits)
    assert store.count(EXTRACTS_TABLE) == len(staff)
