"""Test database loads using Derby embedded in the test JVM."""

from __future__ import annotations

from datetime import date

import duckdb
import pytest
from caretally.sources.database import Database, trial_database
from tests.support import exported


@pytest.fixture
def database(spark):
    with trial_database(spark) as database:
        yield database


def test_connection_settings_load_from_config_and_repr_hides_password(
    spark, configure, monkeypatch
):
    # The host and credentials are dummy values.
    for name, value in {
        "HOST": "db.example",
        "NAME": "care",
        "USER": "loader",
        "PASSWORD": "not-a-secret",
    }.items():
        monkeypatch.setenv(f"DATABASE_{name}", value)
    database = Database.from_environment(spark)
    assert database.url.startswith("jdbc:postgresql://db.example:5432/care")
    assert "not-a-secret" not in repr(database)
    configure(
        {
            "spark.caretally.database.url": database.url,
            "spark.caretally.database.user": "reader",
        }
    )
    assert Database.configured(spark) == Database(spark, database.url, "reader")
