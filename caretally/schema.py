"""Schema definitions for the caregivers and carelogs tables.

Readers, cleaning, constraint checks and database DDL are all derived from these definitions, so a
new column only needs to be added here.
"""

from __future__ import annotations

from dataclasses import dataclass

TEXT_LIMIT = 255
CODE_LIMIT = 50

EXPORT_ORDER = ("export_date", "row_no")
"""Sort columns that put exported records in the order they were sent."""


@dataclass(frozen=True)
class Field:
    """A column definition: its data type, its constraints and the raw values that are parsed as null."""

    name: str
    type: str = "string"
    limit: int | None = None
    required: bool = False
    null_marks: tuple[str, ...] = ("",)
    lenient_null_marks: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition. Loads match rows on `key`; if `parent` is set, referenced caregivers must exist in that table."""

    name: str
    key: str
    fields: tuple[Field, ...]
    unique: str | None = None
    parent: Table | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def times(self) -> list[Field]:
        return [
            field for field in self.fields if field.type in ("date", "timestamp_ntz")
        ]

    @property
    def integers(self) -> list[Field]:
        return [field for field in self.fields if field.type == "int"]

    @property
    def flags(self) -> list[Field]:
        return [field for field in self.fields if field.type == "boolean"]

    @property
    def schema(self) -> str:
        """The typed schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def export_schema(self) -> str:
        """The DDL schema of exported records: the ordering columns, then every field as a string."""
        return "row_no bigint, export_date date, " + ", ".join(
            f"{name} string" for name in self.columns
        )


def _identifier_field(name: str) -> Field:
    return Field(name, limit=TEXT_LIMIT, required=True, null_marks=())


def _text_field(name: str, limit: int | None = TEXT_LIMIT) -> Field:
    return Field(name, limit=limit, lenient_null_marks=("None",))


CAREGIVERS = Table(
    name="caregivers",
    key="profile_id",
    unique="caregiver_id",
    fields=(
        _identifier_field("franchisor_id"),
        _identifier_field("agency_id"),
        _text_field("subdomain"),
        _identifier_field("profile_id"),
        _identifier_field("caregiver_id"),
        _text_field("external_id"),
        _text_field("first_name"),
        _text_field("last_name"),
        _text_field("email"),
        _text_field("phone_number"),
        _text_field("gender", CODE_LIMIT),
        Field("applicant", "boolean"),
        Field("birthday_date", "date"),
        Field("onboarding_date", "timestamp_ntz"),
        Field("location_name", limit=TEXT_LIMIT, null_marks=("", "None")),
        Field("locations_id", "int", null_marks=("", "0")),
        _text_field("applicant_status"),
        Field("status", limit=CODE_LIMIT, null_marks=()),
    ),
)

CARELOGS = Table(
    name="carelogs",
    key="carelog_id",
    parent=CAREGIVERS,
    fields=(
        _identifier_field("franchisor_id"),
        _identifier_field("agency_id"),
        _identifier_field("carelog_id"),
        _identifier_field("caregiver_id"),
        Field("parent_id", limit=TEXT_LIMIT, lenient_null_marks=("None", "0")),
        Field("start_datetime", "timestamp_ntz", required=True),
        Field("end_datetime", "timestamp_ntz", required=True),
        Field("clock_in_actual_datetime", "timestamp_ntz"),
        Field("clock_out_actual_datetime", "timestamp_ntz"),
        Field("clock_in_method", "int"),
        Field("clock_out_method", "int"),
        Field("status", "int"),
        Field("split", "boolean"),
        _text_field("documentation", limit=None),
        Field("general_comment_char_count", "int"),
    ),
)

TABLES = (CAREGIVERS, CARELOGS)
"""Both tables in load order. Caregivers must be stored before the visits that reference them can be validated."""
