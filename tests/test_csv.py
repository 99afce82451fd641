"""Test both CSV readers against Python's csv module, using synthetic and deliberately malformed files."""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caretally.operators.rows import create_small_df
from caretally.schema import CARELOGS, Field, Table
from caretally.sources.csv_files import (
    FILE_ORDER,
    UnreadableInputError,
    read_csv,
    read_csv_inputs,
    write_csv,
)
from caretally.sources.csv_uploads import (
    summarize_file_validation,
    parse_uploads,
    extract_upload_records,
)
from caretally.sources.tables import UPLOADS_SCHEMA, DataFolder
from tests.support import rows_of

PAIRS_TABLE = Table("pairs", "a", (Field("a"), Field("b")))
CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\r\n",
    "\r",
    " ",
    "a",
    "b",
    "\\",
    "\N{LINE SEPARATOR}",
    "\N{GRINNING FACE}",
]


def reference_parse(content: str, table: Table) -> tuple[str, list[tuple]]:
    try:
        rows = list(
            csv.reader(
                io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline=""),
                strict=True,
            )
        )
    except csv.Error:
        return "bad_quote", []
    header, *data_rows = [fields for fields in rows if "".join(fields).strip()] or [[]]
    if len(set(header)) < len(header):
        return "duplicate_header", []
    if any(len(fields) > len(header) for fields in data_rows):
        return "extra_fields", []
    records = [
        dict.fromkeys(header, "") | dict(zip(header, fields)) for fields in data_rows
    ]
    return "ok", [
        tuple(record.get(name) for name in table.columns) for record in records
    ]


def quoted_if_needed(value: str) -> str:
    return '"' + value.replace('"', '""') + '"' if set(value) & set('",\r\n') else value


def collect_in_file_order(df) -> list[tuple]:
    return [tuple(row)[2:] for row in df.orderBy(*FILE_ORDER).collect()]


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_fuzzed_uploads_match_reference_parser(spark, rng):
    headers = ["", "a,b\n", "\N{BYTE ORDER MARK}b,c,a\r\n", '"a"\n']
    contents = [
        rng.choice(headers) + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(1500)
    ]
    uploads = [(i, "pairs", text) for i, text in enumerate(contents)]
    parsed_df = parse_uploads(create_small_df(spark, uploads, UPLOADS_SCHEMA))
    expected = [reference_parse(text, PAIRS_TABLE) for text in contents]
    assert rows_of(
        summarize_file_validation(parsed_df), "file_id", "verdict", "records"
    ) == [
        (i, verdict, len(records) if verdict == "ok" else None)
        for i, (verdict, records) in enumerate(expected)
    ]
    assert rows_of(extract_upload_records(parsed_df, PAIRS_TABLE)) == [
        (i, record_no, *record)
        for i, (_, records) in enumerate(expected)
        for record_no, record in enumerate(records, 1)
    ]


def test_long_quoted_field_is_not_truncated(spark):
    note = 'say ""hi"",\n' * 100_000
    parsed_df = parse_uploads(
        create_small_df(spark, [(1, "pairs", f'a,b\n1,"{note}"')], UPLOADS_SCHEMA)
    )
    assert rows_of(extract_upload_records(parsed_df, PAIRS_TABLE), "b") == [
        (note.replace('""', '"'),)
    ]


@pytest.mark.parametrize("split_bytes", [61, 300, 1 << 20])
def test_read_is_independent_of_split_size(spark, configure, tmp_path, split_bytes):
    rng, expected = Random(split_bytes), []
    layouts = [
        ("1", ["b", "two\nlines", "a"], "\r\n"),
        ("2", ["a"], "\n"),
        ("3", ["a", "b"], "\r"),
    ]
    for name, header, line_end in layouts:
        rows = [
            ["".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(6))) for _ in header]
            for _ in range(70)
        ]
        rows[20][0] = "a long note\n" * 40
        quoted_rows = [map(quoted_if_needed, row) for row in [header, *rows]]
        content = (
            "\N{BYTE ORDER MARK}\n"
            + line_end.join(",".join(row) for row in quoted_rows)
            + f'{line_end}5" wide'
        )
        (tmp_path / f"{name}.csv").write_bytes(content.encode())
        expected += reference_parse(content, PAIRS_TABLE)[1]
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        }
    )
    assert len(expected) > 150
    assert (
        collect_in_file_order(read_csv(spark, str(tmp_path), PAIRS_TABLE)) == expected
    )


def test_records_include_starting_line_number(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b'a,b\n\n1,"x\ny"\n , \n2\n'))
    records_df = read_csv(spark, str(tmp_path / "in.csv.gz"), PAIRS_TABLE)
    assert rows_of(records_df, "line", "a", "b") == [(3, "1", "x\ny"), (6, "2", "")]


@pytest.mark.parametrize("content", ["", "a,b\n", "\n,,\n"])
def test_file_without_records_returns_empty_df(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    assert read_csv(spark, str(tmp_path / "in.csv"), PAIRS_TABLE).isEmpty()


@pytest.mark.parametrize(
    ("content", "verdict"),
    [
        ('a,b\n1,"never closed\n2,3\n', "bad_quote"),
        ('a,b\n"1"x,2\n', "bad_quote"),
        ('a,b\n"1\n"x,2\n', "bad_quote"),
        ('a,"a"\n', "duplicate_header"),
        ("a,b\n1,2,\n", "extra_fields"),
        ('a,b\n1,"2\n",3\n', "extra_fields"),
    ],
)
def test_malformed_file_raises(spark, tmp_path, content, verdict):
    (tmp_path / "good.csv").write_text("a,b\n1,2\n")
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(UnreadableInputError, match=rf"{verdict}.*in\.csv"):
        read_csv(spark, str(tmp_path), PAIRS_TABLE)


def test_fuzzed_text_across_split_boundary_matches_reference_parser(
    spark, configure, tmp_path
):
    rng, split_bytes = Random(8), 4096
    texts = [
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(14))) for _ in range(60)
    ]
    # Pad with a blank record so that each text lands on a split boundary.
    contents = [
        "a,b\n".ljust(split_bytes - rng.randint(1, len(text) + 1)) + "\n" + text
        for text in texts
    ]
    paths = [tmp_path / f"{i}.csv" for i in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 1,
        }
    )
    records_df, errors = read_csv_inputs(spark, list(map(str, paths)), PAIRS_TABLE)
    expected = [reference_parse(content, PAIRS_TABLE) for content in contents]
    assert errors.keys() == {
        i for i, (verdict, _) in enumerate(expected) if verdict != "ok"
    }
    assert all(expected[i][0] in error for i, error in errors.items())
    assert records_df.orderBy("input", "line").select("input", "a", "b").collect() == [
        (i, *record) for i, (_, records) in enumerate(expected) for record in records
    ]


def test_missing_input_raises(spark, tmp_path):
    for path in (tmp_path / "absent.csv", tmp_path):
        with pytest.raises(UnreadableInputError, match="No CSV input"):
            read_csv(spark, str(path), PAIRS_TABLE)


def test_write_and_read_round_trip(spark, odd_folder, tmp_path):
    records_df = (
        DataFolder(spark, odd_folder)
        .exported(CARELOGS)
        .orderBy("row_no")
        .select(*CARELOGS.columns)
    )
    write_csv(records_df, str(tmp_path / "out"))
    expected = [
        tuple(row) for row in records_df.fillna("").collect() if "".join(row).strip()
    ]
    assert (
        collect_in_file_order(read_csv(spark, str(tmp_path / "out"), CARELOGS))
        == expected
    )
