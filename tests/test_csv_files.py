"""Tests for importing hand-edited CSV files and inferring column types. All files and records are synthetic."""

import csv
import io
import random

import pytest

from notetriage.errors import MalformedRecordsError
from notetriage.plans.reporting import profile_columns
from notetriage.plans.untrusted import import_edited, profile_files, profile_records

HAND_EDITED_CSV = """example_id,text,label,age,status

1,2" mass,1,61,seen
2,"two ""lines""
here",0,7.5,\r
3,no label
4,one,comma,too,many,here

5,"closed" early,1.0,,
6,"never closed,1,40,
"""


def parse_with_csv_module(content):
    """Return ``(line_number, fields)`` for each record parsed by the standard library's csv module."""
    lines = io.StringIO(content, newline="").readlines()
    reader = csv.reader(lines)
    n_lines_read = 0
    records = []
    for fields in reader:
        if fields:
            records.append(
                (
                    1 + "".join(lines[:n_lines_read]).count("\n"),
                    [field or None for field in fields],
                )
            )
        n_lines_read = reader.line_num
    return records


@pytest.fixture
def edited_file(tmp_path):
    (tmp_path / "edited.txt").write_text(HAND_EDITED_CSV, newline="")
    return str(tmp_path / "edited.txt")


def test_strict_import_reports_first_record_with_extra_fields_and_writes_nothing(
    spark, edited_file, tmp_path
):
    with pytest.raises(
        MalformedRecordsError, match="Line 7 of .*edited.txt has more fields"
    ):
        import_edited(
            spark,
            edited_file,
            str(tmp_path / "usable"),
            str(tmp_path / "set_aside"),
            strict=True,
        )
    assert not (tmp_path / "usable").exists()


def test_profile_records_requires_strict_quoting(frame):
    records = ['1,"a,\n"""', '"2",', '3,2" mass', "4,a\nb", "x", '5,"open']
    profile = profile_records(
        frame(
            [("f", record) for record in records], "file_name string, csv_record string"
        ),
        ["n", "t"],
    )
    assert sorted(
        profile.columns.select(
            "column_name", "inferred_type", "n_rows", "n_null"
        ).collect()
    ) == [
        ("n", "integer", 2, 0),
        ("t", "string", 2, 1),
    ]
    assert [row.csv_record for row in profile.ignored.collect()] == records[2:]
