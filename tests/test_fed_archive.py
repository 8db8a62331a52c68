"""Tests for daily incremental loads into the archive, including late-arriving notes. The notes are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from notetriage.errors import ConfigurationError, MissingInputError
from notetriage.plans import stages
from notetriage.sources.archive import PartitionedArchive, partition_by_day
from notetriage.sources.batches import BatchStore
from notetriage.sources.schemas import CLINICAL_NOTES_SCHEMA
from tests import made_up


def note(doc_id, created, loaded, revised=None, text="Had radiation."):
    days = (created, revised or created, loaded)
    created_at, revised_at, loaded_at = (
        day and datetime(2024, 1, day, 23, 59, 59, 999_999) for day in days
    )
    return doc_id, 1, created_at, revised_at, text, "consult", None, loaded_at


@pytest.fixture
def notes(frame):
    return lambda rows: frame(rows, CLINICAL_NOTES_SCHEMA)


@pytest.mark.parametrize(
    "earlier", [[], [note(1, 5, 5), note(2, 20, 20)]], ids=["empty", "filled"]
)
def test_add_completes_partial_load_and_is_idempotent(spark, notes, tmp_path, earlier):
    archive_dir = tmp_path / "archive"
    partition_by_day(notes(earlier), str(archive_dir))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in archive_dir.rglob("*.parquet")
    }
    load = [
        *[note(3, 30, 30)] * 3,
        note(None, None, 30, text=None),
        note(2, 20, 30),
        note(4, 31, 30, text=""),
    ]
    for rows in (load[2:4], load, load, []):
        PartitionedArchive(spark, str(archive_dir)).add(notes(rows))

    assert Counter(
        spark.read.parquet(str(archive_dir)).drop("created_day").collect()
    ) == Counter(earlier + load)
    assert {
        file: file.stat().st_mtime_ns for file in original_mtimes
    } == original_mtimes
    assert (
        PartitionedArchive(spark, str(archive_dir))
        .created_on(date(2024, 1, 30))
        .collect()
        == load[:3]
    )


def test_late_arriving_note_is_classified_without_reading_other_partitions(
    spark, notes, classifier, tmp_path
):
    archived = [note(1, 2, 2), note(2, 20, 20), note(3, 30, 29)]
    late = [
        note(4, 20, 30),
        note(5, 20, 30, revised=13),
        note(6, 20, 30, text="Nothing."),
        note(7, 20, 30),
    ]
    others = [note(8, 30, 30), note(9, 30, 31), note(10, 31, 30), note(11, None, 30)]
    made_up.write_part(tmp_path, "clinical_notes", 0, archived + late + others)
    made_up.write_part(tmp_path, "known_documents", 0, [(7, None)])
    partition_by_day(notes(archived), str(tmp_path / "archive"))
    (first_file,) = (tmp_path / "archive/created_day=2024-01-02").glob("*.parquet")
    first_file.write_bytes(b"no longer Parquet")

    run_date = date(2024, 1, 31)
    store = BatchStore(spark, str(tmp_path / "batches"))
    paths = (
        str(tmp_path / name)
        for name in ("archive", "known_documents.parquet", "staging")
    )
    feed = str(tmp_path / "clinical_notes.parquet")
    stages.DailyRun(run_date, *paths, store, classifier, attempts=1, feed=feed).run()
    assert sorted(
        row.doc_id for row in store.read("classified", run_date).collect()
    ) == [3, 4, 8]


def test_rejects_invalid_archive_or_feed(spark, notes, tables, tmp_path):
    archive = str(tmp_path / "archive")
    feed = str(tmp_path / "clinical_notes.parquet")
    made_up.write_part(tmp_path, "clinical_notes", 0, [])
    partition_by_day(notes([]), archive)
    with pytest.raises(MissingInputError):
        PartitionedArchive(spark, tables.path("clinical_notes"))
    with pytest.raises(ConfigurationError, match="text"):
        PartitionedArchive(spark, archive).add(notes([]).drop("text"))
    with pytest.raises(ConfigurationError, match="would change"):
        stages.extract(spark, archive, feed, date(2024, 1, 31), feed=feed)
