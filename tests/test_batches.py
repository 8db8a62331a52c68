"""Tests for dated CSV batches and drop-folder deliveries. The malformed files are synthetic."""

import csv
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from notetriage.errors import EmptyBatchError, MalformedRecordsError, MissingInputError
from notetriage.plans import stages
from notetriage.sources.batches import BatchStore
from notetriage.sources.deliveries import DropFolder
from notetriage.sources.schemas import STAGED_NOTE_SCHEMA

HEADER = "pt_id,doc_id,doc_date,revision_date,text"
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def store(spark, tmp_path):
    return BatchStore(spark, str(tmp_path / "store"))


@pytest.fixture
def notes(frame):
    return lambda *texts: frame(
        [(None, n, None, None, text) for n, text in enumerate(texts)],
        STAGED_NOTE_SCHEMA,
    )


def deliver(folder: Path, name: str, *records: str, line_end: str = "\n") -> None:
    (folder / name).write_bytes(
        "".join(line + line_end for line in (HEADER, *records)).encode()
    )


def test_batch_round_trips_arbitrary_text(store, frame):
    rng = random.Random(1)
    fragments = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "\\N",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é🙂",
        "a",
        "NULL",
    ]
    texts = [
        None,
        HEADER,
        *("".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(5_000)),
    ]
    timestamps = [None, datetime(2024, 3, 10, 2, 30, 0, 1), datetime.min, datetime.max]
    rows = [
        (rng.choice([None, -(2**63)]), None, *rng.choices(timestamps, k=2), text)
        for text in texts
    ]
    rows.append((None,) * 5)
    assert store.write("new", MONDAY, frame(rows, STAGED_NOTE_SCHEMA)) == len(rows)
    stored = Counter(
        tuple(row.values()) for row in store.read("new", MONDAY).toArrow().to_pylist()
    )
    assert list(Counter(rows) - stored) == []
    assert stored.total() == len(rows)


def test_empty_rerun_overwrites_latest_batch(store, notes):
    store.write("new", MONDAY, notes("kept"))
    store.write("new", TUESDAY, notes("replaced"))
    store.write("new", TUESDAY, notes())
    assert store.newest("new") == TUESDAY
    assert [(row.batch_date, row.text) for row in store.read_all("new").collect()] == [
        (MONDAY, "kept")
    ]
    assert [
        part.read_text() for part in Path(store.path("new", TUESDAY)).glob("*.csv")
    ] == [HEADER + "\n"]


def test_incomplete_batch_is_not_read(store, notes):
    store.write("new", MONDAY, notes("whole"))
    incomplete_dir = Path(store.path("new", TUESDAY))
    incomplete_dir.mkdir()
    deliver(incomplete_dir, "part-0.csv", '1,2,,,"cut o')
    assert store.newest("new") == MONDAY
    assert [row.text for row in store.read_all("new").collect()] == ["whole"]
    with pytest.raises(MissingInputError):
        store.read("new", TUESDAY)


def test_write_days_overwrites_only_covered_days(store, notes):
    for day in (MONDAY, TUESDAY, WEDNESDAY):
        store.write("new", day, notes("old"))
    new_df = notes("fresh").withColumn("batch_date", F.lit("2024-01-03").cast("date"))
    assert store.write_days("new", new_df, covers=lambda day: day >= TUESDAY) == [
        WEDNESDAY
    ]
    stored = store.read_all("new").select("batch_date", "text").collect()
    assert sorted(stored) == [(MONDAY, "old"), (WEDNESDAY, "fresh")]
    assert store.days("new") == [MONDAY, TUESDAY, WEDNESDAY]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_clean_batch_processes_latest_delivered_file(
    spark, tmp_path, store, classifier, caplog, line_end
):
    for name in (
        "new_docs_2023_12_31.csv",
        "new_docs_2024_02_30.csv",
        "copy of new_docs_2024_03_01.csv",
    ):
        deliver(tmp_path, name, "9,9,,,radiation elsewhere")
    valid = [
        '1,1,2024-01-01 08:00:00.5,,"Knee sore. Had ""RT"",\r\ntwice."',
        "2,2,,,",
        "3,3,,,Knee sore.",
    ]
    malformed = [
        "x,4,,,bad id",
        "5,5,01/02/2024,,bad time",
        "6,6,,",
        "7,7,,,one,too many",
    ]
    deliver(tmp_path, "new_docs_2024_01_02.csv", *malformed, *valid, line_end=line_end)
    drop_folder = DropFolder(spark, str(tmp_path))

    assert stages.clean_batch(
        drop_folder, store, classifier.cleaner
    ) == stages.BatchReport(TUESDAY, 3, 4)
    assert "Malformed records left out" in caplog.text
    assert sorted(
        store.read("processed", TUESDAY).select("doc_id", "text", "parse_ok").collect()
    ) == [
        (1, "had radiation therapy\r\ntwice", True),
        (2, None, False),
        (3, "", True),
    ]
    with pytest.raises(MalformedRecordsError):
        stages.clean_batch(drop_folder, store, classifier.cleaner, strict=True)


def test_unclosed_quote_invalidates_only_its_own_record(spark, tmp_path):
    multiline_text = "a table:\n5,5,,,inside\n\nends"
    lines = [
        '1,1,,,"never closed',
        "2,2,,,plain",
        '3,3,,,"quoted"',
        f'4,4,,,"{multiline_text}"',
        '6,6,,,"cut',
    ]
    deliver(tmp_path, "new_docs_2024_01_01.csv", *lines)
    records = DropFolder(spark, str(tmp_path)).records("new", MONDAY).collect()
    assert sorted(row.text for row in records if row.well_formed) == [
        multiline_text,
        "plain",
        "quoted",
    ]
    assert sum(not row.well_formed for row in records) == 2


def test_reads_delivered_file_across_multiple_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(6)
    fragments = ['"', ",", "\n", "\r\n", "é", "7,7,,,x"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 8))) for _ in range(1_500)]
    rows = [(1, n, "", "", text) for n, text in enumerate(texts)]
    with open(
        tmp_path / "new_docs_2024_01_01.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        csv.writer(file).writerows([HEADER.split(","), *rows])
    records_df = (
        DropFolder(spark, str(tmp_path)).records("new", MONDAY).orderBy("doc_id")
    )
    assert [row.text for row in records_df.collect()] == texts


def test_missing_and_empty_batches(spark, tmp_path, store, classifier, caplog):
    drop_folder = DropFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        stages.clean_batch(drop_folder, store, classifier.cleaner)
    with pytest.raises(MissingInputError):
        stages.classify_batch(drop_folder, store, classifier.scorer)

    deliver(tmp_path, "new_docs_2024_01_01.csv")
    assert stages.clean_batch(drop_folder, store, classifier.cleaner).n_rows == 0
    assert "Notes cleaned for 2024-01-01: 0" in caplog.text
    with pytest.raises(EmptyBatchError):
        stages.classify_batch(store, store, classifier.scorer)
    assert store.days("classified") == []
