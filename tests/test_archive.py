"""Tests for partition pruning when extracting one day from a partitioned source. The corrupt files are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.plans import stages
from notetriage.queries import daily
from notetriage.settings import RUN_DATE
from notetriage.sources.archive import partition_by_day, prune_partitions
from tests.comparison import assert_tables_equal, run_sql

# Partition columns and their date formats, keyed by the partition directory that holds the run date's notes.
PARTITION_LAYOUTS = {
    "created_day=2024-01-30": {},
    "dt=20240130": {"dt": "yyyyMMdd"},
    "year=2024/month=01/day=30": {"year": "yyyy", "month": "MM", "day": "dd"},
}


@pytest.mark.parametrize("needed", PARTITION_LAYOUTS)
def test_extract_does_not_read_other_partitions(
    spark, scans, awkward_dir, tmp_path, needed
):
    notes_df = scans["clinical_notes"]
    archive = tmp_path / "archive"
    date_formats = PARTITION_LAYOUTS[needed]
    if date_formats:
        dated_df = notes_df.withColumns(
            {
                name: F.date_format(F.to_date("doc_date"), fmt)
                for name, fmt in date_formats.items()
            }
        )
        dated_df.write.partitionBy(*date_formats).parquet(str(archive))
    else:
        partition_by_day(notes_df, str(archive))
    # Leave the first file intact because Spark infers the schema from it.
    _, *other_files = sorted(archive.rglob("*.parquet"), key=str)
    corrupt_files = [file for file in other_files if needed not in str(file)]
    for file in corrupt_files:
        file.write_bytes(b"no longer Parquet")

    assert len(corrupt_files) > 3
    stages.extract(
        spark,
        str(archive),
        str(tmp_path / "staging"),
        RUN_DATE,
        partitioned_by=list(date_formats),
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "staging")),
        run_sql(daily.STAGED_NOTES_SQL, awkward_dir),
    )


def test_pruning_keeps_overlapping_and_unparseable_partitions(frame):
    retained = [
        "2023",
        "2024",
        "2023-12",
        "202401",
        "2023_12_31",
        "20240101",
        "2024-01-02T23",
        "31-12-2023",
        "misc",
    ]
    pruned = ["2022", "2023-11", "202402", "2023-12-30", "2024010300", None]
    periods_df = frame([(period,) for period in retained + pruned], "period string")
    result_df = prune_partitions(
        periods_df, date(2024, 1, 1), date(2024, 1, 3), ["period"]
    )
    assert [row.period for row in result_df.collect()] == retained
    assert (
        prune_partitions(periods_df, date.min, date.max, ["period"]).count()
        == len(retained + pruned) - 1
    )


def test_pruning_unpartitioned_source(scans):
    notes_df = scans["clinical_notes"]
    assert prune_partitions(notes_df, RUN_DATE, RUN_DATE) is notes_df
    with pytest.raises(ConfigurationError):
        prune_partitions(notes_df, RUN_DATE, RUN_DATE, ["day"])
