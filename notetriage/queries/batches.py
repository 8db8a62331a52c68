"""CSV batches: validate files delivered by upstream systems and store notes partitioned by day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetriage.functions.records import FILE_NAMES, file_date
from notetriage.operators import selection
from notetriage.plans.untrusted import find_anomalous_values
from notetriage.queries.shared_sql import IS_KEYWORD_NOTE
from notetriage.session import repartition_to_cores
from notetriage.settings import RUN_DATE
from notetriage.sources.batches import BatchStore
from notetriage.sources.deliveries import parse_records
from notetriage.sources.schemas import (
    BATCH_RECORDS_SCHEMA,
    CLINICAL_NOTES_SCHEMA,
    NOTE_COLUMNS,
    STAGED_NOTE_SCHEMA,
)
from notetriage.sources.scratch import create_scratch_folder


def read_batch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every delivered CSV record and flag whether it is well-formed."""
    records = spark.read.schema(BATCH_RECORDS_SCHEMA).parquet(
        f"{data_dir}/batch_records.parquet"
    )
    return parse_records(repartition_to_cores(records))


def validate_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered files with their stage, batch date and record counts, flagging the latest per stage."""
    well_formed = F.col("well_formed")
    counts = (
        read_batch_records(spark, data_dir)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(~well_formed).alias("n_malformed"),
            F.count_if(well_formed & F.col("text").isNull()).alias("n_null_text"),
        )
    )
    date_by_stage = {
        stage: file_date(F.col("file_name"), stage) for stage in FILE_NAMES
    }
    stage_cases = (
        F.when(batch_date.isNotNull(), stage)
        for stage, batch_date in date_by_stage.items()
    )
    files = counts.select(
        "file_name",
        F.coalesce(*stage_cases, F.lit("stray")).alias("stage"),
        F.coalesce(*date_by_stage.values()).alias("batch_date"),
        *counts.columns[1:],
    )
    # A stage has at most one file per day. Unrecognized ("stray") files are unbounded,
    # so each gets its own window partition to avoid skew.
    stage_window = Window.partitionBy(
        "stage", F.when(F.col("stage") == "stray", F.col("file_name"))
    )
    is_newest = F.col("batch_date") == F.max("batch_date").over(stage_window)
    return files.withColumn("is_newest", F.coalesce(is_newest, F.lit(False)))


def odd_csv_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered values that do not match the majority type of their column within their file."""
    records = spark.read.schema(BATCH_RECORDS_SCHEMA).parquet(
        f"{data_dir}/batch_records.parquet"
    )
    return find_anomalous_values(repartition_to_cores(records), NOTE_COLUMNS)


def dated_batch_rerun(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate reruns: write all notes by day, overwrite one day with its keyword notes and empty the previous day."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    staged = selection.select_note_columns(notes)
    store = BatchStore(spark, create_scratch_folder(spark, "output").path)
    store.write_days("new", selection.with_batch_date(staged))
    store.write(
        "new",
        run_date,
        selection.filter_by_keywords(
            selection.filter_created_yesterday(staged, run_date)
        ),
    )
    store.write(
        "new",
        run_date - timedelta(days=1),
        spark.createDataFrame([], STAGED_NOTE_SCHEMA).limit(0),
    )
    return store.read_all("new")


# Equivalent DuckDB SQL, used by the tests as the reference for the queries above.

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

PARSED_RECORDS_SQL = f"""
WITH split AS (
    SELECT record_id, file_name,
           regexp_full_match(csv_record, '{",".join([_CSV_FIELD_PATTERN] * 5)}') AS has_five_fields,
           regexp_extract(csv_record, '^{",".join([_CSV_FIELD_PATTERN] * 5)}$', ['a', 'b', 'c', 'd', 'e']) AS raw
    FROM batch_records),
unquoted AS (
    SELECT *, list_transform(
        [raw.a, raw.b, raw.c, raw.d, raw.e],
        lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')) AS field
    FROM split),
typed AS (
    SELECT *, field[5] AS text,
           try_cast(regexp_extract(field[1], '^-?[0-9]+$') AS BIGINT) AS pt_id,
           try_cast(regexp_extract(field[2], '^-?[0-9]+$') AS BIGINT) AS doc_id,
           try_cast(regexp_extract(field[3], '^{_TIMESTAMP_PATTERN}$') AS TIMESTAMP) AS doc_date,
           try_cast(regexp_extract(field[4], '^{_TIMESTAMP_PATTERN}$') AS TIMESTAMP) AS revision_date
    FROM unquoted),
judged AS (
    SELECT *, has_five_fields
          AND (field[1] IS NULL) = (pt_id IS NULL) AND (field[2] IS NULL) = (doc_id IS NULL)
          AND (field[3] IS NULL) = (doc_date IS NULL)
          AND (field[4] IS NULL) = (revision_date IS NULL) AS well_formed
    FROM typed)
SELECT record_id, file_name, well_formed,
       if(well_formed, pt_id, NULL) AS pt_id, if(well_formed, doc_id, NULL) AS doc_id,
       if(well_formed, doc_date, NULL) AS doc_date,
       if(well_formed, revision_date, NULL) AS revision_date, if(well_formed, text, NULL) AS text
FROM judged"""

DATED_RECORDS_SQL = rf"""
SELECT *, CASE WHEN batch_date IS NULL THEN 'stray'
               WHEN contains(file_name, 'PROCESSED') THEN 'processed' ELSE 'new' END AS stage
FROM (SELECT *, try_strptime(regexp_extract(
          file_name, '^new_docs_([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})(_PROCESSED)?\.csv$', 1),
          '%Y_%m_%d')::DATE AS batch_date
      FROM ({PARSED_RECORDS_SQL}))"""

FILE_SUMMARY_SQL = f"""
SELECT file_name, stage, batch_date, count(*) AS n_records,
       count(*) FILTER (NOT well_formed) AS n_malformed,
       count(*) FILTER (well_formed AND text IS NULL) AS n_null_text,
       coalesce(batch_date = max(batch_date) OVER (PARTITION BY stage), false) AS is_newest
FROM ({DATED_RECORDS_SQL}) GROUP BY file_name, stage, batch_date"""

ANOMALOUS_VALUES_SQL = rf"""
WITH cells AS (
    SELECT file_name, record_id, unnest(['pt_id', 'doc_id', 'doc_date', 'revision_date', 'text']) AS column_name,
           unnest([raw.a, raw.b, raw.c, raw.d, raw.e]) AS written
    FROM (SELECT *, regexp_extract(csv_record, '^{",".join([_CSV_FIELD_PATTERN] * 5)}$', ['a', 'b', 'c', 'd', 'e']) AS raw
          FROM batch_records)),
typed AS (
    SELECT *, if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) AS value,
           regexp_full_match(value, '-?\d+') AND try_cast(value AS BIGINT) IS NOT NULL AS is_integer,
           regexp_full_match(value, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AS is_double,
           regexp_full_match(value, '\d\d\d\d-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL AS is_date,
           regexp_full_match(value, '{_TIMESTAMP_PATTERN}') AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_time
    FROM cells WHERE written NOT IN ('', '""')),
tried AS (
    SELECT file_name, record_id, column_name, value, unnest(range(4)) AS width,
           unnest(['integer', 'double', 'date', 'timestamp']) AS usual_type,
           unnest([is_integer, is_double, is_date, is_date OR is_time]) AS fits
    FROM typed),
usual AS (
    SELECT file_name, column_name, min(width) AS width
    FROM (SELECT file_name, column_name, width FROM tried GROUP BY ALL HAVING avg(fits::INT) > 0.5) GROUP BY ALL)
SELECT file_name, record_id, column_name, usual_type, value
FROM tried JOIN usual USING (file_name, column_name, width) WHERE NOT fits"""

BATCHES_AFTER_RERUN_SQL = f"""
SELECT doc_date::DATE + 1 AS batch_date, pt_id, doc_id, doc_date, revision_date, text
FROM clinical_notes
WHERE batch_date <> DATE '2024-01-30' AND (batch_date <> DATE '2024-01-31' OR {IS_KEYWORD_NOTE})"""
