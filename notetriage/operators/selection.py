"""Filters that select notes for classification by keyword, date and registry membership."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notetriage.functions import dates
from notetriage.functions.text import has_keyword
from notetriage.operators.dictionaries import collect_if_small
from notetriage.operators.terminology import Terminology
from notetriage.settings import EXTRACT_KEYWORDS, Keywords
from notetriage.sources.schemas import STAGED_NOTE_SCHEMA

# Up to this many keys are pushed down as an IN list; more are pushed down as a range predicate.
_MAX_IN_LIST_KEYS = 200


def select_note_columns(
    source_df: DataFrame, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the five note columns. ``column_mapping`` maps note columns to their source names."""
    column_mapping = column_mapping or {}
    columns = (
        F.col(column_mapping.get(field.name, field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in STAGED_NOTE_SCHEMA
    )
    return source_df.select(*columns)


def filter_by_keywords(
    notes: DataFrame, keywords: Keywords | Terminology = EXTRACT_KEYWORDS
) -> DataFrame:
    """The notes that mention radiation therapy."""
    if isinstance(keywords, Terminology):
        return keywords.mentioned_in(notes)
    return notes.filter(has_keyword(F.col("text"), keywords))


def filter_created_yesterday(notes: DataFrame, run_date: date) -> DataFrame:
    return filter_created_for_runs(notes, run_date, run_date)


def filter_created_for_runs(
    notes: DataFrame, first_run_date: date, last_run_date: date
) -> DataFrame:
    """Return the notes for an inclusive range of run dates, using a range predicate to enable file skipping."""
    start = dates.start_of_day(F.date_sub(dates.day(first_run_date), 1))
    end = dates.start_of_day(dates.day(last_run_date))
    return notes.filter((F.col("doc_date") >= start) & (F.col("doc_date") < end))


def filter_created_before_yesterday(notes: DataFrame, run_date: date) -> DataFrame:
    """Return the notes that belong to earlier runs."""
    return notes.filter(
        F.col("doc_date") < dates.start_of_day(F.date_sub(dates.day(run_date), 1))
    )


def filter_loaded_yesterday(notes: DataFrame, run_date: date) -> DataFrame:
    """Return the rows loaded the day before the run, using a range predicate to enable file skipping."""
    start, end = (
        dates.start_of_day(F.date_sub(dates.day(run_date), days)) for days in (1, 0)
    )
    return notes.filter((F.col("loaded_at") >= start) & (F.col("loaded_at") < end))


def filter_recently_revised(notes: DataFrame, run_date: date | Column) -> DataFrame:
    """Return the notes revised within a week of the run. Notes with a null revision date are dropped."""
    return notes.filter(
        dates.is_recently_revised(F.col("revision_date"), dates.day(run_date))
    )


def with_batch_date(notes: DataFrame) -> DataFrame:
    """Add ``batch_date``, the run date each note belongs to. Notes with a null ``doc_date`` are dropped."""
    dated_notes = notes.filter(F.col("doc_date").isNotNull())
    return dated_notes.select(
        dates.get_run_date(F.col("doc_date")).alias("batch_date"), "*"
    )


def get_registered_doc_ids(notes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values in both the notes and the registry, treating nulls as equal.

    The registry's IDs are aggregated and shuffled only once.
    """
    tagged_dfs = (
        df.select("doc_id", F.lit(i).alias("side"))
        for i, df in enumerate([notes, registry])
    )
    ids_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("doc_id")
        .agg(F.min("side").alias("low"), F.max("side").alias("high"))
    )
    return ids_df.filter(F.col("low") < F.col("high")).select("doc_id")


def filter_unregistered(notes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the notes whose ``doc_id`` is not in the registry, using a null-safe anti join.

    The notes are joined only to the matching IDs, so Spark picks the join strategy from that smaller
    size and can split a skewed ``doc_id``. The notes are scanned twice.
    """
    registered_ids_df = get_registered_doc_ids(notes, registry).toDF("_known_id")
    return notes.join(
        registered_ids_df, F.col("doc_id").eqNullSafe(F.col("_known_id")), "left_anti"
    )


def prefilter_by_load_keys(
    history_df: DataFrame, load_df: DataFrame, key: str
) -> DataFrame:
    """Prune the history to the load's ``key`` values with a pushdown filter. Some unmatched rows may remain."""
    keys = collect_if_small(load_df.select(key).distinct(), _MAX_IN_LIST_KEYS)
    key_col = F.col(key)
    if keys is not None:
        in_key_list = key_col.isin(keys[key].drop_null().to_pylist())
        return history_df.filter(
            in_key_list | key_col.isNull() if keys[key].null_count else in_key_list
        )
    min_key, max_key, has_null = load_df.agg(
        F.min(key), F.max(key), F.bool_or(key_col.isNull())
    ).first()
    return history_df.filter(
        key_col.between(min_key, max_key) | (key_col.isNull() & F.lit(has_null))
    )


def filter_due_for_review(dated_notes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the unregistered notes that contain a keyword and were recently revised as of their ``batch_date``."""
    recent_notes = filter_recently_revised(dated_notes, F.col("batch_date"))
    return filter_unregistered(filter_by_keywords(recent_notes), registry)
