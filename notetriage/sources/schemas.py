"""Schemas of the warehouse tables and of the batches passed between pipeline stages."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLINICAL_NOTES_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("pt_id", LongType()),
        StructField("doc_date", TimestampNTZType()),
        StructField("revision_date", TimestampNTZType()),
        StructField("text", StringType()),
        StructField("note_type", StringType()),
        StructField("department", StringType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

KNOWN_DOCUMENTS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("recorded_at", TimestampNTZType()),
    ]
)

LABELED_NOTES_SCHEMA = StructType(
    [
        StructField("example_id", LongType()),
        StructField("pt_id", LongType()),
        StructField("text", StringType()),
        StructField("label", IntegerType()),
    ]
)

REVIEW_DECISIONS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("doc_id", LongType()),
        StructField("reviewer_id", LongType()),
        StructField("reviewed_at", TimestampNTZType()),
        StructField("label", IntegerType()),
    ]
)

BATCH_RECORDS_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("csv_record", StringType()),
    ]
)

SAVED_MODELS_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("intercept", DoubleType()),
        StructField("saved_at", TimestampNTZType()),
    ]
)

MODEL_TERMS_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("term", StringType()),
        StructField("idf", DoubleType()),
        StructField("coefficient", DoubleType()),
    ]
)

SPELLING_LEXICON_SCHEMA = StructType(
    [
        StructField("word", StringType()),
        StructField("frequency", LongType()),
    ]
)

ABBREVIATIONS_SCHEMA = StructType(
    [
        StructField("abbreviation", StringType()),
        StructField("expansion", StringType()),
    ]
)

STOP_WORDS_SCHEMA = StructType(
    [
        StructField("word", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "clinical_notes": CLINICAL_NOTES_SCHEMA,
    "known_documents": KNOWN_DOCUMENTS_SCHEMA,
    "labeled_notes": LABELED_NOTES_SCHEMA,
    "review_decisions": REVIEW_DECISIONS_SCHEMA,
    "batch_records": BATCH_RECORDS_SCHEMA,
    "saved_models": SAVED_MODELS_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "spelling_lexicon": SPELLING_LEXICON_SCHEMA,
    "abbreviations": ABBREVIATIONS_SCHEMA,
    "stop_words": STOP_WORDS_SCHEMA,
}

STAGED_NOTE_SCHEMA = StructType(
    [
        StructField("pt_id", LongType()),
        StructField("doc_id", LongType()),
        StructField("doc_date", TimestampNTZType()),
        StructField("revision_date", TimestampNTZType()),
        StructField("text", StringType()),
    ]
)
NOTE_COLUMNS = tuple(STAGED_NOTE_SCHEMA.fieldNames())

# Schemas of the daily run's dated batches, in write order.
BATCH_SCHEMAS = {
    "new": STAGED_NOTE_SCHEMA,
    "processed": StructType(
        [*STAGED_NOTE_SCHEMA, StructField("parse_ok", BooleanType())]
    ),
    "classified": StructType(
        [*STAGED_NOTE_SCHEMA, StructField("predicted_label", IntegerType())]
    ),
}
