"""Table-level queries for each text preprocessing step."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.functions import tokens
from notetriage.functions.text import join_matching_sentences, normalize, sentences
from notetriage.operators import lexicon
from notetriage.operators.boundaries import fit_boundary_model
from notetriage.operators.cleaning import TRAINING_CLEANER
from notetriage.operators.phrases import PhraseExpander
from notetriage.operators.senses import SenseExpander
from notetriage.queries import shared_sql as sql
from notetriage.session import repartition_to_cores
from notetriage.settings import (
    COMPOUND_ABBREVIATIONS,
    SERVING_KEYWORDS,
    TRAINING_KEYWORDS,
)
from notetriage.sources.schemas import (
    ABBREVIATIONS_SCHEMA,
    CLINICAL_NOTES_SCHEMA,
    LABELED_NOTES_SCHEMA,
    SPELLING_LEXICON_SCHEMA,
)
from notetriage.sources.warehouse import Warehouse

_VERSION_KEY = ("doc_id", "revision_date")


def note_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each note into one row per sentence, with its position."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    exploded_sentences = F.posexplode(sentences(F.col("text"))).alias(
        "position", "sentence"
    )
    return texts.select(*_VERSION_KEY, exploded_sentences)


def key_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each note's matching sentences, separately for the serving and training keywords."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    segmented_df = texts.withColumn("pieces", sentences(F.col("text")))
    return segmented_df.select(
        *_VERSION_KEY,
        join_matching_sentences(F.col("pieces"), SERVING_KEYWORDS).alias("serve_text"),
        join_matching_sentences(F.col("pieces"), TRAINING_KEYWORDS).alias("train_text"),
    )


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-vocabulary word in the notes with its count and best correction."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    lexicon_df = spark.read.schema(SPELLING_LEXICON_SCHEMA).parquet(
        f"{data_dir}/spelling_lexicon.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    word_counts = lexicon.word_counts(texts)
    return lexicon.with_corrections(
        lexicon.filter_unknown_words(word_counts, lexicon_df), lexicon_df
    )


def spell_checked_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled words in each note using the clinical lexicon."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    spell_checker = Warehouse(spark, data_dir).speller()
    return spell_checker.rewrite(texts, count_as="n_corrected")


def expand_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the medical abbreviations in each note."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    expander = Warehouse(spark, data_dir).expander()
    return expander.rewrite(texts, count_as="n_expanded")


def expand_compound_abbreviations(
    spark: SparkSession,
    data_dir: str,
    overrides: Mapping[str, str] = COMPOUND_ABBREVIATIONS,
) -> DataFrame:
    """Expand abbreviations, including punctuated and multi-word ones, preferring the longest match."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    abbreviations = spark.read.schema(ABBREVIATIONS_SCHEMA).parquet(
        f"{data_dir}/abbreviations.parquet"
    )
    return PhraseExpander(abbreviations, overrides).expand(
        repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each note, strip special characters and mask numbers."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    return texts.withColumn("text", normalize(F.col("text")))


def clean_for_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and normalize the keyword sentences of each labeled note."""
    examples = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    return TRAINING_CLEANER.clean(repartition_to_cores(examples)).select(
        "example_id", "label", "parsed_text"
    )


def clean_for_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean notes for scoring: extract keyword sentences, correct spelling, expand abbreviations, then normalize."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    cleaned_df = Warehouse(spark, data_dir).serving_cleaner().clean_and_flag(texts)
    return cleaned_df.select(*_VERSION_KEY, "parsed_text", "parse_ok")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned labeled notes."""
    exploded_tokens = F.posexplode(tokens.word_tokens(F.col("parsed_text")))
    return clean_for_training(spark, data_dir).select(
        "example_id", exploded_tokens.alias("position", "token")
    )


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the cleaned labeled notes and remove stop words, keeping negations."""
    stop_words = Warehouse(spark, data_dir).text_settings.stop_words
    exploded_tokens = F.posexplode(
        tokens.remove_stop_words(tokens.word_tokens(F.col("parsed_text")), stop_words)
    )
    return clean_for_training(spark, data_dir).select(
        "example_id", exploded_tokens.alias("position", "token")
    )


def learned_sentence_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each note into sentences using a boundary model fitted on the same notes."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    segmented_df = fit_boundary_model(texts).with_sentences(texts, "sentences")
    sentences_df = segmented_df.select(
        *_VERSION_KEY, F.posexplode_outer("sentences").alias("position", "sentence")
    )
    return sentences_df.filter(F.col("position").isNotNull())


def abbreviation_senses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the abbreviations in each note, using context to resolve ambiguous ones."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    abbreviations = spark.read.schema(ABBREVIATIONS_SCHEMA).parquet(
        f"{data_dir}/abbreviations.parquet"
    )
    texts = repartition_to_cores(notes).select(*_VERSION_KEY, "text")
    expander = SenseExpander.learn(texts, abbreviations)
    return expander.rewrite(texts, count_as="n_expanded")


# Reference implementations in DuckDB SQL, used by the tests to verify the queries above.

_NOTES = "SELECT doc_id, revision_date, text FROM clinical_notes"

SENTENCES_SQL = f"""
SELECT doc_id, revision_date, (generate_subscripts(pieces, 1) - 1)::INT AS position,
       unnest(pieces) AS sentence
FROM (SELECT *, {sql.SENTENCES} AS pieces FROM clinical_notes)"""

KEY_SENTENCES_SQL = f"""
SELECT doc_id, revision_date, {sql.key_text(sql.SERVING_WORDS)} AS serve_text,
       {sql.key_text(sql.TRAINING_WORDS)} AS train_text
FROM clinical_notes"""

UNKNOWN_WORDS_SQL = rf"""
WITH counted AS MATERIALIZED (
    SELECT lower(written) AS word, count(*) AS n_occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '\p{{L}}+')) AS written FROM clinical_notes)
    GROUP BY ALL)
SELECT word, n_occurrences, replacement AS correction
FROM counted LEFT JOIN ({sql.select_corrections("counted")}) USING (word)
WHERE length(word) >= 4 AND word NOT IN (SELECT word FROM spelling_lexicon)"""

SPELL_CHECKED_NOTES_SQL = f"""
SELECT doc_id, revision_date, text, n_replaced AS n_corrected FROM ({sql.correct_spelling(_NOTES)})"""

EXPANDED_NOTES_SQL = f"""
SELECT doc_id, revision_date, text, n_replaced AS n_expanded FROM ({sql.expand_words(_NOTES)})"""

NORMALIZED_NOTES_SQL = f"""
SELECT doc_id, revision_date, {sql.normalized("text")} AS text FROM clinical_notes"""

TRAINING_TEXT_SQL = sql.CLEANED_EXAMPLES

SERVING_TEXT_SQL = f"""
SELECT doc_id, revision_date, parsed_text, text IS NOT NULL AS parse_ok
FROM ({sql.cleaned_for_serving(_NOTES)})"""

_TOKEN_ROWS = """
SELECT example_id, (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS token"""

WORD_TOKENS_SQL = f"""{_TOKEN_ROWS}
FROM (SELECT example_id, {sql.TOKENS} AS tokens FROM ({sql.CLEANED_EXAMPLES}))"""

CONTENT_TOKENS_SQL = (
    f"{_TOKEN_ROWS} FROM ({sql.with_content_tokens(sql.CLEANED_EXAMPLES)})"
)
