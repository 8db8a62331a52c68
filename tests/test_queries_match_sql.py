"""Test that each query with an exact expected result matches its DuckDB reference SQL."""

import pytest

from notetriage.errors import EmptyBatchError, MissingInputError
from notetriage.queries import (
    batches,
    daily,
    evaluation,
    features,
    maintenance,
    monitoring,
    scoring,
    selection,
    streams,
    text,
)
from tests import made_up
from tests.comparison import assert_tables_equal, run_sql

SQL_BY_QUERY = {
    daily.daily_extract: daily.STAGED_NOTES_SQL,
    daily.daily_filter_new: daily.NEW_BATCH_SQL,
    daily.clean_newest_batch: daily.CLEANED_LATEST_BATCH_SQL,
    daily.classify_newest_batch: daily.CLASSIFIED_LATEST_BATCH_SQL,
    daily.daily_triage_run: daily.REVIEW_BATCH_SQL,
    daily.terminology_triage_run: daily.EVIDENCE_BATCH_SQL,
    daily.daily_run_restart: daily.STAGE_STATS_SQL,
    daily.backfill_daily_runs: daily.BACKFILLED_BATCHES_SQL,
    daily.partitioned_extract: daily.STAGED_NOTES_SQL,
    daily.bucketed_registry_runs: daily.SUCCESSIVE_BATCHES_SQL,
    daily.fed_archive_runs: daily.BATCHES_WITH_LATE_NOTES_SQL,
    batches.read_batch_records: batches.PARSED_RECORDS_SQL,
    batches.validate_batch_files: batches.FILE_SUMMARY_SQL,
    batches.odd_csv_values: batches.ANOMALOUS_VALUES_SQL,
    batches.dated_batch_rerun: batches.BATCHES_AFTER_RERUN_SQL,
    maintenance.model_save_load: maintenance.MARGINS_BY_MODEL_SQL,
    maintenance.register_new_documents: maintenance.EXTENDED_REGISTRY_SQL,
    maintenance.merge_review_verdicts: maintenance.VERDICT_REGISTRY_SQL,
    maintenance.purge_reviewed_notes: maintenance.PURGED_NOTES_SQL,
    selection.keyword_candidates: selection.KEYWORD_CANDIDATES_SQL,
    selection.review_backlog: selection.DAILY_BACKLOG_SQL,
    maintenance.merge_note_revisions: maintenance.CURRENT_NOTES_SQL,
    maintenance.vocabulary_update: maintenance.MERGED_VOCABULARY_SQL,
    selection.keyword_notes: selection.KEYWORD_NOTES_SQL,
    selection.terminology_search: selection.TERMINOLOGY_HITS_SQL,
    selection.unknown_notes: selection.UNREGISTERED_NOTES_SQL,
    selection.stage_counts: selection.STAGE_COUNTS_SQL,
    selection.column_profile: selection.COLUMN_PROFILE_SQL,
    selection.keyword_hit_counts: selection.KEYWORD_HIT_COUNTS_SQL,
    selection.missed_rt_mentions: selection.MISSED_MENTIONS_SQL,
    selection.misspelled_keyword_notes: selection.MISSPELLED_MENTIONS_SQL,
    selection.late_note_audit: selection.LATE_DOCUMENTS_SQL,
    text.note_sentences: text.SENTENCES_SQL,
    text.key_sentences: text.KEY_SENTENCES_SQL,
    text.spelling_corrections: text.UNKNOWN_WORDS_SQL,
    text.spell_checked_notes: text.SPELL_CHECKED_NOTES_SQL,
    text.expand_abbreviations: text.EXPANDED_NOTES_SQL,
    text.normalize_text: text.NORMALIZED_NOTES_SQL,
    text.clean_for_training: text.TRAINING_TEXT_SQL,
    text.clean_for_serving: text.SERVING_TEXT_SQL,
    text.word_tokens: text.WORD_TOKENS_SQL,
    text.content_tokens: text.CONTENT_TOKENS_SQL,
    features.note_ngrams: features.TERM_COUNTS_SQL,
    features.vocabulary_idf: features.VOCABULARY_SQL,
    features.pruned_vocabulary: features.PRUNED_VOCABULARY_SQL,
    features.tfidf_weights: features.TFIDF_WEIGHTS_SQL,
    features.class_weights: features.CLASS_WEIGHTS_SQL,
    features.stratified_folds: features.STRATIFIED_FOLDS_SQL,
    scoring.score_notes: scoring.NOTE_SCORES_SQL,
    scoring.tfidf_saved_vocabulary: scoring.SAVED_VOCABULARY_WEIGHTS_SQL,
    scoring.feature_importance: scoring.FEATURE_IMPORTANCE_SQL,
    scoring.top_features: scoring.TOP_FEATURES_SQL,
    scoring.prediction_explanations: scoring.EXPLANATIONS_SQL,
    scoring.patient_prior_rt: scoring.PRIOR_TREATMENT_SQL,
    scoring.patient_earlier_evidence: scoring.EARLIER_EVIDENCE_SQL,
    scoring.review_queue: scoring.REVIEW_QUEUE_SQL,
    evaluation.score_labeled_notes: evaluation.EXAMPLE_SCORES_SQL,
    evaluation.model_accuracy: evaluation.ACCURACY_SQL,
    evaluation.confusion_matrix: evaluation.CONFUSION_MATRIX_SQL,
    evaluation.classification_report: evaluation.CLASSIFICATION_REPORT_SQL,
    evaluation.threshold_sweep: evaluation.THRESHOLD_SWEEP_SQL,
    evaluation.score_calibration: evaluation.CALIBRATION_SQL,
    evaluation.roc_auc: evaluation.ROC_AUC_SQL,
    evaluation.misclassified_examples: evaluation.RANKED_ERRORS_SQL,
    evaluation.reviewer_agreement: evaluation.AGREEMENT_SQL,
    evaluation.peer_agreement: evaluation.PEER_AGREEMENT_SQL,
    monitoring.train_serve_skew: monitoring.CLEANING_SKEW_SQL,
    monitoring.vocabulary_coverage: monitoring.DAILY_COVERAGE_SQL,
    monitoring.model_label_changes: monitoring.FLIPPED_LABELS_SQL,
    monitoring.revision_label_changes: monitoring.REVISION_LABEL_CHANGES_SQL,
    streams.stream_keyword_extract: streams.DATED_KEYWORD_NOTES_SQL,
    streams.stream_new_documents: streams.ANNOUNCED_DOCUMENTS_SQL,
    streams.stream_classify_notes: streams.REVIEW_TABLE_SQL,
    streams.stream_clean_batches: streams.CLEANED_BATCHES_SQL,
    streams.stream_daily_counts: streams.DAILY_COUNTS_SQL,
    streams.stream_patient_status: streams.PATIENT_STATUS_SQL,
    streams.stream_review_feedback: streams.FEEDBACK_PAIRS_SQL,
}

EMPTY_INPUT_ERRORS = {
    daily.clean_newest_batch: MissingInputError,
    daily.classify_newest_batch: MissingInputError,
    daily.daily_triage_run: EmptyBatchError,
    daily.terminology_triage_run: EmptyBatchError,
}

# One query per storage or streaming pattern. The rest are tested on empty tables only in the `thorough` suite.
ALWAYS_ON_EMPTY_TABLES = (
    daily.daily_triage_run,
    daily.partitioned_extract,
    daily.bucketed_registry_runs,
    daily.fed_archive_runs,
    maintenance.merge_note_revisions,
    selection.terminology_search,
    features.vocabulary_idf,
    streams.stream_clean_batches,
)

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    fact_tables = [
        "clinical_notes",
        "known_documents",
        "labeled_notes",
        "review_decisions",
        "batch_records",
    ]
    made_up.write_warehouse(data_dir, **{table: [] for table in fact_tables})
    return str(data_dir)


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, awkward_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], awkward_dir)
    assert expected.num_rows > 0
    assert_tables_equal(query(spark, awkward_dir), expected)


@pytest.mark.thorough
@parametrize_queries
def test_matches_sql_on_sample_tables(spark, medium_dir, query):
    assert_tables_equal(
        query(spark, medium_dir), run_sql(SQL_BY_QUERY[query], medium_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        pytest.param(
            query, marks=[pytest.mark.thorough] * (query not in ALWAYS_ON_EMPTY_TABLES)
        )
        for query in SQL_BY_QUERY
    ],
    ids=lambda query: query.__name__,
)
def test_matches_sql_or_raises_on_empty_tables(spark, empty_dir, query):
    if query in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[query]):
            query(spark, empty_dir)
    else:
        assert_tables_equal(
            query(spark, empty_dir), run_sql(SQL_BY_QUERY[query], empty_dir)
        )
