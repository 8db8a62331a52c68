"""Shared fragments of the DuckDB reference SQL used to validate the Spark queries.

They are implemented independently of the Spark code (plain joins, windows and string functions instead
of compiled patterns and lookups) and define their own constants, so the same bug is unlikely to appear
in both. Texts are deduplicated by ``text_id``, processed once and joined back to their source rows.
"""

from __future__ import annotations

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

_RADIATION_WORDS = ("radiation", "radiotherapy", "brachy", "radiosurgery")
SERVING_WORDS = (*_RADIATION_WORDS, "rt")
TRAINING_WORDS = (*_RADIATION_WORDS, "cancer", "tumor", "remission", "metastatic")


def _contains_any(text_expr: str, words: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(f"contains(lower({text_expr}), '{word}')" for word in words)
        + ")"
    )


IS_KEYWORD_NOTE = f"({_contains_any('text', _RADIATION_WORDS)} OR contains(' ' || lower(text) || ' ', ' rt '))"
IS_UNREGISTERED = """NOT EXISTS (
    FROM known_documents AS known(known_id) WHERE known_id IS NOT DISTINCT FROM doc_id)"""

KEYWORD_ROWS = f"FROM clinical_notes WHERE {IS_KEYWORD_NOTE}"

CURRENT_VERSIONS = """
FROM clinical_notes WHERE doc_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doc_id
    ORDER BY revision_date DESC NULLS LAST, loaded_at DESC, text DESC NULLS LAST,
             doc_date DESC NULLS LAST, pt_id DESC NULLS LAST, department DESC NULLS LAST) = 1"""

VERDICTS = """
SELECT doc_id, label AS verdict, reviewed_at FROM review_decisions WHERE label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY reviewed_at DESC, review_id DESC) = 1"""

CURRENT_KEYWORD_ROWS = f"FROM ({CURRENT_VERSIONS}) WHERE {IS_KEYWORD_NOTE}"
REVIEWED_ROWS = f"FROM ({CURRENT_VERSIONS}) JOIN ({VERDICTS}) USING (doc_id)"

# Splits ``text`` into a list of sentences, using the noncharacter U+FFFF as a temporary delimiter.
SENTENCES = f"""
list_filter(
    list_transform(
        string_split(array_to_string(list_transform(
            regexp_extract_all(text, '[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*'),
            lambda chunk: CASE
                WHEN regexp_matches(chunk, '[.!?][{WHITESPACE_CHARS}]')
                 AND lower(regexp_extract(chunk, '[^{WHITESPACE_CHARS}]+'))
                     NOT IN ('dr.', 'mr.', 'mrs.', 'ms.', 'vs.', 'e.g.', 'i.e.')
                THEN chunk || chr(65535) ELSE chunk END), ''), chr(65535)),
        lambda piece: regexp_replace(piece, '[{WHITESPACE_CHARS}]+$', '')),
    lambda piece: piece <> '')"""


def key_text(words: tuple[str, ...], or_condition: str = "false") -> str:
    """Build an expression that concatenates the sentences of ``text`` containing any of ``words``.

    Sentences that satisfy ``or_condition``, a SQL predicate on ``sentence``, are also included.
    """
    matching_sentences = f"list_filter({SENTENCES}, lambda sentence: {_contains_any('sentence', words)} OR {or_condition})"
    return f"CASE WHEN text IS NOT NULL THEN coalesce(array_to_string({matching_sentences}, ' '), '') END"


def normalized(text_expr: str) -> str:
    stripped = (
        f"regexp_replace(lower({text_expr}), '[^a-z0-9{WHITESPACE_CHARS}''-]', '', 'g')"
    )
    return f"regexp_replace({stripped}, '[0-9]+', '<num>', 'g')"


def select_corrections(words_table: str) -> str:
    """Build a query returning ``(word, replacement)`` for each correctable word in a table of distinct words."""
    return f"""
    WITH unknown AS (
        SELECT word, unnest(range(length(word) + 1)) AS i FROM {words_table}
        WHERE length(word) BETWEEN 4 AND (SELECT max(length(word)) + 1 FROM spelling_lexicon)
          AND word NOT IN (SELECT word FROM spelling_lexicon)),
    edited AS (
        SELECT word, unnest([left(word, i) || '?' || substr(word, i + 2),
                             left(word, i) || '?' || substr(word, i + 1),
                             left(word, i) || substr(word, i + 2)]) AS shape
        FROM unknown),
    accepted AS (
        SELECT word AS replacement, frequency,
               unnest([word, left(word, i) || '?' || substr(word, i + 2)]) AS shape
        FROM (SELECT *, unnest(range(length(word))) AS i FROM spelling_lexicon))
    SELECT word, first(replacement ORDER BY frequency DESC, replacement) AS replacement
    FROM edited JOIN accepted USING (shape) GROUP BY word"""


def _replace_words(source_sql: str, replacements_sql: str) -> str:
    return rf"""
    WITH source AS MATERIALIZED (SELECT *, md5(text) AS text_id FROM ({source_sql})),
    pieces AS MATERIALIZED (
        SELECT text_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT DISTINCT ON (text_id) text_id,
                     regexp_extract_all(text, '\p{{L}}+|\P{{L}}+') AS parts FROM source)),
    words AS (SELECT DISTINCT lower(piece) AS word FROM pieces WHERE regexp_matches(piece, '\p{{L}}')),
    changes AS (FROM ({replacements_sql}) SEMI JOIN words USING (word)),
    rebuilt AS (
        SELECT text_id, count(replacement) AS n,
               string_agg(coalesce(replacement, piece), '' ORDER BY place) AS new_text
        FROM pieces LEFT JOIN changes ON lower(piece) = word GROUP BY text_id)
    SELECT source.* EXCLUDE (text_id) REPLACE (coalesce(new_text, text) AS text),
           coalesce(n, 0)::INT AS n_replaced
    FROM source LEFT JOIN rebuilt USING (text_id)"""


def correct_spelling(source_sql: str) -> str:
    return _replace_words(source_sql, select_corrections("words"))


def expand_words(source_sql: str) -> str:
    return _replace_words(source_sql, "FROM abbreviations AS known(word, replacement)")


def clean_for_training(source_sql: str) -> str:
    return f"SELECT *, {normalized(key_text(TRAINING_WORDS))} AS parsed_text FROM ({source_sql})"


def cleaned_for_serving(source_sql: str, or_condition: str = "false") -> str:
    key_text_sql = f"SELECT * REPLACE ({key_text(SERVING_WORDS, or_condition)} AS text), text AS raw FROM ({source_sql})"
    corrected_sql = (
        f"SELECT * EXCLUDE (n_replaced) FROM ({correct_spelling(key_text_sql)})"
    )
    return f"""
    SELECT * EXCLUDE (n_replaced, raw) REPLACE (raw AS text), {normalized("text")} AS parsed_text
    FROM ({expand_words(corrected_sql)})"""


# Tokenizes ``parsed_text``; ``with_content_tokens`` also removes stop words.
TOKENS = rf"""
flatten(list_transform(
    flatten(list_transform(
        regexp_extract_all(regexp_replace(parsed_text, '(<|>|--)', ' \1 ', 'g'), '[^{WHITESPACE_CHARS}]+'),
        lambda piece: string_split(
            regexp_replace(piece, '^(.+)(n''t|''s|''m|''d|''ll|''re|''ve|'')$', '\1 \2'), ' '))),
    lambda token: CASE WHEN token IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')
                       THEN [token[:3], token[4:]] ELSE [token] END))"""

_STOP_LIST = """
SELECT list(word) AS stop_list FROM (SELECT word FROM stop_words UNION SELECT 'patient')
WHERE word NOT IN ('no', 'not', 'without', 'never', 'denies')"""


def with_content_tokens(cleaned_sql: str) -> str:
    return f"""
    SELECT * EXCLUDE (stop_list),
           list_filter({TOKENS}, lambda token: NOT list_contains(stop_list, token)) AS tokens
    FROM ({cleaned_sql}), ({_STOP_LIST})"""


def count_terms(cleaned_sql: str) -> str:
    """Build a query returning one row per input row and distinct term, with ``n_tokens`` and ``term_count``."""
    return f"""
    WITH documents AS MATERIALIZED (SELECT *, md5(parsed_text) AS text_id FROM ({cleaned_sql})),
    token_rows AS (
        SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM ({with_content_tokens("SELECT DISTINCT text_id, parsed_text FROM documents")})),
    runs AS (
        SELECT text_id, list(token) OVER (
            PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
        FROM token_rows),
    counts AS (
        SELECT text_id, array_to_string(run[:n], ' ') AS term, n::INT AS n_tokens,
               count(*) AS term_count
        FROM (SELECT *, unnest(range(1, len(run) + 1)) AS n FROM runs) GROUP BY ALL)
    SELECT * EXCLUDE (parsed_text) FROM documents JOIN counts USING (text_id)"""


def _text_weights(documents_table: str) -> str:
    counts_sql = count_terms(f"SELECT DISTINCT parsed_text FROM {documents_table}")
    return f"""
    SELECT model_name, text_id, term, term_count, coefficient,
           term_count * idf
           / sqrt(sum((term_count * idf) ^ 2) OVER (PARTITION BY model_name, text_id)) AS weight
    FROM ({counts_sql}) JOIN model_terms USING (term)"""


def term_weights(cleaned_sql: str) -> str:
    """Build a query returning each input row's TF-IDF weights, one row per term in the current model's vocabulary."""
    return f"""
    WITH weighed AS MATERIALIZED ({cleaned_sql})
    SELECT weighed.* EXCLUDE (text, parsed_text), term, weight, coefficient
    FROM weighed JOIN ({_text_weights("weighed")}) ON text_id = md5(parsed_text)
    WHERE model_name = 'current'"""


def score_with_all_models(cleaned_sql: str) -> str:
    """Build a query returning one row per input row and saved model, with ``margin`` and ``predicted_label``."""
    return f"""
    WITH to_score AS MATERIALIZED ({cleaned_sql}),
    pulls AS (
        SELECT model_name AS pulled_by, text_id, sum(weight * coefficient) AS pull
        FROM ({_text_weights("to_score")}) GROUP BY ALL)
    SELECT to_score.*, model_name, intercept + coalesce(pull, 0) AS margin,
           (intercept + coalesce(pull, 0) > 0)::INT AS predicted_label
    FROM to_score CROSS JOIN saved_models
    LEFT JOIN pulls ON pulled_by = model_name AND text_id = md5(parsed_text)"""


def score_with_model(cleaned_sql: str, model: str = "current") -> str:
    return f"SELECT * EXCLUDE (model_name) FROM ({score_with_all_models(cleaned_sql)}) WHERE model_name = '{model}'"


CLEANED_EXAMPLES = f"""
SELECT example_id, label, parsed_text FROM ({clean_for_training("FROM labeled_notes")})"""
CLEANED_KEYWORD_ROWS = cleaned_for_serving(KEYWORD_ROWS)
SCORED_KEYWORD_ROWS = score_with_model(CLEANED_KEYWORD_ROWS)
