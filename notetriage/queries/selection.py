"""Queries that search the archive and audit the coverage of the daily extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notetriage.functions import dates
from notetriage.functions.arrays import with_pushdown_barrier
from notetriage.functions.text import (
    count_keyword_matches,
    has_keyword,
    join_matching_sentences,
    extract_keyword_snippets,
    sentences,
    words,
)
from notetriage.functions.weights import round_for_ranking
from notetriage.operators.cleaning import TRAINING_CLEANER
from notetriage.operators.lexicon import Rewriter
from notetriage.operators.ordering import with_position
from notetriage.operators.sampling import filter_valid_labels
from notetriage.operators.selection import (
    filter_unregistered,
    select_note_columns,
    with_batch_date,
    filter_by_keywords,
)
from notetriage.operators.terminology import Terminology
from notetriage.operators.vocabulary import compute_partial_frequencies
from notetriage.plans.reporting import build_profile_aggregate
from notetriage.queries.features import VOCABULARY_SQL
from notetriage.queries.shared_sql import (
    IS_KEYWORD_NOTE,
    IS_UNREGISTERED,
    KEYWORD_ROWS,
    SENTENCES,
    correct_spelling,
)
from notetriage.session import run_concurrently, repartition_to_cores
from notetriage.settings import EXTRACT_KEYWORDS, Keywords
from notetriage.sources.schemas import (
    CLINICAL_NOTES_SCHEMA,
    KNOWN_DOCUMENTS_SCHEMA,
    LABELED_NOTES_SCHEMA,
    REVIEW_DECISIONS_SCHEMA,
)
from notetriage.sources.scratch import ScratchTable, scratch_scope
from notetriage.sources.warehouse import Warehouse

_CONTEXT_COLUMNS = ["before", "after"]


def keyword_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the notes of any date that mention radiation therapy."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    return filter_by_keywords(select_note_columns(notes))


def terminology_search(
    spark: SparkSession, data_dir: str, min_tokens: int = 3
) -> DataFrame:
    """Search the archive for training terms of at least ``min_tokens`` tokens and return the matching sentences."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    examples = spark.read.schema(LABELED_NOTES_SCHEMA).parquet(
        f"{data_dir}/labeled_notes.parquet"
    )
    terms = compute_partial_frequencies(
        TRAINING_CLEANER.clean(repartition_to_cores(examples)),
        Warehouse(spark, data_dir).text_settings,
    )
    terminology = Terminology(
        terms.filter(F.col("n_tokens") >= min_tokens).select("term")
    )
    return terminology.search(
        repartition_to_cores(notes).select("pt_id", "doc_id", "revision_date", "text")
    ).drop("text")


def unknown_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the backlog: keyword notes of any date that are not in the registry."""
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    return filter_unregistered(keyword_notes(spark, data_dir).drop("text"), registry)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notes that pass each selection stage, per run date."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    return count_rows_by_stage(notes, registry)


def count_rows_by_stage(notes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the row count after each selection stage, and the first empty stage, per run date."""
    matches_keywords = has_keyword(F.col("text"), EXTRACT_KEYWORDS)
    recently_revised = dates.is_recently_revised(
        F.col("revision_date"), F.col("batch_date")
    )
    last_stage = F.when(
        matches_keywords, F.when(recently_revised, "recent").otherwise("extracted")
    ).otherwise("created")
    is_recent = F.col("reached") == "recent"
    # Only recent rows need the join key; pre-aggregate the rest to two rows per day before the join.
    partial_counts = (
        with_batch_date(notes)
        .withColumn("reached", last_stage)
        .groupBy(
            "batch_date", "reached", F.when(is_recent, F.col("doc_id")).alias("doc_id")
        )
        .count()
    )
    known_ids = (
        registry.select(F.col("doc_id").alias("known_id"))
        .distinct()
        .withColumn("known", F.lit(1))
    )

    def sum_counts_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    counts = (
        partial_counts.join(
            known_ids, F.col("doc_id").eqNullSafe(F.col("known_id")), "left"
        )
        .groupBy(F.col("batch_date").alias("run_date"))
        .agg(
            F.sum("count").alias("n_created"),
            sum_counts_where(F.col("reached") != "created").alias("n_extracted"),
            sum_counts_where(is_recent).alias("n_recent"),
            sum_counts_where(is_recent & F.col("known").isNull()).alias("n_new"),
        )
    )
    empty_statuses = (
        F.when(F.col(f"n_{stage}") == 0, f"none_{stage}")
        for stage in ("extracted", "recent", "new")
    )
    return counts.withColumn("status", F.coalesce(*empty_statuses, F.lit("ok")))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored data type and null count of each column in the clinical and labelled notes."""
    profiles = []
    for table_name in ("clinical_notes", "labeled_notes"):
        raw_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        column_stats = raw_df.agg(
            build_profile_aggregate(raw_df.schema).alias("columns")
        )
        profiles.append(
            column_stats.select(
                F.lit(table_name).alias("table_name"), F.inline("columns")
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def keyword_hit_counts(
    spark: SparkSession, data_dir: str, keywords: Keywords = EXTRACT_KEYWORDS
) -> DataFrame:
    """Count the notes and patients that each extract keyword matches, and the notes that only it matches."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    rules = keywords.one_by_one()
    match_exprs = (
        F.when(has_keyword(F.col("excerpts"), rule), term)
        for term, rule in rules.items()
    )
    hits = (
        filter_by_keywords(repartition_to_cores(notes), keywords)
        .select(
            "pt_id",
            with_pushdown_barrier(
                extract_keyword_snippets(F.col("text"), keywords)
            ).alias("excerpts"),
        )
        .select(
            "pt_id",
            with_pushdown_barrier(F.array_compact(F.array(*match_exprs))).alias(
                "found"
            ),
        )
        .select(
            "pt_id",
            F.size("found").alias("n_found"),
            F.explode("found").alias("keyword"),
        )
    )
    all_keywords = spark.range(1).select(F.explode(F.lit(list(rules))).alias("keyword"))
    return (
        hits.unionByName(all_keywords, allowMissingColumns=True)
        .groupBy("keyword")
        .agg(
            F.count("n_found").alias("n_notes"),
            F.count_distinct("pt_id").alias("n_patients"),
            F.count_if(F.col("n_found") == 1).alias("n_only"),
        )
    )


def missed_rt_mentions(
    spark: SparkSession, data_dir: str, keywords: Keywords = EXTRACT_KEYWORDS
) -> DataFrame:
    """List the notes that mention RT but are missed by the extract because it is not delimited by plain spaces."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    whole_word_keywords = Keywords(whole_words=keywords.between_spaces)
    text = F.col("text")
    missed = notes.filter(
        has_keyword(text, whole_word_keywords) & ~has_keyword(text, keywords)
    )
    return missed.select(
        "pt_id",
        "doc_id",
        "revision_date",
        count_keyword_matches(text, whole_word_keywords).alias("n_mentions"),
    )


def misspelled_keyword_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the notes that the extract misses only because their keyword is misspelled."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    tables = Warehouse(spark, data_dir)
    missed = find_misspelled_mentions(repartition_to_cores(notes), tables.speller())
    return missed.select("pt_id", "doc_id", "revision_date", "evidence")


def find_misspelled_mentions(notes: DataFrame, speller: Rewriter) -> DataFrame:
    """Return the notes that match the extract keywords only after spelling correction.

    ``evidence`` holds the corrected sentences that contain a keyword.
    """
    corrected = speller.rewrite(
        notes.filter(~has_keyword(F.col("text"), EXTRACT_KEYWORDS)), count_as="_n"
    )
    evidence = join_matching_sentences(sentences(F.col("text")), EXTRACT_KEYWORDS)
    return (
        filter_by_keywords(corrected.filter(F.col("_n") > 0))
        .withColumn("evidence", evidence)
        .drop("text", "_n")
    )


def late_note_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving keyword documents, loaded after the only run that could have extracted them."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    arrivals = (
        with_batch_date(filter_by_keywords(notes.filter(F.col("doc_id").isNotNull())))
        .groupBy("doc_id", F.col("batch_date").alias("run_date"))
        .agg(F.min("loaded_at").alias("first_loaded_at"))
        .withColumn(
            "days_late", F.datediff(F.col("first_loaded_at").cast("date"), "run_date")
        )
    )
    known_ids = registry.select("doc_id").distinct().withColumn("is_known", F.lit(True))
    late_arrivals = arrivals.filter(F.col("days_late") > 0)
    return late_arrivals.join(known_ids, "doc_id", "left").fillna({"is_known": False})


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words used in similar contexts to the extract keywords, with the number of notes each would add."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    return rank_keyword_candidates(repartition_to_cores(notes))


def rank_keyword_candidates(
    notes: DataFrame, keywords: Keywords = EXTRACT_KEYWORDS
) -> DataFrame:
    """Rank the words that share a context with a keyword and occur in notes that the extract misses.

    A context is the previous and next word in the sentence. ``similarity`` is the cosine similarity between
    a word's context counts and the combined counts of all keywords, which avoids pairwise word comparisons.
    """
    frequency = F.col("count").cast("double")
    is_keyword = has_keyword(F.col("word"), keywords)
    with scratch_scope() as scope:
        context_counts, coverage = run_concurrently(
            notes.sparkSession,
            [
                lambda: ScratchTable(_count_word_contexts(notes)).rows,
                lambda: ScratchTable(_count_word_coverage(notes, keywords)).rows,
            ],
        )
        keyword_vector = ScratchTable(
            context_counts.filter(is_keyword)
            .groupBy(_CONTEXT_COLUMNS)
            .agg(F.sum(frequency).alias("typical")),
            length=F.sqrt(F.sum(F.col("typical") ** 2)),
        )
        cosine = F.sum(frequency * F.col("typical")) / (
            F.sqrt(F.sum(frequency * frequency))
            * (keyword_vector.totals["length"] or 1)
        )
        non_keyword_contexts = context_counts.filter(~is_keyword).join(
            keyword_vector.rows, _CONTEXT_COLUMNS, "left"
        )
        similarities = (
            non_keyword_contexts.groupBy("word")
            .agg(cosine.alias("similarity"))
            .dropna()
        )
        candidates = scope.keep(ScratchTable(similarities.join(coverage, "word"))).rows
    ranked = with_position(
        candidates, [round_for_ranking(F.col("similarity")).desc(), "word"]
    )
    return ranked.select(
        "word",
        (F.col("position") + 1).alias("rank"),
        "similarity",
        "n_notes",
        "n_added",
    )


def _count_word_contexts(notes: DataFrame) -> DataFrame:
    """Count each word's occurrences per (previous, next) word pair, using an empty string at sentence boundaries."""
    sentence_rows = notes.select(F.explode(sentences(F.col("text"))).alias("sentence"))
    word_rows = sentence_rows.select(words(F.col("sentence")).alias("words")).select(
        "words", F.posexplode_outer("words")
    )
    context_cols = (
        F.lower(F.nvl(F.get("words", F.col("pos") + offset), F.lit(""))).alias(name)
        for name, offset in zip(_CONTEXT_COLUMNS, (-1, 1))
    )
    return (
        word_rows.filter(F.col("pos").isNotNull())
        .groupBy(F.lower("col").alias("word"), *context_cols)
        .count()
    )


def _count_word_coverage(notes: DataFrame, keywords: Keywords) -> DataFrame:
    """For each word in a note that the extract misses, count the total and missed notes that contain it."""
    flagged = notes.select(
        "text",
        with_pushdown_barrier(~has_keyword(F.col("text"), keywords)).alias("missed"),
    )
    distinct_words = F.array_distinct(
        F.transform(words(F.col("text")), lambda word: F.lower(word))
    )
    by_word = flagged.select("missed", F.explode(distinct_words).alias("word")).groupBy(
        "word"
    )
    coverage = by_word.agg(
        F.count("*").alias("n_notes"), F.count_if("missed").alias("n_added")
    )
    return coverage.filter(F.col("n_added") > 0)


def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of arrived, closed and open documents, with wait times for the open ones."""
    notes = spark.read.schema(CLINICAL_NOTES_SCHEMA).parquet(
        f"{data_dir}/clinical_notes.parquet"
    )
    registry = spark.read.schema(KNOWN_DOCUMENTS_SCHEMA).parquet(
        f"{data_dir}/known_documents.parquet"
    )
    decisions = spark.read.schema(REVIEW_DECISIONS_SCHEMA).parquet(
        f"{data_dir}/review_decisions.parquet"
    )
    return compute_daily_backlog(notes, registry, decisions)


def compute_daily_backlog(
    notes: DataFrame, registry: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Compute backlog counts and open-document wait times for each day on which a keyword document arrives or closes.

    Documents are first aggregated to counts per (arrival date, close date) pair. All later steps,
    including the exact median, scale with the number of days rather than the number of documents.
    """
    cohorts = ScratchTable(
        _get_document_lifetimes(notes, registry, decisions)
        .groupBy("arrived", "closed")
        .count()
    ).rows
    doc_count, zero = F.col("count"), F.lit(0)
    events = cohorts.select("arrived", doc_count, zero).union(
        cohorts.dropna().select("closed", zero, doc_count)
    )
    cumulative_window = Window.orderBy("backlog_day")
    daily_counts = ScratchTable(
        events.toDF("backlog_day", "in", "out")
        .groupBy("backlog_day")
        .agg(F.sum("in").alias("n_arrived"), F.sum("out").alias("n_closed"))
        .withColumn(
            "n_open",
            F.sum(F.col("n_arrived") - F.col("n_closed")).over(cumulative_window),
        )
        .withColumn("turn", F.row_number().over(cumulative_window)),
        n_days=F.count("*"),
    )
    day_indices = daily_counts.rows.select("backlog_day", "turn")
    wait_days = F.datediff("backlog_day", "arrived")
    wait_stats = (
        _count_open_by_cohort(cohorts, day_indices, daily_counts.totals["n_days"])
        .join(day_indices, "turn")
        .groupBy("backlog_day")
        .agg(
            F.percentile(wait_days, 0.5, F.col("waiting")).alias("median_wait_days"),
            F.max(wait_days).alias("max_wait_days"),
        )
    )
    return daily_counts.rows.drop("turn").join(wait_stats, "backlog_day", "left")


def _get_document_lifetimes(
    notes: DataFrame, registry: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return each keyword document's arrival and close dates. An undated registry entry closes it on arrival."""
    arrivals = filter_by_keywords(notes).select(
        "doc_id", F.col("loaded_at").alias("arrival")
    )
    registrations = registry.select(
        "doc_id",
        F.col("recorded_at").alias("end"),
        F.isnull("recorded_at").alias("undated"),
    )
    reviews = filter_valid_labels(decisions).select(
        "doc_id", F.col("reviewed_at").alias("end")
    )
    events = (
        arrivals.unionByName(registrations, True)
        .unionByName(reviews, True)
        .dropna(subset="doc_id")
    )
    arrival_date = F.min("arrival").cast("date")
    end_date = F.min("end").cast("date")
    close_date = F.when(
        F.bool_or("undated") | (end_date < arrival_date), arrival_date
    ).otherwise(end_date)
    return (
        events.groupBy("doc_id")
        .agg(arrival_date.alias("arrived"), close_date.alias("closed"))
        .dropna(subset="arrived")
    )


def _count_open_by_cohort(
    cohorts: DataFrame, day_indices: DataFrame, n_days: int
) -> DataFrame:
    """Count the documents from each arrival date that are still open at the end of each backlog day.

    Returns ``(arrived, turn, waiting)``, where ``turn`` is the day's index and ``waiting`` is the open count.
    """
    indexed_cohorts = (
        cohorts.join(day_indices.toDF("arrived", "first"), "arrived")
        .join(day_indices.toDF("closed", "end"), "closed", "left")
        .fillna({"end": n_days + 1})
    )
    cohort_window = Window.partitionBy("arrived").orderBy("end")
    intervals = indexed_cohorts.withColumns(
        {
            "start": F.nvl(F.lag("end").over(cohort_window), "first"),
            "waiting": F.sum("count").over(
                cohort_window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
            ),
        }
    )
    exploded_day_index = F.explode(F.sequence("start", F.col("end") - 1)).alias("turn")
    return intervals.filter(F.col("start") < F.col("end")).select(
        "arrived", exploded_day_index, "waiting"
    )


# DuckDB reference SQL that the tests use to validate the queries above.

KEYWORD_NOTES_SQL = (
    f"SELECT pt_id, doc_id, doc_date, revision_date, text {KEYWORD_ROWS}"
)

UNREGISTERED_NOTES_SQL = f"SELECT pt_id, doc_id, doc_date, revision_date {KEYWORD_ROWS} AND {IS_UNREGISTERED}"

STAGE_COUNTS_SQL = f"""
WITH flags AS (
    SELECT doc_date::DATE + 1 AS run_date, {IS_KEYWORD_NOTE} AS extracted,
           revision_date::DATE >= doc_date::DATE - 6 AS recent, {IS_UNREGISTERED} AS unseen
    FROM clinical_notes WHERE doc_date IS NOT NULL)
SELECT run_date, count(*) AS n_created, count(*) FILTER (extracted) AS n_extracted,
       count(*) FILTER (extracted AND recent) AS n_recent,
       count(*) FILTER (extracted AND recent AND unseen) AS n_new,
       CASE WHEN n_extracted = 0 THEN 'none_extracted' WHEN n_recent = 0 THEN 'none_recent'
            WHEN n_new = 0 THEN 'none_new' ELSE 'ok' END AS status
FROM flags GROUP BY run_date"""


def _column_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           n_rows, n_rows - n_filled AS n_null,
           floor(10000 * (n_rows - n_filled) / nullif(n_rows, 0) + 0.5) / 100 AS null_pct
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
          INTO NAME column_name VALUE n_filled)
    JOIN (DESCRIBE {table}) USING (column_name), (SELECT count(*) AS n_rows FROM {table})"""


COLUMN_PROFILE_SQL = f"{_column_profile_sql('clinical_notes')} UNION ALL {_column_profile_sql('labeled_notes')}"

KEYWORD_HIT_COUNTS_SQL = """
WITH keywords AS (
    SELECT unnest(['radiation', 'irradiation', 're-irradiation', 'radiotherapy', 'brachy',
                   'radiosurgery', 'chemoradiation', 'rt']) AS keyword),
hits AS (
    SELECT keyword, pt_id, count(*) OVER (PARTITION BY note) AS n_found
    FROM (SELECT *, row_number() OVER () AS note FROM clinical_notes)
    JOIN keywords ON contains(' ' || lower(text) || ' ', if(keyword = 'rt', ' rt ', keyword)))
SELECT keyword, count(n_found) AS n_notes, count(DISTINCT pt_id) AS n_patients,
       count(*) FILTER (n_found = 1) AS n_only
FROM keywords LEFT JOIN hits USING (keyword) GROUP BY keyword"""

MISSED_MENTIONS_SQL = rf"""
SELECT pt_id, doc_id, revision_date,
       len(list_filter(regexp_extract_all(lower(text), '[\p{{L}}0-9]+'),
                       lambda word: word = 'rt'))::INT AS n_mentions
FROM clinical_notes WHERE n_mentions > 0 AND NOT {IS_KEYWORD_NOTE}"""

MISSPELLED_MENTIONS_SQL = f"""
SELECT pt_id, doc_id, revision_date,
       array_to_string(list_filter(pieces, lambda text: {IS_KEYWORD_NOTE}), ' ') AS evidence
FROM (SELECT * EXCLUDE (text), {SENTENCES} AS pieces
      FROM ({correct_spelling(f"FROM clinical_notes WHERE NOT {IS_KEYWORD_NOTE}")})
      WHERE {IS_KEYWORD_NOTE})"""

LATE_DOCUMENTS_SQL = f"""
SELECT doc_id, run_date, first_loaded_at, (first_loaded_at::DATE - run_date)::INT AS days_late,
       NOT ({IS_UNREGISTERED}) AS is_known
FROM (SELECT doc_id, doc_date::DATE + 1 AS run_date, min(loaded_at) AS first_loaded_at
      {KEYWORD_ROWS} AND doc_id IS NOT NULL GROUP BY ALL)
WHERE first_loaded_at::DATE > run_date"""

KEYWORD_CANDIDATES_SQL = rf"""
WITH placed AS (
    SELECT unnest(words) AS word, unnest(([''] || words)[:-2]) AS before, unnest(words[2:] || ['']) AS after
    FROM (SELECT list_transform(regexp_extract_all(sentence, '\p{{L}}+'), lambda w: lower(w)) AS words
          FROM (SELECT unnest({SENTENCES}) AS sentence FROM clinical_notes))
    WHERE len(words) > 0),
uses AS (
    SELECT *, regexp_matches(word, '^rt$|radiation|radiotherapy|brachy|radiosurgery') AS is_keyword, count(*) AS n
    FROM placed GROUP BY ALL),
profile AS (SELECT before, after, sum(n) AS typical FROM uses WHERE is_keyword GROUP BY ALL),
alike AS (
    SELECT word, sum(n * typical) / sqrt(sum(n * n) * (SELECT sum(typical * typical) FROM profile)) AS similarity
    FROM uses LEFT JOIN profile USING (before, after) WHERE NOT is_keyword GROUP BY word),
reach AS (
    SELECT word, count(*) AS n_notes, count(*) FILTER (missed) AS n_added
    FROM (SELECT NOT {IS_KEYWORD_NOTE} AS missed,
                 unnest(list_distinct([lower(w) FOR w IN regexp_extract_all(text, '\p{{L}}+')])) AS word
          FROM clinical_notes)
    GROUP BY word)
SELECT word, row_number() OVER (ORDER BY round(similarity, 9) DESC, word) AS rank, similarity, n_notes, n_added
FROM alike JOIN reach USING (word) WHERE similarity > 0 AND n_added > 0"""

DAILY_BACKLOG_SQL = f"""
WITH arrivals AS (SELECT doc_id, min(loaded_at)::DATE AS arrived {KEYWORD_ROWS} AND doc_id IS NOT NULL GROUP BY 1),
endings AS (
    SELECT doc_id, reviewed_at::DATE AS ended FROM review_decisions WHERE label IN (0, 1)
    UNION ALL SELECT doc_id, coalesce(recorded_at::DATE, '-infinity') FROM known_documents),
lives AS (
    SELECT arrived, CASE WHEN count(ended) > 0 THEN greatest(arrived, min(ended)) END AS closed
    FROM arrivals LEFT JOIN endings USING (doc_id) GROUP BY doc_id, arrived),
standing AS (
    SELECT *, CASE WHEN closed IS NULL OR closed > backlog_day THEN backlog_day - arrived END AS wait
    FROM (SELECT DISTINCT unnest([arrived, closed]) AS backlog_day FROM lives) JOIN lives ON arrived <= backlog_day)
SELECT backlog_day, count(*) FILTER (arrived = backlog_day) AS n_arrived,
       count(*) FILTER (closed = backlog_day) AS n_closed, count(wait) AS n_open,
       median(wait) AS median_wait_days, max(wait)::INT AS max_wait_days
FROM standing GROUP BY backlog_day"""

TERMINOLOGY_HITS_SQL = f"""
WITH keywords AS MATERIALIZED (
    SELECT term, string_split(term, ' ')[2] AS inner_word FROM ({VOCABULARY_SQL})
    WHERE len(string_split(term, ' ')) >= 3),
texts AS MATERIALIZED (SELECT DISTINCT md5(text) AS text_id, lower(text) AS folded FROM clinical_notes),
spaced_words AS (
    SELECT text_id, word, string_agg(word, ' ') OVER (
        PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS from_here,
        lag(word) OVER (PARTITION BY text_id ORDER BY place) AS word_before
    FROM (SELECT text_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
          FROM (SELECT text_id, string_split(folded, ' ') AS parts FROM texts))),
hits AS (
    SELECT text_id, list(DISTINCT term) AS terms, count(*) AS n_occurrences,
           first(term ORDER BY length(term) DESC, term) AS longest_keyword
    FROM spaced_words JOIN keywords ON word = inner_word
    WHERE ends_with(word_before, split_part(term, ' ', 1)) AND starts_with(from_here, term[strpos(term, ' ') + 1:])
    GROUP BY text_id)
SELECT pt_id, doc_id, revision_date, len(terms) AS n_keywords, n_occurrences, longest_keyword,
       coalesce(array_to_string(list_filter({SENTENCES}, lambda sentence: list_bool_or(
           list_transform(terms, lambda term: contains(lower(sentence), term)))), ' '), '') AS key_text
FROM clinical_notes JOIN hits ON text_id = md5(text)"""
