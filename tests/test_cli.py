"""End-to-end CLI tests, from a labelled CSV file to a review batch. The notes are synthetic."""

import csv
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from notetriage import cli
from notetriage.queries import daily
from notetriage.sources.batches import BatchStore
from notetriage.sources.schemas import STAGED_NOTE_SCHEMA
from tests.comparison import assert_tables_equal, run_sql

EXAMPLES = [
    (
        n,
        f'Seen "today",\nvisit {n}. {["Denies", "Finished"][n % 2]} pelvic radiation.',
        float(n % 2),
    )
    for n in range(30)
] + [(30, "Radiation?", "unknown")]


@pytest.fixture
def run(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "SESSION_DEFAULTS", {})
    return lambda *args, output="out": cli.main(
        [*args, "--data", small_dir, "--output", str(tmp_path / output)]
    )


@pytest.fixture
def labelled_csv(tmp_path):
    with open(tmp_path / "labelled.csv", "w", newline="") as file:
        csv.writer(file).writerows([("pt_id", "text", "label"), *EXAMPLES])
    return str(tmp_path / "labelled.csv")


def test_individual_stages_and_backfill_produce_review_batch(
    run, spark, small_dir, tmp_path
):
    assert run("clean") == 1
    assert [
        run(stage, "--run-date", "2024-01-31") for stage in ("extract", "filter")
    ] == [0, 0]
    assert [run(stage) for stage in ("clean", "classify")] == [0, 0]
    assert (
        run("backfill", "--first", "2024-01-31", "--last", "2024-01-31", output="again")
        == 0
    )
    for folder in ("out", "again"):
        batch_df = BatchStore(spark, str(tmp_path / folder)).read_all("classified")
        assert_tables_equal(batch_df, run_sql(daily.REVIEW_BATCH_SQL, small_dir))


def test_registered_batch_is_excluded_from_next_run(run, spark, small_dir, tmp_path):
    single_file = shutil.copyfile(
        f"{small_dir}/known_documents.parquet", tmp_path / "known.parquet"
    )
    spark.read.parquet(str(single_file)).write.saveAsTable("registry")
    date_args = ["--run-date", "2024-01-31"]
    assert [run("extract", *date_args), run("filter", *date_args)] == [0, 0]
    assert run("register", *date_args, "--registry", str(single_file)) == 1
    assert [
        run(command, *date_args, "--registry", "registry")
        for command in ("register", "filter")
    ] == [0, 0]
    assert (
        BatchStore(spark, str(tmp_path / "out"))
        .read_all("new")
        .dropna(subset="doc_id")
        .count()
        == 0
    )


def test_query_writes_result(run, spark, tmp_path):
    assert run("query", "top_features") == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10


def test_reports_missing_table_or_existing_output(run, tmp_path, caplog):
    assert (
        cli.main(
            [
                "query",
                "keyword_notes",
                "--data",
                str(tmp_path),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "clinical_notes.parquet" in caplog.text
    assert [run("query", "keyword_notes") for _ in range(2)] == [0, 1]
    assert run("backfill", "--registry", "no_such_registry", output="again") == 1
    assert "no_such_registry" in caplog.text


def test_streaming_query_resumes_on_next_invocation(run, spark, tmp_path):
    assert [run("query", "stream_keyword_extract") for _ in range(2)] == [0, 0]
    first_count, second_count = (
        spark.read.parquet(str(tmp_path / "out/results" / run_number)).count()
        for run_number in "12"
    )
    assert first_count == second_count > 0
    assert [path.name for path in (tmp_path / "out/notes").iterdir()] == ["load=0"]


@pytest.fixture
def run_alone(run, tmp_path):
    """Return a runner for commands that do not need a ``--data`` directory."""
    return lambda *args, output: cli.main([*args, "--output", str(tmp_path / output)])


def test_daily_run_with_partitioned_archive_and_bucketed_registry(
    run, run_alone, spark, small_dir, tmp_path
):
    assert (
        run_alone("partition", f"{small_dir}/clinical_notes.parquet", output="archive")
        == 0
    )
    assert [
        run("bucket-registry", "--buckets", "3", output="registry") for _ in range(2)
    ] == [0, 1]
    input_args = [
        "--source",
        str(tmp_path / "archive"),
        "--registry",
        str(tmp_path / "registry"),
    ]
    assert run("daily", "--run-date", "2024-01-31", "--pause", "0", *input_args) == 0
    batch_df = BatchStore(spark, str(tmp_path / "out")).read_all("classified")
    assert_tables_equal(batch_df, run_sql(daily.REVIEW_BATCH_SQL, small_dir))


def test_profile_import_train_and_score_from_edited_csv(
    run, run_alone, spark, labelled_csv, tmp_path
):
    assert (
        run_alone("profile", labelled_csv, output="profile")
        == run_alone("import-edited", labelled_csv, output="in")
        == 0
    )
    types_df = spark.read.parquet(str(tmp_path / "profile/columns")).select(
        "column_name", "usual_type"
    )
    assert dict(types_df.collect()) == {
        "pt_id": "integer",
        "text": "string",
        "label": "double",
    }
    assert (
        run("train-chain", "--examples", str(tmp_path / "in/usable"), output="chain")
        == 0
    )
    assert (
        run_alone(
            "apply-chain",
            str(tmp_path / "chain"),
            str(tmp_path / "in/usable"),
            output="scores",
        )
        == 0
    )
    scores_df = spark.read.parquet(str(tmp_path / "scores")).filter(F.col("pt_id") < 30)
    assert dict(scores_df.select("pt_id", "predicted_label").collect()) == {
        n: n % 2 for n in range(30)
    }


def test_commands_accept_custom_dictionary(
    run, run_alone, spark, frame, small_dir, tmp_path
):
    terms_path = str(tmp_path / "terms")
    staging_path = str(tmp_path / "out/staging")
    frame(
        [("Radiation", "rays")], "abbreviation string, expansion string"
    ).write.parquet(terms_path)
    assert run("extract", "--run-date", "2024-01-31", "--terminology", terms_path) == 0
    assert [
        run_alone(command, staging_path, terms_path, output=command)
        for command in ("search", "expand")
    ] == [0, 0]
    assert run("clean-damaged", staging_path, "--run-date", "2024-01-31") == 0

    n_notes = run_sql(
        f"{daily.STAGED_NOTES_SQL} AND text ILIKE '%radiation%'", small_dir
    ).num_rows
    assert spark.read.parquet(str(tmp_path / "search")).count() == n_notes > 0
    assert (
        spark.read.parquet(str(tmp_path / "expand"))
        .filter(F.col("text").contains("rays"))
        .count()
        > 0
    )
    assert (
        BatchStore(spark, str(tmp_path / "out")).read_all("processed").count()
        == n_notes
    )


def test_daily_run_and_backfill_with_custom_keywords_and_phrases(
    run, spark, frame, tmp_path
):
    notes_path, terms_path, phrases_path = (
        str(tmp_path / name) for name in ("notes", "terms", "phrases")
    )
    day = datetime(2024, 1, 30)
    texts = ["Doing well. S/P Gamma Knife.", "Radiation is planned."]
    frame(
        [(1, -n, day, day, text) for n, text in enumerate(texts, 1)],
        STAGED_NOTE_SCHEMA.toDDL(),
    ).write.parquet(notes_path)
    frame([("gamma knife",)], "term string").write.parquet(terms_path)
    frame(
        [("s/p gamma knife", "after radiosurgery")],
        "abbreviation string, expansion string",
    ).write.parquet(phrases_path)
    custom_args = [
        "--source",
        notes_path,
        "--terminology",
        terms_path,
        "--phrases",
        phrases_path,
    ]
    assert (
        run("daily", "--run-date", "2024-01-31", "--pause", "0", *custom_args)
        == run("backfill", *custom_args, output="again")
        == 0
    )
    for folder in ("out", "again"):
        batch_df = BatchStore(spark, str(tmp_path / folder)).read_all("classified")
        assert batch_df.select("doc_id", "text").collect() == [
            (-1, "after radiosurgery")
        ]
