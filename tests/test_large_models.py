"""Test that large models are never collected to the driver. All terms, vectors and notes are synthetic."""

import pytest
from pyspark.sql import functions as F
from notetriage.operators.scoring import Model, Scorer
from notetriage.settings import TextSettings

N_TERMS = 300_000


@pytest.fixture
def fetched(spark, monkeypatch):
    """Record the row count of each DataFrame collected to the driver."""
    row_counts = [0]
    dataframe_cls = type(spark.range(0))

    def track_row_counts(collect_fn):
        def wrapper(df):
            rows = collect_fn(df)
            row_counts.append(len(rows))
            return rows

        return wrapper

    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, track_row_counts(getattr(dataframe_cls, name))
        )
    return row_counts


@pytest.fixture
def terms(spark):
    columns = (
        F.concat(F.lit("w"), "id"),
        F.lit(1.0),
        F.col("id").cast("double"),
        "id",
        F.lit(1.0),
    )
    return (
        spark.range(N_TERMS)
        .select(*columns)
        .toDF("term", "idf", "coefficient", "feature", "share")
    )


@pytest.fixture
def notes(frame):
    return frame(
        [(1, "w7 unknown"), (2, "w2 w4 w6 w8"), (3, None), (4, "")],
        "id int, parsed_text string",
    )


def test_large_model_scores_without_broadcast(spark, terms, notes, monkeypatch):
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda _: pytest.fail("The model crossed the driver"),
    )
    scored_df = Scorer(Model(terms, 0.5, TextSettings(()))).score(notes)
    assert dict(scored_df.select("id", "margin").collect()) == {
        1: 7.5,
        2: 10.5,
        3: 0.5,
        4: 0.5,
    }


def test_large_model_size_check_collects_no_rows(terms, fetched):
    assert Scorer(Model(terms, 0.5, TextSettings(()))).has_terms
    assert max(fetched) == 0
