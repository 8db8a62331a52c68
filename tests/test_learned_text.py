"""Test the unsupervised text models on held-out sentences. All notes are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from notetriage.operators.boundaries import BoundaryModel, fit_boundary_model
from notetriage.queries import text


def generate_gold_sentences(rng, names):
    choices = [
        "The scan was clear.",
        "The wound is dry today.",
        "No pain at all!",
        "Is it dry?",
        "No change since 2019.",
        f"Seen by Prof. {rng.choice(names)} today.",
        f"Sent to St. {rng.choice(names)} Hospital.",
        f"Signed by {rng.choice('JKM')}. {rng.choice(names)} at noon.",
        f"The mass is approx. {rng.randint(1, 9)} cm wide.",
        "Takes one tablet p.o. at night.",
        "Fluids are given p.o.",
        "Symptoms come and go... mostly at night.",
        'She said "it hurts."',
    ]
    return rng.choices(choices, k=6)


@pytest.fixture(scope="module")
def boundaries(frame):
    rng = random.Random(2)
    notes = [
        (" ".join(generate_gold_sentences(rng, ["Vale", "Ode", "Brook"])),)
        for _ in range(400)
    ]
    return fit_boundary_model(frame(notes, "text string"))


def collect_sentences(model, notes_df):
    return dict(
        model.with_sentences(notes_df, "sentences")
        .select("text", "sentences")
        .collect()
    )


def test_learns_abbreviations_and_their_kinds(boundaries):
    kinds = dict(boundaries.words.collect())
    assert {word for word in kinds if kinds[word] == "leading"} == {
        "prof",
        "st",
        "approx",
    }
    assert {word for word in kinds if kinds[word] == "closing"} == {"p.o"}
    assert kinds["the"] == "starter"
    assert "vale" not in kinds


def test_ordinary_sentence_final_words_are_not_abbreviations(spark, medium_dir):
    words_df = fit_boundary_model(
        spark.read.parquet(f"{medium_dir}/clinical_notes.parquet")
    ).words
    abbreviations_df = words_df.filter(F.col("kind") != "starter")
    assert {row.word for row in abbreviations_df.collect()} == {
        "dr",
        "mr",
        "mrs",
        "ms",
        "vs",
        "e.g",
    }


@pytest.mark.parametrize("max_inlined", [1000, 0])
def test_detects_sentence_boundaries_in_held_out_notes(boundaries, frame, max_inlined):
    rng = random.Random(9)
    notes = [generate_gold_sentences(rng, ["Quill", "Ashby"]) for _ in range(200)]
    notes.append(["Low in vitamin D.", "The scan was clear."])
    expected = {" ".join(note): note for note in notes} | {
        None: None,
        " ": [],
        " Dry.\n Wet \n": ["Dry.", "Wet"],
    }
    notes_df = frame([(text,) for text in expected], "text string")
    assert (
        collect_sentences(BoundaryModel(boundaries.words, max_inlined), notes_df)
        == expected
    )


def test_many_sentence_starters_do_not_cause_shuffle(boundaries, frame, capsys):
    rng = random.Random(3)
    notes = [generate_gold_sentences(rng, ["Quill"]) for _ in range(50)]
    notes += [
        ["Low in vitamin D.", "Drug7 helps."],
        ["Saw the Prof.", '"Drug8 is next."'],
        ["A. B.", "Drug9 too."],
    ]
    expected = {" ".join(note): note for note in notes} | {None: None}
    notes_df = frame([(text,) for text in expected], "text string")
    starters_df = frame(
        [(f"drug{n}", "starter") for n in range(500)], "word string, kind string"
    )
    model = BoundaryModel(boundaries.words.unionByName(starters_df), max_inlined=100)
    assert collect_sentences(model, notes_df) == expected
    model.with_sentences(notes_df, "sentences").explain()
    assert "Exchange" not in capsys.readouterr().out


def test_learned_sentence_splitting_preserves_all_words(spark, tables, scans):
    sentence_rows = text.learned_sentence_boundaries(spark, tables.folder).collect()
    texts = (row.text or "" for row in scans["clinical_notes"].collect())
    assert all(row.sentence == row.sentence.strip() != "" for row in sentence_rows)
    assert sorted(" ".join(row.sentence for row in sentence_rows).split()) == sorted(
        " ".join(texts).split()
    )


def test_abbreviation_senses_preserves_row_count(spark, tables, scans):
    rows = text.abbreviation_senses(spark, tables.folder).collect()
    assert len(rows) == scans["clinical_notes"].count()
    assert all(row.n_expanded == 0 for row in rows if not row.text)
