"""Test that the join fallback gives the same results for dictionaries and models too large to broadcast."""

from dataclasses import replace

import pytest

from notetriage.operators.cleaning import Cleaner
from notetriage.operators.dictionaries import collect_if_small
from notetriage.operators.lexicon import AbbreviationExpander, SpellCorrector
from notetriage.operators.scoring import Classifier, Scorer
from notetriage.settings import SERVING_KEYWORDS
from notetriage.sources.scratch import ScratchTable
from tests import brute_force, made_up
from tests.comparison import assert_tables_equal


def test_collect_if_small_respects_row_limit(spark):
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None


@pytest.mark.parametrize(
    ("kind", "table"),
    [(SpellCorrector, "spelling_lexicon"), (AbbreviationExpander, "abbreviations")],
)
def test_join_rewrite_matches_broadcast_rewrite(scans, kind, table):
    notes_df = scans["clinical_notes"]
    joined_df = kind(scans[table], max_broadcast=1).rewrite(notes_df, count_as="n")
    assert_tables_equal(
        joined_df, kind(scans[table]).rewrite(notes_df, count_as="n").toArrow()
    )


@pytest.mark.parametrize("max_broadcast", [100, 1])
def test_broadcast_and_join_recognize_unicode_letters_unknown_to_jvm(
    scans, frame, max_broadcast
):
    notes_df = frame([("rt\ua7c1 \U00031350rt RT\u00b2",)], "text string")
    expanded_df = AbbreviationExpander(scans["abbreviations"], max_broadcast).rewrite(
        notes_df, count_as="n"
    )
    assert expanded_df.collect() == [
        ("rt\ua7c1 \U00031350rt radiation therapy\u00b2", 1)
    ]


def test_corrects_spelling_within_edit_distance_two(scans, frame):
    text = "Raditaion, radtion or rdtn; HERDS fnie; radiation."
    corrector = SpellCorrector(scans["spelling_lexicon"], max_distance=2)
    expected = brute_force.rewrite(
        text, lambda word: brute_force.correction(word, made_up.LEXICON, 2)
    )
    assert (
        tuple(corrector.rewrite(frame([(text,)], "text string"), count_as="n").first())
        == expected
    )
    assert expected[1] == 4


@pytest.mark.parametrize(
    "method", [Scorer.score, Scorer.score_with_coverage, Scorer.weights]
)
def test_join_scoring_matches_broadcast_scoring(tables, scans, classifier, method):
    cleaned_df = ScratchTable(classifier.cleaner.clean(scans["clinical_notes"])).rows
    joined_df = method(Scorer(tables.model(), max_broadcast=1), cleaned_df)
    assert_tables_equal(joined_df, method(classifier.scorer, cleaned_df).toArrow())


def test_empty_dictionaries_have_no_effect(tables, scans, frame):
    rewriters = [
        SpellCorrector(scans["spelling_lexicon"].limit(0)),
        AbbreviationExpander(scans["abbreviations"].limit(0)),
    ]
    model = replace(tables.model(), terms=tables.model_terms("absent"))
    classifier = Classifier(Cleaner(SERVING_KEYWORDS, rewriters), Scorer(model))
    notes_df = frame([("Radiaton (RT).",)], "text string")
    assert classifier.classify(notes_df).collect() == [
        ("radiaton rt", model.intercept, 0)
    ]
    assert classifier.scorer.weights(notes_df, "text").collect() == []
