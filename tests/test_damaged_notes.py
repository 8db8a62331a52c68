"""Tests for notes that fail cleaning. The invalid bytes and the failing step are synthetic."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from notetriage.kernels.faults import apply_with_error_capture
from notetriage.operators import lexicon
from notetriage.operators.phrases import PhraseExpander
from notetriage.plans.untrusted import clean_delivery
from notetriage.settings import RUN_DATE
from notetriage.sources.batches import BatchStore

DELIVERY_SCHEMA = "pt_id long, doc_id long, doc_date timestamp_ntz, revision_date timestamp_ntz, text binary"
# The first and last byte of each range that a UTF-8 decoder treats differently.
UTF8_BOUNDARY_BYTES = bytes.fromhex("007f808f909fa0bfc0c1c2dfe0e1ecedeeeff0f1f3f4f5ff")


def test_utf8_error_offsets_match_python_decoder(frame, classifier):
    rng = random.Random(1)
    fragments = [
        *(bytes([byte]) for byte in UTF8_BOUNDARY_BYTES + b"\x80\x90\xa0\xbf" * 4),
        *(char.encode() for char in "é€🙂\n"),
    ]
    texts = [b"".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(1500)]
    texts += [
        "é🙂".encode() * 30_000 + b"\xf0\x9f",
        b"\xed\x9f\xbf\xed\xa0\x80",
        b"\xf4\x8f\xbf\xbf\xf4\x90\x80\x80",
    ]

    def get_expected_result(raw):
        try:
            raw.decode()
        except UnicodeDecodeError as error:
            return "failed", raw.decode("latin-1"), error.start
        return "cleaned", "", None

    result_df = classifier.cleaner.clean_or_pass(
        frame(list(enumerate(texts)), "n long, text binary").coalesce(2)
    )
    rows = sorted(result_df.select("n", "status", "text", "error_offset").collect())
    assert [row[1:] for row in rows] == list(map(get_expected_result, texts))


def test_failed_note_is_passed_through_and_logged(
    spark, frame, scans, classifier, tmp_path, caplog
):
    failing_expander = lexicon.AbbreviationExpander(scans["abbreviations"])
    failing_expander._prepare = lambda entries: lambda word: (
        1 / 0 if word == "poison" else None
    )
    cleaner = replace(
        classifier.cleaner, rewriters=[*classifier.cleaner.rewriters, failing_expander]
    )
    texts = [
        b"Had RT. Fine.",
        b"Poison after RT. Fine.",
        b"Had RT. caf\xe9 open",
        None,
        b"",
        b"Poison. Had RT 2x.",
    ]
    store = BatchStore(spark, str(tmp_path))
    notes = [(7, n, None, None, text) for n, text in enumerate(texts)]

    clean_delivery(frame(notes, DELIVERY_SCHEMA).coalesce(1), cleaner, store, RUN_DATE)
    assert sorted(
        store.read("processed", RUN_DATE).select("doc_id", "text", "parse_ok").collect()
    ) == [
        (0, "had radiation therapy", True),
        (1, "Poison after RT. Fine.", False),
        (2, "Had RT. café open", False),
        (3, None, False),
        (4, "", True),
        (5, "had radiation therapy <num>x", True),
    ]
    failures_df = spark.read.parquet(store.path("failed", RUN_DATE)).select(
        "doc_id", "reason", "error_offset"
    )
    assert sorted(failures_df.collect()) == [
        (1, "ZeroDivisionError in Expander", None),
        (2, "not UTF-8", 11),
    ]
    assert "3 cleaned, 2 failed, 1 missing" in caplog.text


@pytest.mark.parametrize("tolerant", [False, True])
def test_raises_when_step_fails_on_every_input(tolerant):
    with pytest.raises(ZeroDivisionError):
        apply_with_error_capture(lambda texts: 1 / 0, pa.array(["a", "b"]), tolerant)


def test_dictionary_operators_handle_invalid_utf8(frame, scans):
    notes_df = frame([(b"radiaton \xff rt",)], "text binary").select(
        F.col("text").cast("string")
    )
    lexicon_df = scans["spelling_lexicon"]
    abbreviations_df = scans["abbreviations"]
    for corrector in (
        lexicon.SpellCorrector(lexicon_df),
        lexicon.SpellCorrector(lexicon_df, max_broadcast=0),
    ):
        assert corrector.rewrite(notes_df).collect() == [("radiation � rt",)]
    for expander in (
        lexicon.AbbreviationExpander(abbreviations_df),
        PhraseExpander(abbreviations_df),
    ):
        assert expander.rewrite(notes_df, count_as="n").collect() == [
            ("radiaton � radiation therapy", 1)
        ]
    assert sorted(lexicon.word_counts(notes_df).collect()) == [
        ("radiaton", 1),
        ("rt", 1),
    ]
