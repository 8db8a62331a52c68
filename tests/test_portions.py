"""Test that chunking keeps working memory bounded for large batches. All texts are synthetic."""

import tracemalloc

import pyarrow as pa

from notetriage.kernels.words import replace_words


def test_replace_words_peak_memory_is_below_batch_size():
    texts = pa.array(["a b, " * 200, None, "", "é a"] * 20_000)
    tracemalloc.start()
    try:
        result = replace_words(texts, {"a": "c"}.get)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result.field("text").to_pylist() == ["c b, " * 200, None, "", "é c"] * 20_000
    assert result.field("n_replaced").to_pylist() == [200, 0, 0, 1] * 20_000
    assert peak < texts.nbytes


def test_scores_are_independent_of_chunk_size(scans, classifier, monkeypatch):
    notes_df = scans["clinical_notes"].select("text")
    expected = classifier.classify(notes_df).collect()
    monkeypatch.setattr("notetriage.functions.tokens._TOKENS_AT_ONCE", 1)
    assert classifier.classify(notes_df).collect() == expected
