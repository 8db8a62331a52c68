"""End-to-end tests of each operator's CLI, from Parquet input to written output. All rows are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.errors import AnalysisException

from notetriage.llm import (
    alignment,
    chat,
    decontamination,
    exact_copies,
    licenses,
    mixing,
    pieces,
    prefix_trie,
    repeated_spans,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from notetriage.llm.vocabularies import SENTENCEPIECE_MODEL_FILE, tokenizer_file
from tests.llm.made_up import generate_text

FIRST, SECOND = (generate_text(random.Random(seed), 40) for seed in (1, 2))


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes columns as a Parquet table and returns its path."""

    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def output(configure, tmp_path):
    # Commands set the session time zone, so it must be restored after the test.
    configure("spark.sql.session.timeZone", "UTC")
    return str(tmp_path / "output")


def written(folder, *columns):
    return sorted(
        zip(*pq.read_table(folder, columns=list(columns)).to_pydict().values())
    )


def test_warc_write_read_round_trip(stored, output):
    pages_path = stored(
        "pages",
        page_id=[1, 2],
        url=["http://a.example/", None],
        html=["<p>é</p>", None],
    )
    warc.main(["write", pages_path, f"{output}/archives"])
    warc.main(["read", f"{output}/archives", f"{output}/records"])
    assert written(f"{output}/records", "page_id", "payload") == [
        (1, "<p>é</p>".encode()),
        (2, b""),
    ]


def test_removes_repeated_spans(stored, output):
    repeated_spans.main(
        [stored("docs", doc_id=[1, 2], text=[FIRST, f"<{FIRST}>"]), output]
    )
    assert written(output, "doc_id", "kept") == [(1, FIRST.encode()), (2, b"<>")]


def test_exact_dedup_keeps_last_duplicate_and_does_not_overwrite_output(stored, output):
    docs_path = stored("docs", doc_id=[1, 2, 3], text=[FIRST, SECOND, FIRST])
    exact_copies.main([docs_path, output])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        exact_copies.main([docs_path, output])
    assert written(output, "doc_id", "text") == [(2, SECOND), (3, FIRST)]


def test_filters_out_toxic_documents(stored, output):
    rng = random.Random(3)
    ids = list(range(60))
    labels = [int(n % 3 == 0) for n in range(60)]
    texts = [
        generate_text(rng, 20)
        + " you stupid idiot, worthless scum " * label
        + generate_text(rng, 20)
        for label in labels
    ]
    toxicity.main(
        [
            stored("docs", doc_id=ids, text=texts),
            stored("labels", doc_id=ids[:30], toxic=labels[:30]),
            output,
        ]
    )
    assert written(output, "doc_id") == [(n,) for n in ids if not labels[n]]


def test_simhash_keeps_first_near_duplicate(stored, output):
    simhash.main(
        [
            stored(
                "docs",
                doc_id=[1, 2, 3],
                text=[FIRST, SECOND, FIRST.replace(" ", "\t ")],
            ),
            output,
        ]
    )
    assert written(output, "doc_id", "text") == [(1, FIRST), (2, SECOND)]


def test_counts_tokens(stored, output):
    model_path = tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    token_counts.main(
        [stored("docs", doc_id=[1, 2], text=[FIRST, None]), model_path, output]
    )
    expected = len(
        sentencepiece.SentencePieceProcessor(model_file=model_path).encode(FIRST)
    )
    assert written(output, "doc_id", "n_tokens") == [(1, expected), (2, 0)]


def test_license_scan_uses_custom_templates(stored, output):
    docs_path = stored(
        "docs",
        doc_id=[1, 2],
        text=[f"{FIRST} For use in this house only. {SECOND}", SECOND],
    )
    templates_path = stored(
        "templates",
        license=["House"],
        template=["line"],
        text=["for use in this house only"],
    )
    licenses.main([docs_path, output, "--templates", templates_path])
    assert written(output, "doc_id", "licenses") == [(1, ["House"]), (2, [])]


def test_decontamination_drops_documents_or_cuts_spans(stored, output):
    docs_path = stored(
        "docs", doc_id=[1, 2], text=["Quiz: Which planet is red? Mars.", FIRST]
    )
    items_path = stored("items", item_id=[7], text=["which planet is red"])
    decontamination.main([docs_path, items_path, f"{output}/dropped"])
    decontamination.main([docs_path, items_path, f"{output}/cut", "--cut"])
    assert written(f"{output}/dropped", "doc_id", "text") == [(2, FIRST)]
    assert written(f"{output}/cut", "doc_id", "text") == [
        (1, "Quiz: Mars."),
        (2, FIRST),
    ]


def test_mixing_redistributes_excess_from_capped_source(stored, output):
    docs_path = stored(
        "docs",
        doc_id=list(range(6)),
        text=["two words"] * 6,
        source=["books", *["web"] * 4, "spam"],
    )
    mixing.main([docs_path, output, "--weight", "books", "9", "--weight", "web", "1"])
    assert Counter(written(output, "source")) == {("books",): 2, ("web",): 4}


def test_repairs_and_renders_conversation(stored, output):
    turns_path = stored(
        "turns",
        conv_id=[1] * 3,
        turn=[0, 1, 2],
        role=["human", "user", "bot"],
        text=["a", "b", "c"],
    )
    chat.main([turns_path, output])
    assert written(output, "text") == [
        ("<|im_start|>user\na\n\nb<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n",)
    ]


def test_encode_decode_round_trip(stored, output):
    docs_path = stored("docs", doc_id=[1, 2], text=[FIRST, None])
    model_path = tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    pieces.main(["encode", docs_path, model_path, f"{output}/ids", "--add-begin"])
    pieces.main(["decode", f"{output}/ids", model_path, f"{output}/texts"])
    assert written(f"{output}/texts", "doc_id", "text") == [(1, FIRST), (2, "")]


def test_counts_aligned_token_pairs(stored, output):
    tokenizer_paths = map(
        tokenizer_file, [alignment.BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE]
    )
    alignment.main(
        [
            stored("docs", doc_id=[1, 2], text=["the the", "the"]),
            *tokenizer_paths,
            output,
        ]
    )
    assert written(f"{output}/pairs", "n_documents", "is_best") == [(2, True)]


def test_prefix_trie_merges_shared_first_turn_into_one_node(stored, output):
    turns_path = stored(
        "turns",
        conv_id=[1, 2, 2],
        turn=[0, 0, 1],
        role=["user"] * 3,
        text=["Hello", "Hello", "Bye"],
    )
    prefix_trie.main([turns_path, output])
    assert written(f"{output}/nodes", "depth", "n_convs", "saved_tokens") == [
        (0, 2, 5),
        (1, 2, 5),
        (2, 1, 0),
    ]
