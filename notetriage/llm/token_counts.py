"""Count SentencePiece BPE tokens without materializing the token lists."""

from __future__ import annotations

import argparse
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.llm import ragged
from notetriage.llm.corpus import ensure_parallelism, text_or_empty
from notetriage.llm.merging import PairMerger
from notetriage.llm.vocabularies import (
    NORMAL,
    SENTENCEPIECE_MODEL_FILE,
    SPACE_MARKER,
    piece_model,
    read_tokenizer,
    tokenizer_file,
)
from notetriage.session import SESSION_DEFAULTS

CONTEXT_TOKENS = 4096


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(
        ensure_parallelism(docs),
        tokenizer_file(SENTENCEPIECE_MODEL_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` per input row, matching the sentencepiece library's counts.

    No BOS or EOS token is added, and strings such as ``<s>`` are treated as plain text. The library is
    used only for normalization; BPE merges are vectorized over the distinct words of each batch. No
    shuffle is required. ``model_file`` is read on the driver and broadcast to the executors.

    Null or empty text has zero tokens, and invalid UTF-8 bytes count as replacement characters.
    Long texts and words are neither truncated nor special-cased. IDs do not affect the counts, other
    columns are ignored, and empty input produces an empty result.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        build_counting_tables(read_tokenizer(model_file))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return texts.mapInArrow(
        partial(count_rows, tables=tables), "doc_id long, n_bytes long, n_tokens long"
    )


def build_counting_tables(serialized: bytes) -> dict:
    """Build the ``TokenCounter`` arguments for a SentencePiece model as a broadcastable dict."""
    model = piece_model(serialized)
    return {
        "serialized": serialized,
        "merges": model.merges,
        "piece_count": np.count_nonzero(model.kinds == NORMAL),
        "byte_fallback": model.byte_fallback,
    }


def count_rows(batches: Iterable[pa.RecordBatch], tables) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_tokens``. ``tables`` is the broadcast result of ``build_counting_tables``."""
    counter = None
    for batch in ragged.split_batches(batches):
        counter = counter or TokenCounter(**tables.value)
        counts = counter.count(batch["text"].to_pylist())
        yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))


class TokenCounter:
    """Counts tokens by applying vectorized BPE merges to all pre-tokens in a batch."""

    def __init__(
        self, serialized: bytes, merges: dict, piece_count: int, byte_fallback: bool
    ):
        self._normalize = sentencepiece.SentencePieceProcessor(
            model_proto=serialized
        ).normalize
        self._merger = PairMerger(**merges)
        self._piece_count = piece_count
        self._byte_fallback = byte_fallback

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text. Each distinct pre-token is merged only once."""
        normalized = [
            self._normalize(text).replace(SPACE_MARKER, " ") for text in texts
        ]
        data, offsets = ragged.to_flat_bytes(pa.array(normalized, pa.large_string()))
        word_starts = self._merger.word_starts(data, offsets)
        pre_tokens = ragged.to_binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        tokens_per_word = self._count_distinct(pre_tokens.dictionary)[
            pre_tokens.indices.to_numpy()
        ]
        return np.diff(
            ragged.lengths_to_offsets(tokens_per_word)[
                np.searchsorted(word_starts, offsets)
            ]
        )

    def _count_distinct(self, pre_tokens: pa.Array) -> np.ndarray:
        symbols, byte_offsets, offsets = self._merger.merge(pre_tokens)
        # Out-of-vocabulary characters count as one token per UTF-8 byte with byte fallback, otherwise one per run.
        is_unknown = symbols >= self._piece_count
        if self._byte_fallback:
            tokens_per_symbol = np.where(is_unknown, np.diff(byte_offsets), 1)
        else:
            tokens_per_symbol = ~(is_unknown & np.roll(is_unknown, 1))
            tokens_per_symbol[offsets[:-1]] = True
        return np.diff(ragged.lengths_to_offsets(tokens_per_symbol)[offsets])


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Count the tokens of every document.")
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument("model", help="file of a SentencePiece BPE model")
    parser.add_argument("output", help="new folder for the counts")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("token_counts")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    count_tokens(docs, args.model).write.parquet(args.output)


if __name__ == "__main__":
    main()
