"""Block-wise lookups against a table too large to broadcast, for rows that each need many of its entries.

Rows are hash-partitioned into blocks that fit in one task. Each block's distinct keys are joined to the lookup
table, and the matches are cogrouped with the block. This avoids exploding and re-aggregating rows. It also avoids
skew, because a hot key is shuffled once per block rather than once per row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from notetriage.functions.tokens import word_tokens
from notetriage.kernels.ngrams import NgramOccurrences
from notetriage.operators.dictionaries import disable_broadcast
from notetriage.settings import TextSettings
from notetriage.sources.scratch import ScratchTable

BLOCK_ID_COLUMN = "_block"

# Counting n-grams takes about 500 bytes of memory per token.
_TOKENS_PER_BLOCK = 1 << 18
_ENTRIES_PER_BLOCK = 1 << 20


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Replace ``parsed_text`` with a ``_tokens`` array column."""
    return documents.withColumn("_tokens", word_tokens(F.col("parsed_text"))).drop(
        "parsed_text"
    )


def assign_token_blocks(notes: DataFrame) -> DataFrame:
    """Add ``BLOCK_ID_COLUMN``. The input must be materialised, distinct and have a ``_tokens`` column."""
    return _assign_blocks(notes, "_tokens", _TOKENS_PER_BLOCK)


def map_with_block_matches(
    df: DataFrame,
    matches: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the ``output_ddl`` columns, computed by ``func`` from them and the block's matches."""
    passthrough_schema = df.drop(BLOCK_ID_COLUMN, *input_cols).schema
    result_schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    passthrough_cols = passthrough_schema.names
    result_cols = result_schema.names

    def process_block(block: pa.Table, block_matches: pa.Table) -> pa.Table:
        outputs = func(
            *(block[name].combine_chunks() for name in input_cols),
            block_matches.drop_columns(BLOCK_ID_COLUMN),
        )
        return pa.table(
            [*block.select(passthrough_cols).columns, *outputs], result_cols
        )

    return (
        df.groupBy(BLOCK_ID_COLUMN)
        .cogroup(matches.groupBy(BLOCK_ID_COLUMN))
        .applyInArrow(process_block, result_schema)
    )


def map_with_term_table(
    documents: DataFrame,
    lookup_df: DataFrame,
    settings: TextSettings,
    func: Callable[[NgramOccurrences, pa.Table], Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``parsed_text`` with the result of ``func`` on its terms and their lookup rows, sorted by ``term``."""
    blocks = assign_token_blocks(ScratchTable(tokenize_documents(documents)).rows)
    stop_words = settings.stop_words
    max_tokens = settings.max_tokens

    def extract_keys(block: pa.Table) -> pa.Table:
        terms = NgramOccurrences(
            block["_tokens"].combine_chunks(), stop_words, max_tokens
        ).terms
        return pa.table(
            {
                BLOCK_ID_COLUMN: pa.repeat(block[BLOCK_ID_COLUMN][0], len(terms)),
                "term": terms,
            }
        )

    def apply_sorted(tokens: pa.Array, matches: pa.Table) -> Sequence[pa.Array]:
        return func(
            NgramOccurrences(tokens, stop_words, max_tokens), matches.sort_by("term")
        )

    block_keys = (
        blocks.select(BLOCK_ID_COLUMN, "_tokens")
        .groupBy(BLOCK_ID_COLUMN)
        .applyInArrow(extract_keys, f"{BLOCK_ID_COLUMN} long, term string")
    )
    return map_with_block_matches(
        blocks,
        block_keys.join(disable_broadcast(lookup_df), "term"),
        ["_tokens"],
        apply_sorted,
        output_ddl,
    )


def map_with_feature_table(
    vectors: DataFrame,
    lookup_df: DataFrame,
    func: Callable[..., Sequence[pa.Array]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``indices`` and ``values`` with the result of ``func`` on them and their matching lookup rows.

    The first column of ``lookup_df`` is the feature index. It is the join key, and ``func`` gets the rows sorted by it.
    """
    blocks = _assign_blocks(vectors, "indices", _ENTRIES_PER_BLOCK)
    join_key = lookup_df.columns[0]

    def extract_keys(block: pa.Table) -> pa.Table:
        features = pc.unique(pc.list_flatten(block["indices"])).cast(pa.int64())
        return pa.table(
            {
                BLOCK_ID_COLUMN: pa.repeat(block[BLOCK_ID_COLUMN][0], len(features)),
                join_key: features,
            }
        )

    def apply_sorted(
        indices: pa.Array, values: pa.Array, matches: pa.Table
    ) -> Sequence[pa.Array]:
        return func(indices, values, matches.sort_by(join_key))

    block_keys = (
        blocks.select(BLOCK_ID_COLUMN, "indices")
        .groupBy(BLOCK_ID_COLUMN)
        .applyInArrow(extract_keys, f"{BLOCK_ID_COLUMN} long, {join_key} long")
    )
    return map_with_block_matches(
        blocks,
        block_keys.join(disable_broadcast(lookup_df), join_key),
        ["indices", "values"],
        apply_sorted,
        output_ddl,
    )


def _assign_blocks(df: DataFrame, array_col: str, block_size: int) -> DataFrame:
    """Hash rows into blocks of up to about ``block_size`` array elements, or smaller ones if cores would be idle."""
    (total_size,) = df.agg(F.sum(F.zeroifnull(F.array_size(array_col)) + 1)).first()
    min_blocks = (total_size or 1) / block_size
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(max(min_blocks, min(8 * min_blocks, 2 * n_cores)))
    return df.withColumn(
        BLOCK_ID_COLUMN, F.pmod(F.xxhash64(*df.columns), F.lit(n_blocks))
    )
