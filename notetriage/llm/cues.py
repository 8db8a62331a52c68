"""Toxicity cue detection using built-in lexicons, regex patterns and lexicons learned from labelled texts.

Every word and stem in the labelled examples is scored, and all that meet the threshold are kept. No
examples are dropped. Instead, each group of near-duplicates has a total weight of 1, because otherwise
every word of a heavily duplicated toxic text would look like a cue.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from notetriage.llm import ragged
from notetriage.llm.corpus import skew_safe_left_join, with_group_totals
from notetriage.llm.simhash import connected_components
from notetriage.operators.dictionaries import materialize_join_side
from notetriage.sources.scratch import ScratchTable, scratch_scope

# Common abusive terms in English, German, French and Spanish. A trailing asterisk matches any suffix.
BUILTIN_LEXICONS = {
    "insults": """
        asshole bastard bitch clown coward cretin creep dimwit dumb dumbass fool freak halfwit idiot*
        imbecile jerk liar loser losers lunatic moron* nitwit pathetic psycho stupid twit
        arschloch depp dummkopf trottel versager vollidiot
        abruti connard connasse crétin imbécile salaud
        cabrón estúpido gilipollas imbécil pendejo
    """.split(),
    "contempt": """
        degenerate despicable disgusting filth filthy garbage parasite parasites repulsive scum scumbag
        subhuman trash vermin vile worthless
        abschaum gesindel ungeziefer widerlich
        ordure pourriture racaille vermine
        asqueroso escoria
    """.split(),
    "profanity": """
        bullshit crap cunt damn dickhead fuck* goddamn motherfucker piss shit shitty wanker
        scheiße verdammt wichser
        merde putain
        joder mierda
    """.split(),
}

# Regexes (RE2 syntax) for abuse that single-word lookups cannot detect.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are)?(?: such| so| an?| absolute| complete)* (?:idiot|moron|loser|stupid|fool)",
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|(?:'m| am|'re| are) going to) (?:kill|hurt|beat|destroy|shoot) you",
    "dismissal": r"(?i)\b(?:kill yourself|go to hell|drop dead|shut (?:the \w+ )?up|nobody (?:likes|wants) you)\b",
    "masked_word": r"(?i)\b(?:f[*#@$%]{1,3}(?:c?k|ing)|sh[*#@$%!1]t|b[*#@$%!1]tch|a[*#@$%]{2}hole)",
    "shouting": r"(?:\b[A-Z]{2,} ){3}[A-Z]{2,}!|[a-zA-Z]!{3}",
}

ALL_LEXICONS = "all_lexicons"
LEXICON_NAMES = (*BUILTIN_LEXICONS, "sure_words", "likely_words", "stems", ALL_LEXICONS)

MAX_BROADCAST_BYTES = 4 << 20

# Minimum Jaccard similarity for near-duplicates, and the shingle size in words.
SIMILARITY, SHINGLE_WORDS = 0.8, 5
# Two texts at the similarity threshold match in at least one MinHash band with probability 0.985.
_BANDS, _ROWS_PER_BAND = 8, 4

# z-score for the Wilson lower bound of a cue's toxic rate.
_CONFIDENCE_FACTOR = 2.0
# Thresholds on that lower bound, rescaled so that the base toxic rate is 0 and the maximum is 1.
# A cue must reach _LIKELY to be included, and a word must reach _SURE to go into ``sure_words``.
_LIKELY, _SURE = 0.25, 0.5

# A stem ends with this marker and matches every word with that prefix.
STEM_MARKER = "*"
STEM_LENGTHS = (3, 4, 5, 6, 7)

_ASCII_SEPARATORS_AS_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_TYPOGRAPHIC_PUNCTUATION = "¡¿«»‘’‚“”„–—…"


class Lexicons:
    """Built-in lexicons plus toxic words and stems learned from distinct ``(key, text, toxic)`` examples.

    A cue's toxic rate is the fraction of its occurrences that are in toxic examples. Cues are scored by
    the Wilson lower bound of that rate, using the number of examples containing the cue as the sample
    size. Repetition helps distinguish abuse from quotation, but a single text that repeats a line must
    not create a cue, so n occurrences in one text count as 1 + log2(n).

    ``learned`` is a DataFrame of ``(lexicon, cue)`` rows.
    """

    def __init__(self, examples: DataFrame):
        with scratch_scope() as scope:
            weighted = with_near_duplicate_weights(examples).select(
                "text", "toxic", "weight"
            )
            batch_counts = weighted.mapInArrow(
                count_cues,
                "cue string, examples double, uses double, toxic_uses double",
            )
            # Round the sums so that they do not depend on floating-point summation order.
            sums = (
                F.round(F.sum(name), 6).alias(name) for name in batch_counts.columns[1:]
            )
            counts = ScratchTable(
                batch_counts.groupBy("cue").agg(*sums),
                usual_share=F.try_divide(F.sum("toxic_uses"), F.sum("uses")),
            )
            rate = F.col("toxic_uses") / F.col("uses")
            n = F.col("examples")
            z = _CONFIDENCE_FACTOR
            lower_bound = (
                rate * n + z * z / 2 - z * F.sqrt(rate * (1 - rate) * n + z * z / 4)
            ) / (n + z * z)
            base_rate = counts.totals["usual_share"] or 0.0
            score = F.try_divide(lower_bound - base_rate, F.lit(1 - base_rate))
            word_lexicon = F.when(score >= _SURE, "sure_words").otherwise(
                "likely_words"
            )
            lexicon = (
                F.when(F.col("cue").endswith(STEM_MARKER), "stems")
                .otherwise(word_lexicon)
                .alias("lexicon")
            )
            selected_cues = counts.rows.filter(score >= _LIKELY).select(lexicon, "cue")
            cue_table = scope.keep(
                ScratchTable(
                    selected_cues, n_bytes=F.zeroifnull(F.sum(F.octet_length("cue")))
                )
            )
        self.learned = cue_table.rows
        self._n_bytes = cue_table.totals["n_bytes"]

    def evidence(
        self, texts: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``(key, n_words, cues, hits)`` for each ``(key, text)`` row, as in ``extract_evidence``.

        If the learned cues total at most ``max_broadcast_bytes``, they are broadcast to avoid a shuffle.
        Otherwise they are joined to the tokenized texts, with the same result.
        """
        if self._n_bytes > max_broadcast_bytes:
            return self._joined_evidence(texts)
        lexicons = {
            name: list(BUILTIN_LEXICONS.get(name, ())) for name in LEXICON_NAMES
        }
        for lexicon, cue in self.learned.collect():
            lexicons[lexicon].append(cue)
        return _scan_texts(
            texts, lexicons | {ALL_LEXICONS: sorted(set().union(*lexicons.values()))}
        )

    def _joined_evidence(self, texts: DataFrame) -> DataFrame:
        builtin_entries = [
            (name, cue) for name, cues in BUILTIN_LEXICONS.items() for cue in cues
        ]
        entries = self.learned.union(
            texts.sparkSession.createDataFrame(builtin_entries, self.learned.schema)
        )
        by_cue = entries.groupBy("cue").agg(
            F.array_append(F.collect_set("lexicon"), ALL_LEXICONS).alias("lexicons")
        )
        schema = (
            texts.select("key")
            .schema.add("word", StringType())
            .add("uses", IntegerType())
        )
        word_counts = ScratchTable(
            texts.mapInArrow(count_words, schema).distinct()
        ).rows

        word = F.col("word")
        stems = (
            F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit(STEM_MARKER)))
            for n in STEM_LENGTHS
        )
        forms = (
            word_counts.select(word)
            .distinct()
            .withColumn("cue", F.explode(F.array_compact(F.array(word, *stems))))
        )
        matches = skew_safe_left_join(forms, by_cue, "cue", spread_by="word").dropna()
        by_word = matches.groupBy("word").agg(
            F.flatten(F.collect_list("lexicons")).alias("lexicons")
        )
        cues = skew_safe_left_join(
            word_counts, by_word, "word", spread_by="key"
        ).dropna(subset="lexicons")
        lexicon_hits = cues.groupBy("key").agg(
            F.flatten(F.collect_list(F.array_repeat("word", F.col("uses")))).alias(
                "cues"
            ),
            *(
                F.sum(F.when(F.array_contains("lexicons", name), F.col("uses"))).alias(
                    name
                )
                for name in LEXICON_NAMES
            ),
        )
        hits = F.struct(
            *(F.zeroifnull(name).alias(name) for name in LEXICON_NAMES), "hits.*"
        ).alias("hits")
        pattern_hits = _scan_texts(texts, {ALL_LEXICONS: []}).withColumn(
            "hits", F.col("hits").dropFields(ALL_LEXICONS)
        )
        joined = pattern_hits.drop("cues").join(lexicon_hits, "key", "left")
        return joined.select(
            "key", "n_words", F.coalesce("cues", F.array()).alias("cues"), hits
        )


def _scan_texts(texts: DataFrame, lexicons: dict[str, list[str]]) -> DataFrame:
    lexicons_bc = texts.sparkSession.sparkContext.broadcast(lexicons)
    hits_type = StructType(
        [StructField(name, LongType()) for name in (*lexicons, *PATTERNS)]
    )
    schema = (
        texts.select("key")
        .schema.add("n_words", LongType())
        .add("cues", ArrayType(StringType()))
    )
    return texts.mapInArrow(
        lambda batches: extract_evidence(batches, lexicons_bc.value, PATTERNS),
        schema.add("hits", hits_type),
    )


def with_near_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column equal to 1 / the size of each row's near-duplicate group.

    Rows must have a unique ``key`` and a ``text``. Each text is compared with the first text in each of
    its MinHash LSH buckets by the exact Jaccard similarity of their shingles, so sharing a line or
    passage is not enough to make two texts near-duplicates.
    """
    nodes = examples.withColumn("node", F.xxhash64("key"))
    texts = nodes.select("node", "text")
    sketches = ScratchTable(
        texts.mapInArrow(
            sketch_texts, "node long, shingles array<int>, bands array<long>"
        )
    ).rows
    node_bands = sketches.select("node", F.explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("first"), F.count("*").alias("texts")
    )
    bucketed = skew_safe_left_join(
        node_bands, buckets.filter(F.col("texts") > 1), "band", spread_by="node"
    )
    candidates = materialize_join_side(
        bucketed.filter(F.col("first") < F.col("node"))
        .select("node", "first")
        .distinct()
    )

    node_shingles = sketches.select("node", "shingles")
    representatives = node_shingles.toDF("first", "theirs").join(
        candidates, "first", "left_semi"
    )
    pairs = skew_safe_left_join(
        node_shingles.join(candidates, "node"),
        representatives,
        "first",
        spread_by="node",
    )
    n_shared = F.size(F.array_intersect("shingles", "theirs"))
    edges = pairs.filter(
        n_shared / (F.size("shingles") + F.size("theirs") - n_shared) >= SIMILARITY
    )
    components = connected_components(edges.select("node", "first")).withColumn(
        "one", F.lit(1)
    )
    group_sizes = with_group_totals(
        components, "component", spread_by="node", copies=(F.sum, "one")
    )
    weights = materialize_join_side(
        group_sizes.select("node", (1 / F.col("copies")).alias("weight"))
    )
    return nodes.join(weights, "node", "left").fillna(1.0, "weight").drop("node")


def sketch_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the distinct hashed ``shingles`` and MinHash ``bands`` of each ``(node, text)`` row that has words."""
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=_BANDS * _ROWS_PER_BAND, dtype=np.uint64
        )
        | 1
    )
    for batch in ragged.split_batches(batches):
        row_ids, word_ids, vocab = _split(batch["text"])
        if not len(row_ids):
            continue
        vocab_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocab.cast(pa.binary()).to_pylist()), np.uint64
        )
        padded_hashes = np.pad(vocab_hashes[word_ids], (0, SHINGLE_WORDS))
        padded_row_ids = np.pad(row_ids, (0, SHINGLE_WORDS), constant_values=-1)
        hashes = np.zeros(len(row_ids), np.uint64)
        for offset in range(SHINGLE_WORDS):
            in_same_row = padded_row_ids[offset : offset + len(row_ids)] == row_ids
            hashes = (
                hashes + padded_hashes[offset : offset + len(row_ids)] * in_same_row
            ) * ragged.GOLDEN_RATIO_64
        # A text shorter than SHINGLE_WORDS words produces a single shingle.
        is_shingle_start = in_same_row | ragged.run_start_mask(row_ids)
        pairs = np.sort(
            row_ids[is_shingle_start].astype(np.uint64) << 32
            | hashes[is_shingle_start] >> 32
        )
        pairs = pairs[ragged.run_start_mask(pairs)]
        row_starts, shingles = (
            np.flatnonzero(ragged.run_start_mask(pairs >> 32)),
            pairs & 0xFFFFFFFF,
        )
        minhashes = np.stack(
            [
                np.minimum.reduceat(shingles * multiplier, row_starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        bands = minhashes.reshape(-1, _ROWS_PER_BAND).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "node": batch["node"].take(pairs[row_starts] >> 32),
                "shingles": ragged.to_list_array(
                    shingles.astype(np.int32), np.append(row_starts, len(pairs))
                ),
                "bands": ragged.to_list_array(
                    bands, _BANDS * np.arange(len(row_starts) + 1)
                ),
            }
        )


def count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(text, toxic, weight)`` into partial ``(cue, examples, uses, toxic_uses)`` per word and stem."""
    for batch in ragged.split_batches(batches):
        row_ids, word_ids, vocab = _split(batch["text"])
        toxic = batch["toxic"].to_numpy()
        weight = batch["weight"].to_numpy()
        for form in (vocab, *_extract_stems(vocab)):
            cues = form.dictionary_encode(null_encoding="encode")
            cue_ids = cues.indices.to_numpy().astype(np.int64)[word_ids]
            pairs, term_counts = np.unique(cue_ids << 32 | row_ids, return_counts=True)
            rows = pairs & 0xFFFFFFFF
            uses = weight[rows] * (1 + np.log2(term_counts))
            metrics = {
                "examples": weight[rows],
                "uses": uses,
                "toxic_uses": uses * toxic[rows],
            }
            n_cues = len(cues.dictionary)
            sums = {
                name: np.bincount(pairs >> 32, values, n_cues).astype(float)
                for name, values in metrics.items()
            }
            yield pa.record_batch({"cue": cues.dictionary, **sums}).filter(
                sums["uses"] > 0
            ).drop_null()


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each distinct word in each ``(key, text)`` row, yielding ``(key, word, uses)``."""
    for batch in ragged.split_batches(batches):
        row_ids, word_ids, vocab = _split(batch["text"])
        vocab = vocab.dictionary_encode()
        pairs, counts = np.unique(
            row_ids.astype(np.int64) << 32 | vocab.indices.to_numpy()[word_ids],
            return_counts=True,
        )
        columns = [
            batch["key"].take(pairs >> 32),
            vocab.dictionary.take(pairs & 0xFFFFFFFF),
            counts.astype(np.int32),
        ]
        yield pa.record_batch(columns, ["key", "word", "uses"])


def extract_evidence(
    batches: Iterable[pa.RecordBatch],
    lexicons: Mapping[str, Sequence[str]],
    patterns: Mapping[str, str],
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with ``n_words``, ``cues`` and ``hits`` (the match count for each lexicon and pattern).

    ``cues`` lists the words matched by any lexicon, including duplicates.
    """
    lexicon_arrays = {
        name: pa.array(lexicon, pa.string()) for name, lexicon in lexicons.items()
    }
    has_stems = {
        name: any(entry.endswith(STEM_MARKER) for entry in lexicon)
        for name, lexicon in lexicons.items()
    }
    for batch in ragged.split_batches(batches):
        row_ids, word_ids, vocab = _split(batch["text"])
        stems = _extract_stems(vocab)
        match_masks = {
            name: np.any(
                [
                    pc.is_in(form, entries)
                    for form in ([vocab, *stems] if has_stems[name] else [vocab])
                ],
                0,
            )
            for name, entries in lexicon_arrays.items()
        }
        cue_positions = np.flatnonzero(
            np.any(list(match_masks.values()), axis=0)[word_ids]
        )
        hits = {
            name: np.bincount(
                row_ids[cue_positions[mask[word_ids[cue_positions]]]],
                minlength=batch.num_rows,
            )
            for name, mask in match_masks.items()
        }
        for name, pattern in patterns.items():
            hits[name] = pc.count_substring_regex(batch["text"], pattern).cast(
                pa.int64()
            )
        row_offsets = np.searchsorted(
            row_ids[cue_positions], np.arange(batch.num_rows + 1)
        )
        yield (
            batch.drop_columns("text")
            .append_column(
                "n_words", pa.array(np.bincount(row_ids, minlength=batch.num_rows))
            )
            .append_column(
                "cues",
                ragged.to_list_array(vocab.take(word_ids[cue_positions]), row_offsets),
            )
            .append_column(
                "hits", pa.StructArray.from_arrays(list(hits.values()), list(hits))
            )
        )


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts, returning each token's row index, its vocabulary index, and the lowercase vocabulary."""
    data, offsets = ragged.to_flat_bytes(pc.utf8_lower(texts))
    normalized = ragged.to_binary_array(
        _ASCII_SEPARATORS_AS_SPACES[data], offsets
    ).view(pa.string())
    token_lists = pc.utf8_split_whitespace(normalized)
    encoded = token_lists.flatten().dictionary_encode()
    vocab = pc.utf8_trim(encoded.dictionary, _TYPOGRAPHIC_PUNCTUATION)
    word_ids = encoded.indices.to_numpy()
    is_nonempty = (pc.binary_length(vocab).to_numpy() > 0)[word_ids]
    return (
        pc.list_parent_indices(token_lists).to_numpy()[is_nonempty],
        word_ids[is_nonempty],
        vocab,
    )


def _extract_stems(words: pa.Array) -> list[pa.Array]:
    """Return one array of stems per stem length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.utf8_replace_slice(words, length, 1 << 30, STEM_MARKER)
        for length in STEM_LENGTHS
    )
    return [
        pc.if_else(pc.greater_equal(lengths, length), stem, None)
        for length, stem in zip(STEM_LENGTHS, stems)
    ]
