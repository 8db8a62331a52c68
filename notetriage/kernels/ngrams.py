"""N-gram counting and TF-IDF weighting for a batch of token lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class NgramOccurrences:
    """All n-grams of up to ``max_tokens`` tokens in a batch of notes, after stop word removal.

    Occurrence ``i`` is ``terms[term_ids[i]]`` in note ``notes[i]``. An n-gram's ID is derived from the
    IDs of its prefix and its last token, so strings are only materialized for distinct terms.
    """

    def __init__(
        self, tokens: pa.ListArray, stop_words: tuple[str, ...], max_tokens: int
    ):
        self.n_notes = len(tokens)
        flat_tokens = tokens.flatten().cast(pa.string())
        is_content = pc.invert(pc.is_in(flat_tokens, pa.array(stop_words, pa.string())))
        token_note_ids = pc.list_parent_indices(tokens).filter(is_content).to_numpy()
        encoded = flat_tokens.filter(is_content).dictionary_encode()
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)

        has_next_token = np.diff(token_note_ids, append=-1) == 0
        ends = np.arange(len(word_ids))
        ngram_ids = word_ids
        ngrams = words
        notes = [token_note_ids]
        term_ids = [word_ids]
        terms = [words]
        for _ in range(1, max_tokens):
            extensible = has_next_token[ends]
            ends = ends[extensible] + 1
            extended = pa.array(
                ngram_ids[extensible] * len(words) + word_ids[ends]
            ).dictionary_encode()
            prefix_ids, last_word_ids = np.divmod(
                extended.dictionary.to_numpy(), len(words)
            )
            ngrams = pc.binary_join_element_wise(
                ngrams.take(prefix_ids), words.take(last_word_ids), " "
            )
            ngram_ids = extended.indices.to_numpy().astype(np.int64)
            notes.append(token_note_ids[ends])
            term_ids.append(ngram_ids + sum(map(len, terms)))
            terms.append(ngrams)
        self.notes = np.concatenate(notes)
        self.term_ids = np.concatenate(term_ids)
        self.terms = pa.concat_arrays(terms)
        self.lengths = np.repeat(
            np.arange(1, max_tokens + 1, dtype=np.int32), list(map(len, terms))
        )

    def per_note(self) -> pa.ListArray:
        """Return ``struct<term, n_tokens, term_count>`` for the distinct terms of each note."""
        notes, ids, counts = _count_pairs(self.notes, self.term_ids)
        fields = {
            "term": self.terms.take(ids),
            "n_tokens": self.lengths[ids],
            "term_count": counts,
        }
        return self._by_note(notes, fields)

    def per_term(self) -> pa.RecordBatch:
        """Return the token count, total count and document frequency of each distinct term."""
        _, ids, _ = _count_pairs(self.notes, self.term_ids)
        return pa.record_batch(
            {
                "term": self.terms,
                "n_tokens": self.lengths,
                "total_count": np.bincount(self.term_ids),
                "df": np.bincount(ids),
            }
        )

    def columns(
        self, marks: dict[str, pa.ListArray], keys: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Return the frequencies and XOR fingerprints of each term, or of each group of terms defined by ``keys``.

        A term or group that occurs ``n`` times in a note XORs in that note's ``n``-th hash from each array in
        ``marks``. Notes with null ``marks`` are ignored.
        """
        keys = np.arange(len(self.terms)) if keys is None else keys
        n_keys = keys.max(initial=-1) + 1
        has_hashes = np.asarray(next(iter(marks.values())).is_valid())[self.notes]
        occurrence_keys = keys[self.term_ids[has_hashes]]
        notes, ids, counts = _count_pairs(self.notes[has_hashes], occurrence_keys)
        stats = {
            "total_count": np.bincount(occurrence_keys, minlength=n_keys),
            "df": np.bincount(ids, minlength=n_keys),
        }
        for name, hash_lists in marks.items():
            stats[name] = np.zeros(n_keys, np.int64)
            hashes = hash_lists.values.take(
                hash_lists.offsets.to_numpy()[notes] + counts - 1
            )
            np.bitwise_xor.at(stats[name], ids, hashes.to_numpy())
        return stats

    def merged_vectors(self, vocabulary: pa.Table) -> list[pa.ListArray]:
        """Return each note's sorted feature indices and their values.

        Terms with the same ``feature`` must have the same ``idf`` and ``share``. Floats are always summed in
        feature order, so identical texts get exactly equal vectors.
        """
        features, first_rows, feature_idx = np.unique(
            vocabulary["feature"].to_numpy(), return_index=True, return_inverse=True
        )
        notes, rows, counts = self._known(vocabulary)
        entries, entry_idx = np.unique(
            notes << 32 | feature_idx[rows], return_inverse=True
        )
        notes, feature_idx = entries >> 32, entries & 0xFFFFFFFF
        idf, share = (
            vocabulary[name].to_numpy()[first_rows][feature_idx]
            for name in ("idf", "share")
        )
        norms = np.sqrt(
            np.bincount(notes, np.bincount(entry_idx, counts * counts) * idf * idf)
        )
        values = np.bincount(entry_idx, counts) * idf * share / norms[notes]
        offsets = np.searchsorted(notes, np.arange(self.n_notes + 1))
        return [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (features[feature_idx], values)
        ]

    def weights(self, model: pa.Table) -> pa.ListArray:
        """Return ``struct<term, weight, contribution>`` for the in-vocabulary terms of each note."""
        notes, rows, _, weights = self._unit_weights(model)
        contributions = weights * model["coefficient"].to_numpy()[rows]
        terms = model["term"].combine_chunks().take(rows)
        return self._by_note(
            notes, {"term": terms, "weight": weights, "contribution": contributions}
        )

    def totals(self, model: pa.Table) -> pa.StructArray:
        """Return each note's summed contributions, total term count and in-vocabulary term count."""
        notes, rows, counts, weights = self._unit_weights(model)
        contributions = weights * model["coefficient"].to_numpy()[rows]
        sums = [
            np.bincount(notes, contributions, self.n_notes).astype(np.float64),
            np.bincount(self.notes, minlength=self.n_notes),
            np.bincount(notes, counts, self.n_notes).astype(np.int64),
        ]
        return pa.StructArray.from_arrays(sums, ["pull", "n_terms", "n_known"])

    def vectors(self, vocabulary: pa.Table, width: int) -> pa.StructArray:
        """Return a sparse vector per note, summing ``weight * share`` of its in-vocabulary terms by ``feature``."""
        notes, rows, _, weights = self._unit_weights(vocabulary)
        entries, entry_idx = np.unique(
            notes << 32 | vocabulary["feature"].to_numpy()[rows], return_inverse=True
        )
        values = np.bincount(entry_idx, weights * vocabulary["share"].to_numpy()[rows])
        offsets = np.searchsorted(entries >> 32, np.arange(self.n_notes + 1))
        indices, values = (
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (entries & 0xFFFFFFFF, values)
        )
        return build_sparse_vectors(indices, values, width)

    def _known(self, model: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Entries are sorted by model row, so a note's sums do not depend on the rest of its batch.
        model_rows = (
            pc.index_in(self.terms, model["term"])
            .fill_null(-1)
            .to_numpy()[self.term_ids]
        )
        return _count_pairs(self.notes[model_rows >= 0], model_rows[model_rows >= 0])

    def _unit_weights(self, model: pa.Table) -> tuple[np.ndarray, ...]:
        notes, rows, counts = self._known(model)
        tfidf = counts * model["idf"].to_numpy()[rows]
        norms = np.sqrt(np.bincount(notes, tfidf * tfidf))[notes]
        return (
            notes,
            rows,
            counts,
            np.divide(tfidf, norms, out=np.zeros_like(tfidf), where=norms > 0),
        )

    def _by_note(self, notes: np.ndarray, fields: dict) -> pa.ListArray:
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(notes, np.arange(self.n_notes + 1)), entries
        )


def build_sparse_vectors(
    indices: pa.ListArray, values: pa.ListArray, width: int
) -> pa.StructArray:
    """Build vectors in the ``pyspark.ml`` storage format, where type 0 means sparse."""
    list_types = {"indices": pa.list_(pa.int32()), "values": pa.list_(pa.float64())}
    fields = [
        pa.field("type", pa.int8(), nullable=False),
        pa.field("size", pa.int32()),
        *pa.struct(list_types),
    ]
    columns = np.zeros(len(indices), np.int8), np.full(len(indices), width, np.int32)
    return pa.StructArray.from_arrays(
        [*columns, *map(pc.cast, (indices, values), list_types.values())], fields=fields
    )


def remap_features(
    indices: pa.ListArray, values: pa.ListArray, mapping: pa.Table
) -> pa.StructArray:
    """Reindex, rescale and L2-normalize sparse vectors, dropping unmapped features.

    ``mapping`` has the columns ``(earlier, feature, factor)`` and must be sorted by ``earlier``, the old index.
    """
    old_features, new_features, factors = (
        column.to_numpy() for column in mapping.columns
    )
    flat_indices = indices.flatten().to_numpy()
    rows = np.searchsorted(old_features, flat_indices)
    is_mapped = np.append(old_features, -1)[rows] == flat_indices
    notes = np.repeat(np.arange(len(indices)), indices.value_lengths())[is_mapped]
    rows = rows[is_mapped]
    scaled = values.flatten().to_numpy()[is_mapped] * factors[rows]
    order = np.argsort(notes << 32 | new_features[rows])
    columns = (
        new_features[rows],
        scaled / np.sqrt(np.bincount(notes, scaled * scaled))[notes],
    )
    offsets = np.searchsorted(notes, np.arange(len(indices) + 1))
    list_arrays = [
        pa.ListArray.from_arrays(offsets, column[order]) for column in columns
    ]
    return pa.StructArray.from_arrays(list_arrays, ["indices", "values"])


def _count_pairs(
    notes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct ``(note, id)`` pairs in ascending order, with their counts."""
    pairs, counts = np.unique(notes << 32 | ids, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
