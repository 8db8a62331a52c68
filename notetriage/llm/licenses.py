"""Detect license notices in text using only DataFrame functions.

Candidates are generated with MinHash LSH over overlapping windows of each text: a band collision with
a template window identifies the template and its approximate position. Each candidate is verified by
shingle containment, the fraction of the template's shingles found at that position. The license name
and version must match word for word. Templates are broadcast, so only matches are shuffled.
"""

from __future__ import annotations

import argparse
import json
import math
import random
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notetriage.errors import ConfigurationError
from notetriage.functions.arrays import with_pushdown_barrier
from notetriage.llm.corpus import (
    ALPHANUMERIC_WORD,
    ascii_lower,
    document_key,
    ensure_parallelism,
    shingles,
    text_or_empty,
)
from notetriage.session import SESSION_DEFAULTS
from notetriage.sources.scratch import ScratchTable

# Limit hashes and multipliers to 31 bits so their products cannot overflow a long.
_HASH_BITS = 31
_HASH_MASK = (1 << _HASH_BITS) - 1
_MAX_BANDS = 1000

# Tokenize a version number as one word and drop a trailing ".0": "2.0" matches "2", but neither matches "2.1".
_WORD_PATTERN = (
    rf"({ALPHANUMERIC_WORD}+(?:(?<=[0-9])\.0*+[1-9][0-9]*+)*+)(?:(?<=[0-9])\.0++)?"
)

# Full names of the GNU licenses and Creative Commons terms, as they appear in notices.
_GNU_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License",
    "GPL-1.0": "GNU General Public License",
    "GPL-2.0": "GNU General Public License",
    "GPL-3.0": "GNU General Public License",
    "LGPL-2.0": "GNU Library General Public License",
    "LGPL-2.1": "GNU Lesser General Public License",
    "LGPL-3.0": "GNU Lesser General Public License",
}
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")
_SPDX_IDENTIFIERS = (
    *_GNU_NAMES,
    *"Apache-2.0 BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause".split(),
    *"CC0-1.0 ISC MIT MIT-0 MPL-2.0 Unlicense".split(),
)

# Boilerplate shared by several licenses.
_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the [{} as]
    published by the Free Software Foundation, either [version {}] of the License, or (at your option)
    any later version."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the"""
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software"""

# (license, notice type, template text). Licenses use their SPDX identifier where one exists. Brackets
# mark the required phrases that distinguish a license from similar ones.
NOTICES = (
    *(
        (license_id, "tag", f"[SPDX-License-Identifier: {license_id}]")
        for license_id in _SPDX_IDENTIFIERS
    ),
    *(
        (
            license_id,
            notice_type,
            template.format(full_name, license_id.partition("-")[2]),
        )
        for license_id, full_name in _GNU_NAMES.items()
        for notice_type, template in (
            ("name", "[{}, version {}]"),
            ("name", "[{} v{}]"),
            ("header", _GNU_HEADER),
        )
    ),
    *(
        (f"CC-{terms}-{version}", "name", f"[{name_variant} {version}]")
        for terms, full_name in _CREATIVE_COMMONS_NAMES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for name_variant in (
            f"CC {terms}",
            f"Creative Commons {full_name if version == '4.0' else full_name.replace('Derivatives', 'Derivs')}",
        )
    ),
    ("Apache-2.0", "name", "[Apache License, Version 2.0]"),
    ("Apache-2.0", "name", "[Apache License 2.0]"),
    (
        "Apache-2.0",
        "header",
        """Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    ),
    (
        "BSD-2-Clause",
        "grant",
        f"{_BSD_GRANT} [distribution. THIS SOFTWARE] IS PROVIDED BY",
    ),
    ("BSD-3-Clause", "grant", f"{_BSD_GRANT} distribution. 3. [Neither the] name of"),
    (
        "BSD-4-Clause",
        "grant",
        f"{_BSD_GRANT} distribution. 3. [All advertising materials] mentioning features",
    ),
    ("CC0-1.0", "name", "[CC0 1.0 Universal]"),
    (
        "ISC",
        "grant",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, [provided that] the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("MIT", "line", "under the [MIT License]"),
    ("MIT", "grant", _MIT_GRANT),
    (
        "MIT-0",
        "grant",
        f"{_MIT_GRANT}, and to permit persons to whom the Software is furnished [to do so. THE]",
    ),
    ("MPL-2.0", "name", "[Mozilla Public License, Version 2.0]"),
    ("MPL-2.0", "name", "[Mozilla Public License 2.0]"),
    (
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    ),
    (
        "Unlicense",
        "grant",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "line", "All rights reserved"),
)


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses, notice count, best containment and first match position."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        LicenseScanner()
        .scan(ensure_parallelism(docs))
        .select(
            "doc_id",
            F.array_join("licenses", ",").alias("licenses"),
            F.size("notices").cast("long").alias("n_notices"),
            F.array_max("notices.containment").alias("containment"),
            F.array_min("notices.first_word").cast("long").alias("first_word"),
        )
    )


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return ``(license, template, text, required)`` rows for common licenses."""
    rows = [
        {
            "license": license_id,
            "template": notice_type,
            "text": text,
            "required": re.findall(r"\[([^]]+)]", text),
        }
        for license_id, notice_type, text in NOTICES
    ]
    schema = "array<struct<license string, template string, text string, required array<string>>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )


@dataclass(frozen=True)
class LicenseScanner:
    """Match documents against license templates using MinHash LSH over sliding windows.

    Each window has ``window`` shingles and starts ``stride`` shingles after the previous one. Each
    band has ``band_rows`` MinHashes, and the number of bands is derived from ``miss_probability``.
    Two windows that share a shingle have Jaccard similarity s >= 1 / (2 * window - 1), so the
    probability of no collision in b bands is at most (1 - s ** band_rows) ** b. The defaults give
    45 bands. They use one row per band because a notice can be as short as three words, and more
    rows would require many more bands.

    A long template that reaches ``min_containment`` shares shingles with several disjoint windows.
    Each is an independent trial, so the template is indexed in only as many bands as it needs to
    meet the same false negative bound.
    """

    min_containment: float = 0.8
    shingle_words: int = 3
    window: int = 4
    stride: int = 3
    band_rows: int = 1
    miss_probability: float = 0.001
    max_broadcast_words: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window or self.bands > _MAX_BANDS:
            raise ConfigurationError(
                f"Windows must overlap, and be found by at most {_MAX_BANDS} bands"
            )

    @property
    def bands(self) -> int:
        collision_probability = (2 * self.window - 1) ** -self.band_rows
        return math.ceil(
            math.log(self.miss_probability) / math.log(1 - collision_probability)
        )

    def scan(self, docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id``, sorted ``licenses``, ``notices`` and ``key`` for each input row.

        A notice is the best match for one template: ``first_word`` and ``last_word`` (1-based),
        ``license``, ``template`` and ``containment``. Overlapping notices, such as two versions of
        one license, are ranked by containment and then by shared shingle count, and only the best
        are kept. Matching ignores case and punctuation.

        Templates are ``(license, template, text)`` rows with optional ``required`` phrases. All
        required phrases must occur in the candidate span, so a version missing from the catalog is
        not misclassified as the most similar license.

        Null texts have no notices. Templates that are null or shorter than one shingle never match,
        and duplicate templates count once. Extra columns are ignored, and empty input gives an empty
        result. A catalog larger than ``max_broadcast_words`` is broadcast in batches, with one scan
        of the documents per batch.
        """
        catalog = ScratchTable(
            self._catalogue(
                build_standard_templates(docs.sparkSession)
                if templates is None
                else templates
            ),
            words=F.sum(F.size("words") + self.bands),
        )
        n_batches = max(
            1, math.ceil((catalog.totals["words"] or 0) / self.max_broadcast_words)
        )
        batch_matches = [
            ScratchTable(
                self._matches(
                    docs, catalog.rows.filter(F.pmod("number", n_batches) == batch_id)
                )
            ).rows
            for batch_id in range(n_batches)
        ]
        catalog.drop()
        matches = (
            reduce(DataFrame.unionByName, batch_matches)
            .groupBy("key")
            .agg(F.collect_list("match").alias("matches"))
        )
        notices_by_key = matches.select(
            "key", _suppress_overlapping_matches(F.col("matches")).alias("notices")
        )
        notices = F.coalesce("notices", F.array())
        return (
            docs.select(document_key())
            .join(notices_by_key, "key", "left")
            .select(
                "key.doc_id",
                F.sort_array(F.array_distinct(notices["license"])).alias("licenses"),
                notices.alias("notices"),
                "key",
            )
        )

    def _catalogue(self, templates: DataFrame) -> DataFrame:
        label_cols = [F.col(name).cast("string") for name in ("license", "template")]
        phrases = (
            F.col("required")
            if "required" in templates.columns
            else F.lit(None).cast("array<string>")
        )
        required = F.transform(
            F.array_compact(F.coalesce(phrases, F.array())),
            lambda phrase: _join_with_padding(_words(phrase)),
        )
        tokenized = templates.select(
            *label_cols,
            _words(text_or_empty()).alias("words"),
            required.alias("required"),
        )
        return (
            tokenized.filter(F.size("words") >= self.shingle_words)
            .distinct()
            .withColumns(
                {
                    "number": F.xxhash64(
                        F.to_json(F.struct("license", "template", "words", "required"))
                    ),
                    "wanted": F.array_distinct(
                        shingles(F.col("words"), self.shingle_words)
                    ),
                }
            )
        )

    def _matches(self, docs: DataFrame, catalog: DataFrame) -> DataFrame:
        """Return ``(key, match)`` rows with the best verified match per document and template."""
        tokenized = docs.select(document_key(), _words(text_or_empty()).alias("words"))
        template_details = catalog.withColumn("length", F.size("words")).drop("words")
        candidates = (
            self._band_keys(tokenized, self.stride)
            .join(F.broadcast(self._index(catalog)), "band_key")
            .select("key", "words", "start", F.inline("places"))
            .join(F.broadcast(template_details), "number")
        )
        # Pad the candidate span to allow for words inserted into the notice.
        padding = self.window + F.floor(F.col("length") / 4).cast("int")
        span_offset = F.greatest(F.col("start") - F.col("offset") - padding, F.lit(0))
        spans = candidates.withColumns(
            {
                "skipped": span_offset,
                "stretch": F.slice(
                    "words", span_offset + 1, F.col("length") + 2 * padding
                ),
            }
        )
        span_shingles = shingles(F.col("stretch"), self.shingle_words)
        phrase_matches = spans.filter(
            F.forall(
                "required",
                lambda phrase: _join_with_padding(F.col("stretch")).contains(phrase),
            )
        )
        shingled = phrase_matches.drop("words").withColumn(
            "present", with_pushdown_barrier(span_shingles)
        )

        shared_shingles = F.array_intersect("present", "wanted")
        containment = F.size(shared_shingles) / F.size("wanted")
        first_word = F.col("skipped") + F.array_position(
            F.col("present"), shared_shingles[0]
        )
        last_shingle = F.col("skipped") + F.array_position(
            F.col("present"), F.element_at(shared_shingles, -1)
        )
        match = F.struct(
            first_word.cast("int").alias("first_word"),
            (last_shingle + self.shingle_words - 1).cast("int").alias("last_word"),
            "license",
            "template",
            F.struct(
                containment.alias("containment"),
                F.size(shared_shingles).alias("shared"),
            ).alias("merit"),
        )
        verified = shingled.filter(containment >= self.min_containment).select(
            "key", "number", match.alias("match")
        )
        best_match = F.max_by(
            "match",
            F.struct("match.merit", -F.col("match.first_word"), "match.last_word"),
        )
        return (
            verified.groupBy("key", "number")
            .agg(best_match.alias("match"))
            .drop("number")
        )

    def _index(self, catalog: DataFrame) -> DataFrame:
        """Build the inverted index ``(band_key, places)`` from band keys to template IDs and window offsets."""
        n_trials = F.ceil(
            F.ceil(F.size("wanted") * self.min_containment) / (2 * self.window)
        )
        band_keys = self._band_keys(
            catalog.select("number", "words", n_trials.alias("chances")), stride=1
        )
        pruned_keys = band_keys.filter(F.col("band") * F.col("chances") < self.bands)
        postings = pruned_keys.groupBy(
            "band_key", "number", F.floor(F.col("start") / self.window)
        ).agg(F.min("start").alias("offset"))
        return postings.groupBy("band_key").agg(
            F.collect_list(F.struct("number", "offset")).alias("places")
        )

    def _band_keys(self, tokenized: DataFrame, stride: int) -> DataFrame:
        """Explode ``words`` into one row per window and band, adding ``start``, ``band`` and ``band_key``."""
        words, start = F.col("words"), F.col("start")
        last_shingle = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        last_start = F.greatest(last_shingle - self.window + stride, F.lit(0))
        odd_numbers = random.Random(0).sample(
            range(1, _HASH_MASK, 2), self.bands + self.band_rows
        )
        multipliers = F.array(
            *(F.lit(number).cast("long") for number in odd_numbers[: self.bands])
        )
        hash_cols = [f"hash{offset}" for offset in range(self.window)]

        def shingle_hash(offset: int) -> Column:
            # A window that runs past the end repeats the last shingle, which does not affect the MinHash.
            shingle_start = F.least(start + offset, last_shingle)
            shingle = (
                F.get(words, shingle_start + i) for i in range(self.shingle_words)
            )
            return F.xxhash64(*shingle).bitwiseAND(_HASH_MASK)

        def min_hash(band_row: int) -> Column:
            multiplier = F.col("multiplier")
            if band_row:
                multiplier = (multiplier * odd_numbers[-band_row]).bitwiseAND(
                    _HASH_MASK
                )
            return F.least(
                *(
                    (F.col(name) * multiplier).bitwiseAND(_HASH_MASK)
                    for name in hash_cols
                )
            )

        band_hash = reduce(
            lambda acc, x: acc.bitwiseXOR(x), map(min_hash, range(self.band_rows))
        )
        return (
            tokenized.withColumn(
                "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(stride)))
            )
            .withColumns(
                {name: shingle_hash(offset) for offset, name in enumerate(hash_cols)}
            )
            .select("*", F.posexplode(multipliers).alias("band", "multiplier"))
            .withColumn(
                "band_key", F.shiftleft("multiplier", _HASH_BITS).bitwiseOR(band_hash)
            )
        )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD_PATTERN), 1)


def _join_with_padding(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring one and return the rest as notices sorted by position."""

    def is_suppressed(match: Column) -> Column:
        return F.exists(
            matches,
            lambda other: (other.merit > match.merit)
            & (other.first_word <= match.last_word)
            & (match.first_word <= other.last_word),
        )

    def to_notice(match: Column) -> Column:
        return match.withField("containment", match.merit.containment).dropFields(
            "merit"
        )

    return F.sort_array(
        F.transform(F.filter(matches, lambda match: ~is_suppressed(match)), to_notice)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Find the licence notices of every document."
    )
    parser.add_argument("documents", help="Parquet table with doc_id and text")
    parser.add_argument(
        "output", help="new folder for each document's licences and notices"
    )
    parser.add_argument(
        "--templates",
        help="Parquet table with license, template and text; default: common ones",
    )
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("licenses")
        .config(map=SESSION_DEFAULTS)
        .getOrCreate()
    )
    docs = ensure_parallelism(spark.read.parquet(args.documents))
    templates = (
        spark.read.parquet(args.templates)
        if args.templates
        else build_standard_templates(spark)
    )
    LicenseScanner().scan(docs, templates).drop("key").write.parquet(args.output)


if __name__ == "__main__":
    main()
