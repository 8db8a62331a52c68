"""Test license detection on notices embedded in synthetic text."""

import random

import pytest

from notetriage.errors import ConfigurationError
from notetriage.llm.licenses import NOTICES, LicenseScanner, stated_licenses
from tests.llm import made_up
from tests.llm.brute_force import bag

DOC_SCHEMA = "doc_id long, text string"


def extract_trigrams(text):
    words = text.split()
    return set(zip(words, words[1:], words[2:]))


def test_distinguishes_standard_notices_from_similar_licenses(frame):
    rng = random.Random(1)
    cases = [
        (
            [name],
            f"{made_up.generate_text(rng, n_before)} {text.upper()} {made_up.generate_text(rng, n_after)}",
        )
        for name, _, text in NOTICES
        for n_before, n_after in ((0, 0), (31, 0), (32, 9))
    ]
    gpl_template = "Licensed under the GNU General Public License, version {}. "
    cases += [
        (
            ["GPL-2.0", "GPL-3.0"],
            gpl_template.format(2)
            + made_up.generate_text(rng, 50)
            + " "
            + gpl_template.format(3),
        ),
        (
            ["MIT", "all-rights-reserved"],
            f"All rights reserved. {made_up.generate_text(rng, 20_000)} Under the MIT license.",
        ),
        ([], "All the rights were reserved under the license of the MIT club."),
    ]
    result_df = LicenseScanner().scan(
        frame([(n, text) for n, (_, text) in enumerate(cases)], DOC_SCHEMA)
    )
    assert dict(result_df.select("doc_id", "licenses").collect()) == {
        n: names for n, (names, _) in enumerate(cases)
    }


@pytest.mark.parametrize(
    "scanner",
    [
        LicenseScanner(max_broadcast_words=400),
        LicenseScanner(window=2, stride=1, band_rows=2),
    ],
)
def test_edited_notices_match_by_exact_trigram_containment(frame, scanner):
    rng = random.Random(2)
    license_texts = {
        f"L{n}": " ".join(f"w{n}x{i}" for i in range(n)) for n in (3, 4, 7, 12, 30, 80)
    }
    templates = [(name, "own", text) for name, text in license_texts.items()]
    templates += [templates[0], ("short", "own", "two words"), (None, None, None)]
    texts = [
        f"{made_up.generate_text(rng, rng.randint(0, 20))} {made_up.edited(rng, text, rng.randint(0, 1 + len(text) // 90))}"
        for text in rng.choices(list(license_texts.values()), k=150)
    ]
    containment = {
        (n, name): len(extract_trigrams(license_text) & extract_trigrams(text))
        / len(extract_trigrams(license_text))
        for n, text in enumerate(texts)
        for name, license_text in license_texts.items()
    }
    templates_df = frame(templates, "license string, template string, text string")
    result_df = scanner.scan(frame(list(enumerate(texts)), DOC_SCHEMA), templates_df)
    notices = [
        (row.doc_id, notice.license, notice.containment)
        for row in result_df.collect()
        for notice in row.notices
    ]
    assert bag(notices) == bag(
        [(*pair, score) for pair, score in containment.items() if score >= 0.8]
    )
    assert any(0.7 < score < 0.8 for score in containment.values()) and any(
        0.8 <= score < 0.9 for score in containment.values()
    )


def test_scans_edge_case_rows(docs, rows, frame):
    notice_rows = [
        (
            None,
            "One two. All rights reserved!",
            None,
            *range(len(made_up.CONFLICTING_COLUMNS)),
        )
    ] * 2
    result_df = (
        LicenseScanner()
        .scan(docs.union(frame(notice_rows, made_up.SCHEMA)))
        .drop("key")
    )
    expected_match = (
        None,
        ["all-rights-reserved"],
        [(3, 5, "all-rights-reserved", "line", 1.0)],
    )
    assert bag(result_df) == bag(
        [*((row[0], [], []) for row in rows), expected_match, expected_match]
    )


def test_handles_empty_input_and_validates_lsh_settings(no_docs):
    assert LicenseScanner().scan(no_docs).collect() == []
    assert (1 - 1 / 7) ** LicenseScanner().bands <= 0.001
    for invalid_kwargs in ({"stride": 4}, {"band_rows": 3}):
        with pytest.raises(ConfigurationError):
            LicenseScanner(**invalid_kwargs)


GNU_HEADER_TEMPLATE = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {0}General
Public License as published by the Free Software Foundation; either version {1} of the License, or (at your option) any
later version. This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU
{0}General Public License for more details."""

# Real-world notices mapped to the expected license. Their wording can differ from the built-in templates.
REAL_WORLD_LICENSE_TEXTS = {
    GNU_HEADER_TEMPLATE.format("Affero ", "3"): "AGPL-3.0",
    GNU_HEADER_TEMPLATE.format("Lesser ", "2.1"): "LGPL-2.1",
    GNU_HEADER_TEMPLATE.format("Lesser ", "3"): "LGPL-3.0",
    GNU_HEADER_TEMPLATE.format("Library ", "2"): "LGPL-2.0",
    GNU_HEADER_TEMPLATE.format("", "2").replace("\n", "\n * "): "GPL-2.0",
    GNU_HEADER_TEMPLATE.format("", "3").replace("you can", "you may"): "GPL-3.0",
    GNU_HEADER_TEMPLATE.format("", "2").replace(" of the License", ""): "GPL-2.0",
    "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
    "Licensed under the GNU General Public License, version 1": "GPL-1.0",
    "Distributed under the terms of the GNU General Public License version 2.0 only.": "GPL-2.0",
    "License: GNU General Public License v3 or later": "GPL-3.0",
    "// SPDX-License-Identifier: AGPL-3.0-only": "AGPL-3.0",
    "# SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL-3.0",
    "/* SPDX-License-Identifier: MPL-2.0 */": "MPL-2.0",
    "SPDX-License-Identifier: MIT-0": "MIT-0",
    "SPDX-License-Identifier: CC-BY-SA-4.0": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
    "This work has a Creative Commons Attribution-NoDerivs 3.0 Unported License.": "CC-BY-ND-3.0",
    "Released under the Apache License 2.0.": "Apache-2.0",
    GNU_HEADER_TEMPLATE.format("", "4"): "",
    GNU_HEADER_TEMPLATE.format("", "2.1"): "",
    GNU_HEADER_TEMPLATE.format("Affero ", "1"): "",
    GNU_HEADER_TEMPLATE.format("Lesser ", "2"): "",
    "Licensed under the Apache License, Version 1.1": "",
    "SPDX-License-Identifier: MPL-1.1": "",
    "Licensed under CC BY-SA 2.5": "",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1": "",
    "This Source Code Form is subject to the terms of the Eclipse Public License, v. 2.0": "",
}


def test_report_returns_exact_license_version_or_no_match(spark, corpus_dir):
    rng = random.Random(3)
    texts = [
        f"{made_up.generate_text(rng, 7)} {notice} {made_up.generate_text(rng, 20)}"
        for notice in REAL_WORLD_LICENSE_TEXTS
    ]
    rows = sorted(
        stated_licenses(
            spark, corpus_dir(documents={"doc_id": range(len(texts)), "text": texts})
        ).collect()
    )
    assert [row.licenses for row in rows] == list(REAL_WORLD_LICENSE_TEXTS.values())
    for row in rows:
        assert (
            row.n_notices == 1 and row.containment >= 0.8 and row.first_word > 7
        ) or row[1:] == ("", 0, None, None)
