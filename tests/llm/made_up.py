"""Generators for a small corpus of edge cases. All texts, labels and benchmark items are synthetic."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ne su ta vé ro pi dü an el or is um ñe".split()

# Caller-supplied columns whose names could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "salt",
    "words",
    "copy",
    "place",
    "size",
    "score",
    "fingerprint",
    "spans",
    "a.b",
)
SCHEMA = "doc_id long, text string, source string, " + ", ".join(
    f"`{name}` int" for name in CONFLICTING_COLUMNS
)


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    word_variants = (
        [word, word.capitalize(), f"{word},", f"{word}.\n"] for word in words
    )
    return " ".join(
        rng.choices(variants, [12, 1, 1, 1])[0] for variants in word_variants
    )


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_benchmark_rows() -> list[tuple]:
    rng = random.Random(5)
    shared_suffix = generate_text(rng, 12)
    long_items = [(n, f"{generate_text(rng, 15)} {shared_suffix}") for n in (2, 10, 9)]
    short_items = [(2, "Twin of two"), (3, "Which PLANET is red?"), (4, "zebra")]
    return [
        *long_items,
        long_items[0],
        *short_items,
        (5, " ?! "),
        (6, None),
        (None, "no id here"),
    ]


def make_document_rows() -> list[tuple]:
    """Build rows with nulls, empty and very long texts, and duplicate texts, rows and ids.

    The data is skewed: one source holds about a third of the rows.
    """
    rng = random.Random(7)
    items = [text for _, text in make_benchmark_rows()]
    passage = generate_text(rng, 60)
    frequent_text = generate_text(rng, 400)
    long_text = generate_text(rng, 25_000)
    texts = [
        *(generate_text(rng, rng.randint(3, 200)) for _ in range(40)),
        *(
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for _ in range(8)
        ),
        *[frequent_text] * 20,
        *(edited(rng, frequent_text, rng.choice([1, 1, 2, 6])) for _ in range(25)),
        *(
            None,
            None,
            "",
            "",
            " \t\n",
            "one",
            "One",
            "two words",
            "É",
            "é",
            "a\x00b\x0bc\xa0d 🙂 放射線",
        ),
        *(
            long_text,
            long_text[:-1],
            "x" * 20_000,
            "x" * 19_999,
            "ab" * 3_000,
            " " * 3_000,
        ),
        f"{generate_text(rng, 20)} {items[0]} {generate_text(rng, 5)} {items[1].replace(' ', ' - ')}",
        " ".join(items[2].split()[3:12]),
        " ".join(items[2].split()[3:13]),
        "... which planet, IS red: zebra zebras Zebra. Twin of two! No id here.",
    ]
    ids = rng.sample(range(-20, 300), len(texts))
    sources = rng.choices(
        ["hot", "B", "a", "é", "\U0001f642", "～", None],
        [4, 2, 2, 1, 1, 1, 1],
        k=len(texts),
    )
    rows = list(zip(ids, texts, sources))
    null_id_rows = [
        (None, text, "a")
        for text in (texts[1], "only without an id " * 5, "only without an id " * 5)
    ]
    rows += [
        rows[0],
        rows[0],
        (ids[2], texts[3], "B"),
        (ids[4], texts[4], "other"),
        *null_id_rows,
    ]
    rows.append((2**63 - 2, texts[5], None))
    return [(*row, *range(len(CONFLICTING_COLUMNS))) for row in rows]
