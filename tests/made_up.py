"""Builders for a small test warehouse of edge-case rows. All notes and malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from notetriage.sources.schemas import TABLE_SCHEMAS

SENTENCES = [
    "Finished pelvic radiation in 2016.",
    "Had RADIOSURGERY two winters ago!",
    "The patient denies ever having radiotherapy.",
    "An uncle needed chemoradiation for metastatic cancer?",
    "Radiaton may be offered, e.g. after surgery (RT).",
    "Pt didn't finish SBRT -- cannot say why.",
    "Seen by Dr. Vale vs. MRS. Ode; heart fine.",
    "had rt twice",
    "Had RT.",
    "chemo/RT\tplanned",
    "BP 120/80, 37.5C and/or a 6-week X-ray at the café.",
    'Says "I\'m gonna wait", path C:\\notes\\new, \\N.',
    "Tumor in remission... no rash, no rash.",
    "Лучевая терапия 放射線 🙂 𝒜rt brachy ３０ Gy",
    "radıation is not folded, nor are radiátion and ſrt.",
]
SEPARATORS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\u2003 ",
    "\u2028",
    "\x1c",
    "\x85",
    "",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "RT",
    " rt ",
    '""',
    "radiation " * 4_000,
    "x" * 30_000 + " radiation",
]

LEXICON = {
    "radiation": 9,
    "radiator": 9,
    "hears": 4,
    "heard": 4,
    "cafe": 2,
    "fine": 7,
    "finish": 1,
    "tumör": 3,
}
ABBREVIATIONS = {
    "rt": "radiation therapy",
    "sbrt": "stereotactic body RT",
    "pt": "patient",
    "bp": "B/P $1\\",
}
STOP_WORDS = [
    "a",
    "an",
    "the",
    "in",
    "for",
    "had",
    "has",
    "no",
    "not",
    "by",
    "did",
    "can",
]
CURRENT_TERMS = {
    "radiation": 0.3,
    "pelvic radiation": 2.5,
    "denies": -2.5,
    "radiosurgery": 1.9,
    "radiation therapy": 0.8,
    "< num >": 0.3,
    "no rash no rash": -1.0,
    "n't finish": -0.3,
    "finished pelvic radiation < num": 1.1,
    "never written": 0.7,
}
MODELS = {
    "current": (-0.4, CURRENT_TERMS),
    "previous": (0.1, {"radiation": -0.6, "therapy": 0.9, "uncle": -2.0, "tumor": 0.2}),
}

MALFORMED_RECORDS = [
    "",
    "1,2,,",
    "1,2,,,one,too many",
    '1,2,,,"never closed',
    '1,2,,,"closed" early',
    '1,2,,,stray " quote',
    "1,2,,,bare\nbreak",
    "1,2,,,ends in a break\n",
    " 1,2,,,padded id",
    "+1,2,,,signed id",
    "1.0,2,,,decimal id",
    "٣,2,,,foreign digit",
    "9223372036854775808,2,,,id too large",
    "1,2,2024-02-30 00:00:00,,no such day",
    "1,2,2024-01-30 24:00:00,,no such hour",
    "1,2,2024-01-30 10:00:60,,no such second",
    "1,2,2024-01-30,,no time",
    "1,2,2024-01-30T10:00:00,,wrong separator",
    "1,2,,2024-01-30 10:00:00.1234567,too precise",
]
VALID_RECORDS = [
    ",,,,",
    '"","","","",""',
    '-9223372036854775808,007,2024-02-29 23:59:59.9,"2024-01-30 00:00:00.000001", had rt \\',
    '1,2,,,""""',
    "1,2,,,NULL",
]
FILE_NAMES = [
    "new_docs_2023_12_31.csv",
    "new_docs_2024_01_02.csv",
    "new_docs_2024_01_01_PROCESSED.csv",
    "new_docs_2024_02_30.csv",
    "new_docs_2024_03_01.csv.tmp",
    "new_docs_2024_03_01_processed.csv",
]


def make_df(spark: SparkSession, rows: list, schema: str | StructType) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, struct_type), struct_type)


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def generate_note_text(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TEXTS)
    return "".join(
        rng.choice(SENTENCES) + rng.choice(SEPARATORS) for _ in range(rng.randint(1, 4))
    )


def make_warehouse_rows() -> dict[str, list[tuple]]:
    """Generate each table's rows, with nulls, duplicates and ties. One patient and one document get a third of them."""
    rng = random.Random(11)

    def random_skewed_key(n_keys: int) -> int | None:
        return rng.choices([1, None, rng.randrange(-3, n_keys)], [5, 1, 9])[0]

    def random_timestamp() -> datetime:
        day = datetime(2024, 1, rng.choice([2, 23, 24, 29, 30, 30, 30, 30, 31]))
        return day + rng.choice(
            [timedelta(0), timedelta(hours=13), timedelta(days=1, microseconds=-1)]
        )

    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.9 else None

    def random_label() -> int | None:
        return rng.choice([0, 0, 0, 0, 1, 1, 1, None, 2])

    def make_labeled_note(index: int) -> tuple:
        """Build a labelled note. Most labels are derived from the text so that a model has signal to learn from."""
        patient_id = random_skewed_key(20)
        text = generate_note_text(rng)
        sampled_label = random_label()
        treated = any(
            keyword in (text or "")
            for keyword in ("Finished", "RADIOSURGERY", "remission")
        )
        return (
            index * 7 - 50,
            patient_id,
            text,
            int(treated) if sampled_label in (0, 1) and index % 6 else sampled_label,
        )

    def make_csv_record() -> str:
        text = (generate_note_text(rng) or "").replace('"', '""')
        return f'{random_skewed_key(20) or ""},{random_skewed_key(90) or ""},{random_timestamp()},,"{text}"'

    def make_note() -> tuple:
        version = (
            random_skewed_key(90),
            random_skewed_key(20),
            maybe_null(random_timestamp()),
            maybe_null(random_timestamp()),
            generate_note_text(rng),
        )
        return (
            *version,
            "consult",
            rng.choice(["surgery", "Surgery", "", None]),
            random_timestamp(),
        )

    notes = [make_note() for _ in range(240)]
    decisions = [
        (
            n,
            random_skewed_key(90) or 1,
            maybe_null(n % 4),
            random_timestamp(),
            random_label(),
        )
        for n in range(70)
    ]
    records = [*MALFORMED_RECORDS, *VALID_RECORDS]
    file_records = [
        (name, line)
        for name in FILE_NAMES
        for line in records + [make_csv_record() for _ in range(12)]
    ]
    return {
        "clinical_notes": notes + notes[:30],
        "known_documents": [
            (rng.choice([None, *range(60, 99)]), maybe_null(random_timestamp()))
            for _ in range(50)
        ],
        "labeled_notes": [make_labeled_note(n) for n in range(90)],
        "review_decisions": decisions + decisions[:9],
        "batch_records": [(n, *entry) for n, entry in enumerate(file_records)],
        "saved_models": [
            (name, intercept, random_timestamp())
            for name, (intercept, _) in MODELS.items()
        ],
        "model_terms": [
            (name, term, 1 + len(term) % 4, coefficient)
            for name, (_, terms) in {
                **MODELS,
                "never saved": (0, {"radiation": 9.0}),
            }.items()
            for term, coefficient in terms.items()
        ],
        "spelling_lexicon": list(LEXICON.items()),
        "abbreviations": list(ABBREVIATIONS.items()),
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def write_part(folder: Path, table: str, part: int, rows: list[tuple]) -> None:
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[table]), table_dir / f"part-{part}.parquet"
    )


def write_warehouse(folder: Path, **overrides: list[tuple]) -> None:
    """Write each table as a directory of two Parquet part files."""
    for table, rows in {**make_warehouse_rows(), **overrides}.items():
        for part in range(2):
            write_part(folder, table, part, rows[part::2])
