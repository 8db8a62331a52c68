"""Word lists and text preprocessing settings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Keywords:
    """Case-insensitive search terms, grouped by boundary rule.

    ``anywhere`` matches any substring. ``between_spaces`` requires a literal space or the start or
    end of the text on both sides. ``whole_words`` only requires no adjacent letter or digit.
    """

    anywhere: tuple[str, ...] = ()
    between_spaces: tuple[str, ...] = ()
    whole_words: tuple[str, ...] = ()

    @classmethod
    def from_dict(cls, data: dict) -> Keywords:
        """Deserialize keywords from the JSON form of ``dataclasses.asdict``."""
        return cls(**{rule: tuple(terms) for rule, terms in data.items()})

    def one_by_one(self) -> dict[str, Keywords]:
        """Map each term to a ``Keywords`` instance that matches only that term."""
        term_groups = (self.anywhere, self.between_spaces, self.whole_words)
        return {
            term: Keywords(*((term,) if term in group else () for group in term_groups))
            for term in self.anywhere + self.between_spaces + self.whole_words
        }


# Terms that clinicians use for radiation therapy.
RADIATION_TERMS = (
    "radiation",
    "irradiation",
    "re-irradiation",
    "radiotherapy",
    "brachy",
    "radiosurgery",
    "chemoradiation",
)
# Disease terms. Sentences containing them provide context for training.
DISEASE_TERMS = ("cancer", "tumor", "remission", "metastatic")

# Keyword filters for note extraction, and for sentence selection in scoring and training.
EXTRACT_KEYWORDS = Keywords(RADIATION_TERMS, between_spaces=("rt",))
SERVING_KEYWORDS = Keywords(RADIATION_TERMS + ("rt",))
TRAINING_KEYWORDS = Keywords(RADIATION_TERMS + DISEASE_TERMS)

# Abbreviations whose trailing period is not a sentence boundary.
SENTENCE_ABBREVIATIONS = ("dr.", "mr.", "mrs.", "ms.", "vs.", "e.g.", "i.e.")

# Punctuated and multi-word clinical abbreviations, mapped to their expansions.
COMPOUND_ABBREVIATIONS = {
    "s/p": "status post",
    "f/u": "follow-up",
    "y/o": "year-old",
    "e.g.": "for example",
    "chemo/rt": "chemoradiation",
    "rt-pcr": "reverse transcription PCR",
    "hdr brachy": "high-dose-rate brachytherapy",
    "radiotherapy (rt)": "radiotherapy",
}

# Stop word overrides: add a word found in every note, and exclude negations because they flip the label.
CLINICAL_STOP_WORDS = ("patient",)
NEGATIONS = ("no", "not", "without", "never", "denies")

# A note counts as recent if it was revised at most this many days before the run.
RECENT_DAYS = 7

# Default run date for the named queries.
RUN_DATE = date(2024, 1, 31)

# 1 means prior radiation therapy and 0 means none. Any other value is an invalid label.
LABELS = (0, 1)


def build_clinical_stop_words(base_stop_words: Iterable[str]) -> tuple[str, ...]:
    """Adapt a general English stop word list to clinical notes."""
    return tuple(sorted({*base_stop_words, *CLINICAL_STOP_WORDS}.difference(NEGATIONS)))


@dataclass(frozen=True)
class TextSettings:
    """Settings used to extract terms from a model's training text. Persisted with the model."""

    stop_words: tuple[str, ...] = ()
    max_tokens: int = 5
    keywords: Keywords = TRAINING_KEYWORDS

    @classmethod
    def from_dict(cls, data: dict) -> TextSettings:
        """Deserialize settings from the JSON form of ``dataclasses.asdict``."""
        return cls(
            tuple(data["stop_words"]),
            data["max_tokens"],
            Keywords.from_dict(data["keywords"]),
        )
