"""Keyword matching, sentence splitting and word replacement using Java regular expressions.

Each keyword list is compiled into a single pattern so that the text is scanned only once.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from notetriage.settings import SENTENCE_ABBREVIATIONS, Keywords

# A word is a maximal run of letters, so "40mg" contains the word "mg".
WORD_PATTERN = r"\p{L}++"

# Placeholder that replaces every number in cleaned text.
NUMBER_MASK = "<num>"

# A pattern that never matches.
NEVER_MATCH_PATTERN = "(?!)"

# Unicode whitespace plus the four ASCII separators, for use in a character class. Characters are listed
# individually because Java checks single Latin-1 characters with one table lookup but ranges one by one.
WHITESPACE_CHARS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\p{Z}"

# Any letter, for use in a character class. The extra supplementary letter is needed because Java's
# lookbehind only handles surrogate pairs if the pattern itself contains one.
LETTER_CHARS = "\\p{L}\U00010400"

# Characters that lowercase to a letter but are not its standard uppercase form.
_SPECIAL_CASE_LETTERS = (
    "\N{KELVIN SIGN}\N{ANGSTROM SIGN}\N{OHM SIGN}\N{LATIN CAPITAL LETTER SHARP S}"
)


def build_keyword_pattern(keywords: Keywords) -> str:
    """Build a regex that matches any of the keywords, applying each keyword's boundary rule."""
    substrings = {term.lower() for term in keywords.anywhere}
    minimal_substrings = [
        term
        for term in substrings
        if not any(other in term for other in substrings - {term})
    ]
    terms_by_boundary = {
        "": minimal_substrings,
        "[^ ]": keywords.between_spaces,
        f"[0-9{LETTER_CHARS}]": keywords.whole_words,
    }
    alternatives = [
        build_terms_pattern(terms, excluded, excluded)
        for excluded, terms in terms_by_boundary.items()
        if terms
    ]
    all_terms = [term for terms in terms_by_boundary.values() for term in terms]
    return (
        f"{build_prefix_lookahead(all_terms)}(?:{'|'.join(alternatives)})"
        if alternatives
        else NEVER_MATCH_PATTERN
    )


def has_keyword(text: Column, keywords: Keywords) -> Column:
    """Check whether the text contains any of the keywords. Null text returns null."""
    return text.rlike(build_keyword_pattern(keywords))


def count_keyword_matches(text: Column, keywords: Keywords) -> Column:
    """Count the non-overlapping keyword matches in the text."""
    return F.regexp_count(text, F.lit(build_keyword_pattern(keywords)))


def extract_keyword_snippets(text: Column, keywords: Keywords) -> Column:
    """Reduce the text to snippets that match exactly the same keywords as the full text.

    Each snippet is the longest term starting at a position, plus one character of context on each side.
    Snippets are joined with a digit so that adjacent ones cannot form a new word.
    """
    terms = keywords.one_by_one()
    snippet_pattern = (
        f"(?s)(?=(.{build_prefix_lookahead(terms)}{build_terms_pattern(terms)}.))"
    )
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_join(F.regexp_extract_all(padded, F.lit(snippet_pattern), 1), "0")


def sentences(
    text: Column, abbreviations: Sequence[str] = SENTENCE_ABBREVIATIONS
) -> Column:
    """Split text into sentences, preserving order and punctuation and trimming surrounding whitespace.

    A sentence ends at ``.``, ``!`` or ``?`` followed by whitespace, unless the punctuation ends
    one of the abbreviations. Decimal points and line breaks alone are not sentence boundaries.
    """
    abbreviation_lookbehind = build_terms_lookbehind(
        abbreviations, f"[^{WHITESPACE_CHARS}]"
    )
    # Possessive quantifiers prevent stack overflows in Java's regex engine on long sentences.
    body = f"(?:[^.!?]*+[.!?](?:(?![{WHITESPACE_CHARS}])|{abbreviation_lookbehind}))*+"
    ending = f"(?:[^.!?]*+[.!?]|[^.!?]*[^{WHITESPACE_CHARS}])?"
    return F.regexp_extract_all(
        text, F.lit(f"(?=[^{WHITESPACE_CHARS}]){body}{ending}"), 0
    )


def join_matching_sentences(
    sentence_array: Column, keywords: Keywords, flags: Column | None = None
) -> Column:
    """Join the sentences that contain a keyword with spaces, in order. Return an empty string if none match.

    A sentence is also included if the ``flags`` array is true at its index.
    """

    def is_match(sentence: Column, index: Column) -> Column:
        contains_keyword = has_keyword(sentence, keywords)
        return (
            contains_keyword
            if flags is None
            else F.get(flags, index) | contains_keyword
        )

    return F.array_join(F.filter(sentence_array, is_match), " ")


def normalize(text: Column) -> Column:
    """Lowercase the text, keep only a-z, digits, whitespace, hyphens and apostrophes, then mask numbers.

    Punctuation is removed before masking, so a reading such as ``120/80`` becomes a single number.
    """
    disallowed_pattern = f"[^{ascii_lowercase}{digits}'\\-{WHITESPACE_CHARS}]"
    return F.regexp_replace(
        F.regexp_replace(F.lower(text), disallowed_pattern, ""), "[0-9]+", NUMBER_MASK
    )


def words(text: Column) -> Column:
    """Extract the words from the text, preserving case."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of the ``replacements`` array."""
    segments = F.split(text, pattern)
    return F.array_join(
        F.zip_with(
            segments,
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def deletion_variants(word: Column, max_deletions: int) -> Column:
    """Return the word and all variants formed by deleting up to ``max_deletions`` characters.

    Two words within that edit distance share a variant, so an equi-join finds all such pairs.
    """

    def generate_single_deletions(variant: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda pos: F.overlay(variant, F.lit(""), pos, 1),
        )

    variants = F.array(word)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_single_deletions))
        )
    return variants


def build_terms_pattern(
    terms: Collection[str], not_preceded_by: str = "", not_followed_by: str = ""
) -> str:
    """Build a case-insensitive regex for any of the terms, excluding matches adjacent to the given character classes."""
    if not terms:
        return NEVER_MATCH_PATTERN
    longest_first = sorted(
        {term.lower() for term in terms}, key=lambda term: (-len(term), term)
    )
    alternation = "|".join(
        "".join(map(_case_insensitive_class, term)) for term in longest_first
    )
    lookbehind = f"(?<!{not_preceded_by})" if not_preceded_by else ""
    lookahead = f"(?!{not_followed_by})" if not_followed_by else ""
    return f"{lookbehind}(?:{alternation}){lookahead}"


def build_prefix_lookahead(terms: Collection[str]) -> str:
    """Build a lookahead on the first two characters that rejects most positions before any term is tried."""
    prefix_chars = list(zip(*(term.lower() for term in terms)))[:2]
    return f"(?={''.join(map(_case_insensitive_class, prefix_chars))})"


def build_terms_lookbehind(terms: Collection[str], not_preceded_by: str) -> str:
    """Build a lookbehind asserting that a term ends here and is not preceded by the given character class."""
    lengths = sorted({len(term) for term in terms})
    terms_by_length = ((n, [term for term in terms if len(term) == n]) for n in lengths)
    lookbehinds = (
        f"(?<={build_prefix_lookahead(group)}(?={build_terms_pattern(group, not_preceded_by)}).{{{n}}})"
        for n, group in terms_by_length
    )
    return f"(?:{'|'.join(lookbehinds) or NEVER_MATCH_PATTERN})"


def _case_insensitive_class(letters: Iterable[str]) -> str:
    """Build a character class matching the characters that lowercase to one of ``letters``.

    Java's built-in case folding is avoided because it also equates dotless i with i, and long s with s.
    """
    case_variants = {
        variant
        for letter in letters
        for variant in (letter, letter.upper(), letter.title(), *_SPECIAL_CASE_LETTERS)
        if variant.lower() == letter
    }
    return f"[{''.join(map(re.escape, sorted(case_variants)))}]"
