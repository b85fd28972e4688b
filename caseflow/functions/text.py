"""Free-text cleaning, and normalized keys for matching spelling variants."""

import sys
import unicodedata
from collections.abc import Iterable
from functools import cache
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseflow.functions.columns import (
    ColumnOrName,
    as_column,
    eval_once,
    built_once,
    lookup_value,
)

# The characters with Unicode's White_Space property, which is also what (?U)\s matches.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Missing-value markers written by spreadsheet tools.
_MISSING_MARKER_PATTERN = r"(?iU)\A\s*+(?:nan|none|nat)\s*+\z"

# Common characters are Latin, Greek, Cyrillic and general punctuation. None decomposes into more than one letter.
_COMMON_CODE_POINT_LIMIT = 0x0530
_UNCOMMON_CHAR_PATTERN = r"[^\x00-ԯ‐- ]"

# After accents are stripped, only the order of spacing marks matters. Code points unknown to the JVM may be such marks.
_RETAINED_MARK_PATTERN = r"[\p{Mc}\p{Cn}]"

# Hangul syllable code points are derived from their leading consonant, vowel and optional trailing consonant.
_FIRST_SYLLABLE, _LAST_SYLLABLE = "가", "힣"
_LEADS = range(0x1100, 0x1113)
_VOWELS = range(0x1161, 0x1176)
_TRAILS = range(0x11A8, 0x11C3)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def trimmed_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace; null if the result is empty."""
    return F.when(has_text(text), trim_whitespace(text))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; null for null input."""
    return as_column(text).rlike(r"(?U)\S")


def clean_text(text: ColumnOrName) -> Column:
    """Trim text and replace non-breaking spaces with plain ones; empty for null and missing-value markers."""
    return _empty_if_missing(
        text, trim_whitespace(F.replace(text, F.lit("\xa0"), F.lit(" ")))
    )


def normalize_text(text: ColumnOrName) -> Column:
    """Clean text, replace en dashes with hyphens and collapse whitespace, preserving case and accents."""
    return _empty_if_missing(text, _normalize_dashes_and_spaces(text))


@built_once
def fold_text(text: ColumnOrName) -> Column:
    """Normalize, lowercase and strip accents to build the match key for task names and people."""
    return _empty_if_missing(
        text, F.lower(_normalize_dashes_and_spaces(strip_accents(text)))
    )


@built_once
def canonical_key(text: ColumnOrName) -> Column:
    """Fold text and reduce it to words of a-z and 0-9, so matching also ignores punctuation."""
    return _empty_if_missing(
        text, F.trim(F.regexp_replace(F.lower(strip_accents(text)), "[^a-z0-9]+", " "))
    )


def milestone_key(text: ColumnOrName) -> Column:
    """Uppercase text and strip Spanish accents. Unlike :func:`fold_text`, this preserves inner whitespace."""
    return F.translate(
        F.upper(F.trim(F.coalesce(text, F.lit("")))), "ÁÉÍÓÚÜÑ", "AEIOUUN"
    )


def strip_accents(text: ColumnOrName) -> Column:
    """Apply canonical decomposition (NFD) and remove nonspacing marks.

    Spark has no built-in Unicode normalization. European text needs only a one-to-one character translation; other
    text is decomposed character by character using lookup tables derived from the Unicode database.
    """
    text = as_column(text)
    decomposed = F.when(
        text.rlike(_UNCOMMON_CHAR_PATTERN), _decompose_nfd(text)
    ).otherwise(F.translate(text, *_build_unicode_tables().common_bases))
    return F.when(F.octet_length(text) == F.length(text), text).otherwise(
        F.regexp_replace(decomposed, r"\p{Mn}+", "")
    )


class _UnicodeTables(NamedTuple):
    """Lookup tables for NFD: base-letter mappings, multi-character decompositions and reorderable combining marks."""

    common_bases: tuple[str, str]
    bases: tuple[str, str]
    spellings: dict[str, str]
    ordered_marks: str
    spacing_marks_in_order: list[str]


@cache
def _build_unicode_tables() -> _UnicodeTables:
    bases, decompositions = {}, {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        parts = unicodedata.normalize("NFD", char)
        if not all(
            unicodedata.category(part) == "Mn" and unicodedata.combining(part)
            for part in parts[1:]
        ):
            decompositions[char] = parts
        elif parts != char:
            bases[char] = parts[0]
    common_bases = {
        char: base
        for char, base in bases.items()
        if ord(char) < _COMMON_CODE_POINT_LIMIT
    }
    combining_marks = list(
        filter(unicodedata.combining, map(chr, range(sys.maxunicode + 1)))
    )
    spacing_marks = sorted(
        (mark for mark in combining_marks if unicodedata.category(mark) != "Mn"),
        key=unicodedata.combining,
    )
    return _UnicodeTables(
        *(("".join(table), "".join(table.values())) for table in (common_bases, bases)),
        decompositions,
        _to_char_class_ranges(combining_marks),
        [
            _to_char_class_ranges(marks)
            for _, marks in groupby(spacing_marks, unicodedata.combining)
        ],
    )


def _to_char_class_ranges(sorted_chars: Iterable[str]) -> str:
    """Format sorted characters as ranges for use inside a regex character class."""
    runs = (
        [char for _, char in run]
        for _, run in groupby(
            enumerate(sorted_chars), lambda pair: ord(pair[1]) - pair[0]
        )
    )
    return "".join(f"{run[0]}-{run[-1]}" for run in runs)


def _decompose_nfd(text: Column) -> Column:
    """Decompose text to NFD, possibly dropping nonspacing marks."""
    tables = _build_unicode_tables()

    def decompose_char(char: Column) -> Column:
        offset = F.ascii(char) - ord(_FIRST_SYLLABLE)
        n_trails = len(_TRAILS) + 1
        indices = (
            offset / (len(_VOWELS) * n_trails),
            offset / n_trails % len(_VOWELS),
            F.pmod(offset - 1, n_trails),
        )
        jamo = (
            F.substring(F.lit("".join(map(chr, code_points))), index.cast("int") + 1, 1)
            for code_points, index in zip(
                (_LEADS, _VOWELS, _TRAILS), indices, strict=True
            )
        )
        hangul = F.when(char.between(_FIRST_SYLLABLE, _LAST_SYLLABLE), F.concat(*jamo))
        # On local relations Spark re-parses the map for every lookup, so only look up the few characters it contains.
        mapped = F.when(
            F.lit("".join(tables.spellings)).contains(char),
            lookup_value(tables.spellings, char),
        )
        return F.coalesce(hangul, mapped, char)

    def sort_marks(run: Column) -> Column:
        drop_patterns = [
            f"[{tables.ordered_marks}]",
            *(f"[^{marks}]" for marks in tables.spacing_marks_in_order),
        ]
        return F.concat(
            *(F.regexp_replace(run, pattern, "") for pattern in drop_patterns)
        )

    def apply_canonical_order(decomposed: Column) -> Column:
        runs = F.regexp_extract_all(
            decomposed,
            F.lit(f"[{tables.ordered_marks}]++|[^{tables.ordered_marks}]++"),
            0,
        )
        return F.when(
            decomposed.rlike(_RETAINED_MARK_PATTERN),
            F.array_join(F.transform(runs, sort_marks), ""),
        ).otherwise(decomposed)

    # Common characters need no further decomposition, so a run of them is treated as a single token.
    token_pattern = F.lit(rf"(?s)[\x00-{chr(_COMMON_CODE_POINT_LIMIT - 1)}]++|.")
    tokens = F.regexp_extract_all(F.translate(text, *tables.bases), token_pattern, 0)
    return eval_once(
        F.array_join(F.transform(tokens, decompose_char), ""), apply_canonical_order
    )


def _normalize_dashes_and_spaces(text: ColumnOrName) -> Column:
    return F.trim(
        F.regexp_replace(F.replace(text, F.lit("–"), F.lit("-")), r"(?U)\s+", " ")
    )


def _empty_if_missing(text: ColumnOrName, cleaned: Column) -> Column:
    return F.when(~as_column(text).rlike(_MISSING_MARKER_PATTERN), cleaned).otherwise(
        ""
    )
