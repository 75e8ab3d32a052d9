"""Cleaning, formatting and fuzzy matching of school, program and vendor names."""

from __future__ import annotations

import operator
import string
import unicodedata
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rosters abbreviate names by omitting " School" after these suffixes.
SCHOOL_LEVEL_SUFFIXES = ("High", "Middle", "Elementary")

# Stop words that describe the type of school rather than identify it.
GENERIC_WORDS = (
    "school",
    "elementary",
    "middle",
    "high",
    "academy",
    "center",
    "early",
    "years",
    "house",
)

# Punctuation that form encoding escapes but URI component encoding does not.
URI_SAFE_PUNCTUATION = "!'()~"

BUILDING_LABEL_PATTERN = r" \([^()]*\)\z"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def strip_footnote_markers(name: Column) -> Column:
    """Remove footnote asterisks, then trim leading and trailing spaces and control characters."""
    return F.regexp_replace(
        F.replace(name, F.lit("*")), r"^[\x00-\x20]+|[\x00-\x20]++\z", ""
    )


def append_missing_suffix(
    name: Column,
    endings: Sequence[str] = SCHOOL_LEVEL_SUFFIXES,
    suffix: str = " School",
) -> Column:
    """Append ``suffix`` to a name that ends with one of ``endings``."""
    needs_suffix = any_of(name.endswith(ending) for ending in endings)
    return F.concat(name, F.when(needs_suffix, suffix).otherwise(""))


def clean_name(name: Column) -> Column:
    """The form of a roster name that reports show: ``Oak High* `` becomes ``Oak High School``."""
    return append_missing_suffix(strip_footnote_markers(name))


def display_name(name: Column) -> Column:
    """Format a name for charts and the comparison page by replacing only its first slash with a space."""
    return F.regexp_replace(name, "^([^/]*)/", "$1 ")


def school_name(name: Column) -> Column:
    """Strip a trailing label such as `` (Annex)`` from a building's cleaned name."""
    return F.regexp_replace(name, BUILDING_LABEL_PATTERN, "")


def encode_uri_component(text: Column) -> Column:
    """Percent-encode text for use as a single URI component."""
    encoded = F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    for char in URI_SAFE_PUNCTUATION:
        encoded = F.replace(encoded, F.lit(f"%{ord(char):02X}"), F.lit(char))
    return encoded


def decode_uri_component(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_accents(text: Column) -> Column:
    """Replace accented Latin letters with their base letters."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x180))
    }
    accented = [letter for letter, base in base_letters.items() if base.isascii()]
    return F.translate(
        text, "".join(accented), "".join(base_letters[letter] for letter in accented)
    )


def normalize_match_key(text: Column) -> Column:
    """Keep only ASCII letters and digits, lowercased, so that matching ignores case and punctuation."""
    return lower_ascii(F.regexp_replace(text, r"\P{Alnum}+", ""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase ASCII alphanumeric words, preserving their order."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(r"\p{Alnum}+"), 0)


def trigrams(name: Column) -> Column:
    """Return the sorted, distinct character trigrams of a name's non-generic words, parsed as base-36 integers."""
    filtered_name = F.array_join(
        F.array_except(words(name), F.lit(list(GENERIC_WORDS))), " "
    )
    ngrams = F.regexp_extract_all(filtered_name, F.lit(r"(?=(\p{Alnum}{3}))"), 1)
    return F.sort_array(
        F.array_distinct(
            F.transform(ngrams, lambda ngram: F.conv(ngram, 36, 10).cast("int"))
        )
    )
