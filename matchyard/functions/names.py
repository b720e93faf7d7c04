"""Normalised keys for matching name variants, from strictest to loosest."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic words that can be added to or dropped from a name without identifying a different team.
NAME_STOP_WORDS = (
    "the",
    "team",
    "club",
    "clan",
    "gaming",
    "esport",
    "esports",
    "e-sports",
)

_LATIN_LETTERS = map(chr, range(0x00E0, 0x0250))
_ACCENT_FOLDING_MAP = {
    letter: plain
    for letter in _LATIN_LETTERS
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def name_key(name: Column) -> Column:
    """Lowercase and trim a name, collapsing runs of spaces, tabs and line breaks to one space."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\r\n]+", " "))


def spelling_key(name: Column) -> Column:
    """Lowercase a name, strip Latin accents and keep only letters and digits."""
    accented = "".join(_ACCENT_FOLDING_MAP)
    unaccented = "".join(_ACCENT_FOLDING_MAP.values())
    strip_pattern = (
        r"[^\p{L}\p{M}\p{N}]|[\p{InCombiningDiacriticalMarks}\p{InVariationSelectors}]"
    )
    return F.regexp_replace(
        F.translate(F.lower(name), accented, unaccented), strip_pattern, ""
    )


def stem_key(name: Column) -> Column:
    """Return the `spelling_key` of a name after removing `NAME_STOP_WORDS`."""
    stop_word_pattern = rf"(?<!\S)({'|'.join(NAME_STOP_WORDS)})(?!\S)"
    return spelling_key(F.regexp_replace(F.lower(name), stop_word_pattern, ""))
