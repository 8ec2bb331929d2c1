"""Words and matches of texts as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Everything in ASCII that is neither a letter nor a digit.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def alphanumeric_words(text: Column | str) -> Column:
    """Runs of letters, digits and non-ASCII characters, in order; none for null."""
    words = F.array_remove(F.split(text, NOT_ALPHANUMERIC), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def ascii_lower(text: Column | str) -> Column:
    """A-Z as a-z; other letters as they are."""
    return F.translate(text, _UPPER, _LOWER)
