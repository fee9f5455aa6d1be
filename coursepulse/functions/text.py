"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Java's regex engine defines it in Unicode mode.
WHITESPACE_RUN = r"(?U)\s+"
# Anything that is neither an ASCII letter nor white space.
NOT_LETTER_OR_SPACE = r"(?U)[^a-zA-Z\s]"


def letters_only(text: Column, pattern: str = NOT_LETTER_OR_SPACE) -> Column:
    """Delete every character matching ``pattern`` (by default: not an ASCII letter, not white space)."""
    return F.regexp_replace(text, pattern, "")


def clean_words(text: Column, pattern: str = NOT_LETTER_OR_SPACE) -> Column:
    """Array of lower-cased words of ``text`` after deleting non-letters; never holds empty words."""
    return split_words(F.lower(letters_only(text, pattern)))


def split_words(text: Column) -> Column:
    """Array of the maximal runs of non-white-space characters of ``text``."""
    parts = F.split(text, WHITESPACE_RUN)
    return F.filter(parts, lambda w: F.length(w) > 0)


def first_field(text: Column, delimiter: str = ",") -> Column:
    """The part of ``text`` before the first ``delimiter``, or all of it when there is none."""
    return F.substring_index(text, delimiter, 1)


def is_blank(text: Column) -> Column:
    """True when ``text`` is empty or white space only."""
    return ~text.rlike(r"(?U)\S")
