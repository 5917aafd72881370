"""Tokenising free text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: the 32 ASCII punctuation characters (ranges !-/ :-@ [-` {-~),
# every Unicode white-space character, and the separators U+001C to U+001F,
# which Python's str.split also treats as white space.
WORD_SEPARATORS = r"(?U)[!-/:-@\[-`{-~\s\x1c-\x1f]+"


def words(text: Column) -> Column:
    """Lower-case ``text`` and split it into words; the array may hold empty pieces."""
    return F.split(F.lower(text), WORD_SEPARATORS)
