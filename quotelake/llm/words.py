"""Words of a text, for the operators that run on SQL expressions alone.

A word is a maximal run of ASCII digits, ASCII letters and characters beyond ASCII.
Only A-Z are lower-cased when words are compared.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def fold_case(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_list(text: Column) -> Column:
    """The words as written; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
