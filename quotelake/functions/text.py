"""Text helpers: symbol cleaning and UTF-8 decoding."""

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _compatible_characters() -> tuple[str, str]:
    """Every character that NFKC replaces by one other character, and those others."""
    pairs = [(c, unicodedata.normalize("NFKC", c)) for c in map(chr, range(0x80, sys.maxunicode + 1)) if unicodedata.decomposition(c)]
    singles = [(c, n) for c, n in pairs if len(n) == 1 and n != c]
    return "".join(c for c, _ in singles), "".join(n for _, n in singles)


_COMPATIBLE, _PLAIN = _compatible_characters()
# Latin ligatures, which NFKC spells out.
_LIGATURES = {chr(c): unicodedata.normalize("NFKC", chr(c)) for c in range(0xFB00, 0xFB07)}

# Unicode-aware white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def utf8_or_null(col: Column) -> Column:
    """Binary as UTF-8 text; null when null or zero bytes."""
    return F.nullif(col.cast("string"), F.lit(""))


def trim_upper(col: Column) -> Column:
    """Strip surrounding white space and upper-case."""
    return F.upper(F.regexp_replace(col, _EDGE_SPACE, ""))


def normalize_symbol(col: Column) -> Column:
    """Canonical ticker: characters folded as NFKC does, trimmed, upper-cased.

    Runs on built-in expressions, and only symbols with characters beyond ASCII are
    folded. Full-width, circled, mathematical and other single letters and the Latin
    ligatures fold; other characters that NFKC spells out, and combining marks, stay.
    """
    folded = F.translate(col, _COMPATIBLE, _PLAIN)
    for ligature, letters in _LIGATURES.items():
        folded = F.replace(folded, F.lit(ligature), F.lit(letters))
    return F.upper(F.regexp_replace(F.when(col.rlike(r"[^\x00-\x7F]"), folded).otherwise(col), _EDGE_SPACE, ""))
