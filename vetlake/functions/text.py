"""Column expressions for normalising text keys and splitting words.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens for embeddings: maximal runs of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Terms for word statistics: maximal runs of Unicode letters.
LETTER_RUN_PATTERN = r"\p{L}+"
# White space runs (Unicode-aware).
SPACE_RUN_PATTERN = r"(?U)\s+"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c) -> Column:
    """Trimmed and lower-cased."""
    return F.lower(F.trim(col_(c)))


def norm_key(c) -> Column:
    """Lower-cased, trimmed, inner white-space runs collapsed to one space."""
    return F.lower(collapse_spaces(c))


def collapse_spaces(c) -> Column:
    """Trimmed of white space at both ends, inner runs collapsed to one space."""
    return F.regexp_replace(F.regexp_replace(col_(c), SPACE_RUN_PATTERN, " "), r"^ | $", "")


def split_words(c) -> Column:
    """Split on white-space runs, dropping empty pieces."""
    return F.filter(F.split(col_(c), SPACE_RUN_PATTERN), lambda w: w != "")


def tokens(c) -> Column:
    """Lower-cased letter-or-digit tokens of a text, in order."""
    return F.transform(F.regexp_extract_all(col_(c), F.lit(TOKEN_PATTERN), 0),
                       lambda t: F.lower(t))


def nonempty(c) -> Column:
    """NULL for NULL or '' so that ``concat_ws`` skips the part."""
    return F.nullif(col_(c), F.lit(""))
