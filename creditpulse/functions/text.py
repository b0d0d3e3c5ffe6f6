"""The project's simple tokenizer: lower-case, split on non-word ASCII, drop empties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator: every run of characters other than ASCII letters, digits and underscore.
NON_WORD_ASCII = r"[^A-Za-z0-9_]+"


def tokens(text: Column | str) -> Column:
    """Array of tokens of a text column (full Unicode lower case first)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(c), NON_WORD_ASCII), lambda t: t != F.lit(""))
