"""Word counts over text lines with the project's simple tokenizer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.functions.text import tokens


def word_count(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every token over all lines; a combining aggregate, so common words cost little."""
    words = lines.select(F.explode(tokens(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
