"""Word counts over text lines.

Words are the pieces between single spaces (see ``functions.text``), compared
as exact text: case, punctuation and Unicode form all matter. Counting is a
grouped count with a map-side partial phase, so frequent words never gather
in one task before being combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.text import split_spaces


def words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per word occurrence: ``word``."""
    return lines.select(F.explode(split_spaces(F.col(text_col))).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One row per distinct word: ``word, n``."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Counts as text lines ``(word,count)``: ``value``."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
                         .alias("value"))
