"""Splitting text on single spaces.

Only U+0020 separates tokens; tabs and other white space belong to tokens.
Adjacent spaces give an empty token, leading empty tokens are kept and
trailing ones dropped. An empty text gives one empty token and a text made of
spaces only gives none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_spaces(text: Column) -> Column:
    """ARRAY<STRING> of the space-separated tokens of ``text`` (null stays null)."""
    trimmed = F.rtrim(text, F.lit(" "))
    return (F.when(text.isNull(), F.lit(None))
            .when((F.length(trimmed) == 0) & (F.length(text) > 0), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ")))
