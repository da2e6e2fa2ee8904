"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """``n`` random words with some punctuation and line breaks."""
    words = [f"w{int(rng.paretovariate(0.7)) % vocabulary}" for _ in range(n)]
    return " ".join(w + rng.choice(["", "", "", ",", ".", ".\n"]) for w in words)


def table(spark, texts, start: int = 0):
    """A ``documents`` table of the given texts, ids counting up from ``start``."""
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   ", "\n\t ", "one", "Two  words\n", "é" * 50, "x" * 3000, "a b " * 400,
       "<|endoftext|> a", "in<|endoftext|> <|startoftext|>the middle <|endoftext", "tab\tand hard space", "ümlaut ÜMLAUT 漢字 12,5 it's",
       "we're they'll O'Neil I'd, don't! İstanbul ŉa ßtraße, ﬁn ªb ǆ Ångström; ĳs: e\u0301t\u0301e. a.b ..., x?! 'so' \x1c end"]
