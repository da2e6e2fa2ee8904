"""Quality filtering by weak supervision: rules vote, and their accuracy is learned.

Every rule says good, bad or nothing about a document. Expectation-maximisation
over the counts of all vote patterns estimates how often each rule is right,
on good and on bad documents, without labels. A document's score is the probability of being good, given its
votes. Everything is a Spark SQL expression; the estimation aggregates a table
that has at most one row for each pattern of votes.

Defined cases: a null text has no words; a document on which every rule
abstains gets the share of good documents as its score; repeated rows are
scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.tables import saved

BLANK = r" \t\n\x0B\f\r"
#: Common function words of the languages that the corpus is made of.
FUNCTION_WORDS = ("the of and to in a is that for it was with "
                  "der die und das ist den ein nicht mit zu "
                  "de la que el en y los un para con "
                  "le et les des une est dans qui pour du").split()
#: Each rule: a measure, and the condition for a good and for a bad vote.
RULES = {
    "symbols": ("n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "repeated_lines": ("n_lines > 4 and n_dup_lines <= 0.1 * n_lines", "n_lines > 4 and n_dup_lines > 0.3 * n_lines"),
    "repeated_words": ("n_words > 20 and n_repeat_words <= 0.05 * n_words", "n_repeat_words > 0.3 * n_words"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    "function_words": ("n_function_words >= 0.1 * n_words", "n_function_words < 0.02 * n_words"),
    "capitals": ("n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    "sentence_ends": ("n_ends >= 0.02 * n_words", "n_ends = 0 and n_words > 50"),
}
#: At most so many rounds of estimation; it ends when the share of good documents stands still.
STEPS = 15
#: What is believed of a rule before any document is seen: its votes on good
#: documents are nearly always right, and it notices a third of the bad ones.
BELIEF, ON_GOOD, ON_BAD = 20, 0.99, 0.33


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row, however often a later lambda reads them.

    The optimizer copies a plain projection into the expressions above it, even
    into the body of a lambda. It does not move expressions out of a generator.
    """
    names = list(columns)
    return df.select("*", F.inline(F.array(F.struct(*[columns[n].alias(n) for n in names]))))


def text_measures(docs: DataFrame) -> DataFrame:
    """Per document the counts on which the rules vote; each reads the whole text."""
    rows = once(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        words=F.filter(F.split("text", f"[{BLANK}]+"), lambda w: w != ""),
        lines=F.filter(F.split("text", "\n"), lambda x: x.rlike(f"[^{BLANK}]")))
    # The three-word windows in order of their hash, so that equal ones are neighbours.
    rows = once(rows, windows=F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                             (w, i) -> struct(xxhash64(w, words[i + 1], words[i + 2]) as h, i as i)))"""))
    repeated = F.expr("""
        array_sort(transform(filter(windows, (x, k) -> get(windows, k - 1).h <=> x.h or get(windows, k + 1).h <=> x.h),
                             x -> x.i))""")
    # A repeated window adds the words that the one before it did not cover.
    covered = F.aggregate(repeated, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return rows.select(
        "doc_id", *[value.cast("long").alias(name) for name, value in {
            "n_words": F.size("words"),
            "word_chars": F.length(F.array_join("words", "")),
            "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
            "n_repeat_words": covered,
            "n_lines": F.size("lines"),
            "n_function_words": F.size(F.filter("words", lambda w: w.isin(FUNCTION_WORDS))),
            "n_capitals": F.regexp_count("text", F.lit("\\p{Lu}")),
            "n_ends": F.regexp_count("text", F.lit(f"[.!?](?=[{BLANK}]|$)")),
        }.items()])


def votes(measures: DataFrame) -> DataFrame:
    """Add each rule's vote as a column ``vote_<rule>``: 1 good, -1 bad, 0 nothing. No words, no votes."""
    return measures.select("*", *[
        F.expr(f"case when n_words = 0 then 0 when {bad} then -1 when {good} then 1 else 0 end").alias(f"vote_{name}")
        for name, (good, bad) in RULES.items()])


def posterior(prior: float, accuracy: dict[str, tuple[float, float]]) -> Column:
    """The probability of a good document, given its votes.

    ``accuracy`` has, for each rule, how often its votes are right on good and on bad documents.
    """
    logit = F.lit(math.log(prior / (1 - prior)))
    for name, (good, bad) in accuracy.items():
        vote = F.col(f"vote_{name}")
        logit = logit + F.when(vote > 0, math.log(good / (1 - bad))).when(vote < 0, math.log((1 - good) / bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-logit))


def learn_accuracies(voted: DataFrame, steps: int = STEPS) -> tuple[float, dict[str, tuple[float, float]]]:
    """Estimate the share of good documents and each rule's accuracies from all vote patterns.

    The first estimate is what is believed of any rule. It stays in the later ones with
    the weight of ``BELIEF`` votes, which keeps them off 0 and 1.
    """
    names = [f"vote_{name}" for name in RULES]
    patterns = saved(voted.groupBy(*names).agg(F.count("*").alias("n")), "vote-patterns")
    total = lambda column, of: F.coalesce(F.sum(F.when(F.expr(of), F.col(column))), F.lit(0.0))
    prior, accuracy = 0.8, dict.fromkeys(RULES, (ON_GOOD, ON_BAD))
    for _ in range(steps):
        counted = patterns.withColumn("good", F.col("n") * posterior(prior, accuracy)).withColumn("bad", F.expr("n - good"))
        row = counted.agg(
            total("good", "true").alias("good"), total("bad", "true").alias("bad"),
            *[total(kind, f"{v} {of}").alias(f"{v} {of}") for v in names for kind, of in (
                ("good", "> 0"), ("good", "< 0"), ("bad", "< 0 "), ("bad", "> 0 "))]).first()
        share = lambda right, wrong, belief: (row[right] + belief * BELIEF) / (row[right] + row[wrong] + BELIEF)
        accuracy = {rule: (share(f"{v} > 0", f"{v} < 0", ON_GOOD), share(f"{v} < 0 ", f"{v} > 0 ", ON_BAD))
                    for rule, v in zip(RULES, names)}
        before, prior = prior, (row["good"] + 1) / (row["good"] + row["bad"] + 2)
        if abs(prior - before) < 1e-4:
            break
    return prior, accuracy


def judge(docs: DataFrame) -> DataFrame:
    """The measures and votes of every document, with its probability ``p_good`` of being good."""
    voted = saved(votes(text_measures(docs)), "votes")
    return voted.withColumn("p_good", posterior(*learn_accuracies(voted)))
