"""Score texts with a hashed maximum-entropy language model.

The probability of a word is factored: first its class, then its member of
that class, each by a softmax over features of the words before it (the last
word, the last two, and the one before the last alone). Features are hashed into
weight tables, whose size follows the vocabulary. Frequent words are members of their own; all
others share members by their ending, and within such a member a word
counts by its frequency. One imaginary unseen word per member takes
all words that training did not have, so probabilities never add up to more than one.

Every task runs gradient updates over its training texts, and the weights of all tasks
are averaged, each row by how much was learned for it. Word counts cover all training texts. Words
frequent enough to be few are looked up in each task; the others join the counts
by key, and none of them is frequent enough to make a hot key.

Defined cases: a null text has only the end-of-text token; repeated rows are
learned and scored once each; with no training text every word is unseen.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.tables import saved
from tickwatch.llm.words import LOWER_ASCII, NOT_BLANK, Words, find_words, hash_words, join_hashes, text_chunks

CLASSES = MEMBERS = 32
#: Words with a member of their own; the other members are shared.
OWN = 768
#: Each of the two weight tables has this many rows for every unit of the square root of the number of distinct
#: words. Tables so grow with the corpus, but stay small enough for a task: a billion words ask for a million rows.
ROWS_PER_ROOT = 32
#: Few words still make many pairs, so tables have at least this many rows.
LEAST_ROWS = 1 << 13
#: Words above this share of the training text are looked up in each task: a million at most.
FREQUENT = 1e-6
STEP, BATCH = 0.3, 4096
END = np.uint64(0x454E44)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every token, and each text's first token. A text is its lower-case words and an end."""
    words = find_words(column, NOT_BLANK, LOWER_ASCII)
    hashes = np.insert(hash_words(words), words.first[1:], END)
    return hashes, np.insert(_ending(words), words.first[1:], 0), words.first + np.arange(len(words.first))


def _ending(words: Words) -> np.ndarray:
    """One of the shared members, by the last two bytes of each word."""
    last = words.data[words.end - 1].astype(np.int64)
    other = np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0)
    return (last * 31 + other * 131) % (CLASSES * MEMBERS - OWN)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Every distinct token with its number: ``word, ending, n``."""
    def count(batches):
        for chunk in text_chunks(batches):
            hashes, ending, _ = tokens(chunk.column("text"))
            found, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(ending[at]), pa.array(n)],
                                             ["word", "ending", "n"])

    return docs.select("text").mapInArrow(count, "word long, ending long, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Vocabulary:
    """Counts of frequent words, each word's member, and the size of every member."""

    def __init__(self, counts: DataFrame):
        self.total, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.rows = max(LEAST_ROWS, 1 << math.ceil(math.log2(ROWS_PER_ROOT * math.sqrt(self.distinct + 1))))
        frequent = counts.where(F.col("n") > FREQUENT * self.total).toArrow()
        words = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
        n, ending = frequent["n"].to_numpy().astype(np.int64), frequent["ending"].to_numpy().astype(np.int64)
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        self.leaf = OWN + ending[order]
        own = np.lexsort((self.words, -self.n))[:OWN]
        self.leaf[own] = np.arange(len(own))
        size = np.zeros((CLASSES * MEMBERS, 2))
        for row in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
            size[OWN + row["ending"]] = row["n"], row["v"]
        np.add.at(size, OWN + ending[order][own], np.stack([-self.n[own], -np.ones(len(own), int)], axis=1))
        size[:len(own)] = np.stack([self.n[own], np.zeros(len(own))], axis=1)
        # A shared member also stands for one unseen word.
        self.inside = np.log10(size.sum(axis=1) + 1)
        self.inside[:OWN] = 0
        share = (size[:, 0] + 0.5).reshape(CLASSES, MEMBERS)
        self.class_bias = np.log(share.sum(axis=1) / share.sum()).astype(np.float32)
        self.member_bias = np.log(share / share.sum(axis=1, keepdims=True)).astype(np.float32)

    def look_up(self, hashes: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The member of every token, and its count, which is -1 if it isn't frequent."""
        if not len(self.words):
            return OWN + ending, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        return np.where(known, self.leaf[at], OWN + ending), np.where(known, self.n[at], -1)


def features(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Three hashed features of what stands before every token, within its text."""
    before = np.zeros((2, len(hashes)), np.uint64)
    for back in (1, 2):
        before[back - 1, back:] = hashes[:-back]
        for i in range(back):
            inside = first[:-1][first[:-1] + i < first[1:]] + i
            before[back - 1, inside] = 0
    last, skipped = before
    return np.stack([join_hashes(last, np.uint64(1)), join_hashes(last, skipped), join_hashes(skipped, np.uint64(2))])


class Weights:
    """Two weight tables: one for classes, one for the members of the class at hand."""

    def __init__(self, vocabulary: Vocabulary, values: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self.rows = vocabulary.rows
        self.values = np.zeros((2 * self.rows, CLASSES), np.float32) if values is None else values
        self.learned = np.zeros(2 * self.rows, np.int64)

    def _softmax(self, rows: np.ndarray, bias: np.ndarray) -> np.ndarray:
        scores = self.values[rows[0]]
        for row in rows[1:]:
            scores += self.values[row]
        scores += bias
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
        return scores

    def _steps(self, found: np.ndarray, leaf: np.ndarray):
        """For both softmaxes: the rows of the features, the probabilities and the right outcome."""
        group, member = np.divmod(leaf, MEMBERS)
        rows = (found % np.uint64(self.rows)).astype(np.int64)
        yield rows, self._softmax(rows, self.vocabulary.class_bias), group
        # The last two words together say too little about single members: held-out texts score lower with them.
        rows = self.rows + (join_hashes(found[[0, 2]], group.astype(np.uint64)) % np.uint64(self.rows)).astype(np.int64)
        yield rows, self._softmax(rows, self.vocabulary.member_bias[group]), member

    def learn(self, found: np.ndarray, leaf: np.ndarray) -> None:
        """One gradient update for a batch of tokens; a row's steps shrink with what it has learned."""
        for rows, p, right in self._steps(found, leaf):
            p[np.arange(len(right)), right] -= 1
            for row in rows:
                order = np.argsort(row)
                touched, begin, n = np.unique(row[order], return_index=True, return_counts=True)
                self.learned[touched] += n
                step = STEP / np.sqrt(self.learned[touched]).astype(np.float32)
                total, often = p[order[begin]], n > 1  # most features are met once
                if often.any():
                    total[often] = np.add.reduceat(p[order[np.repeat(often, n)]], np.cumsum(n[often]) - n[often])
                self.values[touched] -= step[:, None] * total

    def score(self, found: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        """log10 of the probability of every token's member."""
        return sum(np.log10(np.maximum(p[np.arange(len(right)), right], 1e-30)) for _, p, right in self._steps(found, leaf))


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights learned from all texts of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = [f"w{i}" for i in range(CLASSES)]

    def learn(batches):
        weights = Weights(shared.value)
        for chunk in text_chunks(batches):
            hashes, ending, first = tokens(chunk.column("text"))
            leaf, _ = shared.value.look_up(hashes, ending)
            found = features(hashes, first)
            for i in range(0, len(leaf), BATCH):
                weights.learn(found[:, i:i + BATCH], leaf[i:i + BATCH])
        row = np.flatnonzero(weights.learned)
        n = weights.learned[row].astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(n), *[pa.array(weights.values[row, i] * n) for i in range(CLASSES)]], ["row", "n", *names])

    schema = "row long, n double, " + ", ".join(f"{x} double" for x in names)
    learned = docs.select("text").mapInArrow(learn, schema).groupBy("row").agg(
        *[(F.sum(x) / F.sum("n")).alias(x) for x in names]).toArrow()
    values = np.zeros((2 * vocabulary.rows, CLASSES), np.float32)
    for i, name in enumerate(names):
        values[learned["row"].to_numpy(), i] = learned[name].to_numpy()
    return values


def score(docs: DataFrame, learn: str) -> DataFrame:
    """Learn from the rows for which the condition ``learn`` holds, then score all.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score`` (add-one unigram model) and ``score``
    (this model), both log10 probabilities of the whole text.
    """
    training = docs.where(learn)
    counts = saved(count_tokens(training), "word-counts")
    vocabulary = Vocabulary(counts)
    spread = docs.sparkSession.sparkContext.broadcast((vocabulary, train(training, vocabulary)))

    def apply(batches):
        vocabulary, values = spread.value
        weights = Weights(vocabulary, values)
        for chunk in text_chunks(batches):
            hashes, ending, first = tokens(chunk.column("text"))
            leaf, n = vocabulary.look_up(hashes, ending)
            found = features(hashes, first)
            p = np.concatenate([weights.score(found[:, i:i + BATCH], leaf[i:i + BATCH])
                                for i in range(0, len(leaf), BATCH)]).astype(np.float64)
            seen = np.log10(np.maximum(n, 0) + 1.0)
            rare = n < 0
            # A word with a member of its own has all of it; the others share by their counts.
            p += np.where(leaf < OWN, 0, seen - vocabulary.inside[leaf])
            begin = np.concatenate([[0], np.cumsum(rare)])[first]
            lists = pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(hashes[rare].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(np.diff(first)), *[pa.array(np.add.reduceat(x, first[:-1])) for x in (
                    (~rare).astype(np.int64), seen, p)], lists], ["doc_id", "n_tokens", "n_frequent", "seen", "p", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(
        apply, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_frequent long, seen double, p double, rare array<long>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    size = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("seen") + more - F.col("n_tokens") * size).alias("base_score"), (F.col("p") + more).alias("score"))
