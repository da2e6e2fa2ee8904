"""Find benchmark passages in documents with one Aho-Corasick automaton.

A benchmark item is matched by its windows of consecutive words; an item
shorter than a window is one window by itself. Texts are compared by their
lower-cased alphanumeric words, so punctuation, spacing and ASCII case don't
matter. Each distinct benchmark word becomes one character, a window becomes a
short string of such characters, and the automaton reads every document once
in that alphabet. Hits are mapped back to character offsets of the original.

Defined cases: null or wordless texts have no words and no hits; null or
wordless items match nothing; repeated items count once; a null item id
marks words but isn't listed; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwatch.llm.kept import kept
from tickwatch.llm.words import ALPHANUMERIC, LOWER_ASCII, Words, find_words, hash_words, text_chunks

WINDOW = 13
#: Benchmark text that one automaton may hold; its memory is about 100 bytes for each byte of text.
BLOCK_BYTES = 2 << 20
#: Benchmark text that a job accepts.
BENCHMARK_BYTES = 64 << 20
#: Chunks of documents that are read against one block before the next block's automaton is built.
CHUNKS_PER_BLOCK = 16

REPORT = ("n_words long, n_hit long, passages array<struct<item:string,start:int,end:int>>")


class Scanner:
    """An automaton over the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words = find_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, LOWER_ASCII)
        self.vocabulary, codes = np.unique(hash_words(words), return_inverse=True)
        text = self._letters(codes + 1)
        windows: dict[str, set[int]] = {}
        for item, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            for i in range(begin, max(end - window, begin) + 1 if end > begin else begin):
                windows.setdefault(text[i:min(i + window, end)], set()).add(item)
        self.automaton = ahocorasick.Automaton()
        for key, found_in in windows.items():
            self.automaton.add_word(key, (len(key), sorted(found_in)))
        self.automaton.make_automaton()

    @staticmethod
    def _letters(codes: np.ndarray) -> str:
        """Code ``n`` as the ``n``-th character, leaving out the surrogates."""
        codes = codes.astype("<u4")
        return (codes + np.where(codes >= 0xD800, np.uint32(0x800), np.uint32(0))).tobytes().decode("utf-32-le")

    def scan(self, words: Words) -> list[tuple[int, int, int]]:
        """``(item, first word, end word)`` of every window occurrence, in words of the whole chunk."""
        if not len(self.vocabulary) or not len(words):
            return []
        hashes = hash_words(words)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        codes = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        # An unknown word before each further document keeps windows from crossing into it.
        text = self._letters(np.insert(codes, words.first[1:-1], 0))
        added = words.first[1:-1] + np.arange(len(words.first) - 2)
        found = []
        for last, (length, items) in self.automaton.iter(text):
            end = last + 1 - int(np.searchsorted(added, last))
            found += [(item, end - length, end) for item in items]
        return found


def _scanner(items: list, window: int) -> Scanner:
    key = hashlib.sha256(repr((items, window)).encode()).hexdigest()
    return kept(("scanner", key), lambda: Scanner(items, window))


def _spans(words: Words, hits: list[tuple[int, int, int]], names: list) -> tuple[np.ndarray, list[list[dict]]]:
    """Hit words of each document, and the passages merged for each item, as character offsets."""
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    passages: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
    if hits:
        letters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        document, merged = words.document(), []
        for item, begin, end in sorted(hits):
            covered[begin] += 1
            covered[end] -= 1
            if merged and merged[-1][0] == item and begin <= merged[-1][2] and document[begin] == document[merged[-1][1]]:
                merged[-1][2] = max(end, merged[-1][2])
            else:
                merged.append([item, begin, end])
        for item, begin, end in merged:
            d = document[begin]
            zero = letters[words.offset[d]]
            passages[d].append({"item": names[item], "start": int(letters[words.start[begin]] - zero),
                                "end": int(letters[words.end[end - 1]] - zero)})
    hit = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return hit[words.first[1:]] - hit[words.first[:-1]], passages


def item_blocks(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> list[list]:
    """The distinct benchmark items in blocks that one automaton can hold.

    Every task gets all blocks, so a benchmark over ``BENCHMARK_BYTES`` is
    refused rather than sent.
    """
    rows = items.selectExpr(f"cast(`{id_column}` as string) id", f"`{text_column}` text").distinct()
    blocks, size, total = [[]], 0, 0
    for row in rows.orderBy("id", "text").toLocalIterator():
        length = len((row["text"] or "").encode())
        size, total = size + length, total + length
        if total > BENCHMARK_BYTES:
            raise ValueError(f"the benchmark has over {BENCHMARK_BYTES} bytes of text; check it in parts")
        if blocks[-1] and size > BLOCK_BYTES:
            blocks.append([])
            size = length
        blocks[-1].append((row["id"], row["text"]))
    return blocks


def _scanned(batches, blocks: list[list], window: int):
    """Each chunk of documents with its word counts, hit counts and passages."""
    names = [name for block in blocks for name, _ in block]
    chunks = text_chunks(batches)
    while group := list(islice(chunks, CHUNKS_PER_BLOCK)):
        hits: list[list[tuple[int, int, int]]] = [[] for _ in group]
        before = 0
        for block in blocks:
            scanner = _scanner(block, window)
            for chunk, found in zip(group, hits):
                words = find_words(chunk.column("text"), ALPHANUMERIC, LOWER_ASCII)
                found += [(before + item, begin, end) for item, begin, end in scanner.scan(words)]
            before += len(block)
        for chunk, found in zip(group, hits):
            words = find_words(chunk.column("text"), ALPHANUMERIC, LOWER_ASCII)
            yield chunk, words.counts, *_spans(words, found, names)


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For every document: ``doc_id, n_words, n_hit, passages``.

    ``n_hit`` counts the words inside any matched window; ``passages`` lists
    the item and the character range of each matched stretch.
    """
    blocks, schema = item_blocks(items), f"doc_id {dict(docs.dtypes)['doc_id']}, {REPORT}"

    def report(batches):
        kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for chunk, n_words, n_hit, passages in _scanned(batches, blocks, window):
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(n_words), pa.array(n_hit), pa.array(passages, kind)],
                ["doc_id", "n_words", "n_hit", "passages"])

    return docs.select("doc_id", "text").mapInArrow(report, schema)


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns unchanged, of which benchmark passages make up less than a twentieth."""
    blocks = item_blocks(items)

    def keep(batches):
        for chunk, n_words, n_hit, _ in _scanned(batches, blocks, window):
            yield chunk.filter(pa.array((n_hit == 0) | (20 * n_hit < n_words)))

    return docs.mapInArrow(keep, docs.schema)
