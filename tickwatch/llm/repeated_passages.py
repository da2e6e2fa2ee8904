"""Remove passages that stand earlier in the corpus, by relative Lempel-Ziv parsing.

Each document is factored against the phrases of all documents. A phrase is
``PHRASE`` words in a row, and the index knows the first place of every phrase
that occurs twice. A factor starts at a phrase with an earlier place and is extended greedily
while the next phrase stands next to it there. Every phrase across the border of two
factors is looked up too, so no repetition is lost where one ends.

Most phrases occur once and never leave their task. Equal phrases contain the
same least five-word hash, so a first pass counts only such anchors, a tenth of
all positions. A bitmap of fixed size then tells which phrases may occur twice. False
alarms cost time, not correctness. A task sends a phrase once, however often it has it,
so a phrase that a third of all documents share stays small.

Defined cases: null and wordless texts have no phrases and stay as they are; rows that repeat a ``doc_id``
are the same document, so equal places don't count as earlier; a null
``doc_id`` comes first; a document that only repeats others keeps an empty text.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.kept import forget
from tickwatch.llm.words import SMALL_CHUNK_BYTES, Words, find_words, hash_windows, hash_words, text_chunks, windows_inside

PHRASE, ANCHOR = 20, 5
#: Size of the bitmap of repeated anchors: 2^27 bits are 16 MB.
SLOT_BITS = 27
#: Most phrases that one task compares at a time, and text bytes that one task cuts at a time.
TASK_PHRASES, TASK_BYTES = 4_000_000, 16 << 20

PLACES = "docs binary, starts binary, sources binary, source_starts binary"
FACTORS = "array<struct<start:int,end:int,source:long,source_start:int>>"


def _slide(pick, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (a minimum or maximum) over every ``width`` consecutive values, for a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _phrases(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, five-word hashes, the start of each phrase and its anchor."""
    hashes = hash_words(words)
    grams, starts = hash_windows(hashes, ANCHOR), windows_inside(words, PHRASE)
    if not len(starts):
        return hashes, grams, starts, np.zeros(0, np.uint64)
    return hashes, grams, starts, _slide(np.minimum, grams, PHRASE - ANCHOR + 1)[starts]


def _pack(values: np.ndarray) -> bytes:
    """Numbers with equal bytes side by side, which compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    parts = [np.frombuffer(x, np.uint8).reshape(size, -1).T.copy().view(dtype).ravel() for x in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _ids(column: pa.Array) -> np.ndarray:
    return pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """Bitmap over the low bits of all anchors that occur at two places or more."""
    width = PHRASE - ANCHOR + 1

    def count(batches):
        forget()
        for chunk in text_chunks(batches, limit=SMALL_CHUNK_BYTES):
            _, grams, starts, anchors = _phrases(find_words(chunk.column("text")))
            # A five-word hash is an anchor if it is the least of some phrase around it.
            least = np.zeros(len(grams) + width - 1, np.uint64)
            least[starts + width - 1] = anchors
            chosen = grams[_slide(np.maximum, least, width) == grams] if len(starts) else grams[:0]
            found, n = np.unique(chosen, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))],
                                             ["anchor", "n"])

    counts = docs.select("text").mapInArrow(count, "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n"))
    slot = F.col("anchor").bitwiseAND((1 << SLOT_BITS) - 1)
    parts = counts.where("n > 1").groupBy(F.shiftright(slot, 15).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(32767)).alias("bits")).toArrow()
    bitmap = np.zeros((1 << SLOT_BITS - 15, 4096), np.uint8)
    for part, bits in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        bitmap[part] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _first(phrase: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by phrase and place, and in it the position of each phrase's first place."""
    order = np.lexsort((start, doc, phrase))
    new = np.concatenate([[True], phrase[order][1:] != phrase[order][:-1]]) if len(order) else np.zeros(0, bool)
    return order, np.flatnonzero(new)[np.cumsum(new) - 1] if len(order) else order


def repeated_phrases(docs: DataFrame, groups: int, parts: int) -> DataFrame:
    """Packed places of phrases with an earlier place, dealt to ``groups`` by document."""
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))

    def by_group(doc, start, source, source_start):
        group = doc % groups
        order = np.argsort(group, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            if len(part):
                yield int(group[part[0]]), [_pack(x[part]) for x in (doc, start, source, source_start)]

    def repeatable(chunk):
        """The phrases that may occur twice, with their documents and starts."""
        words = find_words(chunk.column("text"))
        hashes, _, starts, anchors = _phrases(words)
        slot = anchors & np.uint64((1 << SLOT_BITS) - 1)
        starts = starts[(bitmap.value[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        row = np.searchsorted(words.first, starts, side="right") - 1
        phrase = hash_windows(hashes, PHRASE)[starts] if len(starts) else np.zeros(0, np.uint64)
        return phrase, _ids(chunk.column("doc_id"))[row], (starts - words.first[row]).astype(np.int32)

    def send(batches):
        forget()
        for chunk in text_chunks(batches):
            phrase, doc, start = map(np.concatenate, zip(*map(repeatable, text_chunks([chunk], limit=SMALL_CHUNK_BYTES))))
            if not len(phrase):
                continue
            order, first = _first(phrase, doc, start)
            phrase, doc, start = phrase[order], doc[order], start[order]
            alone = first == np.arange(len(first))
            part = (phrase >> np.uint64(32)).astype(np.int64) % parts
            rows = []
            for p in np.unique(part[alone]):
                these = alone & (part == p)
                rows.append((int(p), -1, _pack(phrase[these]), _pack(doc[these]), _pack(start[these]), b"", b""))
            # Phrases that this task has twice are settled here; they travel along to their documents.
            later = ~alone & ((doc != doc[first]) | (start != start[first]))
            for group, packed in by_group(doc[later], start[later], doc[first][later], start[first][later]):
                rows.append((group % parts, group, b"", *packed))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64(), pa.int64(), *[pa.binary()] * 5])],
                ["part", "group", "phrases", "docs", "starts", "sources", "source_starts"])

    def compare(table):
        forget()
        settled = table.filter(pc.greater_equal(table["group"], 0))
        asked = table.filter(pc.less(table["group"], 0))
        phrase = _unpack(asked["phrases"], "u8")
        doc, start = _unpack(asked["docs"], "i8"), _unpack(asked["starts"], "i4")
        order, first = _first(phrase, doc, start)
        doc, start = doc[order], start[order]
        later = (doc != doc[first]) | (start != start[first])
        rows = list(by_group(doc[later], start[later], doc[first][later], start[first][later]))
        kinds = [pa.int64(), *[pa.binary()] * 4]
        names = ["group", "docs", "starts", "sources", "source_starts"]
        found = pa.table([pa.array(x, t) for x, t in zip(zip(*[(g, *p) for g, p in rows]) if rows else [[]] * 5, kinds)], names)
        return pa.concat_tables([settled.select(names).cast(found.schema), found])

    sent = docs.select("doc_id", "text").mapInArrow(send, f"part long, group long, phrases binary, {PLACES}")
    return sent.groupBy("part").applyInArrow(compare, f"group long, {PLACES}")


def _factors(start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Greedy factors of one document from its repeated phrases in order: word range, source and start there."""
    goes_on = (np.diff(start) == 1) & (np.diff(source) == 0) & (np.diff(source_start) == 1)
    begin = np.flatnonzero(np.concatenate([[True], ~goes_on]))
    end = np.concatenate([begin[1:], [len(start)]]) - 1
    return [(int(start[b]), int(start[e]) + PHRASE, int(source[b]), int(source_start[b])) for b, e in zip(begin, end)]


def _cut(words: Words, row: int, covered: np.ndarray) -> str:
    """The text without its covered words and the blanks after them."""
    first, text_end = words.first[row], words.offset[row + 1]
    edges = np.concatenate([words.start[first:words.first[row + 1]], [text_end]])
    edges[0] = words.offset[row]
    keep = np.diff(np.concatenate([[True], covered, [True]]).astype(np.int8))
    begin, end = np.flatnonzero(keep == -1), np.flatnonzero(keep == 1)
    return b"".join(words.data[edges[b]:edges[e]].tobytes() for b, e in zip(begin, end)).decode()


def _parsed(docs: DataFrame, report: bool) -> DataFrame:
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups, parts = math.ceil(size / TASK_BYTES) | 1, math.ceil(size / 4 / TASK_PHRASES) or 1
    places = repeated_phrases(docs, groups, parts)
    key = "_group" + "_" * max(map(len, docs.columns))  # longer than any column's name

    def cut(table, found):
        forget()
        doc, start = _unpack(found["docs"], "i8"), _unpack(found["starts"], "i4")
        source, source_start = _unpack(found["sources"], "i8"), _unpack(found["source_starts"], "i4")
        order = np.lexsort((start, doc))
        doc, start, source, source_start = doc[order], start[order], source[order], source_start[order]
        done = []
        for chunk in text_chunks(table.drop_columns([key]).to_batches(), limit=SMALL_CHUNK_BYTES):
            words, texts, removed, factors = find_words(chunk.column("text")), chunk.column("text").to_pylist(), [], []
            for row, doc_id in enumerate(_ids(chunk.column("doc_id"))):
                part = slice(np.searchsorted(doc, doc_id), np.searchsorted(doc, doc_id, side="right"))
                own = _factors(start[part], source[part], source_start[part]) if part.start < part.stop else []
                covered = np.zeros(words.counts[row], bool)
                for begin, end, _, _ in own:
                    covered[begin:end] = True
                if own and len(covered):
                    texts[row] = _cut(words, row, covered)
                removed.append(int(covered.sum()))
                factors.append([dict(zip(("start", "end", "source", "source_start"), f)) for f in own])
            chunk = chunk.set_column(chunk.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            if report:
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64()), ("source_start", pa.int32())]))
                chunk = pa.RecordBatch.from_arrays([*chunk.columns, pa.array(words.counts), pa.array(removed, pa.int64()), pa.array(factors, kind)],
                                                   [*chunk.schema.names, "n_words", "n_removed", "factors"])
            done.append(pa.Table.from_batches([chunk]))
        return pa.concat_tables(done)

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).min))
    schema = ", ".join(f"`{k}` {t}" for k, t in docs.dtypes) + (f", n_words long, n_removed long, factors {FACTORS}" if report else "")
    return docs.withColumn(key, F.pmod(doc, F.lit(groups))).groupBy(key).cogroup(
        places.groupBy("group")).applyInArrow(cut, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """For every document: ``doc_id, text`` (what is left), ``n_words, n_removed`` and ``factors``.

    A factor is a range of words with the document and word where that passage stands earlier.
    """
    return _parsed(docs.select("doc_id", "text"), report=True)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without passages that stand earlier in the corpus."""
    return _parsed(docs, report=False)
