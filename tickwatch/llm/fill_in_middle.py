"""Rearrange documents so that a language model learns to fill in their middle.

A text is cut at two places between its units (words with the blanks before them) and written
with markers as prefix-suffix-middle or suffix-prefix-middle; the rest of the documents stays as it is. All
draws come from a digest of the document's id, so a lost task makes the same cuts again.

The places where a text may be cut are a sorted set of byte offsets, kept as Roaring bitmaps keep
theirs: in containers of 65,536 offsets, each a list, a bitmap or runs, whichever is smallest, with
the cumulative number of offsets before each. The k-th place is found by a search for its container and a
selection within it, so very long texts cost no more a cut than short ones.

Defined cases: a null text is an empty text and stays plain, as do texts that hold a marker; a null id draws
like an empty one; rows that repeat an id are cut alike if their texts agree; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.words import NOT_BLANK, find_words, text_chunks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Of 100 documents, so many are rearranged, and of 100 of those, so many start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SEED = 42

SPAN = 1 << 16
#: Bytes of a bitmap container; a list takes two for each offset and a run four.
BITMAP_BYTES = SPAN // 8


class ListContainer:
    """Few offsets: the sorted values themselves."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    """Many scattered offsets: one bit each, with the number of bits before every byte."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, bool)
        bits[low] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64) - np.bitwise_count(self.bytes)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.before, k, side="right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bytes[byte:byte + 1], bitorder="little"))
        return 8 * byte + int(inside[k - self.before[byte]])


class RunContainer:
    """Consecutive offsets: where each run starts, and the number of offsets before it."""

    def __init__(self, low: np.ndarray, begin: np.ndarray):
        self.start, self.before = low[begin].astype(np.uint16), begin

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.start[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ListContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below ``SPAN``."""
    begin = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(begin) < min(2 * len(low), BITMAP_BYTES):
        return RunContainer(low, begin)
    return ListContainer(low) if 2 * len(low) <= BITMAP_BYTES else BitmapContainer(low)


class BoundarySet:
    """A sorted set of offsets that returns its k-th member."""

    def __init__(self, offsets: np.ndarray):
        high = offsets // SPAN
        begin = np.flatnonzero(np.diff(high, prepend=-1))
        self.high, self.before = high[begin], begin
        self.containers = [container(part % SPAN) for part in np.split(offsets, begin[1:])]

    def select(self, k: int) -> int:
        i = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.high[i]) * SPAN + self.containers[i].select(k - int(self.before[i]))


def characters(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST,
                   seed: int = SEED) -> DataFrame:
    """For every document: ``doc_id, n`` (units), ``form``, ``prefix_chars, middle_chars`` and the new ``text``.

    ``form`` is ``plain``, ``psm`` or ``spm``. The lengths are null for plain texts.
    """
    def arrange(doc_id: str, text: bytes, ends: np.ndarray) -> tuple[str, int | None, int | None, bytes]:
        digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        if not text or draws[2] % 100 >= rearranged or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return PLAIN, None, None, text
        places = BoundarySet(np.concatenate([[0], ends]))
        first, second = sorted(places.select(draw % (len(ends) + 1)) for draw in draws[:2])
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        if draws[3] % 100 < suffix_first:
            form, new = SPM, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
        else:
            form, new = PSM, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
        return form, characters(prefix), characters(middle), new

    def transform(batches):
        for chunk in text_chunks(batches):
            words = find_words(chunk.column("text"), NOT_BLANK)
            ids = chunk.column("doc_id").cast(pa.string()).to_pylist()
            n, rows = [], []
            for i, doc_id in enumerate(ids):
                start, end = words.offset[i], words.offset[i + 1]
                ends = words.end[words.first[i]:words.first[i + 1]] - start
                if end > start and not NOT_BLANK[words.data[end - 1]]:
                    ends = np.append(ends, end - start)  # blanks after the last word are a unit of their own
                n.append(len(ends))
                rows.append(arrange(doc_id or "", words.data[start:end].tobytes(), ends))
            form, prefix, middle, text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(text, pa.binary()).cast(pa.string(), safe=False)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        transform, f"doc_id {dict(docs.dtypes)['doc_id']}, n long, form string, prefix_chars long, middle_chars long, text string")


def restored(text: Column, form: Column) -> Column:
    """The document's own text, put together again from its rearranged ``text`` and ``form``."""
    part = F.split(text, "<[PSM]>", -1)
    return (F.when(form == PSM, F.concat(part[1], part[3], part[2]))
            .when(form == SPM, F.concat(part[2], part[3], part[1])).otherwise(text))
