"""Words of whole Arrow text columns, found and hashed with numpy.

A column of texts is one byte buffer, so words are runs of "word bytes" in
it. Characters beyond ASCII always count as word characters, which makes the
byte view exact for UTF-8. Nulls are empty texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once, which bounds the working memory of a task.
CHUNK_BYTES = 4 << 20
#: The same for steps that work out many numbers for each word or byte.
SMALL_CHUNK_BYTES = 256 << 10
#: Words longer than this are hashed one by one.
LONG_WORD = 64

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
#: Everything but the space and the control characters tab to carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
#: Digits, lower-case letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Words:
    """Words of a text column: word ``i`` is ``data[start[i]:end[i]]``.

    Document ``d`` has the words ``first[d]`` to ``first[d + 1]``; its bytes
    begin at ``offset[d]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    offset: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def document(self) -> np.ndarray:
        """The document position of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of about ``limit`` text bytes; a longer text is a slice of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(size, dtype=np.int64), 0
        while begin < len(size):
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offset = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offset[0]:offset[-1]], offset - offset[0]


def find_words(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK, fold: np.ndarray | None = None) -> Words:
    """Find the words of each text; ``fold`` maps bytes (such as to lower case) beforehand."""
    data, offset = text_bytes(column)
    if fold is not None:
        data = np.frombuffer(data.tobytes().translate(fold.tobytes()), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), dtype=bool)
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offset[:-1][offset[:-1] < len(data)]] = False
    after[offset[1:][offset[1:] > 0] - 1] = False
    start = np.flatnonzero(inside[1:-1] & ~before)
    end = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offset), offset)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashed sequences, one after the other."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, eight bytes at a time."""
    length = words.end - words.start
    result = mix(length.astype(np.uint64) + np.uint64(0x51ED270B))
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
    todo = np.flatnonzero(length <= LONG_WORD)
    for step in range(0, LONG_WORD, 8):
        if step:
            todo = todo[length[todo] > step]
        if not len(todo):
            break
        part = eight[words.start[todo] + step] & keep[np.minimum(length[todo] - step, 8)]
        result[todo] = join_hashes(result[todo], part)
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(words.data[words.start[i]:words.end[i]].tobytes(), digest_size=8).digest()
        result[i] = int.from_bytes(digest, "little")
    return result


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive entries, in ``log2(size)`` passes. Windows may cross documents."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    done, width, block, span = None, 0, hashes, 1
    while True:
        if size & span:
            n = len(hashes) - width - span + 1
            done = block[:n] if done is None else join_hashes(done[:n], block[width:width + n])
            width += span
        if width == size:
            return done.copy() if done is hashes else done
        block = join_hashes(block[:len(block) - span], block[span:])
        span *= 2


def windows_inside(words: Words, size: int) -> np.ndarray:
    """Start positions of the ``size``-word windows that lie within one document."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words)) + size <= last)
