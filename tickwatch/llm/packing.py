"""Pack documents into as few fixed-length training sequences as possible.

A document is a run of token ids; only one longer than a sequence is cut.
Groups of pieces are packed by best-fit decreasing. A lower bound from
dual-feasible functions certifies each group's number of sequences. Groups
that miss the bound give up their sequences with a gap, but never more than the
emptier half of all; certified groups give up their emptiest one. What was given
up is dealt to new groups and packed again, until one group is left.

Defined cases: a null text is an empty text, whose only token is the end
token; repeated rows are packed once each; an empty table gives an empty
result.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.encoding import encoder
from tickwatch.llm.tables import saved
from tickwatch.llm.words import text_chunks

SEQUENCE = 2048
#: Pieces that one task packs at a time.
GROUP_ROWS = 50_000
PIECES = "piece int, start long, length long, ids binary"


def document_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int = SEQUENCE, id_type: str = "<u4") -> DataFrame:
    """Token ids of every document in pieces of at most ``capacity``: ``doc_id, piece, start, length, ids``.

    ``definition`` is the content of a tokenizer file. ``ids`` are unsigned little-endian integers of 32 bits, or of
    16 bits with the ``id_type`` ``<u2``, which is enough for vocabularies of up to 65,536 tokens.
    """
    def cut(batches):
        encode = encoder(definition).encode
        for chunk in text_chunks(batches):
            ids = encode(chunk.column("text").to_pylist(), end_id)
            size = np.array([len(x) for x in ids], dtype=np.int64)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(ids)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            yield pa.RecordBatch.from_arrays([
                chunk.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                pa.array(np.minimum(size[row] - start, capacity)),
                pa.array([ids[r][s:s + capacity].astype(id_type).tobytes() for r, s in zip(row, start)], pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, {PIECES}")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, the best over a family of dual-feasible functions.

    For a threshold ``k``, lengths over ``capacity - k`` count as a whole
    sequence, lengths under ``k`` as nothing and the others as they are.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    total = count * np.arange(capacity + 1)
    counts, totals = np.concatenate([[0], np.cumsum(count)]), np.concatenate([[0], np.cumsum(total)])
    k = np.arange(capacity // 2 + 1)
    whole = counts[-1] - counts[capacity - k + 1]
    between = totals[capacity - k + 1] - totals[k]
    return int(np.max(whole + -(-between // capacity)))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and each sequence's gap."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps: list[int] = []
    open_gaps = 0  # bit g is set while some sequence has a gap of g
    order = np.argsort(-lengths, kind="stable")
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = open_gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            chosen = by_gap[gap].pop()
            if not by_gap[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, chosen = capacity, len(gaps)
            gaps.append(capacity)
        sequence[i], offset[i] = chosen, capacity - gap
        gaps[chosen] = left = gap - size
        if left:
            by_gap[left].append(chosen)
            open_gaps |= 1 << left
    return sequence, offset, np.array(gaps, np.int64)


def _placer(round_no: int, last: bool, capacity: int):
    """Packs one group; ``_settled`` marks the pieces of sequences that stay as they are."""
    def place(table):
        lengths = table.column("length").to_numpy()
        sequence, offset, gap = best_fit(lengths, capacity)
        if last:
            settled = np.ones(len(gap), bool)
        elif len(gap) == least_sequences(lengths, capacity):
            settled = np.arange(len(gap)) != np.argmax(gap)
        else:
            # Some lengths leave a gap in every sequence, so the fuller half stays in any case.
            settled = gap <= np.sort(gap)[(len(gap) - 1) // 2]
        number = (round_no << 56) + (table.column("_group")[0].as_py() << 28) + sequence
        return table.drop_columns(["_group"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offset)).append_column("_settled", pa.array(settled[sequence]))

    return place


def pack(pieces: DataFrame, capacity: int = SEQUENCE, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); its other
    columns are carried along, but for ``sequence_id`` and ``offset``.
    """
    waiting, done, round_no = pieces.drop("sequence_id", "offset", "_group", "_settled"), [], 0
    columns = waiting.columns
    while True:
        groups = max(1, math.ceil(waiting.count() / group_rows))

        key = F.pmod(F.xxhash64("doc_id", "piece", F.lit(round_no)), F.lit(groups))
        schema = ", ".join(f"`{k}` {t}" for k, t in waiting.dtypes)
        packed = saved(waiting.withColumn("_group", key).groupBy("_group").applyInArrow(
            _placer(round_no, groups == 1, capacity), f"{schema}, sequence_id long, offset long, _settled boolean"), "packed")
        done.append(packed.where("_settled").drop("_settled"))
        if groups == 1:
            return reduce(DataFrame.unionAll, done)
        waiting, round_no = packed.where("not _settled").select(*columns), round_no + 1
