import os
import random
import weakref
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tickwatch.llm import contamination, encoding, packing, sequence_files
from tickwatch.llm.packing import best_fit, document_pieces, least_sequences, pack

from .texts import ODD, prose, table

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def definition(name):
    return encoding.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + [prose(rng, rng.choice([1, 30, 300, 3000])) for _ in range(60)] + ["same text"] * 5


def whole(name, texts, end):
    t = Tokenizer.from_str(definition(name))
    return [x.ids + [end] for x in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", FILES)
def test_pieces_give_the_ids_of_whole_texts(texts, name, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED", 50)
    encoder = encoding.Encoder(definition(name))
    for _ in range(3):
        assert [x.tolist() for x in encoder.encode(texts, 7)] == whole(name, texts, 7)


def test_a_worker_keeps_one_large_helper_at_a_time():
    encoder = weakref.ref(encoding.encoder(definition(FILES[1])))
    assert encoding.encoder(definition(FILES[1])) is encoder()
    items = [("item", "some made-up words")]
    contamination._scanner(items, 13)
    assert encoder() is None


def test_sequences_read_back(spark, texts, tmp_dir):
    docs = table(spark, texts).repartition(5)
    index = sequence_files.write_sequences(docs, definition(FILES[0]), 2, tmp_dir + "/out", length=64)
    rows = sorted(sequence_files.read_documents(index).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, ids in zip(rows, whole(FILES[0], texts, 2), strict=True):
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    reader = sequence_files.SequenceReader(rows[-1]["file"])
    ids, mask = reader.sequence(0)
    assert len(ids) == len(mask) == 64 and ids.base is not None


def test_sequences_of_repeated_and_missing_ids(spark, tmp_dir):
    docs = spark.createDataFrame([(None, "b"), (1, "z"), (1, "a"), (1, "a")], "doc_id long, text string")
    index = sequence_files.write_sequences(docs, definition(FILES[0]), 2, tmp_dir + "/out")
    assert [r["doc_id"] for r in index.orderBy("start").collect()] == [None, 1, 1, 1]
    empty = sequence_files.write_sequences(docs.limit(0), definition(FILES[0]), 2, tmp_dir + "/none")
    assert sequence_files.read_documents(empty).count() == 0


def check_packing(rows, capacity):
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_documents_are_packed_whole(spark, texts):
    pieces = document_pieces(table(spark, texts), definition(FILES[1]), 0, 128)
    rows = pack(pieces, 128).collect()
    ids = whole(FILES[1], texts, 0)
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == zlib.crc32(r["ids"]) and r["start"] == 128 * r["piece"]
    assert sum(r["length"] for r in rows) == sum(map(len, ids))
    n = check_packing(rows, 128)
    assert n <= least_sequences(np.array([r["length"] for r in rows]), 128) + 1


def test_pipeline_returns_whole_sequences(spark, texts):
    docs = table(spark, texts)
    rows = corpus_pipeline.sequences(spark, docs.unionAll(docs.limit(7)), "").collect()
    sequences, found = {}, {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        sequences[r["sequence_id"]] = sequences.get(r["sequence_id"], b"") + r["ids"]
    for r in sorted(rows, key=lambda r: r["start"]):
        part = sequences[r["sequence_id"]][2 * r["offset"]:2 * (r["offset"] + r["length"])]
        found.setdefault(r["doc_id"], []).append(np.frombuffer(part, "<u2").tolist())
    assert max(map(len, sequences.values())) <= 2 * packing.SEQUENCE
    for i, ids in enumerate(whole(FILES[1], texts, 0)):
        assert sum(found[i], []) == (ids * 2 if i < 7 else ids)


def test_exchange_between_groups(spark):
    rng = random.Random(3)
    sizes = [rng.randint(1, 100) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "doc_id long, piece int, length long")
    rows = pack(pieces, 100, group_rows=1000).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(3000))
    alone = len(best_fit(np.array(sizes), 100)[2])
    assert check_packing(rows, 100) <= 1.01 * alone
    assert pack(pieces.limit(0)).count() == 0


def test_lengths_that_always_leave_a_gap(spark):
    sizes = [700] * 300 + [1500] * 600
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(sizes)], "doc_id long, piece int, length long")
    rows = pack(pieces, group_rows=100).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(900))
    assert check_packing(rows, packing.SEQUENCE) <= 751


def test_lower_bound():
    rng = np.random.default_rng(2)
    assert least_sequences(np.array([60] * 7), 100) == 7
    assert least_sequences(np.array([60, 60, 40, 40, 30]), 100) == 3
    for _ in range(200):
        lengths = rng.integers(1, 21, rng.integers(1, 40))
        bound, used = least_sequences(lengths, 20), len(best_fit(lengths, 20)[2])
        assert -(-lengths.sum() // 20) <= bound <= used
