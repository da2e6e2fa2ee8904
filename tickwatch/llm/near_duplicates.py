"""Group near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, weighted by how often it has
each and by how few documents share it. Improved consistent weighted sampling
draws samples from these weights such that two documents draw the same one
with a probability equal to their weighted Jaccard similarity. Samples are banded;
documents that agree on a band are compared by their real weights, and those of
similarity ``SIMILARITY`` or more are linked. Connected documents form a class.

Exact copies are one text throughout. Within a band, documents are first compared
with a leader, which settles most of them. Those that their leader doesn't match are then held together, up to
``HELD`` at once, and each streams past them all; only where more are left do they meet further leaders before. So a
document is sent a few times, however many others it is compared with. One minus the similarity is a distance. So a document too far from
a leader can't be similar to those that the leader matched, and only documents in between, which nothing has
linked to them yet, are compared with them one by one. No link between documents of a band is lost.

Defined cases: words are lower-cased (ASCII) and split at blanks; a text of one to four words is one
shingle; null and wordless texts are like nothing, not even each other, and are classes of their own;
rows that repeat a ``doc_id`` are one document if their texts agree.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickwatch.llm.components import components
from tickwatch.llm.kept import forget
from tickwatch.llm.tables import saved, with_ids
from tickwatch.llm.words import LOWER_ASCII, NOT_BLANK, SMALL_CHUNK_BYTES, find_words, hash_windows, hash_words, join_hashes, mix, text_chunks

SHINGLE = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
#: Document frequencies are kept for so many hashed groups of shingles.
SLOTS = 1 << 20
#: The weight of a shingle that every document has, against 1 for a rare one.
COMMON = 0.9
#: Documents that a task holds at once to compare others with them.
HELD = 1000
#: Leaders that the documents of a band meet in one round at most.
LEADERS = 16


def _random_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draws that the sampling picks from: two gamma variables (the second as a logarithm) and a uniform one."""
    rng = np.random.default_rng(20100301)
    n = 1 << 16
    return (rng.gamma(2.0, 1.0, n).astype(np.float32), np.log(rng.gamma(2.0, 1.0, n)).astype(np.float32),
            rng.random(n).astype(np.float32))


GAMMA, LOG_GAMMA, UNIFORM = _random_tables()


SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64))


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, how often the text has it, and each text's first shingle."""
    words = find_words(column, NOT_BLANK, LOWER_ASCII)
    hashes, count = hash_words(words), words.counts
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    grams = hash_windows(hashes, SHINGLE)
    n = np.maximum(count - SHINGLE + 1, 0)
    n[short] = 1
    first = np.concatenate([[0], np.cumsum(n)])
    doc = np.repeat(np.arange(len(n)), n)
    at = np.arange(first[-1]) - first[doc] + words.first[doc]
    found = np.zeros(first[-1], np.uint64)
    full = count[doc] >= SHINGLE
    found[full] = grams[at[full]]
    for row in short:
        value = np.uint64(count[row])
        for word in hashes[words.first[row]:words.first[row + 1]]:
            value = join_hashes(np.array([value]), word)[0]
        found[first[row]] = value
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    begin = np.flatnonzero(new)
    times = np.diff(np.concatenate([begin, [len(found)]]))
    return found[begin], times, np.searchsorted(doc[begin], np.arange(len(n) + 1))


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of documents, and for each slot how many documents its shingles are in."""
    def count(batches):
        forget()
        total, n = np.zeros(SLOTS, np.int64), 0
        for chunk in text_chunks(batches, limit=SMALL_CHUNK_BYTES):
            found, _, first = shingles(chunk.column("text"))
            slot, times = np.unique(found % np.uint64(SLOTS), return_counts=True)
            total[slot.astype(np.int64)] += times
            n += len(first) - 1
        slot = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slot, -1)), pa.array(np.append(total[slot], n))], ["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = counts["slot"].to_numpy(), counts["n"].to_numpy()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[slot[slot >= 0]] = n[slot >= 0]
    return int(n[slot < 0].sum()), frequency


def rarity(documents: int, frequency: np.ndarray) -> np.ndarray:
    """Weight of each slot's shingles: 1 for rare ones, falling to ``COMMON`` for those that all documents have.

    The range is narrow because the copies in a large group make their own shingles common, which must not
    set them apart. The usual load of a slot is taken off first, since it comes from unrelated rare shingles.
    """
    common = np.maximum(frequency - 2 * np.median(frequency) - 8, 1)
    share = np.minimum(np.log(common) / np.log(max(documents, 2)), 1)
    return (1 - (1 - COMMON) * share).astype(np.float32)


def sample_bands(found: np.ndarray, weight: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash per document and band, each over ``BAND_ROWS`` consistent weighted samples."""
    full = np.flatnonzero(np.diff(first))
    begin, log_weight = first[:-1][full], np.log(weight)
    size = np.diff(first)[full]
    bands = np.zeros((BANDS, len(full)), np.uint64)
    low = np.uint64(0xFFFF)
    for i in range(BANDS * BAND_ROWS):
        draw = mix(found ^ SEEDS[i])
        r, shift = GAMMA[draw & low], UNIFORM[(draw >> np.uint64(16)) & low]
        level = np.floor(log_weight / r + shift)
        key = LOG_GAMMA[(draw >> np.uint64(32)) & low] - r * (level - shift + 1)
        least = np.flatnonzero(key == np.repeat(np.minimum.reduceat(key, begin), size))
        chosen = least[np.searchsorted(least, begin)]
        sample = join_hashes(found[chosen], level[chosen].astype(np.int64).view(np.uint64))
        band = i // BAND_ROWS
        bands[band] = join_hashes(bands[band], sample)
    return bands


def signatures(docs: DataFrame, weights) -> DataFrame:
    """For every document with words: ``doc_id, copy`` (a digest of its words) and ``bands``."""
    def sign(batches):
        forget()
        for chunk in text_chunks(batches, limit=SMALL_CHUNK_BYTES):
            found, times, first = shingles(chunk.column("text"))
            weight = times * weights.value[(found % np.uint64(SLOTS)).astype(np.int64)]
            row = np.flatnonzero(np.diff(first))
            if not len(row):
                continue
            words = find_words(chunk.column("text"), NOT_BLANK, LOWER_ASCII)
            hashes = hash_words(words)
            copies = [hashlib.blake2b(hashes[words.first[r]:words.first[r + 1]].tobytes(), digest_size=16).digest() for r in row]
            bands = sample_bands(found, weight, first).T.ravel().view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(pa.array(row)), pa.array(copies, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(row) + 1, dtype=np.int32) * BANDS), pa.array(bands))],
                ["doc_id", "copy", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {dict(docs.dtypes)['doc_id']}, copy binary, bands array<long>")


def vectors(docs: DataFrame) -> DataFrame:
    """The shingles of every document: ``doc_id, shingles``, sorted 32-bit hashes with repeats.

    The low bits of a hash name its slot of the frequency table, so weights needn't be stored.
    """
    def build(batches):
        forget()
        for chunk in text_chunks(batches, limit=SMALL_CHUNK_BYTES):
            found, times, first = shingles(chunk.column("text"))
            short = (found & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            rows = [np.sort(np.repeat(short[a:b], times[a:b])).tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(rows, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {dict(docs.dtypes)['doc_id']}, shingles binary")


class Held:
    """A few documents that others are compared with, as one sorted list of all their shingles."""

    def __init__(self, ids: list, shingles: list[bytes], weights: np.ndarray):
        self.ids, self.weights = ids, weights
        found = [self.weighted(x) for x in shingles]
        self.total = np.array([float(weight.sum()) for _, weight in found])
        values, weight = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(values, kind="stable")
        self.values, self.weight = values[order], weight[order]
        self.owner = np.repeat(np.arange(len(ids)), [len(x) for x, _ in found])[order]
        self.joined = np.arange(len(ids))

    def weighted(self, shingles: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingles of a document and how much each weighs in it."""
        value, times = np.unique(np.frombuffer(shingles, np.uint32), return_counts=True)
        return value, times * self.weights[value % SLOTS]

    def similarity(self, shingles: bytes) -> np.ndarray:
        """Weighted Jaccard similarity of a document to each of those held."""
        value, weight = self.weighted(shingles)
        begin = np.searchsorted(self.values, value)
        count = np.searchsorted(self.values, value, side="right") - begin
        at = np.arange(count.sum()) + np.repeat(begin - np.cumsum(count) + count, count)
        shared = np.bincount(self.owner[at], np.minimum(self.weight[at], np.repeat(weight, count)), len(self.ids))
        return shared / np.maximum(self.total + float(weight.sum()) - shared, 1e-12)

    def join(self, similar: np.ndarray) -> np.ndarray:
        """Of the held documents that one document is similar to, one for each set that earlier ones have joined."""
        sets, first = np.unique(self.joined[similar], return_index=True)
        if len(sets) > 1:
            self.joined[np.isin(self.joined, sets)] = sets[0]
        return similar[first]


def compare(groups: DataFrame, table: DataFrame, weights, least: float) -> DataFrame:
    """Pairs ``a, b`` with a ``similarity`` of ``least`` or more, of each group's held documents with its others.

    ``groups`` has ``leader, part`` (the group), ``doc_id`` and ``asks``, which is false for the few that are held. The
    others stream past them, so every document is sent once to each of its groups, and no pairs are. Pairs between
    documents that earlier pairs of the group connect are left out, so there are no more pairs than documents.
    """
    def work(batches):
        forget()
        group, ids, shingles, held = None, [], [], None
        for batch in batches:
            a, b, similarity = [], [], []
            for leader, part, doc, asks, found in zip(*[batch.column(c).to_pylist() for c in ("leader", "part", "doc_id", "asks", "shingles")]):
                if (leader, part) != group:
                    group, ids, shingles, held = (leader, part), [], [], None
                if not asks:
                    ids.append(doc)
                    shingles.append(found)
                elif ids:
                    held = held or Held(ids, shingles, weights.value)
                    score = held.similarity(found)
                    for i in held.join(np.flatnonzero(score >= least)):
                        a.append(ids[i])
                        b.append(doc)
                        similarity.append(float(score[i]))
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind), pa.array(similarity, pa.float64())], ["a", "b", "similarity"])

    kind = to_arrow_type(groups.schema["doc_id"].dataType)
    rows = groups.join(table, "doc_id").repartition("leader", "part").sortWithinPartitions("leader", "part", "asks")
    name = dict(groups.dtypes)["doc_id"]
    return rows.mapInArrow(work, f"a {name}, b {name}, similarity double")


def weighted_limit(least: float) -> float:
    """The similarity limit for weighted shingles.

    ``least`` is meant for shingles of equal weight. It is lowered by what weights can take off at most,
    so that two texts sharing that much always pass.
    """
    return COMMON * least / (COMMON * least + 1 - least)


def links(texts: DataFrame, docs: DataFrame, weights, least: float) -> DataFrame:
    """Links ``a, b`` that join similar documents, found band by band.

    ``texts`` has ``doc_id`` and ``bands``, one row for each distinct text. In every round the
    documents that share a band meet its leaders: one at first, then four times as many each time. Once
    few are left in a band, or it had ``LEADERS`` leaders in a round, the rest are compared with each other.
    """
    def crowded(members: DataFrame) -> DataFrame:
        return members.join(members.groupBy("band").count().where("count > 1"), "band", "left_semi")

    members = texts.select("doc_id", F.posexplode("bands").alias("i", "band")).select("doc_id", F.xxhash64("i", "band").alias("band"))
    members = crowded(members)
    # What a group was copied from shares more bands with the copies than they do with each other, so it leads.
    size = members.groupBy("band").agg(F.count("*").alias("size"))
    company = members.join(size, "band").groupBy("doc_id").agg(F.sum("size").alias("company"))
    members = saved(members.join(company, "doc_id"), "band-members")
    table = saved(vectors(with_ids(docs.select("doc_id", "text"), members)).dropDuplicates(["doc_id"]), "vectors")
    limit = weighted_limit(least)
    reach = 1 - limit + 1e-6  # the distance of linked documents at most, with room for rounding
    met, among, leaders = None, None, 1
    while not members.isEmpty():
        leading = members.groupBy("band", F.pmod(F.xxhash64("doc_id"), F.lit(leaders)).alias("part")).agg(
            F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("a")).select("band", "a")
        meeting = members.select("band", F.col("doc_id").alias("b")).join(leading, "band")
        pairs = meeting.select(F.col("a").alias("leader"), F.lit(0).alias("part"), F.col("b").alias("doc_id")).distinct()
        near = compare(pairs.withColumn("asks", F.col("leader") != F.col("doc_id")), table, weights, limit - reach)
        new = saved(meeting.join(near, ["a", "b"]).select("band", "a", "b", "similarity"), "met-leaders")
        met = new if met is None else met.unionAll(new)
        settled = meeting.where("a = b").select("band", "b").unionAll(new.where(F.col("similarity") >= limit).select("band", "b"))
        rest = members.join(settled.withColumnRenamed("b", "doc_id"), ["band", "doc_id"], "left_anti")
        rest = saved(crowded(rest), "band-members")
        many = rest.groupBy("band").count().where(F.lit(leaders < LEADERS) & (F.col("count") > HELD))
        found = saved(links_among(rest.join(many, "band", "left_anti"), table, weights, limit), "links")
        among = found if among is None else among.unionAll(found)
        members, leaders = saved(rest.join(many, "band", "left_semi"), "band-members"), 4 * leaders
    if met is None:
        return members.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("b"))
    matched = met.where(F.col("similarity") >= limit)
    joined = saved(components(matched.select("a", "b").unionAll(among)), "joined")
    return joined.toDF("a", "b").unionAll(missed_links(met.where(F.col("similarity") < limit), matched, joined, table, weights, limit))


def links_among(members: DataFrame, table: DataFrame, weights, limit: float) -> DataFrame:
    """Links ``a, b`` that join the similar documents of each band; large bands are held in several parts."""
    parts = members.groupBy("band").agg(F.ceil(F.count("*") / HELD).cast("int").alias("parts"))
    held = members.join(parts, "band").select(
        F.col("band").alias("leader"), F.pmod(F.hash("doc_id"), "parts").alias("part"), "doc_id", F.lit(False).alias("asks"))
    asking = held.select("leader", F.explode(F.sequence(F.lit(0), "part")).alias("part"), "doc_id", F.lit(True).alias("asks"))
    return compare(held.unionAll(asking), table, weights, limit).select("a", "b")


def missed_links(near: DataFrame, matched: DataFrame, joined: DataFrame, table: DataFrame, weights, limit: float) -> DataFrame:
    """Links ``a, b`` between documents that a leader matched and others that it nearly matched.

    ``near`` and ``matched`` have ``a`` (the leader) and ``b``; ``joined`` has the ``component`` of every ``node``
    that is linked already. Where many documents nearly match a leader, they are held in several parts.
    """
    def component(name: str) -> DataFrame:
        return joined.toDF(name, f"{name}_component")

    apart = saved(near.select("a", "b").distinct().join(component("a"), "a").join(component("b"), "b", "left").where(
        "b_component is null or a_component != b_component").select(F.col("a").alias("leader"), F.col("b").alias("doc_id")), "apart")
    parts = apart.groupBy("leader").agg(F.ceil(F.count("*") / HELD).cast("int").alias("parts"))
    held = apart.join(parts, "leader").select("leader", F.pmod(F.hash("doc_id"), "parts").alias("part"), "doc_id", F.lit(False).alias("asks"))
    asking = matched.select(F.col("a").alias("leader"), F.col("b").alias("doc_id")).distinct().join(parts, "leader").select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "doc_id", F.lit(True).alias("asks"))
    return saved(compare(held.unionAll(asking), table, weights, limit), "links").select("a", "b")


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """For every document: ``doc_id, class_id`` (the smallest id of its class) and ``copy_of`` (that of its exact copies)."""
    weights = docs.sparkSession.sparkContext.broadcast(rarity(*document_frequencies(docs)))
    signed = saved(signatures(docs, weights), "signatures")
    texts = saved(signed.groupBy("copy").agg(F.min("doc_id").alias("doc_id"), F.min_by("bands", "doc_id").alias("bands")), "texts")
    classes = components(links(texts.where("doc_id is not null"), docs, weights, least)).toDF("copy_of", "class_id")
    known = signed.select("doc_id", "copy").join(texts.select("copy", F.col("doc_id").alias("copy_of")), "copy").join(
        classes, "copy_of", "left").groupBy("doc_id").agg(F.min("copy_of").alias("copy_of"), F.min("class_id").alias("class_id"))
    return docs.select("doc_id").join(known, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"), F.coalesce("copy_of", "doc_id").alias("copy_of"))


def without_near_duplicates(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents, all columns unchanged, of which only the first of each class stays."""
    others = near_duplicate_classes(docs, least).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
