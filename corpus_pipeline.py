"""Prepare the ``documents`` table for training, from raw texts to packed sequences.

Every stage takes ``(spark, docs, sf_dir)``, works on all documents that the stage
before it kept, and returns documents with the same columns; the last
returns the packed pieces with their token ids. ``sf_dir`` holds the tables that a stage needs besides.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import contamination, near_duplicates, packing, repeated_passages
from tickwatch.llm.encoding import read_definition
from tickwatch.llm.tables import documents, saved
from tickwatch.llm.trusted_model import TrustedModel
from tickwatch.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like trusted text."""
    return TrustedModel(docs, spark.read.parquet(table_path(sf_dir, "labels"))).keep(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus."""
    return repeated_passages.without_repeats(docs)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return contamination.without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences of 2,048.

    A sequence is the ``ids`` of all rows with its ``sequence_id``, in the order of ``offset``: unsigned
    little-endian 16-bit integers, as the vocabulary has fewer than 65,536 tokens.
    """
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = saved(packing.document_pieces(docs, definition, 0, id_type="<u2").withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Packing needs lengths only; the ids would fill the memory of the tasks that pack.
    places = packing.pack(pieces.drop("ids")).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("quality classifier", quality),
    ("near-duplicates", near_copies),
    ("repeated passages", repeats),
    ("benchmark decontamination", benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn on the ``documents`` table; each stage's result is a table in the shared folder."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
