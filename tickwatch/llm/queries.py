"""Each operator applied to whole tables, as functions of ``(spark, data_dir)``.

The folder holds Parquet tables: ``documents`` (``doc_id, text, lang, source``),
``benchmark`` (``item_id, text``), ``labels`` (``doc_id, quality, toxic``),
``pages`` (``page_id, url, html``) and ``embeddings`` (``vec_id, embedding, label``). Tokenizer files are read from the folder
that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm import (
    contamination, fill_in_middle, hard_negatives, licences, maxent_model, near_duplicates as near, nearest_vectors, packing,
    quality_votes, repeated_passages as repeats, sequence_files, url_rules)
from tickwatch.llm.encoding import read_definition
from tickwatch.llm.tables import documents, saved
from tickwatch.session import new_work_dir
from tickwatch.sources.tables import table_path

#: Action, host and path prefix.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _tokenizer(name: str) -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen one in seven of them."""
    fold = "pmod(crc32(cast(coalesce(cast(doc_id as string), '') as binary)), 7)"
    docs = documents(spark, data_dir)
    scores = maxent_model.score(docs, f"{fold} != 2")
    return scores.select("doc_id", F.expr(f"{fold} = 2").alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    names = F.array_sort(F.array_distinct(F.filter("passages.item", lambda x: x.isNotNull())))
    return contamination.benchmark_passages(documents(spark, data_dir), items).select(
        "doc_id", "n_words", "n_hit", F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "passages")


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as sequence files, then read every document back from them."""
    index = sequence_files.write_sequences(documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), 2,
                                           new_work_dir(spark, "sequences"))
    return sequence_files.read_documents(index).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "file", "position")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, named after its smallest id."""
    return near.near_duplicate_classes(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of what is left."""
    left = F.array_join(F.filter(F.split("text", r"[ \t\n\x0B\f\r]+"), lambda w: w != ""), " ")
    return repeats.repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.coalesce(left, F.lit("")), 256).alias("kept_sha256"), "factors")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that are licence notices, with the licence."""
    return licences.licence_passages(documents(spark, data_dir), licences.notices(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the site rules below."""
    rules = spark.createDataFrame(SITE_RULES, "action string, host string, path string")
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return url_rules.judge_pages(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_votes_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping: two hard limits, then the learned vote of all rules."""
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return quality_votes.judge(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    pieces = packing.document_pieces(documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), 0)
    pieces = saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of one vector in fifty."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors.nearest_vectors(vectors, F.col("id") % 50 == 0).withColumnRenamed("found_id", "vec_id")


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for one vector in a hundred; one label in seven is set wrong, as labels in use are noisy."""
    label = F.when(F.col("vec_id") % 7 == 0, F.expr("(label + 1) % 10")).otherwise(F.col("label"))
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), label.alias("label"))
    return hard_negatives.hard_negatives(vectors, F.col("id") % 100 == 0)


def documents_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents cut for fill-in-the-middle training, with digests of the new texts and of the texts restored from them."""
    cut = fill_in_middle.fill_in_middle(documents(spark, data_dir))
    text = fill_in_middle.restored(F.col("text"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                      F.sha2(text, 256).alias("restored_sha256"))
