"""Jobs that apply the corpus operators to whole tables.

Each takes the session and a folder with the tables ``documents`` (``doc_id``, ``text``, ``lang``),
``benchmark`` (``item_id``, ``text``), ``labels`` (``doc_id``, ``toxic``) and ``embeddings`` (``vec_id``,
``embedding``). Tokenizer files are read from
the folder that the environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm import (
    decontaminate, fingerprints, language_id, line_dedup, ngram_join, one_bit_neighbors, token_files, toxicity,
    unigram_pieces,
)
from trailspark.session import new_scratch_dir
from trailspark.sources.tables import read_table


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_encoding(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    path = Path(model) if model else tokenizer_file("piece_bpe_32k.model")
    return unigram_pieces.encode_and_verify(
        read_table(spark, tables_dir, "documents"), unigram_pieces.PieceModel.parse(path.read_bytes()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, with fold 1 of 3 held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.where(fold(3) != 1).join(labels, "doc_id"))
    scored = docs.withColumn("found", toxicity.toxicity_of(F.col("text"), model))
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.evidence")


def fingerprint_comparison(texts: DataFrame) -> DataFrame:
    """Compare documents (``doc_id``, ``text``, its ``fingerprint``) with an ``edited_text`` and with another
    document's ``next_fingerprint``, by their fingerprints alone."""
    edited = texts.withColumn("edited_fingerprint", fingerprints.fingerprint(F.col("edited_text")))
    return edited.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.fingerprint_likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.fingerprint_likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, with fold 2 of 4 held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = language_id.learn_dictionaries(docs.where(fold(4) != 2))
    found = docs.select("doc_id", language_id.language_of(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.accepted")


def token_file_summary(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token files of all documents and sum up each document as read back from them."""
    path = Path(tokenizer) if tokenizer else tokenizer_file("byte_bpe_50k.json")
    folder = new_scratch_dir(spark, "token-files")
    shards = token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder, path.read_text())
    return token_files.describe_token_files(shards, folder)


def line_run_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the later copies of repeated line runs."""
    cleaned = line_dedup.remove_repeated_runs(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_runs")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that lie in verbatim matches of benchmark items, and these items."""
    found = decontaminate.find_benchmark_matches(
        read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    n_hit = decontaminate.matched_words(F.col("matches")).cast("long")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"), "matches")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-duplicates: 90 % of all three-word shingles in common."""
    return ngram_join.link_near_duplicates(read_table(spark, tables_dir, "documents"), n=3, percent=90)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found = one_bit_neighbors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0), "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
