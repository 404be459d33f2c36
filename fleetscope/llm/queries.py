"""Corpus jobs over the tables of one folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, language_models, page_text, quality_classifier, token_files
from fleetscope.llm.curriculum import training_plan
from fleetscope.llm.divergence_rules import quality_rules
from fleetscope.llm.line_templates import recurring_lines
from fleetscope.llm.sequence_packing import pack_sequences
from fleetscope.llm.shared import read_table
from fleetscope.llm.shingle_join import similar_texts
from fleetscope.llm.vector_links import near_vectors
from fleetscope.session import checkpoint_root


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Fold of a document by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; labels of fold 2 of 4 are held out."""
    docs, held_out = read_table(spark, root, "documents"), F.coalesce(fold(4) == 2, F.lit(False))
    score = quality_classifier.train(docs, read_table(spark, root, "labels").filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, with digests of both results."""
    model = bpe.read_model(tokenizer_file("byte_bpe_50k.json"))
    done = read_table(spark, root, "documents").select("doc_id", bpe.round_trip(model)("text").alias("done"))
    ids = F.col("done.ids")
    return done.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("done.text", 256).alias("decoded_sha256"))


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate embeddings."""
    return near_vectors(read_table(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; fold 0 of 5 is held out."""
    docs, held_out = read_table(spark, root, "documents"), F.coalesce(fold(5) == 0, F.lit(False))
    identify = language_models.train(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return page_text.main_text(read_table(spark, root, "pages"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and check them as read back."""
    model = bpe.read_model(tokenizer_file("word_bpe_49k.json"))
    manifest = token_files.write_token_files(read_table(spark, root, "documents"), checkpoint_root(spark), model, end_id=2)
    return token_files.read_token_files(manifest).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based verdict on every document."""
    return quality_rules(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often and when each document is trained on."""
    return training_plan(read_table(spark, root, "documents"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return recurring_lines(read_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_texts(read_table(spark, root, "documents"), width=3, similarity=0.9)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return pack_sequences(read_table(spark, root, "documents"), bpe.read_model(tokenizer_file("word_bpe_49k.json")), end_id=2)
