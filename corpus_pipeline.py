"""From raw documents to token ids: five stages, each written and read again.

A stage takes ``(spark, docs, root)``, works on all documents that the stage
before it kept, and returns documents with the same columns; the last one
returns token ids. Tables beside the documents come from ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, quality_classifier
from fleetscope.llm.curriculum import training_plan
from fleetscope.llm.line_templates import without_recurring_lines
from fleetscope.llm.queries import fold, tokenizer_file
from fleetscope.llm.shared import read_table, stored
from fleetscope.llm.shingle_join import similar_texts


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that the quality classifier rejects. All stay if no document is labelled as good."""
    score = quality_classifier.train(docs, read_table(spark, root, "labels").filter(fold(4) != 2))
    return docs.filter(score("text") >= 0.7) if score.learned else docs


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that recur across documents, and documents that have no others."""
    return without_recurring_lines(docs)


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or one like it that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a key that is never null and that only equal documents share, and the key's name."""
    name = free_name(docs, "row_key")
    return docs.withColumn(name, F.xxhash64("doc_id", "text", "source", F.col("text").isNull())), name


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; repeated rows count as copies too."""
    keyed, key = with_key(docs)
    groups = similar_texts(keyed.select(F.col(key).alias("doc_id"), "text"), width=5, similarity=0.8)
    groups = groups.select(F.col("doc_id").alias(key), "component_id").distinct()
    ids = keyed.select(key, "doc_id").distinct()
    first = groups.join(ids, key).groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")).select(f"first.{key}")
    return keyed.dropDuplicates([key]).join(first, key, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in the order of training."""
    keyed, key = with_key(docs)
    turn = free_name(docs, "turn_at")
    plan = training_plan(keyed.select(F.col(key).alias("doc_id"), "text", "source"))
    turns = plan.select(F.col("doc_id").alias(key), F.explode("positions").alias(turn))
    mixed = keyed.dropDuplicates([key]).join(turns, key)  # equal rows have their turns in the plan
    return mixed.repartitionByRange(turn).sortWithinPartitions(turn, "doc_id").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    ids = bpe.encoder(bpe.read_model(tokenizer_file("byte_bpe_50k.json")))
    return docs.select("doc_id", "source", ids("text").alias("ids"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
