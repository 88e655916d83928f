"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, source_dir) and works on all rows that the stage
before it kept.  ``run`` writes every stage's result as Parquet to the session's
shared checkpoint folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.common import read_table, stored
from tablegate.llm.packing import pack_texts
from tablegate.llm.personal_data import mask_personal_data
from tablegate.llm.quality_rules import keep_by_rules
from tablegate.llm.shingle_join import keep_one_of_each
from tablegate.llm.weak_labels import keep_good


def classify(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on all of them, takes for poor or abusive."""
    return keep_good(docs, read_table(spark, source_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_by_rules(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return keep_one_of_each(docs)


def mask(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece, with its token ids, its place in a training sequence."""
    return pack_texts(docs, with_ids=True)


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the source's documents and return the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
