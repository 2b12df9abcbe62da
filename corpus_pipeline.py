"""Turns raw documents into the texts of a training run.

Toxic documents go first, then copies, near-copies and documents that hold benchmark
passages; what is left is mixed to the target weights of its languages.  Each stage
takes the documents that the one before it kept and is written before the next begins.

NULL and empty texts are equal texts without words: one of them is left and mixed like other
documents.  Repeated rows are copies.  Of equal or similar texts the one with the smallest
doc_id stays; rows without a doc_id are compared by their texts only.  Empty tables give an
empty result, and all other columns of the documents come through as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campuslens.llm import decontamination, exact_dedup, mixing, simhash_dedup, toxicity
from campuslens.session import new_run_dir, written
from campuslens.sources.tables import read_table


def toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that a classifier learned from the labels calls toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts with close fingerprints."""
    return simhash_dedup.drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item.

    A document with a passage goes as a whole: the text around it often speaks of
    the same item.
    """
    return decontamination.remove_passages(docs, read_table(spark, data_dir, "benchmark"), max_share=0)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents to read, and in how many epochs each, for the target weights."""
    return mixing.mix(docs, mixing.corpus_weights(), mixing.corpus_levels())


STAGES = [
    ("toxicity", toxic_documents),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("decontamination", benchmark_passages),
    ("mixing", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
