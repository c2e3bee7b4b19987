"""From collected documents to packed training sequences, in five stages.

Each stage works on all rows that the one before kept; its result is written as a table and read
back, so a lost executor repeats no earlier stage.  Stages take ``(spark, docs, data_dir)``; all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.components import stored
from clickflow.llm.decontaminate import drop_contaminated_documents
from clickflow.llm.language import keep_known_languages
from clickflow.llm.near_duplicates import keep_one_of_each_class
from clickflow.llm.packing import pack_documents
from clickflow.llm.quality import keep_good_documents, train_quality_model
from clickflow.llm.tokens import tokenizer_path
from clickflow.tables import load


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like the ones labelled good."""
    return keep_good_documents(docs, train_quality_model(docs, load(spark, data_dir, "labels")))


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language of the corpus."""
    return keep_known_languages(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return keep_one_of_each_class(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated_documents(docs, load(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of the documents that are left."""
    return pack_documents(docs, tokenizer_path())


STAGES = [("quality", keep_quality), ("language", keep_languages), ("near duplicates", keep_distinct),
          ("decontamination", keep_unseen), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of all documents in ``data_dir`` that pass every stage."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
