"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data folder), works on
every document that the step before kept, and returns what the next one gets; all but
the last return the columns of ``documents``.  :func:`run` stores each step's result as
Parquet in the cluster's shared folder and reads it again for the next step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from unicontact.llm.jaccard_join import one_of_each_group
from unicontact.llm.jobs import QUALITY_SAMPLE, TOXICITY_SAMPLE, table, tokenizer_file
from unicontact.llm.labelled import labelled_sample
from unicontact.llm.packing import pack_documents
from unicontact.llm.quality_classifier import fit_quality, without_poor
from unicontact.llm.repeated_passages import remove_repeats
from unicontact.llm.toxicity import fit_toxicity, without_toxic
from unicontact.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    return without_toxic(docs, fit_toxicity(labelled_sample(docs, table(spark, data_dir, "labels"), "toxic", TOXICITY_SAMPLE)))


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    return without_poor(docs, fit_quality(labelled_sample(docs, table(spark, data_dir, "labels"), "quality", QUALITY_SAMPLE)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier document holds already."""
    return remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in training sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the documents of a data folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
