"""The training-data operators applied to the tables of a data folder.

Every job takes (spark, data folder), reads whole tables and returns its full
result; the operators' modules say how each works.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.llm.bpe_automaton import digest_words
from unicontact.llm.collocations import mine_collocations
from unicontact.llm.exact_search import search_exactly
from unicontact.llm.interpolation import score_texts
from unicontact.llm.jaccard_join import group_similar
from unicontact.llm.labelled import fold, labelled_sample
from unicontact.llm.packing import pack_documents
from unicontact.llm.periodic_runs import find_runs
from unicontact.llm.quality_classifier import fit_quality, score_quality
from unicontact.llm.quality_rules import apply_quality_rules
from unicontact.llm.repeated_passages import digest_without_repeats
from unicontact.llm.sharding import shard_documents
from unicontact.llm.toxicity import fit_toxicity, score_toxicity
from unicontact.llm.vector_groups import group_vectors
from unicontact.session import checkpoint_dir

#: Labelled documents that a classifier is fitted on at most.
TOXICITY_SAMPLE = 20_000
QUALITY_SAMPLE = 6_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of two folds in three are learned from."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_toxicity(labelled_sample(documents, labels.where(fold("doc_id", 3) != 1), "toxic", TOXICITY_SAMPLE))
    return score_toxicity(documents, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; labels of four folds in five are learned from."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(labelled_sample(documents, labels.where(fold("doc_id", 5) != 0), "quality", QUALITY_SAMPLE))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def tokenizer_file(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return apply_quality_rules(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 24 shards of near-equal bytes."""
    folder = f"{checkpoint_dir(spark)}/shard-maps-{uuid.uuid4().hex}"
    return shard_documents(table(spark, data_dir, "documents"), folder, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot")
    )


def encoded_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level tokens and of the text they decode to."""
    return digest_words(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 1024."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end=2)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine folds in ten; documents without an id are held out."""
    documents = table(spark, data_dir, "documents").withColumn("learned", fold("doc_id", 10) != 0)
    scores = score_texts(documents, "learned")
    return scores.select("doc_id", F.coalesce(fold("doc_id", 10) == 0, F.lit(True)).alias("held_out"), *scores.columns[1:])


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed."""
    return digest_without_repeats(table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_similar(table(spark, data_dir, "documents"), size=3, percent=90)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more; the first of each is kept."""
    return group_vectors(table(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_digests(documents: DataFrame) -> DataFrame:
    """The longest run of every document, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return find_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product, in steps of 1/64, for every twentieth vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
    vectors = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x.cast("double"))).alias("vector"))
    return search_exactly(vectors.where("vec_id % 20 = 0"), vectors, 20)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language."""
    return mine_collocations(table(spark, data_dir, "documents"), top=2000)
