"""From raw documents to token ids for training a language model.

The stages run in this order, each on all that the one before kept: drop
documents of low quality, keep one of each group of near copies, drop
documents that hold benchmark items, replace personal data, and encode. Every
stage is written as Parquet before the next one reads it, so a lost executor
costs part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents, vocabulary_path
from quarry.llm.decontamination import drop_contaminated
from quarry.llm.pseudonyms import pseudonymize_documents
from quarry.llm.quality_model import keep_good_documents
from quarry.llm.simhash import keep_one_per_group
from quarry.operators.sizing import materialize
from quarry.sources.tables import table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the table ``labels``, does not reject."""
    return keep_good_documents(docs, table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_per_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without items of the table ``benchmark``."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and their length counted anew."""
    return pseudonymize_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with the text that they decode to."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
