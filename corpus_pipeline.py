"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return a subset of their input rows unchanged. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.datasets import read_table
from tallyward.llm.language import filter_by_language_score
from tallyward.llm.near_duplicates import drop_near_duplicates
from tallyward.llm.packing import pack_pieces
from tallyward.llm.quality import filter_by_quality, plan_cascade
from tallyward.llm.queries import (
    checksummed_pieces,
    train_language_model,
    mix_documents,
)
from tallyward.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every language.

    The model is trained on the input's own labels, and unlabelled rows are scored like any other.
    If the input has no labels, every document that contains a letter is kept.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs, plan_cascade(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target source, language and topic mix; null is its own group."""
    return mix_documents(docs).filter("selected").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and sequence position; null text yields only an EOS token."""
    packed = pack_pieces(checksummed_pieces(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
