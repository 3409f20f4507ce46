"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before has written: documents that break the
quality rules go, then toxic ones, then all but one of each group of near
copies; secrets in the remaining texts are masked; the texts are packed into
token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volpanel.llm import packing, quality, secrets, simhash, toxicity
from volpanel.llm.tables import keep_table, read_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the folder's labels, doesn't call toxic."""
    chain = toxicity.train_chain(read_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, chain)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return secrets.masked(docs, secrets.train_forest(secrets.labelled_findings(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in pieces, each with its place in a training sequence."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents; every stage's result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
