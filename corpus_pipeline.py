"""From raw documents to training tokens.

Each stage works on what the one before has kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabularis.llm import bpe, mixing, near, quality, secrets
from tabularis.llm.tables import saved
from tabularis.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.keep_first(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return secrets.mask_secrets(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut the sources to their shares of the words."""
    return mixing.mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("encoding", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the tokens of the mixed corpus."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
