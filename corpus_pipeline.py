"""From raw documents to packed training sequences, stage by stage.

Every stage gets the documents that the one before left, as Parquet files, and returns a table: all
but the last the columns of ``documents``, the last the places of all pieces in the sequences. A
stage that fails can therefore be run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.llm import exact_duplicates, mixing, near_duplicates, packing, quality
from uptake.llm.tables import WHITE, read, written
from uptake.llm.tokens import tokenizer_file


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that have too little left."""
    return quality.clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 on runs of five words."""
    return near_duplicates.one_of_each_group(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target weights."""
    words = F.coalesce(F.regexp_count("row.text", F.lit(f"[^{WHITE}]+")), F.lit(0))
    return mixing.mixed_texts(docs, words)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all pieces of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file(), end_id=2, capacity=1024)


STAGES = [
    ("quality rules", clean),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of an input folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
