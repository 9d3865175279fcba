"""Reading input tables and keeping intermediates in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptake.session import checkpoint_root

#: Characters that separate words, as a character class for Java's and Python's regular expressions.
WHITE = r"\x20\x09-\x0D"
#: The same characters, spelled out for ``translate``.
WHITE_CHARS = " \t\n\x0b\x0c\r"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder; no other call returns the same one."""
    return f"{checkpoint_root(spark)}/uptake-llm/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps start from the files."""
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """Cut the lineage of a narrow table with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def words_of(text: Column) -> Column:
    """The words of a text (none for null): runs of characters that are not white space."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[^{WHITE}]+"), F.lit(0))


def without_white(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_CHARS, "")
