"""Organizations behind the names that commenters write.

The same organization appears under several spellings, with and without "Inc.", misspelled or as
an abbreviation. Names are reduced to their words and linked when the words are equal or one letter
apart. Neither rule compares names pair by pair: names that differ by a replaced letter share the
pattern without it, and a name with a letter too many holds the other one. An abbreviation joins the
one organization whose words it abbreviates.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from uptake.operators.graph import connected_components
from uptake.plans.comments import placeholder_name, trim_space

#: Words that do not tell organizations apart, unless a name has no others.
COMMON_WORDS = frozenset("the of and for inc llc ltd co corp company corporation".split())
#: Names shorter than this are only equal or different; a letter more or less changes them too much.
MIN_LENGTH = 10
MIN_LETTERS = 3


def significant_words(name: str) -> str:
    """A name's words without case, accents, marks and common words, joined by spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.combining(c))
    words = re.findall(r"[^\W_]+", plain)
    return " ".join([w for w in words if w not in COMMON_WORDS] or words)


@F.pandas_udf(T.StringType())
def _significant_words(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in names:
        yield batch.map(significant_words)


def named_comments(comments: DataFrame) -> DataFrame:
    """Per trimmed organization name and docket, its comments and the letters they stand for.

    Placeholders and names without a letter or number are left out. Counting before anything is
    joined keeps an organization that wrote much of the corpus small.
    """
    rows = comments.where(F.col("organization").isNotNull() & (F.col("organization") != "NA"))
    rows = rows.withColumn("name", trim_space("organization"))
    rows = rows.where(~placeholder_name("name") & F.col("name").rlike(r"[\p{L}\p{N}]"))
    return rows.groupBy("name", "docket_id").agg(
        F.count(F.lit(1)).alias("unique_comments"),
        F.coalesce(F.sum("number_of_comments_received"), F.lit(0)).cast("bigint").alias("total_comments"),
    )


def _numbers(words: Column) -> Column:
    return F.regexp_extract_all(words, F.lit(r"\p{N}+"), F.lit(0))


def near_names(keys: DataFrame) -> DataFrame:
    """Links (``src``, ``dst``) between ``words`` that are one letter or space apart.

    Digits are never the difference, and the numbers in both are the same.
    """
    long = keys.where(F.length("words") >= MIN_LENGTH).select("words")
    at = long.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("words"))))
    at = at.where(~F.substr("words", F.col("at"), F.lit(1)).rlike(r"\p{N}"))
    before, after = F.substr("words", F.lit(1), F.col("at") - 1), F.substr("words", F.col("at") + 1)

    pattern = at.select("words", F.concat(before, F.lit("\x00"), after).alias("pattern"))
    first = pattern.groupBy("pattern").agg(F.min("words").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = pattern.join(first, "pattern").where(F.col("words") != F.col("dst"))

    shorter = at.select("words", F.concat(before, after).alias("dst")).distinct()
    shorter = shorter.where(_numbers(F.col("words")) == _numbers(F.col("dst")))
    left_out = shorter.join(long.withColumnRenamed("words", "dst"), "dst", "left_semi")
    return replaced.select(F.col("words").alias("src"), "dst").unionByName(left_out.select(F.col("words").alias("src"), "dst"))


def abbreviations(groups: DataFrame) -> DataFrame:
    """``component`` of organizations known by an abbreviation only, and the one they join.

    ``groups`` has ``words`` and ``component``. An abbreviation that fits several organizations
    joins none of them.
    """
    initials = F.array_join(F.transform(F.split("words", " "), lambda w: F.substr(w, F.lit(1), F.lit(1))), "")
    full = groups.select("component", initials.alias("initials")).where(F.length("initials") >= MIN_LETTERS)
    only = full.groupBy("initials").agg(F.min("component").alias("joined"), F.max("component").alias("other")).where("joined = other")
    alone = groups.groupBy("component").agg(F.min("words").alias("initials"), F.count(F.lit(1)).alias("n"))
    alone = alone.where((F.col("n") == 1) & F.col("initials").rlike(rf"^\p{{L}}{{{MIN_LETTERS},}}$"))
    return alone.join(only, "initials").select("component", "joined")


def organization_names(named: DataFrame) -> DataFrame:
    """Every ``name`` with the ``organization`` it belongs to: the spelling on most comments."""
    names = named.groupBy("name").agg(F.sum("unique_comments").alias("comments"))
    names = names.withColumn("words", _significant_words("name")).checkpoint(eager=True)
    keys = names.select("words").distinct()
    linked = connected_components(near_names(keys)).withColumnRenamed("vertex", "words")
    groups = keys.join(linked, "words", "left").select("words", F.coalesce("component", "words").alias("component"))
    groups = groups.checkpoint(eager=True)
    groups = groups.join(abbreviations(groups), "component", "left")
    of_name = names.join(groups.select("words", F.coalesce("joined", "component").alias("component")), "words")
    of_name = of_name.checkpoint(eager=True)
    # The most comments come first, then the spelling that sorts first.
    best = of_name.groupBy("component").agg(F.min(F.struct(-F.col("comments"), "name")).alias("first"))
    return of_name.join(best.select("component", F.col("first.name").alias("organization")), "component").select(
        "name", "organization"
    )


def resolved_organizations(named: DataFrame, names: DataFrame) -> DataFrame:
    """Dockets, comments and letters per organization, over all spellings of its name."""
    return (
        named.join(names, "name")
        .groupBy("organization")
        .agg(
            F.count_distinct("name").alias("spellings"),
            F.count_distinct("docket_id").alias("dockets"),
            F.sum("unique_comments").alias("unique_comments"),
            F.sum("total_comments").alias("total_comments"),
        )
    )


def organizations_by_docket(named: DataFrame, names: DataFrame) -> DataFrame:
    """How many ``organizations`` commented on each docket, over all spellings of their names."""
    return named.join(names, "name").groupBy("docket_id").agg(F.count_distinct("organization").alias("organizations"))
