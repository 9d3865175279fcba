"""Exact deduplication with an extendible-hash index on shared files.

Texts are compared without their white space. The index has an entry per distinct text, under the
64-bit hash of its bytes. Entries lie in buckets of bounded size, found through a directory of the
hash's leading bits: an overfull bucket is split in two by one more bit, and the directory doubles
when a bucket needs more bits than it has. Each bucket is a folder of its own on shared files,
written by the one task that owns its range of hashes, so later batches of documents can be looked
up by reading only their buckets.

Texts whose hashes collide are chained in their entry and told apart by the length and the SHA-256
digest of their bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import kept, shared_path, without_white

#: Entries in a bucket before it is split.
BUCKET_ENTRIES = 1 << 16


def text_hash(text: Column) -> Column:
    """The hash under which a text is indexed; null counts as empty."""
    return F.xxhash64(without_white(text))


def split_buckets(counts: dict[int, int], depth: int, capacity: int) -> list[int]:
    """A directory of 2^``depth`` places: the bucket of each, named by its first place.

    ``counts`` has the entries under each place. Starting from one bucket, overfull ones are split
    by the next bit until all fit or the directory's bits are used up.
    """
    below = [counts.get(place, 0) for place in range(1 << depth)]
    for place in range(len(below)):
        below[place] += below[place - 1] if place else 0
    directory = [0] * (1 << depth)
    todo = [(0, 1 << depth)]
    while todo:
        first, places = todo.pop()
        entries = below[first + places - 1] - (below[first - 1] if first else 0)
        if entries > capacity and places > 1:
            todo += [(first, places // 2), (first + places // 2, places // 2)]
        else:
            directory[first : first + places] = [first] * places
    return directory


def build_index(texts: DataFrame, path: str, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``texts`` to the new folder ``path`` and read it back.

    ``texts`` has ``hash``, ``n_bytes``, ``text_sha256``, ``n_chars`` and ``doc_id``. An entry has
    the bucket, the hash and the chain: for each text its ``n_bytes``, ``text_sha256``,
    ``keep_id`` (of equal texts, the row with the most characters, then the smallest ``doc_id``)
    and ``group_size``.
    """
    # Summed within each task first: a text with very many copies is one row per task here.
    best = F.max(F.struct(F.col("n_chars"), (-F.col("doc_id")).alias("least"))).alias("best")
    distinct = kept(texts.groupBy("hash", "n_bytes", "text_sha256").agg(best, F.count("*").alias("group_size")))
    # Eight places for each bucket needed leave room for uneven ones.
    depth = max(0, (distinct.count() // capacity * 8).bit_length())
    place = F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")
    counts = {row["place"]: row["count"] for row in distinct.groupBy(place.alias("place")).count().collect()}
    places = list(enumerate(split_buckets(counts, depth, capacity)))
    directory = distinct.sparkSession.createDataFrame(places, "place long, bucket long")
    chained = (
        distinct.withColumn("place", place)
        .join(F.broadcast(directory), "place")
        .groupBy("bucket", "hash")
        .agg(
            F.collect_list(
                F.struct("n_bytes", "text_sha256", (-F.col("best.least")).alias("keep_id"), "group_size")
            ).alias("chain")
        )
    )
    owned = chained.repartitionByRange("bucket").sortWithinPartitions("bucket", "hash")
    owned.write.partitionBy("bucket").parquet(path)
    return distinct.sparkSession.read.schema(chained.schema).parquet(path)


def group_exact_duplicates(documents: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Each row of ``documents`` with the row that stays of all equal texts.

    Returns ``doc_id``, ``hash``, ``text_sha256`` (of the text without white space), ``keep_id`` and
    ``group_size``. Null texts count as empty, so they equal all texts without words. Repeated rows
    are copies like any other; columns besides ``doc_id`` and ``text`` are not read; an empty table
    gives an empty result.
    """
    plain = without_white(F.col("text"))
    rows = kept(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_hash(F.col("text")).alias("hash"),
            F.octet_length(plain).cast("long").alias("n_bytes"),
            F.sha2(plain, 256).alias("text_sha256"),
            F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
        )
    )
    index = build_index(rows, shared_path(documents.sparkSession, "text-index"), capacity)
    # The hash finds the chain, the bytes' length and digest the text in it. A text with very many
    # copies makes one side of this join uneven, which Spark's adaptive execution splits.
    found = F.filter(
        "chain", lambda text: (text["n_bytes"] == F.col("n_bytes")) & (text["text_sha256"] == F.col("text_sha256"))
    )
    return (
        rows.join(index.select("hash", "chain"), "hash")
        .withColumn("text", F.get(found, F.lit(0)))
        .select("doc_id", "hash", "text_sha256", "text.keep_id", "text.group_size")
    )


def drop_exact_duplicates(documents: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """``documents`` without copies: one row of each group of equal texts stays, unchanged."""
    # Joins never match nulls, so a null doc_id gets a key of its own.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    groups = group_exact_duplicates(documents, capacity).select(key, "hash", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    copies = groups.where(~F.col("kept")).select("key", "hash")
    # Rows that repeat both doc_id and text can't be told apart by these, so one is picked.
    repeated = groups.where("kept").groupBy("key", "hash").count().where("count > 1").select("key", "hash")
    rows = documents.select(F.struct("*").alias("row"), "doc_id", text_hash(F.col("text")).alias("hash")).select("row", key, "hash")
    single = rows.join(copies.union(repeated), ["key", "hash"], "left_anti")
    picked = rows.join(repeated, ["key", "hash"], "left_semi").groupBy("key", "hash").agg(F.first("row").alias("row"))
    return single.select("row.*").unionByName(picked.select("row.*"))
