"""Near-duplicate groups by an inverted join on MinHash signatures.

Every distinct set of shingles gets a signature of ``COORDINATES`` minima. Two sets agree on a
coordinate with a probability equal to their Jaccard similarity, so pairs above the wanted
similarity agree on at least ``MATCHES`` coordinates, but for one pair in millions.

Sets are posted under each coordinate and its value, and collisions are counted. Most postings
need no merging: a pair with ``MATCHES`` agreements has one outside the ``MATCHES`` - 1 most common
postings of either set. Those are skipped, so a passage that many documents share brings no pairs
unless it makes up much of them.

Merging goes in two steps, neither of which lists the pairs within a group of copies. First every
set is held against a leading one of each of its postings, which links most groups. Then only
pairs of different groups are listed, each once. Each candidate is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from uptake.llm.tables import kept, written
from uptake.llm.words import shingle_set, word_hashes
from uptake.operators.graph import connected_components

COORDINATES = 64
#: Rounds in which each posting's sets are held against one of them, before pairs are listed.
LEADER_ROUNDS = 1
#: Sets that may hold a shingle for it to be rare: pairs are then found by the shingle itself.
RARE = 8
MATCHES = 35  # at a similarity of 0.8, 51 agree on average, with a standard deviation of 3.2

_RANDOM = np.random.default_rng(9)
_FACTORS = _RANDOM.integers(0, 1 << 31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, COORDINATES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each coordinate's permutation over a set of 64-bit hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 0xFFFFFFFF, dtype=np.uint32)
    for begin in range(0, len(short), 2048):  # bounds memory for very long texts
        least = np.minimum(least, (short[begin : begin + 2048, None] * _FACTORS + _TERMS).min(axis=0))
    return least


def _texts(batch: pa.RecordBatch) -> Iterator[bytes | None]:
    return (text.as_py() for text in batch.column("text").cast(pa.binary()))


def sign_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (equal for equal sets) and ``signature``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, signatures = [], [], []
            for words in word_hashes(_texts(batch)):
                shingles = shingle_set(words, shingle_words)
                sizes.append(len(shingles))
                ends = [np.bitwise_xor.reduce(shingles), np.add.reduce(shingles, dtype=np.uint64), len(shingles)]
                sets.append(np.array(ends, dtype="<u8").tobytes())
                signatures.append(signature(shingles).astype("<u4").tobytes())
            columns = [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.binary()),
                pa.array(signatures, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "signature"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_id binary, signature binary"
    )


def merged_postings(sets: DataFrame) -> DataFrame:
    """``doc_id``, ``posting`` and its ``length``, for the postings that need merging.

    ``sets`` has a row per distinct set, with ``doc_id`` and ``signature``.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.arange(COORDINATES, dtype=np.int64) << 32
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                values = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype="<u4")
                postings = (values.reshape(-1, COORDINATES) + place).ravel()
                ids = np.repeat(part.column("doc_id").to_numpy(), COORDINATES)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(postings)], names=["doc_id", "posting"])

    posted = sets.select("doc_id", "signature").mapInArrow(post, "doc_id long, posting long")
    shared = posted.groupBy("posting").agg(F.count("*").alias("length")).where("length > 1")
    common_first = Window.partitionBy("doc_id").orderBy(F.desc("length"), "posting")
    return (
        posted.join(shared, "posting")
        .withColumn("place", F.row_number().over(common_first))
        .where(F.col("place") >= MATCHES)
        .select("doc_id", "posting", "length")
    )


def matching(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (``a``, ``b``) whose signatures agree on at least ``MATCHES`` coordinates."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype="<u4").reshape(-1, COORDINATES)
                for c in ("signature_a", "signature_b")
            )
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= MATCHES))

    joined = pairs.distinct()
    for side in ("a", "b"):
        joined = joined.join(
            signatures.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}")), side
        )
    return joined.select("a", "b", "signature_a", "signature_b").mapInArrow(count, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets have an intersection of ``percent`` of their union or more."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                (shingle_set(words, shingle_words) for words in word_hashes(batch.column(c).cast(pa.binary()).to_pylist()))
                for c in ("text_a", "text_b")
            ]
            linked = []
            for a, b in zip(*sides, strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    joined = pairs
    for side in ("a", "b"):
        joined = joined.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def exploded_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``shingle``: a row for each shingle of each text's set."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, words in zip(batch.column("doc_id").to_pylist(), word_hashes(_texts(batch)), strict=True):
                shingles = shingle_set(words, shingle_words).view(np.int64)
                ids = np.full(len(shingles), doc_id)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(shingles)], names=["doc_id", "shingle"])

    return texts.select("doc_id", "text").mapInArrow(explode, "doc_id long, shingle long")


def with_limits(sets: DataFrame, own: DataFrame, percent: int) -> DataFrame:
    """``sets`` with ``most``, the size of the largest set each can be linked with.

    ``own`` counts shingles of a set that no partner has. What remains bounds the intersection, and
    with it the size of a partner. Sets that can't be linked with any are left out.
    """
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    most = F.floor(shared * F.lit(100 + percent) / F.lit(percent)) - F.col("size")
    return (
        sets.join(own, "doc_id", "left")
        .withColumn("most", most)
        .drop("own")
        .where(F.col("most") * 100 >= F.col("size") * percent)
    )


def partner_limits(sets: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id``, its set's ``size``, and ``most``, the largest set it can be linked with.

    A shingle that no other candidate has is in no intersection. Copies with many edits of their own
    drop out here, before they are held against each other.
    """
    # A repeated doc_id brings its shingles twice, so they count as shared: the limit stays safe.
    shingles = exploded_shingles(texts, shingle_words)
    alone = shingles.groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1")
    own = alone.groupBy("doc_id").agg(F.count("*").alias("own"))
    return with_limits(sets.select("doc_id", F.col("n_shingles").alias("size")), own, percent)


def _pairs_by(key: str, rows: DataFrame, *more: str) -> tuple[DataFrame, str]:
    """``rows`` joined with themselves on ``key``, and the condition on pairs that may be linked."""
    a, b = (
        rows.select(key, *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "component", "size", "most", *more)))
        for side in ("a", "b")
    )
    return a.join(b, key), "component_a < component_b and size_a <= most_b and size_b <= most_a"


def pairs_of_groups(unsettled: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """All pairs (``a``, ``b``) of sets of different components that may be linked.

    Edited copies often share an edit with a few others. Pairs that share such a rare shingle are
    found by it, and each shingle brings at most ``RARE`` partners. For all other pairs rare
    shingles are in no intersection, which leaves few sets to pair by their postings.
    """
    members = kept(unsettled.select("doc_id", "component", "size", "most").distinct())
    shingles = exploded_shingles(texts.join(members, "doc_id", "left_semi"), shingle_words)
    few = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where(F.col("n") <= RARE)
    rare = kept(shingles.join(few, "shingle"))
    joined, may_link = _pairs_by("shingle", rare.where("n > 1").join(members, "doc_id"))
    by_shingle = joined.where(may_link)

    own = rare.groupBy("doc_id").agg(F.countDistinct("shingle").alias("own"))
    limited = with_limits(members.drop("most"), own, percent)
    # A pair is listed under the first posting that both have, and under no later one.
    earlier = Window.partitionBy("doc_id").orderBy("posting").rowsBetween(Window.unboundedPreceding, -1)
    postings = (
        unsettled.select("doc_id", "posting")
        .distinct()
        .join(limited, "doc_id")
        .withColumn("earlier", F.collect_list("posting").over(earlier))
    )
    joined, may_link = _pairs_by("posting", postings, "earlier")
    by_posting = joined.where(may_link).where(~F.arrays_overlap("earlier_a", "earlier_b"))
    return by_shingle.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).unionByName(
        by_posting.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    )


def _with_leader(postings: DataFrame, rank: Column) -> DataFrame:
    """Pairs of each posting's set of highest ``rank`` with its sets of other components."""
    ranked = postings.withColumn("rank", rank)
    leader = F.max(F.struct("rank", "doc_id", "component", "size", "most")).alias("leader")
    pairs = (
        ranked.join(ranked.groupBy("posting").agg(leader), "posting")
        .where("component != leader.component")
        .where("size <= leader.most and leader.size <= most")
    )
    return pairs.select(F.least("doc_id", "leader.doc_id").alias("a"), F.greatest("doc_id", "leader.doc_id").alias("b"))


def _unsettled(postings: DataFrame, components: DataFrame) -> DataFrame:
    """The postings that still hold sets of different components, with the component of each set."""
    grouped = postings.drop("component").join(components.withColumnRenamed("vertex", "doc_id"), "doc_id", "left").select(
        "posting", "doc_id", F.coalesce("component", "doc_id").alias("component"), "size", "most"
    )
    ends = grouped.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return grouped.join(ends.where("low < high").select("posting"), "posting")


def group_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    A document's set holds its distinct runs of ``shingle_words`` words, or all its words as one
    run if it has fewer. Returns ``doc_id``, ``n_shingles`` (the size of the set) and
    ``component_id``, the smallest ``doc_id`` that links reach, its own included. Documents without
    words, null texts among them, are linked with nothing. Columns besides ``doc_id`` and ``text``
    are not read; a repeated ``doc_id`` keeps its rows, which fall into one group if their texts do.
    An empty table gives an empty result.

    Equal sets are one vertex, so exact copies cost nothing beyond their own rows.
    """
    signed = written(sign_documents(documents, shingle_words), "signatures")
    sets = kept(
        signed.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min_by(F.struct("doc_id", "n_shingles", "signature"), "doc_id").alias("first"))
        .select("set_id", "first.*")
    )
    merged = kept(merged_postings(sets))
    candidates = merged.select("doc_id").distinct()
    texts = written(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(candidates, "doc_id", "left_semi"),
        "candidate-texts",
    )
    limits = partner_limits(sets, texts, shingle_words, percent)
    postings = kept(merged.join(limits, "doc_id").withColumn("component", F.col("doc_id")))

    cores = documents.sparkSession.sparkContext.defaultParallelism

    def links(pairs: DataFrame) -> DataFrame:
        # Many tasks compare texts, and few links are left of each: they go to a file for each core.
        return kept(confirmed(matching(pairs, sets), texts, shingle_words, percent).repartition(cores))

    # The set that collides most is closest to the others: copies with edits of their own are more
    # like the text they come from than like each other.
    collisions = postings.groupBy("doc_id").agg(F.sum("length").alias("collisions"))
    found = links(_with_leader(postings.join(collisions, "doc_id"), F.col("collisions")))
    for number in range(LEADER_ROUNDS + 1):
        components = connected_components(found, "a", "b")
        unsettled = kept(_unsettled(postings, components))
        if number < LEADER_ROUNDS:
            # Another leader in each posting: a set is held against as many as it has postings.
            pairs = _with_leader(unsettled, F.xxhash64("posting", "doc_id", F.lit(number)))
        else:
            pairs = pairs_of_groups(unsettled, texts, shingle_words, percent)
        found = found.unionByName(links(pairs))

    components = connected_components(found, "a", "b")
    of_set = sets.join(components, sets["doc_id"] == components["vertex"], "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    return signed.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near-duplicates: the smallest ``doc_id`` of each group stays."""
    groups = group_near_duplicates(documents, shingle_words, percent)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id"))
    return documents.join(dropped, documents["doc_id"] == dropped["dropped_id"], "left_anti")
