"""Mixing sources to target weights with a low-discrepancy schedule.

The mix has a budget of words, dealt to the sources by weight; a source is never taken more than
``max_passes`` times, and what it cannot give goes to the others by weight. Each source's documents
are shuffled into one stream of words, cut into blocks of equal length. The schedule has one slot
per block: the van der Corput points of the slots are mapped through the sources' cumulative
numbers of blocks, so that every stretch of the mix, long or short, holds each source close to its
share. A source's n-th slot takes the n-th block of its stream, going round as often as needed.

Everything here is a DataFrame expression; reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

#: The most slots a schedule has, apart from one for each source.
SLOTS = 1 << 14
#: Stretches of a source's stream that are ordered and summed on their own.
STRETCH_BITS = 10


def source_key(source: Column) -> Column:
    """A key that is never null and differs for null and for every string."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, share: float = 1.5, max_passes: float = 2.0) -> DataFrame:
    """Words to take from each source: weighted shares of ``share`` times all words.

    ``sizes`` has one row per source: ``source_key``, ``weight`` and ``source_size``. No target is
    above ``max_passes`` times the source's size; the excess is dealt again by weight among the
    others until none is above. The sources that stop at their limit are those with the least
    room per weight, so one ordered pass finds the level at which the rest is dealt.
    """
    room = F.col("source_size") * F.lit(float(max_passes))
    all_sources = Window.partitionBy(F.lit(0))
    by_room = all_sources.orderBy(room / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(all_sources) * F.lit(float(share)) - F.coalesce(F.sum(room).over(by_room), F.lit(0.0))
    weight_left = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(by_room), F.lit(0))
    levels = sizes.withColumn("level", left / weight_left)
    open_level = F.when(F.col("level") * F.col("weight") <= room, F.col("level"))
    dealt = levels.withColumn("level", F.coalesce(F.max(open_level).over(all_sources), F.lit(float("inf"))))
    return dealt.withColumn("target", F.least(room, F.col("level") * F.col("weight"))).drop("level")


def schedule(targets: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The slots of the mix: ``source_key``, ``rank`` within the source and ``slot``, the place in the mix.

    ``targets`` adds ``block``, the block length in words, to the columns of
    :func:`source_targets`. With 2^m points for all blocks, the point of slot k is k with its m
    bits reversed; the points that fall between a source's bounds are therefore known without
    trying every slot.
    """
    everything = Window.partitionBy(F.lit(0))
    blocks = F.ceil(F.col("target") / F.col("block")).cast("long")
    bounds = (
        targets.withColumn("blocks", blocks)
        .withColumn("upper", F.sum("blocks").over(everything.orderBy("source_key")))
        .withColumn("bits", F.length(F.bin(F.sum("blocks").over(everything))))
        .where("blocks > 0")
    )
    points = bounds.select(
        "source_key", "bits", F.explode(F.sequence(F.col("upper") - F.col("blocks"), F.col("upper") - 1)).alias("point")
    )
    slot = F.conv(F.reverse(F.lpad(F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long")
    placed = points.select("source_key", slot.alias("slot"))
    rank = F.row_number().over(Window.partitionBy("source_key").orderBy("slot")) - 1
    return placed.withColumn("rank", rank.cast("long"))


def mix_documents(
    documents: DataFrame,
    size: Column,
    weight_of: dict[int, int] | None = None,
    share: float = 1.5,
    max_passes: int = 2,
    slots: int = SLOTS,
    seed: int = 17,
) -> DataFrame:
    """One row for each time a document enters the mix.

    ``documents`` needs ``doc_id`` and ``source``; ``size`` counts a document's words. Sources go
    by code point, null last, and weigh 3, 1, 2 in turn unless ``weight_of`` says otherwise (weight
    by place modulo its length).

    Returns ``row`` (all columns of the document), ``size``, ``source_size``, ``target``,
    ``start`` (the document's place in its source's stream of words), ``passed`` (0 for the first time a document enters, 1 for the second), ``words`` (how many of
    its first words are taken: all, except where the source's target ends within the document) and
    ``slot`` (the place in the mix of the block where it begins). Documents that the mix leaves out
    have one row with 0 words and no slot, as have those without words. Repeated rows are documents
    of their own. An empty table gives an empty mix.

    A source's stream is ordered by a hash of the document. Stretches of it, cut by the first bits
    of the hash, are ordered and summed apart, so a source that holds much of the corpus is spread
    over many tasks; only one row per source and stretch is summed source by source.
    """
    weights = weight_of or {0: 3, 1: 1, 2: 2}
    mixed = F.xxhash64(F.lit(seed), F.col("row.doc_id"))
    sized = documents.select(F.struct("*").alias("row")).select(
        "row",
        source_key(F.col("row.source")).alias("source_key"),
        size.cast("long").alias("size"),
        mixed.alias("hash"),
        F.shiftrightunsigned(mixed, 64 - STRETCH_BITS).cast("int").alias("stretch"),
    )
    stretches = sized.groupBy("source_key", "stretch").agg(F.sum("size").alias("stretch_size"))

    # Null has the empty key, which sorts first; the order wanted has it last.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source_key") == "", "source_key")
    place = ((F.row_number().over(order) - 1) % F.lit(len(weights))).cast("int")
    weight = F.get(F.array(*(F.lit(weights[i]) for i in range(len(weights)))), place)
    sources = stretches.groupBy("source_key").agg(F.sum("stretch_size").alias("source_size"))
    targets = source_targets(sources.withColumn("weight", weight), share, max_passes)
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    targets = targets.withColumn("block", F.greatest(F.ceil(total / F.lit(slots)), F.lit(1)).cast("long"))
    plan = _stretch_slots(stretches, targets, schedule(targets, slots), max_passes)

    in_stretch = Window.partitionBy("source_key", "stretch").orderBy("hash", "row.doc_id", "size")
    upto = in_stretch.rowsBetween(Window.unboundedPreceding, 0)
    streamed = sized.withColumn("end", F.sum("size").over(upto)).join(plan, ["source_key", "stretch"])
    streamed = streamed.withColumn("start", F.col("stretch_start") + F.col("end") - F.col("size"))

    def entry(passed: Column) -> Column:
        start = F.col("start") + passed * F.col("source_size")
        lists = F.get("slots", passed)
        at = (F.floor(start / F.col("block")) - lists["first"]).cast("int")
        return F.struct(
            passed.alias("passed"),
            F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start)).alias("words"),
            F.get(lists["slots"], at)["slot"].alias("slot"),
        )

    entries = F.filter(F.transform(_passes(max_passes), entry), lambda e: e["words"] > 0)
    return streamed.withColumn("entry", F.explode_outer(entries)).select(
        "row",
        "size",
        "source_size",
        "target",
        "start",
        F.coalesce("entry.passed", F.lit(0)).alias("passed"),
        F.coalesce("entry.words", F.lit(0)).cast("long").alias("words"),
        "entry.slot",
    )


def _passes(max_passes: int) -> Column:
    return F.sequence(F.lit(0), F.lit(max_passes - 1))


def _stretch_slots(stretches: DataFrame, targets: DataFrame, slots: DataFrame, max_passes: int) -> DataFrame:
    """For each stretch of a source: where it starts, and the slots of its blocks in each pass.

    With this, a document finds its slot in the row of its own stretch, and the documents are
    shuffled only once.
    """
    within = Window.partitionBy("source_key").orderBy("stretch")
    starts = stretches.withColumn("stretch_start", F.sum("stretch_size").over(within) - F.col("stretch_size")).join(
        targets.select("source_key", "source_size", "target", "block"), "source_key"
    )
    begin = F.col("stretch_start") + F.col("passed") * F.col("source_size")
    ranks = (
        starts.where("stretch_size > 0")
        .withColumn("passed", F.explode(_passes(max_passes)))
        .select(
            "source_key",
            "stretch",
            "passed",
            F.explode(
                F.sequence(
                    F.floor(begin / F.col("block")).cast("long"),
                    F.floor((begin + F.col("stretch_size") - 1) / F.col("block")).cast("long"),
                )
            ).alias("rank"),
        )
        .join(slots, ["source_key", "rank"], "left")
    )
    by_pass = ranks.groupBy("source_key", "stretch", "passed").agg(
        F.min("rank").alias("first"), F.sort_array(F.collect_list(F.struct("rank", "slot"))).alias("slots")
    )
    listed = by_pass.groupBy("source_key", "stretch").agg(
        F.sort_array(F.collect_list(F.struct("passed", "first", "slots"))).alias("slots")
    )
    return starts.join(listed, ["source_key", "stretch"], "left")


def mixed_texts(documents: DataFrame, size: Column, **options) -> DataFrame:
    """The mix as documents: those taken twice appear twice, those left out are gone.

    Same columns as ``documents``. Texts are never cut: the document in which a source's target ends
    is taken whole or left out, whichever comes nearer to the target.
    """
    mix = mix_documents(documents, size, **options).where("words > 0 and 2 * words >= size")
    return mix.select(*(F.col(f"row.`{c}`").alias(c) for c in documents.columns))
