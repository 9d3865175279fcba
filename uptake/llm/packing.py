"""Best-fit packing of documents into sequences of equal length, planned on counts.

Best-fit packing places pieces from longest to shortest, each into the fullest sequence that still
has room. Pieces of one length are interchangeable, so the plan needs only how many there are of
each length, whatever the size of the corpus: it deals runs of equal pieces to runs of equally full
sequences. The pieces then take their places by their rank among all pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from uptake.llm.tables import kept
from uptake.llm.tokens import Encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, rank_in_task long"


def plan_best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length, as few runs.

    A row places the pieces of rank ``first`` and up: ``each`` of them side by side in every
    sequence from ``sequence`` on, the first at ``offset``. Equally full sequences are kept as
    runs; a run that takes a piece is left with less than half its room, so the plan has at most
    three times ``capacity`` times its binary logarithm rows.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # runs of sequences (first, how many) by room left
    plan = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = next((r for r in range(length, capacity) if room.get(r)), None)
            if free is None:
                free = capacity
                begin, n = sequences, -(-left // (capacity // length))
                sequences += n
            else:
                begin, n = room[free].pop()
            each = free // length
            full, rest = divmod(min(left, n * each), each)
            plan.append((length, rank, begin, each, capacity - free))
            placed = full * each + rest
            used = full + (rest > 0)
            for first, many, after in (
                (begin, full, free - each * length),
                (begin + full, int(rest > 0), free - rest * length),
                (begin + used, n - used, free),
            ):
                if many and after:
                    room[after].append((first, many))
            rank, left = rank + placed, left - placed
    return pd.DataFrame(plan, columns=["length", "first", "sequence", "each", "offset"], dtype=np.int64)


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of all documents, with their rank among those of equal length in their task.

    A document's ids end with ``end_id``. One of more than ``capacity`` ids is cut from its end, so
    only its first piece may be shorter than a sequence.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        task = TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        seen = [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                ids += end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % capacity + 1
                piece = 0
                while start < n:
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), task, seen[length]))
                    seen[length] += 1
                    piece, start, stop = piece + 1, stop, stop + capacity
            names = [column.split()[0] for column in PIECES.split(", ")]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Pack all ``documents`` into as few sequences of ``capacity`` tokens as best fit finds.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence. A null or empty text
    has only ``end_id``; repeated rows are packed each; columns besides ``doc_id`` and ``text`` are
    not read. An empty table gives an empty result.

    Only the number of pieces of each length, ``capacity`` rows at most, goes to the driver.
    """
    pieces = kept(token_pieces(documents, tokenizer, end_id, capacity))
    in_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in in_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_best_fit(counts, capacity)
    upto = F.sum("n").over(Window.partitionBy("length").orderBy("task"))
    before = in_task.select("task", "length", (upto - F.col("n")).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank_in_task")).alias("rank")
    )

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Runs are in order of rank within each length, from longest to shortest.
        by_length = {int(length): runs for length, runs in plan.groupby("length")}
        for batch in batches:
            placed = []
            for length, pieces_of_length in batch.groupby("length"):
                runs = by_length[int(length)]
                run = np.searchsorted(runs["first"].to_numpy(), pieces_of_length["rank"].to_numpy(), side="right") - 1
                first, sequence, each, offset = (
                    runs[c].to_numpy()[run] for c in ("first", "sequence", "each", "offset")
                )
                along = pieces_of_length["rank"].to_numpy() - first
                placed.append(
                    pieces_of_length.assign(
                        sequence_id=sequence + along // each, offset=offset + along % each * int(length)
                    ).drop(columns="rank")
                )
            yield from placed

    return ranked.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
