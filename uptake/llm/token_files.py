"""Token files: ids packed into 64-bit words, in document order, readable page by page.

A token file is a Parquet file whose rows are pages of about a million ids. A page holds whole
documents: their ids, their numbers of tokens, the offset of each document's first word, and the
words. The top four bits of a word select how many ids it packs, the other sixty hold them; small
ids therefore take fewer bits. Ids of sixty bits and more are escaped: the word holds their place
in the page's list of escapes. A document starts a word of its own, so any one can be decoded
alone, and a page is decoded with one vectorised step per selector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from uptake.llm.tokens import Encoder

#: Ids in a word and bits for each, by selector; selector 14 marks an escaped id.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1], dtype=np.uint8)
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60], dtype=np.uint8)
ESCAPE = 14
PAGE_IDS = 1 << 20

PAGES = (
    "shard int, page int, first long, doc_ids array<bigint>, n_ids array<bigint>, word_offsets array<bigint>, "
    "words binary, escapes binary"
)


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    if not len(ids) or int(ids.max()) < 1 << 32:  # exact in a double
        return np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    high = (ids >> np.uint64(32)).astype(np.float64)
    low = (ids & np.uint64(0xFFFFFFFF)).astype(np.float64)
    return np.where(high > 0, np.frexp(high)[1] + 32, np.frexp(low)[1]).astype(np.uint8)


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, offset of each document's first word, and escapes of documents laid end to end."""
    ids = ids.astype(np.uint64)
    bits = _bit_lengths(ids)
    ends = np.cumsum(lengths)
    left = np.minimum(np.repeat(ends, lengths) - np.arange(len(ids)), 255).astype(np.uint8)
    selector = np.where(bits > 60, ESCAPE, 13).astype(np.uint8)
    widest, size = bits, 1  # the widest of the next `size` ids, from any position
    for choice in range(12, -1, -1):
        count = int(PER_WORD[choice])
        grown = np.full(len(ids), 255, dtype=np.uint8)
        # Two windows of the last size cover the next one: no size more than doubles.
        fits = len(ids) - count + 1
        if fits > 0:
            grown[:fits] = np.maximum(widest[:fits], widest[count - size : count - size + fits])
        widest, size = grown, count
        selector[(widest <= BITS[choice]) & (left >= count)] = choice
    steps = PER_WORD[selector].tobytes()
    starts = []
    at, end = 0, len(ids)
    while at < end:
        starts.append(at)
        at += steps[at]
    begins = np.array(starts, dtype=np.int64)
    chosen = selector[begins]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for choice in np.unique(chosen):
        mine = np.flatnonzero(chosen == choice)
        if choice == ESCAPE:
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        for k in range(int(PER_WORD[choice])):
            words[mine] |= ids[begins[mine] + k] << np.uint64(k * int(BITS[choice]))
    offsets = np.searchsorted(begins, ends - lengths)
    return words, offsets, ids[begins[chosen == ESCAPE]]


def unpack_ids(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids in words, in order: any run of whole words of a page, with the page's escapes."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = PER_WORD[selector].astype(np.int64)
    begins = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), dtype=np.uint64)
    for choice in np.unique(selector):
        mine = np.flatnonzero(selector == choice)
        body = words[mine] & np.uint64((1 << 60) - 1)
        if choice == ESCAPE:
            ids[begins[mine]] = escapes[body.astype(np.int64)]
            continue
        width = int(BITS[choice])
        mask = np.uint64((1 << width) - 1)
        for k in range(int(PER_WORD[choice])):
            ids[begins[mine] + k] = (body >> np.uint64(k * width)) & mask
    return ids


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of ``documents`` and write token files to the new folder ``path``.

    Documents go in ascending order of ``doc_id``, nulls first, and files in the order of their
    names; rows with the same ``doc_id`` go by a hash of their text. ``end_id`` follows each
    document; a null or empty text has only that. Columns besides ``doc_id`` and ``text`` are not
    read. An empty table gives a folder without pages.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        shard = TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        page, first = 0, 0
        doc_ids: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(coded), dtype="<u4")
            lengths = np.array([len(c) // 4 for c in coded], dtype=np.int64)
            words, offsets, escapes = pack_ids(ids, lengths)
            columns = [
                pa.array([shard], pa.int32()),
                pa.array([page], pa.int32()),
                pa.array([first], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([lengths], pa.list_(pa.int64())),
                pa.array([offsets], pa.list_(pa.int64())),
                pa.array([words.astype("<u8").tobytes()], pa.binary()),
                pa.array([escapes.astype("<u8").tobytes()], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PAGES.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                doc_ids.append(doc_id)
                coded.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= PAGE_IDS:
                    yield flush()
                    page, first = page + 1, first + held
                    doc_ids, coded, held = [], [], 0
        if coded:
            yield flush()

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tie = F.xxhash64("text")
    ordered = columns.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(encode, PAGES).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files in ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers).
    """
    pages = spark.read.schema(PAGES).parquet(path)
    total = F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, n: a + n)
    shards = pages.groupBy("shard").agg(F.sum(total).alias("size"))
    before = F.sum("size").over(Window.partitionBy(F.lit(0)).orderBy("shard")) - F.col("size")
    # One row per file: the driver lists as many files to read them.
    placed = pages.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                words = np.frombuffer(one.column("words")[0].as_py(), dtype="<u8")
                escapes = np.frombuffer(one.column("escapes")[0].as_py(), dtype="<u8")
                ids = unpack_ids(words, escapes).astype("<u4")
                lengths = one.column("n_ids")[0].values.to_numpy()
                ends = np.cumsum(lengths)
                bounds = np.concatenate([[0], ends * 4]).astype(np.int64)
                binary = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(ids.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        one.column("doc_ids")[0].values,
                        pa.array(ends - lengths + one.column("start")[0].as_py()),
                        pa.array(lengths),
                        binary.cast(pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    columns = ["doc_ids", "n_ids", "words", "escapes", (F.col("before") + F.col("first")).alias("start")]
    return placed.select(*columns).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
