"""Near-duplicate groups by 64-bit fingerprints, found with keys that tolerate errors.

A fingerprint takes the majority of its text's shingle hashes, bit by bit, so similar texts differ in
few bits. Fingerprints that differ in at most ``ERRORS`` = 3 bits are linked.

A fingerprint is cut into three segments of up to 23 bits. The binary Golay code has a codeword
within 3 bits of every 23-bit word, and only one, so each segment decodes to the index of a
codeword. Three errors leave two segments with at most one error each. A fingerprint therefore posts,
for each two segments, the codeword indices of all words at most one bit away: linked fingerprints
share one of these keys, at the word that has the error of one segment and not that of the other.
Fingerprints that share a key are compared bit by bit.

Keys of more than ``CROWDED`` fingerprints are not listed pair by pair. Their fingerprints are linked
through the words between them: if a word is within one bit of ``a`` and two bits of ``b``, then ``a``
and ``b`` are at most three bits apart, and any two that are so have such a word. Each fingerprint
posts a fixed number of words, so the work stays in proportion to the corpus, however dense it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import kept, written
from uptake.operators.graph import connected_components

ERRORS = 3
#: First bit and number of bits of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Fingerprints under a key that are still compared with each other.
CROWDED = 500
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0xC75
#: Hashes whose bits are counted at a time.
AT_A_TIME = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority bits of the XXH64 hashes (seed 42) of a text's shingles, repeats included."""
    words = text.lower().split()  # of bytes: A to Z alone change, and ASCII white space separates
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(shingle_words, len(words)))), strict=False)
    digests = b"".join([xxhash.xxh64_digest(b" ".join(run), 42) for run in runs])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for begin in range(0, len(hashes), AT_A_TIME):
        ones += np.unpackbits(hashes[begin : begin + AT_A_TIME], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The 11 check bits of each 12-bit message, and the error pattern of each syndrome."""
    checks = np.arange(1 << 12) << 11
    for bit in range(22, 10, -1):
        checks ^= (checks >> bit & 1) * (GOLAY << (bit - 11))
    patterns = [sum(1 << b for b in bits) for n in range(ERRORS + 1) for bits in combinations(range(23), n)]
    errors = np.zeros(1 << 11, dtype=np.int64)
    for pattern in patterns:
        errors[checks[pattern >> 11] ^ (pattern & 0x7FF)] = pattern
    return checks, errors


_CHECKS, _PATTERNS = _golay_tables()


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _PATTERNS[_CHECKS[words >> 11] ^ (words & 0x7FF)]) >> 11


def fingerprint_keys(prints: np.ndarray) -> np.ndarray:
    """A row of keys for each 64-bit fingerprint; -1 fills the places of repeated ones."""
    near = []  # of each segment: the index of the word itself, then of those one bit away
    for first, bits in SEGMENTS:
        segment = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
        near.append(codeword_index(segment[:, None] ^ np.array([0, *(1 << b for b in range(bits))])))
    keys = []
    for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
        of_two = np.concatenate([near[i] << 12 | near[j][:, :1], near[i][:, :1] << 12 | near[j][:, 1:]], axis=1)
        keys.append(np.sort(of_two | number << 24, axis=1))
    keys = np.concatenate(keys, axis=1)
    keys[:, 1:][keys[:, 1:] == keys[:, :-1]] = -1
    return keys


def with_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed long) of every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], names=["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, fingerprint long"
    )


def _posted(prints: DataFrame, name: str, keys_of) -> DataFrame:
    """``fingerprint`` and ``name``: a row for each key of each fingerprint."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1000):
                own = batch.column("fingerprint").slice(begin, 1000).to_numpy()
                keys, new = keys_of(own)
                rows = np.repeat(own, new.sum(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys[new])], names=["fingerprint", name])

    return prints.select("fingerprint").mapInArrow(post, f"fingerprint long, {name} long")


def _words_within(bits: int):
    flips = np.array([sum(1 << b for b in at) for n in range(bits + 1) for at in combinations(range(64), n)], dtype=np.uint64)

    def words(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        near = (prints.view(np.uint64)[:, None] ^ flips).view(np.int64)
        return near, np.ones(near.shape, dtype=bool)

    return words


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = fingerprint_keys(prints)
    return keys, keys >= 0


def fingerprint_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct fingerprints at most three bits apart.

    Every link is between fingerprints that are so close. Those that share a key of more than
    ``crowded`` fingerprints are linked through others instead of each with each.
    """
    posted = written(_posted(prints, "key", _keys), "fingerprint-keys")
    full = kept(posted.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > crowded).select("key"))
    open_keys = posted.join(full, "key", "left_anti")
    a, b = (open_keys.select("key", F.col("fingerprint").alias(side)) for side in ("a", "b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= ERRORS
    listed = a.join(b, (a["key"] == b["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")

    members = kept(posted.join(full, "key", "left_semi").select("fingerprint").distinct())
    near = _posted(members, "word", _words_within(1)).groupBy("word").agg(F.min("fingerprint").alias("a"))
    far = _posted(members, "word", _words_within(ERRORS - 1)).withColumnRenamed("fingerprint", "b")
    between = near.join(far, "word").where("a != b").select("a", "b")
    return listed.unionByName(between).distinct()


def group_by_fingerprint(documents: DataFrame, shingle_words: int = 5, crowded: int = CROWDED) -> DataFrame:
    """Groups of documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (a signed long) and ``component_id``, the smallest ``doc_id``
    of the group. Letters A to Z count as lower case; a text with fewer than ``shingle_words`` words
    is one shingle. Texts without words, null ones among them, have fingerprint zero and are linked
    like any other. Columns besides ``doc_id`` and ``text`` are not read. A repeated ``doc_id`` keeps
    its rows; a null one never names a group. An empty table gives an empty result.

    Equal fingerprints are one vertex, so exact copies cost nothing beyond their own rows.
    """
    signed = written(with_fingerprints(documents, shingle_words), "fingerprints")
    prints = kept(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(fingerprint_links(prints, crowded), "a", "b")
    members = kept(prints.join(linked, prints["fingerprint"] == linked["vertex"]).select("fingerprint", "first_id", "component"))
    least = members.groupBy("component").agg(F.min("first_id").alias("least_id"))
    named = members.join(least, "component").select("fingerprint", "least_id")
    groups = prints.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least_id", "first_id").alias("component_id"))
    # A fingerprint with very many copies makes one side of this join uneven, which adaptive execution splits.
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def hex_digits(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))
