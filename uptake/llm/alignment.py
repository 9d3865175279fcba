"""Alignment of two tokenizers over a corpus: which of their ids stand for the same bytes.

Tokens of a byte-level tokenizer (A) and of a piece tokenizer (B) are cut into groups where both end at
the same byte. All tokens of A in a group are linked with all of B in it. For every pair of ids, the
corpus counts the documents that hold it linked, and for every id of A the highest of its counts.

Counting is external. Each task writes its (pair, document) records in runs: sorted by pair, split by
a radix of A's id and compressed with zstd. A run also carries how many of its documents hold each
pair, so an id that is in every document is one number per run here. For each radix, a k-way heap merge
of the runs adds these up. Pairs arrive ordered by A's id, so its highest count is known when the next
id begins, and totals stream back to the runs, which still know their documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import written
from uptake.llm.tokens import Encoder

#: Characters of text that are aligned at a time.
AT_A_TIME = 500_000
#: Records of a run: what a task sorts at a time.
RUN_RECORDS = 1 << 21
#: Distinct stretches of text whose alignment a worker remembers, and their tokens.
REMEMBERED, REMEMBERED_TOKENS = 500_000, 4_000_000
#: Bits of a record for A's id (radix first), B's id and the document's place in the run.
B_BITS, DOC_BITS = 20, 22

INFO = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUNS = f"run long, radix int, pairs binary, holders binary, docs binary, times binary, info array<struct<{INFO}>>"
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

_ALIGNERS: dict[tuple[str, str], "Aligner"] = {}


def _spread(counts: np.ndarray) -> np.ndarray:
    """0 .. n-1 for each n of ``counts``, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, sorted, with the sums of their ``values``."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
    return keys[first], np.add.reduceat(values, first)


class Rows:
    """A table of numbers that grows at its end."""

    def __init__(self, *types: type):
        self.columns = [np.empty(1024, dtype=t) for t in types]
        self.n = 0

    def add(self, *columns: np.ndarray) -> None:
        end = self.n + len(columns[0])
        if end > len(self.columns[0]):
            self.columns = [np.concatenate([c[: self.n], np.empty(2 * end - self.n, dtype=c.dtype)]) for c in self.columns]
        for own, new in zip(self.columns, columns, strict=True):
            own[self.n : end] = new
        self.n = end


class Aligner:
    """Groups and links of texts, put together from those of their words.

    Both tokenizers cut before each space and line break that starts a word, so groups never reach over
    them, and the alignment of a word is worked out once.
    """

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        self.a = Encoder(byte_file, plain=True, remembered=0)  # words are remembered here, with their links
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        vocabulary = self.a.tokenizer.get_vocab()
        # A byte-level token has a character for each of its bytes.
        self.a_length = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self.a_length[i] = len(token)
        self.b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        self.b_length = np.array([len(piece) for piece in self.b_bytes])
        self.b_space = self.b.piece_to_id("▁")
        numbers = [str(i).encode() for i in range(max(len(self.a_length), len(self.b_bytes)))]
        self.written = {end: np.array([n + end for n in numbers], dtype=object) for end in (b",", b"|", b";")}
        self.forget()

    @classmethod
    def of(cls, byte_file: str, piece_file: str) -> "Aligner":
        """This worker's aligner for two tokenizer files."""
        if (byte_file, piece_file) not in _ALIGNERS:
            _ALIGNERS[byte_file, piece_file] = cls(byte_file, piece_file)
        return _ALIGNERS[byte_file, piece_file]

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        if self.b.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[bytes] = []
        # Tokens of A, tokens of B, groups, links, whether the bytes match; first link and how many.
        self.words = Rows(np.int64, np.int64, np.int64, np.int64, np.bool_, np.int64, np.int64)
        self.links = Rows(np.int64, np.int64)  # pair of ids, times

    def _learn(self, parts: list[str], whole: bool) -> None:
        """Align words, given without the space before them, or whole texts."""
        if not parts:
            return
        plain = [part if part[:1] == "\n" and not whole else " " + part for part in parts]
        coded = list(self.a.encode(plain))
        sizes = np.array([len(text.encode()) for text in plain])
        a, a_counts = np.frombuffer(b"".join(coded), dtype="<u4").astype(np.int64), np.array([len(c) // 4 for c in coded])
        pieces = self.b.encode(parts, num_threads=1)
        for k, text in enumerate(plain):
            if text[:1] == "\n" and pieces[k][:1] == [self.b_space]:  # it always puts a space first
                del pieces[k][0]
        same = np.array([b"".join([self.b_bytes[i] for i in own]) == text.encode() for own, text in zip(pieces, plain, strict=True)])
        a_of = np.repeat(np.arange(len(parts)), a_counts)
        same &= np.bincount(a_of, self.a_length[a], len(parts)) == sizes
        # Parts whose bytes differ have no tokens.
        a, a_of = a[same[a_of]], a_of[same[a_of]]
        b_counts = np.array([len(own) if ok else 0 for own, ok in zip(pieces, same, strict=True)])
        b = np.array([i for own, ok in zip(pieces, same, strict=True) if ok for i in own], dtype=np.int64)
        b_of = np.repeat(np.arange(len(parts)), b_counts)

        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        ends = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(ends)), np.bincount(b_group, minlength=len(ends))
        group_of = a_of[np.cumsum(n_a) - 1] if len(ends) else np.zeros(0, dtype=np.int64)

        # In the order they are written: a group's tokens of A, then those of B.
        tokens = np.empty(len(a) + len(b), dtype=object)
        last_a, last_b = np.diff(a_group, append=len(ends)) > 0, np.diff(b_group, append=len(ends)) > 0
        before_b, upto_a = np.cumsum(n_b) - n_b, np.cumsum(n_a)
        tokens[np.arange(len(a)) + before_b[a_group]] = np.where(last_a, self.written[b"|"][a], self.written[b","][a])
        tokens[np.arange(len(b)) + upto_a[b_group]] = np.where(last_b, self.written[b";"][b], self.written[b","][b])
        tokens = tokens.tolist()
        at = np.cumsum(np.bincount(a_of, minlength=len(parts)) + b_counts).tolist()
        first = len(self.groups)
        self.groups += [b"".join(tokens[begin:end]) for begin, end in zip([0, *at], at, strict=False)]

        # Equal ids of a group are taken together, so a long group doesn't multiply out.
        a_ids, a_times = _summed(a_group << B_BITS | a, np.ones(len(a), dtype=np.int64))
        b_ids, b_times = _summed(b_group << B_BITS | b, np.ones(len(b), dtype=np.int64))
        b_kinds = np.bincount(b_ids >> B_BITS, minlength=len(ends))
        many = b_kinds[a_ids >> B_BITS]
        partner = np.repeat((np.cumsum(b_kinds) - b_kinds)[a_ids >> B_BITS], many) + _spread(many)
        mask = (1 << B_BITS) - 1
        pair = np.repeat(a_ids & mask, many) << B_BITS | b_ids[partner] & mask
        part_of = np.repeat(group_of[a_ids >> B_BITS], many)
        counts = np.bincount(part_of, minlength=len(parts))
        links = np.bincount(group_of, n_a * n_b, len(parts)).astype(np.int64)
        self.words.add(
            np.bincount(a_of, minlength=len(parts)),
            b_counts,
            np.bincount(group_of, minlength=len(parts)),
            links,
            same,
            self.links.n + np.cumsum(counts) - counts,
            counts,
        )
        self.links.add(pair, np.repeat(a_times, many) * b_times[partner])
        if not whole:
            self.place.update(zip(parts, range(first, first + len(parts)), strict=True))

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its figures and the hash of its groups; for all, the links: text, pair, times."""
        if len(self.place) > REMEMBERED or self.links.n > REMEMBERED_TOKENS:
            self.forget()
        cut = [text.replace("\n", " \n").split(" ") for text in texts]
        new = list(set().union(*cut).difference(self.place))
        odd = {part for part in new if part == "" or part[-1].isspace()}
        self._learn([part for part in new if part not in odd], whole=False)
        if odd:  # cut inside a run of white space: these texts are taken whole
            wholes = [k for k, parts in enumerate(cut) if not odd.isdisjoint(parts) and texts[k]]
            begin = len(self.groups)
            self._learn([texts[k] for k in wholes], whole=True)
            for place, k in enumerate(wholes, begin):
                cut[k] = [place]
        places = [
            np.array(parts if type(parts[0]) is int else [*map(self.place.__getitem__, parts)]) if text else np.zeros(0, np.int64)
            for text, parts in zip(texts, cut, strict=True)
        ]
        n_a, n_b, n_groups, n_links, same, first, many = self.words.columns
        places = [own if same[own].all() else own[:0] for own in places]
        rows = []
        for own in places:
            written = b"".join([self.groups[i] for i in own.tolist()])[:-1]
            digest = hashlib.sha256(written).hexdigest() if len(own) else ""
            rows.append((*(int(column[own].sum()) for column in (n_a, n_b, n_groups, n_links)), digest))
        of_text = np.repeat(np.arange(len(texts)), [len(own) for own in places])
        keys, times = np.unique(of_text << 32 | np.concatenate([*places, np.zeros(0, np.int64)]), return_counts=True)
        word = keys & 0xFFFFFFFF
        at = np.repeat(first[word], many[word]) + _spread(many[word])
        pair, once = self.links.columns
        return rows, np.repeat(keys >> 32, many[word]), pair[at], once[at] * np.repeat(times, many[word])


def _packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=kind)


def write_runs(documents: DataFrame, byte_file: str, piece_file: str, radixes: int) -> DataFrame:
    """Sorted runs of (pair, document) records, and what each run's documents look like.

    A run has a row for each radix of A's id, and one of radix -1 with its documents.
    """

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner.of(byte_file, piece_file)
        task = TaskContext.get().partitionId()
        info: list[dict] = []
        records: list[tuple[np.ndarray, np.ndarray]] = []
        number = held = 0
        names = [column.split()[0] for column in INFO.split(", ")]

        def run() -> pa.RecordBatch:
            keys, times = _summed(*(np.concatenate(column) for column in zip(*records, strict=True)))
            pairs = keys >> DOC_BITS
            own = {"run": task << 32 | number, "info": None}
            rows = [own | {"radix": -1, "info": info}]
            step = -(-(1 << B_BITS) // radixes)
            bounds = np.searchsorted(pairs, np.arange(radixes + 1) * step << B_BITS)
            for radix, (begin, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if begin == end:
                    continue
                distinct, holders = np.unique(pairs[begin:end], return_counts=True)
                columns = {
                    "pairs": distinct,
                    "holders": holders.astype("<u4"),
                    "docs": (keys[begin:end] & ((1 << DOC_BITS) - 1)).astype("<u4"),
                    "times": times[begin:end],
                }
                rows.append(own | {"radix": radix} | {name: _packed(values) for name, values in columns.items()})
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            group: list[str] = []
            chars = begin = 0
            for k, text in enumerate(batch.column("text")):
                group.append(text.as_py() or "")
                chars += len(group[-1])
                if chars < AT_A_TIME and k + 1 < len(ids):
                    continue
                rows, of_text, pair, times = aligner.align(group)
                a, b = pair >> B_BITS, pair & ((1 << B_BITS) - 1)
                # The radix of A's id comes first, so that each radix is one stretch of the run.
                digit = a % radixes * -(-(1 << B_BITS) // radixes) + a // radixes
                records.append(((digit << B_BITS | b) << DOC_BITS | (of_text + len(info)), times))
                info += [dict(zip(names, (i, *row), strict=True)) for i, row in zip(ids[begin : k + 1], rows, strict=True)]
                held += len(pair)
                group, chars, begin = [], 0, k + 1
                if held >= RUN_RECORDS or len(info) > (1 << DOC_BITS) // 2:
                    yield run()
                    info, records, held, number = [], [], 0, number + 1
        if info:
            yield run()

    kinds = [(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    schema = pa.schema(
        [("run", pa.int64()), ("radix", pa.int32())]
        + [(name, pa.binary()) for name in ("pairs", "holders", "docs", "times")]
        + [("info", pa.list_(pa.struct([*kinds, ("groups_sha256", pa.string())])))]
    )
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(spill, RUNS)


def merge_counts(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one radix: for each run, the corpus-wide count of its pairs, negative if not A's highest."""

    def stream(number: int, pairs: bytes, holders: bytes) -> Iterator[tuple[int, int, int, int]]:
        own = _unpacked(pairs, "<i8").tolist()
        return zip(own, _unpacked(holders, "<u4").tolist(), [number] * len(own), range(len(own)), strict=True)

    streams = [stream(k, *row) for k, row in enumerate(zip(runs["pairs"], runs["holders"], strict=True))]
    totals: list[list[int]] = [[] for _ in streams]
    for _, of_a in groupby(merge(*streams), key=lambda entry: entry[0] >> B_BITS):
        counted = []
        for _, of_pair in groupby(of_a, key=itemgetter(0)):
            entries = list(of_pair)
            counted.append((sum(entry[1] for entry in entries), entries))
        best = max(count for count, _ in counted)
        for count, entries in counted:
            for entry in entries:  # a run's pairs arrive in its own order
                totals[entry[2]].append(count if count == best else -count)
    packed = [_packed(np.array(own, dtype="<i8")) for own in totals]
    return pd.DataFrame({"run": runs["run"], "radix": runs["radix"], "totals": packed})


def _finished(runs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """The documents of one run, with what the corpus-wide counts give each."""
    documents = pd.DataFrame([dict(d) if isinstance(d, dict) else d.asDict() for d in runs.loc[runs["radix"] < 0, "info"].iloc[0]])
    count_sum, n_best = (np.zeros(len(documents), dtype=np.int64) for _ in range(2))
    for row in runs[runs["radix"] >= 0].merge(totals[["radix", "totals"]], on="radix").itertuples():
        holders, docs, times = _unpacked(row.holders, "<u4"), _unpacked(row.docs, "<u4"), _unpacked(row.times, "<i8")
        count = np.repeat(_unpacked(row.totals, "<i8"), holders)
        np.add.at(count_sum, docs, np.abs(count) * times)
        np.add.at(n_best, docs, np.where(count > 0, times, 0))
    return documents.assign(count_sum=count_sum, n_best=n_best)[[column.split()[0] for column in RESULT.split(", ")]]


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str, radixes: int = 64) -> DataFrame:
    """How two tokenizers' ids match in each document, and how common its matches are.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and ``n_links``;
    ``n_best``, the links whose id pair is in as many documents as any other pair of their A id;
    ``count_sum``, over all links the documents that hold the pair; and ``groups_sha256`` of all groups,
    written as ``a1,a2|b1;a3|b2,b3``. A space goes before each text. Texts that are null or empty, or
    that the tokenizers don't give back byte by byte, have zeros and an empty hash. Strings of special
    tokens are ordinary text. Repeated rows are documents each; other columns are not read; an empty
    table gives an empty result.

    ``radixes`` splits the counts among tasks: each holds the compressed counts of one.
    """
    runs = written(write_runs(documents, byte_file, piece_file, radixes), "alignment-runs")
    counts = runs.where("radix >= 0").select("run", "radix", "pairs", "holders")
    totals = counts.groupBy("radix").applyInPandas(merge_counts, "run long, radix int, totals binary")
    own = runs.select("run", "radix", "holders", "docs", "times", "info")
    return own.groupBy("run").cogroup(totals.groupBy("run")).applyInPandas(_finished, RESULT)
