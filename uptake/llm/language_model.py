"""Scoring documents with a gated recurrent language model learned from the corpus itself.

Frequent words are symbols of the network. All others are rare: the network predicts a rare word's
ending, and the word's share among the rare words with that ending does the rest, so every text
has a proper probability.

The corpus is coded once into pages of about two million tokens, each with its own list of words.
Words are counted over all training documents, and every page gets the counts of its words by a
join. Training runs over all pages: in each round every task learns from its own share, starting
from the same parameters, and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.llm import gated_network as network
from uptake.llm.tables import written
from uptake.llm.words import groups, hash_words

PAGE_TOKENS = 2_000_000
#: Endings that rare words are told apart by; symbol 0 is the end of a document, these come next.
ENDINGS = 31
FREQUENT = network.SYMBOLS - 1 - ENDINGS
ROUNDS = 4
#: The word list's entry for the end of a document.
END = 0

PAGES = (
    "page long, doc_ids array<bigint>, held array<boolean>, lengths array<bigint>, codes binary, "
    "words array<bigint>, train array<bigint>"
)


def _word_keys(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Key and start of each word: a hash whose last six bits depend on the word's ending."""
    hashes, starts, ends = hash_words(text)
    raw = np.frombuffer(text.lower(), dtype=np.uint8)
    last = raw[ends - 1].astype(np.uint64)
    second = np.where(ends - starts > 1, raw[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
    ending = (last * np.uint64(31) + second) % np.uint64(64)
    return ((hashes & ~np.uint64(63)) | ending).view(np.int64), starts


def code_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Pages of whole documents: word codes, the page's words, and how often each is in training text."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[bool] = []
        keys: list[np.ndarray] = []
        lengths: list[np.ndarray] = []
        tokens = 0

        def flush() -> pa.RecordBatch:
            sizes = np.concatenate(lengths)
            words, codes = np.unique(np.concatenate(keys), return_inverse=True)
            learned = np.repeat(~np.array(held), sizes)
            train = np.bincount(codes[learned], minlength=len(words))
            # Bytes of equal weight side by side compress well: most codes are small.
            planes = np.ascontiguousarray(codes.astype("<u4").view(np.uint8).reshape(-1, 4).T)
            columns = [
                pa.array([(task << 32) + number], pa.int64()),
                pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([held], pa.list_(pa.bool_())),
                pa.array([sizes], pa.list_(pa.int64())),
                pa.array([planes.tobytes()], pa.binary()),
                pa.array([words], pa.list_(pa.int64())),
                pa.array([train], pa.list_(pa.int64())),
            ]
            return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in PAGES.split(", ")])

        for batch in batches:
            ids, flags, at = batch.column("doc_id").to_pylist(), batch.column("held").to_pylist(), 0
            for group in groups(text.as_py() for text in batch.column("text").cast(pa.binary())):
                found, starts = _word_keys(b"\n".join(group))
                bounds = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in group]))
                keys.append(np.insert(found, bounds, END))  # an end after each document's words
                lengths.append(np.diff(bounds, prepend=0) + 1)
                doc_ids += ids[at : at + len(group)]
                held += flags[at : at + len(group)]
                at += len(group)
                tokens += len(keys[-1])
                if tokens >= PAGE_TOKENS:
                    yield flush()
                    number, tokens = number + 1, 0
                    doc_ids, held, keys, lengths = [], [], [], []
        if doc_ids:
            yield flush()

    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held")
    ).mapInArrow(code, PAGES)


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words' keys in ascending order, their symbols, and the weight of rare endings."""

    keys: np.ndarray
    symbols: np.ndarray
    ending_weights: np.ndarray
    log_frequency: np.ndarray
    tokens: int
    distinct: int

    def of(self, words: np.ndarray) -> np.ndarray:
        """The symbol of each word key."""
        endings = 1 + (words & 63) % ENDINGS
        place = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        return np.where(self.keys[place] == words, self.symbols[place], endings)


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """From ``word`` and ``n``, its count in training text: as many rows as there are symbols come back."""
    seen = counts.where("n > 0")
    totals = seen.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    top = seen.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    ends = seen.where(F.col("word") == END).agg(F.sum("n")).first()[0] or 0
    ending = (F.col("word").bitwiseAND(63) % ENDINGS).cast("int").alias("ending")
    weights, mass = np.ones(ENDINGS), np.ones(ENDINGS)  # one more for words that training text lacks
    for row in seen.where(F.col("word") != END).groupBy(ending).agg(F.sum("n").alias("n"), F.count("*").alias("k")).collect():
        weights[row["ending"]] += row["n"] + row["k"]
        mass[row["ending"]] += row["n"]
    frequency = np.ones(network.SYMBOLS)
    for i, row in enumerate(top):
        weights[(row["word"] & 63) % ENDINGS] -= row["n"] + 1
        mass[(row["word"] & 63) % ENDINGS] -= row["n"]
        frequency[1 + ENDINGS + i] = row["n"]
    frequency[0], frequency[1 : 1 + ENDINGS] = ends + 1, mass
    keys = np.array([END, *(row["word"] for row in top)], dtype=np.int64)
    symbols = np.array([0, *range(1 + ENDINGS, 1 + ENDINGS + len(top))])
    order = np.argsort(keys)
    return Vocabulary(
        keys[order],
        symbols[order],
        weights,
        np.log(frequency / frequency.sum()),
        int(totals["tokens"] or 0),
        int(totals["distinct"]),
    )


def _codes(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(raw, dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def train_network(pages: DataFrame, vocabulary: Vocabulary) -> network.Parameters:
    """Learn from the training documents of all pages, each page in one of ``ROUNDS`` rounds."""
    parameters = network.initial(vocabulary.log_frequency)
    names = list(parameters)
    shared = pages.sparkSession.sparkContext.broadcast(vocabulary)
    for number in range(ROUNDS):
        start = pages.sparkSession.sparkContext.broadcast(parameters)

        def learn(batches: Iterator[pa.RecordBatch], start=start, number=number) -> Iterator[pa.RecordBatch]:
            trainer = network.Trainer(start.value, rate=0.01 / (1 + number))
            weight = 0
            for batch in batches:
                for row in range(batch.num_rows):
                    one = batch.slice(row, 1)
                    lengths = one.column("lengths")[0].values.to_numpy()
                    learned = ~one.column("held")[0].values.to_numpy(zero_copy_only=False)
                    # Documents are dealt to the rounds in turn, so each page serves all of them.
                    learned &= np.arange(len(lengths)) % ROUNDS == number
                    symbols = shared.value.of(one.column("words")[0].values.to_numpy())[_codes(one.column("codes")[0].as_py())]
                    if learned.any():
                        trainer.learn(symbols[np.repeat(learned, lengths)], lengths[learned])
                        weight += int(lengths[learned].sum())
            if weight:
                flat = np.concatenate([trainer.p[name].ravel() for name in names]).astype("<f8") * weight
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(weight)]), pa.array([flat.tobytes()], pa.binary())], names=["weight", "weighted"]
                )

        learned = pages.select("lengths", "held", "words", "codes").mapInArrow(learn, "weight double, weighted binary")
        # One row per task, summed on the executors in a tree: the driver gets a few rows.
        sums = learned.rdd.map(lambda row: (row["weight"], np.frombuffer(row["weighted"], dtype="<f8")))
        weight, flat = sums.treeAggregate(
            (0.0, 0.0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1])
        )
        if weight:
            ends = np.cumsum([parameters[name].size for name in names])[:-1]
            parameters = {
                name: part.reshape(parameters[name].shape).astype(np.float32)
                for name, part in zip(names, np.split(flat / weight, ends), strict=True)
            }
    return parameters


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole document with a model learned from those that are not ``held_out``.

    A to Z count as lower case; a document's tokens are its words and one end. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that training text has), ``train_tokens`` (all
    tokens of training text), ``base_score`` (log10 probability by word counts, each raised by one)
    and ``score`` (log10 probability by the model). A null or empty text has only its end. Repeated
    rows count and are scored each; columns other than ``doc_id``, ``text`` and those of
    ``held_out`` are not read. An empty table gives an empty result.
    """
    pages = written(code_documents(documents, held_out), "coded-pages")
    listed = pages.select("page", F.posexplode(F.arrays_zip("words", "train")).alias("place", "entry")).select(
        "page", "place", "entry.words", "entry.train"
    )
    counts = written(listed.groupBy(F.col("words").alias("word")).agg(F.sum("train").alias("n")), "word-counts")
    vocabulary = build_vocabulary(counts)
    parameters = train_network(pages, vocabulary)
    model = documents.sparkSession.sparkContext.broadcast((vocabulary, parameters))

    # Words that training text lacks need no row: their count is 0.
    counted = (
        listed.select("page", "place", F.col("words").alias("word"))
        .join(counts.where("n > 0"), "word")
        .groupBy("page")
        .agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("counts"))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, p = model.value
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                words = one.column("words")[0].values.to_numpy()
                n = np.zeros(len(words), dtype=np.int64)
                if one.column("places")[0].is_valid:
                    n[one.column("places")[0].values.to_numpy()] = one.column("counts")[0].values.to_numpy()
                symbols = known.of(words)
                rare = (symbols > 0) & (symbols <= ENDINGS)
                share = np.where(rare, np.log10((n + 1) / known.ending_weights[np.maximum(symbols, 1).clip(max=ENDINGS) - 1]), 0)
                base = np.log10((n + 1) / (known.tokens + known.distinct + 1))
                codes, lengths = _codes(one.column("codes")[0].as_py()), one.column("lengths")[0].values.to_numpy()
                begins = np.cumsum(lengths) - lengths

                def total(values: np.ndarray, codes=codes, begins=begins) -> np.ndarray:
                    return np.add.reduceat(values[codes], begins)

                columns = {
                    "doc_id": one.column("doc_ids")[0].values,
                    "held_out": one.column("held")[0].values,
                    "n_tokens": pa.array(lengths),
                    "n_known": pa.array(total((n > 0).astype(np.int64))),
                    "train_tokens": pa.array(np.full(len(lengths), known.tokens)),
                    "base_score": pa.array(total(base)),
                    "score": pa.array(network.log10_likelihood(p, symbols[codes], lengths) + total(share)),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return pages.join(counted, "page", "left").select(
        "doc_ids", "held", "lengths", "codes", "words", "places", "counts"
    ).mapInArrow(
        score,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
