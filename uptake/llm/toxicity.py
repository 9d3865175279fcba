"""Toxicity scores from a linear classifier on character n-grams, scaled by naive Bayes.

A text's features are the n-grams it holds, each counted once. Each is scaled by its naive Bayes
log-count ratio, the logarithm of how much more often it occurs in toxic texts than in others, and
a logistic regression is fitted on the scaled features. N-grams that tell the classes apart thus
start with large values, and those that don't hardly count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptake.llm.tables import kept

#: N-gram lengths in characters, and the number of hash values for them.
LENGTHS = (3, 4, 5)
HASH_BITS = 22
#: Bounds of the fit: labelled rows used, and n-grams with the clearest log-count ratios.
MAX_LABELLED = 20_000
MAX_FEATURES = 2048
#: Texts an n-gram must occur in to be a feature.
MIN_TEXTS = 5

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """Hash values of the n-grams that count, their weights (ratio times coefficient) and the bias."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def ngrams(text: str, at_a_time: int = 1 << 20) -> Iterator[np.ndarray]:
    """Hash values of all n-grams of a whole text, repeats included, in bounded parts."""
    text = text.lower()
    for begin in range(0, max(1, len(text)), at_a_time):
        part = text[begin : begin + at_a_time + max(LENGTHS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        hashed = np.full(len(codes), 7, dtype=np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            hashed = hashed[: max(0, len(codes) - n + 1)]
            hashed = (hashed ^ codes[n - 1 :][: len(hashed)]) * _FACTOR
            hashed ^= hashed >> np.uint64(32)
            if n in LENGTHS:
                yield (hashed * _FACTOR >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _found(texts: Iterable[str | None], place: np.ndarray) -> Iterator[np.ndarray]:
    """For each text the distinct places, in the list of features, of the n-grams it holds."""
    for text in texts:
        places = [found[found >= 0] for found in (place[part] for part in ngrams(text or ""))]
        yield np.unique(np.concatenate(places))


def _places(chosen: np.ndarray) -> np.ndarray:
    place = np.full(1 << HASH_BITS, -1, dtype=np.int16)
    place[chosen] = np.arange(len(chosen))
    return place


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``ngram``, and in how many toxic and other texts it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), dtype=np.int32)
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                counts[toxic, np.unique(np.concatenate(list(ngrams(text.as_py() or ""))))] += 1
        found = np.flatnonzero(counts.any(axis=0))
        columns = [pa.array(found), pa.array(counts[1, found].astype(np.int64)), pa.array(counts[0, found].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, names=["ngram", "toxic", "other"])

    parts = labelled.mapInArrow(count, "ngram long, toxic long, other long")
    return parts.groupBy("ngram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _fit(held: np.ndarray, ratios: np.ndarray, toxic: np.ndarray, penalty: float = 1e-3, steps: int = 300):
    """Logistic regression by accelerated gradient steps; ``held`` has a row of 0 and 1 per text."""
    x = held.astype(np.float32) * ratios.astype(np.float32)
    n = len(x)
    weights, bias = np.zeros(x.shape[1], np.float32), float(np.log((toxic.sum() + 1) / (n - toxic.sum() + 1)))
    # The largest eigenvalue bounds the curvature, and so the step.
    direction = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        direction = x.T @ (x @ direction)
        direction /= max(float(np.linalg.norm(direction)), 1e-12)
    step = 1 / (0.25 * (float(np.linalg.norm(x @ direction)) ** 2 / n + 1) + penalty)
    ahead, ahead_bias = weights, bias
    for k in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_bias))) - toxic
        new = ahead - step * (x.T @ error / n + penalty * ahead)
        new_bias = ahead_bias - step * float(error.mean())
        ahead = new + k / (k + 3) * (new - weights)
        ahead_bias = new_bias + k / (k + 3) * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, bias


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The distinct pairs of ``text`` and ``toxic`` that a fit uses, joined by ``doc_id``.

    They are picked by their hashes, so that only these few texts are shuffled.
    """
    hashed = documents.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    pairs = hashed.select("doc_id", "hash").join(known, "doc_id").select("hash", "toxic").distinct()
    picked = pairs.orderBy("hash", "toxic").limit(MAX_LABELLED)
    return hashed.join(F.broadcast(picked), "hash").select("text", "toxic").distinct()


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` rows of ``text`` and ``toxic`` (0 or 1; rows without a label are left out).

    Copies of a text with the same label count once. At most ``MAX_LABELLED`` of the distinct rows are
    used, picked by a hash of the text. N-grams are counted over
    all of them on the cluster; the fit itself sees one bit per row and feature. Without any toxic
    or any other text, every text gets the share of toxic ones as its score.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)").distinct()
    sample = kept(rows.orderBy(F.xxhash64("text"), "toxic").limit(MAX_LABELLED).repartition(8))
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 20.0 if toxic else -20.0)
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("other") + 1) / F.lit(other + 2))
    # The ratio in standard errors says how sure it is that the n-gram tells the classes apart.
    sure = F.abs(F.col("ratio")) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    clearest = (
        count_ngrams(sample)
        .where(F.col("toxic") + F.col("other") >= MIN_TEXTS)
        .withColumn("ratio", ratio)
        .orderBy(sure.desc(), "ngram")
        .limit(MAX_FEATURES)
        .collect()
    )
    chosen = np.array([row["ngram"] for row in clearest], dtype=np.int64)
    ratios = np.array([row["ratio"] for row in clearest])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _places(chosen)
        for batch in batches:
            bits = []
            for found in _found((text.as_py() for text in batch.column("text")), place):
                row = np.zeros(len(chosen), dtype=np.uint8)
                row[found] = 1
                bits.append(np.packbits(row).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column("toxic")], names=["bits", "toxic"])

    marked = sample.mapInArrow(mark, "bits binary, toxic int").toArrow()
    packed = np.frombuffer(b"".join(marked["bits"].to_pylist()), dtype=np.uint8).reshape(marked.num_rows, -1)
    held = np.unpackbits(packed, axis=1)[:, : len(chosen)]
    weights, bias = _fit(held, ratios, marked["toxic"].to_numpy().astype(np.float32))
    return ToxicityModel(chosen, weights * ratios, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is toxic, for every document.

    The whole text counts; a null or empty one gets the score of a text without features. Repeated
    rows are scored each, other columns are not read, and an empty table gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _places(model.ngrams)
        for batch in batches:
            texts = (text.as_py() for text in batch.column("text"))
            logits = np.array([model.bias + model.weights[found].sum() for found in _found(texts, place)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-logits)), pa.float64())], names=["doc_id", "score"]
            )

    schema = documents.select("doc_id").schema.add("score", "double")
    return documents.select("doc_id", "text").mapInArrow(score, schema)
