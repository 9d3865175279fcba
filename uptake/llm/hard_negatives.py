"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Anchors are held against all rows. Scores of one anchor tell much about those of a similar one: for
anchors p and c and a row x, the inner products differ by at most |c - p| |x|. The anchors of a batch
are joined by a minimum spanning tree, and each row is scored exactly at its root only. Going down the
tree, a child's scores are bounded by its parent's, plus or minus the length of the edge times the
row's norm, and only rows whose bounds reach into a wanted window are scored again. Bounds never
exclude a row wrongly, so results are exact.

Anchors go in batches of ``ANCHORS``; a batch and its tree are broadcast, which bounds what the driver
and each task hold. Every task keeps the best few rows for each window, and Spark merges them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from uptake.llm.tables import kept, written

#: Anchors that are broadcast and searched for at a time.
ANCHORS = 4096
#: Rows that are held against the anchors at a time.
ROWS = 8192
#: Components are scored in steps of 1 / SCALE.
SCALE = 256

FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector whose components are all there and finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    )


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers, held as doubles; missing components at the end are zero."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    width = max(int(lengths.max(initial=0)), width or 0)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (child, parent, distance), parents first; the root has parent -1."""
    if not len(points):
        return []
    nearest, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    todo = np.ones(len(points), dtype=bool)
    edges, at = [(0, -1, 0.0)], 0
    while True:
        todo[at] = False
        if not todo.any():
            return edges
        distance = np.sqrt(((points - points[at]) ** 2).sum(axis=1))
        closer = todo & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], at
        at = int(np.where(todo, nearest, np.inf).argmin()) if np.isfinite(nearest[todo]).any() else int(todo.argmax())
        edges.append((at, int(parent[at]), float(nearest[at])))


def exact_scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: exact while they fit into 64 bits, else rounded."""
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(anchor).max(initial=0)) * max(len(anchor), 1)
    if (1 << 53) <= most < (1 << 62):
        return rows.astype(np.int64) @ anchor.astype(np.int64)
    return np.clip(rows @ anchor, -(2.0**63), 2.0**63 - 1024).astype(np.int64)


class Best:
    """The ``n`` highest scores up to ``high`` and from ``low`` on, with their rows; ties go to smaller ids."""

    def __init__(self, n: int, low: float = -np.inf, high: float = np.inf):
        self.n, self.low, self.high = n, low, high
        self.scores = self.ids = np.zeros(0, dtype=np.int64)

    def least(self) -> float:
        """No lower score can still enter."""
        return max(self.low, float(self.scores[-1])) if len(self.scores) == self.n else self.low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.least()) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[: self.n]
            self.scores, self.ids = scores[order], ids[order]


def lowest(window: Best, below: np.ndarray, above: np.ndarray) -> float:
    """No row that scores lower can enter the window, given the bounds of all scores."""
    inside = below[above <= window.high]
    if len(inside) < window.n:
        return window.least()
    return max(window.least(), float(np.partition(inside, -window.n)[-window.n]))


def search(rows: np.ndarray, ids: np.ndarray, allowed, anchors: np.ndarray, tree: list, windows: list[list[Best]]) -> None:
    """Add ``rows`` to the ``windows`` of each anchor, scoring only those whose bounds reach one.

    ``allowed(anchor)`` marks the rows that may be added for an anchor.
    """
    norms = np.sqrt((rows**2).sum(axis=1)) * (1 + 1e-9)
    children: dict[int, int] = {}
    for _, parent, _ in tree:
        children[parent] = children.get(parent, 0) + 1
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for child, parent, distance in tree:
        if parent < 0 or not np.isfinite(distance):
            fits = allowed(child)
            score, error = exact_scores(rows, anchors[child]), np.zeros(len(rows))
        else:
            score, error = known[parent]
            error = error + distance * norms + 1
            fits = allowed(child)
            below, above = score - error, score + error
            low = min((lowest(w, below[fits], above[fits]) for w in windows[child]), default=np.inf)
            high = max((w.high for w in windows[child]), default=-np.inf)
            again = np.flatnonzero((above >= low) & (below <= high) & fits)
            score = score.copy()
            score[again] = exact_scores(rows[again], anchors[child])
            error[again] = 0
        if parent >= 0:
            children[parent] -= 1
            if not children[parent]:
                known.pop(parent, None)
        if child in children:
            known[child] = score, error
        exact = np.flatnonzero((error == 0) & fits)
        for window in windows[child]:
            window.add(score[exact], ids[exact])


def _ranked(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _found(rows: DataFrame, batch: dict, same_label: bool, n: int, windows: dict[int, list] | None) -> DataFrame:
    """The best rows of each task for every window of the anchors in ``batch``.

    ``windows`` has (positive id, its score, lowest, highest) by anchor id; without it, there is one
    window over all scores.
    """
    held = rows.sparkSession.sparkContext.broadcast((batch, windows))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, windows = held.value
        anchor_ids, anchor_labels, anchors = batch["ids"], batch["labels"], batch["points"]
        ends = [windows.get(int(i), []) if windows is not None else [(None, None, -np.inf, np.inf)] for i in anchor_ids]
        best = [[Best(n, low, high) for _, _, low, high in own] for own in ends]
        for arrived in batches:
            for begin in range(0, arrived.num_rows, ROWS):
                part = arrived.slice(begin, ROWS)
                ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                points = matrix(part.column("embedding"), anchors.shape[1])
                # Components that no anchor has are multiplied by zero.
                points = points[:, : anchors.shape[1]]

                def allowed(a: int) -> np.ndarray:
                    same = labels == anchor_labels[a]
                    return same & (ids != anchor_ids[a]) if same_label else ~same

                search(points, ids, allowed, anchors, batch["tree"], best)
        rows = [
            (int(anchor), positive, score, int(i), int(s))
            for anchor, own, windows_of in zip(anchor_ids, ends, best, strict=True)
            for (positive, score, _, _), window in zip(own, windows_of, strict=True)
            for i, s in zip(window.ids, window.scores, strict=True)
        ]
        names = [column.split()[0] for column in FOUND.split(", ")]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return rows.mapInArrow(look, FOUND)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels in a window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are not read. A score is the
    inner product of the vectors in whole steps of 1 / ``SCALE``. Rows go by falling score, ties by
    ``vec_id``. The ``positives`` are the first other rows of the anchor's label; the ``negatives`` of
    each are the first rows of other labels that score from ``low`` to ``high`` percent of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null id, label, vector or component, or one that isn't finite, take
    no part. Shorter vectors count as ending in zeros. Repeated rows are candidates each; of anchors
    that repeat a ``vec_id``, the one of smallest label and vector counts. An empty table, or one
    without anchors, gives an empty result.
    """
    rows = kept(usable(vectors))
    anchors = kept(
        rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("own")).select("vec_id", "own.*")
    )
    batches = -(-anchors.count() // ANCHORS)
    anchors = anchors.withColumn("batch", F.pmod(F.xxhash64("vec_id"), F.lit(max(batches, 1))))
    results = []
    for number in range(batches):
        table = anchors.where(F.col("batch") == number).orderBy("vec_id").toArrow()
        points = matrix(table.column("embedding"))
        batch = {
            "ids": table.column("vec_id").to_numpy(),
            "labels": table.column("label").to_numpy(),
            "points": points,
            "tree": spanning_tree(points),
        }
        best = _ranked(_found(rows, batch, True, positives, None), ["anchor_id"], positives)
        windows: dict[int, list] = {}
        for row in best.collect():  # ``positives`` rows an anchor of this batch
            if row["score"] >= 0:  # below zero, no score lies between the two ends
                least = -(-low * row["score"] // 100)
                windows.setdefault(row["anchor_id"], []).append((row["vec_id"], row["score"], least, high * row["score"] // 100))
        found = _ranked(_found(rows, batch, False, negatives, windows), ["anchor_id", "positive_id"], negatives)
        results.append(
            written(
                found.select(
                    "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
                ),
                "hard-negatives",
            )
        )
    if not results:
        empty = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], empty)
    return reduce(DataFrame.unionByName, results)
