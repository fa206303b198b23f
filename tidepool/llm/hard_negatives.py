"""Hard negatives for contrastive training, mined from labelled embeddings.

An anchor's positives are the nearest rows of its label. Its hard negatives are rows of
other labels that come close to a positive without reaching it. Rows are dealt into
groups at random, so that neither a label nor a cluster of equal vectors makes a large
task. Each task streams its group past a set of anchors in tiles, multiplies tile by tile
after Strassen and keeps the best rows of every anchor; the best of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import stored

# A matrix with a side up to this long is multiplied directly.
DIRECT = 32
ANCHOR_TILE = 512
ROW_TILE = 2048
# Anchors that a task holds at once; more are dealt over further tasks.
ANCHORS_HELD = 8192

# Stands for "no row". A hundredfold score stays above it, as components are below MOST in
# size and vectors have fewer than 2^16 components.
NONE = -(1 << 62)
MOST = 1 << 19

# Bounds of a negative's score, in hundredths of the positive's.
LOW, HIGH = 50, 95


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by seven products of half the size each time.

    Odd sides get a row or column of zeros.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return np.einsum("ik,jk->ij", a, np.ascontiguousarray(b.T))
    if m % 2 or k % 2:
        a = np.pad(a, ((0, m % 2), (0, k % 2)))
    if k % 2 or n % 2:
        b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, h = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :h], b[:j, h:], b[j:, :h], b[j:, h:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * h), np.int64)
    out[:i, :h] = p1 + p4 - p5 + p7
    out[:i, h:] = p3 + p5
    out[i:, :h] = p2 + p4
    out[i:, h:] = p1 - p2 + p3 + p6
    return out[:m, :n]


class BestRows:
    """The ``k`` best rows found so far for each of ``n`` searches: highest score, then least id."""

    def __init__(self, n: int, k: int):
        self.scores = np.full((n, k), NONE)
        self.ids = np.full((n, k), np.iinfo(np.int64).max)

    def offer(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of the rows ``ids`` (ascending) for the searches from ``first`` on; NONE where barred."""
        top = scores.max(axis=1, initial=NONE)
        at = np.flatnonzero((top > NONE) & (top >= self.scores[first : first + len(scores), -1]))
        if not len(at):
            return
        left, row, k = scores[at], np.arange(len(at)), self.scores.shape[1]
        found_scores, found_ids = [self.scores[first + at]], [self.ids[first + at]]
        for _ in range(min(k, len(ids))):
            best = left.argmax(axis=1)  # the first of equals, which has the least id
            found_scores.append(left[row, best][:, None])
            found_ids.append(ids[best][:, None])
            left[row, best] = NONE
        all_scores, all_ids = np.hstack(found_scores), np.hstack(found_ids)
        order = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        self.scores[first + at] = np.take_along_axis(all_scores, order, 1)
        self.ids[first + at] = np.take_along_axis(all_ids, order, 1)


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Integer lists as the rows of a matrix at least ``width`` wide, short ones filled with zeros."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(column), max(width, int(sizes.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def integer_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label`` and ``vector``, each component x as floor(256 * x).

    Rows with a null id, label, vector or component, or a component that isn't finite, are
    left out. Of rows that share an id the one with the least label, then vector, stays.
    """
    exact = F.transform(vector_col, lambda x: x.cast("double") * 256)
    clean = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), exact.alias("v"))
    # A comparison with NaN or infinity is false here, as NaN counts as the largest number.
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    small = F.forall("v", lambda x: F.abs(x) < MOST)
    too_large = F.raise_error(F.lit(f"a component is not below {MOST // 256} in size")).cast("array<bigint>")
    whole = F.when(small, F.transform("v", lambda x: F.floor(x))).otherwise(too_large)
    kept = clean.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    first = kept.select("id", F.struct("label", whole.alias("vector")).alias("r")).groupBy("id").agg(F.min("r").alias("r"))
    return first.select("id", "r.label", "r.vector")


def _searched(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows for each search of each anchor, in every group of rows.

    ``anchors`` have ``id``, ``label``, ``vector`` and ``bounds``. With ``same_label`` an
    anchor has one search, over the other rows of its label. Otherwise it has a search over
    the rows of other labels for every entry of ``bounds``, a positive's score.
    Returns ``anchor_id``, ``search``, ``id`` and ``score``.
    """
    groups = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = max(1, math.ceil(anchors.count() / ANCHORS_HELD))

    def cells(df: DataFrame, own: Column, others: Column, kind: int, bounds: Column) -> DataFrame:
        return df.select(
            F.explode(F.transform(others, lambda other: (own + other).cast("int"))).alias("cell"),
            F.lit(kind).alias("kind"),
            "id",
            "label",
            "vector",
            bounds.alias("bounds"),
        )

    every_set = F.sequence(F.lit(0), F.lit(sets - 1))
    every_group = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: g * sets)
    dealt = cells(anchors, F.pmod(F.xxhash64("id"), F.lit(sets)), every_group, 0, F.col("bounds")).union(
        cells(rows, F.pmod(F.hash("id"), F.lit(groups)) * sets, every_set, 1, F.array().cast("array<bigint>"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        found = None
        for batch in batches:
            n_anchors = batch.num_rows - int(np.count_nonzero(batch.column("kind").to_numpy()))
            if n_anchors:  # anchors come first
                held.append(batch.slice(0, n_anchors))
            if found is None and n_anchors < batch.num_rows and held:
                found = Searches(pa.Table.from_batches(held).combine_chunks().to_batches()[0], k, same_label)
            if found is not None:
                for at in range(n_anchors, batch.num_rows, ROW_TILE):
                    found.meet(batch.slice(at, ROW_TILE))
        if found is not None:
            yield found.result()

    placed = dealt.repartitionById(groups * sets, F.col("cell")).sortWithinPartitions("kind", "label", "id")
    return placed.mapInArrow(search, "anchor_id long, search int, id long, score long")


class Searches:
    """The anchors of one task and the best rows they have met."""

    def __init__(self, anchors: pa.RecordBatch, k: int, same_label: bool):
        self.same_label = same_label
        self.ids = anchors.column("id").to_numpy()
        self.labels = anchors.column("label").to_numpy()  # ascending
        self.vectors = _matrix(anchors.column("vector"))
        bounds = anchors.column("bounds")
        self.n_bounds = bounds.value_lengths().to_numpy()
        self.bounds = _matrix(bounds)
        self.best = [BestRows(len(self.ids), k) for _ in range(1 if same_label else self.bounds.shape[1])]

    def meet(self, rows: pa.RecordBatch) -> None:
        """Score a tile of rows, which are in order of label, for all anchors it concerns."""
        labels, ids = rows.column("label").to_numpy(), rows.column("id").to_numpy()
        order = np.argsort(ids)
        vectors = _matrix(rows.column("vector"), self.vectors.shape[1])[order]
        low, high, labels, ids = labels[0], labels[-1], labels[order], ids[order]
        width = vectors.shape[1]
        for first in range(0, len(self.ids), ANCHOR_TILE):
            upto = min(first + ANCHOR_TILE, len(self.ids))
            own = self.labels[first:upto]
            apart = own[-1] < low or own[0] > high
            if apart if self.same_label else own[0] == own[-1] == low == high:
                continue
            tile = self.vectors[first:upto]
            scores = strassen(np.pad(tile, ((0, 0), (0, width - tile.shape[1]))), vectors.T)
            equal = own[:, None] == labels
            if self.same_label:
                allowed = equal & (self.ids[first:upto, None] != ids)
                self.best[0].offer(first, np.where(allowed, scores, NONE), ids)
                continue
            for search, best in enumerate(self.best):
                bound = self.bounds[first:upto, search, None]
                inside = (LOW * bound <= 100 * scores) & (100 * scores <= HIGH * bound)
                inside &= self.n_bounds[first:upto, None] > search
                best.offer(first, np.where(inside & ~equal, scores, NONE), ids)

    def result(self) -> pa.RecordBatch:
        columns = []
        for search, best in enumerate(self.best):
            anchor, place = np.nonzero(best.scores > NONE)
            found = self.ids[anchor], np.full(len(anchor), search, np.int32), best.ids[anchor, place], best.scores[anchor, place]
            columns.append(found)
        names = ["anchor_id", "search", "id", "score"]
        merged = [np.concatenate(parts) for parts in zip(*columns, strict=True)] or [np.empty(0, t) for t in ("i8", "i4", "i8", "i8")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in merged], names)


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each search over all tasks, with their ``rank`` from 1."""
    order = Window.partitionBy("anchor_id", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """Hard negatives of each anchor and positive.

    ``is_anchor`` is a condition on the column ``id``. Vectors become integers as in
    :func:`integer_rows`, which says what happens to nulls, odd numbers and repeated ids;
    a shorter vector counts as filled up with zeros. A row's score is its inner product with
    the anchor. The positives are the best ``positives`` other rows of the anchor's label, the
    negatives the best ``negatives`` rows of other labels whose score lies between LOW and HIGH
    hundredths of the positive's. Equal scores are ordered by id. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``. Anchors without any such row are absent; no rows give no rows. Other
    columns are ignored.
    """
    prepared = stored(integer_rows(rows, id_col, label_col, vector_col), "vectors")
    anchors = prepared.where(is_anchor)
    first = anchors.withColumn("bounds", F.array().cast("array<bigint>"))
    near = stored(_merged(_searched(prepared, first, positives, True), positives), "positives")
    # At most ``positives`` entries for each anchor, in order of rank.
    own = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("p"))
    bounded = anchors.join(own, "id").select("id", "label", "vector", F.col("p.score").alias("bounds"))
    far = _merged(_searched(prepared, bounded, negatives, False), negatives)
    negative = far.select(
        "anchor_id",
        (F.col("search") + 1).alias("place"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"),
    )
    positive = near.select(
        "anchor_id",
        F.col("rank").alias("place"),
        F.col("id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    return negative.join(positive, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
