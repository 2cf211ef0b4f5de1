"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are the most similar vectors of its label. Its hard
negatives for a positive are the most similar vectors of other labels among
those that are clearly less similar than the positive: their score lies in a
window below the positive's.

Vectors are rounded to integers and compared by inner product, so scores are
exact. All vectors are dealt into blocks, and anchors visit every block. In a
block each component has a list of the vectors in its order, read from the end
that the sign of the anchor's component favours. The components at the depth
reached bound the score of everything unread, so an anchor stops once that bound
is below the last score that still counts in each of its windows. With many
independent components the bound falls slowly and most of a block is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from carelake.llm.common import checkpointed

POSITIVES = 5
NEGATIVES = 10
# Bounds of a negative's score in percent of the positive's.
WINDOW_PERCENT = (30, 90)
SCALE = 256
# Larger components could give scores over the range of a long.
MAX_COMPONENT = 1 << 25

BLOCK_VECTORS = 4096
BLOCK_ANCHORS = 8192
FIRST_DEPTH = 32

CELL = ["dims", "block", "anchor_block"]
FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"
NO_SCORE = np.iinfo(np.int64).min


def integer_vectors(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """(id, label, v) of the rows that can be compared: floor(scale * x) for each component x.

    Left out are rows without an id, a label or a vector, with a null or
    non-finite component, or with one of ``MAX_COMPONENT`` or more. Of rows that
    share an id the one with the smallest label and vector stays.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False)))
    return (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & fits)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).alias("label"), scaled.alias("v"))).alias("row")).select("id", "row.*"))


class _Block:
    """Vectors of one block with a sorted list per component."""

    def __init__(self, table: pa.Table, dims: int):
        self.ids, self.labels = (table[c].to_numpy() for c in ("id", "label"))
        self.vectors = _matrix(table["v"], dims)
        self.order = np.argsort(self.vectors, axis=0)
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)
        size = len(self.ids)
        # at the last depth everything has been read
        self.depths = [d for d in (FIRST_DEPTH << i for i in range(size.bit_length())) if d < size] + [size]

    def bounds(self, anchors: np.ndarray) -> np.ndarray:
        """Highest score that each anchor can get from a vector unread at each depth but the last."""
        at = np.array(self.depths[:-1], dtype=int)
        return np.maximum(anchors, 0) @ self.sorted[len(self.ids) - 1 - at].T + np.minimum(anchors, 0) @ self.sorted[at].T

    def read(self, anchor: np.ndarray, depth: int) -> np.ndarray:
        """Positions of all vectors that stand above ``depth`` in one of the anchor's lists."""
        if depth == len(self.ids):
            return np.arange(depth)
        seen = np.zeros(len(self.ids), dtype=bool)
        seen[self.order[-depth:, anchor > 0]] = True
        seen[self.order[:depth, anchor < 0]] = True
        return np.flatnonzero(seen)

    def best(self, anchor: np.ndarray, bounds: np.ndarray, allowed: np.ndarray,
             windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` allowed vectors of each window (lowest, highest score)."""
        at = 0
        while True:
            rows = self.read(anchor, self.depths[at])
            rows = rows[allowed[rows]]
            scores = self.vectors[rows] @ anchor
            rows, scores = (x[scores >= min(low for low, _ in windows)] for x in (rows, scores))
            by_rank = np.lexsort((self.ids[rows], -scores))
            ids, scores = self.ids[rows[by_rank]], scores[by_rank]
            starts = [int(np.searchsorted(-scores, -high)) for _, high in windows]
            ends = [min(s + k, int(np.searchsorted(-scores, -low, side="right"))) for s, (low, _) in zip(starts, windows)]
            # what an unread vector must reach to change a window
            needed = min(int(scores[e - 1]) if e - s == k else low for s, e, (low, _) in zip(starts, ends, windows))
            enough = np.flatnonzero(bounds < needed)
            last = int(enough[0]) if enough.size else len(self.depths) - 1
            if last <= at:
                return [(ids[s:e], scores[s:e]) for s, e in zip(starts, ends)]
            at = last


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Vectors as rows: in floating point where every score is exact in it, which is faster."""
    values = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy().reshape(len(column), dims)
    return values.astype(np.float64) if np.abs(values).max(initial=0) < 1 << 20 and dims < 1 << 12 else values


def _emit(found: list[tuple]) -> pa.Table:
    names = [x.split()[0] for x in FOUND.split(", ")]
    if not found:
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    sizes = [len(f[3]) for f in found]
    return pa.table({n: np.repeat(np.array([f[i] for f in found], dtype=np.int64), sizes) if i < 3
                     else np.concatenate([f[i] for f in found]).astype(np.int64) for i, n in enumerate(names)})


def _anchors(table: pa.Table, block: _Block, dims: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    vectors = _matrix(table["v"], dims)
    if vectors.dtype != block.vectors.dtype:
        vectors, block.vectors, block.sorted = (x.astype(np.int64) for x in (vectors, block.vectors, block.sorted))
    return zip(table.drop_columns("v").to_pylist(), vectors, block.bounds(vectors))


def _find_positives(k: int):
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _emit([])
        dims = key[0].as_py()
        block = _Block(rows, dims)
        found = []
        for anchor, vector, bounds in _anchors(anchors, block, dims):
            allowed = (block.labels == anchor["label"]) & (block.ids != anchor["id"])
            [(ids, scores)] = block.best(vector, bounds, allowed, [(NO_SCORE + 1, -NO_SCORE - 1)], k)
            found.append((anchor["id"], 0, 0, ids, scores))
        return _emit(found)

    return run


def _find_negatives(k: int, percent: tuple[int, int]):
    def run(key: tuple, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _emit([])
        dims = key[0].as_py()
        block = _Block(rows, dims)
        found = []
        for anchor, vector, bounds in _anchors(anchors, block, dims):
            # whole scores inside the bounds; a negative score leaves no room between them
            windows = {(p["id"], p["score"]): (-(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100)
                       for p in anchor["positives"]}
            windows = {p: w for p, w in windows.items() if w[0] <= w[1]}
            if windows:
                best = block.best(vector, bounds, block.labels != anchor["label"], list(windows.values()), k)
                found += [(anchor["id"], *p, ids, scores) for p, (ids, scores) in zip(windows, best)]
        return _emit(found)

    return run


def _searched(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, search) -> DataFrame:
    """Every block of anchors meets every block of vectors."""
    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        # both sides come from the same table, and Spark tells their columns apart by the aliases
        return df.select(*(F.col(c).alias(c) for c in df.columns), F.size("v").alias("dims"),
                         F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    return (dealt(vectors, "block", blocks, "anchor_block", anchor_blocks).groupBy(*CELL)
            .cogroup(dealt(anchors, "anchor_block", anchor_blocks, "block", blocks).groupBy(*CELL)).applyInArrow(search, FOUND))


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window_percent: tuple[int, int] = WINDOW_PERCENT, scale: int = SCALE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is the condition for rows to be anchors. Each has up to
    ``positives`` positives, and each of these up to ``negatives`` negatives,
    higher scores first and ties by smaller id. A positive without a vector in
    its window has no row. :func:`integer_vectors` tells which rows take part;
    vectors are only compared with those of equal length.
    """
    vectors = checkpointed(integer_vectors(rows, id_col, label_col, vector_col, scale))
    chosen = vectors.join(rows.filter(anchors).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    blocks, anchor_blocks = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK_VECTORS), (chosen, BLOCK_ANCHORS)))

    def ranked(found: DataFrame, *group: str) -> DataFrame:
        order = W.partitionBy(*group).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order))

    close = (ranked(_searched(vectors, chosen, blocks, anchor_blocks, _find_positives(positives)), "anchor_id")
             .filter(F.col("rank") <= positives).groupBy(F.col("anchor_id").alias("id"))
             .agg(F.collect_list(F.struct(F.col("other_id").alias("id"), "score")).alias("positives")))
    wanted = checkpointed(chosen.join(close, "id"))
    far = _searched(vectors, wanted, blocks, anchor_blocks, _find_negatives(negatives, window_percent))
    return (ranked(far, "anchor_id", "positive_id").filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
