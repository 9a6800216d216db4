"""Hard negatives: rows of another label that score nearly as high with an anchor as its positives do."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.state import checkpointed

POSITIVES = 5
NEGATIVES = 5
# Share of the positive's score that a negative has, in percent.
WINDOW = (80, 100)
# Vectors are compared in steps of one 256th, so scores are whole numbers.
STEPS = 256
# Components and scores beyond this count as this, so that scores fit into 64 bits.
LARGEST = 2**62
# Floating-point sums of whole numbers are exact below this.
EXACT = 2**53
# Anchors and rows that one task compares at a time.
ANCHOR_BLOCK = 512
ROW_BLOCK = 8192

SCORED = "anchor bigint, positive int, id bigint, score bigint"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """The shortest tree that connects all points: each point, the one before it in the tree (-1 for the first), their distance."""
    length = (points**2).sum(1)
    near, parent = np.full(len(points), np.inf), np.full(len(points), -1)
    left, tree, at = np.ones(len(points), bool), [], 0
    while True:
        tree.append((at, int(parent[at]), float(np.linalg.norm(points[at] - points[parent[at]])) if parent[at] >= 0 else 0.0))
        left[at] = False
        if not left.any():
            return tree
        away = length + length[at] - 2 * (points @ points[at])
        closer = left & (away < near)
        near[closer], parent[closer] = away[closer], at
        at = int(np.where(left, near, np.inf).argmin())


class Bounds:
    """Scores of rows with anchors, each exact or between two bounds that follow from the anchor before it in the tree."""

    def __init__(self, rows: np.ndarray, anchors: np.ndarray):
        self.rows, self.anchors = rows, anchors
        self.norm, self.length = np.sqrt((rows**2).sum(1)), np.sqrt((anchors**2).sum(1))
        self.small = rows.shape[1] * np.abs(rows).max() * np.abs(anchors).max() < EXACT
        self.low, self.high = np.zeros((2, len(anchors), len(rows)))

    def score(self, anchor: int, which: np.ndarray | slice) -> np.ndarray:
        """Exact scores of the rows ``which``, which then are their bounds too, but for rounding."""
        rows, point = self.rows[which], self.anchors[anchor]
        about = rows @ point
        if self.small:
            self.low[anchor, which] = self.high[anchor, which] = about
            return about.astype(np.int64)
        # Sums of 64-bit integers wrap around, so they are exact whenever the result fits.
        exact = rows.astype(np.int64) @ point.astype(np.int64)
        exact = np.where(np.abs(about) < LARGEST, exact, np.where(about > 0, LARGEST, -LARGEST))
        rounding = np.abs(exact) * 1e-15
        self.low[anchor, which], self.high[anchor, which] = exact - rounding, exact + rounding
        return exact

    def inherit(self, anchor: int, parent: int, distance: float) -> None:
        if parent < 0:
            self.score(anchor, slice(None))
            return
        slack = self.norm * (distance * (1 + 1e-9) + self.length[parent] * 1e-12) + 1e-3
        self.low[anchor], self.high[anchor] = self.low[parent] - slack, self.high[parent] + slack

    def scores(self, anchor: int, which: np.ndarray, least: float, most: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows among ``which`` with a score from ``least`` to ``most``; only those whose bounds reach there are scored."""
        near = np.flatnonzero(which & (self.high[anchor] >= least) & (self.low[anchor] <= most))
        exact = self.score(anchor, near)
        inside = (exact >= least) & (exact <= most)
        return near[inside], exact[inside]


def columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = table.select(["row"]).flatten()
    vectors = rows.column("row.vector").combine_chunks()
    whole = np.floor(vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1) * STEPS)
    return rows.column("row.id").to_numpy(), rows.column("row.label").to_numpy(), np.clip(whole, -LARGEST, LARGEST)


def first_rows(ids: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort((ids, -score))[:n]


def best_positives(anchors: pa.Table, rows: pa.Table, n: int) -> pa.Table:
    """The first ``n`` rows of this block that have an anchor's label, for each anchor of this block."""
    found = [(np.zeros(0, np.int64),) * 3]
    if anchors.num_rows and rows.num_rows:
        names, labels, points = columns(anchors)
        ids, label, vectors = columns(rows)
        bounds = Bounds(vectors, points)
        for anchor, parent, distance in spanning_tree(points):
            bounds.inherit(anchor, parent, distance)
            same = (label == labels[anchor]) & (ids != names[anchor])
            sure = bounds.low[anchor, same]
            least = np.partition(sure, -n)[-n] if len(sure) > n else -np.inf
            near, score = bounds.scores(anchor, same, least, np.inf)
            best = first_rows(ids[near], score, n)
            found.append((np.full(len(best), names[anchor]), ids[near][best], score[best].astype(np.int64)))
    anchor, id, score = (np.concatenate(c) for c in zip(*found))
    return pa.table({"anchor": anchor, "positive": np.zeros(len(id), np.int32), "id": id, "score": score})


def best_negatives(anchors: pa.Table, rows: pa.Table, n: int, window: tuple[int, int]) -> pa.Table:
    """The first ``n`` rows of another label in the score window of each positive, for each anchor of this block."""
    found = [(np.zeros(0, np.int64),) * 4]
    if anchors.num_rows and rows.num_rows:
        names, labels, points = columns(anchors)
        ids, label, vectors = columns(rows)
        bounds, positives = Bounds(vectors, points), anchors.flatten().column("row.scores").to_pylist()
        for anchor, parent, distance in spanning_tree(points):
            bounds.inherit(anchor, parent, distance)
            spans = [(-(-window[0] * s // 100), window[1] * s // 100) for s in positives[anchor]]
            spans = [(k, least, most) for k, (least, most) in enumerate(spans) if least <= most]
            if not spans:
                continue
            near, score = bounds.scores(anchor, label != labels[anchor], min(s[1] for s in spans), max(s[2] for s in spans))
            order = first_rows(ids[near], score, len(near))
            near, score = near[order], score[order]
            for k, least, most in spans:
                start, stop = np.searchsorted(-score, -most), np.searchsorted(-score, -least, side="right")
                best = slice(start, min(stop, start + n))
                found.append((np.full(len(near[best]), names[anchor]), np.full(len(near[best]), k), ids[near[best]], score[best].astype(np.int64)))
    anchor, positive, id, score = (np.concatenate(c) for c in zip(*found))
    return pa.table({"anchor": anchor, "positive": positive.astype(np.int32), "id": id, "score": score})


def in_blocks(rows: DataFrame, mine: str, blocks: int, other: str, others: int) -> DataFrame:
    """Each row in one of ``blocks`` blocks, once for each of the blocks that it meets."""
    # Both sides of a meeting number their blocks in one type, as equal numbers of two types are dealt to different tasks.
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(mine)
    return rows.select(F.struct(*rows.columns).alias("row"), F.size("vector").alias("length"), block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))


def first_of(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score a bit less.

    Scores are inner products of vectors rounded down to 256ths; higher ones come first, ties by smaller id. Rows and
    anchors (the rows for which ``is_anchor`` holds) meet in blocks. In a block, a shortest tree connects the anchors.
    What a row scores with one anchor bounds its score with the next one, by the distance of the two times the row's
    length, and only rows whose bounds reach the window in question are scored. Results are exact.

    Rows without id or label take no part, nor do vectors that are null or empty or hold null or non-finite values. Scores
    from 2**62 on count as 2**62. Of rows that repeat an id, the one with the smallest label and vector counts. Only vectors of
    one length are compared. An anchor without positives, and a positive without negatives, gives no rows, and so does an
    empty table; other columns are not read.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    kept = "array<float>" if dict(vectors.dtypes)[vector] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).cast(kept).alias("vector"), is_anchor.alias("anchor"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable)
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = checkpointed(rows)
    anchors = rows.where("anchor").drop("anchor")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_blocks, anchor_blocks = max(1, ceil(n_rows / ROW_BLOCK)), max(1, ceil(n_anchors / ANCHOR_BLOCK))
    keys = ["length", "anchor_block", "row_block"]
    dealt = in_blocks(rows.drop("anchor"), "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*keys)

    def meet(anchors: DataFrame, compare) -> DataFrame:
        return in_blocks(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*keys).cogroup(dealt).applyInArrow(compare, SCORED)

    near = first_of(meet(anchors, lambda a, b: best_positives(a, b, positives)), ["anchor"], positives)
    near = checkpointed(near.select("anchor", (F.col("rank") - 1).alias("positive"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.transform(F.sort_array(F.collect_list(F.struct("positive", "positive_score"))), lambda s: s["positive_score"]).alias("scores"))
    hard = first_of(meet(anchors.join(scores, "id"), lambda a, b: best_negatives(a, b, negatives, window)), ["anchor", "positive"], negatives)
    return hard.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
