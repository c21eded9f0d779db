"""Hard negatives: rows of another label that score almost as high as a row of the same one.

Scores are exact integer inner products. They are computed several at a time: components of
two or more candidates, shifted so that none is negative, sit in separate fields of one wide
integer, which one multiplication per component of the anchor serves together. The fields
are wide enough for the largest possible sum, so they never run into each other.

Every block of anchors meets every block of candidates in a task of its own. The first
round finds the positives of each anchor; the second knows their scores and so the range in
which a negative is hard. Only the best few per block leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_run_folder

CANDIDATES, ANCHORS = 8192, 4096
# Scores held at once in a task.
SCORES = 2**21
# A double holds integers of so many bits exactly, and multiplies matrices fastest.
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all integer rows of ``anchors`` with all of ``candidates``.

    A product beyond 64 bits gives the nearest number of 64 bits.
    """
    many, size = candidates.shape
    low, floor = int(anchors.min()), int(candidates.min())
    biased, fields = anchors - low, candidates - floor
    width = max(1, (size * int(biased.max()) * int(fields.max())).bit_length())
    count = max(1, EXACT_BITS // width)
    kind = np.float64 if width <= EXACT_BITS else object
    fields = np.pad(fields, ((0, -many % count), (0, 0))).reshape(count, -1, size)
    wide = sum(field.astype(kind) * 2 ** (k * width) for k, field in enumerate(fields))
    sums = biased.astype(kind) @ wide.T
    if kind is object:
        own = candidates.astype(object).sum(1) * low + anchors.astype(object).sum(1)[:, None] * floor
        exact = sums + own - size * low * floor
        return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)
    sums = sums.astype(np.int64)
    scores = np.hstack([sums >> k * width & (1 << width) - 1 for k in range(count)])[:, :many]
    return scores + candidates.sum(1) * low + anchors.sum(1)[:, None] * floor - size * low * floor


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, the smaller id first among equal ones."""
    kept = np.arange(len(scores))
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return kept[np.lexsort((ids[kept], -scores[kept]))[:k]]


def _matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _met(anchors: DataFrame, candidates: DataFrame, choose: Callable, schema: str) -> DataFrame:
    """Let every anchor meet all candidates with as many components, block by block.

    ``choose(anchor, scores, ids, labels)`` returns the rows found for one anchor.
    """
    columns = [int(math.ceil(n.count() / most)) or 1 for n, most in ((candidates, CANDIDATES), (anchors, ANCHORS))]
    own, other = (F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in columns)
    everywhere = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in columns]
    keys = ["column", "row", "dimensions"]
    size = F.size("vector").alias("dimensions")
    # Scoring takes long for few bytes: a fixed number of tasks is not merged by size.
    tasks = 2 * columns[0] * columns[1]
    left = anchors.select("*", size, other.alias("row"), everywhere[0].alias("column")).repartition(tasks, *keys)
    right = candidates.select("*", size, own.alias("column"), everywhere[1].alias("row")).repartition(tasks, *keys)

    def scored(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(rows):
            ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows)
            step = max(1, SCORES // len(rows))
            sought, about = _matrix(asked), asked.drop_columns(["vector"]).to_pylist()
            for at in range(0, len(asked), step):
                for anchor, scores in zip(about[at:], packed_products(sought[at : at + step], vectors)):
                    found += choose(anchor, scores, ids, labels)
        names = [part.split()[0] for part in schema.split(", ")]
        return pa.table({name: pa.array([f[k] for f in found], pa.int64()) for k, name in enumerate(names)})

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(scored, schema)


def _first(rows: DataFrame, group: list[str], name: str, score: str, k: int) -> DataFrame:
    order = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), name))
    return rows.withColumn("rank", order).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring hard negatives.

    ``vectors`` holds ``vec_id``, ``label`` and ``vector``, an array of integers; ``anchor``
    says which rows are anchors. An anchor's positives are its highest-scoring other rows of
    the same label. A row of another label is a hard negative if its score is between
    ``least`` and ``most`` percent of the positive's. Equal scores go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    Rows with a null id, label, vector or component take no part, and vectors of different
    lengths never meet. An anchor without positives or negatives has no rows.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = vectors.where(usable & (F.size("vector") > 0)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")
    )
    anchors = rows.where(anchor)

    def same_label(own: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        at = np.flatnonzero((labels == own["label"]) & (ids != own["vec_id"]))
        at = at[highest(scores[at], ids[at], positives)]
        return [(own["vec_id"], i, s) for i, s in zip(ids[at].tolist(), scores[at].tolist())]

    near = _met(anchors, rows, same_label, "vec_id long, positive_id long, positive_score long")
    near = _first(near, ["vec_id"], "positive_id", "positive_score", positives)
    near = near.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    # Stored, so that the second round does not repeat the first.
    folder = new_run_folder(vectors.sparkSession, "hard_negatives")
    anchors.join(near, "vec_id").write.parquet(folder)
    asked = vectors.sparkSession.read.parquet(folder)

    def other_label(own: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        found, others = [], np.flatnonzero(labels != own["label"])
        ids, scores = ids[others], scores[others]
        for positive in own["positives"]:
            goal = positive["positive_score"]
            # Whole-number bounds: least * goal <= 100 * score <= most * goal.
            at = np.flatnonzero((scores >= -(-least * goal // 100)) & (scores <= most * goal // 100))
            at = at[highest(scores[at], ids[at], negatives)]
            found += [
                (own["vec_id"], positive["positive_id"], i, goal, s) for i, s in zip(ids[at].tolist(), scores[at].tolist())
            ]
        return found

    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _met(asked, rows, other_label, schema)
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def negative_report(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every embedding whose id is divisible by 50.

    Components are rounded down to steps of 1/256. Every seventh embedding moves to the next
    label first, so that some labels are wrong, as in collected data. Vectors with a null or
    non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = embeddings.where(finite).select("vec_id", label.alias("label"), steps.alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0)
