"""Approximate nearest neighbours with robust-pruned directed graphs.

Vectors are dealt into shards of a few thousand by a hash. In each, a graph is built by
inserting vectors in growing batches: a greedy beam search from one entry point proposes
neighbours, and pruning keeps an edge only if no kept neighbour is much closer to its end,
which leaves short and long edges in all directions. Every query searches each shard by
the same beam search, and the shards' best are merged.

Equal vectors are indexed once with their smallest ids: more copies than a query asks for
can never be among its results.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.sources.tables import new_run_folder

SHARD_ROWS = 4096
QUERY_ROWS = 4096
DEGREE = 24
BEAM = 48
SEARCH_BEAM = 96
RELAXED = 1.2
BATCH = 256


def beam_search(points: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest points met on greedy walks from ``entry``, nearest first, per query.

    Returns indexes (-1: none) and squared distances, ``beam`` of each.
    """
    many, rows = len(queries), np.arange(len(queries))[:, None]
    found = np.full((many, beam), -1)
    gap = np.full((many, beam), np.inf, np.float32)
    done = np.ones((many, beam), bool)
    found[:, 0], done[:, 0] = entry, False
    gap[:, 0] = ((queries - points[entry]) ** 2).sum(1)
    seen = np.zeros((many, len(points) + 1), bool)
    seen[:, [entry, -1]] = True
    while not done.all():
        nearest = np.where(done, np.inf, gap).argmin(1)[:, None]
        idle = done[rows, nearest]
        done[rows, nearest] = True
        ahead = np.where(idle, -1, edges[found[rows, nearest][:, 0]])
        fresh = ~seen[rows, ahead]
        seen[rows, ahead] = True
        step = np.where(fresh, ((points[ahead] - queries[:, None]) ** 2).sum(2), np.inf).astype(np.float32)
        all_gap = np.hstack([gap, step])
        best = np.argsort(all_gap, axis=1, kind="stable")[:, :beam]
        gap = all_gap[rows, best]
        found = np.hstack([found, np.where(fresh, ahead, -1)])[rows, best]
        done = np.hstack([done, ~fresh])[rows, best] | (found < 0)
    return found, gap


def robust_prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours of each ``own`` point out of ``near`` (-1: none)."""
    near = np.where(near == own[:, None], -1, near)
    gap = np.where(near < 0, np.inf, ((points[near] - points[own][:, None]) ** 2).sum(2))
    order = np.argsort(gap, axis=1, kind="stable")
    near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
    # Squared distances between all candidates of a point, by their scalar products.
    vectors = points[near]
    norms = (vectors**2).sum(2)
    apart = norms[:, :, None] + norms[:, None] - 2 * (vectors @ vectors.transpose(0, 2, 1))
    open_, kept = near >= 0, np.full((len(own), DEGREE), -1)
    count, rows = np.zeros(len(own), int), np.arange(len(own))
    for k in range(near.shape[1]):
        takes = open_[:, k] & (count < DEGREE)
        if not takes.any():
            continue
        kept[rows[takes], count[takes]] = near[takes, k]
        count += takes
        open_ &= ~(takes[:, None] & (RELAXED**2 * apart[:, k] <= gap))
    return kept


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Edges (-1: none) and the entry point of the graph over ``points``."""
    many = len(points)
    entry = int(((points - points.mean(0)) ** 2).sum(1).argmin())
    edges = np.full((many, DEGREE), -1)
    order = np.random.default_rng(0).permutation(many)
    order, start = order[order != entry], 0
    while start < len(order):
        batch = order[start : start + min(BATCH, max(1, start))]
        start += len(batch)
        near, _ = beam_search(points, edges, entry, points[batch], BEAM)
        edges[batch] = robust_prune(points, batch, near)
        # The way back: each neighbour takes the new points into its own choice.
        to, source = edges[batch].ravel(), np.repeat(batch, DEGREE)
        to, source = to[to >= 0], source[to >= 0]
        by = np.argsort(to, kind="stable")
        to, source = to[by], source[by]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        back = np.full((len(targets), counts.max()), -1)
        back[np.repeat(np.arange(len(targets)), counts), np.arange(len(to)) - np.repeat(first, counts)] = source
        both = np.hstack([edges[targets], back])
        full = (both >= 0).sum(1) > DEGREE
        edges[targets[~full]] = -np.sort(-both[~full], axis=1)[:, :DEGREE]
        for part in np.array_split(np.flatnonzero(full), len(targets) // BATCH + 1):
            edges[targets[part]] = robust_prune(points, targets[part], both[part])
    return edges, entry


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers that is not all zeros."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))


def build_index(vectors: DataFrame, copies: int) -> DataFrame:
    """One row per shard: its graph, its distinct vectors, and up to ``copies`` ids of each."""
    spark = vectors.sparkSession
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    ids = vectors.withColumn("rank", rank).where(F.col("rank") <= copies)
    distinct = ids.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    folder = new_run_folder(spark, "neighbours")
    distinct.write.parquet(f"{folder}/vectors")
    distinct = spark.read.parquet(f"{folder}/vectors")
    shards = -(-distinct.count() // SHARD_ROWS) or 1

    def built(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        points = np.stack(rows["vector"]).astype(np.float32)
        edges, entry = build_graph(points)
        return pd.DataFrame(
            {
                "shard": [key[0]], "dimensions": [key[1]], "entry": [entry],
                "points": [points.tobytes()], "edges": [edges.astype("<i4").tobytes()], "ids": [list(rows["ids"])],
            }
        )

    dealt = distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    # Building takes long for few bytes: a fixed number of tasks is not merged by size.
    dealt = dealt.withColumn("dimensions", F.size("vector")).repartition(2 * shards, "shard", "dimensions")
    index = dealt.groupBy("shard", "dimensions").applyInPandas(
        built, "shard int, dimensions int, entry int, points binary, edges binary, ids array<array<long>>"
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance, itself left out.

    Both tables hold ``vec_id`` and ``vector``. Returns ``query_id, rank, vec_id, score``;
    ties go to the smaller id. Rows without an id, and null, zero or non-finite vectors
    take no part; vectors of different lengths are never compared.
    """
    index = build_index(usable(vectors), k + 1)
    asked = usable(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    dealt = asked.select(
        F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dimensions"),
        F.pmod(F.xxhash64("vec_id"), F.lit(-(-asked.count() // QUERY_ROWS) or 1)).alias("block"),
    )
    blocks = dealt.groupBy("dimensions", "block").agg(F.collect_list(F.struct("query_id", "vector")).alias("queries"))

    def searched(pair: pd.DataFrame) -> pd.DataFrame:
        row, out = pair.iloc[0], []
        points = np.frombuffer(row["points"], np.float32).reshape(-1, row["dimensions"])
        edges = np.frombuffer(row["edges"], "<i4").reshape(-1, DEGREE)
        sought = np.array([q["vector"] for q in row["queries"]], np.float64)
        names = [q["query_id"] for q in row["queries"]]
        for at in range(0, len(names), BATCH):
            found, _ = beam_search(points, edges, row["entry"], sought[at : at + BATCH].astype(np.float32), SEARCH_BEAM)
            out += [
                (name, int(i), float(np.sqrt(((points[p].astype(np.float64) - q) ** 2).sum())))
                for name, q, own in zip(names[at:], sought[at : at + BATCH], found)
                for p in own[own >= 0][: 2 * k + 2]
                for i in row["ids"][p]
                if i != name
            ]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # Each block of queries meets each shard once, one such pair at a time in a task. Repeated
    # for every shard, the blocks outgrow the driver, so both sides are shuffled, never broadcast.
    last = index.agg(F.max("shard")).first()[0] or 0
    sent = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last))))
    index, sent = (side.repartition(2 * (last + 1), "shard", "dimensions") for side in (index, sent))
    pairs = index.join(sent.hint("merge"), ["shard", "dimensions"])
    found = pairs.groupBy("shard", "dimensions", "block").applyInPandas(searched, "query_id long, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", order.cast("int")).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(embeddings: DataFrame) -> DataFrame:
    """The ten nearest neighbours of every vector whose id is divisible by 100."""
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
