"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Documents that may be similar are brought together by MinHash keys. Where they meet, a
signature tree decides: each node holds the OR of its documents' shingle bitmaps and the
range of their set sizes. Two trees are walked together, and a pair of nodes is dropped as
soon as the largest overlap its documents could have is too small, or all of them are
connected already. Pairs of documents that remain are compared exactly.

Equal texts are one node of the graph, so copies cost one comparison. Work runs in three
steps. First every text joins one family, that of the smallest text it shares a key with,
which links most groups completely. Very large families are cut, and the components found
in their parts are then compared by one text of each, which joins those of near copies.
Only keys whose texts still lie in several components and families are looked at again. At a similarity of exactly 0.8 a pair shares
no key with a probability below 1e-9, and above it with a far smaller one.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.llm.components import connected_components
from ticketflow.sources.tables import new_run_folder

WORDS = 5
PERCENT = 80
BANDS, ROWS = 30, 3
BLOCK = 2000
LEAF = 4
BITS = 2048
# Pairs of tree nodes looked at together, and shingles in one group: both bound a task's memory.
PAIRS = 4096
GROUP_SHINGLES = 2_000_000
_SEEDS = np.random.default_rng(7).integers(1, 2**63, (3, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)
_STEPS = np.random.default_rng(8).integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles, A-Z in lower case.

    A shorter text is one shingle; without words there is none.
    """
    words = text.encode("utf-8", "replace").lower().split()
    codes = _mixed(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) + np.uint64(1))
    if not len(codes):
        return codes
    size = min(len(codes), WORDS)
    total = np.full(len(codes) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(31) + _mixed(codes[k : k + len(total)] * _STEPS[k])
    return np.unique(_mixed(total))


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per band: similar sets share some of them."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        part = found[at : at + 4096, None] * _SEEDS[0]
        least = np.minimum(least, part.min(axis=0))
    banded = least.reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = _mixed(key * np.uint64(31) + banded[:, k])
    return key.astype(np.int64)


def shingle_keys(text: Column) -> Column:
    """Struct ``n_shingles`` and ``keys``; no keys without words."""

    @F.pandas_udf("n_shingles long, keys array<long>")
    def keyed(texts: pd.Series) -> pd.DataFrame:
        sets = [shingles(t) for t in texts]
        return pd.DataFrame({"n_shingles": [len(s) for s in sets], "keys": [band_keys(s) if len(s) else [] for s in sets]})

    return keyed(text)


class Forest:
    """Components of the documents of one task."""

    def __init__(self, parts: list):
        first: dict = {}
        self.parent = np.array([first.setdefault(p, i) for i, p in enumerate(parts)])

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = int(self.parent[i])
        return i

    def roots(self) -> np.ndarray:
        while (self.parent != self.parent[self.parent]).any():
            self.parent = self.parent[self.parent]
        return self.parent


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity, exactly."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    both = int((b[at] == a).sum())
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def link_by_tree(sets: list[np.ndarray], forest: Forest) -> list[tuple[int, int]]:
    """Links that connect all similar documents, as far as ``forest`` does not yet."""
    links: list[tuple[int, int]] = []

    def compare(i: int, j: int) -> None:
        a, b = forest.root(i), forest.root(j)
        if a != b and alike(sets[i], sets[j]):
            forest.parent[max(a, b)] = min(a, b)
            links.append((i, j))

    # Most of a family hangs on its first document or the one before in order.
    for i in range(1, len(sets)):
        compare(0, i)
        compare(i - 1, i)
    if (forest.roots() == forest.parent[0]).all() or len(sets) < 3:
        return links

    sizes = np.array([len(s) for s in sets])
    bitmaps = np.zeros((len(sets), BITS), bool)
    for row, found in zip(bitmaps, sets):
        row[found % np.uint64(BITS)] = True
    # A set may hold more shingles than its bitmap has bits set.
    excess = sizes - bitmaps.sum(1)
    levels = [(np.packbits(bitmaps, axis=1).view(np.uint64), sizes, sizes, excess, forest.roots(), forest.roots())]
    while len(levels[-1][0]) > 1:
        at = np.arange(0, len(levels[-1][0]), LEAF)
        merge = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.minimum, np.maximum)
        levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in zip(merge, levels[-1])))
    waiting = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while waiting:
        level, left, right = waiting.pop()
        if len(left) > PAIRS:
            waiting.append((level, left[PAIRS:], right[PAIRS:]))
            left, right = left[:PAIRS], right[:PAIRS]
        bits, least, most, extra, low, high = levels[level]
        overlap = np.bitwise_count(bits[left] & bits[right]).sum(1, dtype=int) + np.minimum(extra[left], extra[right])
        overlap = np.minimum(overlap, np.minimum(most[left], most[right]))
        # The similarity needs this share of both sizes together.
        possible = (100 + PERCENT) * overlap >= PERCENT * (least[left] + least[right])
        connected = (low[left] == high[left]) & (low[left] == low[right]) & (low[right] == high[right])
        left, right = left[possible & ~connected], right[possible & ~connected]
        if level:
            below, steps = len(levels[level - 1][0]), np.arange(LEAF)
            a = np.repeat(left * LEAF, LEAF * LEAF) + np.tile(np.repeat(steps, LEAF), len(left))
            b = np.repeat(right * LEAF, LEAF * LEAF) + np.tile(np.tile(steps, LEAF), len(left))
            inside = (a < below) & (b < below) & (a <= b)
            waiting.append((level - 1, a[inside], b[inside]))
            continue
        for i, j in zip(left.tolist(), right.tolist()):
            if i != j:
                compare(i, j)
    return links


def _cuts(n_shingles: str) -> Column:
    """Into how many parts a group goes, by its texts and by what they hold."""
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(n_shingles) / GROUP_SHINGLES)).cast("int")


def _linked_texts(rows: pd.DataFrame) -> tuple[list[str], Forest, list[tuple[int, int]]]:
    """The documents of a group in an order that puts similar ones side by side."""
    sets = [shingles(t) for t in rows["text"]]
    order = sorted(range(len(sets)), key=lambda i: tuple(sets[i][:3].tolist()))
    rows, sets = rows.iloc[order], [sets[i] for i in order]
    forest = Forest(rows["part"].tolist())
    return rows["part"].tolist(), forest, link_by_tree(sets, forest)


def _family_roots(rows: pd.DataFrame) -> pd.DataFrame:
    """The smallest text that each text of a family is connected to."""
    nodes, forest, _ = _linked_texts(rows)
    roots = forest.roots()
    named = pd.Series(nodes).groupby(roots).transform("min")
    return pd.DataFrame({"node": nodes, "part": named})


def _more_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between components that share a key."""
    parts, _, links = _linked_texts(rows)
    return pd.DataFrame([(parts[i], parts[j]) for i, j in links], columns=["a", "b"], dtype=object)


def _same_group(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of texts that are similar."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([alike(shingles(a), shingles(b)) for a, b in zip(left, right)], dtype=bool)

    for name in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}")), name)
    return pairs.where(similar("text_a", "text_b")).select("a", "b")


def _joined(rows: DataFrame, links: DataFrame) -> DataFrame:
    """``rows`` with the ``part`` that the links give to theirs."""
    found = connected_components(links).select(F.col("node").alias("part"), "root")
    return rows.join(found, "part", "left").withColumn("part", F.coalesce("root", "part")).drop("root")


def _open_keys(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Keys that tie several components of different families together, with the first one."""
    keys = members.join(roots, "node").groupBy("key").agg(
        F.min("part").alias("a"), F.max("part").alias("b"), F.min("family").alias("c"), F.max("family").alias("d"),
        _cuts("n_shingles").alias("cuts"),
    )
    return keys.where("a != b and c != d").select("key", "a", "cuts")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group the rows of ``documents`` that similar texts connect.

    Returns ``doc_id``, ``node`` (the text's digest), ``n_shingles``, ``root`` (names the
    group) and ``component_id``, the smallest ``doc_id`` of the group. A null text or one
    without words has no shingles and forms a group of its own, even among equal ones.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "similar")
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("doc_id", F.md5(text.cast("binary")).alias("node"), shingle_keys(text).alias("found"))
    keyed.select("doc_id", "node", "found.*").write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    texts = documents.select(F.md5(text.cast("binary")).alias("node"), text.alias("text"))

    keys = nodes.select("node", "n_shingles", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    members = keys.join(shared.select("key", "first"), "key").distinct()
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # One family per text; a very large one is cut, and the second step joins the parts.
    family = members.groupBy("node").agg(F.min("first").alias("family"), F.first("n_shingles").alias("n_shingles"))
    large = family.groupBy("family").agg(_cuts("n_shingles").alias("cuts"))
    family = family.join(large, "family").select(
        "node", F.concat_ws("-", "family", F.pmod(F.xxhash64("node"), "cuts")).alias("family")
    )
    gathered = texts.join(family, "node").groupBy("node").agg(F.first("family").alias("family"), F.first("text").alias("text"))
    roots = gathered.withColumn("part", F.col("node")).groupBy("family").applyInPandas(_family_roots, "node string, part string")
    roots.join(family, "node").write.parquet(f"{folder}/roots")
    roots = spark.read.parquet(f"{folder}/roots")

    # A component is named by one of its texts, which stands for it here.
    pairs = members.join(_open_keys(members, roots), "key").join(roots, "node").where("a != part").select("a", F.col("part").alias("b"))
    named = pairs.distinct()
    wanted = named.select(F.col("a").alias("node")).union(named.select("b")).distinct()
    wanted = texts.join(wanted, "node").groupBy("node").agg(F.first("text").alias("text"))
    _joined(roots, _same_group(wanted, named)).write.parquet(f"{folder}/joined")
    roots = spark.read.parquet(f"{folder}/joined")

    open_keys = _open_keys(members, roots).drop("a")
    again = members.join(open_keys, "key").join(roots, "node").select("node", "part", "key", "cuts")
    # A key with very many texts becomes a grid of blocks, so that every two of them meet.
    own = F.pmod(F.xxhash64("node"), "cuts").cast("int")
    again = again.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    again = again.select("node", "part", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    wanted = texts.join(again.select("node").distinct(), "node").groupBy("node").agg(F.first("text").alias("text"))
    links = again.join(wanted, "node").groupBy("key", "i", "j").applyInPandas(_more_links, "a string, b string")
    final = _joined(roots, links).select("node", F.col("part").alias("root"))
    named = nodes.join(final, "node", "left").select("doc_id", "node", "n_shingles", F.coalesce("root", "node").alias("root"))
    least = named.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "root", "left").select(
        "doc_id", "node", "n_shingles", "root",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of every group, the one with the smallest id, with its own columns.

    Rows without words are all kept; of rows with equal id and text one stays.
    """
    found = near_duplicates(documents)
    first = found.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    chosen = first.select("first.*").union(found.where("n_shingles = 0").select("doc_id", "node")).distinct()
    chosen = chosen.select(F.col("doc_id").alias("chosen_id"), F.col("node").alias("chosen_node"))
    node = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    rows = documents.select(F.struct("*").alias("row"), node.alias("node"), (F.trim(F.coalesce("text", F.lit(""))) == "").alias("blank"))
    kept = rows.join(chosen, (F.col("node") == F.col("chosen_node")) & F.col("row.doc_id").eqNullSafe(F.col("chosen_id")))
    one = kept.where("not blank").groupBy("node", "row.doc_id").agg(F.first("row").alias("row")).select("row.*")
    return one.union(kept.where("blank").select("row.*"))


def duplicate_report(documents: DataFrame) -> DataFrame:
    """Shingles and group of every row of ``documents``."""
    return near_duplicates(documents).select("doc_id", "n_shingles", "component_id")
